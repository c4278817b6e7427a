"""A stored table replaced by whole versions, for upserts without a table format.

Each commit writes a new version folder and then moves a small pointer file
into place, so readers see either the old or the new table, never a mix, and
a failed commit leaves the current version untouched. Old versions are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from brewlake.sources.layers import read_back
from brewlake.sources.fs import fs_and_base

POINTER = "_CURRENT"


def _pointer(root: str) -> list[str]:
    from pyarrow import fs as pafs

    filesystem, base = fs_and_base(root)
    info = filesystem.get_file_info(f"{base}/{POINTER}")
    if info.type != pafs.FileType.File:
        return []
    with filesystem.open_input_stream(f"{base}/{POINTER}") as f:
        return f.read().decode("utf-8").split()


def current_version(root: str) -> str | None:
    """Name of the current version folder, or None before the first commit."""
    p = _pointer(root)
    return p[0] if p else None


def committed_batch(root: str) -> int:
    """The streaming batch id recorded by the last commit, -1 if none."""
    p = _pointer(root)
    return int(p[1]) if len(p) > 1 else -1


def read_current(spark: SparkSession, root: str, like: DataFrame) -> DataFrame | None:
    v = current_version(root)
    return None if v is None else read_back(spark, f"{root}/{v}", like)


def commit(df: DataFrame, root: str, partition_col: str | None = None, batch_id: int | None = None) -> str:
    """Write ``df`` as a new version and make it current; returns the version name.

    ``batch_id`` records which streaming micro-batch produced the version, so a
    batch replayed after a restart can be recognised and skipped.
    """
    version = f"v-{uuid.uuid4().hex[:16]}"
    path = f"{root}/{version}"
    if partition_col:
        df.hint("rebalance", partition_col).write.mode("error").partitionBy(partition_col).parquet(path)
    else:
        df.write.mode("error").parquet(path)
    filesystem, base = fs_and_base(root)
    tmp = f"{base}/.{POINTER}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(tmp) as out:
        out.write((version if batch_id is None else f"{version} {batch_id}").encode("utf-8"))
    filesystem.move(tmp, f"{base}/{POINTER}")
    return version
