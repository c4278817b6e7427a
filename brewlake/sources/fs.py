"""Filesystem access by URI for the files this library writes itself."""

from __future__ import annotations

import re

#: Hadoop's names for object stores, and the ones that ``pyarrow`` knows the same stores by.
SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def _hadoop(spark, path: str):
    """The session's own file system for ``path``, and ``path`` as an object of it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_kind(spark, path: str) -> str | None:
    """``"folder"``, ``"file"`` or None where nothing is, as the session's own file systems see ``path``."""
    filesystem, target = _hadoop(spark, path)
    if not filesystem.exists(target):
        return None
    return "folder" if filesystem.getFileStatus(target).isDirectory() else "file"


def write_bytes(spark, path: str, data: bytes) -> None:
    """Write a small file from the driver, on any file system that the session can use."""
    filesystem, target = _hadoop(spark, path)
    out = filesystem.create(target)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def executor_uri(root: str) -> str:
    """``root`` as ``pyarrow`` writes it: ``s3a://`` becomes ``s3://``, ``wasbs://`` becomes ``abfss://``."""
    scheme, mark, rest = root.partition("://")
    if scheme in ("wasb", "wasbs"):
        rest = re.sub(r"^([^/]+)\.blob\.", r"\1.dfs.", rest)
    return f"{SCHEMES.get(scheme, scheme)}{mark}{rest}"


def fs_and_base(root: str):
    """A ``pyarrow.fs`` filesystem and the path of ``root`` within it, for files that executors handle.

    ``file:`` URIs and plain paths are local; other schemes are resolved by ``pyarrow`` under the names of
    :func:`executor_uri`, with the credentials and region that the executors' environment holds.
    """
    from pyarrow import fs as pafs

    if root.startswith("file:"):
        local = root[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local.rstrip("/")
    if "://" in root:
        filesystem, base = pafs.FileSystem.from_uri(executor_uri(root))
        return filesystem, base.rstrip("/")
    return pafs.LocalFileSystem(), root.rstrip("/")
