"""Raw page files packed into a compact table beside their tree.

A paged source lands one small file per page, run after run. Whatever reads all
history reads this table instead: Parquet partitioned by landing day, with the
whole body of each file. Spark writes it, so it works on any file system that the
session can use, and a write that stops half-way leaves no half of it behind.

The raw files stay where they are and remain the truth. A file that the table
doesn't hold yet is added by :func:`pack_tree`, whoever landed it. A day is written
again when files are added to it, so it never falls apart into small files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.session import materialize, ship_package
from brewlake.sources import raw_files
from brewlake.sources.fs import path_kind

COLUMNS = ["path", "run_id", "ingest_date", "page", "landed_at", "body"]
_STORED = "path string, run_id long, page long, landed_at timestamp, body string, n_bytes long, ingest_date string"


class ChangedBody(RuntimeError):
    """A packed body differs from its raw file."""


def stored(spark: SparkSession, table: str) -> DataFrame:
    """The table as it is stored, with the size of each raw file as ``n_bytes``."""
    if path_kind(spark, table) is None:
        return spark.createDataFrame([], _STORED)
    return spark.read.schema(_STORED).parquet(table)


def read(spark: SparkSession, table: str) -> DataFrame:
    """The packed files of ``table`` (path, run_id, ingest_date, page, landed_at, body); none before the first packing."""
    return stored(spark, table).select(COLUMNS)


def pack(spark: SparkSession, pages: DataFrame, table: str) -> None:
    """Add ``pages``, whose paths differ, to ``table``; a path that the table holds is replaced.

    Only the days of ``pages`` are read and written again. A table whose writing was cut off while days were
    swapped may miss one of them; the next :func:`pack_tree` adds it from the raw files.
    """
    new = pages.select(COLUMNS).withColumn("n_bytes", F.octet_length("body").cast("long"))
    days = new.select(F.col("ingest_date").alias("day")).distinct()
    held = stored(spark, table)
    held = held.join(days, held.ingest_date.eqNullSafe(F.col("day")), "left_semi").join(new.select("path"), "path", "left_anti")
    rows = held.unionByName(new).hint("rebalance", "ingest_date")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_date").parquet(table)


def pack_tree(spark: SparkSession, root: str, table: str) -> None:
    """Add every raw file below ``root`` that ``table`` doesn't hold at its present size.

    Nothing but the path is known of such a file, so its landing day, time (UTC) and page come from
    ``ingested_at_YYYYMMDD/HHMMSS-<page>.json``; they are null where the path has another form.
    """
    held = stored(spark, table).select("path", "n_bytes")
    missing = materialize(raw_files.list_tree(spark, root).join(held, ["path", "n_bytes"], "left_anti"))
    if missing.isEmpty():
        return
    part = lambda pattern: F.nullif(F.regexp_extract("path", pattern, 1), F.lit(""))
    day, time = part(r"(?:^|/)ingested_at_(\d{8})/"), part(r"(?:^|/)(\d{6})-[^/]*$")
    landed = F.try_to_timestamp(F.concat(day, time, F.lit("Z")), F.lit("yyyyMMddHHmmssX"))
    pages = raw_files.read_files(missing, root).select(
        "path", F.lit(None).cast("long").alias("run_id"), day.alias("ingest_date"), part(r"-(\d+)\.json$").cast("long").alias("page"),
        landed.alias("landed_at"), "body")
    pack(spark, pages, table)


def check(spark: SparkSession, root: str, table: str) -> None:
    """Compare every packed body with its raw file and raise :class:`ChangedBody` if one differs or is gone."""
    ship_package(spark)

    def differing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read_file = raw_files.file_reader(root)
        for batch in batches:
            yield batch.loc[[read_file(path) != body for path, body in zip(batch["path"], batch["body"])], ["path"]]

    wrong = read(spark, table).select("path", "body").mapInPandas(differing, "path string").first()
    if wrong:
        raise ChangedBody(f"the packed body of {wrong.path} differs from its raw file")
