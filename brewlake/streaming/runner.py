"""Stream sources over table folders, and running a query until its input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from brewlake.sources.fs import path_kind


#: Files that one micro-batch reads at most, so that a backlog is drained in bounded batches.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``: one file ``<name>.parquet``, or the part files
    of a folder ``<name>.parquet`` or ``<name>``.

    New files in the folder are picked up by later runs; which files were
    read is kept in the query's checkpoint.
    """
    folder = folder.rstrip("/")
    for path in (f"{folder}/{name}.parquet", f"{folder}/{name}"):
        if path_kind(spark, path) == "folder":
            glob = "*.parquet"
            break
    else:
        path, glob = folder, f"{name}.parquet"
    schema = spark.read.parquet(f"{path}/{glob}" if glob != "*.parquet" else path).schema
    return spark.readStream.schema(schema).option("pathGlobFilter", glob).option("maxFilesPerTrigger", max_files).parquet(path)


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a streaming query over everything available now, then stop.

    The checkpoint records what was processed: a later call resumes after
    it, so a stop at any point neither loses nor repeats input.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
