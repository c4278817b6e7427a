"""Streaming monitor of page requests in 10-minute windows per source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.session import new_work_dir
from brewlake.sources import tables, versioned
from brewlake.streaming.runner import FILES_PER_BATCH, drain, table_stream

WINDOW = "10 minutes"
COUNTS = "source string, window_start timestamp, requests bigint, errors bigint, timeouts bigint, retries bigint, max_latency_ms int"


def window_counts(requests: DataFrame) -> DataFrame:
    """Requests, errors, timeouts, retries and worst latency per source and UTC-aligned window."""
    w = F.window("requested_at", WINDOW)
    return requests.groupBy("source", w.start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.count_if(F.col("error") == "timeout").alias("timeouts"), F.count_if(F.col("attempt") > 1).alias("retries"),
        F.max("latency_ms").alias("max_latency_ms"))


def _folder(spark: SparkSession, root: str):
    def fold(batch: DataFrame, batch_id: int) -> None:
        if versioned.committed_batch(root) >= batch_id:
            return
        part = window_counts(batch)
        like = spark.createDataFrame([], COUNTS)
        existing = versioned.read_current(spark, root, like)
        merged = part if existing is None else existing.unionByName(part).groupBy("source", "window_start").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("requests", "errors", "timeouts", "retries")],
            F.max("max_latency_ms").alias("max_latency_ms"))
        versioned.commit(merged, root, None, batch_id)

    return fold


def run_fetch_monitor(spark: SparkSession, source_dir: str, runs: DataFrame, root: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the request log: each request_id once (a repeated line in a later batch is
    dropped by the checkpointed dedup state), source from ``runs`` by a stream-static join,
    then window counts folded into a stored table after every micro-batch."""
    log = table_stream(spark, source_dir, "fetch_log", max_files).dropDuplicates(["request_id"])
    log = log.join(runs.select("run_id", "source"), "run_id", "left")
    drain(log.writeStream.foreachBatch(_folder(spark, f"{root}/counts")), f"{root}/checkpoint")
    return versioned.read_current(spark, f"{root}/counts", spark.createDataFrame([], COUNTS))


def stream_fetch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page requests per source in 10-minute windows from the streamed request log."""
    return run_fetch_monitor(spark, data_dir, tables.runs(spark, data_dir), new_work_dir(spark, "stream-fetch"))
