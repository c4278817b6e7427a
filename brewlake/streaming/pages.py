"""Incremental ingestion of landed page files into the bronze record table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.session import new_work_dir
from brewlake.sources.landed import documents, records_from_documents
from brewlake.streaming.runner import FILES_PER_BATCH, drain, table_stream

def _ingest(records_out: str, rejects_out: str):
    def ingest(batch: DataFrame, batch_id: int) -> None:
        docs = documents(batch).persist()
        records_from_documents(docs, keep=["path", "ingest_date", "page"]) \
            .write.mode("overwrite").parquet(f"{records_out}/batch={batch_id}")
        docs.filter(F.col("kind") != "array").select("path", "kind", F.length("body").alias("n_chars")) \
            .write.mode("overwrite").parquet(f"{rejects_out}/batch={batch_id}")
        docs.unpersist()

    return ingest


def run_bronze_incremental(spark: SparkSession, source_dir: str, out: str, checkpoint: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Append the records of pages not processed before to the table ``out/records``.

    Pages come from the stream of the ``landed_pages`` table in ``source_dir``, with the
    landing day and page number that the landing recorded. Each micro-batch writes its
    records, and the pages it could not parse, into a folder named by its batch id; a
    batch replayed after a restart rewrites the same folder, so no page is lost or
    counted twice.
    """
    landed = table_stream(spark, source_dir, "landed_pages", max_files).select("path", "ingest_date", "page", "body")
    drain(landed.writeStream.foreachBatch(_ingest(f"{out}/records", f"{out}/rejects")), checkpoint)
    return spark.read.parquet(f"{out}/records").drop("batch")


def rejected_files(spark: SparkSession, out: str) -> DataFrame:
    """Files the incremental ingestion skipped as corrupt, with the batch that saw them."""
    return spark.read.parquet(f"{out}/rejects")


def stream_bronze_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed raw pages, ingested incrementally into the bronze record table."""
    root = new_work_dir(spark, "stream-bronze")
    return run_bronze_incremental(spark, data_dir, f"{root}/bronze", f"{root}/checkpoint")
