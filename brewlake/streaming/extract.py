"""Extract paged sources as a stream of runs: every run that arrives is fetched and landed page by page.

The pages of a micro-batch of runs are fetched in blocks of page numbers. Each finished block
is a folder of its own, which names the pages it landed, so a restart in the middle of a run goes
on with the first unfinished block. A block fetched again lands the same files.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.plans.bronze import Catalogue, classify_pages, pages_to_land, reported_totals
from brewlake.session import ship_package
from brewlake.sources import paged, raw_files
from brewlake.sources.fs import path_kind
from brewlake.streaming.runner import drain

#: Pages of each run that one block fetches; a run that ends early has at most this many requested in vain.
BLOCK_PAGES = 200
LANDED = "run_id bigint, page bigint, attempts bigint, n_records bigint"
_BLOCK = f"{LANDED}, landed boolean"


def _fetch_block(spark: SparkSession, plan: list, folders: DataFrame, root: str, out: str, options: dict) -> None:
    """Fetch the planned pages, land the good ones before each run's first other one, then record them all."""
    fetched = spark.read.format("paged_json").option("plan", json.dumps(plan)).options(**options).load()
    fetched.write.mode("overwrite").parquet(f"{out}/fetched")
    pages = pages_to_land(classify_pages(spark.read.parquet(f"{out}/fetched")))
    path = F.concat("folder", F.lit("-"), "page", F.lit(".json"))
    landing = pages.filter("_land").join(folders, "catalogue").select(path.alias("path"), "body")
    raw_files.land_bodies(landing, root).write.format("noop").mode("overwrite").save()
    pages.select(F.col("catalogue").cast("bigint").alias("run_id"), "page", F.col("attempts").cast("bigint").alias("attempts"), "n_records",
                 F.col("_land").alias("landed")).write.mode("overwrite").parquet(f"{out}/pages")


def extract_runs(spark: SparkSession, runs: DataFrame, root: str, out: str, checkpoint: str, block_pages: int = BLOCK_PAGES,
                 retry_statuses: Iterable[int] = (), max_attempts: int = paged.MAX_ATTEMPTS, first_backoff_s: float = paged.FIRST_BACKOFF_S,
                 pause_s: float = paged.PAUSE_S, timeout_s: float = paged.TIMEOUT_S, transport: str = paged.TRANSPORT) -> DataFrame:
    """Fetch every run of the stream ``runs`` not extracted before; returns all landed pages as (run_id, page, attempts, n_records).

    ``runs`` has the columns run_id, source, base_url, started_at and per_page. A run's pages are 1 to the last one
    before its first empty or failed page. They land below ``root`` as ``<source>/ingested_at_YYYYMMDD/HHMMSS-<run>-<page>.json``,
    with the time when the run started. Timeouts are tried again, and answers with one of ``retry_statuses``. A run whose
    source reports no total lands nothing. The driver holds one line per run of a micro-batch.
    """
    ship_package(spark)
    spark.dataSource.register(paged.PagedJsonDataSource)
    retried = tuple(retry_statuses)
    policy = dict(timeout=timeout_s, max_attempts=max_attempts, first_backoff_s=first_backoff_s, transport=transport, retry_statuses=retried)
    options = dict(transport=transport, timeout_s=timeout_s, max_attempts=max_attempts, first_backoff_s=first_backoff_s, pause_s=pause_s,
                   retry_statuses=json.dumps(retried))
    day = F.date_format(F.to_utc_timestamp("started_at", F.current_timezone()), "yyyyMMdd/HHmmss")
    folder = F.concat("source", F.lit("/ingested_at_"), day, F.lit("-"), "run_id")

    def extract(batch: DataFrame, batch_id: int) -> None:
        found = batch.select(F.col("run_id").cast("string").alias("key"), "source", "base_url", "started_at", "per_page", folder.alias("folder")).collect()
        totals = reported_totals(spark, [Catalogue(r.key, r.source, r.base_url, r.started_at) for r in found], policy)
        last = {r.key: -(-totals[r.key] // r.per_page) for r in found}
        folders = spark.createDataFrame([(r.key, r.folder) for r in found], "catalogue string, folder string")
        ended, start = set(), 1
        while going := [r for r in found if r.key not in ended and last[r.key] >= start]:
            block = f"{out}/batch={batch_id}/first_page={start}"
            if not path_kind(spark, f"{block}/pages/_SUCCESS"):
                plan = [[r.key, r.base_url, last[r.key], r.per_page, list(range(start, min(last[r.key], start + block_pages - 1) + 1))] for r in going]
                _fetch_block(spark, plan, folders, root, block, options)
            stopped = spark.read.schema(_BLOCK).parquet(f"{block}/pages").filter("not landed").select("run_id").distinct()
            ended |= {str(r.run_id) for r in stopped.collect()}
            start += block_pages

    drain(runs.writeStream.foreachBatch(extract), checkpoint)
    return landed_pages(spark, out)


def landed_pages(spark: SparkSession, out: str) -> DataFrame:
    """The pages that :func:`extract_runs` has landed so far; none before the first block."""
    if not path_kind(spark, out):
        return spark.createDataFrame([], LANDED)
    return spark.read.schema(_BLOCK).parquet(f"{out}/batch=*/first_page=*/pages").filter("landed").drop("landed")
