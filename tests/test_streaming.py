"""Streaming jobs: split input into several files, stop and restart, compare with batch results."""

import os
import time

import pytest
from pyspark.sql import functions as F

from brewlake.plans import extraction, landing, silver
from brewlake.streaming import feed as sfeed
from brewlake.streaming import monitor, pages


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_feed(spark, sf0001, tmp_path_factory):
    """The small bronze record table written as several files, plus its copy as one frame."""
    d = tmp_path_factory.mktemp("feed")
    feed = spark.read.parquet(f"{sf0001}/brewery_feed.parquet")
    feed.repartition(6).write.parquet(str(d / "brewery_feed"))
    return str(d), feed


def _in_two_stages(feed, folder, run):
    """Land the first half of the files, run the job, land the rest, run it again:
    the second run restarts from the first run's checkpoint."""
    halves = feed.randomSplit([0.5, 0.5], seed=3)
    target = os.path.join(folder, "brewery_feed")
    halves[0].repartition(3).write.mode("append").parquet(target)
    run()
    halves[1].repartition(3).write.mode("append").parquet(target)
    return run()


def test_bronze_dedup(spark, split_feed, tmp_path):
    _, feed = split_feed
    src = str(tmp_path / "src")
    # Copies of rows land again in the second stage, after the first run stopped.
    out = _in_two_stages(feed.unionByName(feed.filter("pos % 7 = 0")), src, lambda: sfeed.run_bronze_dedup(
        spark, src, str(tmp_path / "t"), str(tmp_path / "c"), max_files=2))
    _same(out.select(*feed.columns), feed.distinct())


def test_silver_upsert_and_gold(spark, split_feed, tmp_path):
    _, feed = split_feed
    src = str(tmp_path / "src")
    _in_two_stages(feed, src, lambda: sfeed.run_silver_upsert(
        spark, src, str(tmp_path / "s"), str(tmp_path / "c"), gold_root=str(tmp_path / "g"), max_files=2, compact_every=2))
    want = silver.silver_from_feed(feed)
    from brewlake.sources import versioned
    got = sfeed.current_silver(spark, str(tmp_path / "s"), want)
    _same(got, want)
    assert versioned.committed_batch(str(tmp_path / "s" / "base")) >= 1
    gold = versioned.read_current(spark, str(tmp_path / "g"), silver.gold_from_silver(want))
    _same(gold, silver.gold_from_silver(want))
    assert versioned.committed_batch(str(tmp_path / "g")) >= versioned.committed_batch(str(tmp_path / "s" / "base")) >= 1


def _by_landing_time(feed, folder, parts=6):
    """Write ``feed`` as ``parts`` files in landed_at order, one after another."""
    bounds = feed.select(F.percentile_approx("landed_at", [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    for i in range(len(edges) - 1):
        part = feed
        if edges[i] is not None:
            part = part.filter(F.col("landed_at") >= edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("landed_at") < edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, "brewery_feed"))
        time.sleep(0.05)


def test_landing_counts(spark, split_feed, tmp_path):
    _, feed = split_feed
    src = str(tmp_path / "ordered")
    _by_landing_time(feed, src)
    root = str(tmp_path / "run")
    got = sfeed.run_landing_counts(spark, src, root, max_files=1)
    want = feed.groupBy("ingest_date", "country").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"))
    _same(got, want)
    assert spark.read.parquet(f"{root}/final").count() > 0
    from brewlake.sources import versioned
    live_days = versioned.read_current(spark, f"{root}/state", spark.createDataFrame([], sfeed.ID_STATE)).select("ingest_date").distinct().count()
    assert live_days < feed.select("ingest_date").distinct().count()


def test_late_version_alerts(spark, split_feed, tmp_path):
    src, feed = split_feed
    ordered = str(tmp_path / "ordered")
    bounds = [r[0] for r in feed.select(F.percentile_approx("landed_at", [0.2, 0.4, 0.6, 0.8])).collect()][0]
    edges = [None, *bounds, None]
    for i in range(len(edges) - 1):
        part = feed
        if edges[i] is not None:
            part = part.filter(F.col("landed_at") >= edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("landed_at") < edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(os.path.join(ordered, "brewery_feed"))
        time.sleep(0.05)
    got = sfeed.run_late_version_alerts(spark, ordered, str(tmp_path / "run"), max_files=1)
    rows = feed.filter(F.col("id").isNotNull()).select("id", "batch_id", "page", "pos", "landed_at", "updated_at").distinct()
    r2 = rows.select(F.col("id").alias("i2"), F.col("landed_at").alias("l2"), F.col("updated_at").alias("u2"))
    j = rows.join(r2, (rows.id == r2.i2) & (r2.l2 < rows.landed_at)).groupBy(*rows.columns).agg(F.max("u2").alias("newest_seen"))
    want = j.filter(F.col("updated_at") < F.col("newest_seen")).select(*sfeed.ALERT_COLUMNS)
    _same(got.select(*sfeed.ALERT_COLUMNS), want)


def test_fetch_monitor(spark, sf001, tmp_path):
    d = tmp_path / "src"
    log = spark.read.parquet(f"{sf001}/fetch_log.parquet")
    log.repartition(4).write.parquet(str(d / "fetch_log"))
    runs = spark.read.parquet(f"{sf001}/runs.parquet")
    got = monitor.run_fetch_monitor(spark, str(d), runs, str(tmp_path / "run"), max_files=1)
    req = extraction.unique_requests(log).join(runs.select("run_id", "source"), "run_id", "left")
    _same(got, monitor.window_counts(req))


def test_bronze_incremental_matches_explode(spark, sf001, tmp_path):
    # A landing whose path says nothing about its day or page number.
    table = spark.read.parquet(f"{sf001}/landed_pages.parquet").withColumn("path", F.sha2("path", 256))
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    halves = table.randomSplit([0.5, 0.5], seed=3)
    for half in halves:
        half.repartition(7).write.mode("append").parquet(f"{src}/landed_pages")
        got = pages.run_bronze_incremental(spark, src, out, ck, max_files=5)
    want = landing.page_records_explode(spark, sf001).withColumn("path", F.sha2("path", 256))
    _same(got.select(*want.columns), want)
    corrupt = pages.rejected_files(spark, out).filter("kind = 'corrupt'").count()
    assert corrupt == landing.page_record_counts(spark, sf001).filter("kind = 'corrupt'").count()
