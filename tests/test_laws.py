"""Invariants the queries must hold, on regular and odd tables."""

import pytest
from pyspark.sql import functions as F

from brewlake.operators.clean import quarantine, require_fields
from brewlake.plans import history, profile, silver


@pytest.fixture(params=["sf0.01", "odd"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


def _same(a, b):
    assert a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quarantine_and_valid_rows_partition_the_input(spark, data):
    feed = spark.read.parquet(f"{data}/brewery_feed.parquet")
    _same(require_fields(feed).unionByName(quarantine(feed).drop("reasons")), feed)
    _same(require_fields(require_fields(feed)), require_fields(feed))


def test_silver_laws(spark, data):
    s = silver.feed_silver_frame(spark, data)
    assert s.count() == s.select("id").distinct().count()
    _same(silver.silver_from_feed(s.drop("location_partition")), s)
    g = silver.gold_from_silver(s)
    assert g.agg(F.sum("count")).first()[0] == s.count() and g.filter("count < 1").count() == 0
    last = spark.read.parquet(f"{data}/brewery_feed.parquet").agg(F.max("ingest_date")).first()[0]
    _same(history.silver_as_of_date(spark, data, last), s)


def test_retention_inputs_never_decrease(spark, data):
    rows = history.retention_by_snapshot(spark, data).orderBy("ingest_date").collect()
    assert all(a.bronze_rows <= b.bronze_rows and a.silver_rows <= b.silver_rows for a, b in zip(rows, rows[1:]))


def test_shares_and_rollup_levels(spark, data):
    shares = profile.type_share_by_country(spark, data).groupBy("country").agg(F.sum("share_pct").alias("s"))
    assert shares.filter(F.abs(F.col("s") - 100.0) > 1e-9).count() == 0
    roll = profile.brewery_count_rollup(spark, data).groupBy("level").agg(F.sum("count").alias("n")).collect()
    assert len({r.n for r in roll}) == 1 and len(roll) == 4


def test_merging_a_day_equals_silver_as_of_that_day(spark, data):
    feed = spark.read.parquet(f"{data}/brewery_feed.parquet")
    day = history.median_landing_day(feed)
    merged = history.merge_latest(history.silver_as_of(feed.filter(F.col("ingest_date") < day), day),
                                  silver.silver_from_feed(feed.filter(F.col("ingest_date") == day)))
    _same(merged, history.silver_as_of(feed, day))
