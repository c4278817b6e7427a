"""Silver, gold and audits over the bronze record table, checked against DuckDB."""

import pytest
from pyspark.sql import functions as F
from brewlake.plans import profile, silver

CASES = [
    (silver.feed_required_fields, "feed_valid_rows"),
    (silver.feed_silver_latest, "feed_silver_latest"),
    (silver.feed_gold_counts, "feed_gold_counts"),
    (silver.filter_audit_report, "filter_audit"),
    (silver.dedup_audit_report, "dedup_audit"),
    (silver.preview_rows, "preview_rows"),
    (silver.rejected_rows_quarantine, "rejected_rows_quarantine"),
    (silver.duplicate_landings, "duplicate_landings"),
]


def test_gold_sums_to_silver(spark, sf001):
    s = silver.feed_silver_frame(spark, sf001)
    g = silver.gold_from_silver(s)
    assert g.agg({"count": "sum"}).first()[0] == s.count()
    assert g.filter("count < 1").count() == 0


def test_all_rows_in_quarantine(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/brewery_feed.parquet").withColumn("city", F.lit(" "))
    feed.write.parquet(str(tmp_path / "brewery_feed.parquet"))
    assert silver.rejected_rows_quarantine(spark, str(tmp_path)).count() == feed.count()
    counts = profile.field_completeness_profile(spark, str(tmp_path)).collect()
    assert len(counts) == 14 and all((r.n_null, r.n_distinct, r.max_len) == (0, 0, None) for r in counts)
