"""History of the bronze record table against brute-force DuckDB SQL."""

import pytest
from pyspark.sql import functions as F
from brewlake.plans import history, silver
from tests.shuffled import shuffled_rows

CASES = [
    (history.silver_as_of_date, "silver_as_of_median_day"),
    (history.silver_upsert_merge, "feed_silver_latest"),
    (history.record_version_history, "record_version_history"),
    (history.type_transition_counts, "type_transition_counts"),
    (history.field_change_counts, "field_change_counts"),
    (history.snapshot_diff, "snapshot_diff"),
    (history.deleted_upstream_ids, "deleted_upstream_ids"),
    (history.late_record_versions, "late_record_versions"),
    (history.first_last_seen, "first_last_seen"),
    (history.daily_catalogue_growth, "daily_catalogue_growth"),
    (history.gold_by_snapshot_trend, "gold_by_snapshot_trend"),
    (history.validation_history, "validation_history"),
    (history.retention_by_snapshot, "retention_by_snapshot"),
    (history.gold_change_drivers, "gold_change_drivers"),
]


def test_repeated_merge_is_a_no_op(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/brewery_feed.parquet")
    days = sorted(r[0] for r in feed.select("ingest_date").distinct().collect())
    root = str(tmp_path / "silver")
    for d in days[:3]:
        history.upsert_day(spark, feed, root, d)
    once = history.upsert_day(spark, feed, root, days[2])
    want = silver.silver_from_feed(feed.filter(F.col("ingest_date") <= days[2]))
    assert once.exceptAll(want).count() == 0 and want.exceptAll(once).count() == 0


def test_versions_within_and_across_days(spark):
    from datetime import datetime
    from brewlake.schema import FEED_COLUMNS

    def row(i, name, day, t):
        # Made-up landing rows of one brewery; only the name and landing position change.
        d = dict.fromkeys(FEED_COLUMNS)
        d.update(id="b1", name=name, city="C", state="S", country="K", ingest_date=day,
                 updated_at=datetime(2024, 1, 1, t), landed_at=datetime(2024, 1, 1, t), batch_id=1, page=1, pos=i)
        return tuple(d[c] for c in FEED_COLUMNS)

    rows = [row(0, "A", "20240101", 1), row(1, "B", "20240101", 2), row(2, "A", "20240101", 3),
            row(3, "A", "20240102", 1), row(4, "A", "20240103", 1), row(5, "C", "20240103", 2),
            row(6, "C", "20240104", 1), row(6, "C", "20240104", 1)]
    schema = spark.read.parquet(f"{__import__('os').environ['TEST_DATA_DIR']}/sf0.001/brewery_feed.parquet").schema
    got = [(r.version, r.name, r.valid_from, r.valid_to, r.is_current)
           for r in history.version_history(spark.createDataFrame(rows, schema)).orderBy("version").collect()]
    assert got == [(1, "A", "20240101", "20240101", False), (2, "B", "20240101", "20240101", False),
                   (3, "A", "20240101", "20240103", False), (4, "C", "20240103", None, True)]


def landed_daily(spark, folder, ids=100, days=60):
    """Made-up landings: each brewery on each day, one in ten renamed on the fortieth. Returns the number of rows."""
    n, day = F.col("id") % ids, F.floor(F.col("id") / ids).cast("int")
    at = F.timestamp_seconds(F.col("id") + 1_700_000_000)
    rows = spark.range(ids * days).select(
        F.format_string("b%d", n).alias("id"), F.when((n % 10 == 0) & (day >= 39), "New").otherwise("Old").alias("name"),
        *[F.lit("x").alias(c) for c in history.TRACKED_FIELDS if c != "name"], at.alias("updated_at"),
        F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), day), "yyyyMMdd").alias("ingest_date"),
        day.cast("bigint").alias("batch_id"), F.lit(1).alias("page"), n.cast("int").alias("pos"), at.alias("landed_at"))
    rows.write.parquet(f"{folder}/brewery_feed.parquet")
    return ids * days


@pytest.mark.parametrize("fn,most", [
    (history.field_change_counts, 1.5), (history.record_version_history, 1.5), (history.type_transition_counts, 1.5),
    (history.snapshot_diff, 2.5)], ids=lambda x: getattr(x, "__name__", ""))
def test_unchanged_rows_are_not_shuffled_again(spark, tmp_path, fn, most):
    rows = landed_daily(spark, tmp_path)
    assert rows <= shuffled_rows(fn, str(tmp_path), str(tmp_path / "work")) <= most * rows


def test_versions_of_random_histories(spark):
    from datetime import datetime
    from random import Random

    # Made-up histories over four months: several rows a day, returning values, nulls and months without a landing.
    rng, rows, want = Random(7), [], []
    for i in range(40):
        days = sorted(rng.choices([f"2024{m:02d}{d:02d}" for m in (1, 2, 4, 5) for d in (1, 9, 28)], k=rng.randint(1, 14)))
        versions, last = [], None
        for pos, day in enumerate(days):
            now = (rng.choice("AB"), rng.choice([None, "1", "1", "1"]))
            if now != last:
                versions.append((now, day, last))
            last = now
            rows.append((f"b{i}", now[0], now[1], day, pos))
        ends = [v[1] for v in versions[1:]] + [None]
        want += [(f"b{i}", k, *now, day, end, end is None, before)
                 for k, ((now, day, before), end) in enumerate(zip(versions, ends, strict=True), 1)]
    at, rest = F.lit(datetime(2024, 1, 1)), [c for c in history.TRACKED_FIELDS if c not in ("name", "phone")]
    feed = spark.createDataFrame(rows, "id string, name string, phone string, ingest_date string, pos int").select(
        "*", *[F.lit("x").alias(c) for c in rest], at.alias("updated_at"), at.alias("landed_at"),
        F.lit(1).alias("batch_id"), F.lit(1).alias("page"))
    got = [(r.id, r.version, r.name, r.phone, r.valid_from, r.valid_to, r.is_current, r.previous and (r.previous.name, r.previous.phone))
           for r in history.version_history(feed, with_previous=True).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_snapshot_diff_over_a_day_without_valid_rows(spark, tmp_path):
    from datetime import datetime

    # Made-up landings; the third day holds only a row without a name.
    rows = [("a", "A", "20240130"), ("b", "B", "20240130"), ("a", "A", "20240201"), ("b", "C", "20240201"), ("c", "C", "20240201"),
            ("a", None, "20240203"), ("a", "A", "20240204"), ("c", "D", "20240204")]
    at = F.lit(datetime(2024, 1, 1))
    spark.createDataFrame(rows, "id string, name string, ingest_date string").select(
        "*", *[F.lit("x").alias(c) for c in history.TRACKED_FIELDS if c != "name"], at.alias("updated_at"), at.alias("landed_at"),
        F.lit(1).alias("batch_id"), F.lit(1).alias("page"), F.lit(1).alias("pos")).write.parquet(f"{tmp_path}/brewery_feed.parquet")
    got = history.snapshot_diff(spark, str(tmp_path)).orderBy("ingest_date", "id").collect()
    assert [tuple(r) for r in got] == [
        ("20240201", "20240130", "b", "changed", ["name"]), ("20240201", "20240130", "c", "added", []),
        ("20240203", "20240201", "a", "removed", []), ("20240203", "20240201", "b", "removed", []),
        ("20240203", "20240201", "c", "removed", []),
        ("20240204", "20240203", "a", "added", []), ("20240204", "20240203", "c", "added", [])]
