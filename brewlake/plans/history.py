"""History of the bronze record table: silver as of a day, merges, versions and daily trends.

Per-day results never recompute silver once per day. Each id's latest valid
row per landing day defines the interval during which it is the id's silver
row; per-day counts then come from +1/-1 events at interval ends, aggregated
per key and day before any window runs, so a hot key never holds more rows
than there are landing days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.functions.text import all_present
from brewlake.operators.clean import require_fields
from brewlake.operators.dedup import latest_per_key
from brewlake.plans.silver import silver_from_feed, with_partition_key
from brewlake.schema import FEED_ORDER, GOLD_DIMENSIONS, PARTITION_COLUMN, REQUIRED_FIELDS, TRACKED_FIELDS
from brewlake.session import materialize, new_work_dir
from brewlake.sources import tables, versioned


def _day_bounds(feed: DataFrame):
    """Distinct landing days of the table (a small, calendar-bounded list)."""
    return feed.select("ingest_date").distinct()


def median_landing_day(feed: DataFrame) -> str:
    """The lower middle of the distinct landing days: a data-derived as-of day.
    Landing days are bounded by the calendar, so their list is small."""
    days = feed.select("ingest_date").distinct().agg(F.sort_array(F.collect_list("ingest_date")).alias("d"))
    return days.select(F.element_at("d", ((F.size("d") + 1) / 2).cast("int"))).first()[0]


def silver_as_of(feed: DataFrame, day: str) -> DataFrame:
    """Silver as it stood right after landing day ``day``: later landings have no effect.
    The day filter is pushed into the Parquet scan."""
    return silver_from_feed(feed.filter(F.col("ingest_date") <= day))


def silver_as_of_date(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Silver reconstructed as of ``day`` (default: the median landing day of the table)."""
    feed = tables.feed(spark, data_dir)
    return silver_as_of(feed, day or median_landing_day(feed))


def merge_latest(existing: DataFrame, update: DataFrame, key: str = "id", order=FEED_ORDER) -> DataFrame:
    """Upsert ``update`` into ``existing`` by ``key``: the later row by ``order`` wins, ids absent
    from the update stay. Merging the same update twice changes nothing."""
    return latest_per_key(existing.unionByName(update), [key], order)


def upsert_day(spark: SparkSession, feed: DataFrame, table_root: str, day: str) -> DataFrame:
    """Merge landing day ``day`` of ``feed`` into the stored silver table at ``table_root``."""
    update = silver_from_feed(feed.filter(F.col("ingest_date") == day))
    existing = versioned.read_current(spark, table_root, update)
    merged = update if existing is None else merge_latest(existing, update)
    version = versioned.commit(merged, table_root, PARTITION_COLUMN)
    return versioned.read_back(spark, f"{table_root}/{version}", update)


def silver_upsert_merge(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Store silver of the days before ``day`` (default: the newest), then merge ``day`` into it."""
    feed = tables.feed(spark, data_dir)
    day = day or feed.agg(F.max("ingest_date")).first()[0]
    root = new_work_dir(spark, "silver-merge")
    versioned.commit(silver_from_feed(feed.filter(F.col("ingest_date") < day)), root, PARTITION_COLUMN)
    return upsert_day(spark, feed, root, day)


def _same_tracked(a, b):
    """Null-safe equality of the tracked attributes of two structs."""
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in TRACKED_FIELDS])


def version_history(feed: DataFrame, with_previous: bool = False) -> DataFrame:
    """One row per version of each id: a new version starts wherever the tracked
    attributes differ from the previous valid row (null equals null).

    ``with_previous`` adds a struct ``previous`` with the tracked attributes of
    the version before, null for an id's first.

    All rows are shuffled once, by id and landing month. Most days land a
    brewery unchanged, so only the rows that differ from the one before them in
    their month, and each month's first, go on. Months are then compared through
    one summary row each, which also numbers the versions. No window spans all
    rows of an id: a very frequent one is spread over its months.
    """
    rows = require_fields(feed).select("id", *TRACKED_FIELDS, *FEED_ORDER, F.substring("ingest_date", 1, 6).alias("_month"))
    attrs = F.struct(*TRACKED_FIELDS)
    w = Window.partitionBy("id", "_month").orderBy(*FEED_ORDER)
    whole_month = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Field by field: Spark would build a struct given to lag() before the shuffle and ship the attributes twice.
    was = F.struct(*[F.lag(c).over(w).alias(c) for c in TRACKED_FIELDS])
    changes = rows.withColumn("_was", F.when(F.row_number().over(w) > 1, was))
    changes = changes.filter(F.col("_was").isNull() | ~_same_tracked(attrs, F.col("_was")))
    first = F.col("_r") == 1
    changes = changes.select(
        "id", "_month", "ingest_date", *TRACKED_FIELDS, "_was", F.row_number().over(w).alias("_r"),
        F.lead("ingest_date").over(w).alias("_next_day"), F.count(F.lit(1)).over(whole_month).alias("_n"),
        F.last(attrs).over(whole_month).alias("_last"))
    changes = materialize(changes.withColumn("_last", F.when(first, F.col("_last"))))
    by_month = Window.partitionBy("id").orderBy("_month")
    months = changes.filter(first).withColumn("_before", F.lag("_last").over(by_month))
    months = months.withColumn("_differs", F.col("_before").isNull() | ~_same_tracked(attrs, F.col("_before")))
    months = months.withColumn("_starts", F.col("_n") - F.when(F.col("_differs"), 0).otherwise(1))
    months = months.withColumn("_earlier", F.coalesce(F.sum("_starts").over(by_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    later = Window.partitionBy("id").orderBy(F.col("_month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    first_start = F.when(F.col("_differs"), F.col("ingest_date")).otherwise(F.col("_next_day"))
    months = months.withColumn("_next_month_day", F.min(first_start).over(later)).filter(F.col("_starts") > 0)
    months = months.select("id", "_month", "_before", "_differs", "_earlier", "_next_month_day")
    starts = changes.join(months, ["id", "_month"]).filter(~first | F.col("_differs"))
    out = starts.select(
        "id", (F.col("_earlier") + F.col("_r") - F.when(F.col("_differs"), 0).otherwise(1)).cast("int").alias("version"),
        *TRACKED_FIELDS, F.col("ingest_date").alias("valid_from"), F.coalesce("_next_day", "_next_month_day").alias("valid_to"),
        *([F.coalesce("_was", "_before").alias("previous")] if with_previous else []))
    return out.withColumn("is_current", F.col("valid_to").isNull())


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brewery id, its distinct versions with validity intervals (slowly changing dimension)."""
    return version_history(tables.feed(spark, data_dir))


def _version_pairs(feed: DataFrame) -> DataFrame:
    """Each version that has one before it, with that one's attributes in ``previous``."""
    return version_history(feed, with_previous=True).filter(F.col("previous").isNotNull())


def type_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How breweries move between types from one version to the next."""
    pairs = _version_pairs(tables.feed(spark, data_dir))
    moved = pairs.filter(~F.col("brewery_type").eqNullSafe(F.col("previous.brewery_type")))
    return moved.groupBy(F.col("previous.brewery_type").alias("from_type"), F.col("brewery_type").alias("to_type")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("id").alias("breweries"))


def field_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked field: changes between consecutive versions, breweries affected, changes to null."""
    pairs = _version_pairs(tables.feed(spark, data_dir))
    per_field = [
        F.struct(F.lit(c).alias("field"), (~F.col(c).eqNullSafe(F.col("previous")[c])).alias("changed"),
                 F.col(c).isNull().alias("is_null"))
        for c in TRACKED_FIELDS
    ]
    long = pairs.select("id", F.inline(F.array(*per_field))).filter("changed")
    counts = long.groupBy("field").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("id").alias("breweries"),
        F.count_if("is_null").alias("to_null"))
    fields = pairs.sparkSession.createDataFrame([(c,) for c in TRACKED_FIELDS], "field string")
    return fields.join(counts, "field", "left").select(
        "field", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("changes", "breweries", "to_null")])


def day_snapshots(feed: DataFrame) -> DataFrame:
    """Per landing day, its valid rows one per id (latest within the day)."""
    return latest_per_key(require_fields(feed), ["ingest_date", "id"], [c for c in FEED_ORDER if c != "ingest_date"])


def _consecutive_days(days: DataFrame, col: str = "ingest_date") -> DataFrame:
    """(day, prev_day) for each distinct day; a small table with one row per landing day."""
    w = Window.orderBy(col)
    return days.select(col, F.lag(col).over(w).alias("prev_date"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids added, removed and changed between consecutive landing days.

    Each row of a day's snapshot is compared with its id's snapshot rows before
    and after it, at most one per landing day. It was added if the one before is
    not of the previous landing day, and is removed on the next landing day if
    the one after is not of that day.
    """
    feed = tables.feed(spark, data_dir)
    snaps = day_snapshots(feed).select("ingest_date", "id", *TRACKED_FIELDS)
    w = Window.partitionBy("id").orderBy("ingest_date")
    snaps = snaps.select("*", F.lag("ingest_date").over(w).alias("_seen_before"), F.lead("ingest_date").over(w).alias("_seen_next"),
                         *[F.lag(c).over(w).alias("_prev_" + c) for c in TRACKED_FIELDS])
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_prev_" + c)), F.lit(c)) for c in TRACKED_FIELDS]),
                       lambda x: x.isNotNull())
    days = _consecutive_days(_day_bounds(feed))
    days = days.withColumn("_next_date", F.lead("ingest_date").over(Window.orderBy("ingest_date")))
    # One row per landing day: bounded by the calendar, not by the data.
    rows = snaps.withColumn("_changed", changed).join(F.broadcast(days), "ingest_date")
    kept, stays = F.col("_seen_before").eqNullSafe(F.col("prev_date")), F.col("_seen_next").eqNullSafe(F.col("_next_date"))
    none = F.array().cast("array<string>")

    def event(day, prev_day, status, fields):
        return F.struct(F.col(day).alias("ingest_date"), F.col(prev_day).alias("prev_date"), "id",
                        F.lit(status).alias("status"), fields.alias("changed_fields"))

    events = F.array(
        F.when(F.col("prev_date").isNotNull() & ~kept, event("ingest_date", "prev_date", "added", none)),
        F.when(F.col("prev_date").isNotNull() & kept & (F.size("_changed") > 0), event("ingest_date", "prev_date", "changed", F.col("_changed"))),
        F.when(F.col("_next_date").isNotNull() & ~stays, event("_next_date", "ingest_date", "removed", none)))
    return rows.select(F.inline(F.filter(events, lambda x: x.isNotNull())))


def deleted_upstream_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver breweries missing from the latest landing, with days since they were last seen."""
    feed = tables.feed(spark, data_dir)
    latest = feed.agg(F.max("ingest_date")).first()[0]
    silver = silver_from_feed(feed)
    on_latest = feed.filter(F.col("ingest_date") == latest).select("id").filter(F.col("id").isNotNull())
    gone = silver.join(on_latest, "id", "left_anti")
    return gone.select(
        "id", "name", "state", "country", F.col("ingest_date").alias("last_seen"),
        F.datediff(F.to_date(F.lit(latest), "yyyyMMdd"), F.to_date("ingest_date", "yyyyMMdd")).cast("int").alias("days_missing"))


def late_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows older than a version of the same id landed on an earlier day."""
    feed = tables.feed(spark, data_dir).filter(F.col("id").isNotNull())
    rows = feed.select("id", "ingest_date", "batch_id", "page", "pos", "updated_at").distinct()
    per_day = rows.groupBy("id", "ingest_date").agg(F.max("updated_at").alias("_day_max"))
    w = Window.partitionBy("id").orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_day.select("id", "ingest_date", F.max("_day_max").over(w).alias("newest_seen"))
    stale = rows.join(seen, ["id", "ingest_date"]).filter(F.col("updated_at") < F.col("newest_seen"))
    return stale.select(
        "id", "ingest_date", "batch_id", "page", "pos", "updated_at", "newest_seen",
        ((F.unix_micros("newest_seen") - F.unix_micros("updated_at")) / 1_000_000).cast("bigint").alias("lag_seconds"))


def first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: first and last landing day, landings, rows, and whether any row was valid."""
    feed = tables.feed(spark, data_dir).filter(F.col("id").isNotNull())
    per_day = feed.groupBy("id", "ingest_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(all_present(REQUIRED_FIELDS)).alias("_valid"))
    return per_day.groupBy("id").agg(
        F.min("ingest_date").alias("first_seen"), F.max("ingest_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_landings"), F.sum("_rows").cast("bigint").alias("n_rows"),
        F.max("_valid").alias("ever_valid"))


def _running(df: DataFrame, col: str, name: str, order: str = "ingest_date") -> DataFrame:
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.coalesce(F.sum(col).over(w), F.lit(0)).cast("bigint"))


def daily_catalogue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: ids landed, new ids, ids gone since the previous day, running distinct total."""
    feed = tables.feed(spark, data_dir)
    day_ids = materialize(require_fields(feed).select("ingest_date", "id").distinct())
    days = _consecutive_days(day_ids.select("ingest_date").distinct())
    landed = day_ids.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("landed_ids"))
    new = day_ids.groupBy("id").agg(F.min("ingest_date").alias("ingest_date")).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("new_ids"))
    nxt = days.filter(F.col("prev_date").isNotNull()).select(F.col("prev_date").alias("ingest_date"), F.col("ingest_date").alias("_next"))
    # One row per landing day: bounded by the calendar, not by the data.
    carried = day_ids.join(F.broadcast(nxt), "ingest_date")
    gone = carried.join(day_ids.withColumnRenamed("ingest_date", "_next"), ["_next", "id"], "left_anti") \
        .groupBy(F.col("_next").alias("ingest_date")).agg(F.count(F.lit(1)).alias("gone_ids"))
    out = days.join(landed, "ingest_date", "left").join(new, "ingest_date", "left").join(gone, "ingest_date", "left")
    out = out.select("ingest_date", F.coalesce("landed_ids", F.lit(0)).cast("bigint").alias("landed_ids"),
                     F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"),
                     F.coalesce("gone_ids", F.lit(0)).cast("bigint").alias("gone_ids"))
    out = _running(out, "new_ids", "cumulative_ids")
    return out.select("ingest_date", "landed_ids", "new_ids", "cumulative_ids", "gone_ids")


def gold_by_snapshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold counts of each landing day's own snapshot, with each group's share of that day."""
    snaps = day_snapshots(tables.feed(spark, data_dir))
    g = snaps.groupBy("ingest_date", *GOLD_DIMENSIONS).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("ingest_date"))
    return g.withColumn("share_pct", F.col("count").cast("double") * 100.0 / total.cast("double"))


def _silver_intervals(feed: DataFrame) -> DataFrame:
    """Per id and landing day with a valid row: the row silver would hold from that day
    until the id's next such day (exclusive, null when open)."""
    snaps = day_snapshots(feed).select("id", "ingest_date", *GOLD_DIMENSIONS)
    snaps = with_partition_key(snaps)
    w = Window.partitionBy("id").orderBy("ingest_date")
    return snaps.withColumn("_until", F.lead("ingest_date").over(w))


def _active_keys_per_day(intervals: DataFrame, keys, days: DataFrame, name: str) -> DataFrame:
    """For each day, how many distinct ``keys`` values some id's silver row holds that day."""
    starts = intervals.select(*keys, F.col("ingest_date").alias("_day"), F.lit(1).alias("_d"))
    ends = intervals.filter(F.col("_until").isNotNull()).select(*keys, F.col("_until").alias("_day"), F.lit(-1).alias("_d"))
    per_key_day = starts.unionByName(ends).groupBy(*keys, "_day").agg(F.sum("_d").alias("_d"))
    w = Window.partitionBy(*keys).orderBy("_day")
    runs = per_key_day.withColumn("_live", F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.withColumn("_was", F.coalesce(F.lag("_live").over(w), F.lit(0)))
    flips = runs.select("_day", (F.when((F.col("_was") == 0) & (F.col("_live") > 0), 1)
                                  .when((F.col("_was") > 0) & (F.col("_live") == 0), -1).otherwise(0)).alias("_flip"))
    per_day = flips.groupBy(F.col("_day").alias("ingest_date")).agg(F.sum("_flip").alias("_flip"))
    out = days.join(per_day, "ingest_date", "left")
    return _running(out, "_flip", name).drop("_flip")


def validation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation report as it would have read after each landing day."""
    feed = tables.feed(spark, data_dir)
    days = _day_bounds(feed)
    bronze = _running(days.join(feed.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("_rows")), "ingest_date", "left"),
                      "_rows", "bronze_records").drop("_rows")
    intervals = materialize(_silver_intervals(feed))
    firsts = intervals.groupBy("id").agg(F.min("ingest_date").alias("ingest_date")).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("_new"))
    silver = _running(days.join(firsts, "ingest_date", "left"), "_new", "silver_records").drop("_new")
    parts = _active_keys_per_day(intervals, [PARTITION_COLUMN], days, "silver_partitions")
    gold = _active_keys_per_day(intervals, GOLD_DIMENSIONS, days, "gold_records")
    out = bronze.join(silver, "ingest_date").join(parts, "ingest_date").join(gold, "ingest_date")
    return out.select(
        "ingest_date", "bronze_records", "silver_records", "silver_partitions", "gold_records",
        F.try_divide(F.col("silver_records").cast("double") * 100.0, F.col("bronze_records").cast("double")).alias("retention_pct"),
        ((F.col("bronze_records") > 0) & (F.col("silver_records") > 0) & (F.col("gold_records") > 0)).alias("validation_passed"))


def retention_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day, silver-to-bronze retention over all history landed so far."""
    feed = tables.feed(spark, data_dir)
    days = _day_bounds(feed)
    rows = feed.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("_rows"))
    firsts = require_fields(feed).groupBy("id").agg(F.min("ingest_date").alias("ingest_date")) \
        .groupBy("ingest_date").agg(F.count(F.lit(1)).alias("_new"))
    out = days.join(rows, "ingest_date", "left").join(firsts, "ingest_date", "left")
    out = _running(_running(out, "_rows", "bronze_rows"), "_new", "silver_rows")
    return out.select("ingest_date", "bronze_rows", "silver_rows",
                      (F.col("silver_rows").cast("double") * 100.0 / F.col("bronze_rows").cast("double")).alias("retention_pct"))


def gold_changes(feed: DataFrame) -> DataFrame:
    """Per landing day and gold group that any id entered or left: the counts around the day, and why they differ.

    An id's silver row changes only on days that land a valid row of it, so each such row is compared with
    the id's previous one. Counts before a day sum the changes of earlier days, one row per group and day.
    """
    w = Window.partitionBy("id").orderBy("ingest_date")
    group, was = F.struct(*GOLD_DIMENSIONS), F.col("_was")
    steps = day_snapshots(feed).select("ingest_date", group.alias("_is"), F.lag(group).over(w).alias("_was"))
    new, place = was.isNull(), ["state", "country"]
    retyped = reduce(lambda x, y: x & y, [F.col("_is")[c].eqNullSafe(was[c]) for c in place])
    entered = F.when(new, "n_new").when(retyped, "retyped_in").otherwise("moved_in")
    left = F.when(retyped, "retyped_out").otherwise("moved_out")
    ends = F.array(F.struct(F.col("_is").alias("group"), entered.alias("why")), F.struct(was.alias("group"), F.when(~new, left).alias("why")))
    moves = steps.filter(new | ~F.col("_is").eqNullSafe(was)).select("ingest_date", F.inline(ends)).filter("why is not null")
    reasons = ["n_new", "retyped_in", "retyped_out", "moved_in", "moved_out"]
    per_day = moves.groupBy("ingest_date", *[F.col("group")[c].alias(c) for c in GOLD_DIMENSIONS]).agg(
        *[F.count_if(F.col("why") == r).alias(r) for r in reasons])
    net = F.col("n_new") + F.col("retyped_in") - F.col("retyped_out") + F.col("moved_in") - F.col("moved_out")
    so_far = F.sum(net).over(Window.partitionBy(*GOLD_DIMENSIONS).orderBy("ingest_date"))
    return per_day.select("ingest_date", *GOLD_DIMENSIONS, (so_far - net).alias("count_before"), so_far.alias("count_after"), *reasons)


def gold_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why gold counts changed from one landing day to the next: new breweries, changes of type, or moves."""
    return gold_changes(tables.feed(spark, data_dir))
