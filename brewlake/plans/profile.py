"""Profiles of silver: field completeness, coordinates, conflicts, rollups, shares and shared contacts.

All of them start from silver over the bronze record table (one valid row per
brewery id). Per-group windows run over aggregated tables (one row per
country and type, or per city), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.functions.text import (
    case_fold, code_shape, digits_only, has_other_outer_space, is_present, nfc_fold, space_trim,
    strip_white_space, url_host,
)
from brewlake.operators.aggregate import count_by, lower_median_by, rollup_counts, share_within
from brewlake.plans.silver import feed_silver_frame
from brewlake.schema import FEED_TEXT_COLUMNS
from brewlake.session import materialize
from brewlake.sources import tables

# Degrees a coordinate may sit from its location's reference point.
COORD_TOLERANCE = 5.0


def field_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column of silver: nulls, blanks, stray outer white space, distinct values, lengths."""
    return completeness(feed_silver_frame(spark, data_dir).select(*FEED_TEXT_COLUMNS))


def completeness(silver: DataFrame) -> DataFrame:
    """One row per column of ``silver``, all of text; without rows the counts are 0 and the lengths null."""
    long = silver.unpivot([], silver.columns, "column", "v")
    v = F.col("v")
    counts = long.groupBy("column").agg(
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(v.isNotNull() & ~is_present(v)).alias("n_blank"),
        F.count_if(v.isNotNull() & has_other_outer_space(v)).alias("n_other_space"),
        F.count_distinct(v).alias("n_distinct"),
        F.min(F.length(v)).cast("int").alias("min_len"),
        F.max(F.length(v)).cast("int").alias("max_len"),
    )
    columns = silver.sparkSession.createDataFrame([(c,) for c in silver.columns], "column string")
    return columns.join(counts, "column", "left").fillna(0, ["n_null", "n_blank", "n_other_space", "n_distinct"])


def location_reference(silver: DataFrame) -> DataFrame:
    """Per (country, state): exact lower medians of latitude and longitude over usable
    coordinates, in memory bounded per location even for a very large one."""
    usable = silver.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                           & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    keys = ["country", "state"]
    lat = lower_median_by(usable, keys, "latitude", "_ref_lat")
    lon = lower_median_by(usable, keys, "longitude", "_ref_lon")
    return lat.join(lon, keys)


def coordinate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver breweries whose coordinates are missing, zero, out of range, swapped or far from their state."""
    silver = materialize(feed_silver_frame(spark, data_dir).select("id", "country", "state", "latitude", "longitude"))
    ref = location_reference(silver)
    j = silver.join(ref, ["country", "state"], "left")
    lat, lon, rlat, rlon = F.col("latitude"), F.col("longitude"), F.col("_ref_lat"), F.col("_ref_lon")
    tol = COORD_TOLERANCE
    far = (F.abs(lat - rlat) > tol) | (F.abs(lon - rlon) > tol)
    swapped = far & (F.abs(lat - rlon) <= tol) & (F.abs(lon - rlat) <= tol)
    issue = (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
        .when((lat == 0) & (lon == 0), F.lit("zero"))
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range"))
        .when(swapped, F.lit("swapped"))
        .when(far, F.lit("far"))
    )
    out = j.select("id", "country", "state", "latitude", "longitude", issue.alias("issue"))
    return out.filter(F.col("issue").isNotNull())


def state_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver breweries whose state_province disagrees with state beyond case and outer spaces."""
    silver = feed_silver_frame(spark, data_dir).select("id", "country", "state", "state_province")
    sp, st = space_trim("state_province"), space_trim("state")
    cand = silver.filter(F.col("state_province").isNotNull() & (sp != st))
    conflict = cand.filter(case_fold(sp) != case_fold(st))
    kind = F.when(F.length(sp) <= 3, F.lit("code")).otherwise(F.lit("name"))
    return conflict.select("id", "country", "state", "state_province", kind.alias("kind"))


def whitespace_variant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that differ only by outer white space or letter case."""
    feed = tables.feed(spark, data_dir).filter(is_present("id")).select("id")
    per_raw = feed.groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
    per_raw = per_raw.withColumn("norm_id", F.lower(strip_white_space("id")))
    g = per_raw.groupBy("norm_id").agg(
        F.sort_array(F.collect_list("id")).alias("variants"), F.sum("_rows").cast("bigint").alias("rows"))
    return g.filter(F.size("variants") >= 2)


def brewery_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver counts by country, state and type with subtotals and a grand total."""
    return rollup_counts(feed_silver_frame(spark, data_dir).select("country", "state", "brewery_type"),
                         ["country", "state", "brewery_type"])


def type_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type's share of silver breweries within its country, densely ranked by count."""
    c = count_by(feed_silver_frame(spark, data_dir).select("country", "brewery_type"), ["country", "brewery_type"])
    c = share_within(c, "count", ["country"])
    w = Window.partitionBy("country").orderBy(F.col("count").desc())
    return c.withColumn("rank", F.dense_rank().over(w).cast("int"))


def top_cities_by_breweries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` cities with most silver breweries per country, keeping every city tied at place ``k``."""
    s = feed_silver_frame(spark, data_dir).select("country", "city").filter(F.col("city").isNotNull())
    c = count_by(s, ["country", "city"])
    w = Window.partitionBy("country").orderBy(F.col("count").desc())
    return c.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= k)


def website_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver breweries per website host: chains and shared sites."""
    s = feed_silver_frame(spark, data_dir).select("id", "country", url_host("website_url").alias("host"))
    return s.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("breweries"), F.count_distinct("country").alias("countries"),
        F.min("id").alias("example_id"))


def shared_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers (digits only) held by more than one silver brewery."""
    s = feed_silver_frame(spark, data_dir).select("id", digits_only("phone").alias("phone")).filter(F.col("phone") != "")
    g = s.groupBy("phone").agg(F.count(F.lit(1)).alias("n_ids"), F.sort_array(F.collect_list("id")).alias("ids"))
    return g.filter(F.col("n_ids") >= 2)


def postal_code_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal code formats per country (digits as 9, letters as A) with shares and an example."""
    s = feed_silver_frame(spark, data_dir).select("country", "postal_code", code_shape("postal_code").alias("shape"))
    g = s.groupBy("country", "shape").agg(F.count(F.lit(1)).alias("n"), F.min("postal_code").alias("example"))
    return share_within(g, "n", ["country"]).select("country", "shape", "n", "share_pct", "example")


def name_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id, how many spellings of its name were landed and whether they differ beyond case and spacing."""
    feed = tables.feed(spark, data_dir).filter(F.col("id").isNotNull() & F.col("name").isNotNull())
    pairs = feed.select("id", "name").distinct()
    multi = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("n_names")).filter(F.col("n_names") >= 2)
    named = pairs.join(multi.select("id"), "id", "left_semi").withColumn("_norm", nfc_fold("name"))
    g = named.groupBy("id").agg(F.count(F.lit(1)).alias("n_names"), F.count_distinct("_norm").alias("n_normal"))
    return g.withColumn("only_cosmetic", F.col("n_normal") == 1)
