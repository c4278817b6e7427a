"""Silver and gold over the bronze record table, and the audits around them.

Silver holds one valid row per brewery id: invalid rows are dropped first, so
an older valid row outlives a newer invalid one, then the latest landing wins
(ingest_date, updated_at, landed_at, batch_id, page, pos). Gold counts silver
rows per type, state and country exactly as stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.text import is_present, nfkc_fold
from brewlake.operators.aggregate import count_by, preview
from brewlake.operators.clean import filter_audit, quarantine, require_fields
from brewlake.operators.dedup import dedup_audit, exact_copies, latest_per_key
from brewlake.schema import FEED_IDENTITY, FEED_ORDER, GOLD_DIMENSIONS, PARTITION_COLUMN, REQUIRED_FIELDS
from brewlake.session import materialize, new_work_dir
from brewlake.sources import layers, tables

log = logging.getLogger(__name__)


def with_partition_key(df: DataFrame, cols=("country", "state"), name: str = PARTITION_COLUMN, sep: str = "_") -> DataFrame:
    """Adds ``name`` = the ``cols`` joined by ``sep`` as stored; null if any part is null."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c))
    return df.withColumn(name, F.concat(*parts))


def silver_from_feed(feed: DataFrame, required=REQUIRED_FIELDS, key: str = "id", order=FEED_ORDER) -> DataFrame:
    """Valid rows, one per ``key`` (latest ``order`` wins), plus the location key."""
    return with_partition_key(latest_per_key(require_fields(feed, required), [key], order))


def gold_from_silver(silver: DataFrame, dims=GOLD_DIMENSIONS) -> DataFrame:
    return count_by(silver.select(*dims), dims)


def feed_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze record rows whose required fields are present and not blank, unchanged."""
    return require_fields(tables.feed(spark, data_dir))


def feed_silver_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over the bronze record table, as a lazy DataFrame (not written)."""
    return silver_from_feed(tables.feed(spark, data_dir))


def publish_feed_silver(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write silver partitioned by location, refusing an empty result, and read it back."""
    feed = tables.feed(spark, data_dir)
    silver = silver_from_feed(feed)
    layers.publish_partitioned(silver, path, PARTITION_COLUMN, nonempty_witness=require_fields(feed))
    return layers.read_back(spark, path, silver)


def feed_silver_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built from the bronze record table, published and read back from its Parquet folders."""
    return publish_feed_silver(spark, data_dir, new_work_dir(spark, "silver"))


def feed_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold counts over silver, published as one unpartitioned table and read back."""
    gold = gold_from_silver(feed_silver_frame(spark, data_dir))
    path = new_work_dir(spark, "gold")
    layers.publish(gold, path)
    return layers.read_back(spark, path, gold)


def conformed_gold(gold: DataFrame) -> DataFrame:
    """Gold groups whose type, state and country differ only in case or spacing, united into one.

    ``count`` sums the silver rows and ``n_merged`` counts the united groups. Each value shows its most frequent
    stored spelling, ties to the smallest in byte order: types and countries over all of silver, states within
    their country. A null type stays a group of its own. Texts are compared as :func:`~brewlake.functions.text.nfkc_fold`
    writes them, once per gold group rather than per brewery.
    """
    forms = {"brewery_type": "_type", "state": "_state", "country": "_country"}
    g = materialize(gold.select("*", *[nfkc_fold(c).alias(form) for c, form in forms.items()]))
    out = g.groupBy(*forms.values()).agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("n_merged"))
    for column, same in (("brewery_type", ["_type"]), ("state", ["_state", "_country"]), ("country", ["_country"])):
        spellings = g.groupBy(*same, column).agg(F.sum("count").alias("_n"))
        usual = spellings.groupBy(*same).agg(F.min(F.struct(-F.col("_n"), column))[column].alias(column))
        out = out.join(usual, same, "left")
    return out.select(*forms, "count", "n_merged")


def conformed_gold_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Gold counts with spellings united, replacing the table at ``path`` (default: a new one); silver stays as stored."""
    gold = conformed_gold(gold_from_silver(feed_silver_frame(spark, data_dir)))
    path = path or new_work_dir(spark, "conformed-gold")
    layers.publish(gold, path)
    return layers.read_back(spark, path, gold)


def filter_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after the required-field filter, with failures per field."""
    return filter_audit(tables.feed(spark, data_dir))


def rejection_reasons_by_day(spark: SparkSession, data_dir: str, required=REQUIRED_FIELDS) -> DataFrame:
    """Per landing day and required field, the rows where it is null or blank, counted in one pass."""
    feed = tables.feed(spark, data_dir)
    blank = {c: F.count_if(F.col(c).isNotNull() & ~is_present(c)).alias(f"{c}_blank") for c in required}
    days = feed.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"{c}_null") for c in required], *blank.values())
    fields = [F.struct(F.lit(c).alias("field"), "rows", F.col(f"{c}_null").alias("n_null"), F.col(f"{c}_blank").alias("n_blank")) for c in required]
    return days.select("ingest_date", F.inline(F.array(*fields))).withColumn(
        "rejected_pct", (F.col("n_null") + F.col("n_blank")).cast("double") * 100.0 / F.col("rows"))


def dedup_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows before and after one-per-id, exact copies and the largest id group."""
    return dedup_audit(require_fields(tables.feed(spark, data_dir)), "id", FEED_IDENTITY)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` valid rows by id and landing order: the same input always gives the same rows."""
    order = ["id", "ingest_date", "landed_at", "batch_id", "page", "pos"]
    return preview(feed_required_fields(spark, data_dir), n, order)


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing the required-field rule with their reasons, written beside silver and read back.

    The quarantine is written first, so it is complete even where no row is left for silver.
    """
    q = quarantine(tables.feed(spark, data_dir))
    root = new_work_dir(spark, "layers")
    layers.publish(q, f"{root}/quarantine")
    try:
        publish_feed_silver(spark, data_dir, f"{root}/silver")
    except layers.EmptyResultError:
        log.warning("every row is in quarantine; silver stays as it is")
    return layers.read_back(spark, f"{root}/quarantine", q)


def silver_partition_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location folder of the written silver table: rows, and countries and states sharing the key."""
    silver = feed_silver_latest(spark, data_dir)
    return silver.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("country").alias("n_countries"),
        F.count_distinct("state").alias("n_states"),
    )


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated bronze rows and how many copies of each were landed."""
    return exact_copies(tables.feed(spark, data_dir), [*FEED_IDENTITY, "id"])
