"""One catalogue out of several listings: merged breweries, and what each source lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.text import is_present
from brewlake.plans.matching import duplicate_clusters
from brewlake.plans.silver import feed_silver_frame
from brewlake.session import materialize
from brewlake.sources import tables

MERGED_FIELDS = ["name", "brewery_type", "address_1", "city", "state", "country", "postal_code", "phone", "website_url"]


def merge_members(members: DataFrame, cluster: str = "cluster_id") -> DataFrame:
    """One row per ``cluster``: each field from the newest member that has it, ties going to the smaller id.

    Coordinates are taken as a pair. Every choice is an aggregate that combines before the
    shuffle, so a cluster of any size never lies in one task as rows.
    """
    rank = F.struct(F.coalesce(-F.unix_micros("updated_at"), F.lit(2**63 - 1)), F.col("id"))
    placed = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    merged = members.groupBy(cluster).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("n_members"),
        *[F.min_by(c, F.when(is_present(c), rank)).alias(c) for c in MERGED_FIELDS],
        F.min_by(F.struct("longitude", "latitude"), F.when(placed, rank)).alias("_at"))
    return merged.select("id", "n_members", *MERGED_FIELDS, "_at.longitude", "_at.latitude")


def merged_brewery_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged record per real brewery, over the clusters of silver ids that are the same one."""
    silver = materialize(feed_silver_frame(spark, data_dir).select("id", "updated_at", *MERGED_FIELDS, "longitude", "latitude"))
    clusters = duplicate_clusters(silver, tables.pair_labels(spark, data_dir)).select("id", F.col("cluster_id").alias("_cluster"))
    members = silver.join(clusters, "id", "left").withColumn("cluster_id", F.coalesce("_cluster", "id"))
    return merge_members(members)


def source_pairs(listings: DataFrame) -> DataFrame:
    """Per pair of sources, the ids that both, or only one of them, list in their newest landing.

    Ids are first reduced to the set of sources that list them, and equal sets are counted, so
    pairs are formed from sets of sources and never from listings.
    """
    newest = listings.groupBy("source").agg(F.max("ingest_date").alias("ingest_date"))
    current = listings.join(newest, ["source", "ingest_date"]).filter(is_present("id"))
    sets = current.groupBy("id").agg(F.sort_array(F.collect_set("source")).alias("sources")).groupBy("sources").agg(F.count(F.lit(1)).alias("n"))

    def pairs(names):
        return F.flatten(F.transform(names, lambda a: F.transform(
            F.filter(names, lambda b: b > a), lambda b: F.struct(a.alias("source_a"), b.alias("source_b")))))

    sizes = materialize(sets.select("n", F.explode("sources").alias("source")).groupBy("source").agg(F.sum("n").alias("ids")))
    both = sets.select("n", F.inline(pairs(F.col("sources")))).groupBy("source_a", "source_b").agg(F.sum("n").alias("in_both"))
    every = newest.agg(F.sort_array(F.collect_set("source")).alias("sources")).select(F.inline(pairs(F.col("sources"))))
    counted = every.join(both, ["source_a", "source_b"], "left")
    for side in "ab":
        counted = counted.join(sizes.select(F.col("source").alias(f"source_{side}"), F.col("ids").alias(f"_{side}")), f"source_{side}", "left")
    ids_a, ids_b, shared = (F.coalesce(c, F.lit(0)) for c in ("_a", "_b", "in_both"))
    return counted.select("source_a", "source_b", ids_a.alias("ids_a"), ids_b.alias("ids_b"), shared.alias("in_both"),
                          (ids_a - shared).alias("only_a"), (ids_b - shared).alias("only_b"))


def cross_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of sources that serve one catalogue, how many breweries one lists and the other doesn't."""
    return source_pairs(tables.read_table(spark, data_dir, "source_listings").select("source", "ingest_date", "id"))
