"""Duplicate breweries: candidate pairs, reviewer agreement, clusters and a learned pair classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.functions.text import digits_only, nfkc_fold, url_host
from brewlake.operators.components import connected_components
from brewlake.plans.silver import feed_silver_frame
from brewlake.session import materialize
from brewlake.sources import tables


def unordered(df: DataFrame, a: str = "id_a", b: str = "id_b") -> DataFrame:
    """Put each pair in byte order: id_a < id_b."""
    return df.withColumn("_a", F.least(a, b)).withColumn("_b", F.greatest(a, b)) \
        .drop(a, b).withColumnRenamed("_a", a).withColumnRenamed("_b", b)


def latest_labels(labels: DataFrame) -> DataFrame:
    """Per unordered pair, the judgement of its latest label (greatest labeled_at, then label_id)."""
    p = unordered(labels)
    return p.groupBy("id_a", "id_b").agg(
        F.max_by("same", F.struct("labeled_at", "label_id")).alias("same"),
        F.count(F.lit(1)).alias("n_labels"), F.count_if("same").alias("n_same"))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer agreement on pairs labelled more than once."""
    l = latest_labels(tables.pair_labels(spark, data_dir)).filter(F.col("n_labels") >= 2)
    return l.select("id_a", "id_b", "n_labels", "n_same",
                    ((F.col("n_same") == 0) | (F.col("n_same") == F.col("n_labels"))).alias("agree"),
                    F.col("same").alias("latest_same"))


def _normalised(silver: DataFrame) -> DataFrame:
    s = silver.select("id", "name", "city", "country", "state").filter(F.col("name").isNotNull() & F.col("city").isNotNull())
    return s.select("id", "country", "state", nfkc_fold("name").alias("norm_name"), nfkc_fold("city").alias("norm_city"))


def name_city_candidates(silver: DataFrame) -> DataFrame:
    """Pairs of silver ids sharing normalised name and city, country and state (id_a < id_b)."""
    n = _normalised(silver)
    key = ["norm_name", "norm_city", "country", "state"]
    a = n.select(F.col("id").alias("id_a"), *key)
    b = n.select(F.col("id").alias("id_b"), *key)
    return a.join(b, key).filter(F.col("id_a") < F.col("id_b")).select("id_a", "id_b", *key)


def name_city_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate duplicates: different silver ids with the same normalised name in the same place."""
    return name_city_candidates(feed_silver_frame(spark, data_dir))


def duplicate_clusters(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Silver ids grouped into clusters by candidate and confirmed pairs, transitively.

    A name-and-city group contributes a star of edges to its smallest id, which
    connects the group with one edge per member instead of every pair.
    """
    n = _normalised(silver)
    key = ["norm_name", "norm_city", "country", "state"]
    hub = n.groupBy(*key).agg(F.min("id").alias("_hub"), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    star = n.join(hub, key).select(F.col("id").alias("src"), F.col("_hub").alias("dst"))
    ids = silver.select("id")
    same = latest_labels(labels).filter("same")
    same = same.join(ids.withColumnRenamed("id", "id_a"), "id_a", "left_semi").join(ids.withColumnRenamed("id", "id_b"), "id_b", "left_semi")
    edges = star.unionByName(same.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst")))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("cluster_id"), "cluster_size")


def duplicate_brewery_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of silver ids that are one real brewery, following candidate and reviewed pairs."""
    silver = materialize(feed_silver_frame(spark, data_dir).select("id", "name", "city", "country", "state"))
    return duplicate_clusters(silver, tables.pair_labels(spark, data_dir))


FEATURES = ["name_sim", "name_overlap", "same_city", "same_state", "same_country", "same_postal",
            "same_phone", "same_host", "same_street", "same_type", "close"]


def pair_features(pairs: DataFrame, silver: DataFrame) -> DataFrame:
    """Symmetric similarity features of (id_a, id_b) pairs from their silver rows."""
    s = silver.select(
        "id", nfkc_fold("name").alias("n"), nfkc_fold("city").alias("c"), "state", "country", "postal_code",
        digits_only("phone").alias("ph"), url_host("website_url").alias("h"), nfkc_fold("address_1").alias("st"),
        "brewery_type", "latitude", "longitude")
    a = s.select(*[F.col(c).alias(c + "_a") for c in s.columns])
    b = s.select(*[F.col(c).alias(c + "_b") for c in s.columns])
    j = pairs.join(a, pairs.id_a == a.id_a).drop(a.id_a).join(b, pairs.id_b == b.id_b).drop(b.id_b)

    def eq(x):
        return F.coalesce((F.col(x + "_a") == F.col(x + "_b")) & (F.col(x + "_a") != ""), F.lit(False)).cast("double")

    longest = F.greatest(F.length("n_a"), F.length("n_b"), F.lit(1))
    ta, tb = F.split("n_a", " "), F.split("n_b", " ")
    overlap = F.size(F.array_intersect(ta, tb)) / F.greatest(F.size(F.array_union(ta, tb)), F.lit(1))
    dist = F.abs(F.col("latitude_a") - F.col("latitude_b")) + F.abs(F.col("longitude_a") - F.col("longitude_b"))
    return j.select(
        "*",
        F.coalesce(1.0 - F.levenshtein("n_a", "n_b") / longest, F.lit(0.0)).alias("name_sim"),
        F.coalesce(overlap, F.lit(0.0)).cast("double").alias("name_overlap"),
        eq("c").alias("same_city"), eq("state").alias("same_state"), eq("country").alias("same_country"),
        eq("postal_code").alias("same_postal"), eq("ph").alias("same_phone"), eq("h").alias("same_host"),
        eq("st").alias("same_street"), eq("brewery_type").alias("same_type"),
        F.coalesce((dist < 0.01).cast("double"), F.lit(0.0)).alias("close"),
    )


def in_test_split(col: str = "id_a"):
    """Held-out pairs: the smaller id ends in hex digit 0, 1 or 2."""
    return F.lower(F.substring(F.col(col), -1, 1)).isin("0", "1", "2")


def classify_pairs(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a logistic regression on training pairs and score every labelled silver pair."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    ids = silver.select("id")
    lab = latest_labels(labels).select("id_a", "id_b", "same")
    lab = lab.join(ids.withColumnRenamed("id", "id_a"), "id_a", "left_semi").join(ids.withColumnRenamed("id", "id_b"), "id_b", "left_semi")
    feats = pair_features(lab, silver).withColumn("in_test", in_test_split())
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(feats) \
        .withColumn("label", F.col("same").cast("double"))
    data = data.select("id_a", "id_b", "in_test", "label", "features").checkpoint()
    model = LogisticRegression(maxIter=100, regParam=0.01).fit(data.filter(~F.col("in_test")))
    scored = model.transform(data).withColumn("score", vector_to_array("probability")[1])
    return scored.select("id_a", "id_b", "score", (F.col("score") >= 0.5).alias("predicted"), "in_test")


def duplicate_pair_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled pair of silver breweries with a model trained on the non-held-out labels."""
    return classify_pairs(materialize(feed_silver_frame(spark, data_dir)), tables.pair_labels(spark, data_dir))


def approx_distinct_ids_by_location(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ distinct ids per (country, state) over all bronze history."""
    feed = tables.feed(spark, data_dir).filter(F.col("id").isNotNull())
    return feed.groupBy("country", "state").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("id", rsd).alias("approx_ids"))


def approx_top_locations(spark: SparkSession, data_dir: str, k: int = 50, min_share: float = 0.03) -> DataFrame:
    """The heaviest location keys of the bronze history, to plan skewed silver writes.

    Counting per key combines map-side, so the shuffle carries one row per key
    per task; keys under ``min_share`` of all rows are dropped and at most
    ``k`` are kept, heaviest first.
    """
    feed = tables.feed(spark, data_dir)
    key = F.concat(F.col("country"), F.lit("_"), F.col("state")).alias("location_key")
    counts = feed.groupBy(key).agg(F.count(F.lit(1)).alias("est_rows"))
    heavy = counts.filter(F.col("est_rows") >= feed.count() * min_share)
    return heavy.orderBy(F.col("est_rows").desc(), F.col("location_key").asc_nulls_first()).limit(k).select("location_key", "est_rows")
