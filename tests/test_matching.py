"""Duplicate detection: pairs, clusters, label agreement, classifier quality and approximations."""

import random
import unicodedata
from collections import defaultdict

import pandas as pd
import pytest

from brewlake import reference_sql
from brewlake.operators import components
from brewlake.operators.components import connected_components
from brewlake.plans import matching
from tests.compare import assert_same, duck


def _norm(s):
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


def test_label_agreement(spark, sf001):
    assert_same(matching.label_agreement(spark, sf001), duck(sf001, reference_sql.load("label_agreement")))


def test_name_city_duplicates_brute_force(spark, sf001):
    silver = matching.feed_silver_frame(spark, sf001).toPandas()
    silver = silver[silver["name"].notna() & silver["city"].notna()]
    groups = defaultdict(list)
    for r in silver.itertuples():
        groups[(_norm(r.name), _norm(r.city), r.country, r.state)].append(r.id)
    want = set()
    for ids in groups.values():
        ids = sorted(ids)
        want |= {(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]}
    got = {(r.id_a, r.id_b) for r in matching.name_city_duplicates(spark, sf001).collect()}
    assert got == want


def _chain(order, n):
    if order == "rising":
        return list(range(n))
    if order == "falling":
        return [0, *range(n - 1, 0, -1)]
    if order == "zigzag":
        return [i // 2 if i % 2 == 0 else n - 1 - i // 2 for i in range(n)]
    return random.Random(7).sample(range(n), n)


@pytest.mark.parametrize("order", ["rising", "falling", "zigzag", "shuffled"])
def test_components_follow_long_chains(spark, order):
    ids = _chain(order, 1500)
    rows = [(f"n{a:04d}", f"n{b:04d}") for a, b in zip(ids, ids[1:])] + [("x2", "x1"), ("y", "y"), (None, "z")]
    edges = spark.createDataFrame(rows, "src string, dst string")
    comp = {r.node: r.component for r in connected_components(edges).collect()}
    assert comp == {f"n{i:04d}": "n0000" for i in range(1500)} | {"x1": "x1", "x2": "x1", "y": "y"}


def test_clusters_brute_force(spark, sf001):
    got = {r.id: (r.cluster_id, r.cluster_size) for r in matching.duplicate_brewery_clusters(spark, sf001).collect()}
    silver_ids = {r.id for r in matching.feed_silver_frame(spark, sf001).select("id").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in matching.name_city_duplicates(spark, sf001).collect():
        union(r.id_a, r.id_b)
    labels = pd.read_parquet(f"{sf001}/pair_labels.parquet")
    labels["a"] = labels[["id_a", "id_b"]].min(axis=1)
    labels["b"] = labels[["id_a", "id_b"]].max(axis=1)
    latest = labels.sort_values(["labeled_at", "label_id"]).groupby(["a", "b"]).tail(1)
    for r in latest.itertuples():
        if r.same and r.a in silver_ids and r.b in silver_ids:
            union(r.a, r.b)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = {x: (min(m), len(m)) for m in members.values() if len(m) >= 2 for x in m}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_classifier_held_out_accuracy(spark, data_root, sf):
    rows = matching.duplicate_pair_classifier(spark, f"{data_root}/{sf}").collect()
    labels = pd.read_parquet(f"{data_root}/{sf}/pair_labels.parquet")
    labels["a"] = labels[["id_a", "id_b"]].min(axis=1)
    labels["b"] = labels[["id_a", "id_b"]].max(axis=1)
    latest = labels.sort_values(["labeled_at", "label_id"]).groupby(["a", "b"]).tail(1)
    truth = {(r.a, r.b): bool(r.same) for r in latest.itertuples()}
    test = [r for r in rows if r.in_test]
    assert test and all(0.0 <= r.score <= 1.0 and r.id_a < r.id_b for r in rows)
    acc = sum(r.predicted == truth[(r.id_a, r.id_b)] for r in test) / len(test)
    assert acc >= 0.9, acc


def test_approx_distinct_within_five_percent(spark, sf001):
    feed = pd.read_parquet(f"{sf001}/brewery_feed.parquet", columns=["id", "country", "state"])
    feed = feed[feed["id"].notna()]
    exact = feed.groupby(["country", "state"], dropna=False)["id"].nunique()
    got = matching.approx_distinct_ids_by_location(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[(r.country if r.country is not None else float("nan"), r.state if r.state is not None else float("nan"))] \
            if r.country is not None and r.state is not None else None
        if want is not None:
            assert abs(r.approx_ids - want) <= 0.05 * want


def test_approx_top_locations_bounds(spark, sf001):
    feed = pd.read_parquet(f"{sf001}/brewery_feed.parquet", columns=["country", "state"])
    key = feed["country"] + "_" + feed["state"]
    counts = key.value_counts(dropna=False)
    n = len(feed)
    got = {r.location_key: r.est_rows for r in matching.approx_top_locations(spark, sf001).collect()}
    assert len(got) <= 50
    for k, c in counts.items():
        k = None if pd.isna(k) else k
        if c >= 0.07 * n:
            assert k in got
        if c < 0.01 * n:
            assert k not in got
        if k in got:
            assert abs(got[k] - c) <= 0.005 * n


def test_links_of_a_hub_are_split_over_tasks(spark):
    """With thresholds made low for the test, the join that hands a very common node its minimum is split."""
    low = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000", "spark.sql.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for name, value in low.items():
        spark.conf.set(name, value)
    try:
        edges = spark.range(60_000).selectExpr("CASE WHEN id % 3 = 0 THEN id + 10 ELSE 7 END AS u", "id AS v").repartition(8)
        joined = components._toward_minimum(edges)
        assert joined.count() == 60_000
        joined.collect()
        assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in low:
            spark.conf.unset(name)
