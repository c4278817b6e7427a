"""Merged breweries, source coverage, rejections by day and the pruning plan."""

import pytest
from brewlake.plans import catalogue, matching, silver


def test_silent_source_is_compared(spark):
    rows = [("a", "20240101", "1"), ("a", "20240201", "2"), ("b", "20240101", "2"), ("b", "20240101", "2"), ("c", "20240101", " ")]
    got = {tuple(r) for r in catalogue.source_pairs(spark.createDataFrame(rows, "source string, ingest_date string, id string")).collect()}
    assert got == {("a", "b", 1, 1, 1, 0, 0), ("a", "c", 1, 0, 0, 1, 0), ("b", "c", 1, 0, 0, 1, 0)}


def test_merged_records_by_brute_force(spark, sf001):
    members = {r.id: r for r in silver.feed_silver_frame(spark, sf001).collect()}
    clusters = {r.id: r.cluster_id for r in matching.duplicate_brewery_clusters(spark, sf001).collect()}
    groups = {}
    for i, row in members.items():
        groups.setdefault(clusters.get(i, i), []).append(row)
    want = {}
    for rows in groups.values():
        rows.sort(key=lambda r: r.id)
        rows.sort(key=lambda r: r.updated_at, reverse=True)
        first = lambda c: next((r[c] for r in rows if r[c] is not None and r[c].strip(" ")), None)
        at = next(((r.longitude, r.latitude) for r in rows if None not in (r.longitude, r.latitude)), (None, None))
        want[min(r.id for r in rows)] = (len(rows), *map(first, catalogue.MERGED_FIELDS), *at)
    got = {r[0]: tuple(r)[1:] for r in catalogue.merged_brewery_catalogue(spark, sf001).collect()}
    assert got == want and any(w[0] > 1 for w in want.values())
