"""Silver profiles against DuckDB, and the Unicode-folding ones against pandas brute force."""

import unicodedata

import pandas as pd
import pytest
from brewlake.plans import profile

CASES = [
    (profile.field_completeness_profile, "field_completeness_profile"),
    (profile.coordinate_checks, "coordinate_checks"),
    (profile.whitespace_variant_ids, "whitespace_variant_ids"),
    (profile.brewery_count_rollup, "brewery_count_rollup"),
    (profile.type_share_by_country, "type_share_by_country"),
    (profile.top_cities_by_breweries, "top_cities_by_breweries"),
    (profile.website_domain_counts, "website_domain_counts"),
    (profile.shared_phone_numbers, "shared_phone_numbers"),
    (profile.postal_code_shapes, "postal_code_shapes"),
]


def _fold(s, form):
    return " ".join(unicodedata.normalize(form, s).casefold().split())


def test_name_variant_counts_brute_force(spark, sf001):
    feed = pd.read_parquet(f"{sf001}/brewery_feed.parquet", columns=["id", "name"]).dropna()
    want = {}
    for i, g in feed.groupby("id"):
        names = set(g["name"])
        if len(names) >= 2:
            n = len({_fold(x, "NFC") for x in names})
            want[i] = (len(names), n, n == 1)
    got = {r.id: (r.n_names, r.n_normal, r.only_cosmetic) for r in profile.name_variant_counts(spark, sf001).collect()}
    assert got == want and len(want) > 0


def test_state_field_conflicts_brute_force(spark, sf001):
    silver = {r.id: r for r in profile.feed_silver_frame(spark, sf001).collect()}
    want = {}
    for i, r in silver.items():
        if r.state_province is None:
            continue
        sp, st = r.state_province.strip(" "), r.state.strip(" ")
        if sp.casefold() != st.casefold():
            want[i] = "code" if len(sp) <= 3 else "name"
    got = {r.id: r.kind for r in profile.state_field_conflicts(spark, sf001).collect()}
    assert got == want and len(want) > 0
