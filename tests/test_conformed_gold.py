"""Gold counts with spellings united, against a plain Python version over the same silver rows."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from brewlake.plans import silver


def _form(text):
    return None if text is None else re.sub(r"\s+", " ", unicodedata.normalize("NFKC", text).casefold()).strip()


def _united(rows):
    groups, stored, spelt = Counter(), defaultdict(set), defaultdict(Counter)
    for kind, state, country in rows:
        key = _form(kind), _form(state), _form(country)
        groups[key] += 1
        stored[key].add((kind, state, country))
        for name, value in ((("type", key[0]), kind), (("state", *key[1:]), state), (("country", key[2]), country)):
            spelt[name][value] += 1
    usual = lambda *name: min(spelt[name].items(), key=lambda s: (-s[1], (s[0] or "").encode()))[0]
    return {(usual("type", k), usual("state", s, c), usual("country", c), n, len(stored[k, s, c])) for (k, s, c), n in groups.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_equals_plain_version(spark, data_root, sf):
    rows = silver.feed_silver_frame(spark, f"{data_root}/{sf}").select("brewery_type", "state", "country").collect()
    got = silver.conformed_gold_job(spark, f"{data_root}/{sf}").collect()
    assert {tuple(r) for r in got} == _united(rows) and len(got) == len(_united(rows))
    assert sum(r["count"] for r in got) == len(rows) and sum(r.n_merged for r in got) == len({tuple(r) for r in rows})


def test_spellings_and_nulls(spark):
    # Made-up groups: the most frequent spelling wins, ties go to the smallest; states are spelt within their country.
    rows = [("micro", "Ohio", "US", 2), ("Micro ", "OHIO", "us", 3), (None, "ohio", "US", 1), ("micro", "OHIO", "Utopia", 1), ("micro", "ohio", "Utopia", 1)]
    gold = spark.createDataFrame(rows, "brewery_type string, state string, country string, count bigint")
    assert {tuple(r) for r in silver.conformed_gold(gold).collect()} == {
        ("micro", "OHIO", "US", 5, 2), (None, "OHIO", "US", 1, 1), ("micro", "OHIO", "Utopia", 2, 2)}
    assert silver.conformed_gold(gold.limit(0)).count() == 0
