"""Near-duplicate groups against brute force, including crowded keys and odd rows."""

import random

import pytest
import xxhash

from brewlake.llm import simhash_duplicates as sd


def plain_fingerprint(text, n=3):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_the_definition():
    for text in ("", None, " \n\t ", "One", "one Two", "a b c", "Éa b c d É", "x y z " * 50, "a b c d e"):
        assert sd.fingerprint(text) % 2**64 == plain_fingerprint(text)


def groups_by_hand(values, bits):
    root = {v: v for v in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in values:
        for b in values:
            if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= bits and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


@pytest.mark.parametrize("bits", [1, 2])
@pytest.mark.parametrize("bucket", [1, 64])
def test_links_match_all_pairs(spark, monkeypatch, bits, bucket):
    monkeypatch.setattr(sd, "BUCKET_ROWS", bucket)
    rng = random.Random(bits)
    base = [rng.getrandbits(64) - 2**63 for _ in range(40)] + [0, -1]
    values = set(base)
    for v in base:
        for k in (1, 2, 3, 4):
            x = v
            for b in rng.sample(range(64), k):
                x ^= (1 << b) if b < 63 else -(1 << 63)
            values.add(x)
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    found = {r.node: r.component for r in sd.connected_components(sd.close_fingerprints(prints, bits)).collect()}
    assert {v: found.get(v, v) for v in values} == groups_by_hand(sorted(values), bits)


def test_groups_keep_every_row(spark):
    text = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(5, text, 1), (3, text.upper(), 2), (9, None, 3), (8, "", 4), (7, "another short text", 5), (7, "another short text", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted((r.doc_id, r.component_id) for r in sd.simhash_groups(docs).collect())
    assert got == [(3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    kept = sd.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8]
    assert sd.simhash_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    """Rows without an id, and an id that stands for two different texts."""
    fox, sea = "the quick brown fox jumps over the lazy dog", "a calm sea under a clear evening sky"
    rows = [(None, fox), (None, fox), (2, sea), (2, "one more text of its own"), (1, sea), (None, sea)]
    kept = sd.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(kept, key=lambda r: r.text) == [(1, sea), (2, "one more text of its own"), (None, fox)]
