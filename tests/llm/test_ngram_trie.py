"""The compressed sequence finds what is in it; model scores match plain counting."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from brewlake.llm import elias_fano, ngram_trie


@pytest.mark.parametrize("n, top", [(0, 1), (1, 0), (5, 20), (1000, 1001), (3000, 2**40), (70_000, 2**63), (10, 2**64 - 1)])
def test_search_matches_a_plain_lookup(n, top):
    rng = np.random.default_rng(n)
    numbers = np.unique(rng.integers(0, top, n, dtype=np.uint64, endpoint=True))
    wanted = np.concatenate([numbers, rng.integers(0, top, 500, dtype=np.uint64, endpoint=True), np.array([0, 2**64 - 1], np.uint64)])
    place = {int(x): i for i, x in enumerate(numbers)}
    assert elias_fano.find(elias_fano.encode(numbers), wanted).tolist() == [place.get(int(x), -1) for x in wanted]


def test_scores_match_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(ngram_trie, "BLOCK_WORDS", 200)
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "THE"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(40))) for _ in range(300)] + [None, "", " \n", "the The tHe"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(900, "never seen w1", 2)], "doc_id long, text string, score int").repartition(3)
    tokens = lambda t: ["".join(c.lower() if c.isascii() else c for c in w) for w in (t or "").split()] + [None]
    words, pairs = Counter(), Counter()
    for t in texts:
        own = tokens(t)
        words.update(own)
        pairs.update(zip(own, own[1:]))
    total = sum(words.values())
    model = ngram_trie.train(docs.filter("doc_id < 900"))
    assert (model.tokens, model.distinct) == (total, len(words))
    weight = lambda v: 3 * max(words[v], 1) ** 0.9
    alone = lambda w: (words[w] + 0.1) / (total + 0.1 * (len(words) + 1))
    for r in ngram_trie.with_scores(docs, model).collect():
        own = tokens(r.text)
        assert (r._scores.n_tokens, r._scores.n_known) == (len(own), sum(words[w] > 0 for w in own))
        assert math.isclose(r._scores.base_score, sum(math.log10(alone(w)) for w in own), rel_tol=1e-9)
        want = math.log10(alone(own[0])) + sum(math.log10((pairs[v, w] + weight(v) * alone(w)) / (words[v] + weight(v))) for v, w in zip(own, own[1:]))
        assert abs(r._scores.score - want) < 2e-4 * len(own)
    assert ngram_trie.with_scores(docs.limit(0), model).count() == 0
    empty = ngram_trie.train(docs.limit(0))
    assert {r._scores.n_known for r in ngram_trie.with_scores(docs, empty).collect()} == {0}
