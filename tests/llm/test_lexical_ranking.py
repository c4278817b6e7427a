"""Document ranking for search items: against SQL, a plain computation, and odd rows."""

import math
import random
import re

from brewlake import reference_sql
from brewlake.llm import lexical_ranking as ranking
from tests.compare import assert_same, duck

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_ranking(docs, items, k):
    """Scores straight from the definition, for (id, text) documents and (item, text) items."""
    terms = lambda text: TERM.findall((text or "").translate(FOLD))
    held = [(i, terms(text)) for i, text in docs]
    filled = [own for _, own in held if own]
    n_docs, length = len(filled), sum(map(len, filled))
    out = []
    for item, text in set(items):
        found = []
        for i, own in held:
            score = 0
            for term in terms(text):
                df = sum(term in other for other in filled)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1000000000 * own.count(term) // (1000 * own.count(term) + 12 * (75 + 25 * len(own) * n_docs // length))) if length else 0
            if score > 0:
                found.append((-score, i is None, i))
        out += [(item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(found)[:k])]
    return sorted(out, key=repr)


def test_benchmark_ranking_matches_sql(spark, sf001):
    assert_same(ranking.benchmark_ranking(spark, sf001), duck(sf001, reference_sql.load("benchmark_ranking", "brewlake.llm")))


def test_ranking_matches_the_definition(spark):
    rng = random.Random(7)
    words = "a B ab A-b été ÉTÉ x1 1 _ long-term Ω,β a a".split()
    text = lambda n: rng.choice(" \n\t.").join(rng.choice(words) for _ in range(rng.randrange(n)))
    docs = [(i, text(40)) for i in range(150)] + [(7, "a b a"), (7, "a b a"), (None, "a b a"), (500, None), (501, ""), (502, " ab" * 30_000)]
    items = [(i, text(12)) for i in range(9)] + [(3, "a x1 a"), (3, "a x1 a"), (None, "été"), (11, None), (12, "nowhere"), (13, "...")]
    rows = spark.createDataFrame([(*d, 1, "x", 2) for d in docs], "doc_id long, text string, item long, score string, block_item long").repartition(5)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    for block_bytes in (ranking.BLOCK_BYTES, 150):
        found = ranking.ranked_documents(rows, asked, k=6, block_bytes=block_bytes)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=repr) == plain_ranking(docs, [i for i in items if i[1] is not None], 6)
    assert ranking.ranked_documents(rows.limit(0), asked).count() == 0
    assert ranking.ranked_documents(rows, asked.limit(0)).count() == 0


def test_equal_rows_of_different_items_share_no_rank(spark):
    """Two texts under one item id are two items."""
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "b")], "item_id long, text string")
    for block_bytes in (ranking.BLOCK_BYTES, 1):
        assert sorted((r.doc_id, r.rank) for r in ranking.ranked_documents(docs, items, block_bytes=block_bytes).collect()) == [(1, 1), (2, 1)]
