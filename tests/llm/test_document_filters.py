"""Quality rules and toxicity scores: counts by brute force, held-out accuracy, exact neighbours, odd rows."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from brewlake.llm import quality_rules as quality
from brewlake.llm import toxicity_neighbours as toxicity

WORDS = "stone river light paper garden window copper silver meadow harbour lantern orchard".split()


def plain_repeats(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_counts_match_brute_force():
    rng = random.Random(1)
    for _ in range(50):
        words = [rng.choice("ab") for _ in range(rng.randrange(12))]
        counts = quality.text_counts(" ".join(words))
        assert counts[0] == len(words) and counts[4] == plain_repeats(words)
    text = "Ab #c\n\nAb #c\n \n \nx|y zé\tend"
    assert quality.text_counts(text)[:5] == (6, 17, 3, 1, plain_repeats(["Ab", "#c", "Ab", "#c", "x|y zé", "end"]))
    assert quality.text_counts(None)[:5] == (0, 0, 0, 0, 0)


def made_up_documents(n=600):
    """Made-up texts: one in four shouts (low quality), one in five holds an insult (toxic)."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(80)]
        if i % 4 == 0:
            words = [w.upper() + "!!" for w in words]
        if i % 5 == 0:
            words[rng.randrange(80)] = "dimwit" + rng.choice(["", "s", "ted"])
        rows.append((i, " ".join(words), int(i % 4 > 0), int(i % 5 == 0)))
    return pd.DataFrame(rows, columns=["doc_id", "text", "quality", "toxic"])


@pytest.fixture(scope="module")
def made(spark):
    table = made_up_documents()
    docs = spark.createDataFrame(table[["doc_id", "text"]].assign(_kept=1, id=2)).repartition(3)
    return docs, spark.createDataFrame(table.loc[table.doc_id < 400, ["doc_id", "quality", "toxic"]])


def test_learned_rules_hold_on_unseen_documents(spark, made):
    docs, labels = made
    rows = docs.unionByName(spark.createDataFrame([(9000, None, 1, 2), (9001, "", 1, 2)], docs.schema))
    kept = {r.doc_id for r in quality.good_documents(rows, labels).collect()}
    assert kept == {i for i in range(600) if i % 4 > 0}
    assert quality.learn_rules(pd.DataFrame(columns=quality.COUNTS), np.array([])) == []
    assert quality.good_documents(docs, labels.limit(0)).count() == 600
    assert quality.good_documents(docs.limit(0), labels).count() == 0


def test_toxic_documents_are_found_on_unseen_documents(spark, made):
    docs, labels = made
    docs = docs.withColumn("toxicity", F.lit("given"))
    rows = docs.unionByName(spark.createDataFrame([(9000, None, 1, 2, "x"), (9001, "", 1, 2, "x")], docs.schema))
    kept = toxicity.civil_documents(rows, labels)
    assert kept.columns == docs.columns and kept.filter("toxicity = 'given'").count() == 480
    assert {r.doc_id for r in kept.collect()} == {i for i in range(600) if i % 5 > 0} | {9000, 9001}
    assert toxicity.civil_documents(docs, labels.limit(0)).count() == 600
    assert toxicity.civil_documents(docs.limit(0), labels).count() == 0


def scored(texts, labels, others):
    """Scores of ``others`` by an index over labelled texts."""
    found = [toxicity.word_counts(t) for t in texts]
    index = toxicity.ExampleIndex.build(
        np.arange(len(texts)), np.array(labels, float), np.array([hash(t) for t in texts]), np.array([len(c) for c in found]),
        np.concatenate([toxicity._hashes(c) for c in found]), np.concatenate([np.array(list(c.values()), float) for c in found]))
    return [found[0] for found in index.scores(others)]


@pytest.mark.parametrize("share", [0.05, 0.5, 0.6])
def test_any_share_of_toxic_labels(share):
    """Made-up texts with one of thirty rare insults in the toxic ones."""
    rng = random.Random(9)
    vocabulary = [a + b for a in WORDS for b in WORDS]
    prose = lambda toxic: " ".join([rng.choice(vocabulary) for _ in range(40)] + [f"dimwit{rng.randrange(30)}"] * toxic)
    labels = [int(i < share * 1500) for i in range(1500)]
    held = [i % 2 for i in range(200)]
    scores = np.array(scored([prose(x) for x in labels], labels, [prose(x) for x in held]))
    assert np.mean(scores[1::2] >= 0.5) >= (0.9 if share > 0.1 else 0.3) and np.mean(scores[::2] < 0.5) >= 0.9


def test_block_maxima_find_the_exact_neighbours():
    """Against the cosines of all pairs, for texts longer than the words that are read whole."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(400)], k=rng.randrange(1, 300))) for _ in range(700)]
    found = [toxicity.word_counts(t) for t in texts]
    index = toxicity.ExampleIndex.build(
        np.arange(700), np.arange(700) % 2.0, np.arange(700), np.array([len(c) for c in found]),
        np.concatenate([toxicity._hashes(c) for c in found]), np.concatenate([np.array(list(c.values()), float) for c in found]))
    dense = np.zeros((700, len(index.words)))
    for row, i in enumerate(index.ids):
        numbers, weights, _ = index.vector(found[i])
        dense[row, numbers] = weights
    for i in range(0, 700, 7):
        numbers, weights, _ = index.vector(found[i])
        query = np.zeros(dense.shape[1])
        query[numbers] = weights
        every = dense @ query
        at, cosines = index.nearest(numbers, weights, index.by_common_words([(numbers, weights)])[0], 10)
        assert np.allclose(cosines, np.sort(every[every > 0])[::-1][:10]) and np.allclose(every[at], cosines)
