"""Rank documents for search items by reading the texts, without an index of the documents.

All terms of the items go into one Aho-Corasick automaton, each guarded by a
boundary on both sides, so that one walk over a text finds every whole term. The
automaton is broadcast and each task walks its own documents twice: once for the
corpus counts that weight the terms, once to score. A task keeps its best ``k``
documents of each item, so only those are shuffled, however many documents match.

Items are taken in blocks of about ``BLOCK_BYTES`` of text. This bounds the
automaton and what is broadcast; more items take more walks.

Terms are runs of letters, digits and characters beyond ASCII; only A-Z is folded.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.session import ship_package
from brewlake.sources.tables import read_table

TOP = 20
BLOCK_BYTES = 16_000_000
#: Scores held at a time while a batch is ranked.
SCORES_AT_ONCE = 1_000_000
#: A document of average length counts fully; longer ones count less by this percentage of their length.
LENGTH_PERCENT = 25

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def folded(text: bytes | None) -> bytes:
    """UTF-8 text with A-Z lower-cased and every separator as one space each."""
    return (text or b"").translate(_FOLD)


@dataclass
class ItemTerms:
    """The terms of a block of items: an automaton that finds them, and the items that hold each."""

    automaton: ahocorasick.Automaton
    starts: np.ndarray  # items of term t: holders[starts[t]:starts[t + 1]]
    holders: np.ndarray
    repeats: np.ndarray
    n_items: int

    @classmethod
    def build(cls, texts: list[bytes | None]) -> ItemTerms:
        held: dict[bytes, Counter] = {}
        for item, text in enumerate(texts):
            for term in folded(text).split():
                held.setdefault(term, Counter())[item] += 1
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(held):
            automaton.add_word(f" {term.decode('latin-1')} ", number)
        automaton.make_automaton()
        pairs = [p for own in held.values() for p in own.items()]
        return cls(automaton, np.cumsum([0, *map(len, held.values())]), np.array([p[0] for p in pairs], np.int64),
                   np.array([p[1] for p in pairs], np.int64), len(texts))

    @property
    def n_terms(self) -> int:
        return len(self.starts) - 1

    def count(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms of each text, and (text, term, occurrences) for the item terms that it holds."""
        lengths, found = np.zeros(len(texts), np.int64), []
        for row, text in enumerate(texts):
            plain = folded(text)
            lengths[row] = len(plain.split())
            hits = self.automaton.iter(f" {plain.decode('latin-1')} ") if self.n_terms else ()
            found.append(np.fromiter(map(itemgetter(1), hits), np.int64) + row * self.n_terms)
        keys, tf = np.unique(np.concatenate(found) if found else np.array([], np.int64), return_counts=True)
        return lengths, *np.divmod(keys, max(self.n_terms, 1)), tf.astype(np.int64)


def weights(df: np.ndarray, documents: int) -> np.ndarray:
    """The weight of terms that ``df`` of ``documents`` documents hold."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(d) + 1))) for d in df], np.int64)


def scores(terms: ItemTerms, weight: np.ndarray, documents: int, length: int, texts: list[bytes | None]) -> np.ndarray:
    """The score of each text (row) for each item (column)."""
    lengths, row, term, tf = terms.count(texts)
    norm = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * int(n) * documents // max(length, 1) for n in lengths], np.int64)
    value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * norm[row]))
    spread = terms.starts[term + 1] - terms.starts[term]
    at = np.repeat(terms.starts[term] - (np.cumsum(spread) - spread), spread) + np.arange(spread.sum())
    out = np.zeros(len(texts) * terms.n_items, np.int64)
    np.add.at(out, np.repeat(row, spread) * terms.n_items + terms.holders[at], np.repeat(value, spread) * terms.repeats[at])
    return out.reshape(len(texts), terms.n_items)


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` rows (item, -score, id is null, id) of each item."""
    rows = rows[:, np.lexsort(rows[::-1])]
    new = np.r_[True, rows[0, 1:] != rows[0, :-1]] if rows.shape[1] else np.array([], bool)
    at = np.arange(rows.shape[1])
    return rows[:, at - np.maximum.accumulate(np.where(new, at, 0)) < k]


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = TOP, id: str = "doc_id", item: str = "item_id",
                     text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: (item, rank, id, score).

    Equal scores go by ascending ``id``, null ids last; ids are whole numbers. Null and empty texts match
    nothing. Repeated documents are ranked each on its own, repeated items once. Items without a match have no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).filter("text is not null")
    asked = items.select(F.col(item).alias("item"), F.col(text).cast("binary").alias("text")).filter("text is not null").distinct()
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        part = _ranked_block(spark, texts, rows, asked.schema["item"], k)
        found = found.unionByName(part) if found else part
    return found.select(F.col("item").alias(item), "rank", F.col("id").alias(id), "score")


def _ranked_block(spark: SparkSession, texts: DataFrame, rows: list, item_field, k: int) -> DataFrame:
    """(item, id, score, rank) for the items in ``rows``."""
    shared = spark.sparkContext.broadcast(ItemTerms.build([bytes(r.text) for r in rows]))

    def corpus_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        sums = np.zeros(terms.n_terms + 2, np.int64)
        for batch in batches:
            lengths, _, term, _ = terms.count(batch.column("text").to_pylist())
            sums[:-2] += np.bincount(term, minlength=terms.n_terms)
            sums[-2:] += (lengths > 0).sum(), lengths.sum()
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["term", "n"])

    sums = np.zeros(shared.value.n_terms + 2, np.int64)
    for row in texts.select("text").mapInArrow(corpus_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        sums[row.term] = row.n
    documents, length = int(sums[-2]), int(sums[-1])
    weight = weights(sums[:-2], documents)

    def best_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        kept, least = np.zeros((4, 0), np.int64), np.ones(terms.n_items, np.int64)
        step = max(1, SCORES_AT_ONCE // max(terms.n_items, 1))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                found = scores(terms, weight, documents, length, part.column("text").to_pylist())
                row, own = np.nonzero(found >= least)
                ids = part.column("id")
                null = ids.is_null().to_numpy(zero_copy_only=False)[row].astype(np.int64)
                rows = np.stack([own, -found[row, own], null, ids.fill_null(0).to_numpy()[row]])
                kept = _best(np.concatenate([kept, rows], axis=1), k)
                full = np.flatnonzero(np.bincount(kept[0], minlength=terms.n_items) == k)
                least[full] = -kept[1][np.searchsorted(kept[0], full, side="right") - 1]
        ids = pa.array(kept[3], mask=kept[2].astype(bool))
        yield pa.RecordBatch.from_arrays([pa.array(kept[0]), ids, pa.array(-kept[1])], ["block_item", "id", "score"])

    best = texts.mapInArrow(best_here, "block_item long, id long, score long")
    names = spark.createDataFrame([(n, r.item) for n, r in enumerate(rows)], f"block_item long, item {item_field.dataType.simpleString()}")
    order = Window.partitionBy("block_item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.join(F.broadcast(names), "block_item")


def benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best-matching documents of every benchmark item."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
