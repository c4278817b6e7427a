"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over all their whole words. A word's weight also grows
with how surely the labelled examples show that it tells toxic from harmless texts
(its log-likelihood ratio), so that one insult in a long text outweighs the small talk
around it. The nearest examples by exact cosine vote with a weight that falls with
their distance, and the vote is drawn towards the overall rate.

Examples lie in an inverted index cut into blocks of ``BLOCK``. For each word the index
keeps only the blocks that it occurs in, with its highest weight there. The heaviest words
of a text are read first. For all others, blocks whose summed maxima can't lift an example
above the neighbours found so far are skipped without being read.

At most ``SAMPLE_ROWS`` labelled rows are used (the lowest hashes of their ids), which
bounds the index that goes to every task. Every whole text is scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.columns import apart, restored
from brewlake.session import materialize, ship_package
from brewlake.sources.tables import read_table

SAMPLE_ROWS = 8_000
NEIGHBOURS = 15
BLOCK = 64
#: Words that more than this share of the examples hold have a full row of weights instead of postings.
COMMON = 0.1
#: Texts whose cosines over these words are worked out together.
TEXTS_AT_ONCE = 64
#: Words of a text whose postings are read whole, to learn what the blocks must beat for the other words.
HEAVIEST = 64
EVIDENCE_WORDS = 5

_FOLD = bytes.maketrans(bytes(range(65, 91)) + b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~", bytes(range(97, 123)) + b" " * 31)


def word_counts(text: str | None) -> Counter:
    """How often each whole word occurs, lower-cased, punctuation aside."""
    return Counter((text or "").encode("utf-8", "replace").translate(_FOLD).split())


def _hashes(words) -> np.ndarray:
    """A 64-bit hash stands for each word; a collision would make two words one."""
    return np.fromiter((xxhash.xxh64_intdigest(w) >> 1 for w in words), np.int64, len(words))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one range after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _telling(toxic: np.ndarray, harmless: np.ndarray, n_toxic: float, n_harmless: float) -> np.ndarray:
    """The log-likelihood ratio of words that so many of the toxic and of the harmless texts hold."""
    total, out = n_toxic + n_harmless, np.zeros(len(toxic))
    for held, both, n in ((toxic, toxic + harmless, n_toxic), (harmless, toxic + harmless, n_harmless),
                          (n_toxic - toxic, total - toxic - harmless, n_toxic), (n_harmless - harmless, total - toxic - harmless, n_harmless)):
        some = (held > 1e-9) & (both > 1e-9)
        out[some] += held[some] * np.log(held[some] * total / (both[some] * n))
    return 2 * np.maximum(out, 0)


@dataclass
class ExampleIndex:
    """Unit vectors of labelled examples as postings by word and block."""

    words: np.ndarray  # sorted hashes
    weights: np.ndarray
    blocks_from: np.ndarray  # entries of word w: blocks_from[w] to blocks_from[w + 1]
    block: np.ndarray
    highest: np.ndarray
    postings_from: np.ndarray  # postings of entry e: postings_from[e] to postings_from[e + 1]
    example: np.ndarray
    value: np.ndarray
    row: np.ndarray  # of a word that very many examples hold: the row of ``rows`` with its weight in each, else -1
    rows: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, toxic: np.ndarray, texts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> ExampleIndex:
        """From each example's id, label, text hash and number of distinct words, and all their words and counts in one array.

        Copies of a text are examples of their own, but count as one when words are weighted.
        """
        words, word = np.unique(hashes, return_inverse=True)
        _, same, copies = np.unique(texts, return_inverse=True, return_counts=True)
        share, row = 1 / copies[same], np.repeat(np.arange(len(ids)), lengths)
        held = np.bincount(word, share[row], len(words))
        held_toxic = np.bincount(word, (share * toxic)[row], len(words))
        n, n_toxic = share.sum(), (share * toxic).sum()
        weights = (np.log((1 + n) / (1 + held)) + 1) * (_telling(held_toxic, held - held_toxic, n_toxic, n - n_toxic) ** 1.5 + 1e-9)
        value = (1 + np.log(counts)) * weights[word]
        value /= np.sqrt(np.bincount(row, value * value, len(ids)))[row]
        # Examples with the same heaviest word are neighbours, which keeps the blocks of a telling word few.
        order = np.lexsort((value, row))
        heaviest = np.full(len(ids), -1)
        heaviest[row[order]] = word[order]
        order = np.lexsort((ids, heaviest))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        example = place[row]
        by_word = np.lexsort((example, word))
        word, example, value = word[by_word], example[by_word], value[by_word]
        common = np.flatnonzero(np.bincount(word, minlength=len(words)) > COMMON * len(ids))
        row = np.full(len(words), -1)
        row[common] = np.arange(len(common))
        rows = np.zeros((len(common), -(-len(ids) // BLOCK) * BLOCK))
        full = row[word] >= 0
        rows[row[word[full]], example[full]] = value[full]
        word, example, value = word[~full], example[~full], value[~full]
        new = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (example[1:] // BLOCK != example[:-1] // BLOCK)]) if len(word) else np.array([], np.int64)
        return cls(words, weights, np.searchsorted(word[new], np.arange(len(words) + 1)), (example[new] // BLOCK).astype(np.int32),
                   np.maximum.reduceat(value, new) if len(new) else np.array([]), np.r_[new, len(word)].astype(np.int64), example.astype(np.int32), value,
                   row, rows, ids[order], toxic[order])

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """(word numbers, weights of a vector of length one, words) for the words that some example holds."""
        words = sorted(counts)
        hashes = _hashes(words)
        at = np.searchsorted(self.words, hashes)
        known = np.flatnonzero(self.words[np.minimum(at, len(self.words) - 1)] == hashes) if len(self.words) else np.array([], np.int64)
        weights = (1 + np.log(np.array([counts[words[i]] for i in known], float))) * self.weights[at[known]]
        return at[known], weights / (math.sqrt(weights @ weights) or 1), [words[i] for i in known]

    def by_common_words(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the words with full rows add to the cosines of each (word numbers, weights) vector with all examples."""
        queries = np.zeros((len(vectors), len(self.rows)))
        for query, (numbers, weights) in zip(queries, vectors):
            row = self.row[numbers]
            query[row[row >= 0]] = weights[row >= 0]
        return queries @ self.rows

    def nearest(self, numbers: np.ndarray, weights: np.ndarray, cosines: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the highest cosine to a vector of length one, and the cosines; ties go to the
        lower place. Examples that share no word aren't neighbours. ``cosines`` holds what the common words add."""
        rare = np.flatnonzero(self.row[numbers] < 0)
        order = rare[np.argsort(-weights[rare], kind="stable")]
        numbers, weights, blocks = numbers[order], weights[order], -(-len(self.ids) // BLOCK)
        ends = self.postings_from[self.blocks_from[np.stack([numbers[:HEAVIEST], numbers[:HEAVIEST] + 1])]]
        for weight, a, b in zip(weights, *ends.tolist()):
            cosines[self.example[a:b]] += weight * self.value[a:b]
        numbers, weights = numbers[HEAVIEST:], weights[HEAVIEST:]
        if len(numbers):
            least = np.partition(cosines, -k)[-k] - 1e-9 if len(cosines) > k else 0
            so_far = cosines.reshape(blocks, BLOCK).max(axis=1)
            first = self.blocks_from[numbers]
            spread = self.blocks_from[numbers + 1] - first
            entries, weights = _ranges(first, spread), np.repeat(weights, spread)
            block = self.block[entries]
            wanted = so_far + np.bincount(block, weights * self.highest[entries], blocks) >= least
            read = wanted[block]
            first = self.postings_from[entries[read]]
            many = self.postings_from[entries[read] + 1] - first
            postings = _ranges(first, many)
            cosines += np.bincount(self.example[postings], np.repeat(weights[read], many) * self.value[postings], len(cosines))
            cosines.reshape(blocks, BLOCK)[~wanted] = 0
        least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0
        at = np.flatnonzero((cosines >= least) & (cosines > 0))
        at = at[np.lexsort((at, -cosines[at]))[:k]]
        return at, cosines[at]

    def scores(self, texts: Iterable[str | None]) -> Iterator[tuple[float, list[int], list[str]]]:
        """The :meth:`score` of each text."""
        for some in batched(texts, TEXTS_AT_ONCE):
            vectors = [self.vector(word_counts(text)) for text in some]
            common = self.by_common_words([vector[:2] for vector in vectors])
            yield from (self.score(*vector, cosines) for vector, cosines in zip(vectors, common))

    def score(self, numbers: np.ndarray, weights: np.ndarray, words: list[bytes], cosines: np.ndarray) -> tuple[float, list[int], list[str]]:
        """(score from 0 to 1, ids of the three nearest examples, the text's most telling words).

        Where most examples are toxic, their votes are scaled down to those of the harmless ones.
        """
        toxic = self.toxic.mean() if len(self.toxic) else 0.0
        rate, scale = min(toxic, 0.5), min(1.0, (1 - toxic) / toxic) if toxic else 1.0
        if not len(numbers):
            return float(rate * 0.98), [], []
        at, cosines = self.nearest(numbers, weights, cosines)
        votes = np.where(self.toxic[at] > 0, scale, 1.0) / (1.05 - np.minimum(cosines, 1))
        score = (votes @ self.toxic[at] + rate) / (votes.sum() + 1)
        telling = np.argsort(-weights, kind="stable")[:EVIDENCE_WORDS]
        return float(score), self.ids[at[:3]].tolist(), [words[i].decode("utf-8", "replace") for i in telling]


def fit_examples(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ExampleIndex:
    """Index the documents that ``labels`` marks toxic (1) or not (0). Rows with a null id or label are left out."""
    ship_package(docs.sparkSession)
    first = lambda df, *more: df.orderBy(F.xxhash64("id"), "id", "toxic", *more).limit(SAMPLE_ROWS)
    sample = first(labels.select(F.col(id).alias("id"), F.col(toxic).cast("int").alias("toxic")).dropna())
    known = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("print"), F.col(text).alias("text")).join(F.broadcast(sample), "id")

    @F.pandas_udf("words array<long>, counts array<int>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        found = [word_counts(x) for x in texts]
        return pd.DataFrame({"words": [_hashes(c) for c in found], "counts": [np.fromiter(c.values(), np.int32, len(c)) for c in found]})

    rows = first(materialize(known.select("id", "toxic", "print", counted.asNondeterministic()("text").alias("c"))), "print").select("id", "toxic", "print", "c.*").toArrow()
    flat = lambda name, kind: rows.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind)
    plain = lambda name, kind: rows.column(name).to_numpy().astype(kind)
    lengths = rows.column("words").combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return ExampleIndex.build(plain("id", np.int64), plain("toxic", float), plain("print", np.int64), lengths, flat("words", np.int64), flat("counts", float))


def with_toxicity(docs: DataFrame, index: ExampleIndex, text: str = "text", to: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column ``to``: ``score``, ``nearest`` (ids of examples) and ``words`` (the most telling ones).

    Repeated rows get equal scores; a null or empty text gets the labels' overall rate, never above one half.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("score double, nearest array<long>, words array<string>")
    def toxicity(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(shared.value.scores(texts)), columns=["score", "nearest", "words"])

    return docs.withColumn(to, toxicity.asNondeterministic()(F.col(text)))


def civil_documents(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with their columns unchanged.

    Null and empty texts stay, and so does everything where there are no labels. Repeated rows stay or go together.
    """
    scored = with_toxicity(apart(docs, text=text), fit_examples(docs, labels, id, text))
    return restored(scored.filter(F.col("toxicity.score") < limit), docs)


def held_out(id: str = "doc_id", folds: int = 5):
    """Whether the CRC-32 of the id as text falls in the fold that no label is learned from."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % folds == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score with its evidence, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    scored = with_toxicity(docs, fit_examples(docs, labels))
    score = F.col("toxicity.score")
    return scored.select("doc_id", held_out().alias("held_out"), score.alias("score"),
                         (score >= 0.5).cast("int").alias("predicted"), "toxicity.nearest", "toxicity.words")
