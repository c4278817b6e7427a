"""Language-model scores from a compressed trie of word pairs in memory-mapped files.

One pass counts words and a second one pairs of neighbouring words, in blocks of
documents. The counts are summed by shard and written as two kinds of files in the
shared work folder. A word level holds the hashes of a shard's words and their counts. A pair
level holds the words that pairs begin with and, for each, the words that follow it:
a follower's number is prefixed with the position of its context, which makes the
whole level one ascending sequence in Elias-Fano code (``elias_fano``). That sequence
is both the pointers from contexts to followers and the followers themselves, and a
pair is looked up by searching for its number relative to its context's.

With each pair stands its count on a logarithmic scale of 16 bits, from which its smoothed
probability follows: ``P(w | v) = (c(v w) + m P(w)) / (c(v) + m)`` with a weight ``m`` that grows with ``c(v)``. The counts of single words
come from the word level, as no shard of pairs has all followers of a common context.

Files grow with the corpus but are never loaded: tasks map them and read the pages they
search, and all tasks of a machine share those. A shard holds about ``SHARD_WORDS`` words'
worth of pairs at every corpus size: the followers of a word that is more common than
``COMMON`` are spread over as many shards as its count asks for.
"""

from __future__ import annotations

import functools
import itertools
import os
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm import elias_fano
from brewlake.session import new_work_dir, ship_package
from brewlake.sources.fs import fs_and_base
from brewlake.sources.tables import read_table

#: Words counted together in a task, and words scored together.
BLOCK_WORDS = 1_000_000
SHARD_WORDS = 4_000_000
COMMON = 100_000
#: A context seen c times gives a word's own probability the weight FACTOR * c ** POWER. By Heaps' law that
#: follows the number of different words after it, so contexts that keep meeting new words trust their counts less.
SMOOTHING = (3.0, 0.9)
#: Added to every word's count, one unknown word included.
ADDED = 0.1
#: Steps of the stored probabilities for a factor of ten.
STEPS = 4096

END = 0  # hash of the token after a text's last word
Level = list[np.ndarray]


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) or 1


class Block:
    """The tokens of some texts: distinct word hashes, and for each token its word and text."""

    def __init__(self, texts: list[str | None], pairs: bool = True):
        first = defaultdict(itertools.count(1).__next__)
        ids, ends = [], []
        for text in texts:
            ids += map(first.__getitem__, (text or "").encode("utf-8", "replace").lower().split())
            ids.append(0)
            ends.append(len(ids))
        self.words = np.array([END, *map(_hash, first)], np.uint64)
        self.tokens = np.array(ids, np.int64)
        self.ends = np.array(ends, np.int64)
        if not pairs:
            return
        self.after = after = np.flatnonzero(self.tokens[:-1] != 0) + 1  # tokens that follow a word of their text
        pairs = self.tokens[after - 1] * len(self.words) + self.tokens[after]
        self.pairs, self.pair_of = np.unique(pairs, return_inverse=True)

    def split(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value per token over each text."""
        return np.diff(np.r_[0.0, np.cumsum(values)[self.ends - 1]]) if len(self.ends) else np.array([])


def blocks(texts: Iterator[str | None], pairs: bool = True) -> Iterator[Block]:
    """Blocks of about ``BLOCK_WORDS`` words, each of whole texts."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text or "") // 6 + 1
        if size >= BLOCK_WORDS:
            yield Block(some, pairs)
            some, size = [], 0
    if some:
        yield Block(some, pairs)


def _word_shard(words: np.ndarray, shards: int) -> np.ndarray:
    return (words >> np.uint64(20)) % np.uint64(shards)


def _pair_shard(contexts: np.ndarray, followers: np.ndarray, seen: np.ndarray, shards: int) -> np.ndarray:
    """``seen``: how often each context occurs in the corpus."""
    return ((contexts >> np.uint64(20)) + followers % (seen // COMMON + 1).astype(np.uint64)) % np.uint64(shards)


def _parts(shard: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(shard, the columns' values there as bytes) for each shard."""
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(shard[order]) != 0, True]) if len(shard) else [0]
    for a, b in zip(cuts, cuts[1:]):
        yield int(shard[order[a]]), *(c[order[a:b]].tobytes() for c in columns)


def _counted_words(shards: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks((t for batch in batches for t in batch["text"]), pairs=False):
            times = np.bincount(block.tokens, minlength=len(block.words)).astype(np.uint32)
            yield pd.DataFrame(_parts(_word_shard(block.words, shards), block.words, times), columns=["part", "words", "counts"])

    return run


def _counted_pairs(model: Model):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(t for batch in batches for t in batch["text"]):
            contexts, followers = np.divmod(block.pairs, len(block.words))
            seen, contexts, followers = model.word_counts(block.words)[contexts], block.words[contexts], block.words[followers]
            times = np.bincount(block.pair_of, minlength=len(block.pairs)).astype(np.uint32)
            shard = _pair_shard(contexts, followers, seen, model.shards)
            rows = _parts(shard, (contexts >> np.uint64(32)).astype(np.uint32), followers.astype(np.uint32), times)
            yield pd.DataFrame(rows, columns=["part", "contexts", "followers", "counts"])

    return run


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], np.int64)
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


def word_level(words: np.ndarray, counts: np.ndarray) -> Level:
    words, counts = _summed(words, counts)
    return [*elias_fano.encode(words), counts]


def pair_level(contexts: np.ndarray, followers: np.ndarray, counts: np.ndarray) -> Level:
    """Contexts, followers relative to them, and the pairs' counts on the stored scale."""
    pairs, counts = _summed(contexts.astype(np.uint64) << np.uint64(32) | followers, counts)
    own, at = np.unique(pairs >> np.uint64(32), return_inverse=True)
    relative = at.astype(np.uint64) << np.uint64(32) | pairs & np.uint64(2**32 - 1)
    return [*elias_fano.encode(own), *elias_fano.encode(relative), np.round(np.log10(counts) * STEPS).astype(np.uint16)]


def save(level: Level, path: str) -> None:
    """Write the arrays one behind the other at multiples of eight bytes, after a table of their types and lengths."""
    table = np.array([[np.dtype(a.dtype).num, len(a)] for a in level], np.int64)
    filesystem, target = fs_and_base(path)
    filesystem.create_dir(os.path.dirname(target), recursive=True)
    with filesystem.open_output_stream(target) as out:
        for data in (np.array([len(level)], np.int64), table, *level):
            out.write(data.tobytes())
            out.write(bytes(-data.nbytes % 8))


@functools.lru_cache(maxsize=None)
def load(path: str) -> Level:
    """The arrays of a level, mapped from its file. A file in a remote store is copied first; the copy's
    name goes at once, so nothing of it outlives the process."""
    filesystem, source = fs_and_base(path)
    if filesystem.type_name == "local":
        data = np.memmap(source, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy, filesystem.open_input_stream(source) as remote:
            while chunk := remote.read(1 << 22):
                copy.write(chunk)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    kinds = {np.dtype(k).num: np.dtype(k) for k in (np.uint8, np.uint16, np.int64, np.uint64)}
    table = data[8:8 + 16 * int(data[:8].view(np.int64)[0])].view(np.int64).reshape(-1, 2)
    level, at = [], 8 + table.nbytes
    for kind, length in table:
        size = kinds[int(kind)].itemsize * int(length)
        level.append(np.asarray(data[at:at + size]).view(kinds[int(kind)]))
        at += size + -size % 8
    return level


class Model:
    """The trie's files and totals; small enough to go to every task."""

    def __init__(self, shards: int, words: dict[int, str], tokens: int, distinct: int, smoothing: tuple[float, float] = SMOOTHING):
        self.shards, self.words, self.pairs = shards, words, {}
        self.tokens, self.distinct, self.smoothing = tokens, distinct, smoothing

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        out = np.zeros(len(words), np.int64)
        for shard, own in _rows(_word_shard(words, self.shards)):
            if path := self.words.get(shard):
                *level, counts = load(path)
                at = elias_fano.find(level, words[own])
                out[own] = np.where(at >= 0, counts[at], 0)
        return out

    def pair_counts(self, contexts: np.ndarray, followers: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """How often each pair occurs, to the precision of the stored scale; equal contexts stand together."""
        out = np.zeros(len(contexts))
        for shard, own in _rows(_pair_shard(contexts, followers, seen, self.shards)):
            if path := self.pairs.get(shard):
                level, lead = load(path), contexts[own] >> np.uint64(32)
                new = np.r_[True, lead[1:] != lead[:-1]]
                context = elias_fano.find(level[:4], lead[new])[np.cumsum(new) - 1]
                known, context = own[context >= 0], context[context >= 0]
                at = elias_fano.find(level[4:8], context.astype(np.uint64) << np.uint64(32) | followers[known] & np.uint64(2**32 - 1))
                hit = at >= 0
                out[known[hit]] = 10 ** (level[8][at[hit]] / STEPS)
        return out

    def scores(self, block: Block) -> pd.DataFrame:
        """For each text of a block: tokens, known tokens, base score and score."""
        counts = self.word_counts(block.words)
        alone = (counts + ADDED) / (self.tokens + ADDED * (self.distinct + 1))
        contexts, followers = np.divmod(block.pairs, len(block.words))
        seen = counts[contexts]
        together = self.pair_counts(block.words[contexts], block.words[followers], seen)
        weight = self.smoothing[0] * np.maximum(seen, 1.0) ** self.smoothing[1]
        chance = (together + weight * alone[followers]) / (seen + weight)
        base = np.log10(alone)[block.tokens]
        score = base.copy()
        score[block.after] = np.log10(np.minimum(chance, 1))[block.pair_of]
        tokens, known = np.ones(len(base)), (counts > 0)[block.tokens]
        return pd.DataFrame({"n_tokens": block.split(tokens).round().astype(np.int64), "n_known": block.split(known).round().astype(np.int64),
                             "base_score": block.split(base), "score": block.split(score)})


def _rows(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(shard[order]) != 0, True]) if len(shard) else [0]
    for a, b in zip(cuts, cuts[1:]):
        yield int(shard[order[a]]), order[a:b]


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count the words and pairs of all texts and write the trie to the session's shared work folder."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "ngrams")
    chars = docs.select(F.coalesce(F.sum(F.length(text)), F.lit(0))).first()[0]
    shards = int(chars // (6 * SHARD_WORDS)) + 12

    texts = docs.select(F.col(text).alias("text"))

    def written(kind: str, part: int, level: Level) -> str:
        save(level, path := f"{folder}/{kind}-{part}-{uuid.uuid4().hex[:8]}")
        return path

    def words(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        level = word_level(_joined(rows["words"], np.uint64), _joined(rows["counts"], np.uint32))
        return pd.DataFrame([(key[0], written("words", key[0], level), int(level[-1].sum()), len(level[-1]))], columns=["part", "path", "tokens", "distinct"])

    def pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        level = pair_level(*(_joined(rows[c], np.uint32) for c in ("contexts", "followers", "counts")))
        return pd.DataFrame([(key[0], written("pairs", key[0], level))], columns=["part", "path"])

    counted = texts.mapInPandas(_counted_words(shards), "part int, words binary, counts binary")
    built = counted.groupBy("part").applyInPandas(words, "part int, path string, tokens long, distinct long").collect()
    model = Model(shards, {r.part: r.path for r in built}, sum(r.tokens for r in built), sum(r.distinct for r in built))
    counted = texts.mapInPandas(_counted_pairs(model), "part int, contexts binary, followers binary, counts binary")
    model.pairs = {r.part: r.path for r in counted.groupBy("part").applyInPandas(pairs, "part int, path string").collect()}
    return model


def _joined(parts: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def with_scores(docs: DataFrame, model: Model, text: str = "text", to: str = "_scores") -> DataFrame:
    """``docs`` with a struct column: ``n_tokens``, ``n_known``, ``base_score`` (of single words) and ``score``.

    Scores are base-10 logarithms of a text's probability. A null or empty text is its end token alone.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        parts = [model.scores(b) for b in blocks(iter(texts))]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=["n_tokens", "n_known", "base_score", "score"])

    return docs.withColumn(to, scored.asNondeterministic()(F.col(text)))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a model of nine tenths of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    model = train(docs.filter(~held_out))
    return with_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "_scores.n_tokens", "_scores.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "_scores.base_score", "_scores.score")
