"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are cut. How the pieces fill sequences is
a configuration linear program over their length histogram: a variable says how
often a configuration, a multiset of lengths that fits one sequence, is used,
and every length must be used as often as it occurs. Rounds of multiplicative
weights solve it: a length's price is its tokens times a weight that shrinks
exponentially with the share of its pieces that a round places. Knapsack dynamic
programming finds the configurations worth most at those prices, none with more
pieces than exist. Their average over the later rounds is the fractional
solution. It is rounded down, and best fit, longest first, packs the rest. Where
lengths are too rare for that to pay, best fit alone takes fewer sequences and is used.

The histogram has at most one row per length, so the program's size doesn't
grow with the corpus. Each piece then looks up its place from its rank among
pieces of its length; ranks are counted in hashed parts, so a length that many
pieces share is spread over tasks.
"""

from __future__ import annotations

import base64
import functools
import math
import os
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.session import materialize, ship_package
from brewlake.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Rounds of multiplicative weights; the second half is averaged.
ROUNDS = 120
#: How sharply a length's weight falls as its pieces are placed.
RATE = 0.1
#: A round uses the configurations whose worth is within this share of the best one's.
NEARLY_BEST = 0.02
#: Parts of an ordered corpus over which each configuration is spread, so that no kind of sequence gathers at an end.
STRETCHES = 16

#: The token that separates documents; its id follows those of the ranks.
SPECIAL = "<|endoftext|>"
_LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{1000,}")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str):
    """A function from a text to its token ids by the byte-pair encoding of a rank file.

    ``SPECIAL`` is one token wherever it stands in a text. A run of white space that is too long for the split
    pattern is encoded on its own, with the same result: all of it, but for a last character before a word.
    """
    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    words, spaces = (tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
                     for name, split in (("words", _SPLIT), ("spaces", r"\s+")))

    def encode(text: str) -> np.ndarray:
        found = []
        for n, part in enumerate(text.split(SPECIAL)):
            at = 0
            found += [np.array([len(ranks)])] * (n > 0)
            for run in _LONG_SPACE.finditer(part):
                end = run.end() - (run.end() < len(part))
                found += [words(part[at:run.start()]), spaces(part[run.start():end])]
                at = end
            found.append(words(part[at:]))
        return np.concatenate(found)

    return encode


def pieces(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS, tokenizers: str | None = None,
           also: tuple[str, ...] = ()) -> DataFrame:
    """(id, piece, start, length, ids_crc32) and the columns ``also``: every document's tokens, its end token included, in pieces of
    ``size`` tokens of which only the first may be shorter. A null text is an empty one: just the end token."""
    ship_package(docs.sparkSession)
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)

    @F.pandas_udf("tokens long, checksums array<long>")
    def tokenized(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            ids = np.append(encoder(vocabulary)(text or ""), END_ID).astype("<u4")
            cuts = [0, *range(len(ids) % size or size, len(ids), size), len(ids)]
            found.append((len(ids), [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])]))
        return pd.DataFrame(found, columns=["tokens", "checksums"])

    cut = docs.select(F.col(id).alias("id"), *also, tokenized.asNondeterministic()(F.col(text)).alias("t"))
    cut = cut.select("id", *also, F.col("t.tokens").alias("tokens"), F.posexplode("t.checksums").alias("piece", "ids_crc32"))
    first = (F.col("tokens") - 1) % size + 1
    start = F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * size).cast("long")
    length = F.when(F.col("piece") == 0, first).otherwise(size).cast("long")
    return cut.select("id", "piece", start.alias("start"), length.alias("length"), "ids_crc32", *also)


def _best_with_each(lengths: np.ndarray, count: np.ndarray, prices: np.ndarray, size: int) -> np.ndarray:
    """For each length, the copies of every length in the configuration worth most among those that hold it.

    Knapsack dynamic programming over a sequence's tokens, in which no length is used more often than it occurs:
    its copies are items of 1, 2, 4, ... copies and a rest.
    """
    items = []
    for i in range(len(lengths))[::-1]:
        free, copies = min(int(count[i]), size // int(lengths[i])), 1
        while free > 0:
            items.append((i, min(copies, free)))
            free, copies = free - copies, 2 * copies
    of, copies = np.array(items).T
    tokens, worth = lengths[of] * copies, prices[of] * copies
    best, last = np.zeros(size + 1), np.full((len(items) + 1, size + 1), -1, np.int32)
    for k, (room, more) in enumerate(zip(tokens.tolist(), worth.tolist())):
        last[k + 1] = last[k]
        with_it = best[:-room] + more
        last[k + 1, room:][with_it > best[room:]] = k
        np.maximum(best[room:], with_it, out=best[room:])
    found, own = np.eye(len(lengths), dtype=np.int64), np.arange(len(lengths))
    room = size - lengths
    item = last[-1, room]
    while (going := item >= 0).any():
        own, room, item = own[going], room[going], item[going]
        np.add.at(found, (own, of[item]), copies[item])
        room = room - tokens[item]
        item = last[item, room]
    return np.minimum(found, count)


def _fractional(lengths: np.ndarray, count: np.ndarray, size: int) -> list[tuple[float, dict[int, int]]]:
    """(times used, {number of a length: copies}) of a nearly optimal fractional solution, most used first."""
    weights, used, covered = np.ones(len(lengths)), {}, np.zeros(len(lengths))
    names = np.random.default_rng(0).integers(1, 2**62, len(lengths))
    for step in range(ROUNDS):
        prices = lengths * weights
        configs = _best_with_each(lengths, count, prices, size)
        keys, first = np.unique(configs @ names, return_index=True)
        configs = configs[first].astype(float)
        worth = configs @ prices
        near = worth >= (1 - NEARLY_BEST) * worth.max()
        keys, configs = keys[near], configs[near]
        row, of = np.nonzero(configs)
        copies, starts = configs[row, of], np.searchsorted(row, np.arange(len(configs)))
        most = np.minimum.reduceat(count[of] / copies, starts)
        crowded = most @ configs / count
        times = most / np.maximum.reduceat(crowded[of], starts)
        placed = times @ configs / count
        weights *= np.exp(-RATE * placed)
        weights /= weights.max()
        if step >= ROUNDS // 2:
            covered += placed
            for key, n, at, end in zip(keys.tolist(), times.tolist(), starts, [*starts[1:], len(row)]):
                if key not in used:
                    used[key] = [0, dict(zip(of[at:end].tolist(), copies[at:end].astype(int).tolist()))]
                used[key][0] += n
    scale = (count * lengths).sum() / (covered * count * lengths).sum()
    return sorted(((n * scale, config) for n, config in used.values()), key=lambda x: -x[0])


def _best_fit(lengths: np.ndarray, left: np.ndarray, size: int) -> list[tuple[int, dict[int, int]]]:
    """Pack all that is ``left``: the longest piece first, then always the longest that still fits."""
    chosen, left = [], left.copy()
    while left.any():
        config, room, i = {}, size, len(lengths)
        while (i := min(i, int(np.searchsorted(lengths, room, side="right"))) - 1) >= 0:
            if copies := min(room // int(lengths[i]), int(left[i])):
                config[i] = copies
                room -= copies * int(lengths[i])
        chosen.append(_use(config, lengths, left))
    return chosen


def _use(config: dict[int, int], lengths: np.ndarray, left: np.ndarray, most: float = math.inf) -> tuple[int, dict[int, int]]:
    """Take a configuration's pieces from ``left`` as often as they last, at most ``most`` times."""
    times = min(most, *(int(left[i]) // n for i, n in config.items()))
    for i, n in config.items():
        left[i] -= times * n
    return times, {int(lengths[i]): n for i, n in config.items()}


def configurations(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, dict[int, int]]]:
    """(times used, {length: copies}): configurations that together use every length as often as it occurs."""
    whole = [(histogram[size], {size: 1})] if histogram.get(size) else []
    lengths = np.array(sorted(x for x, n in histogram.items() if n and x < size), np.int64)
    if not len(lengths):
        return whole
    count = np.array([histogram[int(x)] for x in lengths], np.int64)
    left, chosen = count.copy(), []
    for times, config in _fractional(lengths, count, size):
        if times >= 1:
            chosen.append(_use(config, lengths, left, int(times)))
    rounded = [c for c in chosen if c[0]] + _best_fit(lengths, left, size)
    return whole + min(rounded, _best_fit(lengths, count, size), key=lambda found: sum(times for times, _ in found))


def _spread(chosen: list[tuple[int, dict[int, int]]]) -> list[tuple[int, dict[int, int]]]:
    """The same configurations, each used evenly over ``STRETCHES`` parts of the sequences."""
    stretches = [[] for _ in range(STRETCHES)]
    for i, (times, config) in enumerate(chosen):
        edges = [math.floor(times * s / STRETCHES + i * 0.618 % 1) for s in range(STRETCHES)] + [times]
        for stretch, a, b in zip(stretches, edges, edges[1:]):
            if b > a:
                stretch.append((b - a, config))
    return [used for stretch in stretches for used in stretch]


def _places(chosen: list[tuple[int, dict[int, int]]]) -> list[tuple]:
    """For each length, which of its ranks go to which sequences and offsets."""
    runs, used, base = {}, {}, 0
    for times, config in chosen:
        offset = 0
        for length, copies in config.items():
            runs.setdefault(length, []).append((used.get(length, 0), base, copies, offset))
            used[length] = used.get(length, 0) + times * copies
            offset += length * copies
        base += times
    return list(runs.items())


def packed(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS, tokenizers: str | None = None,
           order: tuple[str, str] | None = None) -> DataFrame:
    """One row per piece of a document: (id, piece, start, length, ids_crc32, sequence_id, offset).

    The pieces of a sequence stand one behind the other from offset 0. Repeated documents are packed as often as
    they occur; null, empty and very long texts are packed like others; an empty table gives an empty result.

    ``order`` names two columns that order the documents: a stretch, and the place within it. Pieces of equal length
    are then placed in that order, and sequences are numbered by the place of their first piece.
    """
    spark = docs.sparkSession
    parts = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if order:
        docs = docs.withColumns({"_part": F.col(order[0]), "_place": F.col(order[1])})
        cut = pieces(docs, id, text, size, tokenizers, ("_part", "_place")).withColumnsRenamed({"_part": "part", "_place": "place"})
    else:
        cut = pieces(docs, id, text, size, tokenizers).withColumns({"part": F.pmod(F.xxhash64("id", "piece"), F.lit(parts)), "place": F.lit(0)})
    cut = materialize(cut)
    sizes = materialize(cut.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")))
    histogram = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("n")).collect()}
    chosen = configurations(histogram, size)
    runs = spark.createDataFrame(
        _places(_spread(chosen) if order else chosen),
        "length long, runs array<struct<from_rank: long, base: long, copies: long, place: long>>")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "part").orderBy("place", "id", "piece")
    ranked = cut.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("earlier")).join(F.broadcast(runs), "length")
    ranked = ranked.withColumn("run", F.element_at(F.filter("runs", lambda r: r["from_rank"] <= F.col("rank")), -1))
    nth = F.col("rank") - F.col("run.from_rank")
    found = ranked.select(
        "id", "piece", "start", "length", "ids_crc32", "part", "place",
        (F.col("run.base") + F.floor(nth / F.col("run.copies"))).alias("sequence_id"),
        (F.col("run.place") + nth % F.col("run.copies") * F.col("length")).alias("offset"))
    if order:
        found = _numbered_in_order(materialize(found))
    return found.select(F.col("id").alias(id), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def _numbered_in_order(found: DataFrame) -> DataFrame:
    """``found`` with its sequences numbered from 0 by the part and place of their first piece."""
    first = found.filter("offset = 0").select("sequence_id", "part", "place", "piece")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = first.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("part").orderBy("place", "piece", "sequence_id")
    number = first.withColumn("number", F.row_number().over(within) - 1).join(starts, "part")
    number = number.select("sequence_id", (F.col("number") + F.col("earlier")).alias("number"))
    return found.join(number, "sequence_id").withColumn("sequence_id", F.col("number"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens."""
    return packed(read_table(spark, data_dir, "documents"))
