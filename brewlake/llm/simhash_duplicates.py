"""Near-duplicate documents by SimHash fingerprints, found with pigeonring filtering.

A fingerprint bit is set when more than half of the document's word shingles
have it set in their 64-bit hash. To find all pairs within ``max_bits`` bits,
the fingerprint is cut into ``max_bits + 1`` segments arranged in a ring. If two
fingerprints are that close, some segment starts a chain along the ring whose
running difference never exceeds its proportional share of the budget
(``chain length * max_bits / segments``). So the first segment is equal and the
second differs in at most one bit, which leaves one of its halves equal: that
segment and half are the join key. The rest of the chain prunes the candidates
before the full Hamming distance is checked.

Work grows with the number of distinct fingerprints: exact copies are folded
together first. Where more than ``BUCKET_ROWS`` distinct fingerprints share a
key, pairs are not formed. Two fingerprints lie within two bits of each other
exactly if one changed bit (or none) takes both to a common value, so each is
listed under its own value and the 64 values one bit away, and linked to the
smallest fingerprint listed there: the same groups from 65 rows a fingerprint.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.columns import apart, restored
from brewlake.operators.components import connected_components
from brewlake.session import materialize, ship_package
from brewlake.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Distinct fingerprints under one key up to which pairs are compared one by one.
BUCKET_ROWS = 64

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLACES = (np.arange(8) * 256).astype(np.uint16)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, HASH_SEED)], np.uint64)
    else:
        gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        starts = [0, *(gaps + 1).tolist()]
        ends = [*gaps.tolist(), len(joined)][shingle_words - 1:]
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACES).ravel(), minlength=2048)
    ones = (by_byte.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, to: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of ``text`` as a long column."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return docs.withColumn(to, simhash.asNondeterministic()(F.col(text)))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each ring segment; the widths add up to 64."""
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _mask(first: int, width: int) -> int:
    bits = ((1 << width) - 1) << first
    return bits - (1 << 64) if bits >> 63 else bits


def _keyed(prints: DataFrame, max_bits: int) -> DataFrame:
    """(start, key, fp): two rows for each segment, one for each half of the segment after it."""
    ring, keys = _segments(max_bits), []
    for i, (first, width) in enumerate(ring):
        after, span = ring[(i + 1) % len(ring)]
        for half, (at, bits) in enumerate(((after, span // 2), (after + span // 2, span - span // 2))):
            kept = F.lit(_mask(first, width) | _mask(at, bits)).cast("long")
            keys.append(F.struct(F.lit(2 * i + half).alias("start"), F.col("fp").bitwiseAND(kept).alias("key")))
    return prints.select("fp", F.inline(F.array(*keys)))


def _chain_holds(max_bits: int):
    """The pigeonring conditions on ``a.fp`` and ``b.fp`` for the chain that begins at ``start``."""
    ring, n = _segments(max_bits), max_bits + 1
    differ = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    holds = F.lit(True)
    for length in range(2, n):
        masks = []
        for i in range(n):
            mask = 0
            for k in range(length):
                mask |= _mask(*ring[(i + k) % n])
            masks += [F.lit(mask).cast("long")] * 2
        here = F.element_at(F.array(*masks), F.col("a.start") + 1)
        holds = holds & (F.bit_count(differ.bitwiseAND(here)) <= length * max_bits // n)
    return holds & (F.bit_count(differ) <= max_bits)


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (src, dst) that connect exactly the distinct ``fp`` values within ``max_bits`` bits
    of each other, directly or through others. ``max_bits`` is 1 or 2."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    keyed = _keyed(prints, max_bits)
    sizes = keyed.groupBy("start", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = materialize(keyed.join(sizes, ["start", "key"]))
    few = shared.filter(F.col("n") <= BUCKET_ROWS)
    pairs = few.alias("a").join(
        few.alias("b"),
        (F.col("a.start") == F.col("b.start")) & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.fp") < F.col("b.fp")) & _chain_holds(max_bits))
    pairs = pairs.select(F.col("a.fp").alias("src"), F.col("b.fp").alias("dst"))
    crowded = shared.filter(F.col("n") > BUCKET_ROWS).select("fp").distinct()
    flips = [F.col("fp")]
    if max_bits == 2:
        flips += [F.col("fp").bitwiseXOR(F.lit(_mask(b, 1)).cast("long")) for b in range(64)]
        near = crowded.select("fp", F.explode(F.array(*flips)).alias("at"))
        first = near.groupBy("at").agg(F.min("fp").alias("dst"), F.count(F.lit(1)).alias("n")).filter("n > 1")
        linked = near.join(first, "at").filter("fp <> dst").select(F.col("fp").alias("src"), "dst")
    else:
        ones = [F.col("fp").bitwiseXOR(F.lit(_mask(b, 1)).cast("long")) for b in range(64)]
        near = crowded.select("fp", F.explode(F.array(*ones)).alias("dst"))
        linked = near.join(crowded.select(F.col("fp").alias("dst")), "dst").select(F.col("fp").alias("src"), "dst")
    return pairs.unionByName(linked)


def _linked_prints(seen: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(fp, first) with the smallest id of each fingerprint in ``seen``, and (fp, first, component) of the linked ones."""
    prints = materialize(seen.groupBy("fp").agg(F.min("id").alias("first")))
    groups = connected_components(close_fingerprints(prints.select("fp"), max_bits))
    return prints, materialize(prints.join(groups, prints.fp == groups.node).select("fp", "first", "component"))


def simhash_groups(docs: DataFrame, id: str = "doc_id", text: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) for every row: its SimHash as 16 hex digits and the smallest
    id reachable over links of at most ``max_bits`` differing bits, its own included.

    A null, empty or blank text has fingerprint zero and links like any other. Other columns of
    ``docs`` are not used. A repeated id stays repeated; an empty table gives an empty result.
    """
    seen = with_fingerprint(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "text", shingle_words, "fp")
    seen = materialize(seen.select("id", "fp"))
    prints, linked = _linked_prints(seen, max_bits)
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    moved = linked.join(lowest, "component").select("fp", "lowest")
    named = materialize(prints.join(moved, "fp", "left").select("fp", F.coalesce("lowest", "first").alias("component_id")))
    return seen.join(named, "fp").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, id: str = "doc_id", text: str = "text",
                      shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one with the smallest id.

    Null ids come after all others. Of rows that share the id and the fingerprint, any one stays.
    """
    marked = with_fingerprint(apart(docs, id=id, text=text), "text", shingle_words, "fp").drop("text")
    seen = materialize(marked.select("id", "fp"))
    prints, linked = _linked_prints(seen, max_bits)
    rank = F.struct(F.col("first").isNull().alias("unnamed"), "first", "fp")
    kept = linked.groupBy("component").agg(F.min(rank).alias("kept")).select("kept.fp", "kept.first")
    alone = prints.join(linked, "fp", "left_anti").select("fp", "first")
    kept = materialize(alone.unionByName(kept).select(F.col("fp").alias("kept_fp"), F.col("first").alias("kept_id")))
    rows = marked.join(kept, (F.col("fp") == F.col("kept_fp")) & F.col("id").eqNullSafe(F.col("kept_id")), "left_semi")
    return restored(rows.dropDuplicates(["fp"]), docs)


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint over three-word shingles and its near-duplicate group at two bits."""
    return simhash_groups(read_table(spark, data_dir, "documents"))
