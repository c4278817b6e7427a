"""Interleave sources so that every stretch of the corpus holds them in their target weights.

Each source's documents, in a fixed random order, are cut into blocks of about
``BLOCK_CHARS`` characters. Block ``j`` of a source with weight ``w`` may start at
slot ``floor(j / w)`` and is due by slot ``ceil((j + 1) / w)``; giving each slot to the
released block that is due first keeps every source within one block of its
target at every slot, however long the corpus. The schedule needs only the number
of blocks of each source. When a source runs out, the others go on in their own
proportions, so every document is placed exactly once.

Placing the documents takes DataFrame operations only. A source of any size is
numbered in hashed parts whose lengths are then summed, not in one window.
"""

from __future__ import annotations

import heapq
import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.llm.columns import apart, restored
from brewlake.session import materialize
from brewlake.sources.tables import read_table

BLOCK_CHARS = 200_000
#: The schedule covers every source; more distinct names than this are not data sources.
MAX_SOURCES = 5_000
#: Power of a source's size that is its target weight where none are given; 1 keeps the natural shares.
TEMPERATURE = 0.7


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, list[int]]:
    """The slots of each source's blocks, by earliest deadline among released blocks.

    Releases and deadlines follow from the exact targets: how many blocks of each source
    are due at a time, at proportions that change whenever a source has run out.
    """
    left, now = {s: float(n) for s, n in blocks.items() if n > 0}, 0.0
    due = {s: ([0.0], [0.0]) for s in left}
    while left:
        total = math.fsum(weights[s] for s in left)
        step = min(n * total / weights[s] for s, n in left.items())
        now += step
        for s in list(left):
            left[s] -= step * weights[s] / total
            if left[s] < 1e-6:
                del left[s]
            due[s][0].append(now)
            due[s][1].append(blocks[s] - left.get(s, 0.0))
    times = {s: np.interp(np.arange(blocks[s] + 1), reached, at) for s, (at, reached) in due.items()}
    release = {s: np.floor(t[:-1] + 1e-6).astype(int).tolist() for s, t in times.items()}
    deadline = {s: np.ceil(t[1:] - 1e-6).astype(int).tolist() for s, t in times.items()}
    taken, ready = {s: [] for s in blocks}, []
    waiting = [(0, s) for s in sorted(release)]
    for slot in range(sum(map(len, release.values()))):
        while waiting and (waiting[0][0] <= slot or not ready):
            _, s = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline[s][len(taken[s])], s))
        _, s = heapq.heappop(ready)
        taken[s].append(slot)
        if len(taken[s]) < blocks[s]:
            heapq.heappush(waiting, (release[s][len(taken[s])], s))
    return taken


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, id: str = "doc_id", text: str = "text",
          source: str = "source", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``_slot``, ``_block`` and ``_offset``; in the order of (_slot, _offset) sources keep their weights.

    ``weights`` are relative and name every source (a null source is ``""``); without them a source weighs its
    characters to the power ``TEMPERATURE``. Null and empty texts are placed as one character. Repeated rows each
    get a place; an empty table stays empty.
    """
    spark = docs.sparkSession
    parts = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    named = docs.withColumns({
        "_source": F.coalesce(F.col(source).cast("string"), F.lit("")), "_hash": F.xxhash64(F.col(id)),
        "_chars": F.coalesce(F.length(text), F.lit(0)).cast("long") + 1})
    named = named.withColumn("_part", F.pmod("_hash", F.lit(parts)))
    sizes = materialize(named.groupBy("_source", "_part").agg(F.sum("_chars").alias("_size")))
    totals = {r[0]: r[1] for r in sizes.groupBy("_source").agg(F.sum("_size")).limit(MAX_SOURCES + 1).collect()}
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    if weights is None:
        weights = {s: n ** TEMPERATURE for s, n in totals.items()}
    if missing := sorted(s for s in totals if not weights.get(s, 0) > 0):
        raise ValueError(f"no positive weight for the sources {missing[:10]}")
    plan = schedule({s: (n - 1) // block_chars + 1 for s, n in totals.items()}, weights)
    kind = "array<struct<_source: string, slots: array<long>>>"
    lists = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps([{"_source": s, "slots": x} for s, x in plan.items()])), kind)))
    slots = lists.select("_source", F.posexplode("slots").alias("_block", "_slot")).withColumn("_block", F.col("_block").cast("long"))

    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_source", "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    earlier = Window.partitionBy("_source", "_part").orderBy("_hash", id).rowsBetween(Window.unboundedPreceding, -1)
    placed = named.withColumn("_within", F.coalesce(F.sum("_chars").over(earlier), F.lit(0)))
    placed = placed.join(starts, ["_source", "_part"])
    placed = placed.withColumn("_offset", F.col("_start") + F.col("_within"))
    placed = placed.withColumn("_block", F.floor(F.col("_offset") / block_chars))
    return placed.join(F.broadcast(slots), ["_source", "_block"])


def mixed_documents(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` in mixed order, with their columns unchanged: each part file holds the sources in their weights."""
    placed = mixed(apart(docs, doc_id="doc_id", text="text", source="source"), weights)
    return restored(placed.orderBy("_slot", "_offset", "doc_id"), docs)


def document_mixing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a corpus that keeps its sources at tempered weights throughout."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    placed = mixed(docs).select("doc_id", "source", F.col("_slot").alias("slot"), F.col("_block").alias("block"), F.col("_offset").alias("offset"))
    return placed.orderBy("slot", "offset", "doc_id")
