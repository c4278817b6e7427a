"""Near-duplicate embeddings by random-hyperplane hashing, checked by exact cosine.

Each vector gets ``TABLES`` keys of ``BITS`` sign bits, one bit for each random
hyperplane. Two vectors at the cosine threshold of 0.98 share at least one key with a
probability above 0.999, closer ones more surely. Vectors that share a label and a key
are compared by their exact cosine in double precision, and a pair counts in the first
table where its keys agree, so no pair counts twice.

Equal vectors are folded into one before hashing. Keys shared by many vectors are cut
into tiles of ``TILE`` vectors, and every pair of tiles is compared in a place of its own:
no task holds a whole crowded key, and tasks return sums and groups, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.operators.components import connected_components
from brewlake.session import materialize, ship_package
from brewlake.sources.tables import read_table

COSINE = 0.98
TABLES = 24
BITS = 20
TILE = 256
SEED = 20


def _matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one; shorter ones are filled up with zeros."""
    width = max(map(len, vectors), default=0)
    rows = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        rows[i, :len(v)] = v
    rows /= np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sign_keys(vectors: pd.Series) -> np.ndarray:
    """(vectors, TABLES) keys of sign bits. A vector's keys don't depend on the others'."""
    rows = _matrix(vectors)
    planes = np.random.default_rng(SEED).standard_normal((rows.shape[1], TABLES * BITS))
    bits = (rows @ planes > 0).reshape(len(rows), TABLES, BITS)
    return bits @ (1 << np.arange(BITS, dtype=np.int64))


def _grouped(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` items reaches over the links (a, b)."""
    low = np.arange(n)
    while True:
        before = low.copy()
        both = np.minimum(low[a], low[b])
        np.minimum.at(low, a, both)
        np.minimum.at(low, b, both)
        np.minimum.at(low, before, low)
        low = low[low]
        if (low == before).all():
            return low


def _compared(cosine: float):
    """Compare the vectors of each ``place`` in a partition sorted by it."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        vectors, keys = _matrix(rows["embedding"]), np.array(rows["keys"].tolist(), np.int64).reshape(len(rows), -1)
        place, tile, table = rows["place"].to_numpy(), rows["tile"].to_numpy(), rows["table"].to_numpy()
        across, copies = rows["across"].to_numpy(), rows["copies"].to_numpy()
        left, right = [], []
        for step in range(1, len(rows)):
            a = np.flatnonzero(place[step:] == place[:-step])
            if not len(a):
                break
            a = a[~across[a] | (tile[a] != tile[a + step])]
            a = a[np.einsum("ij,ij->i", vectors[a], vectors[a + step]) >= cosine]
            earlier = np.arange(keys.shape[1]) < table[a, None]
            a = a[~((keys[a] == keys[a + step]) & earlier).any(axis=1)]
            left.append(a)
            right.append(a + step)
        a, b = (np.concatenate(x) if x else np.array([], np.int64) for x in (left, right))
        sums = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        ids, hit = rows["first"].to_numpy(), sums > 0
        return pd.DataFrame({"first": ids[hit], "links": sums[hit].astype(np.int64), "to": ids[_grouped(len(rows), a, b)][hit]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = pd.concat([waiting, batch], ignore_index=True) if waiting is not None else batch
            if len(rows):
                done = rows["place"].to_numpy() != rows["place"].iloc[-1]
                if done.any():
                    yield links(rows[done].reset_index(drop=True))
                waiting = rows[~done]
        if waiting is not None and len(waiting):
            yield links(waiting.reset_index(drop=True))

    return run


def linked_vectors(vectors: DataFrame, id: str = "vec_id", embedding: str = "embedding", label: str = "label", cosine: float = COSINE) -> DataFrame:
    """(id, n_links, component_id, kept) for every row: the other rows of the same label within the cosine
    threshold, the smallest id reachable over such links, and whether that is the row itself.

    A null label, and a vector that is null, empty, zero or holds a null or non-finite number, links with nothing,
    and neither do vectors of different lengths. Repeated rows link with each other like other equal vectors.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(embedding).alias("embedding"))
    sound = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    usable = F.col("label").isNotNull() & F.coalesce(F.forall("embedding", sound) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))

    @F.pandas_udf("array<long>")
    def keys(embeddings: pd.Series) -> pd.Series:
        return pd.Series(list(sign_keys(embeddings)))

    single = rows.filter("embedding is not null").groupBy("label", "embedding").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    single = materialize(single.withColumn("keys", keys.asNondeterministic()("embedding")))
    keyed = single.select("first", "label", F.size("embedding").alias("size"), F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "size", "table", "key"]
    shared = keyed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    tiled = keyed.join(shared, bucket).withColumn("tiles", tiles).withColumn("tile", F.pmod(F.xxhash64("first"), "tiles").cast("int"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    low, high = F.least("tile", "other"), F.greatest("tile", "other")
    placed = tiled.select("first", "table", "tile", (F.col("tile") != F.col("other")).alias("apart"), F.xxhash64(*bucket, low, high).alias("place"), (low != high).alias("across"))
    placed = placed.join(single.select("first", "copies", "embedding", "keys"), "first").drop("apart")
    found = materialize(placed.repartition("place").sortWithinPartitions("place").mapInPandas(_compared(cosine), "first long, links long, to long"))

    groups = connected_components(found.select(F.col("first").alias("src"), F.col("to").alias("dst")))
    sums = found.groupBy("first").agg(F.sum("links").alias("links"))
    known = single.select("first", "copies", "label", "embedding").join(sums, "first", "left").join(groups, F.col("first") == groups.node, "left")
    known = materialize(known.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    out = rows.join(known, ["label", "embedding"], "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col(id) == F.col("component_id"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its near-duplicate links within its label."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
