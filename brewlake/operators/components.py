"""Connected components of an edge DataFrame by alternating star contractions.

Edges always point from a larger node to a smaller one. A large-star step
links every node's larger neighbours to its smallest neighbour; a small-star
step links a node's smaller neighbours, and itself, to the smallest of them.
Neither step changes which nodes are connected, and repeating both turns each
component into one star around its smallest node in a number of steps that
grows with the logarithm of the component's size, whatever the order of the
ids along a chain. The loop ends when a step changes nothing; there is no cap.

No step gathers a node's neighbours: minima are combined before the shuffle,
and the joins that hand them back are plain equi-joins whose skewed keys
adaptive execution splits. The links after each pair of steps are stored as
Parquet in the session's checkpoint folder, which survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.session import materialize, new_work_dir


def _toward_minimum(edges: DataFrame) -> DataFrame:
    """For edges (u, v), the smallest v of each u joined back as ``m``.

    The minima are stored first: a join with an aggregate that still has to run can't be split where one ``u`` has
    very many edges.
    """
    return edges.join(materialize(edges.groupBy("u").agg(F.min("v").alias("m"))), "u")


def _contract(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (u, v) with u > v."""
    turned = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    large = _toward_minimum(edges.unionByName(turned)).filter(F.col("v") > F.col("u"))
    large = large.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
    small = _toward_minimum(large)
    moved = small.filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(small.select("u", F.col("m").alias("v"))).distinct()


def _saved(edges: DataFrame) -> DataFrame:
    """``edges`` computed once and read back from Parquet, so that Spark plans the next steps with their real size.

    A checkpoint keeps the estimated size, which each join multiplies: after ten rounds that number alone takes minutes.
    """
    folder = new_work_dir(edges.sparkSession, "links")
    edges.write.parquet(folder)
    return edges.sparkSession.read.schema(edges.schema).parquet(folder)


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free hash sum: equal for equal edge sets."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of ``edges``; ``component`` is the smallest node id
    of its component. Edges are undirected; self-loops and repeats are harmless, and an edge
    with a null end links nothing."""
    pairs = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).dropna()
    loops = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    now = _saved(pairs.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    nodes = materialize(loops)
    seen = _fingerprint(now)
    while seen[0]:
        now = _saved(_contract(now))
        before, seen = seen, _fingerprint(now)
        if seen == before:
            break
    stars = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
