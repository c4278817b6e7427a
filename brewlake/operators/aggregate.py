"""Counts per dimensions, roll-ups, shares and ranked top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, dims) -> DataFrame:
    """Rows per distinct ``dims`` tuple; null is a group of its own. Partial and final hash aggregate."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias("count"))


def rollup_counts(df: DataFrame, dims) -> DataFrame:
    """Counts for every prefix of ``dims`` down to the grand total, with ``level`` = columns grouped."""
    dims = list(dims)
    level = F.lit(len(dims))
    for d in dims:
        level = level - F.grouping(d)
    out = df.rollup(*dims).agg(level.cast("int").alias("level"), F.count(F.lit(1)).alias("count"))
    return out.select("level", *dims, "count")


def share_within(df: DataFrame, count_col: str, parts, name: str = "share_pct") -> DataFrame:
    """Adds ``100 * count / total over parts`` as an unrounded double."""
    w = Window.partitionBy(*parts)
    total = F.sum(count_col).over(w)
    return df.withColumn(name, F.col(count_col).cast("double") * 100.0 / total.cast("double"))


def preview(df: DataFrame, n: int, order) -> DataFrame:
    """The first ``n`` rows in a total order: a repeatable preview (top-k, no global sort)."""
    return df.orderBy(*order).limit(n)


def lower_median_by(df: DataFrame, keys, value: str, name: str, accuracy: int = 10000) -> DataFrame:
    """Exact lower median of ``value`` per ``keys`` (the k-th smallest, k = (n + 1) div 2),
    with memory bounded per group.

    A mergeable quantile sketch (``percentile_approx``, rank error at most
    n / accuracy) gives per group a value bracket around the median rank.
    Values below it are only counted; values inside it are counted per
    distinct value, so a group holds at most a few n / accuracy entries
    however large it is. Walking those counts from the number below the
    bracket finds the exact k-th value. Nulls are ignored.
    """
    keys = list(keys)
    v = F.col(value)
    eps = 3.0 / accuracy
    data = df.select(*keys, v.alias("_v")).filter(F.col("_v").isNotNull())
    bracket = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_q"))
    bracket = bracket.select(*keys, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    joined = data.join(bracket, keys)
    below = joined.groupBy(*keys).agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    inside = joined.filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))) \
        .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    dist = inside.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_v", "_c"))).alias("_vals"))
    out = bracket.join(below, keys).join(dist, keys, "left")
    k = ((F.col("_n") + 1) / 2).cast("bigint") - F.col("_below")
    # Running counts over the sorted distinct values; the first reaching k is the median.
    running = F.expr("""aggregate(_vals, named_struct('seen', 0L, 'hit', cast(null as double)),
                      (acc, x) -> named_struct('seen', acc.seen + x._c,
                                               'hit', coalesce(acc.hit, case when acc.seen + x._c >= _k then x._v end)),
                      acc -> acc.hit)""")
    return out.withColumn("_k", k).select(*keys, running.alias(name))
