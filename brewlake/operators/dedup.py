"""Keep one row per key, and measure what deduplication removes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys, order) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Written as ``row_number() = 1`` over the key, which Spark plans as a
    partial WindowGroupLimit in each map task, one shuffle on the key, and a
    final window: a key with many rows ships at most one row per map task.
    Rows tied on every ``order`` column must be exact copies for the choice
    to be deterministic. Columns keep their input order.
    """
    keys, order = list(keys), list(order)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def exact_copies(df: DataFrame, identity=None) -> DataFrame:
    """Each distinct row occurring more than once, with its number of copies (nulls equal).

    ``identity`` names columns in which only copies of a row agree; just these are then read, shuffled and
    returned. Without it full rows are compared.
    """
    return df.groupBy(*(identity or df.columns)).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def dedup_audit(df: DataFrame, key: str = "id", identity=None) -> DataFrame:
    """One row: rows before and after keeping one per ``key``, removed, exact copies, largest group.

    Distinct rows are counted first (combined map-side), then folded per
    key, so no step holds all rows of one key. ``identity`` names columns in
    which only copies of a row agree; without it full rows are compared.
    """
    per_row = df.groupBy(*dict.fromkeys([key, *(identity or df.columns)])).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    agg = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_distinct")), F.lit(0)).cast("bigint").alias("exact_copies"),
        F.max("_rows").cast("bigint").alias("max_rows_per_id"),
    )
    return agg.select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("removed"),
        "exact_copies", "max_rows_per_id",
    )
