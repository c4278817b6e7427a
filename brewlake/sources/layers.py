"""Publish and read back the silver, gold and side tables.

Silver is Parquet partitioned by its location key and replaced as a whole:
overwrite is static, so a location missing from the new result loses its
folder. Rows are rebalanced on the key before the write, which keeps one file
group per location while letting adaptive execution split a hot location
over several tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class EmptyResultError(RuntimeError):
    """Raised instead of replacing a table with an empty result."""


def publish_partitioned(df: DataFrame, path: str, partition_col: str, nonempty_witness: DataFrame | None = None) -> None:
    """Replace the table at ``path`` with ``df``, one folder per ``partition_col`` value.

    ``nonempty_witness`` is a cheaper DataFrame that is empty exactly when
    ``df`` is (for silver: the valid input rows). The check reads until its
    first row, so it costs a short scan rather than a second computation of
    the shuffle behind ``df``. The old table is kept when the result is empty.
    """
    witness = nonempty_witness if nonempty_witness is not None else df
    if witness.isEmpty():
        raise EmptyResultError(f"refusing to replace {path} with an empty result")
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_col)
        .parquet(path)
    )


def publish(df: DataFrame, path: str) -> None:
    """Replace the unpartitioned table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a published table with the schema of ``like``.

    Giving the schema keeps partition values as the strings that were
    written (no '007' turning into 7) and the column order of ``like``.
    """
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)
