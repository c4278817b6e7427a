"""Keep an operator's own columns apart from those of its input, whatever their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apart(docs: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``docs`` as one column ``row``, beside the given columns under their new names.

    An operator can then add columns of any name; :func:`restored` gives the rows back as they were.
    """
    return docs.select(F.struct(*map(quoted, docs.columns)).alias("row"), *[quoted(column).alias(name) for name, column in columns.items()])


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows that are left of ``apart(docs)``, with the columns of ``docs``."""
    return rows.select(*[F.col("row").getField(name).alias(name) for name in docs.columns])


def quoted(name: str) -> Column:
    """A column by its exact name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")
