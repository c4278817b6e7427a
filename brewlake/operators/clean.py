"""Required-field cleaning, its audit, and the quarantine of rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.text import all_present, is_present, space_trim
from brewlake.schema import REQUIRED_FIELDS


def require_fields(df: DataFrame, cols=REQUIRED_FIELDS) -> DataFrame:
    """Keep rows whose ``cols`` are non-null and not blank after stripping U+0020; values unchanged."""
    return df.filter(all_present(cols))


def rejection_reasons(cols=REQUIRED_FIELDS):
    """Array naming each failing field as '<field>:null' or '<field>:blank', in ``cols`` order."""
    parts = [
        F.when(F.col(c).isNull(), F.lit(f"{c}:null"))
        .when(space_trim(c) == "", F.lit(f"{c}:blank"))
        for c in cols
    ]
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def quarantine(df: DataFrame, cols=REQUIRED_FIELDS) -> DataFrame:
    """Rows failing the required-field rule, each with the reasons it failed."""
    return df.filter(~all_present(cols)).withColumn("reasons", rejection_reasons(cols))


def filter_audit(df: DataFrame, cols=REQUIRED_FIELDS) -> DataFrame:
    """One row: rows in, valid, dropped, failures per field and retention, in one pass."""
    valid = all_present(cols)
    aggs = [F.count(F.lit(1)).alias("rows_in"), F.count_if(valid).alias("rows_valid")]
    aggs += [F.count_if(~is_present(c)).alias(f"{c}_failed") for c in cols]
    out = df.agg(*aggs)
    return out.select(
        "rows_in", "rows_valid", (F.col("rows_in") - F.col("rows_valid")).alias("rows_dropped"),
        *[f"{c}_failed" for c in cols],
        F.try_divide(F.col("rows_valid").cast("double") * 100.0, F.col("rows_in").cast("double")).alias("retention_pct"),
    )
