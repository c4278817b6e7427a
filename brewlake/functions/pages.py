"""Expressions over raw page bodies.

A body counts as a page of records only when its whole text is one JSON
value. Spark's JSON parsers stop after the first complete value and ignore
what follows, so the body is parsed as the first element of an array whose
second and last element is a sentinel string: ``[`` body ``,"\u0000end\u0000"]``.
Text after the body's value either breaks that array or pushes the sentinel
out of second place (a stray ``]`` closes the array before the sentinel), so
the parse holds exactly two elements, the sentinel last, only when the body
is a single JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Second element appended after the body; decoded it reads NUL "end" NUL.
SENTINEL_JSON = ',"\\u0000end\\u0000"]'
SENTINEL = "\x00end\x00"


def computed_once(df: DataFrame, **columns) -> DataFrame:
    """``df`` with more columns, each computed once a row however many later filters and columns use it.

    Spark copies the expression of a plain column into every filter on it; it doesn't do so for a generator's output.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def wrapped_parse(body: str = "body") -> Column:
    """``[`` body ``,`` sentinel ``]`` parsed as a VARIANT; null when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(SENTINEL_JSON)))


def is_single(wrapped: Column) -> Column:
    """The body is one JSON value and nothing else: exactly two elements, the sentinel last."""
    return F.coalesce(
        wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(SENTINEL))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull(),
        F.lit(False),
    )


def whole_value(body: str = "body") -> Column:
    """The body as a VARIANT when it is exactly one JSON value, else null."""
    w = wrapped_parse(body)
    return F.when(is_single(w), F.try_variant_get(w, "$[0]", "variant"))


def is_object(v: Column) -> Column:
    return F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))


def json_kind(v: Column) -> Column:
    """JSON kind of a VARIANT value: number, string, boolean, null, object, array; SQL null when absent."""
    return kind_of_schema(F.schema_of_variant(v))


def kind_of_schema(s: Column) -> Column:
    """:func:`json_kind` from what ``schema_of_variant`` returned."""
    return (
        F.when(s.isNull(), F.lit(None))
        .when(s == "VOID", F.lit("null"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(F.startswith(s, F.lit("OBJECT")), F.lit("object"))
        .when(F.startswith(s, F.lit("ARRAY")), F.lit("array"))
        .otherwise(F.lit("number"))
    )
