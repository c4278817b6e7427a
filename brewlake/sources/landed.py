"""Parse landed raw page bodies into documents and records.

Each body is parsed once into a VARIANT, entirely JVM-side. A body is a page
of records only when its whole text is one JSON array; each object element is
a record. Cut-off, zero-byte and non-array bodies yield no records and are
classified instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.pages import computed_once, is_object, is_single, wrapped_parse
from brewlake.schema import NUMERIC_FIELDS, RECORD_FIELDS


#: A decimal number as text; words that a cast would also take, such as NaN or 12.5d, are not numbers.
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


#: From this size on, a body that fails to parse may be valid JSON that a VARIANT (128 MiB, up to 6 bytes for 2 of text) can't hold.
LARGE_BODY = 16 * 2**20


def documents(pages: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``_elements`` (the array elements, or null), ``kind`` ('array', 'empty' or
    'corrupt') and ``reason`` (null for arrays of objects, else 'zero_bytes', 'not_json'
    or 'not_array').

    The wrapped body is parsed once, whatever is filtered later, and the
    elements are read straight from its first value. A valid array too large for a
    VARIANT stops the job with an error that says so; it never counts as corrupt.
    """
    # A record that repeats a key keeps its last value instead of making its whole page unreadable.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    too_large = F.octet_length(F.col(body)) >= LARGE_BODY
    fails = F.raise_error(F.lit("a page body is a valid JSON array too large to parse; land it as several pages")).cast("variant")
    d = computed_once(pages, _w=wrapped_parse(body))
    w = F.when(F.col("_w").isNull() & too_large & F.json_array_length(F.col(body)).isNotNull(), fails).otherwise(F.col("_w"))
    d = computed_once(d, _single=is_single(w), _elements=F.when(is_single(F.col("_w")), F.try_variant_get(F.col("_w"), "$[0]", "array<variant>")))
    empty = F.length(F.col(body)) == 0
    kind = F.when(empty, F.lit("empty")).when(F.col("_elements").isNotNull(), F.lit("array")).otherwise(F.lit("corrupt"))
    all_objects = F.forall(F.col("_elements"), lambda e: is_object(e))
    reason = (
        F.when(empty, F.lit("zero_bytes"))
        .when(~F.col("_single"), F.lit("not_json"))
        .when(F.col("_elements").isNull() | ~all_objects, F.lit("not_array"))
    )
    return d.withColumn("kind", kind).withColumn("reason", reason).drop("_w", "_single")


def record_field(el, name: str):
    """One record field of a VARIANT object: coordinates as doubles (numeric strings read as
    their number, other strings as null), everything else as the string given."""
    path = field_path(name)
    text = F.try_variant_get(el, path, "string")
    if name not in NUMERIC_FIELDS:
        return text
    return F.when(text.rlike(NUMBER), F.try_variant_get(el, path, "double"))


def field_path(name: str) -> str:
    """The path of a top-level field in a VARIANT object."""
    return f"$.{name}" if name.replace("_", "").isalnum() else f"$['{name}']"


def records(pages: DataFrame, keep, body: str = "body", fields=RECORD_FIELDS) -> DataFrame:
    """One row per object element of each array body: ``keep`` columns, 0-based ``position``,
    then ``fields``. Repeated elements give repeated rows; missing keys read as null."""
    return records_from_documents(documents(pages, body), keep, fields)


def records_from_documents(d: DataFrame, keep, fields=RECORD_FIELDS) -> DataFrame:
    """Like :func:`records`, over the output of :func:`documents`."""
    x = d.select(*keep, F.posexplode_outer(F.col("_elements")).alias("position", "_el"))
    x = x.filter(is_object(F.col("_el")))
    return x.select(*keep, F.col("position").cast("int").alias("position"),
                    *[record_field(F.col("_el"), f).alias(f) for f in fields])
