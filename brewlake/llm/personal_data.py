"""Find personal data in texts, and the words that give it away.

Addresses, card and phone numbers are found by their shape. Hiding them isn't enough
where other words point to them, such as a name that stands beside one address again
and again. How strongly a word reveals a protected value is measured on the corpus by
information: of the bits needed to name the value, how many are still missing once the
word is known. Words that leave at most ``GENERALISE_BITS`` are given a general form, those
that leave at most ``REMOVE_BITS`` are removed.

Texts are read twice. The first pass counts words beside protected values; a word seen with
too many different values there can't reveal any and is dropped at once. The second looks
for the others in all texts, for how many hold them at all. They go to the tasks as a bitmap
of fixed size, and what it lets through by chance is sorted out by an exact join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from brewlake.session import materialize, ship_package
from brewlake.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
GENERALISED, REMOVED = "generalise", "remove"
KINDS = (*BASE_KINDS, GENERALISED, REMOVED)

GENERALISE_BITS, REMOVE_BITS = 1.0, 0.25
#: Bits by which a word must make a value more likely; values that many texts share reveal little.
LEAST_GAIN = 5.0
#: Different texts that must hold the word beside the value. Copies of a text count once.
LEAST_TEXTS = 3
#: Words on each side of a value that count as beside it, looked for within so many characters.
NEAR_WORDS, REACH = 8, 200
BITMAP_BITS = 1 << 27

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(free, at + 1))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str | None) -> list[Span]:
    """(kind, start, end) of the values found by shape, in the order of ``BASE_KINDS`` and then of the text."""
    text = text or ""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for m in _DIGIT_GROUPS.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGITS.sub("", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return found


def _masked(text: str, spans: list[Span]) -> str:
    """The text with its protected values blanked out, at the same length."""
    pieces, at = [], 0
    for start, end in sorted((start, end) for _, start, end in spans):
        pieces += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def values_and_words(text: str, spans: list[Span]) -> dict[str, tuple[set[str], int]]:
    """For each protected value of a text: the words beside it, and a mark that copies of the passage share."""
    plain, found = _masked(text, spans), {}
    for kind, start, end in spans:
        value = f"{kind}:{text[start:end].lower() if kind in ('email', 'ip') else _NOT_DIGITS.sub('', text[start:end])}"
        low, high = max(0, start - REACH), min(len(text), end + REACH)
        before = [w.lower() for w in _WORD.findall(plain, low, start)][low > 0:]
        after = [w.lower() for w in _WORD.findall(plain, end, high)]
        after = after[:-1] if high < len(text) else after
        words, mark = found.get(value, (set(), 1 << 32))
        mark = min([mark, *(crc32(f"{a} {b}".encode("utf-8", "replace")) for a, b in pairwise(before + after))])
        found[value] = words | set(before[-NEAR_WORDS:] + after[:NEAR_WORDS]), mark
    return found


def _beside_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of texts as (value, word, mark, n): of all texts, per value, per word beside any value, and per pair."""
    for batch in batches:
        rows = [(None, None, None, batch.num_rows)]
        for text in batch.column("text").to_pylist():
            if spans := base_spans(text):
                found = values_and_words(text, spans)
                rows += [(None, word, None, 1) for word in set().union(*(words for words, _ in found.values()))]
                for value, (words, mark) in found.items():
                    rows.append((value, None, None, 1))
                    rows += [(value, word, mark, 1) for word in words]
        columns = zip(("value", "word", "mark", "n"), zip(*rows), (pa.string(), pa.string(), pa.int64(), pa.int64()))
        yield pa.RecordBatch.from_pydict({name: pa.array(values, kind) for name, values, kind in columns})


def _suspects(texts: DataFrame) -> tuple[DataFrame, int]:
    """(word, value, n_both, n_value) of the pairs that may reveal a value, and the number of texts."""
    found = texts.select("text").mapInArrow(_beside_values, "value string, word string, mark long, n long")
    marked = found.groupBy("value", "word", "mark").agg(F.sum("n").alias("n"))
    counts = materialize(marked.groupBy("value", "word").agg(F.sum("n").alias("n"), F.count("mark").alias("texts")))
    total = counts.filter("value is null and word is null").agg(F.sum("n")).first()[0] or 0
    near = counts.filter("value is null and word is not null").select("word", F.col("n").alias("n_word"))
    values = counts.filter("value is not null and word is null").select("value", F.col("n").alias("n_value"))
    pairs = counts.filter((F.col("texts") >= LEAST_TEXTS) & F.col("value").isNotNull()).select("value", "word", F.col("n").alias("n_both"))
    pairs = pairs.join(near, "word").filter(_missing_bits() <= GENERALISE_BITS).drop("n_word").join(values, "value")
    return materialize(pairs), total


def _missing_bits() -> Column:
    """The bits still missing to name the value, once a text is known to hold the word."""
    return F.log2(F.col("n_word") / F.col("n_both"))


def _bitmap(words: DataFrame) -> bytes | None:
    """A bit for the hash of each ``word``; None where there are no words."""
    places = words.select((F.crc32("word") % BITMAP_BITS + 1).alias("place"))
    bits = places.selectExpr("bitmap_bucket_number(place) AS part", "bitmap_bit_position(place) AS bit")
    parts = bits.groupBy("part").agg(F.expr("bitmap_construct_agg(bit)").alias("bits")).collect()
    out = bytearray(BITMAP_BITS // 8)
    for part, held in parts:
        out[(part - 1) * len(held):part * len(held)] = held
    return bytes(out) if parts else None


def _spans(docs: DataFrame, id: str, text: str) -> DataFrame:
    """(id, print, spans) of every row, with the hash of its text as ``print``."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("print"), F.col(text).cast("string").alias("text"))
    suspects, total = _suspects(texts.filter("text is not null"))
    bitmap = spark.sparkContext.broadcast(_bitmap(suspects))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    kinds = [to_arrow_type(texts.schema["id"].dataType), pa.int64(), pa.list_(span), pa.list_(span)]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        for batch in batches:
            base, words = [], []
            for text in batch.column("text").to_pylist():
                own = base_spans(text)
                base.append(as_rows(own))
                words.append(as_rows(_marked_words(text, own, bitmap.value)) if text and bitmap.value else [])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("print"), pa.array(base, kinds[2]), pa.array(words, kinds[3])], ["id", "print", "base", "words"])

    kind = "array<struct<kind: string, start: long, end: long>>"
    schema = f"id {texts.schema['id'].dataType.simpleString()}, print long, base {kind}, words {kind}"
    rows = materialize(texts.mapInArrow(found, schema).withColumn("row", F.monotonically_increasing_id()))
    held = rows.select("row", F.explode("words").alias("at")).select("row", F.col("at.kind").alias("word"), "at.start", "at.end")
    spread = held.select("row", "word").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    gain = F.log2(F.col("n_both") * F.lit(float(total)) / (F.col("n_word") * F.col("n_value")))
    telling = suspects.join(spread, "word").filter((_missing_bits() <= GENERALISE_BITS) & (gain >= LEAST_GAIN))
    telling = telling.groupBy("word").agg(F.min(_missing_bits()).alias("bits"))
    action = F.when(F.col("bits") <= REMOVE_BITS, REMOVED).otherwise(GENERALISED)
    extra = held.join(telling, "word").groupBy("row").agg(F.sort_array(F.collect_list(F.struct(action.alias("kind"), "start", "end"))).alias("extra"))
    return rows.join(extra, "row", "left").select("id", "print", F.concat("base", F.coalesce("extra", F.array().cast(kind))).alias("spans"))


def _marked_words(text: str, base: list[Span], bitmap: bytes) -> Iterator[Span]:
    """(word, start, end) of the words whose bit is set, outside the ``base`` spans."""
    known = {}
    for word in set(_WORD.findall(text)):
        place = crc32(word.lower().encode("utf-8", "replace")) % BITMAP_BITS
        if bitmap[place >> 3] >> (place & 7) & 1:
            known[word] = word.lower()
    if known:
        for m in _WORD.finditer(_masked(text, base)):
            if m[0] in known:
                yield known[m[0]], *m.span()


def personal_spans(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, spans) of every row: the kind, start and end (in characters, exclusive) of what gives a person away.

    Spans go by kind, in the order of ``KINDS``, and then by start. Null and empty texts have none; a repeated
    row is a text of its own; null ids are kept, and other columns aren't used.
    """
    return _spans(docs, id, text).select(F.col("id").alias(id), "spans")


def hidden(text: str, spans: list[Span]) -> str:
    """The text without the values and words in ``spans``. What is generalised leaves its class behind."""
    pieces, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if end > at:
            word = text[start:end]
            general = "[number]" if any(map(str.isdigit, word)) else "[name]" if word[:1].isupper() else "[word]"
            pieces += [text[at:start], f"[{kind}]" if kind in BASE_KINDS else general if kind == GENERALISED else "", ""]
            at = end
    return "".join([*pieces, text[at:]])


def sanitised(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the spans of ``personal_spans`` hidden in ``text``; rows and other columns stay as they are."""
    spans = _spans(docs, id, text).filter(F.size("spans") > 0).dropDuplicates(["id", "print"])
    spans = spans.select(F.struct("id", "print").alias("_found"), F.col("spans").alias("_spans"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else hidden(t, [(x["kind"], x["start"], x["end"]) for x in s]) for t, s in zip(texts, found)], dtype=object)

    left = docs.select(F.struct(*map(F.col, docs.columns)).alias("_doc"))
    rows = left.join(spans, F.struct(F.col(f"_doc.`{id}`").alias("id"), F.xxhash64(f"_doc.`{text}`").alias("print")).eqNullSafe(F.col("_found")), "left")
    return rows.select(*[without(f"_doc.`{c}`", "_spans").alias(c) if c == text else F.col(f"_doc.`{c}`").alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document holds of each kind, with a digest of the values found by shape and all spans as text."""
    found = personal_spans(read_table(spark, data_dir, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
