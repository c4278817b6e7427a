"""Quality filtering with a decision list learned from labelled documents.

Sequential covering: a rule for low quality is grown one threshold at a time on
two thirds of the labelled statistics, each step taking the condition with the
highest information gain, and then pruned from its end on the other third.
Labelled documents that a finished rule covers are set aside and the next rule
is grown, until no rule is precise enough. The ordered list becomes one Spark
conditional expression over the statistics, so applying it needs no Python
beyond the counting of words.

Learning uses at most ``SAMPLE_ROWS`` labelled documents (the lowest hashes of
their ids); the statistics and the verdict cover every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.columns import apart, restored
from brewlake.session import ship_package
from brewlake.sources.tables import read_table

SAMPLE_ROWS = 20_000
#: Least share of low-quality documents among those that a rule covers, on rows it wasn't grown on.
LEAST_PRECISION = 0.9
MAX_CONDITIONS = 4

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks")
SHARES = {
    "chars_per_word": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"), "repeat_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"), "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"), "marks_per_word": ("n_marks", "n_words"),
}

_SYMBOLS, _UPPER, _DIGITS, _MARKS = b"#*$%&|<>", bytes(range(65, 91)), b"0123456789", b"!?.,;:"


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    n = len(words)
    if n < 4:
        return 0
    first: dict[bytes, int] = {}
    ids = np.fromiter((first.setdefault(w, i) for i, w in enumerate(words)), np.int64, n)
    pairs = ids[:-1] * n + ids[1:]
    if n > 2_000_000:  # three ids no longer fit in 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, at, times = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    again = times[at] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= again
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; all zero but for ``n_lines`` where it is null or empty."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    without = lambda chars: len(data) - len(data.translate(None, chars))
    seen, again, lines = set(), 0, text.split("\n")
    for line in lines:
        if line in seen:
            again += bool(line.strip(" \t\v\f\r"))
        seen.add(line)
    return (len(words), len(text) - without(b" \t\n\v\f\r"), without(_SYMBOLS), again, _repeated_words(words),
            len(lines), without(_UPPER), without(_DIGITS), without(_MARKS))


def with_counts(docs: DataFrame, text: str = "text", to: str = "_counts") -> DataFrame:
    """``docs`` with a struct column of the ``COUNTS`` of ``text``, computed once a row."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(x) for x in texts], columns=COUNTS, dtype="int64")

    return docs.withColumn(to, counts.asNondeterministic()(F.col(text)))


def _features(counts: pd.DataFrame) -> pd.DataFrame:
    table = counts[list(COUNTS)].astype(float)
    for name, (part, whole) in SHARES.items():
        table[name] = table[part] / np.maximum(table[whole], 1)
    return table


def _feature(name: str, counts: str) -> Column:
    column = lambda c: F.col(f"{counts}.{c}").cast("double")
    if name not in SHARES:
        return column(name)
    part, whole = SHARES[name]
    return column(part) / F.greatest(column(whole), F.lit(1.0))


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, counts: str) -> Column:
        value = _feature(self.feature, counts)
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


def _covers(rule: list[Condition], table: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule]) if rule else np.ones(len(table), bool)


def _best_condition(table: pd.DataFrame, bad: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the highest gain: low-quality rows kept, times the bits by which their share rises."""
    best, chosen, base = 1e-9, None, np.log2(max(bad.mean(), 1e-9))
    for name in table.columns:
        order = np.argsort(table[name].to_numpy(), kind="stable")
        values, hits = table[name].to_numpy()[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        if not len(cuts):
            continue
        for above in (False, True):
            kept = len(values) - cuts - 1 if above else cuts + 1
            good = hits[-1] - hits[cuts] if above else hits[cuts]
            gain = good * (np.log2(np.maximum(good, 1e-9) / kept) - base)
            if gain.max() > best:
                at = cuts[gain.argmax()]
                best, chosen = gain.max(), Condition(name, above, float(values[at] + values[at + 1]) / 2)
    return best, chosen


def learn_rules(counts: pd.DataFrame, low_quality: np.ndarray) -> list[list[Condition]]:
    """An ordered list of rules, each a conjunction of thresholds that marks low quality.

    ``counts`` has the ``COUNTS`` columns. The result is empty where nothing can be learned:
    no rows, or labels of one kind.
    """
    table, bad, rules = _features(counts), np.asarray(low_quality, bool), []
    grow = np.arange(len(table)) % 3 > 0
    while bad[grow].any() and not bad[grow].all():
        rule, inside = [], grow.copy()
        while len(rule) < MAX_CONDITIONS and not bad[inside].all():
            _, condition = _best_condition(table[inside], bad[inside])
            if condition is None:
                break
            rule.append(condition)
            inside &= condition.holds(table)
        rest, worth = table[~grow], []
        for length in range(1, len(rule) + 1):
            hit = bad[~grow][_covers(rule[:length], rest)]
            worth.append((2 * hit.sum() - len(hit)) / max(len(hit), 1))
        if not rule or 2 * LEAST_PRECISION - 1 > max(worth):
            break
        rule = rule[:int(np.argmax(worth)) + 1]
        rules.append(rule)
        left = ~_covers(rule, table)
        table, bad, grow = table[left], bad[left], grow[left]
    return rules


def rule_number(rules: list[list[Condition]], counts: str = "_counts") -> Column:
    """The number (from 1) of the first rule that marks the row, 0 if none does."""
    chosen = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        covers = rule[0].column(counts)
        for condition in rule[1:]:
            covers = covers & condition.column(counts)
        chosen = F.when(covers, F.lit(number)).otherwise(chosen)
    return chosen


def base_failed(counts: str = "_counts") -> Column:
    """Under 50 words, or over half of the words in repeated three-word windows."""
    words = F.col(f"{counts}.n_words")
    return (words < 50) | (100 * F.col(f"{counts}.n_repeat_words") > 50 * words)


def fit_rules(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", quality: str = "quality") -> list[list[Condition]]:
    """Learn from the documents that ``labels`` marks 1 (good) or 0 and that pass the base checks."""
    sample = labels.select(F.col(id).alias("id"), F.col(quality).alias("good")).dropna()
    sample = sample.orderBy(F.xxhash64("id"), "id", "good").limit(SAMPLE_ROWS)
    known = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")
    rows = with_counts(known).filter(~base_failed()).select("id", "good", "_counts.*").toPandas()
    rows = rows.sort_values(["id", *COUNTS]).reset_index(drop=True)
    return learn_rules(rows, rows["good"].to_numpy() == 0)


def judged(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``_counts``, ``_base_failed``, ``_rule`` (0: no rule marks it) and ``_kept``.

    Null, empty and blank texts have no words and fail the base checks. Repeated rows are judged alike, and an
    empty table stays empty. Input columns with these names are replaced.
    """
    rules = fit_rules(docs, labels, id, text)
    scored = with_counts(docs, text).withColumns({"_base_failed": base_failed(), "_rule": rule_number(rules)})
    return scored.withColumn("_kept", ~F.col("_base_failed") & (F.col("_rule") == 0))


def good_documents(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that pass the base checks and that no learned rule marks, with their columns unchanged."""
    known = labels.select(F.col(id).alias("id"), "quality")
    return restored(judged(apart(docs, id=id, text=text), known, "id").filter("_kept"), docs)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word statistics, whether it fails the base checks, and whether it is kept."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return judged(docs.select("doc_id", "text"), labels).select(
        "doc_id", *(f"_counts.{c}" for c in COUNTS[:5]), F.col("_base_failed").alias("base_failed"),
        F.col("_kept").alias("kept"), F.col("_rule").alias("rule"))
