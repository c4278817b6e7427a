"""Filter captured URLs by dated list entries, each capture by the lists as they stood when it was fetched.

An entry names a domain (``example.com``, its subdomains included) or a path under a
host (``example.com/forum``), an action, and the time it takes effect; a later entry
for the same pattern replaces it, and the action ``remove`` ends it. Entries thus become
validity intervals. A capture is listed under every domain and path it belongs to, and a
temporal equi-join keeps the entries that were valid at its fetch time. Of those the one
with the most specific pattern decides.

Captures of the same address at the same time are folded before they meet the lists. A
domain that most captures share is a skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.session import materialize

REMOVE = "remove"


def host(url: Column) -> Column:
    """The lower-cased host of a URL without user, port or trailing dot; empty where there is none."""
    found = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.lower(F.regexp_replace(found, r"\.$", ""))


def patterns(url: Column) -> Column:
    """Every pattern that covers ``url``, from its top domain down to its full path."""
    labels = F.split(host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat_ws(".", F.slice(labels, -n, n)))
    path = F.regexp_extract(url, r"^\s*[^/?#]*//[^/?#]*/([^?#]*)", 1)
    steps = F.filter(F.split(path, "/"), lambda s: s != "")
    under = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.concat_ws("/", host(url), F.slice(steps, 1, n)))
    return F.when(host(url) == "", F.array().cast("array<string>")).otherwise(
        F.when(F.size(steps) > 0, F.concat(domains, under)).otherwise(domains))


def validity(entries: DataFrame) -> DataFrame:
    """(pattern, action, valid_from, valid_to) from dated entries (pattern, action, effective_at).

    ``valid_to`` is exclusive and null while an entry stands. Entries without a pattern, action or time
    are ignored; of several for one pattern and time, the last action by name holds.
    """
    dated = entries.select(F.lower(F.regexp_replace(F.trim("pattern"), r"/+$", "")).alias("pattern"), "action", "effective_at")
    dated = dated.dropna().groupBy("pattern", "effective_at").agg(F.max("action").alias("action"))
    following = F.lead("effective_at").over(Window.partitionBy("pattern").orderBy("effective_at"))
    spans = dated.withColumn("valid_to", following).filter(F.col("action") != REMOVE)
    return spans.select("pattern", "action", F.col("effective_at").alias("valid_from"), "valid_to")


def judged_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``list_action`` and ``list_pattern`` of the entry that decided, null where none was valid.

    Captures without a usable URL or fetch time are covered by no entry. Repeated rows stay repeated. An input
    column named like an added one is replaced.
    """
    at = F.col(fetched_at)
    places = captures.select(F.lower(url).alias("url"), at.alias("at")).dropna().withColumn("url", F.regexp_replace("url", r"[?#].*$", ""))
    places = places.distinct()
    listed = places.withColumn("pattern", F.explode(patterns(F.col("url"))))
    valid = listed.join(materialize(validity(entries)), "pattern").filter(
        (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))
    rank = F.struct(F.instr("pattern", "/") > 0, F.length("pattern"), "pattern")
    decided = valid.groupBy("url", "at").agg(F.max_by(F.struct("action", "pattern"), rank).alias("entry"))
    decided = decided.select(F.col("url").alias("_url"), F.col("at").alias("_at"), F.col("entry.action").alias("_action"), F.col("entry.pattern").alias("_pattern"))
    kept = [c for c in captures.columns if c not in ("list_action", "list_pattern")]
    joined = captures.join(decided, (F.regexp_replace(F.lower(url), r"[?#].*$", "") == F.col("_url")) & (at == F.col("_at")), "left")
    return joined.select(*kept, F.col("_action").alias("list_action"), F.col("_pattern").alias("list_pattern"))
