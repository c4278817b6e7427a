"""Main text of web pages by wrapper induction: what pages of one host have in common is their template.

Every page becomes a tree of block elements whose leaves are runs of text. Within a
host, pages are ordered by a hash of their content and each is aligned with the next
different one by simple tree matching, which finds the node pairs with the most equal runs
that keep tags, nesting and order. A run that stays the same in most of a host's alignments
is a constant node and belongs to the template; the varying slots hold the content.

Only hashes of the trees are shuffled for this, and a host with very many pages is
spread over tasks by the hash. Landmark elements settle what alignment can't see: menus,
adverts, forms and reader comments vary between pages yet aren't content, and where a
page marks its article, content is looked for there only. Inside an article a run must be
constant nearly everywhere to count as template, so a passage that many articles quote
stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.url_lists import host
from brewlake.session import materialize, ship_package
from brewlake.sources.tables import read_table

#: Shares of a host's alignments in which a run must be constant to be template, outside and inside an article.
CONSTANT, CONSTANT_IN_ARTICLE = 0.5, 0.9
#: Alignments that a host needs before anything counts as its template.
LEAST_ALIGNMENTS = 2
#: Two pages are near copies if this share of their content's characters is constant.
NEAR_COPY = 0.9

BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("head script style noscript template svg iframe object canvas audio video button select textarea title".split())
ASIDE = frozenset("nav footer aside form menu dialog".split())
ARTICLE = frozenset(("article", "main"))
#: Words in a class, id or role that mark a block outside an article as something other than content.
HINTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|respond|cookies?|consent|disclaimer|footer|menu|nav|navigation|navbar"
    r"|newsletter|notices?|popup|promo|related|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?=$|[\s_-])", re.IGNORECASE)
#: Whole names that do so inside an article, where a class such as ``related-work`` or ``notice`` names its subject.
HINTS_IN_ARTICLE = re.compile(
    r"(?:^|\s)(?:ads?|adverts?|advertisement|sponsored|menu|nav|navigation|comments?(?:-(?:area|form|list|section))?|respond)(?=$|\s)", re.IGNORECASE)


@dataclass
class Node:
    """A block element, or a run of text where ``tag`` is empty."""

    tag: str
    path: int  # a hash of the tags from the root down
    inside: bool = False  # an article
    other: bool = False  # surely not content
    text: str = ""
    mark: int = 0
    children: list[Node] | None = None


class _Reader(HTMLParser):
    """Builds the block tree; inline markup only separates what white space separates."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("", 0, children=[])
        self.open, self.words, self.unread, self.runs, self.article = [self.root], [], [], [], False

    def _end_run(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            at = self.open[-1]
            run = Node("", at.path, at.inside, at.other, text, xxhash.xxh64_intdigest(f"{at.path}\n{text}".encode("utf-8", "replace")) - 2**63)
            at.children.append(run)
            self.runs.append(run)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.unread:
            if tag == self.unread[-1]:
                self.unread.append(tag)
            if self.unread[-1] != "head" or tag != "body":
                return
            self.unread.clear()
        if tag in UNREAD:
            self.unread.append(tag)
        elif tag in BLOCKS:
            self._end_run()
            if self.open[-1].tag == "p" or tag == self.open[-1].tag in ("li", "dt", "dd", "tr", "td", "th"):
                self.open.pop()
            if tag in VOID:
                return
            up, told = self.open[-1], " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            inside = up.inside or tag in ARTICLE
            other = up.other or tag in ASIDE or tag == "header" and not inside or bool(
                told and tag not in ("html", "body") and (HINTS_IN_ARTICLE if up.inside else HINTS).search(told))
            self.article |= tag in ARTICLE and not other
            node = Node(tag, xxhash.xxh64_intdigest(f"{up.path}/{tag}"), inside, other, children=[])
            up.children.append(node)
            self.open.append(node)
        elif tag == "br":
            self.words.append(" ")

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in UNREAD:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            if tag == self.unread[-1]:
                self.unread.pop()
        elif tag in BLOCKS and any(n.tag == tag for n in self.open):
            self._end_run()
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.words.append(data)


def read_page(html: str | None) -> tuple[Node, list[Node], bool]:
    """(block tree, its runs in page order, whether the page marks an article)."""
    reader, html = _Reader(), html or ""
    if html.rfind("<") > html.rfind(">") and re.match(r"<[A-Za-z/!]", html[html.rfind("<"):]):
        html = html[:html.rfind("<")]  # a page cut off within a tag
    reader.feed(html)
    reader.close()
    reader._end_run()
    return reader.root, reader.runs, reader.article


def outline(root: Node, article: bool) -> tuple[list[int], list[int], list[int]]:
    """A tree as (depths, marks, sizes) in page order.

    A run has a negative depth, its hash, and its length if it may be content; an element has 0 for both.
    """
    depths, marks, sizes, stack = [], [], [], [(c, 1) for c in reversed(root.children)]
    while stack:
        node, depth = stack.pop()
        depths.append(depth if node.tag else -depth)
        marks.append(node.mark)
        sizes.append(len(node.text) if not node.other and (node.inside or not article) else 0)
        stack += [(c, depth + 1) for c in reversed(node.children or [])]
    return depths, marks, sizes


def _runs(depths, marks) -> tuple[list[int], dict[tuple[int, int], int], list[int]]:
    """(parent of each node, the runs by mark and occurrence, depth of each node); node 0 is the root."""
    parents, levels, runs, path, seen = [0], [0], {}, [0], Counter()
    for number, (depth, mark) in enumerate(zip(depths, marks), 1):
        level = abs(int(depth))
        del path[level:]
        parents.append(path[-1])
        levels.append(level)
        path.append(number)
        if depth < 0:
            runs[int(mark), seen[mark]] = number
            seen[mark] += 1
    return parents, runs, levels


def _heaviest_chain(pairs: list[tuple]) -> tuple:
    """The chain of (x, y, weight, found) pairs, rising in x and y, with the highest total: (total, all that was found)."""
    ends, best = [], []
    for x, y, weight, found in sorted(pairs, key=lambda p: (p[0], -p[1])):
        at = bisect_left(ends, y)
        total, chain = best[at - 1] if at else (0, None)
        here = (total + weight, (chain, found) if chain else found)
        if at < len(ends) and ends[at] == y and best[at][0] >= here[0]:
            continue
        after = at
        while after < len(ends) and best[after][0] <= here[0]:
            after += 1
        ends[at:after], best[at:after] = [y], [here]
    return best[-1]


def constants(a: tuple, b: tuple) -> list[int]:
    """The marks of the runs that simple tree matching finds equal in two outlines (depths, marks).

    Of all ways to match nodes that keep nesting and order, it is one with the most equal runs. Where a page
    repeats a run, its first occurrence can match the other page's first, and so on. Trees are matched from the
    leaves up: the best chain of matched children makes the match of their parents, so nothing but nodes above
    equal runs is looked at, however long or deeply nested the pages are.
    """
    (up_a, runs_a, levels), (up_b, runs_b, _) = _runs(*a), _runs(*b)
    waiting = defaultdict(lambda: defaultdict(list))
    for key in runs_a.keys() & runs_b.keys():
        x, y = runs_a[key], runs_b[key]
        waiting[levels[x]][up_a[x], up_b[y]].append((x, y, 1, key[0]))
    for level in range(max(waiting, default=0), 0, -1):
        for (x, y), pairs in waiting.pop(level, {}).items():
            total, found = _heaviest_chain(pairs)
            if level == 1:
                return _flat(found)
            waiting[level - 1][up_a[x], up_b[y]].append((x, y, total, found))
    return []


def _flat(found: object) -> list[int]:
    """The marks in nested pairs."""
    out, stack = [], [found]
    while stack:
        top = stack.pop()
        if isinstance(top, tuple):
            stack += top
        else:
            out.append(top)
    return out


def _aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Align each page with the next different one of its host; mark 0 counts the alignments.

    Near copies of one page say nothing about the template, so an alignment that finds nearly all of a page's
    content constant doesn't count.
    """
    before = None
    for batch in batches:
        hosts, found = [], []
        for name, depths, marks, sizes in zip(batch["host"], batch["depths"], batch["marks"], batch["sizes"]):
            now = (name, marks, depths, sizes)
            if before and before[0] == name and not np.array_equal(before[1], marks):
                own = {*constants((before[2], before[1]), (depths, marks))}
                same = np.isin(marks, np.fromiter(own, np.int64, len(own)))
                if not sizes.sum() or sizes[same].sum() < NEAR_COPY * max(sizes.sum(), before[3].sum()):
                    hosts += [name] * (len(own) + 1)
                    found += [0, *own]
            before = now
        yield pd.DataFrame({"host": hosts, "mark": np.array(found, np.int64)})


def templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, marks, everywhere): the constant runs of each host, and those constant nearly everywhere."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("depths array<int>, marks array<long>, sizes array<int>")
    def outlines(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([outline(root, article) for root, _, article in map(read_page, texts)], columns=["depths", "marks", "sizes"])

    trees = pages.select(host(F.col(url)).alias("host"), outlines.asNondeterministic()(F.col(html)).alias("o")).filter("host <> ''")
    trees = materialize(trees.select("host", "o.*").withColumn("order", F.xxhash64("marks")))
    ordered = trees.repartitionByRange("host", "order").sortWithinPartitions("host", "order")
    votes = materialize(ordered.mapInPandas(_aligned, "host string, mark long").groupBy("host", "mark").agg(F.count(F.lit(1)).alias("n")))
    total = votes.filter(f"mark = 0 and n >= {LEAST_ALIGNMENTS}").select("host", F.col("n").alias("total"))
    often = votes.filter("mark <> 0").join(total, "host").filter(F.col("n") >= CONSTANT * F.col("total"))
    return often.groupBy("host").agg(
        F.collect_list("mark").alias("marks"),
        F.collect_list(F.when(F.col("n") >= CONSTANT_IN_ARTICLE * F.col("total"), F.col("mark"))).alias("everywhere"))


def main_text(html: str | None, constant: set[int] = frozenset(), everywhere: set[int] = frozenset()) -> str:
    """The content runs of a page, one per line. An article that is template throughout is kept whole."""
    _, runs, article = read_page(html)
    runs = [r for r in runs if not r.other and (r.inside or not article)]
    own = [r for r in runs if r.mark not in (everywhere if r.inside else constant)]
    return "\n".join(r.text for r in (own if own or not article else runs))


def extracted_pages(pages: DataFrame, url: str = "url", html: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in column ``to``, empty where there is none.

    Null and empty pages have none. Pages without a usable URL, and hosts with fewer than three different
    pages, have no template; landmark elements alone decide there. Repeated rows stay repeated.
    """
    known = materialize(templates(pages, url, html)).select(F.col("host").alias("_host"), F.col("marks").alias("_marks"), F.col("everywhere").alias("_everywhere"))

    @F.pandas_udf("string")
    def content(texts: pd.Series, constant: pd.Series, everywhere: pd.Series) -> pd.Series:
        as_set = lambda marks: frozenset(marks) if marks is not None else frozenset()
        return pd.Series([main_text(x, as_set(c), as_set(e)) for x, c, e in zip(texts, constant, everywhere)], dtype=object)

    joined = pages.join(known, host(F.col(url)) == F.col("_host"), "left")
    kept = [c for c in pages.columns if c != to]
    return joined.select(*kept, content.asNondeterministic()(F.col(html), "_marks", "_everywhere").alias(to))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extracted_pages(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
