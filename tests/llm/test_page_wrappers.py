"""Templates are learned per host and removed; landmarks, odd markup and odd rows have defined results."""

import random
import time

from brewlake.llm import page_wrappers as wrappers


def test_markup_is_read_as_blocks():
    html = """<!DOCTYPE html><head><title>T</title><style>p{}</style></head><body><nav>menu</nav><div class="ad">buy</div>
    <article><header><h1>A &amp; B</h1></header><p><b>one<br>two &lt;x&gt;<p>three\n  <i>fo</i>ur&nbsp;five<script>var t="</p>";</script>
    <ul><li>six<li>seven</ul>tail<div id="comments"><p>first!</p></div><form>search</form></article><footer>&copy; x</footer>"""
    assert wrappers.main_text(html) == "A & B\none two <x>\nthree four five\nsix\nseven\ntail"
    assert [wrappers.main_text(x) for x in (None, "", "plain  text", "<p>cut off <b", "<div>a<div>b</div>c</div>")] == ["", "", "plain text", "cut off", "a\nb\nc"]


def outlined(html):
    root, _, article = wrappers.read_page(html)
    return wrappers.outline(root, article)[:2]


def mark(text, tags="div"):
    return wrappers.read_page("".join(f"<{t}>" for t in tags.split()) + text)[1][0].mark


def test_alignment_finds_constant_runs_around_moved_content():
    page = lambda *parts: outlined("".join(f"<div>{p}</div>" for p in parts))
    same = wrappers.constants(page("top", "one", "note", "end"), page("top", "two", "three", "note", "four", "end"))
    assert sorted(same) == sorted(map(mark, ("top", "note", "end")))
    assert wrappers.constants(page(), page("a")) == [] == wrappers.constants(page("b"), page("a"))


def most_equal_runs(a, b):
    """Plain simple tree matching over (text or children) trees: the highest number of equal runs."""
    if isinstance(a, str) or isinstance(b, str):
        return int(a == b)
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = max(table[i][j + 1], table[i + 1][j], table[i][j] + most_equal_runs(x, y))
    return table[-1][-1]


def test_tree_matching_is_the_best_one():
    """Random trees whose runs are told apart by their texts."""
    rng = random.Random(3)

    def tree(texts, depth=0):
        out = []
        while texts and rng.random() < 0.8:
            out.append(texts.pop() if depth > 3 or rng.random() < 0.5 else tree(texts, depth + 1))
        return out

    as_html = lambda t: f"<p>{t}</p>" if isinstance(t, str) else "<div>" + "".join(map(as_html, t)) + "</div>"
    for _ in range(600):
        a, b = (tree(rng.sample([f"t{i}" for i in range(12)], 12)) for _ in range(2))
        depth = lambda t, d=0: {t: d} if isinstance(t, str) else {k: v for x in t for k, v in depth(x, d + 1).items()}
        assert len(wrappers.constants(outlined(as_html(a)), outlined(as_html(b)))) == most_equal_runs(a, b)


def test_long_and_deep_pages_take_seconds():
    began = time.monotonic()
    long = [outlined("".join(f"<div>{'item ' if i % 3 else name}{i}</div><div>more</div>" for i in range(25_000))) for name in "ab"]
    assert len(wrappers.constants(*long)) == 25_000 + 16_666
    deep = [outlined("<div>x" * 5_000 + name) for name in "ab"]
    assert len(wrappers.constants(*deep)) == 4_999
    assert time.monotonic() - began < 60


def test_near_copies_keep_their_article(spark):
    """Made-up captures of one article with different adverts, and a host that has other pages as well."""
    article = "<article><h1>Title</h1><p>The whole story.</p><p class='social-history'>More</p><math>x = 1</math></article>"
    rows = [(i, "http://news.example/1", f"<div>advert {i}</div>{article}<div>seen {i} times</div>") for i in range(3)]
    rows += [(10 + i, f"http://mixed.example/{i}", f"<article><p>Subscribe now</p><p>own text of page {i}, quite long</p></article>") for i in range(12)]
    rows += [(30 + i, "http://mixed.example/copy", f"<div>{i}</div><article><p>Subscribe now</p><p>a text with many copies, quite long</p></article>") for i in range(30)]
    found = {r.page_id: r.text for r in wrappers.extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {found[i] for i in range(3)} == {"Title\nThe whole story.\nMore\nx = 1"}
    assert [found[10 + i] for i in range(12)] == [f"own text of page {i}, quite long" for i in range(12)]
    assert {found[30 + i] for i in range(30)} == {"a text with many copies, quite long"}


def test_host_templates_are_removed(spark):
    """Pages without landmarks: only their host tells menu from content. The pages are made up."""
    rows = []
    for i in range(40):
        body = "".join(f"<div>text {i} {k}</div>" for k in range(i % 5 + 1))
        quote = "<div>shared passage</div>" if i % 4 == 0 else ""
        rows.append((i, f"http://a.example/{i}", f"<div>Menu of A</div>{body}{quote}<div>Imprint</div>", 1))
        rows.append((100 + i, f"http://b.example/{i}", f"<article><p>own {i}</p><p>{'often' if i % 3 else 'seldom'}</p><p>Subscribe now</p></article>", 1))
    rows += [(200, "http://c.example/", "<div>Menu of A</div>", 1), (201, None, "<p>x</p>", 1), (202, "http://a.example/n", None, 1), (0, *rows[0][1:])]
    rows += [(300 + i, "http://copies.example/", "<p>the same page</p>", 1) for i in range(9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int").repartition(4)
    out = wrappers.extracted_pages(pages)
    assert out.columns == ["page_id", "url", "html", "host", "text"]
    found = {r.page_id: r.text for r in out.collect()}
    assert out.count() == len(rows)
    for i in range(40):
        assert found[i].split("\n") == [f"text {i} {k}" for k in range(i % 5 + 1)] + ["shared passage"] * (i % 4 == 0)
        assert found[100 + i] == f"own {i}\n{'often' if i % 3 else 'seldom'}"
    assert [found[i] for i in (200, 201, 202, 300)] == ["Menu of A", "x", "", "the same page"]
    assert wrappers.extracted_pages(pages.limit(0)).count() == 0
