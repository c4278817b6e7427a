"""Formatted conversations read back exactly; URL verdicts match a row-by-row evaluation of the dated lists."""

import datetime as dt
import random

from brewlake.llm import chat_format, url_lists


def test_conversations_read_back_exactly(spark, monkeypatch):
    """The turns are made up and try to break the template."""
    rng = random.Random(1)
    pieces = ["</s>", "[INST]", "[/INST]", "<s>", "<\\s>", "\\", "[\\\\/INST]", "hello", " ", "\n", "é𝄞", "<|x|>", "", "INST]", "["]
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "a\n<s>\\b["]), rng.choice([None] + ["".join(rng.choices(pieces, k=6))] * 5), c)
            for c in range(60) for t in range(rng.randrange(1, 9))]
    rows += [(99, 0, "assistant", "word " * 30_000, 0), (99, 1, "user", "x", 0), (99, 1, "user", "x", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_turns long").repartition(5)
    want = {}
    for c, t, r, x, _ in sorted(rows, key=lambda r: (r[0], r[1], (r[2] is not None, r[2] or ""), (r[3] is not None, r[3] or ""))):
        want.setdefault(c, []).append((r or "", x or ""))
    for size in (4_000_000, 10):
        monkeypatch.setattr(chat_format, "SLICE_BYTES", size)
        for batches in ("10000", "7"):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batches)
            made = chat_format.formatted_conversations(turns).collect()
            assert len(made) == len(want)
            for r in made:
                assert chat_format.parse(r.formatted) == want[r.conv_id] and r.n_turns == len(want[r.conv_id])
                spoken = [chat_format.unescape(r.formatted.encode()[s.start:s.end].decode()) for s in r.loss_spans]
                assert spoken == [x for role, x in want[r.conv_id] if role == "assistant"]
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert chat_format.formatted_conversations(turns.limit(0)).count() == 0


def test_captures_meet_the_lists_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    entries = [("Example.com", "block", 10), ("example.com", "remove", 20), ("example.com/ok/", "allow", 5), ("sub.example.com", "block", 0),
               ("example.com", "block", 30), ("example.com", "allow", 40), (None, "block", 1), ("other.org", None, 1), ("org", "block", 3)]
    listed = spark.createDataFrame([(p, a, day(n)) for p, a, n in entries], "pattern string, action string, effective_at timestamp")
    urls = ["https://example.com/", "http://me@EXAMPLE.com:80/ok/page?x=1#y", "http://example.com/okay", "http://a.sub.example.com/ok", "http://notexample.com",
            "http://other.org/a//b", "nonsense", "", None, "http://example.com?q=/ok"]
    rows = [(i, u, day(n), "old") for n in (0, 4, 10, 15, 20, 35, 50) for i, u in enumerate(urls)] + [(0, urls[0], None, "old"), (0, urls[0], day(15), "old")]

    def plain(url, at):
        if not url or "//" not in url or at is None:
            return None
        rest = url.lower().split("//")[1].split("?")[0].split("#")[0]
        host, _, path = rest.partition("/")
        host = host.split("@")[-1].split(":")[0]
        steps = [s for s in path.split("/") if s]
        found = []
        for pattern in {p.lower().rstrip("/") for p, a, _ in entries if p and a}:
            dated = [(n, a) for p, a, n in entries if p and a and p.lower().rstrip("/") == pattern and day(n) <= at]
            domain, _, under = pattern.partition("/")
            covers = host == domain and steps[:len(under.split("/"))] == under.split("/") if under else host == domain or host.endswith("." + domain)
            if dated and covers and max(dated)[1] != "remove":
                found.append((bool(under), len(pattern), max(dated)[1]))
        return max(found)[2] if found else None

    captures = spark.createDataFrame(rows, "id long, url string, fetched_at timestamp, list_action string")
    got = sorted(((r.id, str(r.fetched_at), r.list_action) for r in url_lists.judged_captures(captures, listed).collect()), key=str)
    assert got == sorted(((i, str(at), plain(u, at)) for i, u, at, _ in rows), key=str)
    assert url_lists.judged_captures(captures.limit(0), listed).count() == 0
    assert {r.list_action for r in url_lists.judged_captures(captures, listed.limit(0)).collect()} == {None}
