"""Personal data: shapes against plain patterns, telling words against a plain count. All people and numbers are made up."""

import math
import random
import re
import time
from collections import Counter, defaultdict

from brewlake.llm import personal_data as personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            total = sum(int(d) if i % 2 == 0 else sum(divmod(int(d) * 2, 10)) for i, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]


def test_shapes_match_plain_patterns():
    rng = random.Random(6)
    pieces = ["@", ".", "a", "b-", "_x", "é", "1", "25", "255.", "+", " ", "-", "(", "4539 1488 0343 6467", "0", "12345678", "a@b.c", "1.2.3.", "\n"]
    for _ in range(30_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert personal.base_spans(text) == plain_spans(text), text
    assert personal.base_spans(None) == [] == personal.base_spans("")


def test_very_long_runs_take_linear_time():
    start = time.monotonic()
    for run in ("1", "a", "1.", "a@", "1 ", "+1", "+1 ", "a.", "-"):
        personal.base_spans(run * 300_000)
    assert time.monotonic() - start < 20


def made_up_documents():
    """Made-up texts: one name stands beside one address, another beside several; a page with an address is copied often."""
    rng = random.Random(8)
    words = [a + b for a in ("ri", "sto", "lam", "gar", "mea", "cop", "har", "lan") for b in ("ver", "ne", "py", "den", "dow", "per", "bour", "tern")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [f"{prose(60)}." for _ in range(900)]
    rows += [f"{prose(40)} Quentorp, q.torp@mail.example, {prose(40)}" for _ in range(8)]
    rows += [f"{prose(40)} Quentorp said {prose(20)}"]
    rows += [f"{prose(40)} Velmira, desk {i}, v{i}@mail.example {prose(40)}" for i in range(12)]
    rows += [f"{prose(40)} Osgrund +1 (377) 555-0271 {prose(40)}" for _ in range(6)] + [f"{prose(30)} Osgrund {prose(9)}" for _ in range(4)]
    rows += ["Copied notice by Harpwell, h@mail.example, printed in many papers."] * 20
    return [*rows, None, "", "Quentorp", "!"]


def telling_words(texts):
    """{word: missing bits}, counted text by text."""
    word_of = lambda text: [w.lower() for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
    both, passages, values, held = Counter(), defaultdict(set), Counter(), Counter()
    texts = [t for t in texts if t is not None]
    for text in texts:
        spans = plain_spans(text)
        plain = text
        for _, a, b in spans:
            plain = plain[:a] + " " * (b - a) + plain[b:]
        held.update(set(word_of(plain)))
        for _, a, b in spans:
            value, near = text[a:b], word_of(plain[:a])[-8:] + word_of(plain[b:])[:8]
            values[value] += 1
            both.update((value, w) for w in set(near))
            for w in near:
                passages[value, w].add(plain)
    out = {}
    for (value, word), n in both.items():
        bits, gain = math.log2(held[word] / n), math.log2(n * len(texts) / held[word] / values[value])
        if bits <= personal.GENERALISE_BITS and gain >= personal.LEAST_GAIN and len(passages[value, word]) >= personal.LEAST_TEXTS:
            out[word] = min(bits, out.get(word, 9))
    return out


def test_words_that_reveal_a_value_are_found_everywhere(spark):
    texts = made_up_documents()
    telling = telling_words(texts)
    assert set(telling) == {"quentorp", "osgrund"}
    rows = [(i if i % 50 else None, text, "kept", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, print long").repartition(4)
    found = personal.personal_spans(docs.withColumn("doc_id", docs["print"]))
    assert found.columns == ["doc_id", "spans"]
    for i, spans in found.collect():
        text = texts[i] or ""
        extra = [("remove" if telling[m[0].lower()] <= personal.REMOVE_BITS else "generalise", *m.span()) for m in re.finditer("Quentorp|Osgrund", text)]
        assert [tuple(s) for s in spans] == plain_spans(text) + extra
    clean = {r["print"]: r for r in personal.sanitised(docs).collect()}
    assert len(clean) == len(texts) and personal.sanitised(docs).columns == docs.columns
    for i, text in enumerate(texts):
        assert clean[i].spans == "kept" and (clean[i].text is None) == (text is None)
        assert not re.search("Quentorp|Osgrund|@|555", text and clean[i].text or "")
        if i < 900:
            assert clean[i].text == text
    assert personal.personal_spans(docs.limit(0)).count() == 0
