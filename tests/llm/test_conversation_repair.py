"""Conversation repair against a search over all edits, on made-up turns."""

import heapq
import random
import re

from brewlake.llm import conversation_repair as repair

TEXTS = ["Yes.", "No!", "what", "Really?  \n", "", " \t", "Yes.", "a. b", None, "Ω", "…."]


def plain_audit(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, remaining turns) of ordered (turn, role, text), by search."""
    faults, seen = [], set()
    for _, role, text in turns:
        kept = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else None)
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, at, built = heapq.heappop(heap)
        roles = "".join(role[:1] for role, _ in built)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, built
        steps = [(2, "I", at, (role, "")) for role in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            steps.append((3, "D", at + 1, None))
            if faults[at] not in ("blank", "duplicate"):
                more = faults[at] == "truncated"
                steps += [(more, "K", at + 1, (role, text)), *((2 + more, "R", at + 1, (r, text)) for r in ("user", "assistant"))]
        for price, edit, after, turn in steps:
            grown = built + (turn,) if turn else built
            if re.fullmatch("s?(ua)*u?", "".join(role[:1] or "-" for role, _ in grown)):
                heapq.heappush(heap, (cost + price, audit + edit, after, grown))


def ordered(rows):
    return sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))


def test_every_repair_is_the_cheapest(spark):
    rng = random.Random(2)
    made = {}
    for conv in range(400):
        roles = rng.choice([["user", "assistant"] * 3, ["system", "user", "assistant", "user"], ["system", "tool", None, "user", "assistant"]])
        made[conv] = [(rng.choice([i, i, i, i + 1, None]), rng.choice([r, r, rng.choice(roles)]), rng.choice(TEXTS)) for i, r in enumerate(roles) if rng.random() < 0.8]
    made = {c: rows for c, rows in made.items() if rows} | {None: [(0, "user", "Hi."), (1, "user", "Hi.")]}
    rows = [(c, *row, "x", 1) for c, own in made.items() for row in own]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, id int").repartition(7)
    audits = repair.conversation_audits(turns)
    assert audits.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    expected = {c: plain_audit(ordered(own)) for c, own in made.items()}
    assert {r[0]: tuple(r[1:]) for r in audits.collect()} == {c: e[:-1] for c, e in expected.items()}
    left = {}
    for r in repair.repaired_turns(turns, audits).collect():
        assert r.position == len(left.setdefault(r.conv_id, []))
        left[r.conv_id].append((r.role, r.text))
    assert left == {c: list(e[-1]) for c, e in expected.items() if e[-1]}


def test_no_turns_and_very_long_conversations(spark):
    turns = spark.createDataFrame([(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(60_001)], "conv_id long, turn long, role string, text string")
    assert repair.conversation_audits(turns.limit(0)).count() == 0
    row = repair.conversation_audits(turns).first()
    assert (row.cost, row.audit) == (2, "K" * 60_001 + "I")


def test_few_nodes_solve_all_signatures():
    rng = random.Random(4)
    signatures = sorted("".join(rng.choice("DuasxUASX") for _ in range(rng.randrange(60))) for _ in range(3_000))
    repair.before.cache_clear()
    assert len(list(repair.best_audits(signatures))) == 3_000
    assert repair.before.cache_info().currsize < 1_000
