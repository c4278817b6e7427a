"""Repair the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Blank turns and repeated ones must go; a turn that
breaks off may stay at a price. Turns are kept, given another role, deleted, or
inserted with an empty text, and the cheapest way is found for every conversation.

Only the signature of a conversation matters for this: one letter a turn for its
role and fault. Different conversations share signatures, and different signatures
share endings, so the endings form an automaton (a DAWG) in which each is a node
once. Signatures are sorted by their reversed letters over the cluster; a task then
meets equal endings one after another and holds just the nodes of the current
signature. A node knows, for each state of the grammar, the least cost of what is
left and the first edit of its best audit. Endings that differ only in a fixed cost
are one node, so a few dozen nodes solve all conversations.

Conversations are read turn by turn in sorted partitions. A very long one takes the
memory of its signature, never of its texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby, islice, tee
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from brewlake.session import materialize, ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
SPACE = " \t\n\x0b\x0c\r"

#: States of the grammar: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The state after the one turn that may be inserted, or got by a change of role.
_NEXT = (USER, USER, ASSISTANT, USER)
_NAMES = {USER: "user", ASSISTANT: "assistant"}

#: For each state: the cost of the rest beyond the node's lowest, and the edit that the best audit begins with.
Node = tuple[tuple[int, str], ...]


def _node(direct: list[tuple[float, str]]) -> tuple[int, Node]:
    """(lowest cost, node) where each state goes on as ``direct`` or first inserts turns."""
    cost = [price for price, _ in direct]
    for _ in cost:
        cost = [min(c, INSERT_COST + cost[_NEXT[state]]) for state, c in enumerate(cost)]
    states = []
    for state, (price, edit) in enumerate(direct):
        inserts = INSERT_COST + cost[_NEXT[state]] == cost[state]
        states.append((int(cost[state] - min(cost)), min([edit] * (price == cost[state]) + [INSERT] * inserts)))
    return int(min(cost)), tuple(states)


_END = _node([(0, ""), (float("inf"), ""), (float("inf"), ""), (0, "")])[1]


@cache
def before(letter: str, after: Node) -> tuple[int, Node]:
    """(added cost, node) of the endings that begin with ``letter`` and go on as ``after``.

    Letters are ``D`` for a turn that must go, else the first letter of its role (``x`` if none of the
    grammar's), in upper case where the text breaks off.
    """
    price, direct = TRUNCATED_COST * letter.isupper(), []
    for state in range(4):
        options = [(DELETE_COST + after[state][0], DELETE)]
        if letter != DELETE:
            options.append((REROLE_COST + price + after[_NEXT[state]][0], REROLE))
            if (state, letter.lower()) in _KEPT:
                options.append((price + after[_KEPT[state, letter.lower()]][0], KEEP))
        direct.append(min(options))
    return _node(direct)


def _moved(state: int, edit: str, letter: str) -> int:
    return state if edit == DELETE else _KEPT[state, letter.lower()] if edit == KEEP else _NEXT[state]


def best_audits(signatures: Iterable[str]) -> Iterator[tuple[str, int]]:
    """(audit, cost) of signatures that come with their letters reversed, and sorted."""
    path, costs, last = [_END], [0], ""
    for back in signatures:
        shared = next((i for i, (a, b) in enumerate(zip(back, last)) if a != b), min(len(back), len(last)))
        del path[shared + 1:], costs[shared + 1:]
        for letter in back[shared:]:
            cost, node = before(letter, path[-1])
            path.append(node)
            costs.append(costs[-1] + cost)
        state, edits, last = START, [], back
        for at in range(len(back), -1, -1):
            while (edit := path[at][state][1]) == INSERT:
                edits.append(edit)
                state = _NEXT[state]
            if at:
                edits.append(edit)
                state = _moved(state, edit, back[at - 1])
        yield "".join(edits), costs[-1] + path[-1][START][0]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], names: list[str], kinds: list[pa.DataType], size: int = 1_000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*part), kinds)], names)


def _letters(text: Column, role: Column, seen: Column) -> tuple[Column, Column]:
    """(fault or null, signature letter) of a turn whose role and text came before if ``seen``."""
    end = F.substring(F.rtrim(text, F.lit(SPACE)), -1, 1)
    fault = F.when(end == "", "blank").when(seen, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    letter = F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise("x")
    return fault, F.when(fault.isin("blank", "duplicate"), DELETE).when(fault == "truncated", F.upper(letter)).otherwise(letter)


def conversation_audits(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: (id, gaps, blank, duplicate, truncated, illegal, cost, audit).

    ``gaps`` counts the turn numbers missing between the lowest and the highest, the next three the turns by
    their first fault, ``illegal`` the neighbours whose roles can't follow each other. ``audit`` has one letter
    an edit, in order: K(eep), R(erole), D(elete), I(nsert); of equally cheap audits, the first in the alphabet.

    Turns go by number, null ones first, then by role and text. Null roles and texts are empty ones, a repeated
    row is a repeated turn, rows with a null id are one conversation, and other columns aren't used.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(*_columns(id, turn, role, text)).repartition("id")
    seen = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn")) > 1
    fault, letter = _letters(F.col("text"), F.col("role"), F.col("seen"))
    rows = rows.withColumn("seen", seen).withColumns({"fault": fault, "letter": letter}).sortWithinPartitions("id", "turn", "role", "text")
    rows = rows.select("id", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "letter")
    names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "signature"]
    kinds = [to_arrow_type(rows.schema["id"].dataType), *[pa.int64()] * 5, pa.string()]

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_signature(key, own) for key, own in groupby(_rows(batches), key=itemgetter(0))), names, kinds)

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given, read = tee(back for back, in _rows(batches))
        rows = ((back[::-1], audit, cost) for back, (audit, cost) in zip(given, best_audits(read)))
        return _batches(rows, ["signature", "audit", "cost"], [pa.string(), pa.string(), pa.int64()])

    kind = f"id {rows.schema['id'].dataType.simpleString()}, {', '.join(f'{n} long' for n in names[1:-1])}, signature string"
    signatures = materialize(rows.mapInArrow(signed, kind))
    endings = signatures.select(F.reverse("signature").alias("back")).distinct().repartitionByRange("back").sortWithinPartitions("back")
    answers = endings.mapInArrow(solved, "signature string, audit string, cost long")
    return signatures.join(answers, "signature").select(F.col("id").alias(id), *names[1:-1], "cost", "audit")


def repaired_turns(turns: DataFrame, audits: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns that the ``audits`` of ``conversation_audits`` leave: (id, position, turn, role, text, edit).

    ``position`` counts from 0; inserted turns have a null number and an empty text. The turns of a conversation
    follow one another within a partition, in order, so a reader can stream them. Columns are used as in
    ``conversation_audits``.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(*_columns(id, turn, role, text), F.lit(None).cast("string").alias("audit"))
    plans = audits.select(F.col(id).alias("id"), *[F.lit(None).cast(kind).alias(name) for name, kind in (("turn", "long"), ("role", "string"), ("text", "string"))], "audit")
    rows = rows.unionByName(plans).repartition("id").sortWithinPartitions("id", F.col("audit").isNull(), "turn", "role", "text")
    names = ["id", "position", "turn", "role", "text", "edit"]
    kinds = [to_arrow_type(rows.schema["id"].dataType), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((row for _, own in groupby(_rows(batches), key=itemgetter(0)) for row in _edited(own)), names, kinds)

    kind = f"id {rows.schema['id'].dataType.simpleString()}, position long, turn long, role string, text string, edit string"
    return rows.mapInArrow(repaired, kind).withColumnRenamed("id", id)


def _columns(id: str, turn: str, role: str, text: str) -> list[Column]:
    return [F.col(id).alias("id"), F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text")]


def _signature(key: object, turns: Iterable[tuple]) -> tuple:
    """The row of one conversation from its ordered (id, turn, initial, fault, letter)."""
    letters, faults, illegal, numbers = [], Counter(), 0, 0
    lowest = last = before = None
    for _, turn, initial, fault, letter in turns:
        letters.append(letter)
        faults[fault] += 1
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if turn is not None and turn != last:
            lowest, last, numbers = turn if lowest is None else lowest, turn, numbers + 1
    gaps = last - lowest + 1 - numbers if numbers else 0
    return key, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, "".join(letters)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that remain of one conversation; its first row holds the audit."""
    key, *_, audit = next(rows)
    state, position = START, 0
    for edit in audit:
        _, turn, role, text, _ = (key, None, None, "", None) if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        state = _KEPT[state, role[0]] if edit == KEEP else _NEXT[state]
        yield key, position, turn, role if edit == KEEP else _NAMES[state], text, edit
        position += 1
