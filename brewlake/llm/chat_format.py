"""Format conversations as training strings by assembling their bytes column by column.

A turn is a header, its text and a footer. For a batch of turns, the lengths of
all these segments give their offsets in the output by one running sum; headers,
texts and footers are then each scattered into one preallocated buffer, which
becomes the Arrow column as it is. Nothing is joined turn by turn in Python.

The assistant speaks between ``<s>`` and ``</s>``, everyone else between ``[INST]``
and ``[/INST]``, each after a line with the role. Where a text holds one of these
control strings, a backslash after its first character defuses it; one more is
added where backslashes already stand there, so ``parse`` restores every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.session import ship_package

ASSISTANT = "assistant"
#: Bytes of text for which scatter indices are held at a time.
SLICE_BYTES = 4_000_000

_CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ROLE = {"\\": "\\\\", "\n": "\\n", "<": "\\l", "[": "\\b"}
_TURN = re.compile(r"(<s>|\[INST\])([^\n]*)\n(.*?)(?:</s>|\[/INST\])", re.DOTALL)


def _header(role: str) -> str:
    return ("<s>" if role == ASSISTANT else "[INST]") + "".join(_ROLE.get(c, c) for c in role) + "\n"


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)(/?(?:s>|INST\]))", r"\1\2\3", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation, exactly as they went in."""
    back = {v: k for k, v in _ROLE.items()}
    return [(re.sub(r"\\.", lambda m: back[m[0]], role), unescape(text)) for _, role, text in _TURN.findall(formatted)]


def _scatter(out: np.ndarray, segments: pa.Array, starts: np.ndarray) -> None:
    """Copy each string of ``segments`` to its place in ``out``."""
    offsets = np.frombuffer(segments.buffers()[1], np.int64)[segments.offset:segments.offset + len(segments) + 1]
    lengths = np.diff(offsets)
    if offsets[-1] > offsets[0]:
        source = np.frombuffer(segments.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        out[np.repeat(starts - (offsets[:-1] - offsets[0]), lengths) + np.arange(len(source))] = source


def assemble(conversation: np.ndarray, roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """(row of each conversation's first turn, formatted strings, loss spans) for turns in order.

    ``conversation`` numbers the turns' conversations; a loss span is the (start, end) of an assistant
    text in the bytes of the formatted string.
    """
    coded = roles.fill_null("").dictionary_encode()
    names = coded.dictionary.to_pylist()
    pick = lambda words: pa.array(words, pa.large_string()).take(coded.indices)
    escaped = pc.replace_substring_regex(texts.fill_null("").cast(pa.large_string()), _CONTROL, r"\1\\\2\3")
    parts = [pick([_header(r) for r in names]), escaped, pick(["</s>" if r == ASSISTANT else "[/INST]" for r in names])]
    lengths = np.stack([pc.binary_length(p).to_numpy(zero_copy_only=False) for p in parts], axis=1).astype(np.int64)
    ends = np.cumsum(lengths.ravel())
    starts = (ends - lengths.ravel()).reshape(-1, 3)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for column, part in enumerate(parts):
        _scatter(out, part, starts[:, column])
    first = np.flatnonzero(np.r_[True, conversation[1:] != conversation[:-1]]) if len(conversation) else np.array([], np.int64)
    bounds = np.r_[starts[first, 0], len(out)].astype(np.int32)
    strings = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(out))
    spoken = np.array([r == ASSISTANT for r in names], bool)[coded.indices.to_numpy()]
    own = np.searchsorted(first, np.flatnonzero(spoken), side="right") - 1
    begin = starts[spoken, 1] - bounds[own]
    spans = pa.StructArray.from_arrays([pa.array(begin), pa.array(begin + lengths[spoken, 1])], ["start", "end"])
    counts = np.searchsorted(own, np.arange(len(first) + 1)).astype(np.int32)
    return first, strings, pa.ListArray.from_arrays(pa.array(counts), spans)


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format the conversations of a sorted partition; the last one of a batch waits for the next batch."""

    def finished(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        column = lambda name: table.column(name).chunk(0) if table.num_rows else pa.array([], table.schema.field(name).type)
        numbers = column("number").to_numpy()
        new = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]])
        size = np.cumsum(pc.binary_length(column("text")).fill_null(0).to_numpy(zero_copy_only=False))
        cuts, at = [], 0
        while at < len(numbers):
            limit = np.searchsorted(size, (size[at - 1] if at else 0) + SLICE_BYTES, side="right")
            after = new[(new > at) & (new <= limit)]
            cuts.append((at, int(after[-1]) if len(after) and limit < len(numbers) else int(new[new > at][0]) if limit < len(numbers) and (new > at).any() else len(numbers)))
            at = cuts[-1][1]
        for a, b in cuts:
            ids = column("id").slice(a, b - a)
            first, strings, spans = assemble(numbers[a:b], column("role").slice(a, b - a), column("text").slice(a, b - a))
            turns = np.diff(np.r_[first, b - a])
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(first)), pa.array(turns, pa.int64()), strings, spans], ["id", "n_turns", "formatted", "loss_spans"])

    waiting, count, last = None, 0, object()
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        ids, numbers = table.column("id").to_pylist(), []
        for i in ids:
            if i != last:
                count, last = count + 1, i
            numbers.append(count)
        table = table.append_column("number", pa.array(numbers, pa.int64()))
        table = pa.concat_tables([waiting, table]) if waiting else table
        done = pc.sum(pc.less(table.column("number"), count)).as_py() or 0
        if done:
            yield from finished(table.slice(0, done))
        waiting = table.slice(done)
    if waiting:
        yield from finished(waiting)


def formatted_conversations(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: (id, n_turns, formatted, loss_spans), turns in order of ``turn``.

    ``loss_spans`` has the byte range of each assistant text, which training should predict. Null roles and
    texts are empty ones; turns with equal numbers are ordered by role and text, repeated rows are repeated
    turns, and other columns are not used.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col(id).alias("id"), F.col(turn).alias("turn"), F.col(role).cast("string").alias("role"), F.col(text).alias("text"))
    rows = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").drop("turn")
    kind = f"id {turns.schema[id].dataType.simpleString()}, n_turns long, formatted string, loss_spans array<struct<start: long, end: long>>"
    return rows.mapInArrow(_formatted, kind).withColumnRenamed("id", id)
