"""Chat transcripts as training examples, one per assistant reply.

Every reply becomes an example whose context is all that was said before it,
and only the reply is trained on.  The text of an example is built whole, so the
examples of a conversation of n turns hold text in proportion to n squared.  They
are passed on in batches of bounded size and need not be stored to be read.

A turn is written as ``### role: text</turn>`` and a line feed.  Control
strings inside a role or text, and the backslash itself, are marked with a
backslash, which :func:`unescape` takes away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "### ", ": ", "</turn>"
_CONTROL = re.compile(r"\\|###|: |</turn>")
_TURN = re.compile(r"### ((?:[^\\:]|\\.|:(?! ))*): ((?:[^\\<]|\\.|<(?!/turn>))*)</turn>\n", re.S)

_EXAMPLE = "conv_id bigint, example bigint, text string, loss_start bigint, loss_end bigint"
_DIGEST = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
           "loss_sha256 string, formatted_chars bigint")


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def read_turns(text: str, start: int = 0) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted text, from the turn at ``start`` on."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(text, start)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batched(rows: Iterator[tuple], names: list[str], types: list[pa.DataType],
             limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded text size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size >= limit:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Examples of conversations whose turns come in order."""
    def examples():
        conv, number, said, told = object(), 0, "", True
        for conv_id, role, text in _rows(batches):
            if conv_id != conv:
                if not told:
                    yield conv, number, said, len(said), len(said)
                conv, number, said = conv_id, 0, ""
            body = escape(text or "")
            said += f"{START}{escape(role or '')}{MIDDLE}"
            start = len(said)
            said += f"{body}{END}\n"
            told = role == "assistant"
            if told:
                yield conv, number, said, start, start + len(body)
                number += 1
        if not told:
            yield conv, number, said, len(said), len(said)

    names = ["conv_id", "example", "text", "loss_start", "loss_end"]
    return _batched(examples(), names, [pa.int64()] * 2 + [pa.string()] + [pa.int64()] * 2)


def reply_examples(turns: DataFrame) -> DataFrame:
    """One example per assistant turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example`` (from 0), ``text`` (the reply with all turns
    before it) and the span of it that is trained on, ``loss_start`` to
    ``loss_end``.  If turns follow the last reply, the whole conversation comes as
    a last row with an empty span at its end, so that no turn is lost.

    A null text or role is empty.  Turns are ordered by ``turn``, null first,
    then by role and text; repeated rows are repeated turns.  Rows without a
    ``conv_id`` form one conversation.  Other columns are ignored.  Rows stay
    in order within each partition, so they can be read on without a sort.
    """
    return (turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(_expand, _EXAMPLE))


def full_texts(examples: DataFrame) -> DataFrame:
    """The examples alone, without the rows that only keep the turns after a last reply."""
    return examples.filter("loss_start < length(text)")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What can be read back from the examples of each conversation."""
    def digests():
        conv, state, read = object(), None, 0
        for conv_id, _, text, start, end in _rows(batches):
            if conv_id != conv:
                if state:
                    yield conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]
                conv, state, read = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0], 0
            # the turns before were read from the example before
            for role, said in read_turns(text, read):
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
            loss, read = unescape(text[start:end]), len(text)
            state[2] += len(loss)
            state[3].update(loss.encode())
            # turns after the last reply are no example
            state[4] += len(text) if start < len(text) else 0
        if state:
            yield conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    names = [field.split()[0] for field in _DIGEST.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return _batched(digests(), names, kinds)


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from the output of :func:`reply_examples`.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` all
    text that is trained on, and ``formatted_chars`` counts all examples with
    their contexts.
    """
    return examples.mapInArrow(_digest, _DIGEST)
