"""Byte-level BPE encoding and decoding that encodes shared passages once.

A rolling hash over the last bytes cuts texts into chunks wherever its value
says so.  The cuts depend on nothing but the text around them, so passages
that several documents share fall into the same chunks.  Each distinct chunk
is encoded once, and its tokens are put into every document that holds it.

Tokens next to a cut may be wrong, because the chunk ended in the middle of a
word.  White space after another character is where the tokenizer starts
anew, whatever comes before or after.  The text from the last such place
before a cut to the first one behind it at which the chunks' own tokens end as
well is encoded again, so the result equals that of the whole text.

Documents are dealt to tasks by the least rolling hash in their text, which
brings copies and near copies together.  Adaptive execution splits parts that
become too large.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.llm.words import buffer, slices

#: Average bytes per chunk (a power of two) and the bytes that decide on a cut.
CHUNK, REACH = 1024, 16
#: Bytes of chunks and tokens that a task remembers before it starts afresh.
MEMORY = 64 << 20

#: How the tokenizer splits texts into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = np.zeros(256, bool)
_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
#: Bytes after which white space starts a word: all but control characters, white
#: space and the bytes that white space beyond ASCII ends with.
_SOLID = np.ones(256, bool)
_SOLID[:0x21] = _SOLID[0x7F:0x8B] = False
_SOLID[[0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, content: str):
        tokenizer = json.loads(content)
        model, split = tokenizer["model"], tokenizer["pre_tokenizer"] or {}
        letters = _byte_letters()
        merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
        plain = not any(token[flag] for token in tokenizer["added_tokens"]
                        for flag in ("single_word", "lstrip", "rstrip", "normalized"))
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or not split["use_regex"]
                or split["add_prefix_space"] or tokenizer["normalizer"] or not plain
                or any(re.search(r"\s", token) for token in special)
                or [model["vocab"][token] for token in merged] != list(range(256, 256 + len(merged)))):
            raise ValueError("not a plain byte-level BPE tokenizer whose ids follow its merges")
        ranks = {bytes(letters[c] for c in token): rank for token, rank in model["vocab"].items()
                 if token not in special}
        self._encoding = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        held = {rank: token for token, rank in ranks.items()} | {i: token.encode() for token, i in special.items()}
        tokens = [held.get(i, b"") for i in range(max(held) + 1)]
        self.lengths = np.array([len(token) for token in tokens])
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._chunks: dict[bytes, tuple] = {}
        self._held = 0

    def encode(self, raw: bytes) -> np.ndarray:
        return np.array(self._encoding.encode(raw.decode(), allowed_special="all"), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the tokens; ids without a token are skipped, bytes that are no UTF-8 replaced."""
        ids = ids[(ids >= 0) & (ids < len(self.lengths))]
        size = self.lengths[ids]
        at = np.arange(size.sum()) + np.repeat(self._starts[ids] - np.cumsum(size) + size, size)
        return self._bytes[at].tobytes().decode("utf-8", "replace")

    def _chunk(self, raw: bytes) -> tuple[np.ndarray, int, int, int, int]:
        """(tokens, bytes and tokens before the first safe place, and before the last one); zeros without any."""
        found = self._chunks.get(raw)
        if found is None:
            ids = self.encode(raw)
            data = np.frombuffer(raw, np.uint8)
            ends = np.cumsum(self.lengths[ids])
            safe = np.flatnonzero(_SPACE[data[1:]] & _SOLID[data[:-1]]) + 1
            safe = safe[np.isin(safe, ends)]
            first, last = (int(safe[0]), int(safe[-1])) if len(safe) else (0, 0)
            found = ids, first, int(np.searchsorted(ends, first, "right")), last, int(np.searchsorted(ends, last, "right"))
            self._held += len(raw) + ids.nbytes
            if self._held > MEMORY:
                self._chunks, self._held = {}, len(raw) + ids.nbytes
            self._chunks[raw] = found
        return found

    def encode_chunks(self, chunks: list[bytes]) -> np.ndarray:
        """Tokens of the text that ``chunks`` make up."""
        out, open_text = [], b""
        for k, raw in enumerate(chunks):
            ids, first, first_id, last, last_id = self._chunk(raw)
            if k and not first:
                open_text += raw
                continue
            if k:
                out.append(self.encode(open_text + raw[:first]))
            out.append(ids[first_id if k else 0:last_id])
            open_text = raw[last:]
        out.append(self.encode(open_text))
        return np.concatenate(out)


@lru_cache(maxsize=2)
def _codec(content: str) -> Codec:
    return Codec(content)


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the REACH bytes that end at each byte."""
    out, step, width = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1), 0x01000193, 1
    while width < REACH:
        longer = out.copy()
        longer[width:] += out[:-width] * np.uint32(step)
        out, step, width = longer, step * step & 0xFFFFFFFF, 2 * width
    out ^= out >> np.uint32(15)
    return out * np.uint32(0x85EBCA6B)


def cut(column) -> list[list[bytes]]:
    """The chunks of each text."""
    data, offsets = buffer(column)
    ends = np.flatnonzero(rolling_hashes(data) < np.uint32((1 << 32) // CHUNK)) + 1
    ends = ends[ends < len(data)]
    ends = ends[data[ends] & 0xC0 != 0x80]
    row = np.searchsorted(offsets, ends, "right") - 1
    ends = ends[ends - offsets[row] >= REACH]
    raw, first = data.tobytes(), np.searchsorted(ends, offsets)
    out = []
    for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        marks = [a, *ends[first[k]:first[k + 1]].tolist(), b]
        out.append([raw[i:j] for i, j in zip(marks, marks[1:])])
    return out


@F.arrow_udf(LongType())
def _least_hash(texts: pa.Array) -> pa.Array:
    out = []
    for part in slices([pa.record_batch({"text": texts})], "text"):
        data, offsets = buffer(part.column("text"))
        least, full = np.zeros(part.num_rows, np.int64), np.diff(offsets) > 0
        if full.any():
            least[full] = np.minimum.reduceat(rolling_hashes(data), offsets[:-1][full])
        out.append(least)
    return pa.array(np.concatenate(out) if out else np.zeros(0, np.int64))


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The columns of ``docs`` with ``ids``, the tokens of ``text``, in its place.

    ``tokenizer`` is the path of a JSON file that describes a byte-level BPE
    tokenizer; other kinds raise ValueError.  Strings of its special tokens
    become these tokens.  A null or empty text has no tokens.  Repeated rows
    stay.  An input column named ``ids`` is replaced.
    """
    content = Path(tokenizer).read_text(encoding="utf-8")
    Codec(content)
    shared = docs.sparkSession.sparkContext.broadcast(content)
    others = [c for c in docs.columns if c not in ("text", "ids")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in slices(batches, "text"):
            ids = [codec.encode_chunks(chunks) for chunks in cut(batch.column("text"))]
            offsets = np.cumsum([0, *map(len, ids)])
            tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), tokens], [*others, "ids"])

    kept = docs.select(*[F.col(f"`{c}`") for c in others], "text")
    schema = kept.drop("text").withColumn("ids", F.array().cast("array<int>")).schema
    together = kept.select(F.struct("*").alias("row"), _least_hash("text").alias("least"))
    return together.hint("rebalance", F.col("least")).select("row.*").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text``, what the tokens in ``ids`` say, and ``ids_sha256``, the digest of the ids.

    The digest is over the ids as little-endian unsigned 32-bit integers.  Null
    ids are read as none.  Ids without a token are skipped.  Input columns of
    these two names are replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    @F.arrow_udf("text string, ids_sha256 string")
    def decode(tokens: pa.Array) -> pa.Array:
        codec, texts, digests = _codec(shared.value), [], []
        for ids in tokens:
            ids = ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.zeros(0, np.int32)
            texts.append(codec.decode(ids))
            digests.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(digests, pa.string())],
                                          ["text", "ids_sha256"])

    read = encoded.withColumn("_read", decode("ids"))
    return read.withColumns({"text": F.col("_read.text"), "ids_sha256": F.col("_read.ids_sha256")}).drop("_read")
