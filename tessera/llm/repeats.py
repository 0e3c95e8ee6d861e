"""Removal of word runs that already occur earlier in the corpus.

Fixed-block anchors find where repeats can be.  The blocks of ``size // 2``
words that tile each document are the index, and every rolling window of that
many words of every document probes it.  Any repeat of ``size`` words holds at
least one whole anchor of either side, so windows whose anchors nobody else
holds need no further look.  The hits are then extended word by word: each
remaining window of ``size`` words asks whether the same words start earlier,
and adjoining repeated windows form the maximal repeat that is removed.

Documents are dealt into chunks of a few megabytes by a hash of their id.  A
chunk names each distinct window once, so a passage held by a third of all
documents costs one entry per chunk, and answers come back as one bit per
entry.  Texts cross the network once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import buffer, mix, spans, window_hashes, window_rows, word_hashes

#: Text bytes per chunk, and distinct windows that one lookup task compares at a time.
#: Both grow with the corpus, up to GROWTH times, so that rows between them stay well filled.
CHUNK_BYTES = 1 << 20
BUCKET_WINDOWS = 2 << 20
GROWTH = 16
#: Chunks from which on they grow.
MANY_CHUNKS = 1 << 16
#: Documents without an id come after all ids below this, in the order of a hash of their text.
NO_ID = 1 << 62

_ASK = "part int, chunk int, entries int, tags binary, extra binary, owners binary"
_ANSWER = "chunk int, stage int, part int, entries int, bits binary"
_KEPT = "kept string, n_words bigint, n_removed bigint"


def _planes(values: np.ndarray) -> bytes:
    """Bytes of an array ordered by significance, so that equal high bytes compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unplanes(column, kind) -> np.ndarray:
    """The arrays of several rows, one after the other."""
    width = np.dtype(kind).itemsize
    return np.concatenate([
        np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(kind).ravel()
        for raw in column.to_pylist()])


class _Chunk:
    """Word hashes of one chunk's documents, in order of their ids."""

    def __init__(self, table: pa.Table, size: int):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.table, self.size, self.block = table, size, size // 2
        self.ids = table.column("doc_id").to_numpy()
        self.data, self.starts, self.ends, self.first = spans(table.column("text"))
        self.words = word_hashes(self.data, self.starts, self.ends)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(distinct block-long windows, entry of each, their first words, which are anchors)."""
        starts, row = window_rows(self.first, self.block)
        keys, entry = np.unique(window_hashes(self.words, self.block)[starts], return_inverse=True)
        return keys, entry, starts, (starts - self.first[row]) % self.block == 0

    def ask_anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct windows; bit 0: this chunk holds it as an anchor, bit 1: more than once."""
        keys, entry, _, anchor = self.anchors()
        flags = np.zeros(len(keys), np.uint8)
        flags[entry[anchor]] = 1
        flags[np.bincount(entry, minlength=len(keys)) > 1] |= 2
        return keys, flags

    def candidates(self, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows of ``size`` words whose anchors were all hit.

        Returns distinct windows, a second hash of each, the entry of each
        candidate and its first word (in document order).
        """
        _, entry, starts, anchor = self.anchors()
        missed = np.zeros(len(self.words) + 1, np.int64)
        missed[starts[anchor & ~hit[entry]] + 1] = 1
        missed = np.cumsum(missed)
        starts, _ = window_rows(self.first, self.size)
        last = starts + self.size - self.block + 1
        starts = starts[missed[last] == missed[starts]]
        keys, at, entry = np.unique(window_hashes(self.words, self.size)[starts],
                                    return_index=True, return_inverse=True)
        return keys, starts[at], entry, starts

    def second(self, at: np.ndarray) -> np.ndarray:
        """An independent 32-bit hash of the windows that start at ``at``."""
        return window_hashes(mix(self.words + np.uint64(1)), self.size)[at].astype(np.uint32)

    def covered(self, entry: np.ndarray, starts: np.ndarray, at: np.ndarray,
                earlier: np.ndarray) -> np.ndarray:
        """Words covered by a window that also starts earlier."""
        repeated = starts[earlier[entry] | (starts != at[entry])]
        steps = np.zeros(len(self.words) + 1, np.int64)
        steps[repeated] += 1
        np.add.at(steps, repeated + self.size, -1)
        return np.cumsum(steps)[:-1] > 0

    def kept(self, removed: np.ndarray) -> pa.Table:
        """The documents without the removed words and the white space after them."""
        data, offsets = buffer(self.table.column("text"))
        begin = self.starts.copy()
        full = np.flatnonzero(np.diff(self.first))
        begin[self.first[:-1][full]] = offsets[:-1][full]
        end = np.append(begin[1:], len(data))
        end[self.first[1:][full] - 1] = offsets[1:][full]
        steps = np.zeros(len(data) + 1, np.int8)
        steps[begin[removed]] += 1
        steps[end[removed]] -= 1
        stays = np.cumsum(steps[:-1], dtype=np.int8) == 0
        edge = np.concatenate([[0], np.cumsum(stays)])[offsets]
        kept = data[stays]
        texts = pa.StringArray.from_buffers(len(edge) - 1, pa.py_buffer(edge.astype(np.int32)), pa.py_buffer(kept))
        gone = np.concatenate([[0], np.cumsum(removed)])[self.first]
        return pa.table({"row": self.table.column("row"), "kept": texts,
                         "n_words": pa.array(np.diff(self.first), pa.int64()),
                         "n_removed": pa.array(np.diff(gone), pa.int64())})


def _ask(chunk: int, bits: int, keys: np.ndarray, tags: np.ndarray, extra: np.ndarray,
         owners: np.ndarray | None = None) -> pa.Table:
    """One row per lookup part with the chunk's distinct windows, in the order of their hashes."""
    cut = _cuts(keys, bits)
    full = np.flatnonzero(np.diff(cut))

    def column(values):
        return pa.array([_planes(values[cut[p]:cut[p + 1]]) for p in full], pa.binary())

    return pa.table({
        "part": pa.array(full, pa.int32()), "chunk": pa.array(np.full(len(full), chunk), pa.int32()),
        "entries": pa.array(np.diff(cut)[full], pa.int32()), "tags": column(tags),
        "extra": column(extra),
        "owners": pa.nulls(len(full), pa.binary()) if owners is None else column(owners)})


def _cuts(keys: np.ndarray, bits: int) -> np.ndarray:
    """Bounds of the 2**bits equal hash ranges in sorted hashes."""
    top = (keys >> np.uint64(32)).astype(np.int64) >> (32 - bits)
    return np.searchsorted(top, np.arange((1 << bits) + 1))


def _answer(table: pa.Table, stage: int, yes: np.ndarray) -> pa.Table:
    """One bit per entry, cut back into the rows that asked."""
    sizes = table.column("entries").to_numpy()
    ends = np.cumsum(sizes)
    packed = [np.packbits(yes[e - n:e]).tobytes() for e, n in zip(ends, sizes)]
    return pa.table({"chunk": table.column("chunk"),
                     "stage": pa.array(np.full(len(sizes), stage), pa.int32()),
                     "part": table.column("part"), "entries": table.column("entries"),
                     "bits": pa.array(packed, pa.binary())})


def _read_answers(table: pa.Table, stage: int) -> np.ndarray:
    """The answers of one stage in the order in which the chunk asked."""
    rows = sorted((p, n, b) for s, p, n, b in zip(*(table.column(c).to_pylist() for c in (
        "stage", "part", "entries", "bits"))) if s == stage)
    if not rows:
        return np.zeros(0, bool)
    return np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n)
                           for _, n, b in rows]).astype(bool)


def _hit_anchors(table: pa.Table) -> pa.Table:
    """Which windows occur more than once in the corpus, at least once as an anchor."""
    tags, flags = _unplanes(table.column("tags"), np.uint32), _unplanes(table.column("extra"), np.uint8)
    order = np.argsort(tags, kind="stable")
    new = np.concatenate([[True], np.diff(tags[order]) != 0])
    at = np.flatnonzero(new)
    any_flag = np.bitwise_or.reduceat(flags[order], at)
    many = np.diff(np.append(at, len(tags))) > 1
    hit = ((any_flag & 1) > 0) & (many | (any_flag > 1))
    yes = np.empty(len(tags), bool)
    yes[order] = hit[np.cumsum(new) - 1]
    return _answer(table, 1, yes)


def _seen_earlier(table: pa.Table) -> pa.Table:
    """Which windows also start in a document with a smaller id."""
    tags, second = _unplanes(table.column("tags"), np.uint64), _unplanes(table.column("extra"), np.uint32)
    owners = _unplanes(table.column("owners"), np.int64)
    order = np.lexsort((owners, second, tags))
    tags, second, owners = tags[order], second[order], owners[order]
    new = np.concatenate([[True], (np.diff(tags) != 0) | (np.diff(second) != 0)])
    least = owners[np.flatnonzero(new)][np.cumsum(new) - 1]
    yes = np.empty(len(tags), bool)
    yes[order] = owners > least
    return _answer(table, 2, yes)


def layout(total: int) -> tuple[int, int]:
    """(chunks, bits of the number of lookup parts) for so many bytes of text."""
    growth = min(GROWTH, max(1, total // (CHUNK_BYTES * MANY_CHUNKS)))
    return (max(1, -(-total // (CHUNK_BYTES * growth))),
            max(0, int(total // 6 // (BUCKET_WINDOWS * growth)).bit_length()))


def remove_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``size`` words that also starts earlier.

    ``docs`` needs ``doc_id`` (bigint, unique) and ``text``.  Earlier means a
    smaller ``doc_id``, or an earlier start in the same document; windows are
    judged on the input, not on what is left of it.  Returns one row per
    document: ``kept`` (the text without those words and the white space after
    each), ``n_words``, ``n_removed`` and ``row``, a struct of all input columns
    but ``text``.

    A null, empty or short text has no window and loses nothing.  Copies of a
    whole document lose all words in all but the first.  Rows that repeat a
    ``doc_id`` count as one document after the other, in the order of their
    texts.  Those without one come last, in the order of a hash of their text.
    ``size`` must be at least 2.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, bits = layout(total)
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    place = F.coalesce(F.col("doc_id").cast("bigint"), NO_ID + F.shiftrightunsigned(F.xxhash64("text"), 2))
    dealt = docs.select(F.pmod(F.xxhash64(place), F.lit(chunks)).cast("int").alias("chunk"), place.alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"), F.struct(*others).alias("row"))

    def ask_anchors(key, table):
        keys, flags = _Chunk(table, size).ask_anchors()
        tags = (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
        return _ask(key[0].as_py(), bits, keys, tags, flags)

    def ask_windows(key, left, right):
        if not left.num_rows:
            return _ask(0, bits, *[np.zeros(0, np.uint64)] * 3, np.zeros(0, np.int64))
        chunk = _Chunk(left, size)
        keys, at, _, _ = chunk.candidates(_read_answers(right, 1))
        owners = chunk.ids[np.searchsorted(chunk.first, at, "right") - 1]
        return _ask(key[0].as_py(), bits, keys, keys, chunk.second(at), owners)

    def cut(left, right):
        chunk = _Chunk(left, size)
        _, at, entry, starts = chunk.candidates(_read_answers(right, 1))
        return chunk.kept(chunk.covered(entry, starts, at, _read_answers(right, 2)))

    hits = (dealt.groupBy("chunk").applyInArrow(ask_anchors, _ASK)
            .groupBy("part").applyInArrow(_hit_anchors, _ANSWER))
    seen = (dealt.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(ask_windows, _ASK)
            .groupBy("part").applyInArrow(_seen_earlier, _ANSWER))
    row = dealt.schema["row"].dataType.simpleString()
    return (dealt.groupBy("chunk").cogroup(hits.unionByName(seen).groupBy("chunk"))
            .applyInArrow(cut, f"row {row}, {_KEPT}"))
