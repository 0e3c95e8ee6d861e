"""Best-fit packing of documents into training sequences of equal capacity.

Documents are dealt by a hash of their id and text into shards of a few
megabytes, and each shard is packed on its own: largest pieces first, each into
the bin with the least sufficient room.  Two pieces conflict when they come from
the same source or are copies or near copies of each other.  Bins carry one
bitmap each of their sources, their texts and their classes of near copies.
From the tightest bin that is large enough, the search moves on to roomier ones
until it finds one without a conflict.

The same hash names a document in the search for near copies.  Classes reach
the shards by it, so texts are dealt out once and never stored again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.near_copies import near_copies
from tessera.llm.words import mix, spans, word_hashes

#: Words per bin, and text bytes per shard.
CAPACITY = 2048
SHARD_BYTES = 2 << 20

_PIECE = "struct<doc_id: bigint, first_word: bigint, words: bigint, text: string>"
_BIN = f"bin_id bigint, words bigint, pieces array<{_PIECE}>"


def _bitmap(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(word and bit of each value that occurs twice or more, words needed); -1: no bit needed."""
    _, at, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts > 1
    bit = np.where(shared, np.cumsum(shared) - 1, -1)[at]
    return np.where(bit < 0, -1, bit // 64), np.uint64(1) << (bit % 64).astype(np.uint64), \
        int(shared.sum()) // 64 + 1


def best_fit(sizes: np.ndarray, conflicts: list[np.ndarray], capacity: int) -> np.ndarray:
    """Bin of each piece.  Pieces with an equal value in any of ``conflicts`` never share a bin.

    Sizes are between 1 and ``capacity``.  Negative conflict values mean none.
    """
    n = len(sizes)
    unique = -2 - np.arange(n)
    maps = [_bitmap(np.where(c < 0, unique, c)) for c in conflicts]
    held = [np.zeros((n, width), np.uint64) for _, _, width in maps]
    room, order, bins = np.zeros(n, np.int64), np.zeros(n, np.int64), 0
    out = np.empty(n, np.int64)
    for piece in np.argsort(-sizes, kind="stable"):
        at, found, width = int(np.searchsorted(room[:bins], sizes[piece])), -1, 32
        while at < bins and found < 0:
            near = order[at:min(at + width, bins)]
            free = np.ones(len(near), bool)
            for (word, bit, _), has in zip(maps, held):
                if word[piece] >= 0:
                    free &= has[near, word[piece]] & bit[piece] == 0
            hit = int(free.argmax())
            if free[hit]:
                found = at + hit
            at, width = at + len(near), width * 2
        if found < 0:
            found, left, own = bins, capacity, bins
            bins += 1
        else:
            left, own = room[found], order[found]
        left -= sizes[piece]
        to = int(np.searchsorted(room[:found], left))
        room[to + 1:found + 1], order[to + 1:found + 1] = room[to:found].copy(), order[to:found].copy()
        room[to], order[to], out[piece] = left, own, own
        for (word, bit, _), has in zip(maps, held):
            if word[piece] >= 0:
                has[own, word[piece]] |= bit[piece]
    return out


def _pack_shard(capacity: int):
    def pack(key, table, classes):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        data, starts, ends, first = spans(table.column("text"))
        counts = np.diff(first)
        pieces = -(-counts // capacity)
        row = np.repeat(np.arange(len(counts)), pieces)
        begin = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
        sizes = np.minimum(capacity, counts[row] - begin)
        words = word_hashes(data, starts, ends)
        place = np.arange(len(words)) - np.repeat(first[:-1], counts)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + place.astype(np.uint64)))])
        copies = (total[first[1:]] - total[first[:-1]]) >> np.uint64(1)
        source = table.column("source").combine_chunks().dictionary_encode()
        source = source.combine_chunks() if isinstance(source, pa.ChunkedArray) else source
        source = source.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        classes = classes.sort_by("name")
        near = classes.column("class_id").to_numpy()[
            np.searchsorted(classes.column("name").to_numpy(), table.column("name").to_numpy())]
        near = np.unique(near, return_inverse=True)[1]
        bins = best_fit(sizes, [source[row], copies.astype(np.int64)[row], near[row]], capacity)

        # a piece runs up to the next one, so that the pieces of a text add up to it
        lengths = np.array([len(t.encode()) for t in table.column("text").to_pylist()], np.int64)
        base = np.cumsum(lengths) - lengths
        edge = np.append(starts, len(data))
        a = np.where(begin == 0, base[row], edge[first[row] + begin])
        last = begin + sizes == counts[row]
        b = np.where(last, base[row] + lengths[row], edge[np.minimum(first[row] + begin + sizes, len(starts))])
        order = np.lexsort((begin, row, bins))
        raw = data.tobytes()
        members = pa.StructArray.from_arrays([
            table.column("doc_id").combine_chunks().take(pa.array(row[order])), pa.array(begin[order]),
            pa.array(sizes[order]), pa.array([raw[i:j].decode() for i, j in zip(a[order], b[order])], pa.string()),
        ], ["doc_id", "first_word", "words", "text"])
        cuts = np.searchsorted(bins[order], np.arange(bins.max() + 2 if len(bins) else 1))
        used = np.add.reduceat(sizes[order], cuts[:-1]) if len(bins) else np.zeros(0, np.int64)
        ids = (key[0].as_py() << 32) + np.arange(len(cuts) - 1)
        return pa.table({"bin_id": pa.array(ids), "words": pa.array(used),
                         "pieces": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), members)})
    return pack


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack all ``docs`` into bins of at most ``capacity`` words.

    ``docs`` needs ``doc_id`` (bigint), ``text`` and ``source``.  Returns
    ``bin_id``, ``words`` (used) and ``pieces``: ``doc_id``, ``first_word`` (from 0), ``words`` and
    ``text``.  A document longer than a bin is cut into full pieces and a rest;
    its pieces, in order, add up to the exact text.

    A bin never holds two pieces of one source, two copies of one text (equal
    word sequences) or two documents of one class of near copies.  Documents
    without a source conflict only as copies.  A null text or one without words
    is in no bin.  Equal rows are packed as often as they occur.  Other columns
    are ignored.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-total // SHARD_BYTES))
    shard = F.pmod(F.col("name"), F.lit(shards)).cast("bigint").alias("shard")
    rows = (docs.filter("text is not null")
            .select(F.xxhash64("doc_id", "text").alias("name"), F.col("doc_id").cast("bigint").alias("doc_id"),
                    "text", "source"))
    classes = (near_copies(rows.select(F.col("name").alias("doc_id"), "text"))
               .groupBy(F.col("doc_id").alias("name")).agg(F.min("class_id").alias("class_id")))
    return (rows.select(shard, "*").groupBy("shard").cogroup(classes.select(shard, "*").groupBy("shard"))
            .applyInArrow(_pack_shard(capacity), _BIN))
