"""Ranked lexical search of a set of items over all documents, by blocked matrix products.

The score is an integer form of BM25.  Items are dealt into tiles with a
compact vocabulary of their own, and so are the documents' impacts of those
terms.  A tile of impacts times a tile of weights gives the scores of all its
documents for all its items at once.  Products run in double precision over so
few columns that every partial sum stays below 2**53 and is exact; the sums
are added up as integers.

Each task keeps the best documents per item while it reads, equal scores by
document id, and only these cross the network.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tessera.llm.words import buffer, slices, spans, word_hashes

#: Item text per pass over the documents, in bytes.  It bounds what is collected and broadcast.
PASS_BYTES = 8 << 20
#: Items per tile, and terms per product.
TILE_ITEMS, TILE_TERMS = 256, 4096
#: An impact is below 1_000_000 and a weight below 50_000, so a product's sums are below 2**53.
assert TILE_TERMS * 1_000_000 * 50_000 < 1 << 53

_LAST = np.iinfo(np.int64).max


def _folding() -> np.ndarray:
    """What each byte counts as: A-Z as a-z; digits, letters and all beyond ASCII as they are; the rest as space."""
    out = np.arange(256, dtype=np.uint8)
    out[ord("A"):ord("Z") + 1] += 32
    ascii_terms = [*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
    out[np.setdiff1d(np.arange(128), ascii_terms)] = 0x20
    return out


_FOLDED = _folding()


def terms(column) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every term, first term of each row and the total)."""
    data, offsets = buffer(column)
    folded = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                              pa.py_buffer(_FOLDED[data]))
    data, starts, ends, first = spans(folded)
    return word_hashes(data, starts, ends), first


class _Tile:
    """Weights of up to TILE_ITEMS items over the terms they use."""

    def __init__(self, items: list[int], vocabularies: list[np.ndarray], weights: np.ndarray):
        self.items = np.array(items)
        self.columns = np.unique(np.concatenate(vocabularies))
        self.weights = np.zeros((len(self.columns), len(items)))
        for k, used in enumerate(vocabularies):
            self.weights[np.searchsorted(self.columns, used), k] = weights[used]

    def scores(self, rows: int, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """Integer scores (documents by items) from the impacts of single terms in single documents."""
        at = np.minimum(np.searchsorted(self.columns, term), len(self.columns) - 1)
        ours = self.columns[at] == term
        row, at, impact = row[ours], at[ours], impact[ours]
        total = np.zeros((rows, len(self.items)), np.int64)
        for low in range(0, len(self.columns), TILE_TERMS):
            part = (at >= low) & (at < low + TILE_TERMS)
            weights = self.weights[low:low + TILE_TERMS]
            impacts = np.zeros((rows, len(weights)))
            impacts[row[part], at[part] - low] = impact[part]
            total += (impacts @ weights).astype(np.int64)
        return total


class _Best:
    """The k best documents per item so far; equal scores rank by document id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, items: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        row, column = np.nonzero(scores >= self.least[items])
        if not len(row):
            return
        item = np.concatenate([self.item, items[column]])
        score = np.concatenate([self.score, scores[row, column]])
        doc = np.concatenate([self.doc, docs[row]])
        order = np.lexsort((doc, -score, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        kept = order[place < self.k]
        self.item, self.score, self.doc = item[kept], score[kept], doc[kept]
        full = order[place == self.k - 1]
        self.least[item[full]] = score[full]


def _counts(vocabulary: np.ndarray, column) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(terms per row, then row, term and occurrences of each vocabulary term in each row)."""
    hashes, first = terms(column)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[known]
    pair, times = np.unique(row * len(vocabulary) + at[known], return_counts=True)
    return np.diff(first), pair // len(vocabulary), pair % len(vocabulary), times


def _document_counts(texts: DataFrame, vocabulary) -> tuple[np.ndarray, int, int]:
    """(documents per vocabulary term, documents with any term, all terms)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(vocabulary.value) + 2, np.int64)
        for batch in slices(batches, "text"):
            n, _, term, _ = _counts(vocabulary.value, batch.column("text"))
            seen[:-2] += np.bincount(term, minlength=len(seen) - 2)
            seen[-2:] += [np.count_nonzero(n), n.sum()]
        at = np.flatnonzero(seen)
        yield pa.record_batch({"term": pa.array(at), "n": pa.array(seen[at])})

    rows = texts.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(len(vocabulary.value) + 2, np.int64)
    for term, n in rows.collect():
        out[term] = n
    return out[:-2], int(out[-2]), int(out[-1])


def _search(texts: DataFrame, items: list[Row], k: int) -> DataFrame | None:
    """The best documents per partition and item; None if no item has a term."""
    spark = texts.sparkSession
    hashes, first = terms(pa.array([row["text"] for row in items], pa.string()))
    ids = sorted({row["item_id"] for row in items}, key=lambda i: (i is None, i))
    vocabulary, at = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return None
    used: dict = {i: [] for i in ids}
    for row, a, b in zip(items, first[:-1], first[1:]):
        used[row["item_id"]].append(at[a:b])
    own = [np.unique(np.concatenate(used[i])) for i in ids]

    known = spark.sparkContext.broadcast(vocabulary)
    held, n_docs, n_terms = _document_counts(texts, known)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.float64)
    full = [i for i in range(len(ids)) if len(own[i])]
    tiles = spark.sparkContext.broadcast([
        _Tile(part, [own[i] for i in part], weights)
        for part in (full[a:a + TILE_ITEMS] for a in range(0, len(full), TILE_ITEMS))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(ids), k)
        for batch in slices(batches, "text"):
            n, row, term, times = _counts(known.value, batch.column("text"))
            length = np.array([10 + 90 * int(x) * n_docs // max(1, n_terms) for x in n], np.int64)
            impact = 1_000_000_000 * times // (1000 * times + 8 * length[row])
            docs = batch.column("doc_id").fill_null(_LAST).to_numpy()
            for tile in tiles.value:
                best.add(tile.items, docs, tile.scores(len(n), row, term, impact))
        yield pa.record_batch({
            "item_id": pa.array([ids[i] for i in best.item], pa.int64()),
            "doc_id": pa.array(best.doc, mask=best.doc == _LAST), "score": pa.array(best.score)})

    return texts.mapInArrow(score, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best, with a score above 0.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores
    rank by ``doc_id``.  A term is a run of ASCII letters, digits and characters
    beyond ASCII; only A-Z count as a-z.

    A null text has no terms.  An item without terms, or whose terms no document
    holds, has no rows.  Texts of equal ``item_id`` make up one item.  Repeated
    documents count and rank each on its own; one without a ``doc_id`` comes last
    among equal scores.  Other columns are ignored.

    Items are collected and broadcast PASS_BYTES of text at a time; more of them
    take more passes over the documents.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    asked = items.filter("text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES)
    part = F.pmod(F.xxhash64("item_id"), F.lit(max(1, passes)))
    found = None
    for number in range(passes):
        some = _search(texts, asked.filter(part == number).collect(), k)
        if some is not None:
            found = some if found is None else found.unionByName(some)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
