"""Approximate nearest neighbours with learnt partitions.

A bounded sample gives a neighbour graph.  The graph is cut into partitions of
about equal size such that few neighbours are separated, and a small classifier
learns to tell from a vector which partition it belongs to.  Every vector is
stored in its most probable partition; a query looks into its several most
probable ones and ranks what it finds by the exact measure.  How many it needs
is measured on sampled queries that the classifier has not seen.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import common_size, matrix, search, stored_once, usable

#: Vectors that the partitions are learnt from, and neighbours of each in the graph.
SAMPLE, NEIGHBOURS = 8192, 10
#: Fewest partitions of a table that fills them, and vectors per partition from which there are more.
PARTITIONS, FULL = 16, 16_384
#: Sampled vectors that a partition is learnt from at least.
LEARNT_FROM = 64
#: Share of the nearest neighbours that sampled queries must find.
RECALL = 0.96


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The k rows with the largest inner product for each row."""
    out = np.empty((len(x), min(k, len(x) - 1)), np.int64)
    for at in range(0, len(x), 1024):
        near = x[at:at + 1024] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out[at:at + 1024] = np.argpartition(-near, out.shape[1] - 1, axis=1)[:, :out.shape[1]]
    return out


def cut_graph(graph: np.ndarray, x: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Partition of each node: neighbours together, sizes within a tenth of the mean.

    Starts from the nearest of a few random nodes.  In every round nodes move to
    the partition of most of their neighbours, the most determined first, as
    long as there is room.
    """
    rng = np.random.default_rng(5)
    n, room = len(graph), int(np.ceil(1.1 * len(graph) / parts))
    wish = x @ x[rng.choice(n, parts, replace=False)].T
    both = np.concatenate([graph.ravel(), np.repeat(np.arange(n), graph.shape[1])])
    ends = np.concatenate([np.repeat(np.arange(n), graph.shape[1]), graph.ravel()])
    part = np.full(n, -1)
    for _ in range(rounds):
        ranked = np.argsort(-wish, axis=1, kind="stable")
        eager = np.argsort(-np.take_along_axis(wish, ranked[:, :1], 1)[:, 0], kind="stable")
        new, left = np.full(n, -1), np.full(parts, room)
        for choice in range(parts):
            open_ = eager[new[eager] < 0]
            want = ranked[open_, choice]
            order = np.argsort(want, kind="stable")
            place = np.arange(len(order)) - np.searchsorted(want[order], want[order])
            taken = open_[order[place < left[want[order]]]]
            new[taken] = ranked[taken, choice]
            left = room - np.bincount(new[new >= 0], minlength=parts)
        if (new == part).all():
            break
        part = new
        wish = np.zeros((n, parts))
        np.add.at(wish, (ends, part[both]), 1.0)
        wish[np.arange(n), part] += 0.5
    return part


def fit_router(x: np.ndarray, part: np.ndarray, parts: int, hidden: int = 128, rounds: int = 30):
    """Weights of a network with one hidden layer that predicts the partition (Adam steps)."""
    rng = np.random.default_rng(2)
    w = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
         rng.normal(0, (1 / hidden) ** 0.5, (hidden, parts)), np.zeros(parts)]
    mean, square, step = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w], 0
    for _ in range(rounds):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            rows = order[at:at + 256]
            inner = np.maximum(x[rows] @ w[0] + w[1], 0)
            p = _softmax(inner @ w[2] + w[3])
            p[np.arange(len(rows)), part[rows]] -= 1
            p /= len(rows)
            back = (p @ w[2].T) * (inner > 0)
            step += 1
            for i, g in enumerate([x[rows].T @ back, back.sum(0), inner.T @ p, p.sum(0)]):
                mean[i] += 0.1 * (g - mean[i])
                square[i] += 0.001 * (g * g - square[i])
                w[i] -= 3e-3 * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return w


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def route(w: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Partitions of each row, the most probable first."""
    x = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    return np.argsort(-(np.maximum(x @ w[0] + w[1], 0) @ w[2] + w[3]), axis=1, kind="stable")


def learn_partitions(x: np.ndarray, k: int, total: int):
    """(router, partitions that a query looks into) from vectors sampled out of ``total``."""
    parts = min(max(PARTITIONS, total // FULL), max(1, len(x) // LEARNT_FROM))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    held = np.arange(len(x)) % 8 == 0
    seen = unit[~held] if parts > 1 else unit
    graph = neighbour_graph(seen, NEIGHBOURS) if len(seen) > 1 else np.zeros((len(seen), 0), np.int64)
    w = fit_router(seen, cut_graph(graph, seen, parts) if parts > 1 else np.zeros(len(seen), int), parts)
    if parts == 1:
        return w, 1
    best = np.argpartition(-(x[held] @ x[~held].T), min(k, (~held).sum() - 1), axis=1)[:, :k]
    home, asked = route(w, x[~held])[:, 0], route(w, x[held])
    place = (asked[:, None, :] == home[best][:, :, None]).argmax(axis=2)
    found = np.array([(place < m).mean() for m in range(1, parts + 1)])
    return w, int(np.argmax(found >= RECALL)) + 1


def similarity(k: int):
    """Comparison of a query block with a candidate block that keeps each query's k best pairs."""
    def compare(queries: np.ndarray, least: np.ndarray, vectors: np.ndarray):
        score = queries @ vectors.T
        few = min(k + 1, len(vectors))  # the query itself may be among them
        edge = -np.partition(-score, few - 1, axis=1)[:, few - 1:few]
        # pairs that only rounding separates from the last one may have smaller ids
        a, b = np.nonzero(score >= edge - 1e-12 * np.abs(edge))
        return a, b, np.einsum("ij,ij->i", queries[a], vectors[b])
    return compare


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """About the ``k`` nearest vectors of each query by inner product.

    Both tables have ``id`` (bigint, unique) and ``vector`` (array of float or
    double).  Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score`` in
    double precision; ties go to the smaller id and a query is not its own
    match.  Partitions are learnt from about SAMPLE vectors; all are indexed.
    There is one partition per FULL vectors, but at least PARTITIONS and at most
    one per LEARNT_FROM sampled vectors.

    Vectors that are null, empty or zero, hold a null or a non-finite number, or
    have another number of components than most take no part; nor do rows
    without an id.  Equal rows count once.  With fewer than 2 * LEARNT_FROM
    candidates there is one partition and the search is exact.
    """
    spark = vectors.sparkSession
    wide = F.transform("vector", lambda x: x.cast("double"))
    some = F.exists("vector", lambda x: x != 0)

    def fit(rows):
        return stored_once(rows.select(F.col("id").cast("bigint").alias("id"), wide.alias("vector"))
                           .filter(usable(F.col("vector")) & some & F.col("id").isNotNull()))

    held, asked = fit(vectors), fit(queries)
    size, total = common_size(held, "vector"), held.count()
    right = F.size("vector") == size
    drawn = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1_000_000)) < 1_000_000 * SAMPLE / max(total, 1)
    sample = held.filter(right & drawn).orderBy("id").toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    router, looks = learn_partitions(np.stack(sample["vector"].to_numpy()), k, total)
    shared = spark.sparkContext.broadcast(router)

    @F.pandas_udf("array<int>")
    def partitions(rows: pd.Series) -> pd.Series:
        found = route(shared.value, matrix(pa.array(rows), np.float64)) if len(rows) else []
        return pd.Series([r.astype(np.int32) for r in found], dtype=object)

    stored = held.filter(right).withColumn("cell", F.element_at(partitions("vector"), 1))
    sizes = {r["cell"]: r["count"] for r in stored.groupBy("cell").count().collect()}
    looked = (asked.filter(right).withColumn("least", F.lit(0.0))
              .withColumn("cell", F.explode(F.slice(partitions("vector"), 1, looks))))
    return search(stored, looked, sizes, k, np.float64, similarity(k))
