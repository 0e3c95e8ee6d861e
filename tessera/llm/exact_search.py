"""Exact top-k search by inner product over vectors grouped by length.

A score cannot exceed the product of the two lengths.  The longest vectors are
searched first and give every query a score to beat.  Divided by both lengths,
that score is the cosine which a bucket's vectors must reach.  Where it is
high, a bound from the leading coordinates rules most vectors out; where it is
low, only their length is tested.  What remains is multiplied exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import common_size, search, stored_once, usable

#: Length buckets per doubling of the length.
STEPS = 4
#: Local cosine from which coordinates are tested, and the share of them.
COSINE, LEADING = 0.3, 0.5


def products(queries: np.ndarray, least: np.ndarray, vectors: np.ndarray):
    """Pairs whose integer product may reach the query's ``least``, with the product."""
    q, v = queries.astype(np.float64), vectors.astype(np.float64)
    long_q, long_v = np.linalg.norm(q, axis=1), np.linalg.norm(v, axis=1)
    slack = 1 + 1e-9
    alive = np.outer(long_q, long_v) * slack >= least[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        local = least / (long_q * long_v.max(initial=0))
    sharp = np.flatnonzero((local >= COSINE) & alive.any(axis=1))
    if len(sharp):
        lead = max(1, int(q.shape[1] * LEADING))
        rest_q, rest_v = np.linalg.norm(q[sharp, lead:], axis=1), np.linalg.norm(v[:, lead:], axis=1)
        bound = q[sharp, :lead] @ v[:, :lead].T + np.outer(rest_q, rest_v)
        alive[sharp] &= bound + np.outer(long_q[sharp], long_v) * 1e-9 >= least[sharp, None]
    a, b = np.nonzero(alive)
    score = np.empty(len(a), np.int64)
    for at in range(0, len(a), 1 << 16):
        part = slice(at, at + (1 << 16))
        score[part] = np.einsum("ij,ij->i", queries[a[part]], vectors[b[part]])
    useful = score >= least[a]
    return a[useful], b[useful], score[useful]


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    Both tables have ``id`` (bigint, unique) and ``vector`` (array of bigint).
    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the
    smaller id and a query is not its own match.  With fewer candidates than
    ``k``, all are returned.

    Vectors that are null or empty, hold a null, or have another number of
    components than most take no part; nor do rows without an id.  Equal rows
    count once.  Products must fit into 64 bits.
    """
    held = stored_once(vectors.select(F.col("id").cast("bigint").alias("id"), "vector")
                       .filter(usable(F.col("vector"))))
    size = common_size(held, "vector")
    right = (F.size("vector") == size) & F.col("id").isNotNull()
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    bucket = F.coalesce(F.floor(F.log2(F.sqrt(square)) * STEPS), F.lit(-1)).cast("int")
    held = held.filter(right).withColumn("cell", bucket)
    sizes = {r["cell"]: r["count"] for r in held.groupBy("cell").count().collect()}
    asked = stored_once(queries.select(F.col("id").cast("bigint").alias("id"), "vector")
                        .filter(usable(F.col("vector")) & right))
    if not sizes:
        sizes = {0: 1}
    first = max(sizes)
    start = asked.withColumns({"cell": F.lit(first), "least": F.lit(float("-inf"))})
    # a sample of the longest vectors: any k of them give a score that the result must reach
    longest = held.filter(F.col("cell") == first)
    share = max(1, sizes[first] // 2048)
    seeds = longest.filter(F.pmod(F.xxhash64("id", F.lit(9)), F.lit(share)) == 0)
    known = (search(seeds, start, {first: sizes[first] // share + 1}, k, np.int64, products)
             .filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("known")))
    everywhere = F.explode(F.array(*[F.lit(c) for c in sorted(sizes)]))
    asked = (asked.join(known, "id", "left").withColumn("cell", everywhere)
             .withColumn("least", F.coalesce(F.col("known").cast("double"), F.lit(float("-inf")))))
    return search(held, asked, sizes, k, np.int64, products)
