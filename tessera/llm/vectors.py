"""Blocks of vectors, and searches of query blocks against candidate blocks.

Vectors lie in cells.  A cell is cut into blocks of bounded size by a hash of
the id, queries are cut into blocks as well, and the two meet block by block,
so a cell of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_dir

#: Candidates and queries per block.
BLOCK, QUERY_BLOCK = 4096, 512


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def stored_once(rows: DataFrame) -> DataFrame:
    """The distinct rows, written once: equal rows would take each other's places among the k best of a block."""
    path = scratch_dir(rows.sparkSession, "vectors")
    rows.distinct().write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def common_size(vectors: DataFrame, column: str) -> int:
    """The most frequent number of components (the smaller one of equals; 0 without rows)."""
    sizes = vectors.groupBy(F.size(column).alias("size")).count()
    first = sizes.orderBy(F.desc("count"), "size").first()
    return first["size"] if first else 0


def matrix(column, kind) -> np.ndarray:
    """Arrow lists of equal length as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _pack(kind):
    def pack(key, table):
        table = table.sort_by("id")
        rows = matrix(table.column("vector"), kind)
        return pa.table({
            "cell": pa.array([key[0].as_py()], pa.int32()), "sub": pa.array([key[1].as_py()], pa.int32()),
            "ids": pa.array([table.column("id").to_numpy().astype(np.int64).tobytes()], pa.binary()),
            "least": pa.array([table.column("least").to_numpy().astype(np.float64).tobytes()], pa.binary()),
            "vectors": pa.array([rows.tobytes()], pa.binary())})
    return pack


def _packed(rows: DataFrame, kind) -> DataFrame:
    """One row per (cell, sub) of ``rows`` (cell, sub, id, least, vector)."""
    return (rows.select("cell", "sub", "id", "least", "vector").groupBy("cell", "sub")
            .applyInArrow(_pack(kind), "cell int, sub int, ids binary, least binary, vectors binary"))


def best_rows(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best scores per query; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def search(candidates: DataFrame, queries: DataFrame, sizes: dict[int, int], k: int, kind,
           compare: Callable) -> DataFrame:
    """The k best candidates of every query in the cells where it looks.

    ``candidates`` has ``cell``, ``id`` and ``vector``; ``queries`` has the same
    and ``least``, the score below which a candidate is of no use.  ``sizes``
    gives the rows of each cell (there are few cells).  ``compare(queries,
    least, vectors)`` returns three arrays: query row, candidate row, score.
    A query is never its own candidate.  Neither table may hold equal rows.
    """
    spark = candidates.sparkSession
    subs = spark.createDataFrame([(c, -(-n // BLOCK)) for c, n in sizes.items()], "cell int, subs int")
    held = (candidates.join(F.broadcast(subs), "cell")
            .withColumn("sub", F.pmod(F.xxhash64("id"), F.col("subs")).cast("int"))
            .withColumn("least", F.lit(0.0)))
    parts = max(1, -(-queries.select("id").distinct().count() // QUERY_BLOCK))
    asked = queries.withColumn("sub", F.pmod(F.xxhash64("id", F.lit(3)), F.lit(parts)).cast("int"))
    asked = (_packed(asked, kind).join(F.broadcast(subs), "cell").withColumnRenamed("sub", "part")
             .select("cell", F.explode(F.sequence(F.lit(0), F.col("subs") - 1)).alias("sub"), "part",
                     F.col("ids").alias("query_ids"), F.col("least").alias("query_least"),
                     F.col("vectors").alias("queries")))

    def meet(table):
        found = []
        for row in table.to_pylist():
            query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
            asked, held = (np.frombuffer(row[c], kind).reshape(len(i), -1)
                           for c, i in (("queries", query_ids), ("vectors", ids)))
            q, v, score = compare(asked, np.frombuffer(row["query_least"], np.float64), held)
            other = query_ids[q] != ids[v]
            q, v, score = query_ids[q[other]], ids[v[other]], score[other]
            best = best_rows(q, v, score, k)
            found.append((q[best], v[best], score[best]))
        q, v, score = (np.concatenate(c) for c in zip(*found))
        return pa.table({"query_id": pa.array(q), "id": pa.array(v), "score": pa.array(score)})

    number = "bigint" if np.issubdtype(kind, np.integer) else "double"
    pairs = (_packed(held, kind).drop("least").join(asked, ["cell", "sub"]).groupBy("cell", "sub", "part")
             .applyInArrow(meet, f"query_id bigint, id bigint, score {number}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
