"""Bounded-memory summaries: heavy-hitter cameras and delivery-delay quantiles."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Relative accuracy parameter of ``percentile_approx`` (rank error <= 1/accuracy).
QUANTILE_ACCURACY = 10_000


def _misra_gries(column: str, counters: int):
    """Per-partition Misra-Gries summary over Arrow batches of one column.

    Each batch is counted exactly, merged into the summary and the summary is
    cut back to ``counters`` entries by subtracting the (counters+1)-th
    largest count: any value with more than n/(counters+1) rows in the
    partition survives.  Memory is ``counters`` plus one batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary: dict = {}
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for entry in batch.column(0).value_counts().to_pylist():
                summary[entry["values"]] = summary.get(entry["values"], 0) + entry["counts"]
            if len(summary) > counters:
                cut = sorted(summary.values(), reverse=True)[counters]
                summary = {v: n - cut for v, n in summary.items() if n > cut}
        if summary:
            yield pa.record_batch({column: pa.array(list(summary), kind),
                                   "_n": pa.array(list(summary.values()), pa.int64())})
    return run


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01,
                  counters: int | None = None) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows, with exact row counts.

    A Misra-Gries pass per partition counts candidates, each too low by at
    most half of ``share`` of the partition's rows.  Added up, a value with
    ``share`` of all rows still has half of that, which at most ``2 / share``
    values can have.  These are counted exactly with a broadcast semi-join and
    a partially aggregated count, which a hot value cannot skew.
    """
    counters = max(counters or 0, int(2 / share))
    field = df.schema[column]
    total = df.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    candidates = (df.select(column)
                  .mapInArrow(_misra_gries(column, counters),
                               f"`{column}` {field.dataType.simpleString()}, _n long")
                  .groupBy(column).agg(F.sum("_n").alias("_n")).withColumn("_k", F.lit(1))
                  .join(F.broadcast(total), "_k")
                  .filter(F.col("_n") >= F.lit(share / 2) * F.col("_total")).select(column))
    counted = (df.join(F.broadcast(candidates), column, "left_semi")
               .groupBy(column).agg(F.count(F.lit(1)).alias("approx_rows")))
    return (counted.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .filter(F.col("approx_rows") >= F.lit(share) * F.col("_total"))
            .select(column, F.col("approx_rows").cast("bigint")))


def delay_quantiles(arrivals: DataFrame, percentiles=(0.5, 0.9, 0.99),
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per camera: delivered rows and approximate delivery-delay percentiles (seconds).

    Replays are removed by grouping on (cam_id, seq) first; the percentiles
    come from Spark's mergeable quantile sketch, partially aggregated on the
    map side.
    """
    delay = (F.unix_micros("arrived_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    rows = (arrivals.groupBy("cam_id", "seq")
            .agg(F.first(delay).alias("delay")))
    q = F.percentile_approx("delay", list(percentiles), accuracy)
    out = rows.groupBy("cam_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                     q.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in percentiles]
    return out.select("cam_id", "rows",
                      *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
