"""How long a stream should wait for rows out of order, learnt from the feeds' past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.audit import feed_lags

#: Size parameter of the quantile sketches, and the rank error that it allows (99% confidence).
SKETCH_SIZE, RANK_ERROR = 4096, 0.002


def daily_disorder(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per feed and day of delivery: feed, day, rows, sketch.

    The sketch summarises how many seconds rows lag behind their feed.  Sketches
    have a bounded size and merge, so days are stored once and never read again
    row by row.
    """
    return (feed_lags(requests, arrivals).groupBy("feed", F.to_date("arrived_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_bigint("lag", SKETCH_SIZE).alias("sketch")))


def suggested_delays(daily: DataFrame, share: float = 0.99, days: int = 7) -> DataFrame:
    """The delay that would have let in ``share`` of the rows: feed, day, rows, max_delay.

    Each day's ``max_delay`` (seconds) comes from the sketches of that day and the
    ``days - 1`` before it, which hold ``rows`` rows.  The share that it lets in
    is within RANK_ERROR of ``share``.
    """
    number = F.unix_date("day")
    recent = Window.partitionBy("feed").orderBy(number).rangeBetween(1 - days, Window.currentRow)
    return (daily.withColumn("merged", F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).over(recent))
            .select("feed", "day", F.sum("rows").over(recent).alias("rows"),
                    F.kll_sketch_get_quantile_bigint("merged", F.lit(share)).alias("max_delay")))
