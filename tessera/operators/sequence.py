"""Order-dependent operators computed without funnelling rows through one task.

A global ``row_number()`` or running maximum over an unpartitioned window
moves every row into a single task.  These helpers range-partition the rows
on the order key instead, compute per-partition summaries (one row per
partition, so their size is bounded by the partition count, not the data),
derive exclusive prefixes of those summaries and finish each partition with a
window that stays inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "_range_part"


def _ranged(df: DataFrame, order_cols: list[str], partitions: int | None) -> DataFrame:
    """Range-partition on the order key and freeze the assignment.

    The reliable checkpoint pins each row to its partition, so the summary
    pass and the numbering pass see the same split even if an executor is
    lost and a stage is recomputed.
    """
    spark = df.sparkSession
    from tessera.session import checkpoint_root
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, *order_cols)
            .withColumn(_PART, F.spark_partition_id())
            .checkpoint(eager=True))


def number_rows(df: DataFrame, order_cols: list[str], name: str = "pos",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position in ascending ``order_cols`` (a total order), no gaps."""
    ranged = _ranged(df, order_cols, partitions)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(_PART).orderBy(*order_cols)
    return (ranged.join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.col("_offset") + F.row_number().over(inside)).cast("bigint"))
            .drop(_PART, "_offset"))


def running_max_before(df: DataFrame, order_cols: list[str], value: str, group: str,
                       name: str, partitions: int | None = None) -> DataFrame:
    """Largest ``value`` among strictly earlier rows of the same ``group``.

    ``group`` has few values (a feed name); rows are ordered by
    ``order_cols``.  Adds ``name`` (null when no earlier row of the group
    exists).
    """
    ranged = _ranged(df, order_cols, partitions)
    part_max = ranged.groupBy(_PART, group).agg(F.max(value).alias("_pmax"))
    before = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.select(_PART, group, F.max("_pmax").over(before).alias("_carry"))
    inside = (Window.partitionBy(_PART, group).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = F.max(value).over(inside)
    return (ranged.join(F.broadcast(carried), [_PART, group], "left")
            .withColumn(name, F.greatest(local, F.col("_carry")))
            .drop(_PART, "_carry"))


def clock_before(df: DataFrame, feeds: list[str], order_cols: list[str], value: str = "ts",
                 feed_col: str = "feed", name: str = "clock",
                 partitions: int | None = None, initial: dict | None = None) -> DataFrame:
    """Multi-feed event-time clock just before each row.

    The clock is the smallest, over ``feeds``, of each feed's largest
    ``value`` among strictly earlier rows; it is null while any feed has no
    earlier row (minus infinity).  Rows are ordered by ``order_cols``.
    ``initial`` maps a feed to the largest value it reached before these rows
    (a stream carries it from one micro-batch to the next).
    """
    initial = initial or {}
    ranged = _ranged(df, order_cols, partitions)
    part_max = ranged.groupBy(_PART).agg(
        *[F.max(F.when(F.col(feed_col) == f, F.col(value))).alias(f"_pmax{i}")
          for i, f in enumerate(feeds)])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.select(_PART, *[F.max(f"_pmax{i}").over(before).alias(f"_carry{i}")
                                       for i in range(len(feeds))])
    inside = (Window.partitionBy(_PART).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    per_feed: list[Column] = []
    for i, f in enumerate(feeds):
        local = F.max(F.when(F.col(feed_col) == f, F.col(value))).over(inside)
        parts = [local, F.col(f"_carry{i}")]
        if initial.get(f) is not None:
            parts.append(F.lit(initial[f]).cast(df.schema[value].dataType))
        per_feed.append(F.greatest(*parts))
    clock = per_feed[0]
    for c in per_feed[1:]:
        # least() skips nulls; a feed with no row yet must hold the clock at minus infinity
        clock = F.when(clock.isNull() | c.isNull(), F.lit(None)).otherwise(F.least(clock, c))
    return (ranged.join(F.broadcast(carried), _PART, "left")
            .withColumn(name, clock)
            .drop(_PART, *[f"_carry{i}" for i in range(len(feeds))]))


def consecutive_runs(rows: DataFrame, key: str, state: list[str], follows, sums: list[str]) -> DataFrame:
    """Maximal runs of rows of one ``key``, in ``ts`` order, each of which follows on the one before.

    ``follows(before, row)`` decides that from two structs of ``ts`` and the
    ``state`` columns.  Returns the key, ``first`` and ``last`` (such structs),
    ``rows`` and the sums of ``sums``.

    Runs are found per key and day.  Only the first and last run of a day can
    go on in another day, so a key that holds much of the data never has more
    than two rows per day in one task.
    """
    row, day = F.struct("ts", *state), F.date_trunc("day", "ts")
    in_day = Window.partitionBy(key, "_day").orderBy("ts")
    before = F.lag("_row").over(in_day)
    marked = (rows.select(key, day.alias("_day"), "ts", row.alias("_row"), *sums)
              .withColumn("_new", F.when(before.isNull() | ~follows(before, F.col("_row")), 1).otherwise(0))
              .withColumn("_run", F.sum("_new").over(in_day)))
    runs = (marked.groupBy(key, "_day", "_run")
            .agg(F.min_by("_row", "ts").alias("first"), F.max_by("_row", "ts").alias("last"),
                 F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in sums])
            .withColumn("_runs", F.max("_run").over(Window.partitionBy(key, "_day"))))
    names = [key, "first", "last", "rows", *sums]
    at_edge = (F.col("_run") == 1) | (F.col("_run") == F.col("_runs"))
    days = Window.partitionBy(key).orderBy("first.ts")
    earlier = F.lag("last").over(days)
    goes_on = (F.col("_run") == 1) & earlier.isNotNull() & follows(earlier, F.col("first"))
    joined = (runs.filter(at_edge).withColumn("_new", F.when(goes_on, 0).otherwise(1))
              .withColumn("_group", F.sum("_new").over(days)).groupBy(key, "_group")
              .agg(F.min_by("first", "first.ts").alias("first"), F.max_by("last", "last.ts").alias("last"),
                   *[F.sum(c).alias(c) for c in ["rows", *sums]]))
    return runs.filter(~at_edge).select(*names).unionByName(joined.select(*names))
