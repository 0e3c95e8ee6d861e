"""Monitoring streams: per-hour feed volumes, exact and approximate.

``hourly_counts`` keeps exact distinct counts per feed and hour of frame
time (rows, frames, ids) as an append-only key table: every micro-batch
appends the distinct (feed, hour, metric, key) entries the table does not
hold yet, checking only the hours it touches, and readers count keys per
hour.  Replays, late rows and replayed micro-batches change nothing.

``hourly_distinct_approx`` keeps one HyperLogLog++ sketch per hour and feed
in streaming state (a few kilobytes per hour) and appends a snapshot of the
small result after every micro-batch; readers take the newest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import DEFAULT_TTL_MINUTES, deadline, hour_of
from tessera.session import scratch_dir
from tessera.sources.sinks import committed, write_attempt
from tessera.streaming.sources import path_exists

HOUR_KEY = "hour_key"
#: The key table; its folders are named by ``hour_key``.
KEY_SCHEMA = "feed string, hour timestamp, metric string, key string, late boolean, hour_key string"
COUNT_COLUMNS = ["feed", "hour", "rows", "frames", "ids", "late_rows"]


def _distinct_keys(entries: DataFrame) -> DataFrame:
    """One row per (feed, hour, metric, key), late if any of its copies is.

    The entries are dealt first: most are distinct, and a table of all that one
    input file holds would fill the memory of its task.
    """
    return (entries.repartition("feed", "hour", "key").groupBy("feed", "hour", "metric", "key")
            .agg(F.max("late").alias("late")))


def _keys(rows: DataFrame, ttl_minutes: int) -> DataFrame:
    """Distinct (feed, hour, metric, key, late) entries of feed-row layout rows."""
    late = F.col("arrived_at") >= deadline("ts", ttl_minutes)

    def entries(metric: str, key: F.Column) -> DataFrame:
        return rows.select("feed", hour_of("ts").alias("hour"), F.lit(metric).alias("metric"),
                           key.cast("string").alias("key"), late.alias("late"))

    # frame times and ids repeat, so each task first reduces its own
    few = (entries("frames", F.col("ts")).unionByName(entries("ids", F.coalesce("cube_id", "cam_id")))
           .groupBy("feed", "hour", "metric", "key").agg(F.max("late").alias("late")))
    return (_distinct_keys(entries("rows", F.col("seq"))).unionByName(few)
            .withColumn(HOUR_KEY, F.date_format("hour", "yyyyMMddHH")))


def merge_hourly_batch(batch: DataFrame, batch_id: int, table: str,
                       ttl_minutes: int = DEFAULT_TTL_MINUTES) -> None:
    """Append the micro-batch's keys that the hourly key table does not hold yet."""
    spark = batch.sparkSession
    target = f"{table}/keys/batch_id={batch_id:012d}"
    if committed(spark, target):
        return
    stage = scratch_dir(spark, "hourly-merge")
    new = _keys(batch, ttl_minutes)
    new.write.parquet(f"{stage}/new")
    new = spark.read.parquet(f"{stage}/new")
    keys_path = f"{table}/keys"
    if path_exists(spark, keys_path):
        hours = new.select(HOUR_KEY).distinct()
        old = (spark.read.schema(KEY_SCHEMA).parquet(keys_path).join(F.broadcast(hours), HOUR_KEY, "left_semi")
               .select("feed", "hour", "metric", "key", "late"))
        # keep keys not seen yet, and keys that turn late (read_hourly_counts takes the max)
        seen = (old.groupBy("feed", "hour", "metric", "key")
                .agg(F.max("late").alias("_was_late")))
        new = (new.join(seen, ["feed", "hour", "metric", "key"], "left")
               .filter(F.col("_was_late").isNull() | (F.col("late") & ~F.col("_was_late")))
               .drop("_was_late"))
    write_attempt(new, target, partition_by=HOUR_KEY)


def start_hourly_counts(rows: DataFrame, table: str, checkpoint: str,
                        ttl_minutes: int = DEFAULT_TTL_MINUTES, available_now: bool = True):
    """Maintain exact per-hour feed counts from a stream in the feed-row layout."""
    writer = (rows.writeStream
              .foreachBatch(lambda df, i: merge_hourly_batch(df, i, table, ttl_minutes))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Exact per-hour counts from the key table (copies of a key count once)."""
    keys = _distinct_keys(spark.read.schema(KEY_SCHEMA).parquet(f"{table}/keys"))
    return (keys.groupBy("feed", "hour")
            .agg(F.count(F.when(F.col("metric") == "rows", 1)).cast("bigint").alias("rows"),
                 F.count(F.when(F.col("metric") == "frames", 1)).cast("bigint").alias("frames"),
                 F.count(F.when(F.col("metric") == "ids", 1)).cast("bigint").alias("ids"),
                 F.count(F.when((F.col("metric") == "rows") & F.col("late"), 1))
                 .cast("bigint").alias("late_rows"))
            .select(*COUNT_COLUMNS))


#: Relative standard deviation of the distinct-count sketches.
SKETCH_RSD = 0.01


def hourly_distinct_approx(rows: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per hour: approximate distinct arrival cameras and requesting cubes."""
    return (rows.groupBy(hour_of("ts").alias("hour"))
            .agg(F.approx_count_distinct(F.when(F.col("feed") == "arrival", F.col("cam_id")),
                                         rsd).cast("bigint").alias("cameras_approx"),
                 F.approx_count_distinct(F.when(F.col("feed") == "request", F.col("cube_id")),
                                         rsd).cast("bigint").alias("cubes_approx")))


def start_hourly_distinct(rows: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True):
    """Keep the approximate per-hour table current.

    Every micro-batch appends a complete snapshot under its batch id; read
    the table with :func:`read_hourly_distinct`, which takes the newest.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{table}/batch_id={batch_id:012d}"
        if not committed(batch.sparkSession, target):
            write_attempt(batch, target)
    writer = (hourly_distinct_approx(rows).writeStream.outputMode("complete")
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_hourly_distinct(spark: SparkSession, table: str) -> DataFrame:
    """The newest snapshot of the approximate per-hour table."""
    snaps = spark.read.parquet(table)
    newest = F.max_by(F.struct("cameras_approx", "cubes_approx"), "batch_id")
    return (snaps.groupBy("hour").agg(newest.alias("_s"))
            .select("hour", "_s.cameras_approx", "_s.cubes_approx"))
