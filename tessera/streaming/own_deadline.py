"""Request outcomes told once, each by a deadline of its own.

How long a request may wait for its tiles is learnt from the past delays of the
cameras it needs.  It is told as completed when its last tile is in, and as
unmatched when its own deadline has passed.  A request that is sent again before
it was told is left to the newer version.

What a micro-batch keeps for the next one are the requests not told yet, with the
cameras they still lack.  New arrivals are joined to these.  Only the frames of new
requests are looked up in the history of feed rows, for tiles that came before
their request.  The clock is the smaller of the two feeds' latest delivery times,
and an outcome is told once the clock has passed it, so nothing can change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.columns import DEFAULT_TTL_MINUTES, needed_cameras
from tessera.operators.completion import within_deadline
from tessera.operators.models import delay_levels
from tessera.sources.sinks import committed, committed_attempt, last_batch, read_committed, write_attempt
from tessera.streaming.clock import END_BATCH, batch_folder
from tessera.streaming.history import add_batch, touched_frames
from tessera.streaming.sources import FEED_ROW_SCHEMA, FEEDS

OUTCOME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("cube_id", T.StringType()),
    T.StructField("wait_seconds", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("told_at", T.TimestampType()),
])

#: Requests not told yet: when all tiles so far were in, what is missing, when a newer version came.
_WAITING_SCHEMA = T.StructType([
    *OUTCOME_SCHEMA.fields[:4],
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("done", T.TimestampType()),
    T.StructField("missing", T.ArrayType(T.StringType())),
    T.StructField("next_at", T.TimestampType()),
])
_CLOCK_SCHEMA = "feed string, latest timestamp"


def learn_delays(arrivals: DataFrame, ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Delay levels of the deliveries that came before their frame closed."""
    return delay_levels(within_deadline(arrivals, ttl_minutes))


def waiting_times(requests: DataFrame, levels: DataFrame, ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """(seq, wait_seconds) of requests that need a camera, from levels of :func:`learn_delays`.

    A request waits as long as the slowest of its cameras takes in 99 of 100 cases
    at this hour of the day, at least a second and at most ``ttl_minutes``.  A
    camera without a level is held to that of all cameras.  If nothing was
    learnt, requests wait until their frame closes.
    """
    hourly = levels.filter("hour_of_day is not null").select("cam_id", "hour_of_day", F.col("p99").alias("_hourly"))
    daily = (levels.filter("cam_id is not null and hour_of_day is null")
             .select("cam_id", F.col("p99").alias("_daily")))
    every = levels.filter("cam_id is null").agg(F.max("p99")).scalar()
    longest = F.lit(60 * ttl_minutes).cast("bigint")
    needs = requests.select("seq", F.hour("ts").alias("hour_of_day"), F.explode(needed_cameras()).alias("cam_id"))
    level = F.coalesce("_hourly", "_daily", every)
    return (needs.join(hourly, ["cam_id", "hour_of_day"], "left").join(daily, "cam_id", "left")
            .groupBy("seq").agg(F.ceil(F.max(level)).alias("_wait"))
            .select("seq", F.greatest(F.lit(1), F.least(F.coalesce("_wait", longest), longest)).cast("bigint")
                    .alias("wait_seconds")))


def _due() -> Column:
    return F.greatest(F.timestamp_micros(F.unix_micros("ts") + F.col("wait_seconds") * 1_000_000), "arrived_at")


def _new_requests(rows: DataFrame, batch_id: int, levels: DataFrame) -> DataFrame:
    """Requests that came first in this batch, each with one row per needed camera and when its tile came."""
    sent = rows.filter("feed = 'request'")
    new = (sent.groupBy("seq").agg(F.min("batch").alias("_first"), *[
        F.any_value(c).alias(c) for c in ("ts", "cube_id", "cameras", "arrived_at")]).filter(F.col("_first") == batch_id))
    newer = Window.partitionBy("ts", "cube_id").orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    new = new.withColumn("next_at", F.min("arrived_at").over(newer)).join(waiting_times(new, levels), "seq")
    came = (rows.filter("feed = 'arrival'").groupBy("ts", "cam_id").agg(F.min("arrived_at").alias("came")))
    return (new.select("seq", "ts", "cube_id", "wait_seconds", "arrived_at", F.col("arrived_at").alias("done"), "next_at",
                       F.explode(needed_cameras()).alias("cam_id")).join(came, ["ts", "cam_id"], "left"))


def _still_waiting(waiting: DataFrame, batch: DataFrame) -> DataFrame:
    """Requests of earlier batches in the same layout, with what this batch brings for them."""
    came = (batch.filter("feed = 'arrival'").groupBy("ts", "cam_id").agg(F.min("arrived_at").alias("came")))
    sent = (batch.filter("feed = 'request'").select("ts", "cube_id", F.col("seq").alias("_seq"), F.col("arrived_at").alias("_at")))
    newer = (waiting.select("seq", "ts", "cube_id").join(sent, ["ts", "cube_id"]).filter("_seq > seq")
             .groupBy("seq").agg(F.min("_at").alias("_newer")))
    return (waiting.join(newer, "seq", "left").withColumn("next_at", F.least("next_at", "_newer"))
            .withColumn("cam_id", F.explode_outer("missing")).drop("missing", "_newer")
            .join(came, ["ts", "cam_id"], "left"))


def _folded(pairs: DataFrame) -> DataFrame:
    """One row per request again, in the layout of the waiting requests."""
    fixed = ["ts", "cube_id", "wait_seconds", "arrived_at", "next_at"]
    return (pairs.groupBy("seq")
            .agg(*[F.any_value(c).alias(c) for c in fixed], F.greatest(F.max("done"), F.max("came")).alias("done"),
                 F.collect_list(F.when(F.col("came").isNull(), F.col("cam_id"))).alias("missing"))
            .select(*_WAITING_SCHEMA.fieldNames()))


def _planned(waiting: DataFrame) -> DataFrame:
    """Add the outcome that each request has if nothing more comes for it."""
    completed = (F.size("missing") == 0) & (F.col("done") <= _due())
    return waiting.withColumns({"status": F.when(completed, "completed").otherwise("unmatched"),
                                "told_at": F.when(completed, F.col("done")).otherwise(_due())})


def _told(planned: DataFrame) -> DataFrame:
    """Outcomes to tell; a request that was sent again by then has none."""
    return planned.filter("next_at is null or next_at > told_at").select(*OUTCOME_SCHEMA.fieldNames())


def _saved(spark: SparkSession, folder: str, schema) -> DataFrame:
    """What an earlier batch left in ``folder``; nothing before the first one."""
    path = committed_attempt(spark, folder)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def tell_batch(batch: DataFrame, batch_id: int, levels: str, workdir: str) -> None:
    """Write the outcomes that one micro-batch settles (the ``foreachBatch`` body)."""
    spark = batch.sparkSession
    told, waiting, clock = (batch_folder(workdir, part, batch_id) for part in ("told", "waiting", "clock"))
    if committed(spark, told):
        return
    if not committed(spark, waiting):
        add_batch(batch, batch_id, f"{workdir}/history")
        before = _saved(spark, batch_folder(workdir, "clock", batch_id - 1), _CLOCK_SCHEMA)
        latest = batch.select("feed", F.col("arrived_at").alias("latest")).unionByName(before)
        write_attempt(latest.groupBy("feed").agg(F.max("latest").alias("latest")).coalesce(1), clock)
        rows = touched_frames(spark, f"{workdir}/history", batch.filter("feed = 'request'"), FEED_ROW_SCHEMA)
        new = _new_requests(rows, batch_id, spark.read.parquet(levels))
        open_before = _saved(spark, batch_folder(workdir, "settled", batch_id - 1), _WAITING_SCHEMA)
        write_attempt(_folded(new.unionByName(_still_waiting(open_before, batch))), waiting)
    tops = [row["latest"] for row in _saved(spark, clock, _CLOCK_SCHEMA).collect()]
    now = F.lit(min(tops) if len(tops) == len(FEEDS) else None).cast("timestamp")
    planned = _planned(_saved(spark, waiting, _WAITING_SCHEMA))
    passed = F.coalesce(F.col("told_at") < now, F.lit(False))
    settled = batch_folder(workdir, "settled", batch_id)
    if not committed(spark, settled):
        write_attempt(planned.filter(~passed).select(*_WAITING_SCHEMA.fieldNames()), settled)
    write_attempt(_told(planned.filter(passed)), told)


def start_telling(rows: DataFrame, levels: str, workdir: str, available_now: bool = True) -> StreamingQuery:
    """Start the job over a stream in the feed-row layout; ``levels`` is the path of the learnt delays.

    Calling it again with the same ``workdir`` goes on where it stopped.
    """
    writer = (rows.writeStream.foreachBatch(lambda batch, i: tell_batch(batch, i, levels, workdir))
              .option("checkpointLocation", f"{workdir}/_checkpoints/tell"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def tell_remaining(spark: SparkSession, workdir: str) -> None:
    """Declare the input complete: every request still waiting is told."""
    target = batch_folder(workdir, "told", END_BATCH)
    if not committed(spark, target):
        last = batch_folder(workdir, "settled", last_batch(spark, f"{workdir}/settled"))
        write_attempt(_told(_planned(_saved(spark, last, _WAITING_SCHEMA))), target)


def read_told(spark: SparkSession, workdir: str) -> DataFrame:
    """All outcomes told so far."""
    return read_committed(spark, f"{workdir}/told", OUTCOME_SCHEMA)
