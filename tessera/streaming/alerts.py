"""Alerts on arrivals that took longer than their camera's delay model lets expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.models import delay_seconds
from tessera.sources.sinks import committed, read_committed, write_attempt
from tessera.streaming.history import add_batch, touched_frames

ALERT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("cam_id", T.StringType()),
    T.StructField("delay_seconds", T.DoubleType()),
    T.StructField("alert_level", T.DoubleType()),
])


def slow_arrivals(arrivals: DataFrame, levels: DataFrame) -> DataFrame:
    """Arrivals slower than about 99% of those that ``levels`` were learnt from.

    ``levels`` is a table of :func:`tessera.operators.models.delay_levels`.  A
    camera that it lacks at this hour is held to its level of the whole day, and
    an unknown camera to that of all cameras.  Without any level nothing is slow.
    """
    hourly = levels.filter("hour_of_day is not null").select("cam_id", "hour_of_day", F.col("p99").alias("_hourly"))
    daily = (levels.filter("cam_id is not null and hour_of_day is null")
             .select("cam_id", F.col("p99").alias("_daily")))
    every = levels.filter("cam_id is null").agg(F.max("p99")).scalar()
    return (arrivals.withColumns({"hour_of_day": F.hour("ts"), "delay_seconds": delay_seconds()})
            .join(hourly, ["cam_id", "hour_of_day"], "left").join(daily, "cam_id", "left")
            .withColumn("alert_level", F.coalesce("_hourly", "_daily", every))
            .filter("delay_seconds > alert_level").select(*ALERT_SCHEMA.fieldNames()))


def alert_batch(batch: DataFrame, batch_id: int, levels: str, history: str, sink: str) -> None:
    """Write the new alerts of one micro-batch (the ``foreachBatch`` body); replays alert once.

    Slow arrivals are kept by hour of frame time.  A batch looks for replays only
    in the hours of its own slow arrivals.
    """
    spark, target = batch.sparkSession, f"{sink}/batch_id={batch_id:012d}"
    if committed(spark, target):
        return
    slow = slow_arrivals(batch, spark.read.parquet(levels)).persist()
    add_batch(slow, batch_id, history)
    first = (touched_frames(spark, history, slow, ALERT_SCHEMA).groupBy("seq")
             .agg(F.min_by(F.struct("batch", *ALERT_SCHEMA.fieldNames()), "batch").alias("first")))
    write_attempt(first.select("first.*").filter(F.col("batch") == batch_id).drop("batch"), target)
    slow.unpersist()


def start_alerts(arrivals: DataFrame, levels: str, workdir: str, available_now: bool = True) -> StreamingQuery:
    """Start the alerts over a stream of arrivals; ``levels`` is the path of the learnt levels."""
    writer = (arrivals.writeStream
              .foreachBatch(lambda batch, i: alert_batch(batch, i, levels, f"{workdir}/slow", f"{workdir}/alerts"))
              .option("checkpointLocation", f"{workdir}/_checkpoints/alerts"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, workdir: str) -> DataFrame:
    """All alerts so far."""
    return read_committed(spark, f"{workdir}/alerts", ALERT_SCHEMA)
