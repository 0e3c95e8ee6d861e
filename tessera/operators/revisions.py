"""Completion figures per frame hour as they stood at every full hour, kept in a durable table.

A publication at hour ``p`` sees the rows delivered before ``p``.  Rows that come
later change later publications only, so the table is append-only and each
published figure can be traced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import hour_of, needed_cameras
from tessera.operators.completion import keyed
from tessera.sources import sinks

REVISION_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("version", T.LongType()),
    T.StructField("completed", T.LongType()),
    T.StructField("waiting", T.LongType()),
])


def _published(arrived_at: Column) -> Column:
    """The first full hour after a delivery, which is the first publication that sees it."""
    return hour_of(arrived_at) + F.make_dt_interval(hours=F.lit(1))


def _spans(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Publications that see each request version: ts, start, done, end.

    It counts from ``start`` and is completed from ``done``, until a newer version
    replaces it at ``end``.  Null: never.
    """
    newer = Window.partitionBy("ts", "cube_id").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    versions = (keyed(requests, "cube_id").groupBy("ts", "cube_id", "seq")
                .agg(F.any_value("cameras").alias("cameras"), _published(F.min("arrived_at")).alias("start"))
                .withColumn("end", F.min("start").over(newer)).filter("end is null or start < end"))
    came = keyed(arrivals, "cam_id").groupBy("ts", "cam_id").agg(_published(F.min("arrived_at")).alias("came"))
    # versions without cameras end the one before them but have no figures of their own
    return (versions.select("ts", "cube_id", "seq", "start", "end", F.explode(needed_cameras()).alias("cam_id"))
            .join(came, ["ts", "cam_id"], "left")
            .groupBy("ts", "cube_id", "seq", "start", "end")
            .agg(F.when(F.count(F.lit(1)) == F.count("came"), F.max("came")).alias("done")))


def hourly_revisions(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every publication that changes the figures of a frame hour (``REVISION_SCHEMA``).

    All publications come from one pass: each request version adds to and takes
    from the figures at no more than four publications, and the figures are
    running sums of these changes.  Only the sums per frame hour and publication
    are sorted.
    """
    # least and greatest skip nulls, so a version that nothing replaces is done at its own time
    done = F.when(F.isnull("done"), F.col("end")).otherwise(F.least(F.greatest("start", "done"), "end"))

    def change(at: Column, completed: int, waiting: int) -> Column:
        return F.struct(at.alias("at"), F.lit(completed).alias("completed"), F.lit(waiting).alias("waiting"))

    changes = F.array(change(F.col("start"), 0, 1), change(done, 1, -1), change(F.col("end"), -1, 0))
    by_time = Window.partitionBy("hour").orderBy("published_at")
    return (_spans(requests, arrivals).select(hour_of("ts").alias("hour"), F.inline(changes))
            .filter("at is not null").groupBy("hour", F.col("at").alias("published_at"))
            .agg(F.sum("completed").alias("completed"), F.sum("waiting").alias("waiting"))
            .filter("completed != 0 or waiting != 0")
            .select("hour", "published_at", F.row_number().over(by_time).cast("bigint").alias("version"),
                    F.sum("completed").over(by_time).alias("completed"), F.sum("waiting").over(by_time).alias("waiting")))


def publish_hours(spark: SparkSession, table: str, requests: DataFrame, arrivals: DataFrame,
                  until: dt.datetime) -> None:
    """Append to ``table`` all publications after its last one, up to the full hour ``until`` (UTC).

    Only frame hours that got rows since the last publication are read whole.  A
    time that is published already changes nothing, and one that was stopped
    half-way is published again as if for the first time.
    """
    number = int(until.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    last = sinks.last_batch(spark, table)
    if number <= last:
        return
    since, now = (F.timestamp_seconds(F.lit(hour * 3600)) for hour in (last, number))
    feeds = [feed.filter(F.col("arrived_at") < now) for feed in (requests, arrivals)]
    if last >= 0:
        fresh = [feed.filter(F.col("arrived_at") >= since).select(hour_of("ts").alias("hour")) for feed in feeds]
        hours = fresh[0].union(fresh[1]).distinct()
        feeds = [feed.join(hours, hour_of("ts") == hours["hour"], "left_semi") for feed in feeds]
    revisions = hourly_revisions(*feeds).filter((F.col("published_at") > since) & (F.col("published_at") <= now))
    sinks.write_attempt(revisions, f"{table}/batch_id={number}")


def read_revisions(spark: SparkSession, table: str) -> DataFrame:
    """All published versions of the table."""
    return sinks.read_committed(spark, table, REVISION_SCHEMA)
