"""Streaming jobs over the typed feeds of a folder, each run until its input is used up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.models import SCORING_HOURS, delay_levels
from tessera.session import scratch_dir
from tessera.sources.feeds import read_arrivals, read_requests
from tessera.streaming import jobs, monitor
from tessera.streaming.alerts import read_alerts, start_alerts
from tessera.streaming.corrections import read_corrections, run_correction_job
from tessera.streaming.own_deadline import learn_delays, read_told, start_telling, tell_remaining
from tessera.streaming.release import read_releases
from tessera.streaming.sources import run_bounded, stream_arrivals, stream_requests, tag_feeds


def feed_locations(folder: str) -> tuple[str, str]:
    """Where the request and the arrival feed land; each may be a file or a folder of files."""
    return f"{folder}/frame_requests.parquet*", f"{folder}/tile_arrivals.parquet*"


def _deadline_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    req_dir, arr_dir = feed_locations(folder)
    work = scratch_dir(spark, "deadline-job")
    jobs.run_deadline_job(spark, req_dir, arr_dir, work, end_of_input=True)
    return jobs.read_outcomes(spark, work)


def stream_deadline_report_job(spark: SparkSession, folder: str) -> DataFrame:
    out = _deadline_outcomes(spark, folder)
    return (out.filter(F.col("kind") != "empty")
            .select("kind", "ts", "cube_id", "cam_id",
                    F.when(F.col("kind").isin("completed", "unmatched"), F.col("remaining"))
                    .alias("remaining")))


def stream_close_frames(spark: SparkSession, folder: str) -> DataFrame:
    out = _deadline_outcomes(spark, folder)
    return (out.filter(F.col("kind").isin("completed", "unmatched", "empty"))
            .select("ts", "cube_id", "required", "remaining", F.col("kind").alias("status")))


def stream_unmatched_alerts(spark: SparkSession, folder: str) -> DataFrame:
    out = _deadline_outcomes(spark, folder)
    return (out.filter(F.col("kind") == "unmatched")
            .select("ts", "cube_id", "seq", "missing_cameras",
                    F.col("closed_at").alias("alert_time")))


def stream_early_release_job(spark: SparkSession, folder: str) -> DataFrame:
    req_dir, arr_dir = feed_locations(folder)
    work = scratch_dir(spark, "release-job")
    jobs.run_early_release_job(spark, req_dir, arr_dir, work)
    return jobs.latest_releases(read_releases(spark, work))


def stream_outcome_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Early releases that a later version of their request undid or changed."""
    req_dir, arr_dir = feed_locations(folder)
    work = scratch_dir(spark, "changelog-job")
    jobs.run_changelog_job(spark, req_dir, arr_dir, work, end_of_input=True)
    return jobs.read_changes(spark, work)


def seq_ranges(requests: DataFrame, arrivals: DataFrame, parts: int) -> list:
    """Conditions that cut both feeds into ``parts`` ranges of delivery order."""
    low, high = (requests.select("seq").union(arrivals.select("seq"))
                 .agg(F.min("seq"), F.max("seq")).first())
    width = ((high or 0) - (low or 0)) // parts + 1
    starts = [(low or 0) + i * width for i in range(parts)]
    return [(F.col("seq") >= a) & (F.col("seq") < a + width) for a in starts]


def stream_restart_resume(spark: SparkSession, folder: str, parts: int = 3) -> DataFrame:
    """Outcomes of the deadline job when it is stopped and started again as the feeds land."""
    req, arr = read_requests(spark, folder), read_arrivals(spark, folder)
    landing, work = scratch_dir(spark, "landing"), scratch_dir(spark, "restart-job")
    for i, landed in enumerate(seq_ranges(req, arr, parts)):
        req.filter(landed).write.mode("append").parquet(f"{landing}/requests")
        arr.filter(landed).write.mode("append").parquet(f"{landing}/arrivals")
        jobs.run_deadline_job(spark, f"{landing}/requests", f"{landing}/arrivals", work,
                              end_of_input=i == parts - 1)
    out = jobs.read_outcomes(spark, work)
    return (out.filter(F.col("kind") != "empty")
            .select("kind", "ts", "cube_id", "cam_id",
                    F.when(F.col("kind").isin("completed", "unmatched"), F.col("remaining"))
                    .alias("remaining")))


def stream_camera_matches(spark: SparkSession, folder: str) -> DataFrame:
    req_dir, arr_dir = feed_locations(folder)
    work = scratch_dir(spark, "match-job")
    sink = jobs.run_camera_match_job(spark, req_dir, arr_dir, work, end_of_input=True)
    return spark.read.parquet(sink).select("ts", "cube_id", "request_seq", "cam_id", "first_seq")


def stream_arrival_dedup(spark: SparkSession, folder: str) -> DataFrame:
    _, arr_dir = feed_locations(folder)
    work = scratch_dir(spark, "dedup-job")
    sink = jobs.run_arrival_dedup_job(spark, arr_dir, work, end_of_input=True)
    return spark.read.parquet(sink).select("ts", "cam_id", "seq", "arrived_at")


def stream_hourly_feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    req_dir, arr_dir = feed_locations(folder)
    work = scratch_dir(spark, "hourly-counts")
    rows = tag_feeds(stream_requests(spark, req_dir), stream_arrivals(spark, arr_dir))
    run_bounded(monitor.start_hourly_counts(rows, f"{work}/table", f"{work}/_checkpoints/hourly"))
    return monitor.read_hourly_counts(spark, f"{work}/table")


def stream_distinct_cameras_approx(spark: SparkSession, folder: str) -> DataFrame:
    req_dir, arr_dir = feed_locations(folder)
    work = scratch_dir(spark, "hourly-distinct")
    rows = tag_feeds(stream_requests(spark, req_dir), stream_arrivals(spark, arr_dir))
    run_bounded(monitor.start_hourly_distinct(rows, f"{work}/table",
                                              f"{work}/_checkpoints/distinct"))
    return monitor.read_hourly_distinct(spark, f"{work}/table")


def stream_continuous_deadline_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of frames that closed while the deadline job ran, with a minute of disorder allowed."""
    work = scratch_dir(spark, "continuous-job")
    stream = jobs.start_deadline_job(spark, *feed_locations(folder), work, max_delay=1)
    try:
        stream.processAllAvailable()
    finally:
        stream.stop()
    return (jobs.read_outcomes(spark, work).filter(F.col("kind") != "empty")
            .select("kind", "ts", "cube_id", "cam_id",
                    F.when(F.col("kind").isin("completed", "unmatched"), F.col("remaining"))
                    .alias("remaining")))


def _scored_since(arrivals: DataFrame) -> dt.datetime | None:
    """Start of the last two days of arrivals; what came before is for learning."""
    last = arrivals.agg(F.max("ts")).first()[0]
    return last and last - dt.timedelta(hours=SCORING_HOURS)


def camera_lateness_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals of the last two days that were slower than their camera's earlier ones let expect."""
    work = scratch_dir(spark, "lateness-alerts")
    arrivals = read_arrivals(spark, folder)
    since = _scored_since(arrivals)
    delay_levels(arrivals.filter(F.col("ts") < F.lit(since))).write.parquet(f"{work}/levels")
    stream = stream_arrivals(spark, feed_locations(folder)[1]).filter(F.col("ts") >= F.lit(since))
    run_bounded(start_alerts(stream, f"{work}/levels", work))
    return read_alerts(spark, work)


def stream_late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What late rows change in the outcomes that were reported when their frames closed."""
    work = scratch_dir(spark, "correction-job")
    run_correction_job(spark, *feed_locations(folder), work)
    return read_corrections(spark, work)


def stream_own_deadline_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requests of the last two days, each told by a deadline learnt from its cameras' earlier delays."""
    work = scratch_dir(spark, "own-deadline-job")
    arrivals = read_arrivals(spark, folder)
    since = F.lit(_scored_since(arrivals)).cast("timestamp")
    learn_delays(arrivals.filter(F.col("ts") < since)).write.parquet(f"{work}/levels")
    req_dir, arr_dir = feed_locations(folder)
    rows = tag_feeds(stream_requests(spark, req_dir), stream_arrivals(spark, arr_dir)).filter(F.col("ts") >= since)
    run_bounded(start_telling(rows, f"{work}/levels", work))
    tell_remaining(spark, work)
    return read_told(spark, work)
