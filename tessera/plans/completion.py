"""Completion-join queries over the typed feeds (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import DEFAULT_TTL_MINUTES
from tessera.functions.render import json_record
from tessera.operators import completion as C
from tessera.operators import reports as R
from tessera.operators.sequence import number_rows
from tessera.sources.feeds import read_arrivals, read_requests


def _feeds(spark: SparkSession, folder: str):
    return read_requests(spark, folder), read_arrivals(spark, folder)


def latest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of each frame request, with the number of versions sent."""
    return C.current_requests(read_requests(spark, folder), with_versions=True)


def request_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """One row per current request and needed camera."""
    req = C.requirements(C.current_requests(read_requests(spark, folder)))
    return req.select("ts", "cube_id", "cam_id", "required")


def first_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival presence per frame and camera with first and last delivery."""
    return C.first_arrivals(read_arrivals(spark, folder))


def camera_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Needed cameras joined to their first arrival on (ts, cam_id)."""
    requests, arrivals = _feeds(spark, folder)
    return C.camera_matches(C.current_requests(requests), C.arrival_presence(arrivals))


def request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Outstanding count and missing cameras per current request."""
    requests, arrivals = _feeds(spark, folder)
    status = C.request_status(C.current_requests(requests), C.arrival_presence(arrivals))
    return status.select("ts", "cube_id", "seq", "required", "remaining", "missing_cameras",
                         "status")


def completion_join(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: requests whose every needed camera arrived, with the completing camera."""
    requests, arrivals = _feeds(spark, folder)
    return C.completion_join(requests, arrivals)


def deadline_completion(spark: SparkSession, folder: str,
                        ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """The completion join counting only rows delivered before ts + ttl."""
    requests, arrivals = _feeds(spark, folder)
    return C.completion_join(requests, arrivals, ttl_minutes=ttl_minutes)


def unmatched_requests(spark: SparkSession, folder: str,
                       ttl_minutes: int | None = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Requests lacking a camera when their frame closes, with what is missing."""
    return R.unmatched_requests(*_feeds(spark, folder), ttl_minutes=ttl_minutes)


def missing_cameras(spark: SparkSession, folder: str,
                    ttl_minutes: int | None = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Needed cameras that never came, with the cubes left waiting."""
    return R.missing_cameras(*_feeds(spark, folder), ttl_minutes=ttl_minutes)


def orphan_arrivals(spark: SparkSession, folder: str,
                    ttl_minutes: int | None = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Arrivals that no current request needs."""
    return R.orphan_arrivals(*_feeds(spark, folder), ttl_minutes=ttl_minutes)


def waiting_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Inverted index of waiting cubes per frame and camera."""
    return R.waiting_lists(*_feeds(spark, folder))


def cube_filter(spark: SparkSession, folder: str, cube: str | None = None) -> DataFrame:
    """The completion join restricted to one cube.

    Without ``cube`` the busiest cube (most request rows, ties to the smallest
    id) is chosen as a one-row DataFrame and applied with a broadcast
    semi-join, so nothing is collected to the driver.
    """
    requests, arrivals = _feeds(spark, folder)
    if cube is not None:
        chosen = requests.filter(F.col("cube_id") == cube)
    else:
        busiest = (requests.groupBy("cube_id").agg(F.count(F.lit(1)).alias("_rows"))
                   .orderBy(F.desc("_rows"), F.asc("cube_id")).limit(1).select("cube_id"))
        chosen = requests.join(F.broadcast(busiest), "cube_id", "left_semi")
    needed = C.requirements(chosen).select("ts", "cam_id")
    return C.completion_join(chosen, arrivals.join(needed, ["ts", "cam_id"], "left_semi"))


def event_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds merged into one timeline ordered by ts, then delivery order."""
    requests, arrivals = _feeds(spark, folder)
    rows = (requests.select(F.lit("request").alias("feed"), "seq", "ts",
                            F.col("cube_id").alias("id"), "arrived_at")
            .unionByName(arrivals.select(F.lit("arrival").alias("feed"), "seq", "ts",
                                         F.col("cam_id").alias("id"), "arrived_at"))
            .dropDuplicates(["seq"]))
    return number_rows(rows, ["ts", "seq"]).select("pos", "feed", "seq", "ts", "id", "arrived_at")


def render_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Completion-join rows rendered as JSON records."""
    done = completion_join(spark, folder)
    return done.select("ts", "cube_id",
                       json_record("ts", "cube_id", "cameras", "required", "last_cam",
                                   "completed_by").alias("record"))


def frame_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per frame: requesting cubes and arrived cameras."""
    return R.frame_cogroup(*_feeds(spark, folder))


def fully_complete_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frames where every current request with cameras completed."""
    return R.fully_complete_frames(*_feeds(spark, folder))


def routed_outcomes(spark: SparkSession, folder: str,
                    ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """All four outcome kinds of the deadline join, written one folder per kind.

    Each kind lands in its own partition of the outcome table, so downstream
    sinks (alerts, dashboards, replays) read only the kind they serve.
    """
    from tessera.session import scratch_dir
    from tessera.sources import sinks
    out = f"{scratch_dir(spark, 'routed-outcomes')}/outcomes"
    outcomes = R.outcomes(*_feeds(spark, folder), ttl_minutes=ttl_minutes)
    sinks.write_partitioned(outcomes, out, "kind")
    return sinks.read_partitioned(spark, out, outcomes.schema)
