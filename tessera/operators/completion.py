"""The all-of completion join and its building blocks (batch).

Semantics, stated once for every operator in this module:

* rows that share ``seq`` are replayed copies and count once;
* the current version of a request is, per ``(ts, cube_id)``, the row with
  the highest ``seq``; older versions leave nothing behind;
* a request needs the distinct non-null cameras it lists, compared exactly;
* a camera arrived for a frame when an arrival has the same ``ts`` and exactly
  the same ``cam_id``; its first arrival is the one with the lowest ``seq``;
* with a ttl, rows of either feed delivered at or after ``ts + ttl`` are
  ignored before anything else happens.

Plan shape: requests are reduced to one row per ``(ts, cube_id)`` and
arrivals to one row per ``(ts, cam_id)`` with map-side partial aggregation,
so replays and hot cameras collapse before any shuffle.  Requirements are
exploded and left-joined to arrivals on ``(ts, cam_id)`` -- a fine key: a hot
camera is spread over every frame, and adaptive skew-join splitting handles
a hot frame -- and the per-request status is folded back by
``(ts, cube_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import (
    DEFAULT_TTL_MINUTES, in_time, last_listed_camera, needed_cameras, sorted_strings,
)


def within_deadline(feed: DataFrame, ttl_minutes: int | None = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Keep rows delivered before their frame closed (all rows when ``ttl_minutes`` is None)."""
    if ttl_minutes is None:
        return feed
    return feed.filter(in_time("arrived_at", "ts", ttl_minutes))


def keyed(feed: DataFrame, id_col: str) -> DataFrame:
    """Rows with both key columns set; a row without a frame time or id has no frame.

    Stating the filter once, at the source of every branch, also lets Spark
    reuse one shuffle for branches that would otherwise differ only by the
    null checks it infers from their joins.
    """
    return feed.filter(F.col("ts").isNotNull() & F.col(id_col).isNotNull())


def current_requests(requests: DataFrame, with_versions: bool = False) -> DataFrame:
    """Latest version of every ``(ts, cube_id)``: ts, cube_id, seq, cameras, arrived_at.

    ``max_by`` is a partial aggregate, so replays and re-sends collapse on the
    map side.  ``with_versions`` adds the number of distinct ``seq`` values.
    """
    aggs = [F.max_by(F.struct("seq", "cameras", "arrived_at"), "seq").alias("_r")]
    if with_versions:
        aggs.append(F.count_distinct("seq").alias("versions"))
    out = keyed(requests, "cube_id").groupBy("ts", "cube_id").agg(*aggs)
    cols = ["ts", "cube_id", F.col("_r.seq").alias("seq"), F.col("_r.cameras").alias("cameras"),
            F.col("_r.arrived_at").alias("arrived_at")]
    if with_versions:
        cols.append(F.col("versions").cast("bigint").alias("versions"))
    return out.select(*cols)


def requirements(current: DataFrame, *more: str) -> DataFrame:
    """One row per current request and needed camera: ts, cube_id, seq, cam_id, required.

    ``more`` names further columns of ``current`` to carry along.
    """
    needed = needed_cameras("cameras")
    return (current
            .select("ts", "cube_id", "seq", *more, needed.alias("_needed"))
            .select("ts", "cube_id", "seq", *more,
                    F.explode("_needed").alias("cam_id"),
                    F.size("_needed").cast("bigint").alias("required")))


def arrival_presence(arrivals: DataFrame) -> DataFrame:
    """One row per ``(ts, cam_id)`` that delivered, with its first (lowest) ``seq``."""
    return keyed(arrivals, "cam_id").groupBy("ts", "cam_id").agg(F.min("seq").alias("first_seq"))


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Per ``(ts, cam_id)``: first and last seq, first delivery time, distinct deliveries."""
    return (keyed(arrivals, "cam_id").groupBy("ts", "cam_id")
            .agg(F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"),
                 F.min_by("arrived_at", "seq").alias("first_arrived_at"),
                 F.count_distinct("seq").cast("bigint").alias("deliveries")))


def needed_pairs(current: DataFrame, presence: DataFrame) -> DataFrame:
    """Requirements left-joined to arrival presence on ``(ts, cam_id)``.

    ``first_seq`` is null for a needed camera that never arrived.
    """
    return requirements(current).join(presence, ["ts", "cam_id"], "left")


def camera_matches(current: DataFrame, presence: DataFrame) -> DataFrame:
    """Needed cameras that arrived: ts, cube_id, cam_id, request_seq, first_seq."""
    return (requirements(current).join(presence, ["ts", "cam_id"], "inner")
            .select("ts", "cube_id", "cam_id", F.col("seq").alias("request_seq"), "first_seq"))


def _pair_status(pairs: DataFrame) -> DataFrame:
    """Fold needed pairs back to one row per request."""
    return (pairs.groupBy("ts", "cube_id")
            .agg(F.count(F.lit(1)).alias("required"),
                 (F.count(F.lit(1)) - F.count("first_seq")).alias("remaining"),
                 F.max("first_seq").alias("last_seq"),
                 F.max_by("cam_id", "first_seq").alias("last_arrived"),
                 F.collect_list(F.when(F.col("first_seq").isNull(), F.col("cam_id")))
                 .alias("_missing")))


def request_status(current: DataFrame, presence: DataFrame) -> DataFrame:
    """Status of every current request.

    Columns: ts, cube_id, seq, cameras, arrived_at, required, remaining,
    missing_cameras (sorted by code point), last_seq, last_arrived, status
    ('completed', 'waiting' or 'empty').
    """
    status = _pair_status(needed_pairs(current, presence))
    joined = current.join(status, ["ts", "cube_id"], "left")
    required = F.coalesce(F.col("required"), F.lit(0)).cast("bigint")
    remaining = F.coalesce(F.col("remaining"), F.lit(0)).cast("bigint")
    return joined.select(
        "ts", "cube_id", "seq", "cameras", "arrived_at",
        required.alias("required"), remaining.alias("remaining"),
        sorted_strings(F.coalesce(F.col("_missing"), F.array().cast("array<string>")))
        .alias("missing_cameras"),
        "last_seq", "last_arrived",
        F.when(required == 0, F.lit("empty"))
         .when(remaining == 0, F.lit("completed"))
         .otherwise(F.lit("waiting")).alias("status"))


def completed_from_status(status: DataFrame) -> DataFrame:
    """Completed requests with the camera that completed each.

    ``last_cam`` is the needed camera whose first arrival came last if that
    arrival was delivered after the request (``completed_by = 'arrival'``);
    otherwise every tile was already in and the request itself completed the
    set, so it is the last listed camera (``completed_by = 'request'``).
    """
    by_arrival = F.col("last_seq") > F.col("seq")
    return (status.filter(F.col("status") == "completed")
            .select("ts", "cube_id", "seq", "cameras", "required",
                    F.when(by_arrival, F.col("last_arrived"))
                     .otherwise(last_listed_camera("cameras")).alias("last_cam"),
                    F.when(by_arrival, F.lit("arrival")).otherwise(F.lit("request"))
                    .alias("completed_by")))


def completion_join(requests: DataFrame, arrivals: DataFrame,
                    ttl_minutes: int | None = None) -> DataFrame:
    """The flagship all-of join: current requests whose every needed camera arrived.

    Columns: ts, cube_id, seq, cameras, required, last_cam, completed_by.
    """
    requests = within_deadline(requests, ttl_minutes)
    arrivals = within_deadline(arrivals, ttl_minutes)
    status = request_status(current_requests(requests), arrival_presence(arrivals))
    return completed_from_status(status)
