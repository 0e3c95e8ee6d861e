"""Frame-close reports: unmatched requests, missing cameras, orphan arrivals.

Each report takes the two typed feeds and an optional ttl (rows delivered at
or after ``ts + ttl`` do not count) and is built from the shared operators in
:mod:`tessera.operators.completion`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import DEFAULT_TTL_MINUTES, needed_cameras, sorted_strings
from tessera.operators.completion import (
    arrival_presence, current_requests, needed_pairs, request_status,
    requirements, within_deadline,
)


def _counted(requests: DataFrame, arrivals: DataFrame, ttl_minutes: int | None):
    return within_deadline(requests, ttl_minutes), within_deadline(arrivals, ttl_minutes)


def unmatched_requests(requests: DataFrame, arrivals: DataFrame,
                       ttl_minutes: int | None = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Current requests still lacking a needed camera when the frame closes."""
    requests, arrivals = _counted(requests, arrivals, ttl_minutes)
    status = request_status(current_requests(requests), arrival_presence(arrivals))
    return (status.filter(F.col("status") == "waiting")
            .select("ts", "cube_id", "seq", "cameras", "required", "remaining", "missing_cameras"))


def missing_cameras(requests: DataFrame, arrivals: DataFrame,
                    ttl_minutes: int | None = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Needed ``(ts, cam_id)`` with no counted arrival, and the cubes left waiting on it."""
    requests, arrivals = _counted(requests, arrivals, ttl_minutes)
    pairs = needed_pairs(current_requests(requests), arrival_presence(arrivals))
    return (pairs.filter(F.col("first_seq").isNull())
            .groupBy("ts", "cam_id")
            .agg(sorted_strings(F.collect_list("cube_id")).alias("waiting_cubes"),
                 F.count(F.lit(1)).cast("bigint").alias("waiting")))


def orphan_arrivals(requests: DataFrame, arrivals: DataFrame,
                    ttl_minutes: int | None = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Counted ``(ts, cam_id)`` arrivals that no current counted request needs.

    Ids compare exactly, so a tile whose id differs from the requested one by
    case, a space or an invisible character is reported here.
    """
    requests, arrivals = _counted(requests, arrivals, ttl_minutes)
    delivered = (arrivals.groupBy("ts", "cam_id")
                 .agg(F.count_distinct("seq").cast("bigint").alias("deliveries")))
    needed = requirements(current_requests(requests)).select("ts", "cam_id")
    return delivered.join(needed, ["ts", "cam_id"], "left_anti")


def waiting_lists(requests: DataFrame, arrivals: DataFrame,
                  ttl_minutes: int | None = None) -> DataFrame:
    """Inverted index per ``(ts, cam_id)``: cubes whose current request needs it, and arrival."""
    requests, arrivals = _counted(requests, arrivals, ttl_minutes)
    pairs = needed_pairs(current_requests(requests), arrival_presence(arrivals))
    return (pairs.groupBy("ts", "cam_id")
            .agg(sorted_strings(F.collect_list("cube_id")).alias("cubes"),
                 F.count(F.lit(1)).cast("bigint").alias("cube_count"),
                 (F.count("first_seq") > 0).alias("arrived")))


def outcomes(requests: DataFrame, arrivals: DataFrame,
             ttl_minutes: int | None = DEFAULT_TTL_MINUTES) -> DataFrame:
    """All four outcome kinds of the deadline join in one table.

    kind 'completed' / 'unmatched' (one per current request with cameras,
    ``remaining`` = missing needed count), 'missing' (needed camera that did
    not arrive) and 'orphan' (arrival nobody needs); camera kinds carry a null
    cube and request kinds a null camera.
    """
    requests, arrivals = _counted(requests, arrivals, ttl_minutes)
    return outcomes_of(current_requests(requests), arrival_presence(arrivals))


def all_outcomes(current: DataFrame, presence: DataFrame, *more: str) -> DataFrame:
    """Outcome of every current request and of every camera that is missing or unrequested.

    Columns: kind, ts, cube_id, cam_id, seq, required, remaining,
    missing_cameras.  Requests are 'completed', 'unmatched' or 'empty' (no
    camera listed).  Needs and arrivals meet in a window by frame and camera, and one
    aggregation folds them: an unmatched one goes to its camera, and to its
    request if it has one.  Of the matched ones only a request's first goes on; it
    has the request's columns.  Rows that are dealt by frame stay where they are.

    ``more`` names columns of both inputs that tell apart frames of equal time.
    """
    frame = ["ts", *more]
    needed = needed_cameras("cameras")
    first = F.coalesce(F.col("_i"), F.lit(0)) == 0
    needs = (current.select(*frame, "cube_id", "seq", F.size(needed).cast("bigint").alias("required"),
                            F.posexplode_outer(needed).alias("_i", "cam_id"))
             .select(*frame, "cube_id", "cam_id", *[F.when(first, F.col(c)).alias(c) for c in ("seq", "required")],
                     F.lit(False).alias("_came")))
    came = presence.select(*frame, "cam_id", F.lit(True).alias("_came"))
    tile = Window.partitionBy(*frame, "cam_id")
    absent = F.col("cam_id").isNotNull() & ~F.col("_arrived")
    null_str = F.lit(None).cast("string")
    request = F.struct("cube_id", null_str.alias("cam_id"))
    camera = F.struct(null_str.alias("cube_id"), "cam_id")
    told = (F.when(F.col("cube_id").isNull(), F.array(camera))
            .when(absent, F.array(request, camera)).when(F.col("required").isNotNull(), F.array(request)))
    pairs = (needs.unionByName(came, allowMissingColumns=True)
             .withColumns({"_arrived": F.max("_came").over(tile), "_wanted": ~F.min("_came").over(tile)})
             .filter("not (_came and _wanted)")
             .select(*frame, F.explode(told).alias("_to"), "seq", "required",
                     F.col("cube_id").isNotNull().alias("_needed"),
                     F.when(absent, F.col("cam_id")).alias("_absent")))
    is_request = F.col("cube_id").isNotNull()
    folded = (pairs.groupBy(*frame, F.col("_to.cube_id").alias("cube_id"), F.col("_to.cam_id").alias("cam_id"))
              .agg(F.max("seq").alias("seq"), F.max("required").alias("required"),
                   F.max("_needed").alias("_needed"),
                   F.collect_list(F.when(F.col("_to.cube_id").isNotNull(), F.col("_absent"))).alias("_missing")))
    kind = (F.when(is_request & (F.col("required") == 0), "empty")
            .when(is_request & (F.size("_missing") == 0), "completed")
            .when(is_request, "unmatched").when(F.col("_needed"), "missing").otherwise("orphan"))
    return folded.select(
        kind.alias("kind"), *frame, "cube_id", "cam_id",
        *[F.when(is_request, value).alias(name) for name, value in [
            ("seq", F.col("seq")), ("required", F.col("required")),
            ("remaining", F.size("_missing").cast("bigint")),
            ("missing_cameras", sorted_strings("_missing"))]])


def outcomes_of(current: DataFrame, presence: DataFrame, *more: str) -> DataFrame:
    """Outcome rows from current requests and arrival presence (see :func:`outcomes`)."""
    return (all_outcomes(current, presence, *more).filter(F.col("kind") != "empty")
            .select("kind", "ts", "cube_id", "cam_id", "remaining", *more))


def frame_cogroup(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per frame: requesting cubes, request deliveries, arrived cameras, arrival deliveries."""
    req = (requests.groupBy("ts")
           .agg(sorted_strings(F.collect_set("cube_id")).alias("cubes"),
                F.count_distinct("seq").alias("requests")))
    arr = (arrivals.groupBy("ts")
           .agg(sorted_strings(F.collect_set("cam_id")).alias("cameras_arrived"),
                F.count_distinct("seq").alias("arrivals")))
    empty = F.array().cast("array<string>")
    return (req.join(arr, "ts", "full")
            .select("ts", F.coalesce("cubes", empty).alias("cubes"),
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                    F.coalesce("cameras_arrived", empty).alias("cameras_arrived"),
                    F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals")))


def fully_complete_frames(requests: DataFrame, arrivals: DataFrame,
                          ttl_minutes: int | None = None) -> DataFrame:
    """Frames where every current request with cameras completed (division at frame level)."""
    requests, arrivals = _counted(requests, arrivals, ttl_minutes)
    pairs = needed_pairs(current_requests(requests), arrival_presence(arrivals))
    return (pairs.groupBy("ts")
            .agg(F.count_distinct("cube_id").cast("bigint").alias("cubes"),
                 F.count_distinct("cam_id").cast("bigint").alias("cameras"),
                 F.count(F.when(F.col("first_seq").isNull(), 1)).alias("_open"))
            .filter(F.col("_open") == 0)
            .drop("_open"))

