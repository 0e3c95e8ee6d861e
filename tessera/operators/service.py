"""Service-level metrics of the completion join: per frame, hour, cube and camera.

Unless a metric says otherwise, the current request of a ``(ts, cube_id)``
is its highest-seq version over all rows, and it *counts* toward the
deadline metrics only if that version itself was delivered before
``ts + ttl``.  A counted request with cameras is completed when every needed
camera has an arrival of the same ts delivered before the deadline, and
unmatched otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import (
    DEFAULT_TTL_MINUTES, deadline, hour_of, in_time, needed_cameras, whole_millis_between,
)
from tessera.operators.completion import (
    arrival_presence, current_requests, keyed, needed_pairs, request_status, requirements,
    within_deadline,
)
from tessera.operators.reports import all_outcomes
from tessera.operators.sequence import consecutive_runs


def counted_status(requests: DataFrame, arrivals: DataFrame,
                   ttl_minutes: int = DEFAULT_TTL_MINUTES):
    """(current requests, counted current requests, in-time presence, counted status)."""
    current = current_requests(requests)
    counted = current.filter(in_time("arrived_at", "ts", ttl_minutes))
    presence = arrival_presence(within_deadline(arrivals, ttl_minutes))
    return current, counted, presence, request_status(counted, presence)


def _rate(done, open_) -> F.Column:
    total = done + open_
    return F.when(total > 0, done / total).cast("double")


def frame_completeness(requests: DataFrame, arrivals: DataFrame,
                       ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Per frame: counted requests by outcome, missing and unrequested cameras."""
    counted = current_requests(requests).filter(in_time("arrived_at", "ts", ttl_minutes))
    outcomes = all_outcomes(counted, arrival_presence(within_deadline(arrivals, ttl_minutes)))
    frames = requests.select("ts").union(arrivals.select("ts")).withColumn("kind", F.lit("frame"))
    kinds = {"requests": ["completed", "unmatched", "empty"], "completed": ["completed"],
             "unmatched": ["unmatched"], "empty": ["empty"], "missing": ["missing"], "orphans": ["orphan"]}
    return (outcomes.select("ts", "kind").unionByName(frames).groupBy("ts")
            .agg(*[F.count(F.when(F.col("kind").isin(k), 1)).alias(c) for c, k in kinds.items()]))


def hourly_completion_rate(requests: DataFrame, arrivals: DataFrame,
                           ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Share of counted requests with cameras completed, per hour of frame time."""
    status = counted_status(requests, arrivals, ttl_minutes)[3].filter(F.col("required") > 0)
    done = F.count(F.when(F.col("status") == "completed", 1))
    open_ = F.count(F.when(F.col("status") == "waiting", 1))
    return (status.groupBy(hour_of("ts").alias("hour"))
            .agg(done.cast("bigint").alias("completed"), open_.cast("bigint").alias("unmatched"))
            .withColumn("rate", _rate(F.col("completed"), F.col("unmatched"))))


def cube_completion_rate(requests: DataFrame, arrivals: DataFrame,
                         ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Per cube: current requests, counted completions and misses, completion share."""
    current, _, _, status = counted_status(requests, arrivals, ttl_minutes)
    frames = current.groupBy("cube_id").agg(F.count(F.lit(1)).cast("bigint").alias("frames"))
    outcome = (status.groupBy("cube_id")
               .agg(F.count(F.when(F.col("status") == "completed", 1)).alias("completed"),
                    F.count(F.when(F.col("status") == "waiting", 1)).alias("unmatched")))
    out = frames.join(outcome, "cube_id", "left")
    done = F.coalesce("completed", F.lit(0)).cast("bigint")
    open_ = F.coalesce("unmatched", F.lit(0)).cast("bigint")
    return out.select("cube_id", "frames", done.alias("completed"), open_.alias("unmatched"),
                      _rate(done, open_).alias("rate"))


def camera_reliability(requests: DataFrame, arrivals: DataFrame,
                       ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Per camera: frames needed, delivered on time, late, never, and unrequested."""
    needed = requirements(current_requests(requests)).select("ts", "cam_id").distinct()
    first = arrivals.groupBy("ts", "cam_id").agg(F.min("arrived_at").alias("first_at"))
    pairs = (needed.withColumn("_needed", F.lit(True))
             .join(first.withColumn("_arrived", F.lit(True)), ["ts", "cam_id"], "full"))
    is_needed = F.col("_needed").isNotNull()
    arrived = F.col("_arrived").isNotNull()
    on_time = is_needed & arrived & in_time("first_at", "ts", ttl_minutes)
    per_cam = (pairs.groupBy("cam_id")
               .agg(F.count(F.when(is_needed, 1)).cast("bigint").alias("needed"),
                    F.count(F.when(on_time, 1)).cast("bigint").alias("on_time"),
                    F.count(F.when(is_needed & arrived & ~on_time, 1)).cast("bigint").alias("late"),
                    F.count(F.when(is_needed & ~arrived, 1)).cast("bigint").alias("never"),
                    F.count(F.when(~is_needed & arrived, 1)).cast("bigint").alias("unrequested")))
    return per_cam.withColumn(
        "miss_rate", F.when(F.col("needed") > 0,
                            (F.col("late") + F.col("never")) / F.col("needed")).cast("double"))


def top_missing_cameras(requests: DataFrame, arrivals: DataFrame, k: int = 20,
                        ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """The k cameras missing at the most frames (a bounded top-k)."""
    _, counted, presence, _ = counted_status(requests, arrivals, ttl_minutes)
    missing = needed_pairs(counted, presence).filter(F.col("first_seq").isNull())
    per_cam = (missing.groupBy("cam_id")
               .agg(F.count_distinct("ts").cast("bigint").alias("missing"),
                    F.count_distinct("cube_id").cast("bigint").alias("waiting_cubes")))
    top = per_cam.orderBy(F.desc("missing"), F.asc("cam_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("missing"), F.asc("cam_id")))
    return top.select(rank.cast("int").alias("rank"), "cam_id", "missing", "waiting_cubes")


def _completed_needs(requests: DataFrame, arrivals: DataFrame, *values) -> DataFrame:
    """``values`` aggregated over the needed cameras of each completed current request (no deadline)."""
    first = (keyed(arrivals, "cam_id").groupBy("ts", "cam_id")
             .agg(F.min("seq").alias("first_seq"), F.min("arrived_at").alias("first_at")))
    return (requirements(current_requests(requests), "arrived_at")
            .join(first, ["ts", "cam_id"], "left").groupBy("ts", "cube_id")
            .agg(*values, (F.count(F.lit(1)) - F.count("first_seq")).alias("_open"))
            .filter("_open = 0").drop("_open"))


def completion_latency(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per completed request: when the set was complete, after the frame and the request."""
    done = _completed_needs(requests, arrivals, F.max("first_at").alias("_last_tile"),
                            F.max("arrived_at").alias("arrived_at"))
    completed_at = F.greatest("arrived_at", "_last_tile")
    return done.select(
        "ts", "cube_id", completed_at.alias("completed_at"),
        whole_millis_between(completed_at, F.col("ts")).alias("after_frame_ms"),
        whole_millis_between(completed_at, F.col("arrived_at")).alias("after_request_ms"))


def request_arrival_order(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per completed request: needed cameras in first-arrival order, and how many preceded it."""
    done = _completed_needs(
        requests, arrivals, F.array_sort(F.collect_list(F.struct("first_seq", "cam_id"))).alias("_o"),
        F.count(F.when(F.col("first_seq") < F.col("seq"), 1)).alias("before_request"))
    return done.select("ts", "cube_id", F.transform("_o", lambda x: x["cam_id"]).alias("arrival_order"),
                       "before_request")


#: Deadlines compared when choosing the retention (minutes; None keeps all rows).
SENSITIVITY_TTLS = [1, 5, 25, 60, None]


def deadline_sensitivity(requests: DataFrame, arrivals: DataFrame,
                         ttls: list[int | None] = SENSITIVITY_TTLS) -> DataFrame:
    """Current requests, completions and misses under several deadlines, in one pass.

    One aggregation finds the version that each deadline sees of a request,
    and the deadlines that see the same one share its rows.  A version is
    complete under a deadline if its slowest camera met it, so every camera
    needs only its smallest delay.
    """
    codes = [-1 if t is None else int(t) for t in ttls]
    delay = F.unix_micros("arrived_at") - F.unix_micros("ts")

    def met(value: Column, code: int) -> Column:
        return F.lit(True) if code == -1 else value < F.lit(code * 60_000_000)

    seen = [F.max_by(F.struct("seq", "cameras"), F.when(met(delay, c), F.col("seq"))) for c in codes]
    versions = (keyed(requests, "cube_id").groupBy("ts", "cube_id")
                .agg(*[v.alias(f"_v{i}") for i, v in enumerate(seen)])
                .select("ts", "cube_id", F.explode(F.array(
                    *[F.struct(F.lit(c).alias("code"), F.col(f"_v{i}").alias("v")) for i, c in enumerate(codes)])).alias("s"))
                .filter("s.v is not null").groupBy("ts", "cube_id", F.col("s.v.seq").alias("seq"))
                .agg(F.collect_list("s.code").alias("codes"), F.any_value("s.v.cameras").alias("cameras")))
    fastest = keyed(arrivals, "cam_id").groupBy("ts", "cam_id").agg(F.min(delay).alias("delay"))
    needs = versions.select("ts", "cube_id", "seq", "codes", F.explode_outer(needed_cameras("cameras")).alias("cam_id"))
    status = (needs.join(fastest, ["ts", "cam_id"], "left").groupBy("ts", "cube_id", "seq")
              .agg(F.any_value("codes").alias("codes"), F.count("cam_id").alias("required"),
                   (F.count("cam_id") - F.count("delay")).alias("never"), F.max("delay").alias("slowest"))
              .withColumn("code", F.explode("codes")))
    in_all = F.lit(False)
    for c in codes:
        in_all = in_all | ((F.col("code") == c) & met(F.col("slowest"), c))
    complete = (F.col("never") == 0) & in_all
    counts = (status.groupBy("code")
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.count(F.when((F.col("required") > 0) & complete, 1)).alias("completed"),
                   F.count(F.when((F.col("required") > 0) & ~complete, 1)).alias("unmatched")))
    deadlines = requests.sparkSession.createDataFrame([(c,) for c in codes], "code int")
    return (deadlines.join(F.broadcast(counts), "code", "left")
            .select(F.when(F.col("code") >= 0, F.col("code")).alias("ttl_minutes"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("requests", "completed", "unmatched")]))


def camera_fanout(requests: DataFrame) -> DataFrame:
    """Per needed camera: distinct cubes and frames that needed it, most waiters at one frame."""
    req = requirements(current_requests(requests))
    per_frame = (req.groupBy("cam_id", "ts").agg(F.count(F.lit(1)).alias("_w"))
                 .groupBy("cam_id").agg(F.count(F.lit(1)).cast("bigint").alias("frames"),
                                        F.max("_w").cast("bigint").alias("max_waiters")))
    cubes = (req.select("cam_id", "cube_id").distinct()
             .groupBy("cam_id").agg(F.count(F.lit(1)).cast("bigint").alias("cubes")))
    return cubes.join(per_frame, "cam_id").select("cam_id", "cubes", "frames", "max_waiters")


def shared_camera_frames(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Frame and camera pairs needed by two or more cubes, and whether the tile came."""
    pairs = needed_pairs(current_requests(requests), arrival_presence(arrivals))
    return (pairs.groupBy("ts", "cam_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("cubes"),
                 (F.count("first_seq") > 0).alias("arrived"))
            .filter(F.col("cubes") >= 2))


def camera_outage_runs(requests: DataFrame, arrivals: DataFrame, min_frames: int = 3,
                       ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Maximal runs of consecutive needed frames that a camera missed."""
    needed = requirements(current_requests(requests)).select("ts", "cam_id").distinct()
    presence = arrival_presence(within_deadline(arrivals, ttl_minutes))
    frames = needed.join(presence, ["ts", "cam_id"], "left").select(
        "cam_id", "ts", F.col("first_seq").isNull().alias("missed"))
    runs = consecutive_runs(frames, "cam_id", ["missed"], lambda a, b: a["missed"] == b["missed"], [])
    return (runs.filter(F.col("first.missed") & (F.col("rows") >= min_frames))
            .select("cam_id", F.col("first.ts").alias("start_ts"), F.col("last.ts").alias("end_ts"),
                    F.col("rows").alias("frames")))


def cube_capture_sessions(requests: DataFrame, arrivals: DataFrame,
                          gap_seconds: int = 10) -> DataFrame:
    """Runs of a cube's requested frames with gaps of at most ``gap_seconds``."""
    status = request_status(current_requests(requests), arrival_presence(arrivals))
    frames = status.select("cube_id", "ts", F.when(F.col("status") == "completed", 1).otherwise(0).alias("completed"))
    runs = consecutive_runs(
        frames, "cube_id", [],
        lambda a, b: F.unix_seconds(b["ts"]) - F.unix_seconds(a["ts"]) <= gap_seconds, ["completed"])
    return runs.select("cube_id", F.col("first.ts").alias("start_ts"), F.col("last.ts").alias("end_ts"),
                       F.col("rows").alias("frames"), "completed",
                       (F.col("completed") / F.col("rows")).alias("rate"))


def late_reconciliation(requests: DataFrame, arrivals: DataFrame,
                        ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Requests whose deadline outcome differs from their outcome with all late rows."""
    def outcome(req: DataFrame, arr: DataFrame) -> DataFrame:
        st = request_status(current_requests(req), arrival_presence(arr))
        label = (F.when(F.col("status") == "waiting", F.lit("unmatched"))
                 .otherwise(F.col("status")))
        return st.select("ts", "cube_id", "seq", label.alias("status"))
    final = outcome(requests, arrivals).withColumnRenamed("status", "final_status") \
        .withColumnRenamed("seq", "final_seq")
    early = outcome(within_deadline(requests, ttl_minutes), within_deadline(arrivals, ttl_minutes)) \
        .withColumnRenamed("status", "deadline_status").drop("seq")
    both = final.join(early, ["ts", "cube_id"], "left")
    deadline_status = F.coalesce("deadline_status", F.lit("absent"))
    return (both.select("ts", "cube_id", deadline_status.alias("deadline_status"),
                        "final_status", "final_seq")
            .filter(F.col("deadline_status") != F.col("final_status")))


def camera_bottlenecks(requests: DataFrame, arrivals: DataFrame,
                       ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Per needed camera: requests it held up by arriving last, and those only it kept open.

    ``held_up_us`` adds up how much later than the last other camera it came.
    Cameras that tie as latest hold nothing up.
    """
    need = requirements(current_requests(within_deadline(requests, ttl_minutes)))
    first = (within_deadline(arrivals, ttl_minutes).groupBy("ts", "cam_id")
             .agg(F.unix_micros(F.min("arrived_at")).alias("at")))
    pairs = need.select("ts", "cube_id", "cam_id").join(first, ["ts", "cam_id"], "left")
    # one value per needed camera, so the array is as long as the request's own list; missing ones come last
    tiles = F.sort_array(F.collect_list(F.struct("at", "cam_id")), asc=False)
    per_request = pairs.groupBy("ts", "cube_id").agg(
        (F.count(F.lit(1)) - F.count("at")).alias("lacks"), tiles.alias("tiles"))
    late_by = F.when(F.col("lacks") == 0, F.col("tiles")[0]["at"] - F.get("tiles", F.lit(1))["at"])
    judged = (per_request.select("lacks", late_by.alias("us"), F.posexplode("tiles").alias("place", "tile"))
              .select(F.col("tile.cam_id").alias("cam_id"),
                      F.when((F.col("place") == 0) & (F.col("us") > 0), F.col("us")).alias("us"),
                      F.when((F.col("lacks") == 1) & F.col("tile.at").isNull(), 1).alias("sole")))
    return judged.groupBy("cam_id").agg(
        F.count(F.lit(1)).alias("needed"), F.count("us").alias("held_up"),
        F.coalesce(F.sum("us"), F.lit(0)).cast("bigint").alias("held_up_us"), F.count("sole").alias("sole_missing"))


def frame_state_load(requests: DataFrame, arrivals: DataFrame,
                     ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Frames, requests and camera entries that the deadline job holds at the end of each minute.

    An entry is held from its first row until its frame closes.  Each entry
    counts up in one minute and down in another, so the running sum goes over
    one row per minute, not over the feeds.
    """
    req, arr = (within_deadline(feed, ttl_minutes) for feed in (requests, arrivals))
    listed = req.select("ts", F.explode(needed_cameras("cameras")).alias("id"), "arrived_at")
    entries = {
        "frames": req.select("ts", "arrived_at").unionByName(arr.select("ts", "arrived_at")).withColumn("id", F.lit("")),
        "requests": req.select("ts", F.col("cube_id").alias("id"), "arrived_at"),
        "cameras": arr.select("ts", F.col("cam_id").alias("id"), "arrived_at").unionByName(listed),
    }
    minute, steps = 60_000_000, None
    for name, rows in entries.items():
        spans = rows.groupBy("ts", "id").agg(F.min("arrived_at").alias("start"))
        begins = F.floor(F.unix_micros("start") / minute)
        ends = F.ceil(F.unix_micros(deadline("ts", ttl_minutes)) / minute) - 1
        step = spans.select(F.explode(F.array(
            F.struct(begins.alias("minute"), F.lit(1).alias("step")),
            F.struct(ends.alias("minute"), F.lit(-1).alias("step")))).alias("s"))
        step = step.groupBy("s.minute").agg(*[
            (F.sum("s.step") if c == name else F.lit(0).cast("bigint")).alias(c) for c in entries])
        steps = step if steps is None else steps.unionByName(step)
    running = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    seen = (req.select("arrived_at").union(arr.select("arrived_at"))
            .select(F.floor(F.unix_micros("arrived_at") / minute).alias("minute")).distinct()
            .select("minute", *[F.lit(0).cast("bigint").alias(c) for c in entries], F.lit(1).alias("seen")))
    return (steps.withColumn("seen", F.lit(0)).unionByName(seen)
            .groupBy("minute").agg(F.max("seen").alias("seen"), *[F.sum(c).alias(c) for c in entries])
            .select("minute", "seen", *[F.sum(c).over(running).alias(c) for c in entries])
            .filter("seen = 1")
            .select(F.timestamp_micros(F.col("minute") * minute).alias("minute"), *entries))
