"""Delivery audits of the typed feeds: replays, re-sends, lateness, disorder, id variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import (
    DEFAULT_TTL_MINUTES, deadline, hour_of, needed_cameras, sorted_strings, whole_seconds_between,
)
from tessera.operators.sequence import clock_before, running_max_before

#: Characters that render as nothing and are removed before comparing ids:
#: zero width space, zero width non-joiner, zero width joiner, byte-order mark.
INVISIBLE_CHARACTERS = "\u200b\u200c\u200d\ufeff"


def both_feeds(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Both typed feeds as one layout: feed, seq, ts, id, arrived_at, cube_id, cameras, cam_id."""
    null_str = F.lit(None).cast("string")
    req = requests.select(F.lit("request").alias("feed"), "seq", "ts",
                          F.col("cube_id").alias("id"), "arrived_at", "cube_id", "cameras",
                          null_str.alias("cam_id"))
    arr = arrivals.select(F.lit("arrival").alias("feed"), "seq", "ts",
                          F.col("cam_id").alias("id"), "arrived_at", null_str.alias("cube_id"),
                          F.lit(None).cast("array<string>").alias("cameras"), "cam_id")
    return req.unionByName(arr)


def late_rows(requests: DataFrame, arrivals: DataFrame,
              ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Rows delivered at or after ``ts + ttl``, once per seq, with their lateness."""
    late = both_feeds(requests, arrivals).filter(F.col("arrived_at") >= deadline("ts", ttl_minutes))
    return (late.dropDuplicates(["seq"])
            .select("feed", "seq", "ts", "id", "arrived_at",
                    whole_seconds_between("arrived_at", "ts").alias("late_seconds")))


def duplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """``(ts, cam_id)`` delivered under two or more seq values, with the delivery spread."""
    grouped = (arrivals.groupBy("ts", "cam_id")
               .agg(F.count_distinct("seq").cast("bigint").alias("deliveries"),
                    F.min_by("arrived_at", "seq").alias("first_arrived_at"),
                    F.max_by("arrived_at", "seq").alias("last_arrived_at")))
    return (grouped.filter(F.col("deliveries") >= 2)
            .withColumn("spread_seconds",
                        whole_seconds_between("last_arrived_at", "first_arrived_at")))


def replayed_rows(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Seq values delivered more than once in a feed, and whether the copies are identical."""
    def audit(df: DataFrame, feed: str) -> DataFrame:
        row = F.struct(*df.columns)
        return (df.groupBy("seq")
                .agg(F.count(F.lit(1)).cast("bigint").alias("copies"),
                     (F.count_distinct(row) == 1).alias("identical"))
                .filter(F.col("copies") > 1)
                .select(F.lit(feed).alias("feed"), "seq", "copies", "identical"))
    return audit(requests, "request").unionByName(audit(arrivals, "arrival"))


def resent_requests(requests: DataFrame) -> DataFrame:
    """Requests re-sent for the same frame and cube, and how the camera set changed."""
    grouped = (requests.groupBy("ts", "cube_id")
               .agg(F.count_distinct("seq").cast("bigint").alias("versions"),
                    F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                    F.min_by(F.struct("cameras"), "seq").alias("_first"),
                    F.max_by(F.struct("cameras"), "seq").alias("_last"))
               .filter(F.col("versions") >= 2))
    first = sorted_strings(needed_cameras("_first.cameras"))
    last = sorted_strings(needed_cameras("_last.cameras"))
    return grouped.select(
        "ts", "cube_id", "versions", "first_seq", "last_seq",
        (first != last).alias("changed"),
        sorted_strings(F.array_except(last, first)).alias("added"),
        sorted_strings(F.array_except(first, last)).alias("removed"))


def normal_id(c) -> F.Column:
    """Id with invisible characters removed, outer white space trimmed, lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    stripped = F.translate(col, INVISIBLE_CHARACTERS, "")
    return F.lower(F.regexp_replace(stripped, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z", ""))


def id_variant_suspects(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Arrival ids that equal a requested id only after normalisation."""
    requested = (requests.select(F.explode(F.filter("cameras", lambda x: x.isNotNull()))
                                 .alias("req_id")).distinct())
    requested_norm = requested.select("req_id", normal_id("req_id").alias("_norm"))
    delivered = (arrivals.groupBy("cam_id")
                 .agg(F.count_distinct("seq").cast("bigint").alias("rows")))
    suspects = (delivered.join(requested, delivered.cam_id == requested.req_id, "left_anti")
                .withColumn("_norm", normal_id("cam_id")))
    return (suspects.join(requested_norm, "_norm")
            .groupBy("cam_id", "rows")
            .agg(sorted_strings(F.collect_list("req_id")).alias("matches"))
            .select("cam_id", "matches", "rows"))


def hot_frames(requests: DataFrame, arrivals: DataFrame, k: int = 50) -> DataFrame:
    """Top-k frames by rows across both feeds (a bounded top-k, no global sort)."""
    req = (requests.groupBy("ts")
           .agg(F.count_distinct("seq").alias("request_rows"),
                F.count_distinct("cube_id").alias("cubes")))
    arr = (arrivals.groupBy("ts")
           .agg(F.count_distinct("seq").alias("arrival_rows"),
                F.count_distinct("cam_id").alias("cameras")))
    frames = (req.join(arr, "ts", "full")
              .select("ts",
                      F.coalesce("request_rows", F.lit(0)).cast("bigint").alias("request_rows"),
                      F.coalesce("arrival_rows", F.lit(0)).cast("bigint").alias("arrival_rows"),
                      F.coalesce("cubes", F.lit(0)).cast("bigint").alias("cubes"),
                      F.coalesce("cameras", F.lit(0)).cast("bigint").alias("cameras"))
              .withColumn("total", F.col("request_rows") + F.col("arrival_rows")))
    top = frames.orderBy(F.desc("total"), F.asc("ts")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total"), F.asc("ts")))
    return top.select(rank.cast("int").alias("rank"), "ts", "request_rows", "arrival_rows",
                      "total", "cubes", "cameras")


def _nearest_rank(hist: DataFrame, group: str, value: str, count: str, p: float,
                  total: str) -> DataFrame:
    """Nearest-rank percentile from a (group, value, count) histogram."""
    cum = F.sum(count).over(Window.partitionBy(group).orderBy(value)
                            .rowsBetween(Window.unboundedPreceding, 0))
    return (hist.withColumn("_cum", cum)
            .filter(F.col("_cum") >= F.ceil(F.col(total) * F.lit(p)))
            .groupBy(group).agg(F.min(value).alias(f"p_{p}")))


def feed_lags(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every distinct row with the seconds its ts is behind the largest ts of earlier rows of its feed.

    Columns: feed, arrived_at, lag.  The running maximum is a distributed prefix scan.
    """
    rows = both_feeds(requests, arrivals).select("feed", "seq", "ts", "arrived_at").dropDuplicates(["seq"])
    scanned = running_max_before(rows, ["seq"], "ts", "feed", "_prev_max")
    lag = F.greatest(F.coalesce(whole_seconds_between("_prev_max", "ts"), F.lit(0)), F.lit(0))
    return scanned.select("feed", "arrived_at", lag.alias("lag"))


def feed_disorder_profile(requests: DataFrame, arrivals: DataFrame,
                          ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Event-time disorder of each feed in delivery order.

    Percentiles are exact nearest-rank values read from a per-feed histogram of
    the rows' lags, whose size is bounded by the number of distinct lags, not by
    the rows.
    """
    hist = feed_lags(requests, arrivals).groupBy("feed", "lag").agg(F.count(F.lit(1)).alias("n"))
    totals = (hist.groupBy("feed")
              .agg(F.sum("n").cast("bigint").alias("rows"),
                   F.sum(F.when(F.col("lag") > 0, F.col("n")).otherwise(0)).cast("bigint")
                   .alias("disordered"),
                   F.max("lag").cast("bigint").alias("max_lag"),
                   F.sum(F.when(F.col("lag") >= ttl_minutes * 60, F.col("n")).otherwise(0))
                   .cast("bigint").alias("over_ttl")))
    with_total = hist.join(totals.select("feed", "rows"), "feed")
    out = totals
    for p, name in [(0.5, "p50"), (0.99, "p99"), (0.999, "p999")]:
        pct = _nearest_rank(with_total, "feed", "lag", "n", p, "rows")
        out = out.join(pct.withColumnRenamed(f"p_{p}", name), "feed")
    return out.select("feed", "rows", "disordered", F.col("p50").cast("bigint"),
                      F.col("p99").cast("bigint"), F.col("p999").cast("bigint"), "max_lag",
                      "over_ttl")


def late_row_clock(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every distinct row of both feeds with the two-feed event-time clock before it.

    The clock is the smaller of the two feeds' largest ts delivered so far
    (in seq order); null while either feed has delivered nothing.
    """
    rows = both_feeds(requests, arrivals).select("feed", "seq", "ts").dropDuplicates(["seq"])
    return clock_before(rows, ["request", "arrival"], ["seq"])


def stream_late_rows(requests: DataFrame, arrivals: DataFrame,
                     ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Rows a deadline stream drops because their frame had closed, per feed and hour."""
    clocked = late_row_clock(requests, arrivals)
    late = clocked.filter(deadline("ts", ttl_minutes) <= F.col("clock"))
    return (late.groupBy("feed", hour_of("ts").alias("hour"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("late_rows"),
                 F.max(whole_seconds_between("clock", "ts")).cast("bigint")
                 .alias("max_behind_seconds")))
