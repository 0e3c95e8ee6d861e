"""How many tiles are missing, estimated from stored sketches instead of a join of the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import DEFAULT_TTL_MINUTES
from tessera.operators.completion import current_requests, keyed, requirements, within_deadline

#: Entries of a sketch (and their base-2 logarithm).  Sets of up to this size are counted exactly.
LOG_ENTRIES = 14
ENTRIES = 1 << LOG_ENTRIES


def tile_sketches(requests: DataFrame, arrivals: DataFrame, ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """One row per hour of frame time: hour, needed, came.

    ``needed`` is a theta sketch of the tiles (frame time and camera) that current
    requests need, ``came`` one of those that were delivered in time.  Sketches
    count replays and repeated deliveries once, so arrivals are never shuffled
    row by row, and an hour takes up at most about 256 KB however many tiles it has.
    """
    tile, hour = F.xxhash64("ts", "cam_id"), F.date_trunc("hour", "ts").alias("hour")
    none = F.lit(None).cast("bigint")
    needed = requirements(current_requests(requests)).select(hour, tile.alias("needed"), none.alias("came"))
    came = keyed(within_deadline(arrivals, ttl_minutes), "cam_id").select(hour, none.alias("needed"), tile.alias("came"))
    return needed.unionByName(came).groupBy("hour").agg(
        *[F.theta_sketch_agg(side, LOG_ENTRIES).alias(side) for side in ("needed", "came")])


def tile_balance(sketches: DataFrame, unit: str = "hour") -> DataFrame:
    """Estimates per ``unit`` of frame time (hour, day, week or month).

    Returns start, needed, came, missing (needed and not delivered in time),
    missing_margin, unrequested (delivered and not needed) and
    unrequested_margin.  A margin is three standard errors; it is 0, and the
    counts are exact, while neither side has more than ENTRIES tiles.  Hours are
    merged from their sketches, without reading the feeds again.
    """
    merged = sketches.groupBy(F.date_trunc(unit, "hour").alias("start")).agg(
        *[F.theta_union_agg(side, LOG_ENTRIES).alias(side) for side in ("needed", "came")])
    counted = merged.select(
        "start", F.theta_sketch_estimate("needed").alias("needed"), F.theta_sketch_estimate("came").alias("came"),
        F.theta_sketch_estimate(F.theta_difference("needed", "came")).alias("missing"),
        F.theta_sketch_estimate(F.theta_difference("came", "needed")).alias("unrequested"))
    # tiles that one sampled tile stands for; the larger side decides for both
    weight = F.greatest("needed", "came") / F.lit(ENTRIES)
    margin = {side: F.when(weight <= 1, 0.0).otherwise(3 * F.sqrt((F.col(side) + weight) * weight))
              for side in ("missing", "unrequested")}
    return counted.select("start", "needed", "came", "missing", margin["missing"].alias("missing_margin"),
                          "unrequested", margin["unrequested"].alias("unrequested_margin"))
