"""What cameras that miss frames have in common, and which of them to repair first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import DEFAULT_TTL_MINUTES
from tessera.operators.completion import arrival_presence, current_requests, needed_pairs, within_deadline
from tessera.operators.graph import component_roots
from tessera.operators.reports import unmatched_requests
from tessera.session import checkpoint_root

#: Share of missed frames that two cameras must have in common to be linked.
MIN_OVERLAP = 0.5
#: MinHash bands of two values each.  Two cameras with half of their missed frames in
#: common share a band with probability 1 - (1 - 0.5**2)**24, above 0.998.
BANDS = 24


def missed_frames(requests: DataFrame, arrivals: DataFrame, ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """(cam_id, ts) of every tile that a current request needs and that did not come in time."""
    came = arrival_presence(within_deadline(arrivals, ttl_minutes))
    return (needed_pairs(current_requests(requests), came).filter("first_seq is null")
            .select("cam_id", "ts").distinct())


def _bands() -> Column:
    """Band keys from the MinHash values ``m0``, ``m1`` and so on."""
    return F.array(*[F.xxhash64(F.lit(b), f"m{2 * b}", f"m{2 * b + 1}") for b in range(BANDS)])


def failure_links(missed: DataFrame, min_overlap: float = MIN_OVERLAP) -> tuple[DataFrame, DataFrame]:
    """(cameras with ``missed`` and ``same``, links between values of ``same``).

    Cameras that missed exactly the same frames share ``same``, the smallest of
    their ids.  Only one camera of each such set goes on.  Cameras that share a
    MinHash band are candidates.  Within a band each is compared with the one
    that missed the fewest frames, never with all others; what differs from that
    one meets under another of the bands.  Overlaps are then counted exactly.
    """
    frame = F.xxhash64("ts")
    values = [F.min(F.xxhash64("ts", F.lit(k))).alias(f"m{k}") for k in range(2 * BANDS)]
    signed = missed.groupBy("cam_id").agg(
        F.count(F.lit(1)).alias("missed"), F.bit_xor(frame).alias("xor"),
        F.sum(frame.cast("decimal(20,0)")).alias("sum"), *values).checkpoint()
    alike = ["missed", "xor", "sum"]
    sets = signed.groupBy(*alike).agg(F.min("cam_id").alias("same"))
    cameras = signed.select("cam_id", *alike).join(sets, alike).select("cam_id", "missed", "same")

    members = (signed.join(sets.select(F.col("same").alias("cam_id")), "cam_id", "left_semi")
               .select("cam_id", "missed", F.explode(_bands()).alias("band")))
    centres = (members.groupBy("band").agg(F.min(F.struct("missed", "cam_id")).alias("c"), F.count(F.lit(1)).alias("n"))
               .filter("n > 1").select("band", F.col("c.cam_id").alias("a"), F.col("c.missed").alias("missed_a")))
    pairs = (members.join(centres, "band").filter("a != cam_id")
             .select("a", "missed_a", F.col("cam_id").alias("b"), F.col("missed").alias("missed_b")).distinct())
    both = (pairs.join(missed.withColumnRenamed("cam_id", "a"), "a")
            .join(missed.withColumnRenamed("cam_id", "b"), ["b", "ts"])
            .groupBy("a", "b", "missed_a", "missed_b").agg(F.count(F.lit(1)).alias("both")))
    return cameras, both.filter(F.col("both") >= min_overlap * (F.col("missed_a") + F.col("missed_b") - F.col("both")))


def failure_groups(requests: DataFrame, arrivals: DataFrame, min_overlap: float = MIN_OVERLAP,
                   ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Cameras that fail in the same frames: cam_id, missed, representative, size.

    The overlap of two cameras is the number of frames that both missed over the
    number that at least one missed.  Cameras with at least ``min_overlap`` are
    in one group, also through others.  The representative is the camera of the
    group that missed the most frames (the smallest id of equals).  A camera that
    missed nothing has no row.  Candidates come from MinHash, so a few links near
    ``min_overlap`` can be missed; cameras without any link never share a group.
    """
    checkpoint_root(requests.sparkSession)
    missed = missed_frames(requests, arrivals, ttl_minutes).checkpoint()
    cameras, links = failure_links(missed, min_overlap)
    roots = component_roots(links.select("a", "b")).withColumnRenamed("node", "same")
    grouped = (cameras.join(roots, "same", "left")
               .select("cam_id", "missed", F.coalesce("root", "same").alias("root")))
    first = F.min(F.struct(-F.col("missed"), "cam_id"))["cam_id"].alias("representative")
    groups = grouped.groupBy("root").agg(first, F.count(F.lit(1)).alias("size"))
    return grouped.join(groups, "root").select("cam_id", "missed", "representative", "size")


def repair_plan(requests: DataFrame, arrivals: DataFrame, k: int = 20,
                ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """The cameras to repair, in order: rank, cam_id, freed, still_stuck.

    A request is stuck while a camera it needs is missing; a repaired camera is
    missing nowhere.  Each pick is the camera that alone holds up the most
    requests (``freed``), then the one missing in the most stuck requests, then
    the smallest id.  It ends after ``k`` picks or when no request is stuck.

    Requests are first counted by the set of cameras they lack, which all picks
    share.  A pick is one aggregation over these sets, and one row of it reaches
    the driver.
    """
    spark = requests.sparkSession
    checkpoint_root(spark)
    stuck = (unmatched_requests(requests, arrivals, ttl_minutes)
             .groupBy("missing_cameras").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    held_up = (stuck.select(F.explode("missing_cameras").alias("cam_id"), "n")
               .groupBy("cam_id").agg(F.sum("n").alias("stuck")).checkpoint())
    left = stuck.agg(F.sum("n")).first()[0] or 0
    plan: list[tuple[int, str, int, int]] = []
    while left and len(plan) < k:
        repaired = F.array(*[F.lit(cam) for _, cam, _, _ in plan]).cast("array<string>")
        alone = (stuck.select(F.array_except("missing_cameras", repaired).alias("lacks"), "n").filter("size(lacks) = 1")
                 .groupBy(F.col("lacks")[0].alias("cam_id")).agg(F.sum("n").alias("freed")))
        best = (held_up.filter(~F.array_contains(repaired, F.col("cam_id"))).join(alone, "cam_id", "left")
                .withColumn("freed", F.coalesce("freed", F.lit(0)))
                .orderBy(F.desc("freed"), F.desc("stuck"), "cam_id").first())
        left -= best["freed"]
        plan.append((len(plan) + 1, best["cam_id"], best["freed"], left))
    return spark.createDataFrame(plan, "rank int, cam_id string, freed bigint, still_stuck bigint")
