"""Why a needed tile was missing when its frame closed."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import DEFAULT_TTL_MINUTES, in_time
from tessera.operators.completion import current_requests, keyed, requirements, within_deadline
from tessera.session import checkpoint_root

#: Causes in the order in which they are tried.
CAUSES = ["late", "id", "time", "none"]


def _folded(cam_id: str) -> Column:
    """The id with A-Z read as a-z; other letters stay as they are."""
    return F.translate(cam_id, string.ascii_uppercase, string.ascii_lowercase)


def _spellings(cam_id: str) -> Column:
    """Hashes of an id and of what is left of it without one of its characters.

    Two ids that differ by one inserted, deleted or replaced character share one.
    """
    c = F.col(cam_id)
    without = F.transform(F.sequence(F.lit(0), F.length(c)),
                          lambda i: F.xxhash64(F.concat(F.substr(c, F.lit(1), i), F.substr(c, i + 2))))
    return F.array_distinct(without)


def _tiles(requests: DataFrame, arrivals: DataFrame, ttl_minutes: int) -> DataFrame:
    """Tiles that were needed or came, but not both in time: ts, cam_id, needed, first_seq."""
    needed = (requirements(current_requests(within_deadline(requests, ttl_minutes)))
              .select("ts", "cam_id", F.lit(True).alias("needed")).distinct())
    came = keyed(arrivals, "cam_id").groupBy("ts", "cam_id").agg(
        F.min("seq").alias("first_seq"), F.bool_or(in_time("arrived_at", "ts", ttl_minutes)).alias("in_time"))
    return (needed.join(came, ["ts", "cam_id"], "full")
            .filter("needed is null or not coalesce(in_time, false)")
            .select("ts", "cam_id", F.expr("needed is not null").alias("needed"), "first_seq"))


def missing_tile_causes(requests: DataFrame, arrivals: DataFrame,
                        ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Each tile missing at its deadline with the likeliest cause: ts, cam_id, cause, found_seq.

    * ``late``: the tile came after the deadline;
    * ``id``: a tile of the same frame came under an id that no request ever lists
      and that is the camera's but for case (A-Z) or one character;
    * ``time``: the camera delivered for the second before or after, where nobody needed it;
    * ``none``: nothing was found, so the tile is lost.

    The first that holds counts.  ``found_seq`` is the earliest delivery that fits
    it.  Tiles that were needed and came in time are left out first, so the
    searches shuffle only the few that are missing or that nobody asked for.
    Mistyped ids are found by an equi-join on spellings, never by comparing all
    ids of a frame.
    """
    checkpoint_root(requests.sparkSession)
    tiles = _tiles(requests, arrivals, ttl_minutes).checkpoint()
    missing, spare = tiles.filter("needed"), tiles.filter("not needed")
    absent = missing.filter("first_seq is null").select("ts", "cam_id")

    listed = requests.select(F.explode("cameras").alias("cam_id")).distinct()
    unknown = (spare.join(listed, "cam_id", "left_anti")
               .select("ts", _folded("cam_id").alias("typed"), "first_seq")
               .select("ts", "typed", "first_seq", F.explode(_spellings("typed")).alias("spelling")))
    mistyped = (absent.withColumn("meant", _folded("cam_id"))
                .select("ts", "cam_id", "meant", F.explode(_spellings("meant")).alias("spelling"))
                .join(unknown, ["ts", "spelling"]).filter(F.levenshtein("typed", "meant") <= 1))
    second = F.make_dt_interval(secs=F.lit(1))
    beside = spare.select(F.explode(F.array(F.col("ts") - second, F.col("ts") + second)).alias("ts"),
                          "cam_id", "first_seq")

    def found(rows: DataFrame, cause: Column) -> DataFrame:
        return rows.select("ts", "cam_id", F.struct(cause.alias("rank"), F.col("first_seq").alias("seq")).alias("found"))

    rank = {cause: F.lit(i) for i, cause in enumerate(CAUSES)}
    own = F.when(F.isnull("first_seq"), rank["none"]).otherwise(rank["late"])
    return (found(missing, own)
            .unionByName(found(mistyped, rank["id"]))
            .unionByName(found(absent.join(beside, ["ts", "cam_id"]), rank["time"]))
            .groupBy("ts", "cam_id").agg(F.min("found").alias("found"))
            .select("ts", "cam_id", F.array(*map(F.lit, CAUSES))[F.col("found.rank")].alias("cause"),
                    F.col("found.seq").alias("found_seq")))
