"""Pairs of cameras that miss the same frames: joined frame by frame, or counted with blocked matrix products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import DEFAULT_TTL_MINUTES
from tessera.operators.failures import missed_frames
from tessera.session import checkpoint_root

#: Cameras per tile, frames per product and missed tiles per task.  A task holds two
#: blocks of FRAMES x CAMERAS and one of CAMERAS x CAMERAS, about 100 MB.
CAMERAS = 2048
FRAMES = 4096
ROWS = 2_000_000
#: Cameras that a frame may miss and still have its pairs joined: at most half as many pairs per missed tile.
CROWD = 1000


def _codes(column) -> tuple[np.ndarray, pa.Array]:
    """(number of each row's value, the distinct values)."""
    coded = column.combine_chunks().dictionary_encode()
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def _joint_counts(key, table):
    """Frames that each camera of the left tile missed together with each one of the right tile."""
    left, right = key[1].as_py(), key[2].as_py()
    tile = table.column("tile").to_numpy()
    frame = np.unique(table.column("ts").to_numpy(), return_inverse=True)[1]
    order = np.argsort(frame, kind="stable")
    camera, names = _codes(table.column("cam_id"))
    # cameras are numbered within their tile
    side = np.zeros(len(names), np.int64)
    side[camera] = tile
    place = np.where(side == left, np.cumsum(side == left), np.cumsum(side != left)) - 1
    a, b = np.flatnonzero(side == left), np.flatnonzero(side == right)
    total = np.zeros((len(a), len(b)))
    for low in range(0, int(frame.max()) + 1, FRAMES):
        rows = order[np.searchsorted(frame, low, sorter=order):np.searchsorted(frame, low + FRAMES, sorter=order)]
        blocks = []
        for which, size in ((left, len(a)), (right, len(b))):
            own = rows[tile[rows] == which]
            block = np.zeros((FRAMES, size), np.float32)
            block[frame[own] - low, place[camera[own]]] = 1
            blocks.append(block)
            if left == right:
                blocks.append(block)
                break
        total += blocks[0].T @ blocks[1]
    if left == right:
        total = np.triu(total, 1)
    i, j = np.nonzero(total)
    return pa.table({"x": names.take(pa.array(a[i])), "y": names.take(pa.array(b[j])),
                     "frames": pa.array(total[i, j].astype(np.int64))})


def _crowded_pairs(missed: DataFrame) -> DataFrame:
    """(x, y, frames) of all cameras missed together, from matrices of frames by cameras.

    The cameras are dealt into tiles, and the frames into stripes.  A task takes one
    stripe of two tiles as matrices, whose product holds the joint counts.  So a
    pair is sent on once per stripe of many thousand frames, not once per frame, and
    neither a frame nor a camera of any size is in one task alone.
    """
    cameras, rows = missed.agg(F.count_distinct("cam_id"), F.count(F.lit(1))).first()
    tiles = max(1, -(-cameras // CAMERAS))
    # a pair of tiles holds 2 / tiles of all rows
    stripes = max(1, -(-2 * rows // (tiles * ROWS)))
    tile = F.pmod(F.xxhash64("cam_id"), F.lit(tiles)).cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    dealt = (missed.select("cam_id", "ts", tile.alias("tile"), partner.alias("partner"),
                           F.pmod(F.xxhash64("ts"), F.lit(stripes)).alias("stripe"))
             .select("stripe", F.least("tile", "partner").alias("left"), F.greatest("tile", "partner").alias("right"),
                     "tile", "cam_id", "ts"))
    return (dealt.groupBy("stripe", "left", "right")
            .applyInArrow(_joint_counts, "x string, y string, frames bigint"))


def joint_misses(requests: DataFrame, arrivals: DataFrame, min_frames: int = 5,
                 ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Pairs of cameras missed together in ``min_frames`` frames or more: cam_a, cam_b, frames, jaccard.

    A camera is missed in a frame if a current request needs it and it did not
    come in time.  ``cam_a`` is the smaller id of the two, and ``jaccard`` is the
    number of frames both missed over the number at least one missed.

    Cameras that missed fewer than ``min_frames`` frames are in no pair and are left
    out.  Most frames miss few of the others, and a join on the frame time gives
    their pairs.  Frames that miss more than :data:`CROWD` would give too many, so
    matrix products count those.
    """
    checkpoint_root(requests.sparkSession)
    missed = missed_frames(requests, arrivals, ttl_minutes).checkpoint()
    held = (missed.groupBy("cam_id").agg(F.count(F.lit(1)).alias("missed"))
            .filter(F.col("missed") >= min_frames).checkpoint())
    missed = missed.join(held.select("cam_id"), "cam_id", "left_semi").checkpoint()
    # at most one frame for every CROWD missed tiles
    crowded = F.broadcast(missed.groupBy("ts").agg(F.count(F.lit(1)).alias("cameras"))
                          .filter(F.col("cameras") > CROWD).select("ts").checkpoint())
    few = missed.join(crowded, "ts", "left_anti")
    counts = (few.select("ts", F.col("cam_id").alias("x")).join(few.select("ts", F.col("cam_id").alias("y")), "ts")
              .filter("x < y").select("x", "y", F.lit(1).cast("bigint").alias("frames")))
    if not crowded.isEmpty():
        counts = counts.unionByName(_crowded_pairs(missed.join(crowded, "ts", "left_semi")))
    counts = (counts.groupBy(F.least("x", "y").alias("cam_a"), F.greatest("x", "y").alias("cam_b"))
              .agg(F.sum("frames").alias("frames")).filter(F.col("frames") >= min_frames))
    either = F.col("missed_a") + F.col("missed_b") - F.col("frames")
    return (counts.join(held.toDF("cam_a", "missed_a"), "cam_a").join(held.toDF("cam_b", "missed_b"), "cam_b")
            .select("cam_a", "cam_b", "frames", (F.col("frames") / either).alias("jaccard")))
