"""Causes of missing tiles on rows that the tests build."""

import datetime as dt

from tessera.operators.causes import missing_tile_causes
from tessera.sources.feeds import ARRIVAL_SCHEMA, REQUEST_SCHEMA

T0 = dt.datetime(2024, 5, 6, 12)


def at(seconds=0):
    return T0 + dt.timedelta(seconds=seconds)


def causes(spark, cameras, tiles, more_requests=()):
    """Causes for one request of ``cameras``; ``tiles`` are (cam_id, frame offset, delay) in seconds."""
    requests = [(0, T0, "cu1", cameras, T0), *more_requests]
    arrivals = [(i + 10, at(frame), cam, at(frame + delay)) for i, (cam, frame, delay) in enumerate(tiles)]
    out = missing_tile_causes(spark.createDataFrame(requests, REQUEST_SCHEMA),
                              spark.createDataFrame(arrivals, ARRIVAL_SCHEMA))
    return {r.cam_id: (r.cause, r.found_seq) for r in out.filter(out.ts == T0).collect()}


def test_first_cause_that_holds(spark):
    # made-up mistyped ids: case, one character more, fewer or replaced, two replaced, an invisible one
    needed = ["cam10", "CAM20", "cam300", "cam400", "cam5000", "cam600", "cam7", "cam8", "", None]
    tiles = [("cam10", 0, 1500), ("cam1x0", 0, 1), ("cam20", 0, 1), ("cam30", 0, 1), ("cam4100", 0, 1),
             ("cam5xx0", 0, 1), ("cam600​", 0, 1), ("cam7", 1, 1), ("cam7", -1, 1), ("cam8", 2, 1), ("é", 0, 1)]
    assert causes(spark, needed, tiles) == {
        "cam10": ("late", 10), "CAM20": ("id", 12), "cam300": ("id", 13), "cam400": ("id", 14), "cam5000": ("none", None),
        "cam600": ("id", 16), "cam7": ("time", 17), "cam8": ("none", None), "": ("id", 20)}


def test_tiles_that_belong_to_others_explain_nothing(spark):
    # cam2 is listed elsewhere, so it is no misspelling of cam1; cam3 is needed a second later
    others = [(1, at(900), "cu2", ["cam2"], at(900)), (2, at(1), "cu3", ["cam3"], at(1))]
    found = causes(spark, ["cam1", "cam3"], [("cam2", 0, 1), ("cam3", 1, 1)], others)
    assert found == {"cam1": ("none", None), "cam3": ("none", None)}
