"""Runs that cross midnight are found whole."""

import datetime as dt

from tessera.operators.service import camera_outage_runs, cube_capture_sessions

MIDNIGHT = dt.datetime(2024, 5, 7)
REQUEST = "seq long, ts timestamp, cube_id string, cameras array<string>, arrived_at timestamp"
ARRIVAL = "seq long, ts timestamp, cam_id string, arrived_at timestamp"


def feeds(spark, offsets, arrived):
    """Made-up feeds: cube x needs camera a at each offset (seconds from midnight)."""
    at = [MIDNIGHT + dt.timedelta(seconds=s) for s in offsets]
    requests = [(i, t, "x", ["a"], t) for i, t in enumerate(at)]
    arrivals = [(100 + i, t, "a", t) for i, t in enumerate(at) if offsets[i] in arrived]
    return spark.createDataFrame(requests, REQUEST), spark.createDataFrame(arrivals, ARRIVAL)


def test_outage_run_crosses_midnight_and_whole_days(spark):
    day = 86400
    offsets = [-9, -2, -1, 5, day + 5, 2 * day, 2 * day + 1, 2 * day + 2, 2 * day + 3]
    requests, arrivals = feeds(spark, offsets, {-9, 2 * day + 1})
    runs = camera_outage_runs(requests, arrivals, min_frames=2).collect()
    assert sorted((r.start_ts, r.end_ts, r.frames) for r in runs) == [
        (MIDNIGHT + dt.timedelta(seconds=a), MIDNIGHT + dt.timedelta(seconds=b), n)
        for a, b, n in [(-2, 2 * day, 5), (2 * day + 2, 2 * day + 3, 2)]]


def test_session_crosses_midnight(spark):
    requests, arrivals = feeds(spark, [-30, -8, -1, 9, 20, 25], {-1, 9})
    runs = cube_capture_sessions(requests, arrivals).collect()
    assert sorted((r.start_ts, r.end_ts, r.frames, r.completed) for r in runs) == [
        (MIDNIGHT + dt.timedelta(seconds=a), MIDNIGHT + dt.timedelta(seconds=b), n, done)
        for a, b, n, done in [(-30, -30, 1, 0), (-8, 9, 3, 2), (20, 25, 2, 0)]]
