"""Streaming jobs on small feeds built here: boundaries, restarts and exactly-once output."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

T0 = dt.datetime(2024, 5, 6, 12, 0, 0)

REQUEST_TYPE = pa.schema([("seq", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")),
                          ("cube_id", pa.string()), ("cameras", pa.list_(pa.string())),
                          ("arrived_at", pa.timestamp("us", tz="UTC"))])
ARRIVAL_TYPE = pa.schema([("seq", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")),
                          ("cam_id", pa.string()), ("arrived_at", pa.timestamp("us", tz="UTC"))])


def utc(t):
    return t.replace(tzinfo=dt.timezone.utc)


def land(folder, name, requests, arrivals):
    """Land one file per feed: requests (seq, ts, cube, cameras), arrivals (seq, ts, cam)."""
    for sub, rows, schema in [("requests", requests, REQUEST_TYPE),
                              ("arrivals", arrivals, ARRIVAL_TYPE)]:
        os.makedirs(os.path.join(folder, sub), exist_ok=True)
        cols = list(zip(*rows)) if rows else [[] for _ in schema.names[:-1]]
        data = {n: list(c) for n, c in zip(schema.names[:-1], cols)}
        data["ts"] = [utc(t) for t in data["ts"]]
        data["arrived_at"] = list(data["ts"])
        pq.write_table(pa.table(data, schema=schema), os.path.join(folder, sub, f"{name}.parquet"))
    return os.path.join(folder, "requests"), os.path.join(folder, "arrivals")


def test_only_a_request_and_what_it_lacks_are_folded(spark):
    """Made-up frame: 50 cameras of a request came and one did not."""
    from tessera.operators.reports import all_outcomes
    cams = [f"c{i}" for i in range(51)]
    current = spark.createDataFrame([(T0, "x", 1, cams), (T0, "y", 2, [])], "ts timestamp, cube_id string, seq long, cameras array<string>")
    came = spark.createDataFrame([(T0, c) for c in [*cams[:50], "z"]], "ts timestamp, cam_id string")
    out = all_outcomes(current, came)
    assert {(r.kind, r.cube_id, r.cam_id, r.seq, r.required, r.remaining) for r in out.collect()} == {
        ("unmatched", "x", None, 1, 51, 1), ("empty", "y", None, 2, 0, 0), ("missing", None, "c50", None, None, None),
        ("orphan", None, "z", None, None, None)}
