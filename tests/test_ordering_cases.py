"""Small ordering cases: one frame, rows in delivery order, each outcome kind checked.

A case is written as tokens in delivery order: ``x:ab`` is a request by cube
x for cameras a and b, a bare letter is an arrival, ``a'`` an arrival one
second later, and ``CLOSE`` means every later row is delivered after the
25-minute deadline.
"""

import datetime as dt

import pytest

from tessera.operators.completion import completion_join
from tessera.operators.reports import outcomes

T0 = dt.datetime(2019, 4, 27, 12, 0, 0)


def feeds(spark, spec: str):
    requests, arrivals = [], []
    late = False
    for seq, token in enumerate(spec.split(), start=1):
        if token == "CLOSE":
            late = True
            continue
        delivered = T0 + (dt.timedelta(minutes=30) if late else dt.timedelta(seconds=seq))
        if ":" in token:
            cube, cams = token.split(":")
            requests.append((seq, T0, cube, list(cams), delivered))
        else:
            ts = T0 + dt.timedelta(seconds=1) if token.endswith("'") else T0
            arrivals.append((seq, ts, token.rstrip("'"), delivered))
    req = spark.createDataFrame(requests, "seq long, ts timestamp, cube_id string, "
                                          "cameras array<string>, arrived_at timestamp")
    arr = spark.createDataFrame(arrivals, "seq long, ts timestamp, cam_id string, "
                                          "arrived_at timestamp")
    return req, arr


CASES = [
    # spec, completed (cube/last_cam), unmatched, missing, orphan
    ("x:ab b a", {"x/a"}, set(), set(), set()),
    ("b a x:ab", {"x/b"}, set(), set(), set()),
    ("x:a y:ab a b", {"x/a", "y/b"}, set(), set(), set()),
    ("x:ab a", set(), {"x"}, {"b"}, set()),
    ("a", set(), set(), set(), {"a"}),
    ("x:ab a a", set(), {"x"}, {"b"}, set()),
    ("x:ab a y:a", {"y/a"}, {"x"}, {"b"}, set()),
    ("a x:a y:a", {"x/a", "y/a"}, set(), set(), set()),
    ("a x:aa", {"x/a"}, set(), set(), set()),
    ("x:", set(), set(), set(), set()),
    ("x:a x:b b", {"x/b"}, set(), set(), set()),
    ("x:a a'", set(), {"x"}, {"a"}, {"a"}),
    ("x:a CLOSE a", set(), {"x"}, {"a"}, set()),
    ("a CLOSE x:a", set(), set(), set(), {"a"}),
]


@pytest.mark.parametrize("spec,completed,unmatched,missing,orphan", CASES,
                         ids=[c[0] for c in CASES])
def test_deadline_outcomes(spark, spec, completed, unmatched, missing, orphan):
    req, arr = feeds(spark, spec)
    rows = outcomes(req, arr, ttl_minutes=25).collect()
    kinds = {k: {r.cube_id or r.cam_id for r in rows if r.kind == k}
             for k in ("completed", "unmatched", "missing", "orphan")}
    done = {f"{r.cube_id}/{r.last_cam}"
            for r in completion_join(req, arr, ttl_minutes=25).collect()}
    assert done == completed
    assert kinds["completed"] == {c.split("/")[0] for c in completed}
    assert kinds["unmatched"] == unmatched
    assert kinds["missing"] == missing
    assert kinds["orphan"] == orphan


@pytest.mark.parametrize("spec", ["x:a CLOSE a", "a CLOSE x:a"])
def test_without_deadline_late_rows_complete(spark, spec):
    req, arr = feeds(spark, spec)
    assert {r.cube_id for r in completion_join(req, arr).collect()} == {"x"}
