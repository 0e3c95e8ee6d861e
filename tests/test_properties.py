"""Property tests: the completion join against a brute-force model on generated feeds."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators.completion import completion_join, current_requests
from tessera.operators.completion import arrival_presence, request_status

T0 = dt.datetime(2024, 5, 6, 0, 0, 0)
# made-up camera ids, including case and space variants and an empty id
CAMS = ["a", "b", "c", "A", " a", ""]

request_rows = st.tuples(st.integers(0, 2), st.sampled_from(["x", "y", "z"]),
                         st.one_of(st.none(), st.lists(st.one_of(st.none(),
                                                                 st.sampled_from(CAMS)),
                                                       max_size=4)))
arrival_rows = st.tuples(st.integers(0, 2), st.sampled_from(CAMS))
feed = st.lists(st.one_of(request_rows.map(lambda r: ("r",) + r),
                          arrival_rows.map(lambda a: ("a",) + a)), max_size=14)


def brute_force(rows):
    """Completed (ts, cube, seq, last_cam, by) by the stated rules, in plain Python."""
    latest, first = {}, {}
    for seq, row in enumerate(rows, start=1):
        if row[0] == "r":
            _, t, cube, cams = row
            latest[(t, cube)] = (seq, cams)
        else:
            _, t, cam = row
            first.setdefault((t, cam), seq)
    out = set()
    for (t, cube), (seq, cams) in latest.items():
        needed = list(dict.fromkeys(c for c in (cams or []) if c is not None))
        if needed and all((t, c) in first for c in needed):
            last = max(needed, key=lambda c: first[(t, c)])
            if first[(t, last)] > seq:
                out.add((t, cube, seq, last, "arrival"))
            else:
                out.add((t, cube, seq, [c for c in cams if c is not None][-1], "request"))
    return out


def frames(spark, rows, replay=False):
    req, arr = [], []
    for seq, row in enumerate(rows, start=1):
        ts = T0 + dt.timedelta(seconds=row[1])
        copies = 2 if replay else 1
        for _ in range(copies):
            if row[0] == "r":
                req.append((seq, ts, row[2], row[3], ts))
            else:
                arr.append((seq, ts, row[2], ts))
    return (spark.createDataFrame(req, "seq long, ts timestamp, cube_id string, "
                                       "cameras array<string>, arrived_at timestamp"),
            spark.createDataFrame(arr, "seq long, ts timestamp, cam_id string, "
                                       "arrived_at timestamp"))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=feed, replay=st.booleans())
def test_completion_matches_brute_force(spark, rows, replay):
    req, arr = frames(spark, rows, replay)
    got = {(int((r.ts - T0).total_seconds()), r.cube_id, r.seq, r.last_cam, r.completed_by)
           for r in completion_join(req, arr).collect()}
    assert got == brute_force(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=feed)
def test_status_partitions_current_requests(spark, rows):
    req, arr = frames(spark, rows)
    current = current_requests(req)
    status = request_status(current, arrival_presence(arr)).collect()
    assert len(status) == current.count()
    assert {r.status for r in status} <= {"completed", "waiting", "empty"}
    for r in status:
        assert (r.status == "empty") == (r.required == 0)
        assert (r.status == "completed") == (r.required > 0 and r.remaining == 0)
        assert r.remaining == len(r.missing_cameras)
