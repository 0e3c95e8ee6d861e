import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.plans.streams import seq_ranges, stream_own_deadline_job
from tessera.sources.feeds import read_arrivals, read_requests
from tessera.streaming.own_deadline import learn_delays, read_told, start_telling, tell_remaining, waiting_times
from tessera.streaming.sources import run_bounded, stream_arrivals, stream_requests, tag_feeds


def plain_outcomes(requests, arrivals, waits):
    """The outcome of each request, one at a time."""
    came, versions = {}, defaultdict(dict)
    for r in arrivals:
        came[r.ts, r.cam_id] = min(r.arrived_at, came.get((r.ts, r.cam_id), r.arrived_at))
    for r in requests:
        versions[r.ts, r.cube_id][r.seq] = r
    out = {}
    for its in versions.values():
        for r in its.values():
            needed = {c for c in r.cameras or [] if c is not None}
            if not needed:
                continue
            due = max(r.ts + dt.timedelta(seconds=waits[r.seq]), r.arrived_at)
            times = [came.get((r.ts, c)) for c in needed]
            done = None if None in times else max(*times, r.arrived_at)
            status, told = ("completed", done) if done and done <= due else ("unmatched", due)
            if not any(v.seq > r.seq and v.arrived_at <= told for v in its.values()):
                out[r.seq] = (r.ts, r.cube_id, waits[r.seq], status, told)
    return out


def split(spark, folder):
    requests, arrivals = read_requests(spark, folder), read_arrivals(spark, folder)
    cut = arrivals.agg(F.max("ts")).first()[0] - dt.timedelta(hours=48)
    levels = learn_delays(arrivals.filter(F.col("ts") < F.lit(cut)))
    return requests.filter(F.col("ts") >= F.lit(cut)), arrivals.filter(F.col("ts") >= F.lit(cut)), levels


def told(frame):
    rows = [tuple(r) for r in frame.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outcomes_and_quality(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    requests, arrivals, levels = split(spark, folder)
    waits = {r.seq: r.wait_seconds for r in waiting_times(requests.dropDuplicates(["seq"]), levels).collect()}
    sent, came = requests.collect(), arrivals.collect()
    found = told(stream_own_deadline_job(spark, folder))
    assert found == plain_outcomes(sent, came, waits)
    assert all(1 <= wait <= 1500 for wait in waits.values())
    # of the requests that complete before their frame closes, few are given up too early
    patient = plain_outcomes(sent, came, dict.fromkeys(waits, 1499))
    good = [seq for seq, row in patient.items() if row[3] == "completed" and seq in found]
    assert sum(found[seq][3] == "completed" for seq in good) >= 0.95 * len(good)
    assert sum(found[seq][2] for seq in good) <= 300 * len(good)


def test_stopped_and_started_again(spark, data_root, tmp_path):
    requests, arrivals, levels = split(spark, os.path.join(data_root, "odd"))
    req, arr, work = (str(tmp_path / name) for name in ("requests", "arrivals", "work"))
    levels.write.parquet(f"{work}/levels")
    counts = []
    for landed in seq_ranges(requests, arrivals, 3):
        requests.filter(landed).write.mode("append").parquet(req)
        arrivals.filter(landed).write.mode("append").parquet(arr)
        rows = tag_feeds(stream_requests(spark, req), stream_arrivals(spark, arr))
        run_bounded(start_telling(rows, f"{work}/levels", work))
        counts.append(read_told(spark, work).count())
    tell_remaining(spark, work)
    waits = {r.seq: r.wait_seconds for r in waiting_times(requests.dropDuplicates(["seq"]), levels).collect()}
    assert told(read_told(spark, work)) == plain_outcomes(requests.collect(), arrivals.collect(), waits)
    assert 0 < counts[0] < counts[1] < counts[2]
