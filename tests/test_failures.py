import datetime as dt
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tessera.operators.failures import failure_groups, missed_frames, repair_plan
from tessera.operators.reports import unmatched_requests
from tessera.sources.feeds import ARRIVAL_SCHEMA, REQUEST_SCHEMA, read_arrivals, read_requests

START = dt.datetime(2024, 5, 6)


def feeds(spark, frames):
    """Feeds in which every camera of ``frames`` (lists per second) is needed and none arrives."""
    rows = [(n, START + dt.timedelta(seconds=n), f"cu{n % 3}", cams, START) for n, cams in enumerate(frames)]
    return (spark.createDataFrame(rows, REQUEST_SCHEMA), spark.createDataFrame([], ARRIVAL_SCHEMA))


def plain_groups(missed, min_overlap):
    """(group of each camera, linked pairs), comparing the cameras of each frame with each other."""
    both = Counter(pair for cams in missed.values() for pair in combinations(sorted(cams), 2))
    held = Counter(cam for cams in missed.values() for cam in cams)
    linked = [(a, b) for (a, b), n in both.items() if n >= min_overlap * (held[a] + held[b] - n)]
    group = {cam: {cam} for cam in held}
    for a, b in linked:
        if group[a] is not group[b]:
            small, large = sorted((group[a], group[b]), key=len)
            large |= small
            for cam in small:
                group[cam] = large
    return group, linked, held


def check_groups(found, missed, min_overlap=0.5):
    group, linked, held = plain_groups(missed, min_overlap)
    rows = {r["cam_id"]: r for r in found.collect()}
    assert {cam: r["missed"] for cam, r in rows.items()} == held
    members = defaultdict(set)
    for cam, r in rows.items():
        members[r["representative"]].add(cam)
    for first, cams in members.items():
        assert cams <= group[first] and all(rows[cam]["size"] == len(cams) for cam in cams)
        assert first == min(cams, key=lambda cam: (-held[cam], cam))
    apart = sum(rows[a]["representative"] != rows[b]["representative"] for a, b in linked)
    assert apart <= 0.05 * len(linked)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng, frames = random.Random(3), []
    for _ in range(400):
        site = rng.randrange(12)
        frames.append([f"cam{site}-{k}" for k in range(8) if rng.random() < 0.8]
                      + [f"cam{rng.randrange(12)}-{rng.randrange(30)}"])
    check_groups(failure_groups(*feeds(spark, frames)), dict(enumerate(map(set, frames))))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_of_the_feeds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    requests, arrivals = read_requests(spark, folder), read_arrivals(spark, folder)
    missed = defaultdict(set)
    for cam, ts in missed_frames(requests, arrivals).collect():
        missed[ts].add(cam)
    check_groups(failure_groups(requests, arrivals), missed)


def plain_plan(stuck, k):
    """Greedy picks over lists of missing cameras."""
    stuck, plan = [set(cams) for cams in stuck], []
    while stuck and len(plan) < k:
        alone = Counter(next(iter(cams)) for cams in stuck if len(cams) == 1)
        held = Counter(cam for cams in stuck for cam in cams)
        best = min(held, key=lambda cam: (-alone[cam], -held[cam], cam))
        stuck = [cams - {best} for cams in stuck if cams != {best}]
        plan.append((len(plan) + 1, best, alone[best], len(stuck)))
    return plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plan_of_the_feeds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    requests, arrivals = read_requests(spark, folder), read_arrivals(spark, folder)
    stuck = [r["missing_cameras"] for r in unmatched_requests(requests, arrivals).collect()]
    assert [tuple(r) for r in repair_plan(requests, arrivals).collect()] == plain_plan(stuck, 20)


def test_plan_ends_when_nothing_is_stuck(spark):
    frames = [["a", "b"], ["a", "b"], ["b", "c"], ["d"], []]
    found = [tuple(r) for r in repair_plan(*feeds(spark, frames)).collect()]
    assert found == plain_plan([f for f in frames if f], 20) and found[-1][3] == 0
    assert repair_plan(*feeds(spark, [])).count() == 0
    assert failure_groups(*feeds(spark, [])).count() == 0
