import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations

import pytest

from tessera.operators import joint_misses as J
from tessera.plans.models import co_missing_camera_pairs
from tessera.sources.feeds import ARRIVAL_SCHEMA, REQUEST_SCHEMA
from tests.oracle import assert_same, duck, sql_file

START = dt.datetime(2024, 5, 6)


def feeds(spark, frames):
    """Feeds in which every camera of ``frames`` (lists per second) is needed and none arrives."""
    rows = [(n, START + dt.timedelta(seconds=n), "cu", cams, START) for n, cams in enumerate(frames)]
    return (spark.createDataFrame(rows, REQUEST_SCHEMA), spark.createDataFrame([], ARRIVAL_SCHEMA))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(co_missing_camera_pairs(spark, folder), duck(folder, sql_file("co_missing_camera_pairs")))


@pytest.mark.parametrize("cameras,rows", [(2048, 2_000_000), (7, 300)])
def test_tiles_and_stripes_add_up_to_the_pairs_of_every_frame(spark, monkeypatch, cameras, rows):
    # "hub" misses nearly every frame, and one frame misses every camera
    monkeypatch.setattr(J, "CAMERAS", cameras)
    monkeypatch.setattr(J, "ROWS", rows)
    monkeypatch.setattr(J, "FRAMES", 64)
    rng = random.Random(4)
    ids = [f"cam{k}" for k in range(40)] + ["", " ", "Ärger", "\U0001f4f7"]
    frames = [rng.sample(ids, rng.randrange(0, 8)) + ["hub", None, "hub"] for _ in range(300)] + [ids]
    plain = [sorted({c for c in cams if c is not None}) for cams in frames]
    held = Counter(c for cams in plain for c in cams)
    both = Counter(pair for cams in plain for pair in combinations(cams, 2))
    found = J.joint_misses(*feeds(spark, frames), min_frames=6).collect()
    assert len(found) > 50
    assert {(r.cam_a, r.cam_b): (r.frames, round(r.jaccard, 9)) for r in found} == {
        (a, b): (n, round(n / (held[a] + held[b] - n), 9)) for (a, b), n in both.items() if n >= 6}
    assert len(found) == len({(r.cam_a, r.cam_b) for r in found})


def test_products_count_only_the_frames_that_miss_many_cameras(spark, monkeypatch):
    """Made-up frames: "a" and "b" miss six of them, two of these with all other cameras."""
    monkeypatch.setattr(J, "CROWD", 5)
    seen, products = [], J._crowded_pairs
    monkeypatch.setattr(J, "_crowded_pairs", lambda missed: seen.append(missed.select("ts").distinct().count())
                        or products(missed))
    crowd = ["a", "b", *"cdefgh"]
    found = J.joint_misses(*feeds(spark, [["b", "a"]] * 4 + [crowd] * 2 + [["c"]] * 4), min_frames=6).collect()
    assert [tuple(r) for r in found] == [("a", "b", 6, 1.0)] and seen == []
    found = J.joint_misses(*feeds(spark, [["b", "a"]] * 4 + [crowd] * 2 + [["c"]] * 4), min_frames=2).collect()
    assert seen == [2] and len(found) == 28
    assert {(r.frames, r.jaccard) for r in found if (r.cam_a, r.cam_b) == ("a", "b")} == {(6, 1.0)}


def test_nothing_missed(spark):
    assert J.joint_misses(*feeds(spark, [])).count() == 0
    assert J.joint_misses(*feeds(spark, [["a"], None, []])).count() == 0
