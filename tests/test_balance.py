"""Estimated tile balances against exact counts."""

import os

import pytest

from tessera.operators import balance as B
from tessera.sources.feeds import ARRIVAL_SCHEMA, REQUEST_SCHEMA, read_arrivals, read_requests
from tests.oracle import duck

EXACT = """
  WITH latest AS (SELECT ts, cameras FROM frame_requests
                  QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
  needed AS (SELECT DISTINCT ts, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM latest),
  came AS (SELECT DISTINCT ts, cam_id FROM tile_arrivals WHERE arrived_at < ts + INTERVAL 25 MINUTE),
  tiles AS (SELECT coalesce(n.ts, c.ts) AS ts, n.ts IS NOT NULL AS n, c.ts IS NOT NULL AS c
            FROM needed n FULL JOIN came c ON n.ts = c.ts AND n.cam_id = c.cam_id)
  SELECT epoch(date_trunc('{unit}', ts AT TIME ZONE 'UTC'))::BIGINT AS start, count(*) FILTER (n) AS needed,
         count(*) FILTER (c) AS came, count(*) FILTER (n AND NOT c) AS missing, count(*) FILTER (c AND NOT n) AS unrequested
  FROM tiles GROUP BY 1"""


def balances(spark, folder, unit):
    sketches = B.tile_sketches(read_requests(spark, folder), read_arrivals(spark, folder))
    found = B.tile_balance(sketches, unit).selectExpr("unix_seconds(start) as at", "*").collect()
    exact = {r.start: r for r in duck(folder, EXACT.format(unit=unit)).itertuples()}
    assert sorted(r["at"] for r in found) == sorted(exact)
    return [(r, exact[r["at"]]) for r in found]


@pytest.mark.parametrize("scale,unit", [("sf0.01", "hour"), ("odd", "hour"), ("odd", "day")])
def test_small_hours_are_exact(spark, data_root, scale, unit):
    for found, exact in balances(spark, os.path.join(data_root, scale), unit):
        if max(exact.needed, exact.came) <= B.ENTRIES:
            assert found.missing_margin == found.unrequested_margin == 0
            for name in ("needed", "came", "missing", "unrequested"):
                assert found[name] == getattr(exact, name)


def test_large_sets_stay_within_their_margins(spark, data_root, monkeypatch):
    monkeypatch.setattr(B, "LOG_ENTRIES", 9)
    monkeypatch.setattr(B, "ENTRIES", 512)
    rows = balances(spark, os.path.join(data_root, "sf0.01"), "hour")
    estimated = [(f, e) for f, e in rows if f.missing_margin]
    assert estimated
    near = [abs(f[name] - getattr(e, name)) <= f[f"{name}_margin"]
            for f, e in estimated for name in ("missing", "unrequested")]
    assert sum(near) >= 0.98 * len(near)


def test_empty_feeds(spark):
    empty = spark.createDataFrame([], REQUEST_SCHEMA), spark.createDataFrame([], ARRIVAL_SCHEMA)
    assert B.tile_balance(B.tile_sketches(*empty)).count() == 0
