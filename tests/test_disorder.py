"""Suggested delays against exact ranks."""

import os

import numpy as np
import pytest

from tessera.operators.disorder import RANK_ERROR, daily_disorder, suggested_delays
from tests.oracle import duck

LAGS = """
  WITH rows AS (SELECT DISTINCT 'request' AS feed, seq, ts, arrived_at FROM frame_requests
                UNION ALL SELECT DISTINCT 'arrival', seq, ts, arrived_at FROM tile_arrivals)
  SELECT feed, (arrived_at AT TIME ZONE 'UTC')::DATE AS day, greatest(coalesce(epoch(max(ts) OVER (PARTITION BY feed ORDER BY seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch(ts), 0), 0) AS lag FROM rows"""


@pytest.mark.parametrize("scale,days", [("sf0.01", 3), ("odd", 1)])
def test_delays_let_in_the_share_asked_for(spark, data_root, scale, days):
    from tessera.sources.feeds import read_arrivals, read_requests
    folder = os.path.join(data_root, scale)
    daily = daily_disorder(read_requests(spark, folder), read_arrivals(spark, folder))
    lags = duck(folder, LAGS)
    found = suggested_delays(daily, 0.9, days).collect()
    assert len(found) == len(lags[["feed", "day"]].drop_duplicates())
    for r in found:
        age = (np.datetime64(r.day) - lags.day.to_numpy().astype("datetime64[D]")).astype(int)
        recent = lags.lag[(lags.feed == r.feed) & (age >= 0) & (age < days)]
        assert r.rows == len(recent)
        slack = RANK_ERROR + 1 / len(recent)
        assert (recent < r.max_delay).mean() - slack <= 0.9 <= (recent <= r.max_delay).mean() + slack
