"""Lateness alerts: each slow arrival once, by a level that its camera and hour share."""

import datetime as dt
import os

import pytest

from tessera.operators.models import delay_levels
from tessera.plans.streams import camera_lateness_alerts
from tessera.streaming.alerts import read_alerts, start_alerts
from tessera.streaming.sources import run_bounded, stream_arrivals
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_are_complete_and_rare(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    alerts = camera_lateness_alerts(spark, folder).toPandas()
    scored = duck(folder, """
      SELECT DISTINCT seq, cam_id, hour(ts AT TIME ZONE 'UTC') AS hour,
             (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS delay
      FROM tile_arrivals WHERE ts >= (SELECT max(ts) - INTERVAL 48 HOUR FROM tile_arrivals)""")
    assert alerts.seq.is_unique
    assert 0.003 < len(alerts) / len(scored) < 0.03
    found = scored.merge(alerts[["seq", "delay_seconds", "alert_level"]], on="seq")
    assert len(found) == len(alerts) and (found.delay == found.delay_seconds).all()
    levels = found.groupby(["cam_id", "hour"]).alert_level
    assert (levels.nunique() == 1).all()
    due = scored.merge(levels.first().reset_index(), on=["cam_id", "hour"])
    assert set(due[due.delay > due.alert_level].seq) == set(alerts.seq)


def test_replays_in_later_batches_alert_once(spark, tmp_path):
    schema, start = "seq long, ts timestamp, cam_id string, arrived_at timestamp", dt.datetime(2024, 5, 6)

    def arrivals(first, delays, cam):
        return spark.createDataFrame([(first + i, start + dt.timedelta(seconds=i), cam,
                                       start + dt.timedelta(seconds=i + d)) for i, d in enumerate(delays)], schema)

    levels, feed, work = (str(tmp_path / name) for name in ("levels", "feed", "work"))
    delay_levels(arrivals(0, [1] * 200, "known")).write.parquet(levels)
    for batch in (arrivals(1000, [1, 90], "known"), arrivals(1000, [1, 90, 80], "known"), arrivals(2000, [90], "new")):
        batch.write.mode("append").parquet(feed)
        run_bounded(start_alerts(stream_arrivals(spark, feed), levels, work))
    assert sorted(r.seq for r in read_alerts(spark, work).collect()) == [1001, 1002, 2000]
