import os

import pytest

from tessera.plans import streams as typed
from tests.oracle import SQL_DIR, assert_same, duck

HERE = SQL_DIR


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_early_release_job(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    sql = (HERE / "stream_early_release_job.sql").read_text()
    assert_same(typed.stream_early_release_job(spark, folder), duck(folder, sql))


def test_stream_hourly_feed_counts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    sql = (HERE / "stream_hourly_feed_counts.sql").read_text()
    assert_same(typed.stream_hourly_feed_counts(spark, folder), duck(folder, sql))


def test_stream_distinct_cameras_approx(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = typed.stream_distinct_cameras_approx(spark, folder).toPandas()
    want = duck(folder, """
      SELECT (date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS hour,
             count(DISTINCT cam_id) FILTER (WHERE feed = 'a') AS cams,
             count(DISTINCT cube_id) FILTER (WHERE feed = 'r') AS cubes
      FROM (SELECT 'r' AS feed, ts, cube_id, NULL AS cam_id FROM frame_requests
            UNION ALL SELECT 'a', ts, NULL, cam_id FROM tile_arrivals) GROUP BY ALL""")
    got["hour"] = got.hour.dt.tz_localize("UTC") if got.hour.dt.tz is None else got.hour
    merged = want.merge(got.astype({"hour": want.hour.dtype}), on="hour")
    assert len(merged) == len(want) == len(got)
    for est, true in [(merged.cameras_approx, merged.cams), (merged.cubes_approx, merged.cubes)]:
        ok = ((est - true).abs() <= 0.05 * true) | ((true < 40) & ((est - true).abs() <= 2))
        assert ok.all()


def test_rows_are_dealt_once_before_their_keys_are_collected(spark):
    """One shuffle, below the aggregation: no task collects all rows of an input file."""
    from pyspark.sql import functions as F

    from tessera.streaming import monitor
    entries = (spark.createDataFrame([("arrival", None, "1", False), ("arrival", None, "1", True)],
                                     "feed string, hour timestamp, key string, late boolean")
               .withColumn("metric", F.lit("rows")))
    found = monitor._distinct_keys(entries)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
    assert [(r.key, r.late) for r in found.collect()] == [("1", True)]
