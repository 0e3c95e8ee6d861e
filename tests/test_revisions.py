"""Published figures on rows that the tests build."""

import datetime as dt

from tessera.operators.revisions import publish_hours, read_revisions
from tessera.session import scratch_dir
from tessera.sources.feeds import ARRIVAL_SCHEMA, REQUEST_SCHEMA

T0 = dt.datetime(2024, 5, 6, 12)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def feeds(spark, requests, arrivals):
    return spark.createDataFrame(requests, REQUEST_SCHEMA), spark.createDataFrame(arrivals, ARRIVAL_SCHEMA)


def versions(spark, table):
    rows = read_revisions(spark, table).orderBy("hour", "published_at").collect()
    return [((r.published_at - T0).total_seconds() / 3600, r.version, r.completed, r.waiting) for r in rows]


# one cube: asks for a camera, then for two, then for none; a row on the full hour counts an hour later
REQUESTS = [(1, T0, "cu1", ["a", None, "a"], at(1)), (5, T0, "cu1", ["a", "b"], at(130)), (9, T0, "cu1", [], at(360))]
ARRIVALS = [(2, T0, "a", at(60)), (2, T0, "a", at(60)), (7, T0, "b", at(250))]
EXPECTED = [(1, 1, 0, 1), (2, 2, 1, 0), (3, 3, 0, 1), (5, 4, 1, 0), (7, 5, 0, 0)]


def test_versions_follow_deliveries(spark):
    table = scratch_dir(spark, "revisions")
    publish_hours(spark, table, *feeds(spark, REQUESTS, ARRIVALS), at(600))
    assert versions(spark, table) == EXPECTED


def test_hourly_runs_add_up_and_repeats_change_nothing(spark):
    table = scratch_dir(spark, "revisions")
    last = 0
    for hour in (1, 2, 2, 4, 3, 7):
        now, last = at(60 * hour), max(last, hour)
        publish_hours(spark, table, *feeds(spark, [r for r in REQUESTS if r[4] < now], [a for a in ARRIVALS if a[3] < now]), now)
        assert versions(spark, table) == [v for v in EXPECTED if v[0] <= last]


def test_a_stopped_publication_is_published_again(spark):
    table = scratch_dir(spark, "revisions")
    both = feeds(spark, REQUESTS, ARRIVALS)
    hour = int(at(420).replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    (spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(f"{table}/batch_id={hour}/attempt=stopped"))
    publish_hours(spark, table, *both, at(420))
    assert versions(spark, table) == EXPECTED
