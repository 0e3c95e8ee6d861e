import os

import pytest

from tessera.plans import tables
from tests.oracle import SQL_DIR, assert_same, duck

HERE = SQL_DIR


@pytest.mark.parametrize("name", ["typed_feed_dedup_ingest", "request_status_upsert", "published_hour_revisions"])
def test_tables(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    sql = (HERE / f"{name}.sql").read_text()
    assert_same(getattr(tables, name)(spark, folder), duck(folder, sql))


def test_unfinished_attempts_are_not_read(spark):
    from tessera.session import scratch_dir
    from tessera.sources.sinks import read_committed, write_attempt
    folder, rows = scratch_dir(spark, "attempts"), spark.range(5)
    assert read_committed(spark, folder, rows.schema).count() == 0
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{folder}/batch_id=0/attempt=stopped")
    write_attempt(rows, f"{folder}/batch_id=0")
    write_attempt(rows, f"{folder}/batch_id=1")
    assert read_committed(spark, folder, rows.schema).count() == 10


def test_status_merge_that_stopped_half_way(spark, data_root):
    from tessera.session import scratch_dir
    from tessera.sources import tables as T
    from tessera.sources.feeds import ARRIVAL_SCHEMA, REQUEST_SCHEMA, read_arrivals, read_requests
    folder = os.path.join(data_root, "sf0.001")
    req, arr = read_requests(spark, folder), read_arrivals(spark, folder)
    table, whole = scratch_dir(spark, "stopped"), scratch_dir(spark, "whole")
    T.append_new_rows(spark, req.select(*REQUEST_SCHEMA.fieldNames()), f"{table}/requests", REQUEST_SCHEMA)
    T.append_new_rows(spark, arr.select(*ARRIVAL_SCHEMA.fieldNames()), f"{table}/arrivals", ARRIVAL_SCHEMA)
    for target in (table, whole):
        T.merge_status(spark, target, req, arr)
    got, want = (sorted(map(repr, T.read_status(spark, t).collect())) for t in (table, whole))
    assert got == want and got


def test_new_rows_are_written_once(spark):
    from tessera.session import checkpoint_root, scratch_dir
    from tessera.sources import tables as T
    from tessera.sources.feeds import ARRIVAL_SCHEMA
    # 40 rows of two dates, each delivered twice
    arr = spark.range(80).selectExpr("id % 40 as seq", "timestamp_seconds(1714953600 + id % 40 * 4000) as ts",
                                     "'cam' || id % 3 as cam_id", "timestamp_seconds(1714953600 + id % 40 * 4000) as arrived_at")
    table = scratch_dir(spark, "once")
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    for rows in (arr.filter("seq % 2 = 0"), arr, arr):
        T.append_new_rows(spark, rows, table, ARRIVAL_SCHEMA)
    assert set(os.listdir(root)) - before == {os.path.basename(table)}
    assert sorted(r.seq for r in spark.read.parquet(table).collect()) == list(range(40))
