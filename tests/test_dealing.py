import datetime as dt

import pytest
from pyspark.sql import functions as F
from tessera.operators.graph import cube_links
from tessera.sources.feeds import ARRIVAL_SCHEMA, REQUEST_SCHEMA
from tessera.streaming.sources import tag_feeds

START = dt.datetime(2024, 5, 6)


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    """Feed rows made up for the test: frames in two hours, one of them much larger than the others."""
    requests, arrivals = [], []
    for i in range(120):
        ts = START + dt.timedelta(minutes=i if i % 2 else 0)
        requests.append((4 * i, ts, f"cube{i % 50}", [f"cam{i % 7}", f"cam{i % 5}", None], ts))
        arrivals += [(4 * i + k, ts, f"cam{(i + k) % 9}", ts) for k in (1, 2, 3)]
    path = str(tmp_path_factory.mktemp("feed") / "rows")
    feed = tag_feeds(spark.createDataFrame(requests, REQUEST_SCHEMA), spark.createDataFrame(arrivals, ARRIVAL_SCHEMA))
    feed.withColumns({"late": F.col("seq") % 6 == 0, "batch": F.lit(0).cast("bigint")}).write.parquet(path)
    return spark.read.parquet(path)


def _requests(rows):
    return rows.filter("feed = 'request'").select(*REQUEST_SCHEMA.fieldNames())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_needs_are_not_sent_between_tasks(rows):
    _, edges = cube_links(_requests(rows))
    assert "ENSURE_REQUIREMENTS" not in _plan(edges).split("BroadcastExchange")[0]
