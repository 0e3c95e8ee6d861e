"""Durable tables kept current from the typed feeds of a folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.completion import completion_join
from tessera.operators.revisions import publish_hours, read_revisions
from tessera.plans.streams import seq_ranges
from tessera.session import scratch_dir
from tessera.sources import tables
from tessera.sources.buckets import bucket_count, frames_stay_in_buckets, write_by_frame
from tessera.sources.feeds import read_arrivals, read_requests
from tessera.sources.sinks import write_table


def typed_feed_dedup_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_dir(spark, "typed-ingest")
    req, arr = read_requests(spark, folder), read_arrivals(spark, folder)
    tables.ingest_typed_feeds(req, arr, out)
    tables.ingest_typed_feeds(req, arr, out)  # a re-run must leave the tables unchanged
    return tables.read_ingested(spark, out)


def request_status_upsert(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    table = scratch_dir(spark, "status-table")
    req, arr = read_requests(spark, folder), read_arrivals(spark, folder)
    ranges = seq_ranges(req, arr, batches)
    for landed in ranges + ranges[:1]:  # the first batch is merged twice
        tables.merge_status(spark, table, req.filter(landed), arr.filter(landed))
    return tables.read_status(spark, table)


def published_hour_revisions(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Completion figures per frame hour with every version that was published, in ``runs`` publications."""
    table = scratch_dir(spark, "revisions")
    req, arr = read_requests(spark, folder), read_arrivals(spark, folder)
    first, last = (req.select("arrived_at").union(arr.select("arrived_at"))
                   .agg(*[F.unix_seconds(f("arrived_at")) for f in (F.min, F.max)]).first())
    if first is not None:
        hours = [first // 3600 + (last // 3600 + 1 - first // 3600) * run // runs for run in range(1, runs + 1)]
        for hour in hours + hours[-1:]:  # the last is published twice
            publish_hours(spark, table, req, arr, dt.datetime(1970, 1, 1) + dt.timedelta(hours=hour))
    return read_revisions(spark, table)


def bucketed_completion_join(spark: SparkSession, folder: str) -> DataFrame:
    """The completion join over feeds stored by frame time, which it then joins without a shuffle."""
    work, feeds = scratch_dir(spark, "by-frame"), [read_requests(spark, folder), read_arrivals(spark, folder)]
    buckets = bucket_count(max(feed.count() for feed in feeds))
    names = [f"feed_{uuid.uuid4().hex}" for _ in feeds]
    for feed, name in zip(feeds, names):
        write_by_frame(feed, name, f"{work}/{name}", buckets)
    with frames_stay_in_buckets(spark):
        joined = completion_join(*map(spark.table, names))
        write_table(joined, f"{work}/completed")
    for name in names:
        spark.sql(f"DROP TABLE {name}")  # the catalogue entry; the files stay
    return spark.read.schema(joined.schema).parquet(f"{work}/completed")
