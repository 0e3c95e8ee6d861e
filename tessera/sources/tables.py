"""Durable feed tables: de-duplicated copies and an incrementally merged status table.

Tables are parquet folders partitioned by the date of the frame time
(``dt``); a frame never spans two dates, so a merge touches only the dates
its rows fall in.  Tables are append-only: a writer appends the rows the
table does not hold yet and never deletes, so re-running a load or a merge
leaves what readers see unchanged.  A reader lists the files before it
starts, so a job can look up stored rows while it appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.completion import arrival_presence, current_requests, request_status
from tessera.sources.feeds import ARRIVAL_SCHEMA, REQUEST_SCHEMA
from tessera.sources.sinks import stored
from tessera.streaming.sources import path_exists

DATE = "dt"


def _dated(schema: T.StructType) -> T.StructType:
    """A copy of ``schema`` with the date partition column."""
    return T.StructType(list(schema.fields) + [T.StructField(DATE, T.DateType())])


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn(DATE, F.to_date("ts"))


def append_new_rows(spark: SparkSession, rows: DataFrame, path: str,
                    schema: T.StructType) -> None:
    """Append to the table at ``path`` the rows whose seq it does not hold.

    Replays are reduced to one row per seq first; only the date partitions
    the rows fall in are read to find the seqs already stored.  A row and its
    replays share their frame time, so one shuffle by seq serves both steps.
    """
    fresh = _with_date(rows.dropDuplicates(["seq"]))
    if path_exists(spark, path):
        dates = _with_date(rows).select(DATE).distinct()
        held = (spark.read.schema(_dated(schema)).parquet(path)
                .join(F.broadcast(dates), DATE, "left_semi").select("seq"))
        fresh = fresh.join(held, "seq", "left_anti")
    fresh.write.mode("append").partitionBy(DATE).parquet(path)


def ingest_typed_feeds(requests: DataFrame, arrivals: DataFrame, out: str) -> None:
    """Keep ``out/requests`` and ``out/arrivals`` holding each delivered row once.

    Values are unchanged.  Re-running on the same input appends nothing.
    """
    spark = requests.sparkSession
    append_new_rows(spark, requests.select(*REQUEST_SCHEMA.fieldNames()), f"{out}/requests",
                    REQUEST_SCHEMA)
    append_new_rows(spark, arrivals.select(*ARRIVAL_SCHEMA.fieldNames()), f"{out}/arrivals",
                    ARRIVAL_SCHEMA)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Both ingested tables as one: feed, seq, ts, cube_id, cameras, cam_id, arrived_at."""
    req = spark.read.schema(_dated(REQUEST_SCHEMA)).parquet(f"{out}/requests")
    arr = spark.read.schema(_dated(ARRIVAL_SCHEMA)).parquet(f"{out}/arrivals")
    return (req.select(F.lit("request").alias("feed"), "seq", "ts", "cube_id", "cameras",
                       F.lit(None).cast("string").alias("cam_id"), "arrived_at")
            .unionByName(arr.select(F.lit("arrival").alias("feed"), "seq", "ts",
                                    F.lit(None).cast("string").alias("cube_id"),
                                    F.lit(None).cast("array<string>").alias("cameras"),
                                    "cam_id", "arrived_at")))


STATUS_COLUMNS = ["ts", "cube_id", "seq", "cameras", "required", "remaining", "status"]
STATUS_SCHEMA = ("ts timestamp, cube_id string, seq bigint, cameras array<string>, required bigint, "
                 f"remaining bigint, status string, version int, {DATE} date")


def _frames_of(table: DataFrame, frames: DataFrame, dates: list) -> DataFrame:
    """Rows of the given frame times, read from the folders of their dates."""
    return table.filter(F.col(DATE).isin(dates)).join(frames, "ts", "left_semi").drop(DATE)


def merge_status(spark: SparkSession, table: str, requests: DataFrame,
                 arrivals: DataFrame) -> None:
    """Upsert a batch of feed rows into the request status table at ``table``.

    The feed rows are appended once per seq to ``table/requests`` and
    ``table/arrivals``.  The status of every request in the frames of the batch
    is recomputed from those tables and appended to ``table/status`` under the
    next version; :func:`read_status` keeps the newest
    version per (ts, cube_id).  Every step is idempotent and order-free, so
    re-merging a batch, also one that was stopped half-way, or splitting the
    input differently gives the same status.
    """
    # stored, so that their size is known: unless they are many, the tables are read without a shuffle
    frames = stored(requests.select("ts").union(arrivals.select("ts")).distinct(), f"{table}/frames")
    dates = [row[DATE] for row in _with_date(frames).select(DATE).distinct().collect()]
    append_new_rows(spark, requests.select(*REQUEST_SCHEMA.fieldNames()), f"{table}/requests", REQUEST_SCHEMA)
    append_new_rows(spark, arrivals.select(*ARRIVAL_SCHEMA.fieldNames()), f"{table}/arrivals", ARRIVAL_SCHEMA)
    version = 1
    if path_exists(spark, f"{table}/status"):
        version += (spark.read.schema(STATUS_SCHEMA).parquet(f"{table}/status")
                    .agg(F.max("version")).first()[0] or 0)
    all_req = _frames_of(spark.read.schema(_dated(REQUEST_SCHEMA)).parquet(f"{table}/requests"), frames, dates)
    arr = spark.read.schema(_dated(ARRIVAL_SCHEMA)).parquet(f"{table}/arrivals")
    status = request_status(current_requests(all_req), arrival_presence(_frames_of(arr, frames, dates)))
    (_with_date(status.select(*STATUS_COLUMNS)).withColumn("version", F.lit(version))
     .write.mode("append").partitionBy(DATE).parquet(f"{table}/status"))


def read_status(spark: SparkSession, table: str) -> DataFrame:
    """The merged status table: the newest version of every (ts, cube_id)."""
    cols = [c for c in STATUS_COLUMNS if c not in ("ts", "cube_id")]
    newest = F.max_by(F.struct(*cols), "version")
    return (spark.read.schema(STATUS_SCHEMA).parquet(f"{table}/status").groupBy("ts", "cube_id")
            .agg(newest.alias("_s"))
            .select("ts", "cube_id", *[F.col(f"_s.{c}").alias(c) for c in cols]))
