"""Streaming readers for the typed feeds and shared streaming helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.feeds import ARRIVAL_SCHEMA, REQUEST_SCHEMA, pin_utc

#: Layout of both feeds in one stream.  ``pos`` is the delivery position as
#: text that sorts in delivery order (the zero-padded seq of a typed row, or
#: landing time, file and line number of a landed line); ``line`` is the raw
#: text of a landed line (null for typed rows).
FEED_ROW_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("cube_id", T.StringType()),
    T.StructField("cameras", T.ArrayType(T.StringType())),
    T.StructField("cam_id", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("pos", T.StringType()),
    T.StructField("line", T.StringType()),
])

FEEDS = ["request", "arrival"]

#: Frame time of the end-of-input marker.  It moves every watermark past every
#: open frame, so that a bounded run closes them all.  Marker rows are told from
#: feed rows by their empty ``pos``, never by this time.
END_OF_INPUT = dt.datetime(9999, 12, 30)


def stream_requests(spark: SparkSession, location: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The request feed as a stream of parquet files landing in ``location``."""
    pin_utc(spark)
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def stream_arrivals(spark: SparkSession, location: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The arrival feed as a stream of parquet files landing in ``location``."""
    pin_utc(spark)
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def seq_position(seq="seq") -> F.Column:
    """Delivery position of a typed row: its seq, zero-padded so text order is seq order."""
    return F.lpad(F.col(seq).cast("string"), 20, "0")


def line_position() -> F.Column:
    """Delivery position of a landed line: landing time, file, line number.

    Fields are joined with U+0000, which sorts before any character of a
    path, so text order equals the order of the (landed_at, path, line_no)
    tuple.
    """
    sep = F.lit("\u0000")
    return F.concat(F.lpad(F.unix_micros("landed_at").cast("string"), 20, "0"), sep,
                    F.col("path"), sep, F.lpad(F.col("line_no").cast("string"), 20, "0"))


def tag_feeds(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Both typed feeds in :data:`FEED_ROW_SCHEMA`, tagged 'request' or 'arrival'."""
    null_str = F.lit(None).cast("string")
    req = requests.select(F.lit("request").alias("feed"), "seq", "ts", "cube_id", "cameras",
                          null_str.alias("cam_id"), "arrived_at",
                          seq_position().alias("pos"), null_str.alias("line"))
    arr = arrivals.select(F.lit("arrival").alias("feed"), "seq", "ts",
                          null_str.alias("cube_id"),
                          F.lit(None).cast("array<string>").alias("cameras"), "cam_id",
                          "arrived_at", seq_position().alias("pos"), null_str.alias("line"))
    return req.unionByName(arr)


def tag_lines(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Valid parsed landed lines of both feeds in :data:`FEED_ROW_SCHEMA`."""
    null_str = F.lit(None).cast("string")
    null_long = F.lit(None).cast("bigint")
    req = requests.select(F.lit("request").alias("feed"), null_long.alias("seq"), "ts",
                          "cube_id", "cameras", null_str.alias("cam_id"),
                          F.col("landed_at").alias("arrived_at"), line_position().alias("pos"),
                          "line")
    arr = arrivals.select(F.lit("arrival").alias("feed"), null_long.alias("seq"), "ts",
                          null_str.alias("cube_id"),
                          F.lit(None).cast("array<string>").alias("cameras"), "cam_id",
                          F.col("landed_at").alias("arrived_at"), line_position().alias("pos"),
                          "line")
    return req.unionByName(arr)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def run_bounded(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
