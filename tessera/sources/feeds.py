"""Readers for the typed feeds and the landed text feeds.

Every reader projects the columns it needs with a fixed schema, so the
parquet scan prunes the rest and Catalyst can push filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUEST_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("cube_id", T.StringType()),
    T.StructField("cameras", T.ArrayType(T.StringType())),
    T.StructField("arrived_at", T.TimestampType()),
])

ARRIVAL_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("cam_id", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])


def pin_utc(spark: SparkSession) -> None:
    """Frame times are UTC: hours, dates, text parsing and rendering read the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast to ``schema`` (timestamps without zone become UTC)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The typed request feed (``frame_requests``) of a table folder."""
    pin_utc(spark)
    return _conform(spark.read.parquet(_table(folder, "frame_requests")), REQUEST_SCHEMA)


def read_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The typed arrival feed (``tile_arrivals``) of a table folder."""
    pin_utc(spark)
    return _conform(spark.read.parquet(_table(folder, "tile_arrivals")), ARRIVAL_SCHEMA)


def read_request_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed request text (``request_lines``): one row per line of a landed file."""
    pin_utc(spark)
    return _conform(spark.read.parquet(_table(folder, "request_lines")), LINE_SCHEMA)


def read_arrival_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed arrival text (``arrival_lines``)."""
    pin_utc(spark)
    return _conform(spark.read.parquet(_table(folder, "arrival_lines")), LINE_SCHEMA)


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """Remove at-least-once replays: rows sharing ``seq`` are copies, keep one.

    A shuffle on ``seq``; the map-side partial aggregate already drops copies
    that sit in the same input split.  Aggregations that are idempotent
    (min, max, max_by, set membership) skip this step.
    """
    return df.dropDuplicates(["seq"])
