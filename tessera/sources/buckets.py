"""Feed tables bucketed by frame time, which join and group without a shuffle.

Every report matches and groups rows within a frame.  Feeds that are read many
times are therefore shuffled once, when they are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Rows of the larger feed that a bucket holds at most, on average.
BUCKET_ROWS = 1_000_000
_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def bucket_count(rows: int) -> int:
    """Buckets for a feed of ``rows`` rows: a power of two, at least 8."""
    return max(8, 1 << (-(-rows // BUCKET_ROWS) - 1).bit_length())


def write_by_frame(feed: DataFrame, table: str, path: str, buckets: int) -> None:
    """Store the rows of a feed that have a frame time as the new catalogue table ``table`` at ``path``.

    Feeds that are to be joined need the same number of buckets.  A bucket holds
    whole frames and is one file.
    """
    (feed.filter("ts is not null").repartition(buckets, "ts")
     .write.bucketBy(buckets, "ts").sortBy("ts").option("path", path).saveAsTable(table))


@contextmanager
def frames_stay_in_buckets(spark: SparkSession) -> Iterator[None]:
    """Inside, joins on the frame time and more columns keep the buckets as they are.

    By default Spark shuffles such joins by all of their columns.  Results must be
    written inside, because Spark plans a query only when it runs.
    """
    before = spark.conf.get(_ALL_KEYS)
    spark.conf.set(_ALL_KEYS, "false")
    try:
        yield
    finally:
        spark.conf.set(_ALL_KEYS, before)
