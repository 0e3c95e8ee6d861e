"""Compaction of landed text: from many small files to one time-ordered file per feed and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import hour_of
from tessera.sources import text as T

#: Name of an hour in the folders of compacted files.
HOUR_FORMAT = "yyyyMMddHH"


def compact_feed(parsed: DataFrame, feed: str, output: str, quarantine: str) -> None:
    """Write the valid lines of one feed to ``output/feed``, one headerless text file per hour.

    ``parsed`` are landed lines with ``ts`` and ``reason``.  A file is ordered by
    time, then landing time, path and line number; lines stay as they are, repeats
    included.  Invalid lines, and those that hold a line feed and so would
    read back as two, go to ``quarantine/feed`` with their reason.
    """
    reason = F.coalesce("reason", F.when(F.contains("line", F.lit("\n")), "line feed"))
    checked = parsed.withColumn("reason", reason)
    (checked.filter("reason is not null").select("path", "line_no", "line", "landed_at", "reason")
     .write.parquet(f"{quarantine}/{feed}"))
    # an hour is one file, so one task sorts it (and spills) and no other hour waits for it
    (checked.filter("reason is null")
     .withColumn("hour", F.date_format(hour_of("ts"), HOUR_FORMAT).cast("bigint"))
     .repartition("hour").sortWithinPartitions("hour", "ts", "landed_at", "path", "line_no")
     .select("line", "hour").write.partitionBy("hour").text(f"{output}/{feed}"))


def compact_landed(request_lines: DataFrame, arrival_lines: DataFrame, output: str, quarantine: str) -> None:
    """Compact the landed lines of both feeds (see :func:`compact_feed`)."""
    compact_feed(T.parse_request_text(request_lines), "request", output, quarantine)
    compact_feed(T.parse_arrival_text(arrival_lines), "arrival", output, quarantine)


def read_compacted(spark: SparkSession, output: str) -> DataFrame:
    """Lines of the compacted files: feed, hour, file_line_no (from 1) and line."""
    lines, place = T.read_landed_files(spark, output), r"/(request|arrival)/hour=([0-9]+)/[^/]*$"
    return lines.select(
        F.regexp_extract("path", place, 1).alias("feed"),
        F.to_timestamp(F.regexp_extract("path", place, 2), HOUR_FORMAT).alias("hour"),
        F.col("line_no").alias("file_line_no"), "line")
