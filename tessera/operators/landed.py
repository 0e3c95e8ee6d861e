"""Operators over parsed landed text: versions of a request, file inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import DEFAULT_TTL_MINUTES, deadline


def line_position() -> F.Column:
    """Writing order of a landed line: landing time, then file, then line number."""
    return F.struct("landed_at", "path", "line_no")


def current_text_requests(valid_requests: DataFrame) -> DataFrame:
    """Latest request line per ``(ts, cube_id)``: ts, cube_id, seq (null), cameras, arrived_at (null).

    A line repeating an earlier line's exact text keeps the earlier position,
    so repeated lines and retried files change nothing: each distinct text is
    first reduced to its first position, then the text with the latest first
    position wins.
    """
    firsts = (valid_requests.groupBy("ts", "cube_id", "line")
              .agg(F.min(line_position()).alias("_pos"), F.any_value("cameras").alias("cameras")))
    latest = (firsts.groupBy("ts", "cube_id")
              .agg(F.max_by("cameras", "_pos").alias("cameras")))
    return latest.select("ts", "cube_id", F.lit(None).cast("bigint").alias("seq"), "cameras",
                         F.lit(None).cast("timestamp").alias("arrived_at"))


def text_presence(valid_arrivals: DataFrame) -> DataFrame:
    """Distinct ``(ts, cam_id)`` of valid arrival lines, in the presence layout."""
    return (valid_arrivals.select("ts", "cam_id").distinct()
            .withColumn("first_seq", F.lit(0).cast("bigint")))


def landed_in_time(valid_lines: DataFrame, ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Lines whose file landed before their frame closed."""
    return valid_lines.filter(F.col("landed_at") < deadline("ts", ttl_minutes))


def file_inventory(classified_lines: DataFrame) -> DataFrame:
    """One row per feed and landed file with line counts, frame-time span and repeats.

    ``duplicate_of`` names the earliest-landed other file of the same feed
    with exactly the same line sequence, when it landed before this one.
    Files are grouped by an order-aware content fingerprint (two independent
    hashes of ``(line_no, line)`` summed per file) and candidate pairs are
    then verified line by line, so a hash collision cannot pair two files.
    """
    keyed = classified_lines.select(
        "feed", "path", "line_no", "line", "landed_at", "ts", "reason",
        F.xxhash64("line_no", "line").cast("decimal(38,0)").alias("_h1"),
        F.hash("line_no", "line").cast("decimal(38,0)").alias("_h2"))
    files = (keyed.groupBy("feed", "path")
             .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                  F.count("reason").cast("bigint").alias("invalid"),
                  F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
                  F.max("landed_at").alias("landed_at"),
                  F.sum("_h1").alias("_h1"), F.sum("_h2").alias("_h2")))
    first_copy = Window.partitionBy("feed", "lines", "_h1", "_h2").orderBy("landed_at", "path")
    ranked = files.withColumn("_orig", F.first(F.struct("path", "landed_at")).over(first_copy))
    candidates = (ranked
                  .filter((F.col("_orig.path") != F.col("path"))
                          & (F.col("_orig.landed_at") < F.col("landed_at")))
                  .select("feed", "path", "lines", F.col("_orig.path").alias("_other")))
    mine = classified_lines.select("feed", "path", "line_no", "line")
    theirs = classified_lines.select("feed", F.col("path").alias("_other"), "line_no", "line")
    verified = (candidates.join(mine, ["feed", "path"])
                .join(theirs, ["feed", "_other", "line_no", "line"])
                .groupBy("feed", "path", "_other", "lines")
                .agg(F.count(F.lit(1)).alias("_same"))
                .filter(F.col("_same") == F.col("lines"))
                .select("feed", "path", F.col("_other").alias("duplicate_of")))
    return (files.join(verified, ["feed", "path"], "left")
            .select("feed", "path", "lines", "invalid", "min_ts", "max_ts", "landed_at",
                    "duplicate_of"))
