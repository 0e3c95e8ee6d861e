"""Jobs and queries over the landed text feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import DEFAULT_TTL_MINUTES
from tessera.operators.completion import completed_from_status, request_status
from tessera.operators.landed import (
    current_text_requests, file_inventory, landed_in_time, text_presence,
)
from tessera.operators.reports import outcomes_of
from tessera.session import scratch_dir
from tessera.sources import sinks
from tessera.sources import text as T
from tessera.sources.archive import archive_landed, list_archives
from tessera.sources.compaction import compact_landed, read_compacted
from tessera.sources.feeds import read_arrival_lines, read_request_lines

OUTCOME_COLUMNS = ["kind", "ts", "cube_id", "cam_id", "remaining"]


def _lines(spark: SparkSession, folder: str):
    return read_request_lines(spark, folder), read_arrival_lines(spark, folder)


def read_feed(spark: SparkSession, location: str, table: str, source: str = "table") -> DataFrame:
    """Landed lines of one feed: a parquet line table or a folder of raw text files."""
    if source == "table":
        return read_request_lines(spark, location) if table == "request_lines" \
            else read_arrival_lines(spark, location)
    if source == "text":
        return T.read_landed_files(spark, location)
    raise ValueError("source must be 'table' or 'text'")


def parse_request_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid request lines as typed rows."""
    return (T.valid_requests(read_request_lines(spark, folder))
            .select("path", "line_no", "ts", "cube_id", "cameras", "landed_at"))


def parse_arrival_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid arrival lines as typed rows."""
    return (T.valid_arrivals(read_arrival_lines(spark, folder))
            .select("path", "line_no", "ts", "cam_id", "landed_at"))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine view: every invalid line of both feeds with its reason."""
    return T.rejected(*_lines(spark, folder))


def validation_summary(request_lines: DataFrame, arrival_lines: DataFrame,
                       mode: str = "quarantine", quarantine: str | None = None) -> DataFrame:
    """Lines per feed, file and reason ('valid' for valid lines).

    Strict mode fails the job on any invalid line; quarantine mode writes the
    invalid lines with their reason to ``quarantine`` when given.
    """
    lines = T.enforce(T.classified(request_lines, arrival_lines), mode)
    if quarantine is not None and mode == "quarantine":
        sinks.write_table(lines.filter(F.col("reason").isNotNull())
                          .select("feed", "path", "line_no", "line", "reason"), quarantine)
    return (lines.groupBy("feed", "path", F.coalesce("reason", F.lit("valid")).alias("reason"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines")))


def feed_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Validation counts per file in quarantine mode, invalid lines written aside."""
    quarantine = f"{scratch_dir(spark, 'quarantine')}/lines"
    return validation_summary(*_lines(spark, folder), mode="quarantine", quarantine=quarantine)


def landed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, invalid lines, frame-time span, landing time, repeats."""
    return file_inventory(T.classified(*_lines(spark, folder)))


def landed_text_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Both landed feeds as one time-ordered text file per hour, read back line by line."""
    work = scratch_dir(spark, "compaction")
    compact_landed(*_lines(spark, folder), f"{work}/files", f"{work}/quarantine")
    return read_compacted(spark, f"{work}/files")


def landed_text_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All landed text as compressed archives, one per feed and hour, and what each holds."""
    archive = scratch_dir(spark, "archive")
    for _ in range(2):  # archiving again must leave the archives unchanged
        archive_landed(*_lines(spark, folder), archive)
    return list_archives(spark, archive)


def _parsed(request_lines: DataFrame, arrival_lines: DataFrame, mode: str,
            quarantine: str | None):
    """Valid parsed lines of both feeds.

    With a quarantine the lines are parsed once into a table, from which the
    invalid ones are set aside and the outcomes are then read.
    """
    feeds = [T.enforce(T.parse_request_text(request_lines), mode), T.enforce(T.parse_arrival_text(arrival_lines), mode)]
    if quarantine is not None and mode == "quarantine":
        spark = request_lines.sparkSession
        work = scratch_dir(spark, "parsed")
        for i, feed in enumerate(feeds):
            sinks.write_partitioned(feed.withColumn("valid", F.isnull("reason")), f"{work}/{i}", "valid")
            feeds[i] = spark.read.schema(feed.schema.add("valid", "boolean")).parquet(f"{work}/{i}")
        sinks.write_table(T.set_aside(*[feed.filter("not valid") for feed in feeds]), quarantine)
        return [feed.filter("valid") for feed in feeds]
    return [feed.filter("reason is null") for feed in feeds]


def text_completions(request_lines: DataFrame, arrival_lines: DataFrame,
                     mode: str = "quarantine", quarantine: str | None = None) -> DataFrame:
    """Completed requests of the landed feeds (no expiry).

    Columns: ts, cube_id, cameras (kept list as written), required (distinct
    needed count), last_cam (last listed camera).
    """
    req, arr = _parsed(request_lines, arrival_lines, mode, quarantine)
    status = request_status(current_text_requests(req), text_presence(arr))
    return (completed_from_status(status)
            .select("ts", "cube_id", "cameras", "required", "last_cam"))


def text_deadline_outcomes(request_lines: DataFrame, arrival_lines: DataFrame,
                           ttl_minutes: int = DEFAULT_TTL_MINUTES, mode: str = "quarantine",
                           quarantine: str | None = None) -> DataFrame:
    """Outcomes of the landed feeds when frames close ``ttl_minutes`` after ts.

    A line counts only if its file landed before ``ts + ttl``.
    """
    req, arr = _parsed(request_lines, arrival_lines, mode, quarantine)
    req, arr = landed_in_time(req, ttl_minutes), landed_in_time(arr, ttl_minutes)
    return outcomes_of(current_text_requests(req), text_presence(arr)).select(*OUTCOME_COLUMNS)


def run_text_completion_job(spark: SparkSession, request_location: str, arrival_location: str,
                            output: str, quarantine: str | None = None, mode: str = "quarantine",
                            source: str = "table") -> DataFrame:
    """End-to-end job: parse both landed feeds, set bad lines aside, write completions.

    ``source`` is 'table' for parquet line tables or 'text' for folders of
    raw landed files.  Returns the written table.
    """
    req = read_feed(spark, request_location, "request_lines", source)
    arr = read_feed(spark, arrival_location, "arrival_lines", source)
    sinks.write_table(text_completions(req, arr, mode, quarantine), output)
    return spark.read.parquet(output)


def run_text_deadline_job(spark: SparkSession, request_location: str, arrival_location: str,
                          output: str, quarantine: str | None = None, mode: str = "quarantine",
                          source: str = "table",
                          ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """End-to-end deadline job: outcomes written partitioned by kind."""
    req = read_feed(spark, request_location, "request_lines", source)
    arr = read_feed(spark, arrival_location, "arrival_lines", source)
    outcomes = text_deadline_outcomes(req, arr, ttl_minutes, mode, quarantine)
    sinks.write_partitioned(outcomes, output, "kind")
    return sinks.read_partitioned(spark, output, outcomes.schema)


def text_completion_job(spark: SparkSession, folder: str) -> DataFrame:
    """The text completion job over a folder's landed-line tables."""
    out = scratch_dir(spark, "text-completion")
    return run_text_completion_job(spark, folder, folder, f"{out}/completed",
                                   quarantine=f"{out}/quarantine")


def text_deadline_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The text deadline job over a folder's landed-line tables."""
    out = scratch_dir(spark, "text-deadline")
    return run_text_deadline_job(spark, folder, folder, f"{out}/outcomes",
                                 quarantine=f"{out}/quarantine")
