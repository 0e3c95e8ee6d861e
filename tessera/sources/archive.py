"""Archives of landed text: every line as it landed, one compressed file per feed and hour.

Once an archive is listed with its digest, the landing folders of its hour can be emptied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import hour_of
from tessera.sources import text as T
from tessera.sources.compaction import HOUR_FORMAT
from tessera.streaming.sources import path_exists


def archive_feed(lines: DataFrame, folder: str) -> None:
    """Write landed lines to ``folder``, one gzip file per hour of landing that it does not hold yet.

    A file has all lines of its hour, invalid ones too, by landing time, path and
    line number.  An hour that is archived is never written again, so hours
    should be over before they are archived.  After a run that stopped half-way,
    the next one adds the hours that are missing.
    """
    spark = lines.sparkSession
    hourly = lines.withColumn("hour", F.date_format(hour_of("landed_at"), HOUR_FORMAT).cast("bigint"))
    if path_exists(spark, folder):
        # lists the files; their content is not read
        place = F.regexp_extract("path", r"/hour=([0-9]+)/[^/]*$", 1).cast("bigint")
        held = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
                .select(place.alias("hour")).distinct())
        hourly = hourly.join(held, "hour", "left_anti")
    # an hour is one file, so one task sorts it (and spills) and no other hour waits for it
    (hourly.repartition("hour").sortWithinPartitions("hour", "landed_at", "path", "line_no")
     .select("line", "hour").write.mode("append").partitionBy("hour")
     .option("compression", "gzip").option("maxRecordsPerFile", 0).text(folder))


def archive_landed(request_lines: DataFrame, arrival_lines: DataFrame, archive: str) -> None:
    """Archive the landed lines of both feeds (see :func:`archive_feed`)."""
    archive_feed(request_lines, f"{archive}/request")
    archive_feed(arrival_lines, f"{archive}/arrival")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines, valid lines and digest of each archive, whose lines follow each other in order."""
    def row():
        return pa.RecordBatch.from_pylist([{"path": path, "feed": feed, "lines": lines, "valid": valid,
                                            "sha256": digest.hexdigest()}])

    path = None
    for batch in batches:
        for next_path, next_feed, line, is_valid in zip(*(column.to_pylist() for column in batch.columns)):
            if next_path != path:
                if path is not None:
                    yield row()
                path, feed, lines, valid, digest = next_path, next_feed, 0, 0, hashlib.sha256()
            digest.update(line.encode() + b"\n")
            lines += 1
            valid += is_valid
    if path is not None:
        yield row()


def list_archives(spark: SparkSession, archive: str) -> DataFrame:
    """What the archives hold, as read back: feed, hour, lines, valid, sha256.

    ``sha256`` is the digest of the uncompressed file.  Lines are hashed as they
    stream by, so an archive may be larger than memory.
    """
    lines = T.classified(*[T.read_landed_files(spark, f"{archive}/{feed}") for feed in ("request", "arrival")])
    hour = F.to_timestamp(F.regexp_extract("path", r"/hour=([0-9]+)/[^/]*$", 1), HOUR_FORMAT)
    return (lines.repartition("path").sortWithinPartitions("path", "line_no")
            .select("path", "feed", "line", F.isnull("reason").alias("valid"))
            .mapInArrow(_digests, "path string, feed string, lines bigint, valid bigint, sha256 string")
            .select("feed", hour.alias("hour"), "lines", "valid", "sha256"))
