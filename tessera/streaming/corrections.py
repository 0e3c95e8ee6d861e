"""Corrections to reported frames: late rows are admitted after all, and what they change is published.

A deadline job drops rows that reach a frame after it closed.  This job takes
them.  When a batch brings late rows, the outcomes of their frames are worked
out without and with them, and the difference is written as signed rows: -1 takes
back an outcome that was told, +1 tells a new one.  Reports stay as they are.
Reports plus corrections equal the outcomes over all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.columns import DEFAULT_TTL_MINUTES
from tessera.operators.dealing import by_frame
from tessera.operators.reports import outcomes_of
from tessera.sources.sinks import committed, committed_attempt, read_committed, write_attempt
from tessera.streaming.clock import MARKED_SCHEMA, batch_folder, mark_batch
from tessera.streaming.frames import arrived_cameras, final_requests
from tessera.streaming.history import add_batch, touched_frames
from tessera.streaming.sources import FEEDS, run_bounded, stream_arrivals, stream_requests, tag_feeds

CORRECTION_SCHEMA = T.StructType([
    T.StructField("change", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("cube_id", T.StringType()),
    T.StructField("cam_id", T.StringType()),
    T.StructField("remaining", T.LongType()),
])


def net_changes(changes: DataFrame) -> DataFrame:
    """Signed rows added up; those that cancel out are gone."""
    outcome = [c for c in CORRECTION_SCHEMA.fieldNames() if c != "change"]
    return (changes.groupBy(*outcome).agg(F.sum("change").cast("int").alias("change")).filter("change != 0")
            .select(*CORRECTION_SCHEMA.fieldNames()))


def outcome_changes(rows: DataFrame, known: Column) -> DataFrame:
    """What changes in the outcomes when the other ``rows`` join those that were ``known``."""
    def told(dealt: DataFrame) -> DataFrame:
        # both states of a frame are told side by side, so each row travels once
        signs = F.when(known, F.array(F.lit(-1), F.lit(1))).otherwise(F.array(F.lit(1)))
        both = dealt.select("*", F.explode(signs).alias("change"))
        return net_changes(outcomes_of(final_requests(both, "change"), arrived_cameras(both, "change"), "change"))

    return by_frame(rows, told)


def correct_batch(batch: DataFrame, batch_id: int, workdir: str, ttl_minutes: int) -> None:
    """Write the corrections that one micro-batch brings (the ``foreachBatch`` body)."""
    spark, target = batch.sparkSession, f"{workdir}/corrections/batch_id={batch_id:012d}"
    marked = f"{workdir}/marked"
    mark_batch(batch, batch_id, marked, FEEDS, ttl_minutes)
    if committed(spark, target):
        return
    rows = spark.read.schema(MARKED_SCHEMA).parquet(committed_attempt(spark, batch_folder(marked, "rows", batch_id)))
    add_batch(rows, batch_id, marked)
    touched = touched_frames(spark, marked, rows.filter("late"), MARKED_SCHEMA)
    write_attempt(outcome_changes(touched, ~F.col("late") | (F.col("batch") < batch_id)), target)


def start_corrections(rows: DataFrame, workdir: str, ttl_minutes: int = DEFAULT_TTL_MINUTES,
                      available_now: bool = True) -> StreamingQuery:
    """Start the job over a stream in the feed-row layout; corrections go to ``workdir/corrections``."""
    writer = (rows.writeStream.foreachBatch(lambda batch, i: correct_batch(batch, i, workdir, ttl_minutes))
              .option("checkpointLocation", f"{workdir}/_checkpoints/corrections"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_correction_job(spark: SparkSession, request_location: str, arrival_location: str, workdir: str,
                       ttl_minutes: int = DEFAULT_TTL_MINUTES, max_files_per_trigger: int | None = None) -> None:
    """Take what has landed of both feeds; call again with the same ``workdir`` to go on."""
    run_bounded(start_corrections(tag_feeds(stream_requests(spark, request_location, max_files_per_trigger),
                                            stream_arrivals(spark, arrival_location, max_files_per_trigger)),
                                  workdir, ttl_minutes))


def read_corrections(spark: SparkSession, workdir: str) -> DataFrame:
    """All corrections so far, netted: an outcome corrected twice shows only the difference."""
    return net_changes(read_committed(spark, f"{workdir}/corrections", CORRECTION_SCHEMA))
