"""Audit and service-level queries over the typed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import audit as A
from tessera.operators import causes
from tessera.operators import service as S
from tessera.sources.feeds import read_arrivals, read_requests


def _feeds(spark: SparkSession, folder: str):
    return read_requests(spark, folder), read_arrivals(spark, folder)


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of either feed delivered 25 minutes or more after their frame time."""
    return A.late_rows(*_feeds(spark, folder))


def duplicate_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Tiles delivered more than once under different sequence numbers."""
    return A.duplicate_arrivals(read_arrivals(spark, folder))


def replayed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """At-least-once audit: sequence numbers delivered more than once."""
    return A.replayed_rows(*_feeds(spark, folder))


def resent_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests re-sent for the same frame and cube, with camera-set changes."""
    return A.resent_requests(read_requests(spark, folder))


def id_variant_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival ids that match a requested id only after normalisation."""
    return A.id_variant_suspects(*_feeds(spark, folder))


def hot_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Top 50 frames by rows across both feeds."""
    return A.hot_frames(*_feeds(spark, folder))


def feed_disorder_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time disorder of each feed in delivery order."""
    return A.feed_disorder_profile(*_feeds(spark, folder))


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a deadline stream would drop, per feed and hour of frame time."""
    return A.stream_late_rows(*_feeds(spark, folder))


def frame_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per frame outcome counts under the 25-minute deadline."""
    return S.frame_completeness(*_feeds(spark, folder))


def hourly_completion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Completion share per hour of frame time under the 25-minute deadline."""
    return S.hourly_completion_rate(*_feeds(spark, folder))


def cube_completion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Completion share per cube under the 25-minute deadline."""
    return S.cube_completion_rate(*_feeds(spark, folder))


def camera_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera delivery record: on time, late, never, unrequested."""
    return S.camera_reliability(*_feeds(spark, folder))


def top_missing_cameras(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 cameras by frames missed under the deadline."""
    return S.top_missing_cameras(*_feeds(spark, folder))


def completion_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long after the frame and the request each completion happened."""
    return S.completion_latency(*_feeds(spark, folder))


def request_arrival_order(spark: SparkSession, folder: str) -> DataFrame:
    """Needed cameras of each completed request in first-arrival order."""
    return S.request_arrival_order(*_feeds(spark, folder))


def deadline_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Completions under deadlines of 1, 5, 25 and 60 minutes and none."""
    return S.deadline_sensitivity(*_feeds(spark, folder))


def camera_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera: cubes and frames that needed it, largest waiting list."""
    return S.camera_fanout(read_requests(spark, folder))


def shared_camera_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frame and camera pairs needed by more than one cube."""
    return S.shared_camera_frames(*_feeds(spark, folder))


def camera_outage_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more consecutive needed frames a camera missed."""
    return S.camera_outage_runs(*_feeds(spark, folder))


def cube_capture_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Capture sessions per cube with their completion share."""
    return S.cube_capture_sessions(*_feeds(spark, folder))


def late_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose outcome changes once late rows are admitted."""
    return S.late_reconciliation(*_feeds(spark, folder))


def camera_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    """Which cameras hold requests up, or alone keep them from completing in time."""
    return S.camera_bottlenecks(*_feeds(spark, folder))


def frame_state_load(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that the deadline job holds minute by minute, to size its state store."""
    return S.frame_state_load(*_feeds(spark, folder))


def missing_tile_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Every tile missing at its deadline with its cause, to tell repairable losses from real ones."""
    return causes.missing_tile_causes(*_feeds(spark, folder))
