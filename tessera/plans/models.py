"""Sketch, graph and model queries over the typed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.balance import tile_balance, tile_sketches
from tessera.operators.disorder import daily_disorder, suggested_delays
from tessera.operators.failures import failure_groups, repair_plan
from tessera.operators.graph import rig_components as rigs
from tessera.operators.joint_misses import joint_misses
from tessera.operators.models import completion_probability, delay_profile
from tessera.operators.sketches import delay_quantiles, heavy_hitters
from tessera.session import scratch_dir
from tessera.sources.feeds import read_arrivals, read_requests
from tessera.sources.sinks import write_table


def approx_hot_cameras(spark: SparkSession, folder: str) -> DataFrame:
    """Cameras holding at least 1% of arrival rows (skew candidates for salting)."""
    return heavy_hitters(read_arrivals(spark, folder), "cam_id", share=0.01)


def arrival_delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 delivery delay per camera."""
    return delay_quantiles(read_arrivals(spark, folder))


def rig_components(spark: SparkSession, folder: str) -> DataFrame:
    """Independent rigs: connected components of cubes sharing non-hub cameras."""
    return rigs(read_requests(spark, folder))


def completion_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each request of the last two days completes in time."""
    return completion_probability(read_requests(spark, folder), read_arrivals(spark, folder))


def arrival_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera and hour of day: delay percentiles, suggested deadline and alert level."""
    return delay_profile(read_arrivals(spark, folder))


def camera_failure_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cameras that fail in the same frames, which points at a cable, switch or site they share."""
    return failure_groups(read_requests(spark, folder), read_arrivals(spark, folder))


def co_missing_camera_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of cameras missed together in five frames or more, with the overlap of their missed frames."""
    return joint_misses(read_requests(spark, folder), read_arrivals(spark, folder))


def camera_repair_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 cameras whose repair would have completed the most requests, in order."""
    return repair_plan(read_requests(spark, folder), read_arrivals(spark, folder))


def suggested_stream_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and day, how long a stream should wait for rows out of order, from stored daily sketches."""
    daily, table = daily_disorder(read_requests(spark, folder), read_arrivals(spark, folder)), scratch_dir(spark, "disorder")
    write_table(daily, table)
    return suggested_delays(spark.read.schema(daily.schema).parquet(table))


def hourly_tile_balance_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated missing and unrequested tiles per hour of frame time, from stored hourly sketches."""
    hours, table = tile_sketches(read_requests(spark, folder), read_arrivals(spark, folder)), scratch_dir(spark, "tiles")
    write_table(hours, table)
    return tile_balance(spark.read.schema(hours.schema).parquet(table))
