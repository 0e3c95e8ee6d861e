"""Durable sinks.  Writers never delete: outputs are new paths or appended attempts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str) -> None:
    """Write a parquet table to a new ``path`` (fails if it exists)."""
    df.write.mode("errorifexists").parquet(path)


def write_partitioned(df: DataFrame, path: str, by: str = "kind") -> None:
    """Write a new parquet table at ``path`` partitioned by ``by`` (one folder per kind)."""
    df.write.mode("errorifexists").partitionBy(by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table of ``schema`` written by :func:`write_partitioned`; it may have no rows and so no files."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _completed(spark: SparkSession, folder: str) -> list[str]:
    """Write attempts that match the glob ``folder`` and completed (have a ``_SUCCESS`` marker)."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(found.getPath().getParent().toString() for found in fs.globStatus(pattern) or [])


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The completed write attempt under ``folder`` that readers take, if there is one."""
    done = _completed(spark, f"{folder}/attempt=*")
    return done[0] if done else None


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether some write attempt under ``folder`` completed."""
    return committed_attempt(spark, folder) is not None


def last_batch(spark: SparkSession, folder: str) -> int:
    """Number of the last batch that was committed under ``folder``; -1 if there is none."""
    numbers = [int(path.split("/batch_id=")[-1].split("/")[0]) for path in _completed(spark, attempts(folder))]
    return max(numbers, default=-1)


def write_attempt(df: DataFrame, folder: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new attempt folder under ``folder``; return its path.

    A retried micro-batch or merge writes a fresh attempt next to an
    unfinished one instead of replacing it; readers and downstream operators
    are idempotent to the copies.  Positions and paths repeat most of their
    characters, which zstd stores in about half the space of the default codec.
    """
    path = f"{folder}/attempt={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to a new folder under ``folder`` and read back, so that it is worked out once."""
    return df.sparkSession.read.schema(df.schema).parquet(write_attempt(df, folder))


def attempts(folder: str) -> str:
    """Glob of the attempt folders under every batch folder of ``folder``."""
    return f"{folder}/batch_id=*/attempt=*"


def read_committed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """One completed attempt of every batch under ``folder``.

    An attempt that was stopped while it committed has files but no
    ``_SUCCESS`` marker; the retry wrote the same rows again.
    """
    one_per_batch = {path.rsplit("/", 1)[0]: path for path in reversed(_completed(spark, attempts(folder)))}
    if not one_per_batch:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", folder).parquet(*one_per_batch.values())
            .select(*schema.fieldNames()))
