"""Rows with an identity of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_dir


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``row_id`` (bigint, unique) and ``row`` (all columns) of every row of ``docs``.

    Document ids can be missing or repeated.  Row ids are written once, so they
    stay the same however often the table is read.
    """
    path = scratch_dir(docs.sparkSession, "rows")
    (docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row"))
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path)
