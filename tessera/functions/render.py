"""Rendering of outcome rows as text records for log or console sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_utc(ts="ts") -> Column:
    """ISO 8601 UTC text with seconds and a ``Z`` (the session zone is UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def json_record(*fields: str, ts_field: str = "ts") -> Column:
    """A JSON object of ``fields``; ``ts_field`` is written as ISO 8601 UTC text."""
    parts = [iso_utc(f).alias(f) if f == ts_field else F.col(f) for f in fields]
    return F.to_json(F.struct(*parts))
