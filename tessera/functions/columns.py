"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Frame retention: a frame closes 25 minutes of event time after ``ts``.
DEFAULT_TTL_MINUTES = 25


def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def needed_cameras(cameras="cameras") -> Column:
    """Distinct non-null listed cameras, first-listed order; empty for a null list."""
    return F.coalesce(F.array_distinct(F.filter(col(cameras), lambda x: x.isNotNull())),
                      empty_strings())


def last_listed_camera(cameras="cameras") -> Column:
    """The last non-null element of a camera list (null when there is none)."""
    kept = F.filter(col(cameras), lambda x: x.isNotNull())
    return F.when(F.size(kept) > 0, F.element_at(kept, -1))


def deadline(ts="ts", minutes: int = DEFAULT_TTL_MINUTES) -> Column:
    """Frame close time: ``ts`` plus the retention."""
    return col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(minutes)))


def in_time(arrived_at="arrived_at", ts="ts", minutes: int | None = DEFAULT_TTL_MINUTES) -> Column:
    """True for rows delivered before their frame closed (always true without a ttl)."""
    if minutes is None:
        return F.lit(True)
    return col(arrived_at) < deadline(ts, minutes)


def whole_seconds_between(later, earlier) -> Column:
    """``later - earlier`` in whole seconds, rounded down."""
    micros = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def whole_millis_between(later, earlier) -> Column:
    """``later - earlier`` in whole milliseconds, rounded down."""
    micros = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return F.floor(micros / F.lit(1_000)).cast("bigint")


def hour_of(ts="ts") -> Column:
    """Frame time truncated to the hour (UTC session)."""
    return F.date_trunc("hour", col(ts))


def sorted_strings(c) -> Column:
    """Sort an array of strings ascending by code point (Spark compares UTF-8 bytes)."""
    return F.array_sort(col(c))
