"""Timestamps passed between Spark and the Python driver as epoch microseconds.

Collected timestamps arrive as naive wall-clock datetimes in the Python
process's time zone, and a wall-clock time in a daylight-saving fall-back hour
is ambiguous; whole microseconds since the epoch are not. ``micros_lit`` turns
them back into a timestamp literal that Spark still pushes into scans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_micros(ts: str | Column) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def utc_day(ts: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(as_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The start of a timestamp's UTC hour."""
    micros = as_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_text(ts: str | Column) -> Column:
    """A timestamp as ``2026-11-02T10:00:00.000000Z``."""
    rest = F.pmod(as_micros(ts), F.lit(86_400_000_000))
    parts = [
        F.floor(rest / 3_600_000_000),
        F.floor(rest / 60_000_000) % 60,
        F.floor(rest / 1_000_000) % 60,
        rest % 1_000_000,
    ]
    return F.format_string("%sT%02d:%02d:%02d.%06dZ", utc_day(ts).cast("string"), *parts)


def micros_lit(us: int) -> Column:
    return F.timestamp_micros(F.lit(us))
