"""Ordered scans (previous value, running max) that stay parallel under skew.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task. A hot channel or one busy topic partition can carry a large share of all
rows, so these helpers split each key into buckets of its ordering column
(hours of a timestamp, ranges of offsets) and scan in two levels:

1. inside each ``(key, bucket)`` group with an ordinary window, and
2. across buckets with a window over a per-bucket summary, which has one row
   per bucket rather than one per input row,

then join the carried value back on ``(key, bucket)``. The input side of that
join is already partitioned on ``(key, bucket)`` by the first window, so only
the small summary is shuffled for it. Buckets must be monotone in the order:
every row of an earlier bucket comes before every row of a later one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatstats.session import partition_by

_BUCKET = "_scan_bucket"
_CARRY = "_scan_carry"
_PART = "_scan_part"


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    bucket: Column,
    out: str,
    forward: bool,
    inclusive: bool,
) -> DataFrame:
    agg = F.max if forward else F.min
    staged = df.withColumn(_BUCKET, bucket)
    part = [*keys, _BUCKET]
    if forward:
        frame = (Window.unboundedPreceding, Window.currentRow if inclusive else -1)
        outer = (Window.unboundedPreceding, -1)
    else:
        frame = (Window.currentRow if inclusive else 1, Window.unboundedFollowing)
        outer = (1, Window.unboundedFollowing)
    inner_w = Window.partitionBy(*part).orderBy(*order).rowsBetween(*frame)
    staged = staged.withColumn(_PART, agg(value).over(inner_w))

    summary = staged.groupBy(*part).agg(agg(value).alias(_CARRY))
    outer_w = (
        Window.partitionBy(*keys) if keys else Window.partitionBy()
    ).orderBy(_BUCKET).rowsBetween(*outer)
    summary = summary.withColumn(_CARRY, agg(_CARRY).over(outer_w))

    combine = F.greatest if forward else F.least
    joined = staged.join(summary, part, "left")
    return joined.withColumn(out, combine(F.col(_PART), F.col(_CARRY))).drop(
        _BUCKET, _PART, _CARRY
    )


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    bucket: Column,
    out: str,
    inclusive: bool = False,
) -> DataFrame:
    """Largest ``value`` among earlier rows of the same key (and the row itself if inclusive)."""
    return _scan(df, keys, order, value, bucket, out, forward=True, inclusive=inclusive)


def min_after(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    bucket: Column,
    out: str,
    inclusive: bool = False,
) -> DataFrame:
    """Smallest ``value`` among later rows of the same key (and the row itself if inclusive)."""
    return _scan(df, keys, order, value, bucket, out, forward=False, inclusive=inclusive)


_SHIFT = "_scan_shift"


def previous_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    ts: str,
    within_us: int,
    out: str,
    bucket_us: int = 300_000_000,
    distinct: bool = False,
) -> DataFrame:
    """Time of the row just before each row of its key (by ``order``) when at most ``within_us`` earlier.

    ``out`` is null when the key has no earlier row that close. For a short
    look-back no carry across buckets is needed: each row also goes, as a
    look-back-only copy, into the next bucket when it lies in the last
    ``within_us`` of its own (a small share of the rows, made by one
    ``explode``, not a second scan). Then one ``lag`` inside each
    ``(key, bucket)`` group sees every row that can be close enough, and the
    copies are dropped after it. With ``distinct``, exact duplicate rows are
    removed first, inside the same partitioning, so it costs no shuffle of
    its own. Rows of a hot key are spread over its buckets; the default
    five-minute bucket keeps the copies for a look-back of seconds to a few
    percent of the rows.
    """
    if within_us >= bucket_us:
        raise ValueError("the look-back must be shorter than a bucket")
    t = F.unix_micros(F.col(ts))
    b = F.floor(t / F.lit(bucket_us))
    in_tail = (t - b * F.lit(bucket_us)) >= F.lit(bucket_us - within_us)
    shifts = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    staged = df.select("*", F.explode(shifts).alias(_SHIFT)).withColumn(_BUCKET, b + F.col(_SHIFT))
    if distinct:
        staged = partition_by(staged, *keys, _BUCKET).distinct()
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    prev = F.lag(ts).over(w)
    close = (t - F.unix_micros(prev)) <= F.lit(within_us)
    return (
        staged.withColumn(out, F.when(close, prev))
        .where(F.col(_SHIFT) == 0)
        .drop(_SHIFT, _BUCKET)
    )


def session_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    ts: str,
    gap_us: int,
    bucket: Column,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Sessions per key, closed after more than ``gap_us`` of quiet, with totals.

    Returns ``keys, session_start, session_last, rows`` and the sum of each
    column in ``sums``. A row starts a session when it is the key's first row
    or comes more than ``gap_us`` after the previous row.

    1. Inside each ``(key, bucket)`` group one ordered pass finds local
       sessions (a bucket's first row always starts one) and totals them,
       with no further shuffle.
    2. Per key, a window over the local sessions, ordered by start, merges a
       local session into the one before when it begins within ``gap_us`` of
       that one's last row. A key has at most one local session per bucket
       plus one per true session, so this window is small even when one key
       holds a large share of the rows.
    3. The merged sessions are summed on the window's partitioning.

    No step joins back to the rows, and the only shuffle of the rows is the
    one into ``(key, bucket)`` groups.
    """
    part = [*keys, _BUCKET]
    inner = Window.partitionBy(*part).orderBy(*order)
    local_prev = F.lag(ts).over(inner)
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(local_prev)
    staged = df.withColumn(_BUCKET, bucket).withColumn(
        "_local_start", F.when(local_prev.isNull() | (gap > gap_us), F.col(ts))
    )
    staged = staged.withColumn(
        "_local",
        F.max("_local_start").over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    local = staged.groupBy(*part, "_local").agg(
        F.max(ts).alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(c).alias(f"_sum_{i}") for i, c in enumerate(sums)],
    )
    by_key = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_local")
    prev_last = F.max("_last").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    merged = local.withColumn(
        "_starts",
        F.when(
            prev_last.isNull() | ((F.unix_micros("_local") - F.unix_micros(prev_last)) > gap_us),
            F.col("_local"),
        ),
    ).withColumn(
        "session_start",
        F.max("_starts").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return merged.groupBy(*keys, "session_start").agg(
        F.max("_last").alias("session_last"),
        F.sum("_rows").alias("rows"),
        *[F.sum(f"_sum_{i}").alias(c) for i, c in enumerate(sums)],
    )


def merge_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ranges of whole numbers that overlap or touch, per key, and add up their ``rows``.

    Ranges go from ``first_offset`` to ``last_offset``, both included. All
    ranges of a key are put in order by one task, so merge dense ones in parts first.
    """
    before = Window.partitionBy(*keys).orderBy("first_offset", "last_offset").rowsBetween(Window.unboundedPreceding, -1)
    up_to_here = Window.partitionBy(*keys).orderBy("first_offset", "last_offset").rowsBetween(Window.unboundedPreceding, 0)
    breaks = F.coalesce(F.col("first_offset") > F.max("last_offset").over(before) + 1, F.lit(True))
    numbered = ranges.withColumn("_break", breaks.cast("int")).withColumn("_range", F.sum("_break").over(up_to_here))
    merged = numbered.groupBy(*keys, "_range").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("rows").alias("rows"),
    )
    return merged.drop("_range")


def minute_bucket(ts: str | Column, minutes: int) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(minutes * 60_000_000))


def hour_bucket(ts: str | Column) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(3_600_000_000))


def day_bucket(ts: str | Column) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(86_400_000_000))


HOUR_US = 3_600_000_000


def hour_index(ts: str | Column) -> Column:
    """Whole hours since the epoch."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(HOUR_US))


def covered_hours(valid_from: str, valid_to: str, last_hour: int) -> Column:
    """Hour indexes a half-open span ``[valid_from, valid_to)`` touches.

    A span still open (null ``valid_to``) runs up to ``last_hour``; rows later
    than that probe ``last_hour`` itself (``least(hour_index(ts), last_hour)``),
    so an open span is found for them without listing unbounded hours.
    """
    last_covered = F.coalesce(
        hour_index(F.col(valid_to) - F.expr("INTERVAL 1 MICROSECOND")), F.lit(last_hour)
    )
    return F.sequence(hour_index(valid_from), last_covered)


def last_change_hour(spans: DataFrame, valid_from: str = "valid_from", valid_to: str = "valid_to"):
    """Hour index of the latest span boundary, or None for no spans (one scalar aggregate)."""
    latest = F.max(F.greatest(F.col(valid_from), F.coalesce(F.col(valid_to), F.col(valid_from))))
    return spans.agg(hour_index(latest).alias("h")).first()["h"]
