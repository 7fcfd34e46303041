"""Helpers for timestamp arithmetic in integer microseconds and for UTC hour bucketing."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, make_interval

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, not local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def utc_or_now(as_of: datetime | None) -> datetime:
    """Return ``as_of`` in UTC, defaulting to the current time."""
    return to_utc(as_of) if as_of else datetime.now(UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def current_hour(as_of: datetime) -> datetime:
    """Truncate ``as_of`` to the start of its UTC hour. All earlier hours are closed."""
    return to_utc(as_of).replace(minute=0, second=0, microsecond=0)


def floor_time(column: str, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step`` since the epoch."""
    epoch_micros = f"unix_micros({column})"
    return expr(
        f"timestamp_micros({epoch_micros} - pmod({epoch_micros}, {to_micros(step)}))"
    )


def ts_hour() -> Column:
    """Return ``ts`` truncated to the UTC hour, aliased as ``ts_hour``."""
    return floor_time("ts", HOUR).alias("ts_hour")


def elapsed_micros(start: str, end: str) -> Column:
    """Return the microseconds elapsed between two timestamp columns."""
    return expr(f"unix_micros({end}) - unix_micros({start})")


def in_period(start: datetime, end: datetime) -> Column:
    """Check whether ``ts`` is in the half-open interval ``[start, end)``."""
    return (col("ts") >= to_utc(start)) & (col("ts") < to_utc(end))


def day_range_filter(days: Iterable[date], max_periods: int = 32) -> Column:
    """Build a ``ts`` filter covering the given days, using range predicates for data skipping.

    If more than ``max_periods`` ranges would be needed, only the largest gaps are excluded, so the
    filter may match additional days.
    """
    days = sorted(days)
    if not days:
        return lit(False)
    gaps = [(before, after) for before, after in pairwise(days) if after - before > DAY]
    gaps = sorted(nlargest(max_periods - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    starts = [days[0], *(gap[1] for gap in gaps)]
    ends = [*(gap[0] for gap in gaps), days[-1]]
    return expr(
        " OR ".join(
            f"ts BETWEEN TIMESTAMP '{start} 00:00:00Z' AND TIMESTAMP '{end} 23:59:59.999999Z'"
            for start, end in zip(starts, ends, strict=True)
        )
    )


def clock_skew_within(tolerance: timedelta) -> Column:
    """Check whether ``ts`` is within ``tolerance`` of ``received_at`` in either direction."""
    return F.abs(elapsed_micros("ts", "received_at")) <= to_micros(tolerance)


def session_gap(microseconds: Column) -> Column:
    """Convert a duration in microseconds to the interval type that ``session_window`` expects."""
    return make_interval(secs=microseconds.cast("decimal(18,0)") * expr("0.000001"))
