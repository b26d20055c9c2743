"""Column builders for calendar parts, durations, fares and speeds.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
Callers must run with the session time zone pinned to UTC (``tripflow.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column, fmt: str | None = None) -> Column:
    """A timestamp from text or a timestamp; malformed text gives NULL instead of failing."""
    c = _col(c)
    if fmt is None:
        return F.try_to_timestamp(c.cast("string"))
    return F.try_to_timestamp(c.cast("string"), F.lit(fmt))


def year_start(year: int) -> Column:
    """First instant of a calendar year, as a timestamp literal."""
    return F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp")


def in_year(ts: str | Column, year: int) -> Column:
    """``ts`` falls in ``year``, written as a range so Parquet row groups can be skipped."""
    ts = _col(ts)
    return (ts >= year_start(year)) & (ts < year_start(year + 1))


def calendar_parts(ts: str | Column, prefix: str) -> dict[str, Column]:
    """Year, month, date text, weekday label, hour and minute of a timestamp."""
    ts = _col(ts)
    return {
        f"{prefix}_year": F.year(ts),
        f"{prefix}_month": F.month(ts),
        f"{prefix}_date": date_label(ts),
        f"{prefix}_day": weekday_label(ts),
        f"{prefix}_hour": F.hour(ts),
        f"{prefix}_minute": F.minute(ts),
    }


def date_label(ts: str | Column) -> Column:
    """Date as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def weekday_label(ts: str | Column) -> Column:
    """Weekday as ``Mon`` to ``Sun``."""
    return F.date_format(_col(ts), "EEE")


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Clock seconds from ``start`` to ``end``; negative when the end comes first."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def duration_minutes(seconds: str | Column) -> Column:
    """Seconds over 60, halves rounded away from zero, as a double (30 s gives 1 minute)."""
    return F.round(_col(seconds).cast("double") / F.lit(60.0))


def trip_minutes(start: str | Column, end: str | Column) -> Column:
    """Rounded trip minutes between two timestamps."""
    return duration_minutes(duration_seconds(start, end))


def repair_sign(c: str | Column) -> Column:
    """Absolute value: a negative charge is taken as a sign typo.  NULL stays NULL."""
    return F.abs(_col(c))


def metered_fare(miles: str | Column, base: float = 2.5, step: float = 0.2, rate: float = 0.5) -> Column:
    """Standard metered fare for a distance: ``base + floor(miles / step) * rate``.

    Computed in binary doubles on purpose: 40.4 / 0.2 is just below 202, so 40.4 miles
    gives 103.0.
    """
    return F.lit(base) + F.floor(_col(miles) / F.lit(step)) * F.lit(rate)


def average_velocity(miles: str | Column, minutes: str | Column) -> Column:
    """Miles per hour from a distance and rounded minutes; NULL when minutes is 0."""
    return F.try_divide(_col(miles), _col(minutes) / F.lit(60.0))


def doubtful_flag(mph: str | Column, low: float = 3.0, high: float = 100.0) -> Column:
    """1 when the speed is below ``low`` or above ``high``, else 0 (NULL gives 0)."""
    mph = _col(mph)
    return F.when((mph < F.lit(low)) | (mph > F.lit(high)), F.lit(1)).otherwise(F.lit(0))
