"""Row filters and column reshaping used by the cleaning job and the reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import trip_columns as tc
from tripflow.operators.rules import DEFAULT_RULES, DROPOFF, PICKUP, CleaningRules


def require_not_null(df: DataFrame, col: str = "VendorID") -> DataFrame:
    """Drop rows where ``col`` is NULL."""
    return df.where(F.col(col).isNotNull())


def dropoff_year_filter(df: DataFrame, year: int = 2020, col: str = DROPOFF) -> DataFrame:
    """Add ``do_year`` and keep trips that ended in ``year``.

    The year test is a timestamp range, which reaches the Parquet scan as pushed filters;
    ``year(ts) = y`` would not.
    """
    return df.where(tc.in_year(col, year)).withColumn("do_year", F.year(col))


def pickup_year_filter(df: DataFrame, year: int = 2020, col: str = PICKUP) -> DataFrame:
    """Keep trips that started in ``year``."""
    return df.where(tc.in_year(col, year))


def min_fare_filter(df: DataFrame, minimum: float = 2.5, col: str = "fare_amount") -> DataFrame:
    """Keep rows whose fare is at least ``minimum`` (apply after sign repair)."""
    return df.where(F.col(col) >= F.lit(minimum))


def positive_distance_filter(df: DataFrame, col: str = "trip_distance") -> DataFrame:
    """Keep rows with a positive distance."""
    return df.where(F.col(col) > F.lit(0.0))


def underpriced_trips(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips over the long-trip threshold charged below the metered fare for their distance.

    Expects sign-repaired fares.  Returns the three columns the exclusion joins on.
    """
    fare = F.col("fare_amount")
    cond = (
        (fare > F.lit(0.0))
        & (F.col("trip_distance") > F.lit(rules.long_trip_miles))
        & (fare < rules.expected_fare())
    )
    return df.where(cond).select("trip_distance", "fare_amount", "total_amount")


def passenger_range_filter(df: DataFrame, low: int = 1, high: int = 4) -> DataFrame:
    """Keep rows with ``low <= passenger_count <= high``; NULL counts are dropped."""
    return df.where(F.col("passenger_count").between(low, high))


def min_duration_filter(df: DataFrame, minutes: float = 1.0, col: str = "trip_dur_minute") -> DataFrame:
    """Keep rows whose rounded duration is at least ``minutes``."""
    return df.where(F.col(col) >= F.lit(minutes))


def pickup_date_range(df: DataFrame, start: str | None, end: str | None, col: str = PICKUP) -> DataFrame:
    """Keep trips picked up from ``start`` to ``end`` (``yyyy-MM-dd``), both days included.

    The test is a range of the pickup time itself, which reaches the Parquet scan.  A missing
    bound leaves that side open.
    """
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col(col) < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp"))
    return df


def project_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Select and order columns."""
    return df.select(*list(cols))


def reshape_columns(
    df: DataFrame,
    add: Mapping[str, Column] | None = None,
    drop: Iterable[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add or replace columns, then drop, then rename, as one projection."""
    if add:
        df = df.withColumns(dict(add))
    drop = list(drop)
    if drop:
        df = df.drop(*drop)
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    return df
