"""Grouped aggregates over the clean trip table, and the orderings the dashboard shows.

Every aggregate is a built-in Spark aggregate, planned as a partial aggregation in each
task followed by a final one after the shuffle, so a hot key (a busy month or zone) is
combined map-side before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.sources.code_tables import WEEKDAYS

HOURS = list(range(24))
HOUR_COLUMNS = [f"h{h:02d}" for h in HOURS]


def income_of(col: str = "total_amount") -> Column:
    """Sum of the non-NULL totals, 0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0.0)).cast("double")


def day_hour_counts(df: DataFrame) -> DataFrame:
    """Trips per pickup weekday and hour, as ``pu_count``; absent pairs have no row."""
    return df.groupBy("pu_day", "pu_hour").agg(F.count("pu_hour").alias("pu_count"))


def day_hour_pivot(df: DataFrame) -> DataFrame:
    """One row per weekday present and one column per hour ``h00`` to ``h23``.

    A cell with no trips is NULL, not 0.  The 24 hours are fixed, so the schema never
    depends on the data and no extra job is needed to discover pivot values.
    """
    cells = [
        F.sum(F.when(F.col("pu_hour") == F.lit(h), F.lit(1))).cast("bigint").alias(name)
        for h, name in zip(HOURS, HOUR_COLUMNS)
    ]
    return df.groupBy("pu_day").agg(*cells)


def weekday_table(spark: SparkSession) -> DataFrame:
    """``(day_order, pu_day)`` for Monday (1) to Sunday (7)."""
    rows = [
        F.struct(F.lit(i + 1).alias("day_order"), F.lit(d).alias("pu_day"))
        for i, d in enumerate(WEEKDAYS)
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def weekday_reindex(df: DataFrame) -> DataFrame:
    """Rows Monday to Sunday with ``day_order``; an absent weekday becomes a row of NULLs.

    Both sides hold at most seven rows.
    """
    days = weekday_table(df.sparkSession)
    out = days.join(df, "pu_day", "left")
    cols = ["day_order", "pu_day"] + [c for c in df.columns if c != "pu_day"]
    return out.select(*cols).orderBy("day_order")


def monthly_income(df: DataFrame) -> DataFrame:
    """Per ``pu_month``: orders with a total (``num_orders``) and their ``income``."""
    return df.groupBy("pu_month").agg(
        F.count("total_amount").alias("num_orders"), income_of().alias("income")
    )


def monthly_orders(df: DataFrame) -> DataFrame:
    """Trips per ``pu_month`` as ``order_per_month``, NULL totals included."""
    return df.groupBy("pu_month").agg(F.count("pu_month").alias("order_per_month"))


def orders_and_income(df: DataFrame, *keys: str) -> DataFrame:
    """Trips, orders with a total and income per key."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("total_amount").alias("num_orders"),
        income_of().alias("income"),
    )


def distance_duration_max(df: DataFrame) -> DataFrame:
    """Largest distance and largest rounded duration (NULL on an empty table)."""
    return df.agg(
        F.max("trip_distance").alias("max_trip_distance"),
        F.max("trip_dur_minute").alias("max_trip_dur_minute"),
    )


def payment_counts(df: DataFrame) -> DataFrame:
    """Trips per payment label with ``position`` by label descending, 1 first.

    The window has no partition, but it runs over the aggregate, whose size is bounded by
    the six payment labels.
    """
    counts = df.groupBy("payment").agg(F.count(F.lit(1)).alias("count"))
    w = Window.orderBy(F.col("payment").desc())
    return counts.select(
        F.row_number().over(w).cast("int").alias("position"), "payment", "count"
    )


def sort_by_key(df: DataFrame, keys: list[str], ascending: bool = True) -> DataFrame:
    """Order rows by their group keys."""
    cols = [F.col(k).asc() if ascending else F.col(k).desc() for k in keys]
    return df.orderBy(*cols)


def exact_quantiles(value: str, probs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> list[Column]:
    """For each p, the smallest value v with at least p of the values <= v.

    Spark keeps a count per distinct value, so memory follows the number of distinct
    values rather than rows.
    """
    return [
        F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {value})").cast(T.DoubleType())
        for p in probs
    ]


def approx_quantiles(
    value: str, probs: tuple[float, ...] = (0.25, 0.5, 0.75), accuracy: int = 10_000
) -> Column:
    """Approximate quantiles as an array; rank error at most ``n / accuracy``."""
    return F.percentile_approx(F.col(value), list(probs), accuracy)
