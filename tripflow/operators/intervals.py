"""How many intervals are open at once, hour by hour, without comparing them with each other.

Every interval is one step up at its start and one step down at its end.  Steps at the same
moment are added up first, so what is sorted are distinct moments, not intervals.  Running counts
are taken minute by minute, each minute starting from the sum of all steps before it, so no task
sorts more than one minute's moments, and one short table of minutes carries the counts on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000  # microseconds
_MINUTE = 60_000_000


def _running(total: str, order: str, *within: str) -> Column:
    """The running sum of ``total`` in ``order``, up to and including each row."""
    rows = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(total).over(rows)


def open_by_hour(intervals: DataFrame, start: Column, end: Column, first: Column, last: Column) -> DataFrame:
    """For each clock hour from ``first`` (included) to ``last`` (excluded): ``hour_start, peak``,
    the most intervals open at any one moment, and ``mean``, the time all intervals are open in
    the hour, in hours.

    An interval is open from its ``start`` up to, but not at, its ``end``.  Hours without any step
    have rows, too.  Intervals may reach beyond ``first`` and ``last`` and may span many hours;
    those that end at or before their start, or have no start or end, are never open."""
    opened, closed = F.unix_micros(F.greatest(start, first)), F.unix_micros(F.least(end, last))
    steps = F.array(F.struct(opened.alias("at"), F.lit(1).alias("step")), F.struct(closed.alias("at"), F.lit(-1).alias("step")))
    real = start.isNotNull() & end.isNotNull() & (start < end) & (end > first) & (start < last)
    moments = intervals.where(real).select(F.inline(steps))
    # A step of nothing at each hour's start makes the count at that moment count, too.
    hours = F.sequence(F.unix_micros(first), F.unix_micros(last) - 1, F.lit(_HOUR))
    grid = intervals.sparkSession.range(1).select(F.explode(hours).alias("at"), F.lit(0).alias("step"))
    moments = moments.unionAll(grid).groupBy("at").agg(F.sum("step").alias("step"))
    moments = moments.where(F.col("at") < F.unix_micros(last)).withColumn("minute", F.floor(F.col("at") / _MINUTE))

    minutes = moments.groupBy("minute").agg(F.sum("step").alias("step"))
    # One row a minute at most: half a million rows a year, whatever the number of intervals.
    before = minutes.select("minute", (_running("step", "minute") - F.col("step")).alias("before"))
    counted = moments.withColumn("inside", _running("step", "at", "minute")).join(before, "minute")
    hour = F.floor(F.col("at") / _HOUR)
    # What a step adds to the time spent open within its hour reaches to the hour's end.
    rest = F.col("step").cast("decimal(20,0)") * ((hour + 1) * _HOUR - F.col("at"))
    by_hour = counted.groupBy(hour.alias("hour")).agg(
        F.max(F.col("before") + F.col("inside")).alias("peak"),
        F.min_by("before", "at").alias("carried"),
        F.sum(rest).alias("rest"),
    )
    return by_hour.select(
        F.timestamp_micros(F.col("hour") * _HOUR).alias("hour_start"),
        "peak",
        (F.col("carried") + F.col("rest").cast("double") / _HOUR).alias("mean"),
    )
