"""How far the values of each batch lie from those of all batches before it.

Batches are reduced to counts per distinct value.  These counts can be kept, so a new batch only
adds its own.  Running shares are then taken in slices of the values, each starting from the sums of
the slices before it, so no task sorts all values of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.profiling import SLICES


def value_counts_by_batch(rows: DataFrame, batch: str, columns: list[str]) -> DataFrame:
    """``<batch>, column_name, value, rows``: how often each batch has each value of the numeric
    ``columns``, NULL included."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    return rows.select(batch, F.inline(values)).groupBy(batch, "column_name", "value").agg(F.count("*").alias("rows"))


def value_drift(counts: DataFrame, batch: str) -> DataFrame:
    """``<batch>, column_name, rows, nulls, shift`` from the counts of ``value_counts_by_batch``.

    ``shift`` is the largest difference, over all numbers x, between the batch's share of values up to
    x and that of all earlier batches together: 0 for equal distributions, 1 for values that don't
    overlap.  It is NULL where either side has no values, as in the first batch.  Batches follow
    each other by name."""
    sizes = counts.groupBy(batch, "column_name").agg(
        F.sum("rows").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("nulls")
    )
    known = counts.where(F.col("value").isNotNull())
    edges = F.percentile_approx("value", [k / SLICES for k in range(1, SLICES)], 10 * SLICES)
    sliced = known.join(known.groupBy("column_name").agg(edges.alias("edges")), "column_name")
    sliced = sliced.withColumn("slice", F.size(F.filter("edges", lambda edge: edge < F.col("value"))))

    # A value counts for its own batch and, on the other side, for each later one.
    every = counts.agg(F.collect_set(batch).alias("every"))
    later = F.explode(F.filter("every", lambda other: other >= F.col(batch)))
    sides = sliced.withColumn("every", every.scalar()).select("*", later.alias("for"))
    own = F.when(F.col("for") == F.col(batch), F.col("rows")).otherwise(0)
    place = ["column_name", "for", "slice"]
    values = sides.groupBy(*place, "value").agg(F.sum(own).alias("own"), F.sum(F.col("rows") - own).alias("earlier"))

    # At most SLICES rows for each column and batch.
    whole = Window.partitionBy("column_name", "for")
    upto = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = values.groupBy(*place).agg(F.sum("own").alias("own"), F.sum("earlier").alias("earlier"))
    slices = slices.select(
        *place,
        *[(F.sum(x).over(upto) - F.col(x)).alias(f"{x}_before") for x in ("own", "earlier")],
        *[F.sum(x).over(whole).alias(f"{x}_all") for x in ("own", "earlier")],
    )
    inside = Window.partitionBy(*place).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = values.select(*place, *[F.sum(x).over(inside).alias(x) for x in ("own", "earlier")]).join(slices, place)
    own_share, earlier_share = (F.try_divide(F.col(f"{x}_before") + F.col(x), F.col(f"{x}_all")) for x in ("own", "earlier"))
    shifts = running.groupBy("column_name", F.col("for").alias(batch)).agg(F.max(F.abs(own_share - earlier_share)).alias("shift"))
    return sizes.join(shifts, [batch, "column_name"], "left").select(batch, "column_name", "rows", "nulls", "shift")
