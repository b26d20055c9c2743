"""Dashboard and analysis reports over the clean trip table.

Each report is a selection (a filter that Catalyst merges into the cleaning filter) and a
partial-then-final aggregate.  The clean table is rebuilt from the raw scan by the same
plan the cleaning job writes, so no report depends on a previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators import aggregates as agg
from tripflow.operators.filters import pickup_date_range
from tripflow.operators.sampling import sample_records
from tripflow.operators.selection import (
    DEFAULT_SELECTION,
    Selection,
    selection_any_payment,
    selection_filter,
)
from tripflow.plans.cleaning import (
    CLEAN_TRIPS_FLAGGED_SQL,
    CLEAN_TRIPS_WITH_ID_SQL,
    clean_trips,
    clean_trips_flagged,
    write_clean_trips,
)
from tripflow.session import job_dir, shared_dir, use_utc
from tripflow.sources.tables import read_trips

SCATTER_COLUMNS = ["trip_dur_minute", "trip_distance", "fare_amount", "vendor"]


def _clean(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    use_utc(spark)
    return clean_trips(read_trips(spark, data_dir), keep=keep)


# Report builders over a clean DataFrame ---------------------------------------------------


def demand_heatmap(clean: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """The 7 by 24 pickup matrix of a selection, Monday first; empty cells are NULL."""
    return agg.weekday_reindex(agg.day_hour_pivot(selection_filter(clean, selection)))


def monthly_report(clean: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Orders with a total, income and all trips per pickup month of a selection."""
    return (
        selection_filter(clean, selection)
        .groupBy("pu_month")
        .agg(
            F.count("total_amount").alias("num_orders"),
            agg.income_of().alias("income"),
            F.count(F.lit(1)).alias("order_per_month"),
        )
    )


def monthly_income_by_year(clean: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Monthly orders and income keeping the pickup year apart."""
    return (
        selection_filter(clean, selection)
        .groupBy("pu_year", "pu_month")
        .agg(
            F.count("total_amount").alias("num_orders"),
            agg.income_of().alias("income"),
            F.count(F.lit(1)).alias("order_per_month"),
        )
    )


def distance_time_points(
    clean: DataFrame,
    selection: Selection = DEFAULT_SELECTION,
    n: int = 50_000,
    seed: int = 42,
) -> DataFrame:
    """A capped uniform sample of (duration, distance, fare, vendor) for the scatter chart.

    ``clean`` is the clean table, carrying ``trip_id`` if the trips have one.  Repeated records
    are numbered so each copy is its own sampling unit; the seeded hash makes the same rows
    come back whatever the partitioning.
    """
    names = ["trip_id"] if "trip_id" in clean.columns else SCATTER_COLUMNS
    rows = selection_filter(clean, selection).select(*dict.fromkeys([*names, *SCATTER_COLUMNS]))
    shared_dir(rows.sparkSession)  # the few rows that it draws from are written there
    return sample_records(rows, n, seed, names).select(*SCATTER_COLUMNS)


def velocity_by_hour(flagged: DataFrame) -> DataFrame:
    """Mean speed and doubtful-speed trips per pickup hour."""
    return (
        flagged.groupBy("pu_hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("avg_velocity").alias("mean_velocity"),
            F.count_if(F.col("doubtful") == F.lit(1)).alias("doubtful_trips"),
        )
        .withColumn("doubtful_share", F.col("doubtful_trips") / F.col("trips"))
    )


def doubtful_share_by_month(flagged: DataFrame, low: float = 3.0, high: float = 100.0) -> DataFrame:
    """Slow, fast and doubtful share of trips per pickup month."""
    return (
        flagged.groupBy("pu_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("avg_velocity") < F.lit(low)).alias("slow_trips"),
            F.count_if(F.col("avg_velocity") > F.lit(high)).alias("fast_trips"),
        )
        .withColumn(
            "doubtful_share", (F.col("slow_trips") + F.col("fast_trips")) / F.col("trips")
        )
    )


def duration_quantiles(clean: DataFrame) -> DataFrame:
    """Exact quartiles and maximum of rounded minutes per pickup month."""
    p25, p50, p75 = agg.exact_quantiles("trip_dur_minute")
    return clean.groupBy("pu_month").agg(
        F.count("trip_dur_minute").alias("trips"),
        p25.alias("p25"),
        p50.alias("p50"),
        p75.alias("p75"),
        F.max("trip_dur_minute").alias("max_minutes"),
    )


def approx_duration_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of rounded minutes per month from a mergeable sketch (rank error n/accuracy)."""
    grouped = clean.groupBy("pu_month").agg(
        F.count("trip_dur_minute").alias("trips"),
        agg.approx_quantiles("trip_dur_minute", accuracy=accuracy).alias("_q"),
        F.max("trip_dur_minute").alias("max_minutes"),
    )
    return grouped.select(
        "pu_month",
        "trips",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max_minutes",
    )


def approx_distinct_routes(clean: DataFrame, precision: int = 14) -> DataFrame:
    """Trips and an estimate of distinct pickup and drop-off zone pairs per month, from a
    sketch of ``2 ** precision`` registers (14: a standard error below 1%)."""
    pair = F.shiftleft(F.col("PULocationID").cast("long"), 32) + F.col("DOLocationID")
    grouped = clean.groupBy("pu_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, precision)).alias("_routes"),
    )
    return grouped.select(
        "pu_month", "trips", F.least(F.col("_routes"), F.col("trips")).alias("routes")
    )


def fare_rate_regression(clean: DataFrame) -> DataFrame:
    """Least-squares fit ``fare = intercept + per_mile * miles + per_minute * minutes``.

    Solved from means, variances and covariances, which Spark accumulates with stable
    pairwise-mergeable updates in one pass, so nothing but one row reaches the end.
    """
    m = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("trip_distance").alias("mx1"),
        F.avg("trip_dur_minute").alias("mx2"),
        F.avg("fare_amount").alias("my"),
        F.var_pop("trip_distance").alias("v1"),
        F.var_pop("trip_dur_minute").alias("v2"),
        F.var_pop("fare_amount").alias("vy"),
        F.covar_pop("trip_distance", "trip_dur_minute").alias("c12"),
        F.covar_pop("trip_distance", "fare_amount").alias("c1y"),
        F.covar_pop("trip_dur_minute", "fare_amount").alias("c2y"),
    )
    c = F.col
    det = c("v1") * c("v2") - c("c12") * c("c12")
    b1 = F.try_divide(c("c1y") * c("v2") - c("c2y") * c("c12"), det)
    b2 = F.try_divide(c("c2y") * c("v1") - c("c1y") * c("c12"), det)
    solved = m.select("rows", "mx1", "mx2", "my", "vy", "c1y", "c2y", b1.alias("b1"), b2.alias("b2"))
    return solved.select(
        "rows",
        (c("my") - c("b1") * c("mx1") - c("b2") * c("mx2")).alias("intercept"),
        c("b1").alias("per_mile"),
        c("b2").alias("per_minute"),
        F.try_divide(c("b1") * c("c1y") + c("b2") * c("c2y"), c("vy")).alias("r2"),
    )


def top_pickup_zones_by_month(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones of each month, ties to the smaller zone code.

    Zones are counted first, so each month's ranking window holds one row per zone.
    """
    counts = clean.groupBy("pu_month", "PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("pu_month").orderBy(F.col("trips").desc(), F.col("PULocationID").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= F.lit(k)).select("pu_month", "rank", "PULocationID", "trips")


# Jobs over a data folder ----------------------------------------------------------------


def day_hour_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.day_hour_counts(selection_filter(_clean(spark, data_dir)))


def demand_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_heatmap(_clean(spark, data_dir))


def monthly_income_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.monthly_income(selection_filter(_clean(spark, data_dir)))


def monthly_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.monthly_orders(selection_filter(_clean(spark, data_dir)))


def monthly_income_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_income_by_year(_clean(spark, data_dir))


def distance_duration_max_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.distance_duration_max(_clean(spark, data_dir))


def payment_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.payment_counts(selection_any_payment(_clean(spark, data_dir)))


def date_range_monthly_orders_job(
    spark: SparkSession, data_dir: str, start_date: str = "2019-12-31", end_date: str = "2020-12-31"
) -> DataFrame:
    use_utc(spark)
    trips = pickup_date_range(read_trips(spark, data_dir), start_date, end_date)
    return agg.monthly_orders(selection_filter(clean_trips(trips)))


def distance_time_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distance_time_points(_clean(spark, data_dir, keep=["trip_id"]))


def daily_orders_income_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.orders_and_income(_clean(spark, data_dir), "pu_date")


def monthly_income_by_vendor_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.orders_and_income(_clean(spark, data_dir), "pu_month", "vendor", "payment")


def hourly_velocity_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return velocity_by_hour(clean_trips_flagged(read_trips(spark, data_dir)))


def doubtful_share_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return doubtful_share_by_month(clean_trips_flagged(read_trips(spark, data_dir)))


def trip_duration_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_quantiles(_clean(spark, data_dir))


def approx_duration_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_duration_quantiles(_clean(spark, data_dir))


def approx_distinct_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_routes(_clean(spark, data_dir))


def fare_rate_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_rate_regression(_clean(spark, data_dir))


def top_pickup_zones_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pickup_zones_by_month(_clean(spark, data_dir))


def raw_to_monthly_income_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw trips, write the clean table, and report the default selection's
    monthly orders, income and trips from the written table."""
    written = write_clean_trips(
        _clean(spark, data_dir), job_dir(spark, "raw_to_monthly_income", data_dir)
    )
    return monthly_report(written)


# Reference SQL (DuckDB) ---------------------------------------------------------------------

DEFAULT_SELECTION_SQL = (
    "vendor IN ('Creative Mobile Technologies, LLC', 'VeriFone Inc') "
    "AND payment IN ('Credit card', 'Cash') AND passenger_count BETWEEN 1 AND 2"
)

_SELECTED = f"(SELECT * FROM ({CLEAN_TRIPS_WITH_ID_SQL}) c WHERE {DEFAULT_SELECTION_SQL})"

DAY_HOUR_COUNTS_SQL = f"""
SELECT pu_day, pu_hour, CAST(count(*) AS BIGINT) AS pu_count FROM {_SELECTED} s GROUP BY 1, 2
"""

_HOUR_CELLS_SQL = ", ".join(
    f"CAST(sum(CASE WHEN pu_hour = {h} THEN 1 END) AS BIGINT) AS h{h:02d}" for h in range(24)
)

DEMAND_HEATMAP_SQL = f"""
SELECT d.day_order, d.pu_day, {", ".join(f"cells.h{h:02d}" for h in range(24))}
FROM (VALUES (1, 'Mon'), (2, 'Tue'), (3, 'Wed'), (4, 'Thu'), (5, 'Fri'), (6, 'Sat'), (7, 'Sun'))
     AS d(day_order, pu_day)
LEFT JOIN (SELECT pu_day, {_HOUR_CELLS_SQL} FROM {_SELECTED} s GROUP BY pu_day) cells
  ON cells.pu_day = d.pu_day
"""

MONTHLY_INCOME_SQL = f"""
SELECT pu_month, CAST(count(total_amount) AS BIGINT) AS num_orders,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS income
FROM {_SELECTED} s GROUP BY pu_month
"""

MONTHLY_ORDERS_SQL = f"""
SELECT pu_month, CAST(count(*) AS BIGINT) AS order_per_month FROM {_SELECTED} s GROUP BY pu_month
"""

MONTHLY_INCOME_BY_YEAR_SQL = f"""
SELECT pu_year, pu_month, CAST(count(total_amount) AS BIGINT) AS num_orders,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS income,
       CAST(count(*) AS BIGINT) AS order_per_month
FROM {_SELECTED} s GROUP BY pu_year, pu_month
"""

RAW_TO_MONTHLY_INCOME_SQL = f"""
SELECT pu_month, CAST(count(total_amount) AS BIGINT) AS num_orders,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS income,
       CAST(count(*) AS BIGINT) AS order_per_month
FROM {_SELECTED} s GROUP BY pu_month
"""

DISTANCE_DURATION_MAX_SQL = f"""
SELECT max(trip_distance) AS max_trip_distance, max(trip_dur_minute) AS max_trip_dur_minute
FROM ({CLEAN_TRIPS_WITH_ID_SQL}) c
"""

PAYMENT_COUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY payment DESC) AS INTEGER) AS position, payment, count
FROM (SELECT payment, CAST(count(*) AS BIGINT) AS count FROM ({CLEAN_TRIPS_WITH_ID_SQL}) c
      WHERE vendor IN ('Creative Mobile Technologies, LLC', 'VeriFone Inc')
        AND passenger_count BETWEEN 1 AND 2
      GROUP BY payment) p
"""

DATE_RANGE_MONTHLY_ORDERS_SQL = f"""
SELECT pu_month, CAST(count(*) AS BIGINT) AS order_per_month FROM {_SELECTED} s
WHERE pu_date BETWEEN '2019-12-31' AND '2020-12-31' GROUP BY pu_month
"""

DAILY_ORDERS_INCOME_SQL = f"""
SELECT pu_date, CAST(count(*) AS BIGINT) AS trips, CAST(count(total_amount) AS BIGINT) AS num_orders,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS income
FROM ({CLEAN_TRIPS_WITH_ID_SQL}) c GROUP BY pu_date
"""

MONTHLY_INCOME_BY_VENDOR_PAYMENT_SQL = f"""
SELECT pu_month, vendor, payment, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(total_amount) AS BIGINT) AS num_orders,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS income
FROM ({CLEAN_TRIPS_WITH_ID_SQL}) c GROUP BY pu_month, vendor, payment
"""

HOURLY_VELOCITY_PROFILE_SQL = f"""
SELECT pu_hour, CAST(count(*) AS BIGINT) AS trips, avg(avg_velocity) AS mean_velocity,
       CAST(count(*) FILTER (WHERE doubtful = 1) AS BIGINT) AS doubtful_trips,
       count(*) FILTER (WHERE doubtful = 1) / count(*) AS doubtful_share
FROM ({CLEAN_TRIPS_FLAGGED_SQL}) f GROUP BY pu_hour
"""

DOUBTFUL_SHARE_BY_MONTH_SQL = f"""
SELECT pu_month, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE avg_velocity < 3) AS BIGINT) AS slow_trips,
       CAST(count(*) FILTER (WHERE avg_velocity > 100) AS BIGINT) AS fast_trips,
       (count(*) FILTER (WHERE avg_velocity < 3) + count(*) FILTER (WHERE avg_velocity > 100))
         / count(*) AS doubtful_share
FROM ({CLEAN_TRIPS_FLAGGED_SQL}) f GROUP BY pu_month
"""

# Quantiles by their definition: the smallest value whose running count reaches p * n.
TRIP_DURATION_QUANTILES_SQL = f"""
WITH v AS (
  SELECT pu_month, trip_dur_minute AS m,
         count(*) OVER (PARTITION BY pu_month ORDER BY trip_dur_minute
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         count(*) OVER (PARTITION BY pu_month) AS n
  FROM ({CLEAN_TRIPS_WITH_ID_SQL}) c
)
SELECT pu_month, CAST(max(n) AS BIGINT) AS trips,
       min(m) FILTER (WHERE running >= 0.25 * n) AS p25,
       min(m) FILTER (WHERE running >= 0.5 * n) AS p50,
       min(m) FILTER (WHERE running >= 0.75 * n) AS p75,
       max(m) AS max_minutes
FROM v GROUP BY pu_month
"""

FARE_RATE_REGRESSION_SQL = f"""
WITH m AS (
  SELECT count(*) AS rows, avg(trip_distance) AS mx1, avg(trip_dur_minute) AS mx2,
         avg(fare_amount) AS my, var_pop(trip_distance) AS v1, var_pop(trip_dur_minute) AS v2,
         var_pop(fare_amount) AS vy, covar_pop(trip_distance, trip_dur_minute) AS c12,
         covar_pop(trip_distance, fare_amount) AS c1y,
         covar_pop(trip_dur_minute, fare_amount) AS c2y
  FROM ({CLEAN_TRIPS_WITH_ID_SQL}) c
), b AS (
  SELECT *, (c1y * v2 - c2y * c12) / (v1 * v2 - c12 * c12) AS b1,
            (c2y * v1 - c1y * c12) / (v1 * v2 - c12 * c12) AS b2
  FROM m
)
SELECT CAST(rows AS BIGINT) AS rows, my - b1 * mx1 - b2 * mx2 AS intercept, b1 AS per_mile,
       b2 AS per_minute, (b1 * c1y + b2 * c2y) / vy AS r2
FROM b
"""

TOP_PICKUP_ZONES_BY_MONTH_SQL = f"""
SELECT pu_month, rank, PULocationID, trips FROM (
  SELECT pu_month, PULocationID, trips,
         CAST(row_number() OVER (PARTITION BY pu_month ORDER BY trips DESC, PULocationID)
              AS INTEGER) AS rank
  FROM (SELECT pu_month, PULocationID, CAST(count(*) AS BIGINT) AS trips
        FROM ({CLEAN_TRIPS_WITH_ID_SQL}) c GROUP BY 1, 2) z
) r WHERE rank <= 10
"""
