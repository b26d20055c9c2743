"""Expected demand, for placing cabs before it arises."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.trip_columns import weekday_label
from tripflow.plans.cleaning import clean_trips
from tripflow.session import use_utc
from tripflow.sources.tables import read_trips, zone_lookup_scan

LEVEL_DAYS = 30  # before the forecast, whose trips a day are expected to go on
PRIOR_TRIPS = 500.0  # weight of the expected shares where few trips were seen


def zone_demand_forecast(
    clean: DataFrame, lookup: DataFrame, first: date = date(2020, 12, 1), last: date = date(2020, 12, 31)
) -> DataFrame:
    """Expected and actual pickups of every zone, day and hour from ``first`` to ``last``:
    ``LocationID, pu_date, pu_hour, forecast, actual``.

    Single cells see few trips, so the forecast is put together from parts that see many: the
    city's trips a day of late, the share of each zone and hour over the whole history, and how
    busy each weekday is.  A zone and hour with little history leans to the zone's share times
    the hour's.  Trips from ``first`` on don't count for any of these."""
    counts = clean.groupBy("PULocationID", "pu_date", "pu_hour").agg(F.count("*").alias("n"))
    day = F.col("pu_date")
    past = counts.where(day < F.lit(str(first))).withColumn("late", F.when(day >= F.lit(str(first - timedelta(LEVEL_DAYS))), F.col("n")))
    # From here on a table has at most one row per zone and hour, or per weekday.
    cells = past.groupBy(F.col("PULocationID").alias("LocationID"), "pu_hour").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
    grid = lookup.select("LocationID", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pu_hour"))
    cells = grid.join(cells, ["LocationID", "pu_hour"], "left").fillna(0, ["n", "late"])
    zone, hour, city = (Window.partitionBy(x) for x in ("LocationID", "pu_hour", F.lit(0)))
    trips = F.sum("n").over(city)
    expected = F.try_divide(F.sum("n").over(zone) * F.sum("n").over(hour), trips * trips)
    share = (F.col("n") + PRIOR_TRIPS * expected) / (trips + PRIOR_TRIPS)
    known = cells.select("LocationID", "pu_hour", (share * F.sum("late").over(city) / LEVEL_DAYS).alias("rate"))

    by_day = past.groupBy("pu_date").agg(F.sum("n").alias("n"))
    every = Window.partitionBy(F.lit(0))
    weekdays = by_day.groupBy(weekday_label(F.col("pu_date").cast("timestamp")).alias("pu_day")).agg(F.sum("n").alias("n"), F.count("*").alias("days"))
    usual = F.col("days") * F.sum("n").over(every) / F.sum("days").over(every)
    weekdays = weekdays.select("pu_day", ((F.col("n") + PRIOR_TRIPS) / (usual + PRIOR_TRIPS)).alias("weekday"))

    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    wanted = known.select("*", days).select("LocationID", "pu_hour", "rate", F.date_format("day", "yyyy-MM-dd").alias("pu_date"), weekday_label(F.col("day").cast("timestamp")).alias("pu_day"))
    actual = counts.where(day.between(str(first), str(last))).withColumnRenamed("PULocationID", "LocationID")
    joined = wanted.join(weekdays, "pu_day", "left").join(actual, ["LocationID", "pu_date", "pu_hour"], "left")
    return joined.select(
        "LocationID",
        "pu_date",
        "pu_hour",
        F.coalesce(F.col("rate") * F.coalesce("weekday", F.lit(1.0)), F.lit(0.0)).alias("forecast"),
        F.coalesce("n", F.lit(0)).cast("long").alias("actual"),
    )


def zone_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return zone_demand_forecast(clean_trips(read_trips(spark, data_dir)), zone_lookup_scan(spark, data_dir))
