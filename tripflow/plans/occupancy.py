"""How many cabs carry passengers at once, for planning the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.trip_columns import year_start
from tripflow.operators.intervals import open_by_hour
from tripflow.operators.rules import DEFAULT_RULES, DROPOFF, PICKUP, CleaningRules
from tripflow.plans.cleaning import RAW_TRIPS_PREPARED_SQL, kept_after_sql, parse_timestamps
from tripflow.session import use_utc
from tripflow.sources.tables import read_trips


def trips_under_way_by_hour(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The largest and the mean number of clean trips under way in every hour of the service year.

    Records that the feed sent more than once are one trip."""
    kept = parse_timestamps(raw).where(rules.kept_after(8))
    trips = kept.select("trip_id", PICKUP, DROPOFF).dropDuplicates(["trip_id"])
    hours = open_by_hour(trips, F.col(PICKUP), F.col(DROPOFF), year_start(rules.year), year_start(rules.year + 1))
    return hours.select("hour_start", F.col("peak").cast("long").alias("peak_trips"), F.col("mean").alias("mean_trips"))


def trips_under_way_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return trips_under_way_by_hour(read_trips(spark, data_dir))


# Reference SQL (DuckDB): counts are compared moment by moment, the mean by overlaps.
TRIPS_UNDER_WAY_BY_HOUR_SQL = f"""
WITH trips AS (
  SELECT DISTINCT ON (trip_id) trip_id, pu_ts, do_ts FROM ({RAW_TRIPS_PREPARED_SQL}) r WHERE {kept_after_sql(8)}
), hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2020-12-31 23:00:00', INTERVAL 1 HOUR)) AS h
), moments AS (
  SELECT ts, sum(step) AS step FROM (
    SELECT pu_ts AS ts, 1 AS step FROM trips UNION ALL SELECT do_ts, -1 FROM trips UNION ALL SELECT h, 0 FROM hours
  ) GROUP BY ts
), running AS (SELECT ts, sum(step) OVER (ORDER BY ts) AS n FROM moments),
peaks AS (SELECT date_trunc('hour', ts) AS h, max(n) AS peak FROM running GROUP BY 1),
means AS (
  SELECT h, sum(epoch(least(do_ts, h + INTERVAL 1 HOUR)) - epoch(greatest(pu_ts, h))) / 3600 AS mean
  FROM hours JOIN trips ON pu_ts < h + INTERVAL 1 HOUR AND do_ts > h GROUP BY h
)
SELECT h AS hour_start, CAST(peak AS BIGINT) AS peak_trips, CAST(coalesce(mean, 0) AS DOUBLE) AS mean_trips
FROM hours JOIN peaks USING (h) LEFT JOIN means USING (h)
"""
