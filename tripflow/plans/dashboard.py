"""From delivered trip files to a dashboard, in one run.

Trips are staged and cleaned once.  The clean table is written, and every trip chart reads the
written table, as do all later reports that are pointed at it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.aggregates import income_of
from tripflow.operators.selection import DEFAULT_SELECTION, Selection, selection_filter
from tripflow.plans.cleaning import clean_trips, write_clean_trips
from tripflow.plans.reports import distance_time_points
from tripflow.plans.staging import stage_feed
from tripflow.plans.zones import zone_area_layer
from tripflow.session import job_dir, use_utc
from tripflow.sources.tables import parquet_overwrite, read_feed_lines, zone_scan


def publish_dashboard(
    lines: DataFrame, zones: DataFrame, folder: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Write everything a dashboard shows under ``folder``, replacing earlier output, and return
    the clean trips as written.

    ``staged`` holds the accepted trips and the rejected lines, ``clean`` the clean trips by pickup
    year and month, ``points`` the sample behind the distance-time chart and ``zones`` the map
    layer."""
    staged, _ = stage_feed(lines, f"{folder}/staged")
    clean = write_clean_trips(clean_trips(staged), f"{folder}/clean", ("pu_year", "pu_month"))
    parquet_overwrite(distance_time_points(clean, selection), f"{folder}/points")
    parquet_overwrite(zone_area_layer(zones), f"{folder}/zones")
    return clean


def trip_charts(clean: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """The data points of the trip charts: ``chart, pu_month, pu_day, pu_hour, orders, income``.

    ``heatmap`` counts trips by weekday and hour, ``order-month`` by month, and ``income-month``
    has the orders with a total and their income by month.  Trips are read once and reduced to one
    row per month, weekday and hour, which all charts are added up from."""
    cells = selection_filter(clean, selection).groupBy("pu_month", "pu_day", "pu_hour").agg(
        F.count("*").alias("trips"), F.count("total_amount").alias("priced"), income_of().alias("income")
    )

    def chart(name: str, by: list[str], orders: str, income: Column) -> DataFrame:
        keys = [F.col(x) if x in by else F.lit(None).cast(cells.schema[x].dataType).alias(x) for x in ("pu_month", "pu_day", "pu_hour")]
        points = cells.groupBy(*by).agg(F.sum(orders).alias("orders"), income.alias("income"))
        return points.select(F.lit(name).alias("chart"), *keys, "orders", F.col("income").cast("double").alias("income"))

    no_income = F.first(F.lit(None))
    heatmap = chart("heatmap", ["pu_day", "pu_hour"], "trips", no_income)
    orders = chart("order-month", ["pu_month"], "trips", no_income)
    return heatmap.unionAll(orders).unionAll(chart("income-month", ["pu_month"], "priced", F.sum("income")))


def trip_files_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole way from the trip files of ``data_dir`` to the data behind the trip charts."""
    use_utc(spark)
    folder = job_dir(spark, "trip_files_to_dashboard", data_dir)
    return trip_charts(publish_dashboard(read_feed_lines(spark, data_dir), zone_scan(spark, data_dir), folder))
