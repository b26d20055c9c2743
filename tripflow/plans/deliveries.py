"""How reports change from one delivery of trip files to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.drift import value_counts_by_batch, value_drift
from tripflow.operators.feed import file_month
from tripflow.plans.cleaning import clean_trips
from tripflow.plans.staging import read_staged_with_file, service_year_lines, stage_feed
from tripflow.session import job_dir, use_utc
from tripflow.sources.schemas import CLEAN_TRIP_SCHEMA, STAGED_TRIP_SCHEMA
from tripflow.sources.tables import parquet_overwrite, read_feed_lines


def monthly_income_by_delivery(staged: DataFrame, files: DataFrame) -> DataFrame:
    """Trips and income of each pickup month as they stood after each monthly delivery:
    ``delivery, pu_year, pu_month, trips, num_orders, income``.

    ``staged`` are staged trips with their ``file_name``, and ``files`` names all delivered files,
    also those without a good trip.  Files without a month in their name belong to no delivery.
    Trips are reduced to what each delivery adds to each month.  These few sums then count for
    their own delivery and all later ones, so earlier trips are never read again."""
    month = file_month(F.col("file_name"))
    delivered = clean_trips(staged.withColumn("delivery", month).where("delivery is not null"), keep=["delivery"])
    added = delivered.groupBy("delivery", "pu_year", "pu_month").agg(
        F.count("*").alias("trips"), F.count("total_amount").alias("num_orders"), F.sum("total_amount").alias("income")
    )
    every = files.select(month.alias("delivery")).agg(F.collect_set("delivery").alias("every"))
    later = F.filter("every", lambda other: other >= F.col("delivery"))
    counted = added.withColumn("every", every.scalar()).withColumn("delivery", F.explode(later))
    return counted.groupBy("delivery", "pu_year", "pu_month").agg(
        F.sum("trips").alias("trips"),
        F.sum("num_orders").alias("num_orders"),
        F.coalesce(F.sum("income"), F.lit(0.0)).alias("income"),
    )


# The trip columns with numbers, codes included.
NUMERIC_TRIP_COLUMNS = [f.name for f in STAGED_TRIP_SCHEMA.fields if f.dataType.typeName() in ("integer", "double")]


def delivery_drift(staged: DataFrame, path: str) -> DataFrame:
    """How much each numeric column of each monthly delivery differs from all deliveries before:
    ``delivery, column_name, rows, nulls, shift``.

    Changed units, new codes and emptied columns show as a large ``shift`` or many ``nulls``.
    ``staged`` are staged trips with their ``file_name``.  The counts per value that this needs
    are written at ``path``, so the trips are read once."""
    delivered = staged.withColumn("delivery", file_month(F.col("file_name"))).where("delivery is not null")
    parquet_overwrite(value_counts_by_batch(delivered, "delivery", NUMERIC_TRIP_COLUMNS), path)
    return value_drift(staged.sparkSession.read.parquet(path), "delivery")


def deliver_files(lines: DataFrame, path: str, into_existing: bool = True) -> None:
    """Clean the trips of whole delivered files and put them into the clean table at ``path``, where
    they replace whatever it held of these files.  Trips of all other files stay as they are.

    The table has one folder for each file, replaced as a whole, so a delivery that is repeated, or
    started again after a failure, leaves one complete copy.  Each folder has one row without any
    values beside its trips: a file whose last good trip is gone thus replaces its folder, too.
    Without ``into_existing``, the table starts anew."""
    stage_feed(lines, f"{path}-staged")
    files = service_year_lines(lines).select("file_name").distinct()
    table = clean_trips(read_staged_with_file(lines.sparkSession, f"{path}-staged"), keep=["file_name"]).unionByName(files, allowMissingColumns=True)
    parquet_overwrite(table.hint("rebalance", "file_name"), path, ["file_name"], only_given_parts=into_existing)


def read_delivered(spark: SparkSession, path: str) -> DataFrame:
    """The clean trips of a table written by ``deliver_files``."""
    return spark.read.schema(CLEAN_TRIP_SCHEMA).parquet(path).where("pu_year is not null").select(*CLEAN_TRIP_SCHEMA.names)


def redelivery_effect(first: DataFrame, again: DataFrame, folder: str) -> DataFrame:
    """What changes in each pickup month when files are delivered again: ``pu_year, pu_month,
    trips_before, trips_after, income_before, income_after``.

    ``first`` are the lines of all files as they first came, ``again`` those of the files that come
    a second time.  The clean table under ``folder`` is written from the first and then updated."""
    spark, path = first.sparkSession, f"{folder}/clean"

    def figures(when: str) -> DataFrame:
        income = F.coalesce(F.sum("total_amount"), F.lit(0.0))
        return read_delivered(spark, path).groupBy("pu_year", "pu_month").agg(F.count("*").alias(f"trips_{when}"), income.alias(f"income_{when}"))

    deliver_files(first, path, into_existing=False)
    parquet_overwrite(figures("before"), f"{folder}/before")  # the table is about to change
    deliver_files(again, path)
    both = figures("after").join(spark.read.parquet(f"{folder}/before"), ["pu_year", "pu_month"], "left")
    both = both.fillna(0, ["trips_before", "income_before"])
    return both.select("pu_year", "pu_month", "trips_before", "trips_after", "income_before", "income_after")


def delivery_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    folder = job_dir(spark, "delivery_drift", data_dir)
    stage_feed(read_feed_lines(spark, data_dir), f"{folder}/staged")
    return delivery_drift(read_staged_with_file(spark, f"{folder}/staged"), f"{folder}/counts")


def monthly_income_by_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    lines, path = read_feed_lines(spark, data_dir), job_dir(spark, "monthly_income_by_delivery", data_dir)
    stage_feed(lines, path)
    return monthly_income_by_delivery(read_staged_with_file(spark, path), service_year_lines(lines).select("file_name"))
