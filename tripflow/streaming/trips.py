"""Structured Streaming jobs over raw trip records as they arrive.

Progress lives in a checkpoint folder: the file source logs which files each micro-batch
read before the batch runs, and each sink commits a batch at most once, so a job stopped
anywhere and started again with the same checkpoint neither loses nor repeats output.
Each job is started with ``availableNow`` so it processes what has arrived and stops;
scheduled again, it resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions import trip_columns as tc
from tripflow.operators.aggregates import income_of
from tripflow.operators.selection import DEFAULT_SELECTION, Selection, selection_filter
from tripflow.plans.cleaning import clean_trips
from tripflow.session import stream_dir, table_path, use_utc
from tripflow.sources.tables import parquet_overwrite
from tripflow.streaming.sources import parquet_stream


def clean_trip_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Clean raw trip files continuously into a Parquet table at ``output``.

    Every record is judged alone by the cleaning rules (the decode joins are against static
    broadcast code tables), so the output after all input equals the batch clean table,
    whatever the split into micro-batches and however late a record arrives.  Returns the
    output table as committed so far.
    """
    use_utc(spark)
    clean = clean_trips(parquet_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    query = (
        clean.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output)


def monthly_orders_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    selection: Selection = DEFAULT_SELECTION,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Keep a selection's monthly orders, income and trips current as raw trips arrive.

    The running totals are streaming aggregation state (at most one row per month) kept in
    the checkpoint; late records update their month and nothing is dropped.  Each
    micro-batch replaces the output table with the complete totals, so rerunning a batch
    after a failure writes the same table again.
    """
    use_utc(spark)
    clean = clean_trips(parquet_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    totals = selection_filter(clean, selection).groupBy("pu_month").agg(
        F.count("total_amount").alias("num_orders"),
        income_of().alias("income"),
        F.count(F.lit(1)).alias("order_per_month"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        parquet_overwrite(batch, output)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output)


def watermarked_monthly_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness: str = "59 days",
    year: int = 2020,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Monthly raw trip counts by pickup month, final once the event-time watermark passes.

    Every micro-batch writes its trips per month to ``<output>/batch=<id>``, a few rows, so a
    batch that runs again replaces its own.  ``months_by_watermark`` adds them up: unlike a
    streaming aggregate, which drops late records unseen, it accounts for every record.
    """
    use_utc(spark)
    raw = parquet_stream(spark, source, max_files_per_trigger=max_files_per_trigger)

    def count_months(batch: DataFrame, batch_id: int) -> None:
        month = F.date_trunc("month", F.col("lpep_pickup_datetime")).alias("month_start")
        parquet_overwrite(batch.groupBy(month).agg(F.count(F.lit(1)).alias("rows")), f"{output}/batch={batch_id}")

    query = (
        raw.writeStream.foreachBatch(count_months)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    counts = spark.read.schema("month_start timestamp, rows long, batch long").parquet(output)
    return months_by_watermark(counts, lateness, year)


def months_by_watermark(counts: DataFrame, lateness: str, year: int) -> DataFrame:
    """Totals per month of ``batch, month_start, rows``, one row for each batch and month.

    The watermark trails the latest month start seen by ``lateness``.  With 59 days a month
    closes when records of the month after next arrive (January closes with the first March
    record).  ``trips`` counts the records that came in time, ``late_trips`` those that came
    in a batch after their month had closed, and ``final`` tells whether the month is closed.

    A record stamped after the year that follows ``year`` can't be right, and would close every
    real month.  It doesn't move the watermark and counts as one of ``future_trips``.
    """
    future = F.coalesce(F.col("month_start") >= tc.year_start(year + 2), F.lit(False))
    delay = F.expr(f"interval {lateness}")
    # One row for each batch.
    latest = counts.groupBy("batch").agg(F.max(F.when(~future, F.col("month_start"))).alias("latest"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = latest.select(
        "batch",
        (F.max("latest").over(earlier) - delay).alias("mark"),
        (F.max("latest").over(Window.partitionBy()) - delay).alias("last_mark"),
    )
    late = ~future & F.coalesce(F.col("month_start") <= F.col("mark"), F.lit(False))

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("rows")).otherwise(F.lit(0)))

    months = counts.join(marks, "batch").groupBy("month_start").agg(
        total(~future & ~late).alias("trips"),
        total(late).alias("late_trips"),
        total(future).alias("future_trips"),
        F.coalesce(F.col("month_start") <= F.max("last_mark"), F.lit(False)).alias("final"),
    )
    return months.select(
        F.year("month_start").alias("pu_year"), F.month("month_start").alias("pu_month"), *months.columns
    )


# Jobs over a data folder ----------------------------------------------------------------


def streaming_clean_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = table_path(data_dir, "trip_records")
    base = stream_dir(spark, "streaming_clean_trips", data_dir, trips)
    return clean_trip_stream(spark, trips, f"{base}/out", f"{base}/checkpoint", max_files_per_trigger=None)


def streaming_monthly_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = table_path(data_dir, "trip_records")
    base = stream_dir(spark, "streaming_monthly_orders", data_dir, trips)
    return monthly_orders_stream(spark, trips, f"{base}/out", f"{base}/checkpoint", max_files_per_trigger=None)
