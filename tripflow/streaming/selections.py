"""Answering dashboard selections as they are submitted.

Every canonical selection that can match a row is known in advance (at most a few
thousand, see ``tripflow.operators.selection``), so the monthly report of each one is
computed once from the clean table and written as a small answer table.  The stream of
submitted requests then only reduces each request to its canonical key and looks the key
up with a broadcast join.  Resubmitted copies are answered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.rules import DEFAULT_RULES, CleaningRules
from tripflow.operators.selection import all_selections, canonical_selection
from tripflow.plans.cleaning import clean_trips
from tripflow.plans.selections import monthly_by_selection
from tripflow.session import input_version, stream_dir, table_path, use_utc
from tripflow.sources.code_tables import PAYMENT_LABELS, VENDOR_LABELS
from tripflow.sources.tables import parquet_overwrite, read_trips
from tripflow.streaming.sources import parquet_stream

REPORT_COLUMNS = ["request_id", "pu_month", "num_orders", "income", "order_per_month"]


def write_selection_answers(clean: DataFrame, path: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Monthly report of every canonical selection, written at ``path`` and read back."""
    spark = clean.sparkSession
    selections = all_selections(spark, VENDOR_LABELS, PAYMENT_LABELS, rules.passengers)
    parquet_overwrite(monthly_by_selection(clean, selections), path)
    return spark.read.parquet(path)


def selection_report_stream(
    spark: SparkSession,
    answers: DataFrame,
    requests_source: str,
    output: str,
    checkpoint: str,
    lateness: str | None = None,
    max_files_per_trigger: int | None = 1,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Append each newly submitted request's monthly report to the table at ``output``.

    Every request is answered, however late it arrives, and a resubmitted copy is answered
    once: the de-duplication state keeps one key per request id.  With ``lateness`` (an
    interval such as ``"7 days"``) that state is bounded by an event-time watermark on
    ``requested_at`` instead, and requests arriving more than ``lateness`` behind the latest
    submission are dropped unanswered.  Returns the output table as committed so far.
    """
    requests = parquet_stream(spark, requests_source, max_files_per_trigger=max_files_per_trigger)
    if lateness is None:
        fresh = requests.dropDuplicates(["request_id"])
    else:
        fresh = requests.withWatermark("requested_at", lateness).dropDuplicatesWithinWatermark(["request_id"])
    keyed = canonical_selection(fresh, VENDOR_LABELS, PAYMENT_LABELS, rules.passengers)
    # Bounded: one row per canonical selection and month.
    reports = keyed.join(F.broadcast(answers), "sel").select(*REPORT_COLUMNS)
    query = (
        reports.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output).select(*REPORT_COLUMNS)


def streaming_selection_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    requests = table_path(data_dir, "dash_selections")
    # Answers already given hold for the trips they were computed from.
    trips = input_version(spark, table_path(data_dir, "trip_records"))
    base = stream_dir(spark, f"streaming_selection_reports/{trips}", data_dir, requests)
    answers = write_selection_answers(clean_trips(read_trips(spark, data_dir)), f"{base}/answers")
    return selection_report_stream(spark, answers, requests, f"{base}/out", f"{base}/checkpoint", max_files_per_trigger=None)
