"""The cleaning job: one service year of raw trips to the 22-column decoded trip table.

The plan is a single scan of the raw table: every keep-rule is one conjunct of a filter
(the timestamp range, ``IS NOT NULL`` and ``IN`` tests reach the Parquet reader), the
derived columns are one projection, and the three decode joins are broadcast hash joins
against literal code tables.  There is no shuffle, so it scales with the scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import trip_columns as tc
from tripflow.operators.decode import decode_payment, decode_trip_type, decode_vendor
from tripflow.operators.rules import DEFAULT_RULES, DROPOFF, PICKUP, CleaningRules
from tripflow.session import job_dir, use_utc
from tripflow.sources.schemas import CLEAN_TRIP_COLUMNS
from tripflow.sources.tables import parquet_overwrite, read_trips


def parse_timestamps(df: DataFrame) -> DataFrame:
    """Make both meter timestamps ``timestamp`` values; malformed text becomes NULL."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for name in (PICKUP, DROPOFF):
        if isinstance(fields.get(name), T.StringType):
            out[name] = tc.parse_timestamp(name)
        elif not isinstance(fields.get(name), T.TimestampType):
            out[name] = F.col(name).cast("timestamp")
    return df.withColumns(out) if out else df


def clean_trips(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, keep: Iterable[str] = ()
) -> DataFrame:
    """Apply every cleaning rule and decode the codes; 22 columns plus ``keep``.

    ``keep`` may name raw columns (such as ``trip_id``) or the derived ``trip_dur_second``,
    ``avg_velocity`` and ``doubtful``.  The session time zone must be UTC.
    """
    keep = list(keep)
    df = parse_timestamps(raw).where(rules.kept_after(8)).withColumns(_derived_columns(rules))
    if {"avg_velocity", "doubtful"} & set(keep):
        df = df.withColumns(_speed_columns(rules))
    df = decode_trip_type(decode_payment(decode_vendor(df)))
    return df.select(*CLEAN_TRIP_COLUMNS, *keep)


@lru_cache(maxsize=None)
def _derived_columns(rules: CleaningRules) -> dict:
    """Repaired charges, calendar parts and durations, built once per rule set."""
    return {
        "fare_amount": rules.fare(),
        "total_amount": rules.total(),
        **tc.calendar_parts(PICKUP, "pu"),
        **tc.calendar_parts(DROPOFF, "do"),
        "trip_dur_second": tc.duration_seconds(PICKUP, DROPOFF),
        "trip_dur_minute": tc.trip_minutes(PICKUP, DROPOFF),
    }


@lru_cache(maxsize=None)
def _speed_columns(rules: CleaningRules) -> dict:
    velocity = tc.average_velocity("trip_distance", "trip_dur_minute")
    return {
        "avg_velocity": velocity,
        "doubtful": tc.doubtful_flag(velocity, rules.slow_mph, rules.fast_mph),
    }


def clean_trips_flagged(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The clean table with the record number, average speed and doubtful-speed flag."""
    flagged = clean_trips(raw, rules, keep=["trip_id", "avg_velocity", "doubtful"])
    return flagged.select("trip_id", *CLEAN_TRIP_COLUMNS, "avg_velocity", "doubtful")


def pickup_features(raw: DataFrame, year: int = 2020) -> DataFrame:
    """Trips picked up in ``year`` with pickup calendar features and rounded minutes.

    No other cleaning: NULL vendors, negative durations and odd fares pass through.
    """
    df = parse_timestamps(raw).where(tc.in_year(PICKUP, year))
    df = df.withColumns(
        {
            "month": F.month(PICKUP),
            "pu_day": tc.weekday_label(PICKUP),
            "pu_time": F.hour(PICKUP),
            "trip_time_min": tc.trip_minutes(PICKUP, DROPOFF),
        }
    )
    return df.select(
        "VendorID",
        PICKUP,
        DROPOFF,
        "month",
        "pu_day",
        "pu_time",
        "PULocationID",
        "DOLocationID",
        "passenger_count",
        "trip_time_min",
        "trip_distance",
        "payment_type",
        "fare_amount",
        "total_amount",
    )


def write_clean_trips(
    clean: DataFrame, path: str, partition_by: Iterable[str] | None = None
) -> DataFrame:
    """Write the clean table as Parquet at ``path`` (replacing it) and read it back.

    ``partition_by=("pu_year", "pu_month")`` lays the table out by pickup month, so reports
    that filter on the month read only those folders.  Rows are then dealt by those columns
    first, a large month to several tasks, so each month has few files of a good size.  The
    table reads back with its columns in the original order.
    """
    parts = list(partition_by or [])
    parquet_overwrite(clean.hint("rebalance", *parts) if parts else clean, path, parts)
    return clean.sparkSession.read.parquet(path).select(*clean.columns)


def cleaning_funnel(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows left after each cumulative cleaning stage, 0 (none) to 8 (the clean table).

    One pass over the raw table: each stage is a ``count_if`` of the conjunction of its
    keep-predicates, aggregated partially in every task.
    """
    df = parse_timestamps(raw)
    stages = [0] + [s for s, _, _ in rules.stages()]
    aggs = [F.count_if(rules.kept_after(s)).alias(f"s{s}") for s in stages]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"{s}, s{s}" for s in stages)
    return wide.selectExpr(f"stack({len(stages)}, {pairs}) AS (stage, rows)").select(
        F.col("stage").cast("int"), F.col("rows").cast("bigint")
    )


def removed_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The raw rows that cleaning drops, unchanged, with ``removed_at``, the first stage that each
    fails.  A predicate that is NULL drops the row, as it does when cleaning."""
    typed = parse_timestamps(raw)
    failed = [F.when(~F.coalesce(keep, F.lit(False)), F.lit(stage)) for stage, _, keep in rules.stages()]
    return typed.withColumn("removed_at", F.coalesce(*failed)).where(F.col("removed_at").isNotNull())


def cleaning_rule_counts(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows breaking each audit rule among the rows left after the rule's own stage."""
    df = parse_timestamps(raw)
    audit = rules.audit_rules()
    aggs = [
        F.count_if(rules.kept_after(stage) & pred).alias(f"r{i}")
        for i, (_, stage, pred) in enumerate(audit)
    ]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{name}', {stage}, r{i}" for i, (name, stage, _) in enumerate(audit))
    return wide.selectExpr(
        f"stack({len(audit)}, {pairs}) AS (rule, after_stage, rows)"
    ).select(
        F.col("rule").cast("string"),
        F.col("after_stage").cast("int"),
        F.col("rows").cast("bigint"),
    )


# Jobs over a data folder ----------------------------------------------------------------


def clean_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw trips of ``data_dir``, write the table, and return it as written."""
    use_utc(spark)
    clean = clean_trips(read_trips(spark, data_dir))
    return write_clean_trips(clean, job_dir(spark, "clean_trips", data_dir))


def clean_trips_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table written partitioned by pickup year and month, read back whole.

    Reports that filter on the month then read only the matching folders.
    """
    use_utc(spark)
    clean = clean_trips(read_trips(spark, data_dir))
    return write_clean_trips(
        clean, job_dir(spark, "clean_trips_by_month", data_dir), partition_by=("pu_year", "pu_month")
    )


def clean_trips_flagged_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return clean_trips_flagged(read_trips(spark, data_dir))


def pickup_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return pickup_features(read_trips(spark, data_dir))


def cleaning_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return cleaning_funnel(read_trips(spark, data_dir))


def removed_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips that cleaning removes as their own table and return it as written."""
    use_utc(spark)
    path = job_dir(spark, "removed_trips", data_dir)
    parquet_overwrite(removed_trips(read_trips(spark, data_dir)), path)
    return spark.read.parquet(path)


def cleaning_rule_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return cleaning_rule_counts(read_trips(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their names) -------------------

# Raw trips with UTC clock times, repaired charges and rounded minutes.
RAW_TRIPS_PREPARED_SQL = """
SELECT *,
       timezone('UTC', lpep_pickup_datetime) AS pu_ts,
       timezone('UTC', lpep_dropoff_datetime) AS do_ts,
       abs(fare_amount) AS fare_abs,
       abs(total_amount) AS total_abs,
       round((epoch(timezone('UTC', lpep_dropoff_datetime))
              - epoch(timezone('UTC', lpep_pickup_datetime))) / 60.0) AS minutes
FROM trip_records
"""

# Keep-predicates of stages 1 to 8 over RAW_TRIPS_PREPARED_SQL.
STAGE_SQL = {
    1: "VendorID IS NOT NULL",
    2: "year(do_ts) = 2020",
    3: "fare_abs >= 2.5",
    4: "trip_distance > 0",
    5: "NOT coalesce(fare_abs > 0 AND trip_distance > 40 "
    "AND fare_abs < 2.5 + floor(trip_distance / 0.2) * 0.5 AND total_abs IS NOT NULL, false)",
    6: "passenger_count BETWEEN 1 AND 4",
    7: "minutes >= 1",
    8: "VendorID IN (1, 2) AND payment_type BETWEEN 1 AND 6 AND trip_type IN (1, 2)",
}


def kept_after_sql(stage: int) -> str:
    if stage == 0:
        return "true"
    return " AND ".join(f"coalesce({STAGE_SQL[s]}, false)" for s in range(1, stage + 1))


CLEAN_TRIPS_WITH_ID_SQL = f"""
SELECT CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC'
                     WHEN 2 THEN 'VeriFone Inc' END AS vendor,
       PULocationID, DOLocationID,
       CAST(year(pu_ts) AS INTEGER) AS pu_year, CAST(month(pu_ts) AS INTEGER) AS pu_month,
       strftime(pu_ts, '%Y-%m-%d') AS pu_date, strftime(pu_ts, '%a') AS pu_day,
       CAST(hour(pu_ts) AS INTEGER) AS pu_hour, CAST(minute(pu_ts) AS INTEGER) AS pu_minute,
       CAST(year(do_ts) AS INTEGER) AS do_year, CAST(month(do_ts) AS INTEGER) AS do_month,
       strftime(do_ts, '%Y-%m-%d') AS do_date, strftime(do_ts, '%a') AS do_day,
       CAST(hour(do_ts) AS INTEGER) AS do_hour, CAST(minute(do_ts) AS INTEGER) AS do_minute,
       minutes AS trip_dur_minute, trip_distance, fare_abs AS fare_amount,
       total_abs AS total_amount, passenger_count,
       CASE trip_type WHEN 1 THEN 'Street-hail' WHEN 2 THEN 'Dispatch' END AS trip,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
                         WHEN 6 THEN 'Voided trip' END AS payment,
       trip_id,
       trip_distance / (minutes / 60.0) AS avg_velocity
FROM ({RAW_TRIPS_PREPARED_SQL}) r
WHERE {kept_after_sql(8)}
"""

_CLEAN_COLS_SQL = ", ".join(CLEAN_TRIP_COLUMNS)

CLEAN_TRIPS_SQL = f"SELECT {_CLEAN_COLS_SQL} FROM ({CLEAN_TRIPS_WITH_ID_SQL}) c"

CLEAN_TRIPS_FLAGGED_SQL = f"""
SELECT trip_id, {_CLEAN_COLS_SQL}, avg_velocity,
       CASE WHEN avg_velocity < 3 OR avg_velocity > 100 THEN 1 ELSE 0 END AS doubtful
FROM ({CLEAN_TRIPS_WITH_ID_SQL}) c
"""

PICKUP_FEATURES_SQL = f"""
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       CAST(month(pu_ts) AS INTEGER) AS month, strftime(pu_ts, '%a') AS pu_day,
       CAST(hour(pu_ts) AS INTEGER) AS pu_time, PULocationID, DOLocationID, passenger_count,
       minutes AS trip_time_min, trip_distance, payment_type, fare_amount, total_amount
FROM ({RAW_TRIPS_PREPARED_SQL}) r
WHERE year(pu_ts) = 2020
"""

CLEANING_FUNNEL_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT CAST({s} AS INTEGER) AS stage, CAST(count(*) FILTER (WHERE {kept_after_sql(s)}) "
        f"AS BIGINT) AS rows FROM ({RAW_TRIPS_PREPARED_SQL}) r"
        for s in range(0, 9)
    )
    + ")"
)

REMOVED_TRIPS_SQL = f"""
SELECT * EXCLUDE (pu_ts, do_ts, fare_abs, total_abs, minutes),
       CAST(CASE {" ".join(f"WHEN NOT coalesce({STAGE_SQL[s]}, false) THEN {s}" for s in range(1, 9))} END AS INTEGER)
         AS removed_at
FROM ({RAW_TRIPS_PREPARED_SQL}) r WHERE NOT ({kept_after_sql(8)})
"""

_AUDIT_SQL = [
    ("null_vendor", 0, "VendorID IS NULL"),
    ("dropoff_before_year", 1, "year(do_ts) < 2020"),
    ("dropoff_after_year", 1, "year(do_ts) > 2020"),
    ("pickup_prior_year", 2, "year(pu_ts) = 2019"),
    ("negative_charges", 2, "fare_amount < 0 AND total_amount < 0"),
    ("nonpositive_distance", 3, "trip_distance <= 0"),
    (
        "underpriced_long_trip",
        4,
        "fare_abs > 0 AND trip_distance > 40 AND fare_abs < 2.5 + floor(trip_distance / 0.2) * 0.5",
    ),
    ("bad_passenger_count", 5, "passenger_count = 0 OR passenger_count > 4"),
    ("sub_minute", 6, "minutes < 1"),
    ("too_fast", 7, "trip_distance / (minutes / 60.0) > 100"),
]

CLEANING_RULE_COUNTS_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS rule, CAST({stage} AS INTEGER) AS after_stage, "
        f"CAST(count(*) FILTER (WHERE {kept_after_sql(stage)} AND coalesce({pred}, false)) AS BIGINT) "
        f"AS rows FROM ({RAW_TRIPS_PREPARED_SQL}) r"
        for name, stage, pred in _AUDIT_SQL
    )
    + ")"
)
