"""Data-quality audits of the raw trips: listings of suspect rows and table profiles.

A listing is the cleaning rules' own predicates applied at the point of the cleaning
sequence where the rule is judged, so it filters in the scan and never shuffles.  Profiles
are single aggregation passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions import trip_columns as tc
from tripflow.operators import profiling
from tripflow.operators.rules import DEFAULT_RULES, DROPOFF, PICKUP, CleaningRules
from tripflow.operators.sampling import preview
from tripflow.plans.cleaning import RAW_TRIPS_PREPARED_SQL, kept_after_sql, parse_timestamps
from tripflow.session import use_utc
from tripflow.sources.code_tables import PAYMENT_CODES, RATE_CODES, TRIP_TYPE_CODES, VENDOR_CODES
from tripflow.sources.schemas import CLEAN_TRIP_COLUMNS, RAW_TRIP_COLUMNS
from tripflow.sources.tables import read_trips

RECORD_GROUPS = 1 << 16
CROWDED = 10  # times the mean size of a group


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return parse_timestamps(read_trips(spark, data_dir))


# Listings -----------------------------------------------------------------------------------


def null_vendor_trips(raw: DataFrame) -> DataFrame:
    """Raw trips with no vendor, all columns unchanged."""
    return raw.where(F.col("VendorID").isNull())


def dropoff_outside_year(raw: DataFrame, after: bool, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips with a vendor that ended before (or after) the service year, with ``do_year``."""
    edge = tc.year_start(rules.year + 1) if after else tc.year_start(rules.year)
    cond = F.col(DROPOFF) >= edge if after else F.col(DROPOFF) < edge
    return raw.where(rules.vendor_present() & cond).select(
        "trip_id", "VendorID", PICKUP, DROPOFF, F.year(DROPOFF).alias("do_year")
    )


def prior_year_pickups(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips kept for ending in the year although they started in the year before."""
    return raw.where(rules.kept_after(2) & tc.in_year(PICKUP, rules.year - 1)).select(
        "trip_id",
        PICKUP,
        DROPOFF,
        "trip_distance",
        "total_amount",
        tc.duration_seconds(PICKUP, DROPOFF).alias("trip_dur_second"),
    )


def negative_charge_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips whose fare and total are both negative, before the signs are repaired."""
    cond = rules.kept_after(2) & (F.col("fare_amount") < 0) & (F.col("total_amount") < 0)
    return raw.where(cond).select("trip_id", "fare_amount", "tip_amount", "total_amount")


def nonpositive_distance_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips passing the vendor, year and minimum-fare rules with no positive distance."""
    return raw.where(rules.kept_after(3) & (F.col("trip_distance") <= 0)).select(
        "trip_id", "trip_distance", rules.fare().alias("fare_amount"), rules.total().alias("total_amount")
    )


def underpriced_long_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips over the long-trip threshold charged below the metered fare, any total."""
    return raw.where(rules.kept_after(4) & rules.underpriced()).select(
        "trip_id",
        "trip_distance",
        rules.fare().alias("fare_amount"),
        rules.total().alias("total_amount"),
        rules.expected_fare().alias("expected_fare"),
    )


def underpriced_by_mile_band(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The metered-fare check for every distance, summed per whole-mile band."""
    rows = raw.where(rules.kept_after(4)).select(
        F.floor("trip_distance").cast("bigint").alias("mile_band"),
        rules.fare().alias("fare"),
        rules.expected_fare().alias("expected"),
    )
    under = F.col("fare") < F.col("expected")
    return rows.groupBy("mile_band").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(under).alias("underpriced"),
        F.coalesce(F.sum(F.when(under, F.col("expected") - F.col("fare"))), F.lit(0.0)).alias("shortfall"),
    )


def too_fast_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips left after the duration rule whose speed from rounded minutes is too high."""
    return raw.where(rules.kept_after(7) & (rules.velocity() > F.lit(rules.fast_mph))).select(
        "trip_id",
        PICKUP,
        DROPOFF,
        "trip_distance",
        rules.minutes().alias("trip_dur_minute"),
        rules.velocity().alias("avg_velocity"),
    )


def long_duration_trips(raw: DataFrame, minutes: float = 720.0, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips the cleaning job keeps although their meter ran for ``minutes`` or more.

    The rules set no upper bound on duration, so near-24-hour trips survive cleaning; this
    lists them with their speed for review.
    """
    long_enough = rules.minutes() >= F.lit(minutes)
    return raw.where(rules.kept_after(8) & long_enough).select(
        "trip_id",
        PICKUP,
        DROPOFF,
        "trip_distance",
        rules.fare().alias("fare_amount"),
        rules.minutes().alias("trip_dur_minute"),
        rules.velocity().alias("avg_velocity"),
    )


def vendorless_repeat_pairs(raw: DataFrame) -> DataFrame:
    """Vendorless records repeating one trip's times, zones and distance.

    Repeated copies of one record collapse first (a partial aggregation on the key plus
    the record number), so a record sent many times weighs no more than once.
    """
    keys = [PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance"]
    per_record = (
        raw.where(F.col("VendorID").isNull())
        .groupBy(*keys, "trip_id")
        .agg(F.min("fare_amount").alias("lo"), F.max("fare_amount").alias("hi"))
    )
    groups = per_record.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"), F.min("lo").alias("min_fare"), F.max("hi").alias("max_fare")
    )
    return groups.where(F.col("records") > 1)


def repeated_trip_records(raw: DataFrame) -> DataFrame:
    """Record numbers that occur on more than one row, with their number of copies."""
    counts = raw.groupBy("trip_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def distinct_trip_records(raw: DataFrame) -> DataFrame:
    """One row per record; the copies that share a record number are identical.

    Rows are dealt to tasks by record number before copies are dropped, so a task holds the
    records of its share and not all those of the files it reads.  Where a record is repeated
    across a large part of the table, copies are dropped before the shuffle as well; such
    records show in the sizes of groups of record numbers.
    """
    group = F.pmod(F.xxhash64("trip_id"), F.lit(RECORD_GROUPS)).alias("_group")
    sizes = raw.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    # One row for each group.
    crowded = sizes.select("_group", (F.col("_rows") > CROWDED * F.avg("_rows").over(Window.partitionBy())).alias("_crowded"))
    crowded = F.broadcast(crowded.where("_crowded").select("_group"))
    grouped = raw.select("*", group)
    often = grouped.join(crowded, "_group", "left_semi").select(*raw.columns)
    rest = grouped.join(crowded, "_group", "left_anti").select(*raw.columns)
    return rest.repartition("trip_id").distinct().unionAll(often.distinct())


# Jobs over a data folder ----------------------------------------------------------------


def null_vendor_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_vendor_trips(_raw(spark, data_dir))


def dropoff_before_year_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dropoff_outside_year(_raw(spark, data_dir), after=False)


def dropoff_after_year_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dropoff_outside_year(_raw(spark, data_dir), after=True)


def prior_year_pickup_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prior_year_pickups(_raw(spark, data_dir))


def negative_charge_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_charge_trips(_raw(spark, data_dir))


def nonpositive_distance_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nonpositive_distance_trips(_raw(spark, data_dir))


def underpriced_long_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return underpriced_long_trips(_raw(spark, data_dir))


def underpriced_trips_any_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return underpriced_by_mile_band(_raw(spark, data_dir))


def too_fast_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return too_fast_trips(_raw(spark, data_dir))


def vendorless_repeat_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendorless_repeat_pairs(_raw(spark, data_dir))


def long_duration_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_duration_trips(_raw(spark, data_dir))


def repeated_trip_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_trip_records(_raw(spark, data_dir))


def distinct_trip_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_trip_records(_raw(spark, data_dir))


def ordered_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(_raw(spark, data_dir), 20, order_by=["trip_id"])


def schema_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.schema_profile(read_trips(spark, data_dir))


def table_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clean row and column counts from one scan.

    The clean count is the rows passing every cleaning stage, which is exactly what the
    cleaning job keeps (its decode joins drop the same rows as the last stage's codes).
    """
    raw = _raw(spark, data_dir)
    wide = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(DEFAULT_RULES.kept_after(8)).alias("clean_rows")
    )
    return wide.selectExpr(
        f"stack(2, 'raw', raw_rows, {len(raw.columns)}, 'clean', clean_rows, {len(CLEAN_TRIP_COLUMNS)}) "
        "AS (stage, rows, columns)"
    ).select("stage", F.col("rows").cast("bigint"), F.col("columns").cast("int"))


def trip_summary_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.summary_stats(_raw(spark, data_dir), exclude=["trip_id"], exact=True)


def approx_trip_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles from sketches with rank error at most n / 1000, a tenth of the 1% a quick
    profile needs; a smaller sketch is cheaper to update and merge."""
    return profiling.summary_stats(_raw(spark, data_dir), exclude=["trip_id"], exact=False, accuracy=1_000)


def column_null_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_null_counts(_raw(spark, data_dir))


# The coded columns of the raw feed with their documented values.
CODED_COLUMNS = {
    "VendorID": [i for i, _ in VENDOR_CODES],
    "RatecodeID": RATE_CODES,
    "payment_type": [i for i, _ in PAYMENT_CODES],
    "trip_type": [i for i, _ in TRIP_TYPE_CODES],
    "passenger_count": [1, 2, 3, 4],
    "store_and_fwd_flag": ["Y", "N"],
}


def code_value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(_raw(spark, data_dir), CODED_COLUMNS)


# Reference SQL (DuckDB) ---------------------------------------------------------------------

_ALL_RAW = ", ".join(RAW_TRIP_COLUMNS)
_PREP = f"({RAW_TRIPS_PREPARED_SQL}) r"

NULL_VENDOR_TRIPS_SQL = f"SELECT {_ALL_RAW} FROM trip_records WHERE VendorID IS NULL"

DROPOFF_BEFORE_YEAR_TRIPS_SQL = f"""
SELECT trip_id, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       CAST(year(do_ts) AS INTEGER) AS do_year
FROM {_PREP} WHERE VendorID IS NOT NULL AND year(do_ts) < 2020
"""

DROPOFF_AFTER_YEAR_TRIPS_SQL = f"""
SELECT trip_id, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       CAST(year(do_ts) AS INTEGER) AS do_year
FROM {_PREP} WHERE VendorID IS NOT NULL AND year(do_ts) > 2020
"""

PRIOR_YEAR_PICKUP_TRIPS_SQL = f"""
SELECT trip_id, lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance, total_amount,
       CAST(epoch(do_ts) - epoch(pu_ts) AS BIGINT) AS trip_dur_second
FROM {_PREP} WHERE {kept_after_sql(2)} AND year(pu_ts) = 2019
"""

NEGATIVE_CHARGE_TRIPS_SQL = f"""
SELECT trip_id, fare_amount, tip_amount, total_amount
FROM {_PREP} WHERE {kept_after_sql(2)} AND fare_amount < 0 AND total_amount < 0
"""

NONPOSITIVE_DISTANCE_TRIPS_SQL = f"""
SELECT trip_id, trip_distance, fare_abs AS fare_amount, total_abs AS total_amount
FROM {_PREP} WHERE {kept_after_sql(3)} AND trip_distance <= 0
"""

UNDERPRICED_LONG_TRIPS_SQL = f"""
SELECT trip_id, trip_distance, fare_abs AS fare_amount, total_abs AS total_amount,
       2.5 + floor(trip_distance / 0.2) * 0.5 AS expected_fare
FROM {_PREP}
WHERE {kept_after_sql(4)} AND fare_abs > 0 AND trip_distance > 40
  AND fare_abs < 2.5 + floor(trip_distance / 0.2) * 0.5
"""

UNDERPRICED_TRIPS_ANY_DISTANCE_SQL = f"""
SELECT CAST(floor(trip_distance) AS BIGINT) AS mile_band, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE fare_abs < 2.5 + floor(trip_distance / 0.2) * 0.5) AS BIGINT)
         AS underpriced,
       CAST(coalesce(sum(2.5 + floor(trip_distance / 0.2) * 0.5 - fare_abs)
         FILTER (WHERE fare_abs < 2.5 + floor(trip_distance / 0.2) * 0.5), 0) AS DOUBLE) AS shortfall
FROM {_PREP} WHERE {kept_after_sql(4)} GROUP BY 1
"""

TOO_FAST_TRIPS_SQL = f"""
SELECT trip_id, lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance,
       minutes AS trip_dur_minute, trip_distance / (minutes / 60.0) AS avg_velocity
FROM {_PREP} WHERE {kept_after_sql(7)} AND trip_distance / (minutes / 60.0) > 100
"""

LONG_DURATION_TRIPS_SQL = f"""
SELECT trip_id, lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance, fare_abs AS fare_amount,
       minutes AS trip_dur_minute, trip_distance / (minutes / 60.0) AS avg_velocity
FROM {_PREP} WHERE {kept_after_sql(8)} AND minutes >= 720
"""

VENDORLESS_REPEAT_PAIRS_SQL = """
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
       CAST(count(DISTINCT trip_id) AS BIGINT) AS records, min(fare_amount) AS min_fare,
       max(fare_amount) AS max_fare
FROM trip_records WHERE VendorID IS NULL
GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT trip_id) > 1
"""

REPEATED_TRIP_RECORDS_SQL = """
SELECT trip_id, CAST(count(*) AS BIGINT) AS copies FROM trip_records GROUP BY trip_id HAVING count(*) > 1
"""

DISTINCT_TRIP_RECORDS_SQL = f"SELECT DISTINCT {_ALL_RAW} FROM trip_records"

ORDERED_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trip_id) AS INTEGER) AS position, {_ALL_RAW}
FROM trip_records ORDER BY trip_id LIMIT 20
"""

TABLE_SHAPE_SQL = f"""
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS rows, 21 AS columns FROM trip_records
UNION ALL
SELECT 'clean', CAST(count(*) AS BIGINT), 22 FROM {_PREP} WHERE {kept_after_sql(8)}
"""

COLUMN_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share FROM trip_records"
    for c in RAW_TRIP_COLUMNS
)

CODE_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows, "
    f"coalesce(CAST({c} AS VARCHAR) IN ({', '.join(repr(str(v)) for v in vals)}), false) AS listed "
    f"FROM trip_records GROUP BY {c}"
    for c, vals in CODED_COLUMNS.items()
)

_SUMMARY_NUMERIC = [
    "VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type", "congestion_surcharge",
]


def _summary_numeric_sql(c: str) -> str:
    return f"""
SELECT '{c}' AS column_name, CAST(count(v) AS BIGINT) AS non_null, avg(v) AS mean,
       stddev_samp(v) AS stddev, min(v) AS min,
       min(v) FILTER (WHERE running >= 0.25 * n) AS p25,
       min(v) FILTER (WHERE running >= 0.5 * n) AS p50,
       min(v) FILTER (WHERE running >= 0.75 * n) AS p75, max(v) AS max,
       CAST(NULL AS TIMESTAMPTZ) AS min_time, CAST(NULL AS TIMESTAMPTZ) AS max_time
FROM (SELECT CAST({c} AS DOUBLE) AS v,
             count({c}) OVER (ORDER BY CAST({c} AS DOUBLE)
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
             count({c}) OVER () AS n
      FROM trip_records) s
"""


TRIP_SUMMARY_STATS_SQL = " UNION ALL ".join(
    [_summary_numeric_sql(c) for c in _SUMMARY_NUMERIC]
    + [
        f"SELECT '{c}', CAST(count({c}) AS BIGINT), NULL, NULL, NULL, NULL, NULL, NULL, NULL, "
        f"min({c}), max({c}) FROM trip_records"
        for c in ("lpep_pickup_datetime", "lpep_dropoff_datetime")
    ]
)
