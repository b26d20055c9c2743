"""Each filter, join, aggregate and column function on small hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trip_rows import raw_frame, raw_trip
from tripflow.functions import trip_columns as tc
from tripflow.operators import aggregates as agg
from tripflow.operators import filters as flt
from tripflow.operators.decode import decode_payment, decode_trip_type, decode_vendor
from tripflow.session import use_utc
from tripflow.sources.code_tables import code_table


@pytest.fixture(scope="module")
def raw(spark):
    use_utc(spark)
    return raw_frame(
        spark,
        [
            raw_trip(1),
            raw_trip(2, VendorID=None),
            raw_trip(3, pickup="2019-12-31 23:55:00"),
            raw_trip(4, pickup="2020-12-31 23:55:00"),
            raw_trip(5, fare_amount=2.49, trip_distance=0.0, passenger_count=0, seconds=29),
            raw_trip(6, fare_amount=2.5, trip_distance=0.01, passenger_count=4, seconds=30),
        ],
    )


def ids(df):
    return sorted(r.trip_id for r in df.select("trip_id").collect())


def test_row_filters(raw):
    assert ids(flt.require_not_null(raw)) == [1, 3, 4, 5, 6]
    by_dropoff = flt.dropoff_year_filter(raw)
    assert ids(by_dropoff) == [1, 2, 3, 5, 6]
    assert {r.do_year for r in by_dropoff.collect()} == {2020}
    assert ids(flt.pickup_year_filter(raw)) == [1, 2, 4, 5, 6]
    assert ids(flt.min_fare_filter(raw)) == [1, 2, 3, 4, 6]
    assert ids(flt.positive_distance_filter(raw)) == [1, 2, 3, 4, 6]
    assert ids(flt.passenger_range_filter(raw)) == [1, 2, 3, 4, 6]
    minutes = raw.withColumn("trip_dur_minute", tc.trip_minutes("lpep_pickup_datetime", "lpep_dropoff_datetime"))
    assert ids(flt.min_duration_filter(minutes)) == [1, 2, 3, 4, 6]


def test_underpriced_trips_and_exclusion(spark):
    use_utc(spark)
    df = raw_frame(
        spark,
        [
            raw_trip(1, fare_amount=52.0, trip_distance=41.0),
            raw_trip(2, fare_amount=52.0, trip_distance=41.0, total_amount=None),
            raw_trip(3, fare_amount=103.0, trip_distance=40.4),
        ],
    )
    bad = flt.underpriced_trips(df)
    assert [tuple(r) for r in bad.collect()] == [(41.0, 52.0, 10.0), (41.0, 52.0, None)]
    from tripflow.operators.decode import anti_join_exclude

    kept = anti_join_exclude(df, bad, ["trip_distance", "fare_amount", "total_amount"])
    assert ids(kept) == [2, 3]


def test_date_range_and_projection(spark):
    df = spark.createDataFrame(
        [("2019-12-30 23:59:59", 1), ("2019-12-31 00:00:00", 2), ("2020-12-31 23:59:59", 3), ("2021-01-01 00:00:00", 4)],
        "pickup string, v int",
    ).select(F.col("pickup").cast("timestamp").alias("lpep_pickup_datetime"), "v")
    got = flt.pickup_date_range(df, "2019-12-31", "2020-12-31")
    assert sorted(r.v for r in got.collect()) == [2, 3]
    assert flt.pickup_date_range(df, None, "2019-12-30").count() == 1
    assert flt.project_columns(df, ["v", "lpep_pickup_datetime"]).columns == ["v", "lpep_pickup_datetime"]
    reshaped = flt.reshape_columns(df, add={"w": F.col("v") * 2}, drop=["lpep_pickup_datetime"], rename={"v": "value"})
    assert reshaped.columns == ["value", "w"]


def test_decode_joins_drop_unlisted_codes(spark):
    df = spark.createDataFrame(
        [(1, 1, 1), (2, 6, 2), (5, 1, 1), (None, 1, 1), (2, 9, 1), (2, 1, None)],
        "VendorID int, payment_type int, trip_type int",
    )
    out = decode_trip_type(decode_payment(decode_vendor(df)))
    assert sorted(tuple(r) for r in out.select("vendor", "payment", "trip").collect()) == [
        ("Creative Mobile Technologies, LLC", "Credit card", "Street-hail"),
        ("VeriFone Inc", "Voided trip", "Dispatch"),
    ]
    assert code_table(spark, [(7, "x")], "label").collect()[0].asDict() == {"id": 7, "label": "x"}


def test_column_functions(spark):
    df = spark.createDataFrame(
        [(40.4, 29, 0.0), (40.0, 30, 3.0), (0.2, 150, 100.0), (1.0, -90, 100.01), (None, None, None)],
        "miles double, secs long, mph double",
    )
    got = df.select(
        tc.metered_fare("miles").alias("fare"),
        tc.duration_minutes("secs").alias("mins"),
        tc.doubtful_flag("mph").alias("flag"),
        tc.average_velocity("miles", tc.duration_minutes("secs")).alias("speed"),
    ).collect()
    assert [r.fare for r in got] == [103.0, 102.5, 3.0, 5.0, None]
    assert [r.mins for r in got] == [0.0, 1.0, 3.0, -2.0, None]
    assert [r.flag for r in got] == [1, 0, 0, 1, 0]
    assert got[0].speed is None and got[1].speed == 2400.0


def test_calendar_parts_and_durations(spark):
    use_utc(spark)
    df = raw_frame(spark, [raw_trip(1, pickup="2020-02-29 23:59:30", seconds=45)])
    parts = df.select(
        *[v.alias(k) for k, v in tc.calendar_parts("lpep_pickup_datetime", "pu").items()],
        tc.duration_seconds("lpep_pickup_datetime", "lpep_dropoff_datetime").alias("secs"),
        tc.repair_sign(F.lit(-3.5)).alias("fixed"),
    ).first()
    assert (parts.pu_year, parts.pu_month, parts.pu_date, parts.pu_day) == (2020, 2, "2020-02-29", "Sat")
    assert (parts.pu_hour, parts.pu_minute, parts.secs, parts.fixed) == (23, 59, 45, 3.5)
    assert df.select(tc.parse_timestamp(F.lit("2020-02-30 10:15:00")).alias("t")).first().t is None


def test_aggregates_and_orderings(spark):
    df = spark.createDataFrame(
        [("Mon", 1, 1, 10.0, "Cash"), ("Mon", 1, 1, None, "Cash"), ("Tue", 5, 2, 4.0, "Dispute")],
        "pu_day string, pu_hour int, pu_month int, total_amount double, payment string",
    )
    assert sorted(tuple(r) for r in agg.day_hour_counts(df).collect()) == [("Mon", 1, 2), ("Tue", 5, 1)]
    heat = {r.pu_day: r for r in agg.weekday_reindex(agg.day_hour_pivot(df)).collect()}
    assert heat["Mon"].h01 == 2 and heat["Mon"].h00 is None and heat["Sun"].day_order == 7
    assert sorted(tuple(r) for r in agg.monthly_income(df).collect()) == [(1, 1, 10.0), (2, 1, 4.0)]
    assert sorted(tuple(r) for r in agg.monthly_orders(df).collect()) == [(1, 2), (2, 1)]
    assert [tuple(r) for r in agg.payment_counts(df).orderBy("position").collect()] == [
        (1, "Dispute", 1),
        (2, "Cash", 2),
    ]
    assert [r.pu_day for r in agg.sort_by_key(df, ["pu_day"], ascending=False).collect()][0] == "Tue"
    empty = df.where(F.lit(False))
    assert tuple(agg.distance_duration_max(empty.withColumns(
        {"trip_distance": F.lit(1.0), "trip_dur_minute": F.lit(1.0)})).first()) == (None, None)


def test_code_tables_hold_the_labels(spark):
    from tripflow.sources.code_tables import payment_table, trip_type_table, vendor_table

    assert sorted(tuple(r) for r in vendor_table(spark).collect()) == [
        (1, "Creative Mobile Technologies, LLC"),
        (2, "VeriFone Inc"),
    ]
    assert [r.payment for r in payment_table(spark).orderBy("id").collect()] == [
        "Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip",
    ]
    assert sorted(tuple(r) for r in trip_type_table(spark).collect()) == [(1, "Street-hail"), (2, "Dispatch")]


def test_long_code_tables_decode_without_a_broadcast_hint(spark):
    from tripflow.operators.decode import MAX_BROADCAST_CODES, decode

    pairs = [(k, f"code {k}") for k in range(MAX_BROADCAST_CODES + 1)]
    trips = spark.createDataFrame([(3,), (MAX_BROADCAST_CODES,), (-1,), (None,)], "code int")
    assert sorted(r[0] for r in decode(trips, pairs, "code", "label").collect()) == [f"code {MAX_BROADCAST_CODES}", "code 3"]
