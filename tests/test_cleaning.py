"""Cleaning rules at their thresholds, the pickup features job, and the equivalence of the
underpriced-trip filter with the anti join it replaces."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from trip_rows import raw_frame, raw_trip
from tripflow.operators.decode import anti_join_exclude
from tripflow.operators.filters import underpriced_trips
from tripflow.operators.rules import DEFAULT_RULES
from tripflow.plans.cleaning import (
    clean_trips,
    clean_trips_flagged,
    cleaning_funnel,
    parse_timestamps,
    pickup_features,
)
from tripflow.session import use_utc
from tripflow.sources.schemas import CLEAN_TRIP_SCHEMA
from tripflow.sources.tables import read_trips

# (trip_id, changes, kept by the cleaning job)
CASES = [
    (1, {}, True),
    (2, {"VendorID": None}, False),
    (3, {"VendorID": 5}, False),
    (4, {"payment_type": 9}, False),
    (5, {"trip_type": None}, False),
    (6, {"pickup": "2019-12-31 23:55:00", "seconds": 600}, True),
    (7, {"pickup": "2020-12-31 23:55:00", "seconds": 600}, False),
    (8, {"fare_amount": -8.0, "total_amount": -10.0}, True),
    (9, {"fare_amount": 2.49}, False),
    (10, {"fare_amount": 2.5}, True),
    (11, {"fare_amount": -2.5}, True),
    (12, {"trip_distance": 0.0}, False),
    (13, {"trip_distance": 0.01}, True),
    (14, {"fare_amount": 52.0, "trip_distance": 40.0}, True),
    (15, {"fare_amount": 52.0, "trip_distance": 40.01}, False),
    (16, {"fare_amount": 52.0, "trip_distance": 41.0, "total_amount": None}, True),
    (17, {"trip_distance": 40.4, "fare_amount": 103.0}, True),
    (18, {"trip_distance": 40.4, "fare_amount": 102.5}, False),
    (19, {"passenger_count": None}, False),
    (20, {"passenger_count": 0}, False),
    (21, {"passenger_count": 4}, True),
    (22, {"passenger_count": 5}, False),
    (23, {"seconds": -60}, False),
    (24, {"seconds": 29}, False),
    (25, {"seconds": 30}, True),
    (26, {"seconds": 150}, True),
    (27, {"seconds": 3600, "fare_amount": 300.0, "trip_distance": 2.99}, True),
    (28, {"seconds": 3600, "fare_amount": 300.0, "trip_distance": 3.0}, True),
    (29, {"seconds": 3600, "fare_amount": 300.0, "trip_distance": 100.0}, True),
    (30, {"seconds": 3600, "fare_amount": 300.0, "trip_distance": 100.01}, True),
]


@pytest.fixture(scope="module")
def boundary(spark):
    use_utc(spark)
    return raw_frame(spark, [raw_trip(i, **c) for i, c, _ in CASES])


@pytest.fixture(scope="module")
def flagged(boundary):
    return {r["trip_id"]: r for r in clean_trips_flagged(boundary).collect()}


def test_each_rule_at_its_threshold(flagged):
    kept = {i for i, _, k in CASES if k}
    assert set(flagged) == kept


def test_prior_year_pickup_joins_december(flagged):
    assert flagged[6]["pu_month"] == 12 and flagged[6]["pu_year"] == 2019


def test_signs_repaired(flagged):
    assert (flagged[8]["fare_amount"], flagged[8]["total_amount"]) == (8.0, 10.0)
    assert flagged[11]["fare_amount"] == 2.5


def test_rounded_minutes(flagged):
    assert flagged[25]["trip_dur_minute"] == 1.0
    assert flagged[26]["trip_dur_minute"] == 3.0


def test_doubtful_speed_bounds(flagged):
    assert [flagged[i]["doubtful"] for i in (27, 28, 29, 30)] == [1, 0, 0, 1]
    assert flagged[28]["avg_velocity"] == 3.0


def test_clean_schema_is_the_22_columns(boundary):
    got = [(f.name, f.dataType) for f in clean_trips(boundary).schema.fields]
    assert got == [(f.name, f.dataType) for f in CLEAN_TRIP_SCHEMA.fields]


def test_decoded_labels(flagged):
    row = flagged[1]
    assert (row["vendor"], row["payment"], row["trip"]) == ("VeriFone Inc", "Credit card", "Street-hail")
    assert (row["pu_day"], row["pu_date"], row["pu_hour"]) == ("Mon", "2020-06-01", 10)


def test_pickup_features_year_by_pickup(spark, boundary):
    ids = {r["PULocationID"] for r in pickup_features(boundary).collect()}
    kept = pickup_features(boundary.where(F.col("trip_id").isin(6, 7))).collect()
    assert len(kept) == 1 and kept[0]["lpep_pickup_datetime"].year == 2020
    assert ids == {74}


def test_pickup_features_keeps_negative_and_vendorless(spark, boundary):
    rows = {r["VendorID"]: r for r in pickup_features(boundary.where(F.col("trip_id").isin(2, 23))).collect()}
    assert rows[None]["trip_time_min"] == 10.0
    assert rows[2]["trip_time_min"] == -1.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_anti_join_equals_filter(spark, scale):
    """The anti join against underpriced rows removes exactly the rows the rule removes."""
    use_utc(spark)
    raw = parse_timestamps(read_trips(spark, scale_dir(scale)))
    before = raw.where(DEFAULT_RULES.kept_after(4)).withColumns(
        {"fare_amount": F.abs("fare_amount"), "total_amount": F.abs("total_amount")}
    )
    joined = anti_join_exclude(before, underpriced_trips(before), ["trip_distance", "fare_amount", "total_amount"])
    filtered = raw.where(DEFAULT_RULES.kept_after(5))
    assert sorted(r.trip_id for r in joined.select("trip_id").collect()) == sorted(
        r.trip_id for r in filtered.select("trip_id").collect()
    )


def test_funnel_never_grows_and_ends_at_clean_count(spark, mid_dir):
    use_utc(spark)
    raw = read_trips(spark, mid_dir)
    rows = [r["rows"] for r in cleaning_funnel(raw).orderBy("stage").collect()]
    assert rows == sorted(rows, reverse=True)
    assert rows[-1] == clean_trips(raw).count()


def test_clean_result_survives_repartitioning(spark, sf_dir):
    use_utc(spark)
    raw = read_trips(spark, sf_dir)
    a = sorted(map(tuple, clean_trips(raw).collect()))
    b = sorted(map(tuple, clean_trips(raw.repartition(7)).collect()))
    assert a == b
