"""Jobs that compare trips with others on their route, on rows made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from tripflow.operators.outlines import METRES_PER_MILE, gap
from tripflow.plans import routes
from tripflow.plans.cleaning import clean_trips
from tripflow.sources.schemas import GEOMETRY
from tripflow.sources.tables import read_trips
from trip_rows import raw_frame, raw_trip, ts


def test_shareable_trips_equal_comparing_all_pairs(spark):
    draw = random.Random(5)
    start = ts("2020-03-31 23:30:00")
    rows = []
    for k in range(400):
        at = start + timedelta(seconds=draw.randrange(0, 14_400, 30), microseconds=draw.choice([0, 0, 1]))
        rows.append(raw_trip(k, passenger_count=draw.randint(1, 4), PULocationID=draw.choice([74, 74, 74, 8]), DOLocationID=draw.choice([74, 9])))
        rows[-1].update(lpep_pickup_datetime=at, lpep_dropoff_datetime=at + timedelta(minutes=9))
    found = routes.shareable_trips(raw_frame(spark, rows + rows[:40] + [raw_trip(900, passenger_count=9)]))

    def share(a: dict, b: dict) -> bool:
        same = all(a[x] == b[x] for x in routes.ROUTE)
        near = abs(a["lpep_pickup_datetime"] - b["lpep_pickup_datetime"]) <= timedelta(seconds=300)
        return same and near and a["passenger_count"] + b["passenger_count"] <= 4

    wanted: dict[tuple, list[int]] = {}
    for a in rows:
        count = wanted.setdefault((a["PULocationID"], a["DOLocationID"]), [0, 0])
        count[0] += 1
        count[1] += any(share(a, b) for b in rows if b is not a)
    assert {tuple(r)[:2]: list(r)[2:] for r in found.collect()} == wanted
    assert any(0 < shareable < trips for trips, shareable in wanted.values())


def test_a_value_at_the_limit_is_not_unusual(spark):
    # Quartiles 2 and 3 miles: the limits are -1 and 6.
    miles = [2.0, 2.0, 2.0, 3.0, 3.0, 3.0, 6.0, 6.01]
    rows = [raw_trip(k, trip_distance=x) for k, x in enumerate(miles)] + [raw_trip(50, DOLocationID=3, trip_distance=30.0)]
    clean = clean_trips(raw_frame(spark, rows + rows[-2:]), keep=["trip_id"])
    assert [(r["trip_id"], r["unusual"]) for r in routes.unusual_route_trips(clean).collect()] == [(7, ["trip_distance"])]


def _box(x: float, y: float, size: float = 1.0, height: float | None = None) -> np.ndarray:
    high = size if height is None else height
    return np.array([(x, y), (x + size, y), (x + size, y + high), (x, y + high), (x, y)], float)


@pytest.mark.parametrize(
    "a, b, expected",
    [
        ([[_box(0, 0)]], [[_box(3, 0)]], 2.0),
        ([[_box(0, 0)]], [[_box(4, 5)]], 5.0),  # corner to corner
        ([[_box(0, 0)]], [[np.array([(0, 3), (3, 0), (3, 3), (0, 3)], float)]], math.sqrt(0.5)),  # corner to an edge
        ([[_box(0, 0)]], [[_box(1, 0.3)]], 0.0),  # edges touch
        ([[_box(-5, 0, 11, 1)]], [[_box(0, -5, 1, 11)]], 0.0),  # a cross: no corner lies in the other area
        ([[_box(0, 0, 10)]], [[_box(4, 4)]], 0.0),  # one within the other
        ([[_box(0, 0, 10), _box(2, 2, 6)]], [[_box(4, 5)]], 2.0),  # within its hole
        ([[_box(0, 0)], [_box(20, 0)]], [[_box(40, 0)], [_box(23, 0)]], 2.0),  # several polygons
        ([[_box(0, 0)[:4]]], [[_box(-3, 0)]], 2.0),  # a ring that isn't closed
        ([[np.array([(5.0, 0.5)])]], [[_box(0, 0)]], 4.0),  # a single point
    ],
)
def test_gap_between_areas(a, b, expected):
    assert gap(a, b) == pytest.approx(expected, abs=1e-12)
    assert gap(b, a) == gap(a, b)
    assert gap(a[::-1], [[ring[::-1] for ring in polygon] for polygon in b]) == pytest.approx(expected, abs=1e-12)


def test_impossibly_short_trips(spark):
    mile = METRES_PER_MILE
    shapes = {1: [_box(0, 0, mile)], 2: [_box(4 * mile, 0, mile)], 3: [_box(mile, 0, mile)]}
    zones = [(k, [[[(float(x), float(y)) for x, y in ring] for ring in polygon]]) for k, polygon in shapes.items()]
    zones += [(2, [[[(float(x), float(y)) for x, y in _box(9 * mile, 0, mile)]]]), (4, [])]
    zones = spark.createDataFrame(zones, "LocationID int, geometry " + GEOMETRY.simpleString())
    ends = [(1, 2, 2.5), (2, 1, 2.5), (1, 2, 3.5), (1, 3, 0.1), (1, 1, 0.1), (2, 3, 1.9), (1, 4, 0.1), (1, 77, 0.1)]
    rows = [raw_trip(k, PULocationID=a, DOLocationID=b, trip_distance=miles) for k, (a, b, miles) in enumerate(ends)]
    clean = clean_trips(raw_frame(spark, rows + rows[:1]), keep=["trip_id"])
    expected = [(0, 1, 2, 2.5, 3.0), (0, 1, 2, 2.5, 3.0), (1, 2, 1, 2.5, 3.0), (5, 2, 3, 1.9, 2.0)]
    assert rows_of_spark(routes.impossibly_short_trips(clean, zones)) == expected


def test_trip_times_are_predicted_from_earlier_trips_only(spark, mid_dir):
    raw = read_trips(spark, mid_dir)
    clean = clean_trips(raw, keep=["trip_id"])
    found = {r["trip_id"]: r for r in routes.trip_time_prediction(clean).collect()}
    assert all(math.isfinite(r["predicted_minutes"]) and r["predicted_minutes"] >= 0 for r in found.values())
    usual = median(r[0] for r in clean.where("pu_date < '2020-12-01'").select("trip_dur_minute").collect())
    error = median(abs(r["predicted_minutes"] - r["actual_minutes"]) for r in found.values())
    assert error <= 0.75 * median(abs(usual - r["actual_minutes"]) for r in found.values())

    december = F.col("pu_date") >= "2020-12-01"
    fewer = clean.where(~december | (F.col("trip_id") % 3 == 0))
    changed = fewer.withColumn("trip_dur_minute", F.when(december, 999.0).otherwise(F.col("trip_dur_minute")))
    again = routes.trip_time_prediction(changed).collect()
    assert again and all(r["predicted_minutes"] == found[r["trip_id"]]["predicted_minutes"] for r in again)


def test_trip_times_without_earlier_trips(spark):
    clean = clean_trips(raw_frame(spark, [raw_trip(1, pickup="2020-12-05 10:00:00")]), keep=["trip_id"])
    assert [tuple(r) for r in routes.trip_time_prediction(clean).collect()] == [(1, 0.0, 10.0)]
