"""Occupancy, removed trips, deliveries, the dashboard run and the demand forecast, on rows made up
for the tests and against plain Python."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from tripflow.plans import audits, cleaning, dashboard, deliveries, forecasts, occupancy
from tripflow.sources.tables import read_trips, zone_lookup_scan
from trip_rows import raw_frame, raw_trip

HOUR = timedelta(hours=1)


def test_trips_under_way_equal_counting_every_moment(spark):
    trips = [
        ("2020-01-01 00:00:00", 3600),  # ends as the next one starts
        ("2020-01-01 01:00:00", 60),
        ("2019-12-31 23:50:00", 1200),
        ("2008-05-01 10:00:00", 378_691_200),  # a meter with a wrong clock: twelve years
        ("2020-06-01 10:15:00", 5 * 3600),  # spans hours in which nothing else happens
        ("2020-06-01 10:15:00", 61),
        ("2020-12-31 23:00:00", 3599),
    ]
    rows = [raw_trip(k, pickup=start, seconds=length) for k, (start, length) in enumerate(trips)]
    rows += [rows[4], raw_trip(50, seconds=20), raw_trip(51, VendorID=None)]
    found = {r["hour_start"]: r for r in occupancy.trips_under_way_by_hour(raw_frame(spark, rows)).collect()}
    spans = [(datetime.fromisoformat(start), datetime.fromisoformat(start) + timedelta(seconds=length)) for start, length in trips]
    hours = [datetime(2020, 1, 1) + k * HOUR for k in range(8784)]
    assert sorted(found) == hours
    for hour in hours:
        moments = [hour] + [start for start, _ in spans if hour <= start < hour + HOUR]
        peak = max(sum(start <= x < end for start, end in spans) for x in moments)
        mean = sum(max(timedelta(0), min(end, hour + HOUR) - max(start, hour)) / HOUR for start, end in spans)
        assert found[hour]["peak_trips"] == peak
        assert found[hour]["mean_trips"] == pytest.approx(mean)


def test_removed_and_clean_trips_add_up(spark, mid_dir):
    raw = read_trips(spark, mid_dir)
    left = {r["stage"]: r["rows"] for r in cleaning.cleaning_funnel(raw).collect()}
    removed = cleaning.removed_trips_job(spark, mid_dir)
    assert removed.columns == [*raw.columns, "removed_at"]
    counts = {r["removed_at"]: r["count"] for r in removed.groupBy("removed_at").count().collect()}
    assert counts == {k: left[k - 1] - left[k] for k in range(1, 9) if left[k - 1] > left[k]}


def test_demand_forecast_knows_nothing_of_the_days_it_forecasts(spark, mid_dir):
    clean, lookup = cleaning.clean_trips(read_trips(spark, mid_dir)), zone_lookup_scan(spark, mid_dir)
    found = forecasts.zone_demand_forecast(clean, lookup).toPandas()
    keys = ["LocationID", "pu_date", "pu_hour"]
    found = found.sort_values(keys, ignore_index=True)
    assert len(found) == lookup.count() * 31 * 24 and found["forecast"].ge(0).all()
    changed = clean.where("pu_date < '2020-12-01' or pu_hour = 3").withColumn("PULocationID", F.when(F.col("pu_date") >= "2020-12-01", 7).otherwise(F.col("PULocationID")))
    other = forecasts.zone_demand_forecast(changed, lookup).toPandas().sort_values(keys, ignore_index=True)
    assert other["forecast"].round(12).equals(found["forecast"].round(12)) and not other["actual"].equals(found["actual"])
    november = clean.where("pu_date between '2020-11-01' and '2020-11-30'").groupBy("PULocationID", "pu_hour").count().toPandas()
    november = november.rename(columns={"PULocationID": "LocationID"})
    naive = found.merge(november, "left", ["LocationID", "pu_hour"])["count"].fillna(0) / 30
    assert ((found["forecast"] - found["actual"]) ** 2).sum() < ((naive - found["actual"]) ** 2).sum()
    assert found["forecast"].sum() == pytest.approx(naive.sum(), rel=0.1)


def test_demand_forecast_without_trips(spark, sf_dir):
    clean = cleaning.clean_trips(read_trips(spark, sf_dir)).limit(0)
    found = forecasts.zone_demand_forecast(clean, zone_lookup_scan(spark, sf_dir), date(2020, 12, 1), date(2020, 12, 2))
    assert found.agg(F.sum("forecast"), F.sum("actual"), F.count("*")).first()[:] == (0.0, 0, 265 * 48)


def test_distinct_records_meet_before_copies_are_dropped(spark):
    """A task must not hold all records of the files it reads."""
    raw = spark.range(100).select(F.col("id").alias("trip_id"), (F.col("id") % 7).alias("zone"))
    plan = audits.distinct_trip_records(raw)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"HashAggregate.*\n.*HashAggregate.*\n.*Exchange hashpartitioning\(trip_id#\d+L, \d+\), REPARTITION", plan)


def test_distinct_records_with_one_record_in_most_rows(spark):
    rows = spark.range(30_000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 2_000).otherwise(7).alias("trip_id"))
    rows = rows.withColumn("fare", F.when(F.col("trip_id") != 7, F.col("trip_id") / 4))
    rows = rows.unionAll(spark.range(50).select(F.lit(None).cast("long"), F.col("id") % 5 + 0.5))
    got = sorted(map(str, audits.distinct_trip_records(rows).collect()))
    assert got == sorted({str(x) for x in rows.collect()}) and len(got) == 206
