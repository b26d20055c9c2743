"""Queries whose result has no exact SQL: approximations against exact values, the schema
listing against the schema, and the watermarked stream against a hand-worked arrival."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import duck, scale_dir
from trip_rows import raw_frame, raw_trip
from tripflow.plans import audits, reports
from tripflow.plans.cleaning import CLEAN_TRIPS_WITH_ID_SQL
from tripflow.session import use_utc
from tripflow.sources.tables import read_trips
from tripflow.streaming.trips import watermarked_monthly_counts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return scale_dir(request.param)


def _ranks_ok(values: list[float], q: float, p: float) -> bool:
    """q occurs in values and one of its ranks lies within 0.01 n of p n."""
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == q]
    return bool(ranks) and any(abs(r - p * n) <= 0.01 * n for r in ranks)


def test_approx_duration_quantiles_within_rank_tolerance(spark, folder):
    got = {r.pu_month: r for r in reports.approx_duration_quantiles_job(spark, folder).collect()}
    con = duck(folder)
    rows = con.execute(f"SELECT pu_month, trip_dur_minute FROM ({CLEAN_TRIPS_WITH_ID_SQL}) c").fetchall()
    by_month: dict[int, list[float]] = {}
    for m, v in rows:
        by_month.setdefault(m, []).append(v)
    assert set(got) == set(by_month)
    for m, values in by_month.items():
        r = got[m]
        assert r.trips == len(values) and r.max_minutes == max(values)
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _ranks_ok(values, q, p)


def test_approx_routes_within_five_percent(spark, folder):
    got = {r.pu_month: r for r in reports.approx_distinct_routes_job(spark, folder).collect()}
    con = duck(folder)
    exact = dict(
        con.execute(
            f"SELECT pu_month, count(DISTINCT (PULocationID, DOLocationID)) FROM ({CLEAN_TRIPS_WITH_ID_SQL}) c GROUP BY 1"
        ).fetchall()
    )
    for m, e in exact.items():
        assert abs(got[m].routes - e) <= 0.05 * e
        assert got[m].routes <= got[m].trips


def test_approx_summary_within_rank_tolerance(spark, folder):
    approx = {r.column_name: r for r in audits.approx_trip_summary_job(spark, folder).collect()}
    exact = {r.column_name: r for r in audits.trip_summary_stats_job(spark, folder).collect()}
    assert set(approx) == set(exact)
    raw = read_trips(spark, folder)
    for name, e in exact.items():
        a = approx[name]
        assert (a.non_null, a.min, a.max, a.min_time, a.max_time) == (e.non_null, e.min, e.max, e.min_time, e.max_time)
        if e.mean is not None:
            assert abs(a.mean - e.mean) <= 1e-9 * max(1.0, abs(e.mean))
        if a.min_time is None and a.non_null:
            values = [r[0] for r in raw.select(F.col(name).cast("double")).where(F.col(name).isNotNull()).collect()]
            for p, q in ((0.25, a.p25), (0.5, a.p50), (0.75, a.p75)):
                assert _ranks_ok(values, q, p)
        if a.non_null == 0:
            assert (a.p25, a.p50, a.p75) == (None, None, None)


def test_schema_profile_lists_the_columns(spark, sf_dir):
    rows = audits.schema_profile_job(spark, sf_dir).orderBy("position").collect()
    schema = read_trips(spark, sf_dir).schema
    assert [(r.position, r.name, r.type) for r in rows] == [
        (i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)
    ]


def test_watermark_closes_months_and_accounts_for_every_record(spark):
    use_utc(spark)
    work = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    arrivals = [
        [raw_trip(1, pickup="2020-01-05 09:00:00"), raw_trip(2, pickup="2020-01-06 09:00:00"),
         raw_trip(3, pickup="2020-01-07 09:00:00"), raw_trip(4, pickup="2020-02-03 09:00:00"),
         raw_trip(5, pickup="2020-02-04 09:00:00")],
        [raw_trip(6, pickup="2020-03-02 09:00:00")],
        [raw_trip(7, pickup="2020-01-20 09:00:00")],
        [raw_trip(8, pickup="2020-05-02 09:00:00"), raw_trip(9, pickup="2035-05-02 09:00:00")],
    ]
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for i, rows in enumerate(arrivals):
        chunk = os.path.join(work, f"chunk{i}")
        raw_frame(spark, rows).coalesce(1).write.parquet(chunk)
        part = [f for f in os.listdir(chunk) if f.startswith("part-")][0]
        os.rename(os.path.join(chunk, part), os.path.join(source, f"arrival{i}.parquet"))
        got = watermarked_monthly_counts(spark, source, out, ckpt)
    counts = {(r.pu_year, r.pu_month): (r.trips, r.late_trips, r.future_trips, r.final) for r in got.collect()}
    assert counts == {
        (2020, 1): (3, 1, 0, True),
        (2020, 2): (2, 0, 0, True),
        (2020, 3): (1, 0, 0, True),
        (2020, 5): (1, 0, 0, False),
        (2035, 5): (0, 0, 1, False),
    }
