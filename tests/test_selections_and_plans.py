"""Selection semantics, batch reports against single-selection reports, and plan shape."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from trip_rows import raw_frame, raw_trip
from tripflow.operators import aggregates as agg
from tripflow.operators.selection import MAX_SELECTIONS, Selection, normalize_requests, selection_filter
from tripflow.plans.cleaning import clean_trips
from tripflow.plans.reports import demand_heatmap
from tripflow.session import use_utc
from tripflow.sources.code_tables import PAYMENT_LABELS, VENDOR_LABELS
from tripflow.sources.tables import read_selections, read_trips


@pytest.fixture(scope="module")
def clean(spark, mid_dir):
    use_utc(spark)
    return clean_trips(read_trips(spark, mid_dir))


def test_payments_none_means_any_and_empty_means_none(clean):
    any_payment = Selection(payments=None)
    no_payment = Selection(payments=())
    assert selection_filter(clean, no_payment).count() == 0
    assert selection_filter(clean, any_payment).count() == clean.where(
        F.col("passenger_count").between(1, 2)
    ).count()


def test_label_with_trailing_dot_matches_nothing(clean):
    assert selection_filter(clean, Selection(vendors=("VeriFone Inc.",))).count() == 0


def test_heatmap_cells_sum_to_selected_rows(clean):
    heat = demand_heatmap(clean)
    rows = heat.collect()
    assert [r.pu_day for r in rows] == ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
    total = sum(v for r in rows for v in r[2:] if v is not None)
    assert total == selection_filter(clean).count()
    assert all(v is None or v > 0 for r in rows for v in r[2:])


def test_heatmap_day_without_trips_is_a_row_of_nulls(spark):
    use_utc(spark)
    # 2020-06-01 is a Monday; no trip on any other day.
    trips = clean_trips(raw_frame(spark, [raw_trip(1), raw_trip(2, pickup="2020-06-01 17:30:00")]))
    rows = {r.pu_day: r for r in demand_heatmap(trips).collect()}
    assert rows["Mon"].h10 == 1 and rows["Mon"].h17 == 1 and rows["Mon"].h11 is None
    assert all(v is None for v in rows["Sun"][2:])


def test_monthly_orders_sum_to_selected_rows(clean):
    assert agg.monthly_orders(selection_filter(clean)).agg(F.sum("order_per_month")).first()[0] == (
        selection_filter(clean).count()
    )


def test_distinct_selections_stay_bounded(spark, mid_dir):
    reqs = normalize_requests(read_selections(spark, mid_dir), VENDOR_LABELS, PAYMENT_LABELS)
    assert reqs.select("sel").distinct().count() <= MAX_SELECTIONS


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_clean_plan_is_one_scan_three_broadcasts_no_shuffle(spark, sf_dir):
    use_utc(spark)
    plan = _plan(clean_trips(read_trips(spark, sf_dir)))
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 3
    assert tree.count("Scan parquet") == 1
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_year_and_codes_reach_the_parquet_reader(spark, sf_dir):
    use_utc(spark)
    plan = _plan(clean_trips(read_trips(spark, sf_dir)))
    assert "GreaterThanOrEqual(lpep_dropoff_datetime,2020-01-01" in plan
    assert "In(VendorID, [1,2])" in plan


def test_reports_aggregate_partially_before_shuffle(spark, sf_dir):
    use_utc(spark)
    plan = _plan(agg.monthly_income(selection_filter(clean_trips(read_trips(spark, sf_dir)))))
    assert plan.count("HashAggregate") >= 2
    assert "partial_" in plan
