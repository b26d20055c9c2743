"""Property tests: column functions against plain Python on generated values."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripflow.functions import trip_columns as tc

seconds = st.integers(min_value=-200_000, max_value=200_000)
miles = st.floats(min_value=0.0, max_value=5_000.0, allow_nan=False, allow_infinity=False)


def _round_half_away(x: float) -> float:
    return float(Decimal(x).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(seconds, min_size=1, max_size=200))
def test_rounded_minutes_round_halves_away_from_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s long")
    got = [r[0] for r in df.select(tc.duration_minutes("s")).collect()]
    assert got == [_round_half_away(v / 60.0) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(miles, min_size=1, max_size=200))
def test_metered_fare_is_the_binary_double_formula(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "m double")
    got = [r[0] for r in df.select(tc.metered_fare("m")).collect()]
    assert got == [2.5 + math.floor(v / 0.2) * 0.5 for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(miles, st.integers(min_value=1, max_value=3000)), min_size=1, max_size=200))
def test_speed_and_flag(spark, pairs):
    df = spark.createDataFrame([(m, float(n)) for m, n in pairs], "m double, n double")
    rows = df.select(tc.average_velocity("m", "n").alias("v"), tc.doubtful_flag(tc.average_velocity("m", "n")).alias("f")).collect()
    for (m, n), r in zip(pairs, rows):
        v = m / (n / 60.0)
        assert math.isclose(r.v, v, rel_tol=1e-12, abs_tol=0.0)
        assert r.f == (1 if v < 3 or v > 100 else 0)


@pytest.fixture(scope="module")
def small_clean(spark, sf_dir):
    """The clean table of the smallest scale, cached for the repeated checks of this module
    and released afterwards so other tests plan against the files."""
    from tripflow.plans.cleaning import clean_trips
    from tripflow.session import use_utc
    from tripflow.sources.tables import read_trips

    use_utc(spark)
    clean = clean_trips(read_trips(spark, sf_dir)).cache()
    yield clean
    clean.unpersist()


_VENDORS = ["Creative Mobile Technologies, LLC", "VeriFone Inc", "VeriFone Inc."]
_PAYMENTS = ["Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip", "cash"]

selections = st.tuples(
    st.lists(st.sampled_from(_VENDORS), max_size=4),
    st.one_of(st.none(), st.lists(st.sampled_from(_PAYMENTS), max_size=7)),
    st.integers(min_value=0, max_value=5),
    st.integers(min_value=0, max_value=5),
)
