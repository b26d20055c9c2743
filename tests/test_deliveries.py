"""Deliveries compared with earlier ones, and files that are delivered again."""

from __future__ import annotations

import numpy as np
from tripflow.operators.drift import value_counts_by_batch, value_drift
from tripflow.plans.cleaning import clean_trips


def test_drift_equals_comparing_all_values(spark):
    draw = np.random.default_rng(3)
    batches = {
        "2020-01": [0.0, -0.0, None, 1.5],
        "2020-02": [-0.0, 0.0, 0.0, 0.0, 1.5, 1.5],  # the same shares as before
        "2020-03": draw.normal(0, 1, 3000).round(3).tolist() + [None] * 5,
        "2020-04": draw.normal(2, 1, 3000).round(3).tolist(),
        "2020-05": [None, None],
        "2020-06": [1e9],
    }
    rows = [(name, x, None) for name, own in batches.items() for x in own]
    counts = value_counts_by_batch(spark.createDataFrame(rows, "month string, a double, b int"), "month", ["a", "b"])
    found = {(r["month"], r["column_name"]): (r["rows"], r["nulls"], r["shift"]) for r in value_drift(counts, "month").collect()}
    assert len(found) == 2 * len(batches)
    earlier = np.zeros(0)
    for name, own in batches.items():
        known = np.sort([x for x in own if x is not None])
        size, nulls, shift = found[name, "a"]
        assert (size, nulls) == (len(own), len(own) - len(known))
        if len(known) and len(earlier):
            every = np.concatenate([known, earlier])
            shares = [np.searchsorted(np.sort(x), every, "right") / len(x) for x in (known, earlier)]
            assert abs(shift - np.abs(shares[0] - shares[1]).max()) < 1e-12
        else:
            assert shift is None
        assert found[name, "b"] == (len(own), len(own), None)
        earlier = np.concatenate([earlier, known])
    assert found["2020-02", "a"][2] == 0
    assert found["2020-06", "a"][2] == 1.0
