"""Map projection against an independent iterative inverse; exact-size samples."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.functions.lambert import ZONE_GRID
from tripflow.plans.reports import distance_time_points
from tripflow.plans.cleaning import clean_trips
from tripflow.plans.zones import zone_area_layer
from tripflow.session import use_utc
from tripflow.sources.tables import read_trips, zone_scan


def _inverse_iterative(x, y):
    """Snyder's inverse with latitude found by fixed-point iteration (not the series)."""
    p = ZONE_GRID
    e = math.sqrt(p.e2)
    n, big_f, rho0 = p.constants()
    rho = np.sign(n) * np.sqrt(x**2 + (rho0 - y) ** 2)
    theta = np.arctan2(x, rho0 - y)
    t = (rho / (p.a * big_f)) ** (1 / n)
    phi = np.pi / 2 - 2 * np.arctan(t)
    for _ in range(20):
        es = e * np.sin(phi)
        phi = np.pi / 2 - 2 * np.arctan(t * ((1 - es) / (1 + es)) ** (e / 2))
    return np.degrees(theta / n) + p.lon0, np.degrees(phi)


def test_check_point(spark):
    lon, lat = ZONE_GRID.inverse(F.lit(1894410.9), F.lit(1564649.5))
    got = spark.range(1).select(lon.alias("lon"), lat.alias("lat")).first()
    assert abs(got.lon + 75.0) < 1e-6 and abs(got.lat - 35.0) < 1e-6


def test_every_vertex_matches_iterative_inverse(spark, sf_dir):
    zones = zone_scan(spark, sf_dir)
    layer = zone_area_layer(zones)
    src = {r.OBJECTID: r for r in zones.collect()}
    for row in layer.collect():
        orig = src[row.OBJECTID]
        assert row.LocationID == orig.LocationID and row.Shape_Area == orig.Shape_Area
        assert [len(ring) for poly in row.geometry for ring in poly] == [
            len(ring) for poly in orig.geometry for ring in poly
        ]
        xs = np.array([v.x for poly in orig.geometry for ring in poly for v in ring])
        ys = np.array([v.y for poly in orig.geometry for ring in poly for v in ring])
        lon, lat = _inverse_iterative(xs, ys)
        got_lon = np.array([v.x for poly in row.geometry for ring in poly for v in ring])
        got_lat = np.array([v.y for poly in row.geometry for ring in poly for v in ring])
        assert np.max(np.abs(got_lon - lon)) < 1e-9
        assert np.max(np.abs(got_lat - lat)) < 1e-8
        for poly in row.geometry:
            for ring in poly:
                assert ring[0] == ring[-1]


def test_scatter_sample_is_all_rows_when_few(spark, sf_dir):
    use_utc(spark)
    clean = clean_trips(read_trips(spark, sf_dir), keep=["trip_id"])
    pts = distance_time_points(clean, n=50_000)
    from tripflow.operators.selection import selection_filter

    assert pts.count() == selection_filter(clean).count()
    small = distance_time_points(clean, n=100)
    assert small.count() == 100
