"""Distances between areas given by their outlines.

An area is a list of polygons, each a list of rings: the first bounds it, the others are holes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRES_PER_MILE = 1609.344
_PAIRS = 1 << 18  # of edges that are compared at once

Polygon = list[np.ndarray]  # rings, each an array of corners


def _polygons(outline: pa.ListScalar) -> list[Polygon]:
    """The polygons of one area, without empty rings."""
    polygons = []
    for polygon in outline.values or []:
        rings = [np.column_stack([x.to_numpy() for x in ring.values.flatten()]) for ring in polygon.values or [] if ring.is_valid]
        if rings and len(rings[0]):
            polygons.append([ring for ring in rings if len(ring)])
    return polygons


def _encloses(ring: np.ndarray, point: np.ndarray) -> bool:
    """Whether a line from the point to the right crosses the ring an odd number of times."""
    (x, y), (next_x, next_y) = ring.T, np.roll(ring, -1, axis=0).T
    crossed = (y > point[1]) != (next_y > point[1])
    at = x[crossed] + (point[1] - y[crossed]) * (next_x[crossed] - x[crossed]) / (next_y[crossed] - y[crossed])
    return bool(np.count_nonzero(at > point[0]) % 2)


def _contains(polygon: Polygon, point: np.ndarray) -> bool:
    return _encloses(polygon[0], point) and not any(_encloses(hole, point) for hole in polygon[1:])


def _edges(polygons: list[Polygon]) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every edge; a ring is closed whether or not its last corner is its first."""
    begins = np.concatenate([ring for polygon in polygons for ring in polygon])
    return begins, np.concatenate([np.roll(ring, -1, axis=0) for polygon in polygons for ring in polygon])


def _from_box(low: np.ndarray, high: np.ndarray, corners: np.ndarray) -> np.ndarray:
    """Squared distances of boxes from ``low`` to ``high`` from the box around all ``corners``."""
    apart = np.maximum(corners.min(axis=0) - high, low - corners.max(axis=0))
    return (np.maximum(apart, 0) ** 2).sum(axis=1)


def _facing(begins: np.ndarray, ends: np.ndarray, corners: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Begin and way of the edges that may lie within ``reach``, a squared distance, of an area with
    these ``corners``."""
    near = _from_box(np.minimum(begins, ends), np.maximum(begins, ends), corners) <= reach
    return begins[near], (ends - begins)[near]


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[..., 0] * b[..., 1] - a[..., 1] * b[..., 0]


def _nearest(points: np.ndarray, begins: np.ndarray, ways: np.ndarray) -> float:
    """The smallest squared distance between any of the points and any of the edges."""
    offset = points[:, None] - begins
    length = (ways**2).sum(axis=1)
    along = np.clip((offset * ways).sum(axis=2) / np.where(length > 0, length, 1), 0, 1)
    return float(((offset - along[..., None] * ways) ** 2).sum(axis=2).min())


def gap(a: list[Polygon], b: list[Polygon]) -> float:
    """The shortest straight line between two areas; 0 if they touch, overlap or hold each other."""
    (begins, ends), (other_begins, other_ends) = _edges(a), _edges(b)
    from_other = _from_box(begins, begins, other_begins)
    if _from_box(begins.min(axis=0)[None], begins.max(axis=0)[None], other_begins)[0] == 0:
        if any(_contains(p, q[0][0]) or _contains(q, p[0][0]) for p in a for q in b):
            return 0.0
    # Two corners that face each other bound the gap, which leaves few edges to compare.
    corner = begins[from_other.argmin()]
    corner = other_begins[((other_begins - corner) ** 2).sum(axis=1).argmin()]
    reach = ((begins - corner) ** 2).sum(axis=1).min()
    corners = begins
    begins, ways = _facing(begins, ends, other_begins, reach)
    other_begins, other_ways = _facing(other_begins, other_ends, corners, reach)
    smallest = reach
    step = max(1, _PAIRS // len(other_begins))
    for k in range(0, len(begins), step):
        begin, way = begins[k : k + step], ways[k : k + step]
        offset = begin[:, None] - other_begins
        sides = _cross(other_ways, offset) * _cross(other_ways, offset + way[:, None])
        other_sides = _cross(way[:, None], -offset) * _cross(way[:, None], other_ways - offset)
        if ((sides < 0) & (other_sides < 0)).any():
            return 0.0
        smallest = min(smallest, _nearest(begin, other_begins, other_ways), _nearest(other_begins, begin, way))
    return float(np.sqrt(smallest))


def _with_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, *keys = batch.columns
        sides = ((_polygons(x), _polygons(y)) for x, y in zip(a, b))
        gaps = [gap(x, y) if x and y else None for x, y in sides]
        yield pa.record_batch([*keys, pa.array(gaps, pa.float64())], [*batch.schema.names[2:], "gap"])


def outline_gaps(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """``left``, ``right`` and the ``gap`` between ``<left>_outline`` and ``<right>_outline`` of every
    pair, in the outlines' unit; NULL if either has no polygon."""
    keys = pairs.select(F.col(f"{left}_outline"), F.col(f"{right}_outline"), left, right)
    types = ", ".join(f"{x} {pairs.schema[x].dataType.simpleString()}" for x in (left, right))
    # Pairs are few but take long, so they are dealt to all cores.
    dealt = keys.repartition(pairs.sparkSession.sparkContext.defaultParallelism, left, right)
    return dealt.mapInArrow(_with_gaps, f"{types}, gap double")
