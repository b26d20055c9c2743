"""Inverse Lambert conformal conic projection (two standard parallels, ellipsoid) as Spark
column expressions.

The formulas follow Snyder, *Map Projections: A Working Manual* (USGS Professional Paper
1395, 1987), chapter 15: the projection constants are computed once in Python, and each
vertex is converted by closed-form expressions (latitude from the isometric-latitude
series), so the conversion runs inside the JVM with no Python per vertex.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LambertConformalConic:
    """A Lambert conformal conic grid on an ellipsoid; angles in degrees, lengths in metres."""

    a: float
    e2: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float = 0.0
    false_northing: float = 0.0

    @property
    def e(self) -> float:
        return math.sqrt(self.e2)

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1.0 - self.e2 * math.sin(phi) ** 2)

    def _t(self, phi: float) -> float:
        es = self.e * math.sin(phi)
        return math.tan(math.pi / 4.0 - phi / 2.0) / ((1.0 - es) / (1.0 + es)) ** (self.e / 2.0)

    def constants(self) -> tuple[float, float, float]:
        """The cone constant n, the scale constant F and the origin radius rho0."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        if abs(p1 - p2) < 1e-12:
            n = math.sin(p1)
        else:
            n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        big_f = m1 / (n * t1**n)
        rho0 = self.a * big_f * t0**n
        return n, big_f, rho0

    def inverse(self, x: Column, y: Column) -> tuple[Column, Column]:
        """Longitude and latitude in degrees of projected ``(x, y)``."""
        n, big_f, rho0 = self.constants()
        sign = 1.0 if n >= 0 else -1.0
        dx = x - F.lit(self.false_easting)
        dy = F.lit(rho0) - (y - F.lit(self.false_northing))
        rho = F.lit(sign) * F.sqrt(dx * dx + dy * dy)
        theta = F.atan2(F.lit(sign) * dx, F.lit(sign) * dy)
        t = F.pow(rho / F.lit(self.a * big_f), F.lit(1.0 / n))
        chi = F.lit(math.pi / 2.0) - F.lit(2.0) * F.atan(t)
        e2 = self.e2
        e4, e6, e8 = e2 * e2, e2**3, e2**4
        c2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
        c4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
        c6 = 7 * e6 / 120 + 81 * e8 / 1120
        c8 = 4279 * e8 / 161280
        phi = (
            chi
            + F.lit(c2) * F.sin(F.lit(2.0) * chi)
            + F.lit(c4) * F.sin(F.lit(4.0) * chi)
            + F.lit(c6) * F.sin(F.lit(6.0) * chi)
            + F.lit(c8) * F.sin(F.lit(8.0) * chi)
        )
        lon = F.degrees(theta / F.lit(n)) + F.lit(self.lon0)
        lat = F.degrees(phi)
        return lon, lat


# The zone grid: Lambert conformal conic on the Clarke 1866 ellipsoid, standard parallels
# 33 and 45 degrees north, origin 23 north and 96 west, no false easting or northing.
ZONE_GRID = LambertConformalConic(
    a=6378206.4, e2=0.00676866, lat1=33.0, lat2=45.0, lat0=23.0, lon0=-96.0
)


def reproject_geometry(geometry: Column, projection: LambertConformalConic = ZONE_GRID) -> Column:
    """Every vertex of a polygons/rings/vertices array converted to ``x`` = longitude and
    ``y`` = latitude, keeping the order and nesting."""

    def vertex(v: Column) -> Column:
        lon, lat = projection.inverse(v["x"], v["y"])
        return F.struct(lon.alias("x"), lat.alias("y"))

    return F.transform(
        geometry, lambda polygon: F.transform(polygon, lambda ring: F.transform(ring, vertex))
    )
