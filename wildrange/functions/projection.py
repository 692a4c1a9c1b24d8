"""Lambert conformal conic projection as column expressions.

Ellipsoidal form (Snyder, "Map Projections: A Working Manual", 1987, ch. 15).
The cone constants depend only on the parameters and are computed once in
Python; the per-row work is built-in trigonometry on the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid: semi-major axis in metres and inverse flattening.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101


@dataclass(frozen=True)
class LambertConic:
    """Parameters of a Lambert conformal conic projection (degrees, metres)."""

    parallel_1: float = 49.0
    parallel_2: float = 77.0
    central_meridian: float = -91.52
    origin_latitude: float = 0.0
    false_easting: float = 0.0
    false_northing: float = 0.0
    a: float = GRS80_A
    inv_f: float = GRS80_INV_F

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - (self.e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        es = self.e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (self.e / 2)

    def constants(self) -> tuple[float, float, float]:
        """(n, a*F, rho0) of the cone."""
        p1, p2, p0 = (math.radians(v) for v in (self.parallel_1, self.parallel_2, self.origin_latitude))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        a_f = self.a * m1 / (n * t1**n)
        return n, a_f, a_f * t0**n

    def xy(self, lon: Column | str, lat: Column | str) -> tuple[Column, Column]:
        """Projected (x, y) in metres; NULL when either input is NULL."""
        lon_c = F.col(lon) if isinstance(lon, str) else lon
        lat_c = F.col(lat) if isinstance(lat, str) else lat
        n, a_f, rho0 = self.constants()
        e = self.e
        phi = F.radians(lat_c)
        es = F.lit(e) * F.sin(phi)
        t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - es) / (1 + es), F.lit(e / 2))
        rho = F.lit(a_f) * F.pow(t, F.lit(n))
        theta = F.lit(n) * F.radians(lon_c - F.lit(self.central_meridian))
        x = rho * F.sin(theta) + F.lit(self.false_easting)
        y = F.lit(rho0) - rho * F.cos(theta) + F.lit(self.false_northing)
        return x, y

    def xy_python(self, lon: float, lat: float) -> tuple[float, float]:
        """The same projection for one point in plain Python (tests, driver-side constants)."""
        n, a_f, rho0 = self.constants()
        phi = math.radians(lat)
        rho = a_f * self._t(phi) ** n
        theta = n * math.radians(lon - self.central_meridian)
        return rho * math.sin(theta) + self.false_easting, rho0 - rho * math.cos(theta) + self.false_northing


# Projection used for national maps of the study area.
NATIONAL_LCC = LambertConic()
