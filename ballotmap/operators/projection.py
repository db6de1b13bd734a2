"""Ellipsoidal Albers equal-area conic projection as column arithmetic.

The constants (n, C, rho0) depend only on the projection's parameters and are
computed once in Python; each row then needs a handful of sin/log/sqrt calls
inside Spark's generated code. Formulas follow Snyder, *Map Projections: A
Working Manual* (1987), chapter 14.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Albers:
    a: float
    e2: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float = 0.0
    false_northing: float = 0.0

    @staticmethod
    def from_flattening(a: float, inv_f: float, **kw) -> "Albers":
        f = 1.0 / inv_f
        return Albers(a=a, e2=2 * f - f * f, **kw)

    def _q(self, phi: float) -> float:
        e = math.sqrt(self.e2)
        s = math.sin(phi)
        return (1 - self.e2) * (s / (1 - self.e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    def _m(self, phi: float) -> float:
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - self.e2 * s * s)

    @property
    def constants(self) -> tuple[float, float, float]:
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        q1, q2, q0 = self._q(p1), self._q(p2), self._q(p0)
        n = (m1 * m1 - m2 * m2) / (q2 - q1)
        c = m1 * m1 + n * q1
        rho0 = self.a * math.sqrt(c - n * q0) / n
        return n, c, rho0

    def project(self, lon: Column, lat: Column) -> Column:
        """Struct(easting, northing) for longitude/latitude columns in degrees."""
        n, c, rho0 = self.constants
        e = math.sqrt(self.e2)
        s = F.sin(F.radians(lat))
        q = F.lit(1 - self.e2) * (
            s / (F.lit(1.0) - F.lit(self.e2) * s * s)
            - F.lit(1 / (2 * e)) * F.log((F.lit(1.0) - F.lit(e) * s) / (F.lit(1.0) + F.lit(e) * s))
        )
        rho = F.lit(self.a) * F.sqrt(F.lit(c) - F.lit(n) * q) / F.lit(n)
        theta = F.lit(n) * F.radians(lon - F.lit(self.lon0))
        return F.struct(
            (rho * F.sin(theta) + F.lit(self.false_easting)).alias("easting"),
            (F.lit(rho0) - rho * F.cos(theta) + F.lit(self.false_northing)).alias("northing"),
        )


def project_shape(geometry: Column, projection: Albers) -> Column:
    """A multipolygon in degrees with every vertex projected; edges stay straight."""

    def vertex(v: Column) -> Column:
        p = projection.project(v["x"], v["y"])
        return F.struct(p["easting"].alias("x"), p["northing"].alias("y"))

    return F.transform(geometry, lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)))


# The province's equal-area system: GRS80 ellipsoid, standard parallels 50 and 58.5 N,
# origin 45 N 126 W, false easting 1,000,000 m, false northing 0.
PROVINCE_ALBERS = Albers.from_flattening(
    6378137.0, 298.257222101, lat1=50.0, lat2=58.5, lat0=45.0, lon0=-126.0, false_easting=1000000.0, false_northing=0.0
)
