"""Reference State Plane and Mercator projections using Snyder's iterative formulas.

The library itself uses series expansions.
"""

from functools import cache
from math import atan, atan2, cos, degrees, exp, hypot, log, pi, radians, sin, sqrt, tan

from tests.support.shapes import transform_vertices

RADIUS, FOOT = 6378137.0, 1200 / 3937
ECCENTRICITY = sqrt((2 - 1 / 298.257222101) / 298.257222101)


def _eccentricity_factor(phi):
    return ((1 - ECCENTRICITY * sin(phi)) / (1 + ECCENTRICITY * sin(phi))) ** (
        ECCENTRICITY / 2
    )


def _t(latitude):
    return tan(pi / 4 - radians(latitude) / 2) / _eccentricity_factor(radians(latitude))


def _m(latitude):
    return cos(radians(latitude)) / sqrt(
        1 - (ECCENTRICITY * sin(radians(latitude))) ** 2
    )


@cache
def _cone_constants(parallel):
    n = log(_m(parallel) / _m(39.45)) / log(_t(parallel) / _t(39.45))
    return n, RADIUS * _m(parallel) / (n * _t(parallel) ** n)


def feet_to_degrees(
    x,
    y,
    origin=37 + 2 / 3,
    false_easting=1312333.333 * FOOT,
    parallel=38.3,
    meridian=-77,
    unit=FOOT,
):
    n, scale = _cone_constants(parallel)
    dx = x * unit - false_easting
    dy = scale * _t(origin) ** n - y * unit
    t, phi = (hypot(dx, dy) / scale) ** (1 / n), 0.0
    for _ in range(10):
        phi = pi / 2 - 2 * atan(t * _eccentricity_factor(phi))
    return degrees(atan2(dx, dy) / n) + meridian, degrees(phi)


def degrees_to_mercator(lon, lat):
    return RADIUS * radians(lon), RADIUS * log(tan(pi / 4 + radians(lat) / 2))


def mercator_to_degrees(x, y):
    return degrees(x / RADIUS), degrees(2 * atan(exp(y / RADIUS)) - pi / 2)


def to_web_mercator(geom):
    """Reproject a State Plane geometry to Web Mercator."""
    return transform_vertices(
        geom, lambda x, y: degrees_to_mercator(*feet_to_degrees(x, y)), 3857
    )


def to_degrees(geom):
    """Reproject a geometry from its declared SRID to longitude and latitude in degrees."""
    transform = {2248: feet_to_degrees, 3857: mercator_to_degrees}.get(
        geom and geom["srid"], lambda x, y: (x, y)
    )
    return transform_vertices(geom, transform, 4326)
