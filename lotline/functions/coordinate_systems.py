"""Map projection formulas for transforming vertices to and from longitude and latitude.

The formulas follow Snyder, "Map Projections: A Working Manual" (1987), with series expansions from
Karney, "Transverse Mercator with an accuracy of a few nanometers" (2011). No datum shift is applied.

A transform is a list of steps. Each step is a SQL expression over the previous step's vertex ``p``,
so intermediate values are computed once, both in lambdas over rings and in generated code over points.
Projection constants are passed as ``SqlConstants``: literals for a single known coordinate system, or
column field references when the coordinate system can vary by row.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar, Protocol

TransformSteps = list[str]
SqlConstants = Mapping[str, str]

# Series coefficients. Row k multiplies sin(2k * angle); its entries multiply n**k, n**(k+1) and so on.
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45, -2854 / 675),
    (7 / 3, -8 / 5, -227 / 45, 2704 / 315, 2323 / 945),
    (56 / 15, -136 / 35, -1262 / 105, 73814 / 2835),
    (4279 / 630, -332 / 35, -399572 / 14175),
    (4174 / 315, -144838 / 6237),
    (601676 / 22275,),
)
_CONFORMAL_TO_RECTIFYING = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (13 / 48, -3 / 5, 557 / 1440),
    (61 / 240, -103 / 140),
    (49561 / 161280,),
)
_RECTIFYING_TO_CONFORMAL = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (-1 / 48, -1 / 15, 437 / 1440),
    (-17 / 480, 37 / 840),
    (-4397 / 161280,),
)
_SERIES = {
    "geodetic": _CONFORMAL_TO_GEODETIC,
    "rectifying": _CONFORMAL_TO_RECTIFYING,
    "conformal": _RECTIFYING_TO_CONFORMAL,
}

# Names of all constants referenced by the projection formulas.
CONSTANT_NAMES = [
    *"lon_0 x_0 y_0 to_meter eccentricity scale origin cone".split(),
    *[
        f"{name}_{k}"
        for name, table in _SERIES.items()
        for k in range(1, len(table) + 1)
    ],
]
_ZERO, _ONE = "0.0d", "1.0d"


class CoordinateSystem(Protocol):
    """Transforms vertices to and from longitude and latitude. ``method`` is the PROJ projection name."""

    method: ClassVar[str]

    def constants(self) -> dict[str, float]: ...

    def to_degrees(self) -> TransformSteps: ...

    def from_degrees(self) -> TransformSteps: ...


@dataclass(frozen=True)
class Ellipsoid:
    """A reference ellipsoid, defined by its equatorial radius in metres and its flattening."""

    radius: float
    flattening: float = 0.0

    @property
    def eccentricity(self) -> float:
        return math.sqrt(self.flattening * (2 - self.flattening))

    @property
    def third_flattening(self) -> float:
        return self.flattening / (2 - self.flattening)

    def parallel_radius(self, latitude: float) -> float:
        """Return the radius in metres of the parallel at a latitude given in degrees."""
        phi = math.radians(latitude)
        return (
            self.radius
            * math.cos(phi)
            / math.sqrt(1 - (self.eccentricity * math.sin(phi)) ** 2)
        )

    def isometric_at(self, latitude: float) -> float:
        """Return the isometric latitude for a geodetic latitude given in degrees."""
        e = self.eccentricity
        sin_phi = math.sin(math.radians(latitude))
        return math.atanh(sin_phi) - e * math.atanh(e * sin_phi)

    def series(self, name: str) -> dict[int, float]:
        """Evaluate the named series' coefficients for this ellipsoid, keyed by term index."""
        n = self.third_flattening
        rows = enumerate(_SERIES[name], start=1)
        return {
            k: sum(coeff * n**power for power, coeff in enumerate(row, start=k))
            for k, row in rows
        }


# Ellipsoids keyed by PROJ ellipsoid or datum name.
ELLIPSOIDS = {
    "GRS80": Ellipsoid(6378137.0, 1 / 298.257222101),
    "NAD83": Ellipsoid(6378137.0, 1 / 298.257222101),
    "WGS84": Ellipsoid(6378137.0, 1 / 298.257223563),
    "clrk66": Ellipsoid(6378206.4, 1 / 294.978698214),
}


@dataclass(frozen=True)
class GeographicSystem:
    """An unprojected longitude/latitude coordinate system."""

    method = "longlat"

    def constants(self) -> dict[str, float]:
        return {}

    def to_degrees(self) -> TransformSteps:
        return []

    def from_degrees(self) -> TransformSteps:
        return []


@dataclass(frozen=True, kw_only=True)
class Projection(ABC):
    """Base class for map projections. Fields use PROJ parameter names; ``x_0`` and ``y_0`` are in metres."""

    ellipsoid: Ellipsoid
    lon_0: float = 0.0
    lat_0: float = 0.0
    x_0: float = 0.0
    y_0: float = 0.0
    k_0: float = 1.0
    to_meter: float = 1.0

    def __post_init__(self):
        if (
            min(self.ellipsoid.radius, self.k_0, self.to_meter) <= 0
            or abs(self.lat_0) >= 90
        ):
            raise ValueError(
                "radius, scale and unit must be positive, and the origin must not be a pole"
            )

    def constants(self) -> dict[str, float]:
        """Return values for the subset of ``CONSTANT_NAMES`` that this projection uses."""
        ellipsoid = self.ellipsoid
        coeffs = {
            f"{name}_{k}": value
            for name in _SERIES
            for k, value in ellipsoid.series(name).items()
        }
        params = {
            "lon_0": self.lon_0,
            "x_0": self.x_0,
            "y_0": self.y_0,
            "to_meter": self.to_meter,
        }
        return (
            params | coeffs | {"eccentricity": ellipsoid.eccentricity} | self._derived()
        )

    def to_degrees(self) -> TransformSteps:
        return self.inverse(self._literals())

    def from_degrees(self) -> TransformSteps:
        return self.forward(self._literals())

    @classmethod
    def inverse(cls, consts: SqlConstants) -> TransformSteps:
        """Build the steps that transform projected coordinates to longitude and latitude in degrees."""
        easting, northing = (
            f"(p.{axis} * {consts['to_meter']} - {consts[f'{axis}_0']})"
            for axis in "xy"
        )
        terms = [
            f"{coeff} * sin({k}d * p.y)"
            for k, coeff in _series_terms(consts, "geodetic")
            if coeff != _ZERO
        ]
        latitude = f"degrees({' + '.join([*reversed(terms), 'p.y'])})"
        return [
            *cls._unproject(consts, easting, northing),
            _vertex(f"degrees(p.x) + {consts['lon_0']}", latitude),
        ]

    @classmethod
    def forward(cls, consts: SqlConstants) -> TransformSteps:
        """Build the steps that transform longitude and latitude in degrees to projected coordinates."""
        e = consts["eccentricity"]
        sin_phi = "sin(radians(p.y))"
        isometric = (
            f"atanh({sin_phi})"
            if e == _ZERO
            else f"atanh({sin_phi}) - {e} * atanh({e} * {sin_phi})"
        )
        return [
            _vertex(f"radians(p.x - {consts['lon_0']})", isometric),
            *cls._project(consts),
        ]

    def _literals(self) -> SqlConstants:
        return {name: f"{float(value)}d" for name, value in self.constants().items()}

    @abstractmethod
    def _derived(self) -> dict[str, float]:
        """Compute the derived constants: ``scale`` in metres, plus ``origin`` and ``cone`` where applicable."""

    @classmethod
    @abstractmethod
    def _project(cls, consts: SqlConstants) -> TransformSteps:
        """Convert radians east of the central meridian and isometric latitude to projected coordinates."""

    @classmethod
    @abstractmethod
    def _unproject(
        cls, consts: SqlConstants, easting: str, northing: str
    ) -> TransformSteps:
        """Convert metre offsets from the origin to radians east of the central meridian and conformal latitude."""


@dataclass(frozen=True, kw_only=True)
class Mercator(Projection):
    """The Mercator projection, true to scale at latitude ``lat_ts``."""

    method = "merc"
    lat_ts: float = 0.0

    def _derived(self) -> dict[str, float]:
        return {"scale": self.k_0 * self.ellipsoid.parallel_radius(self.lat_ts)}

    @classmethod
    def _project(cls, consts: SqlConstants) -> TransformSteps:
        return [
            _to_map_coordinates_sql(
                consts, f"{consts['scale']} * p.x", f"{consts['scale']} * p.y"
            )
        ]

    @classmethod
    def _unproject(
        cls, consts: SqlConstants, easting: str, northing: str
    ) -> TransformSteps:
        return [
            _vertex(
                f"{easting} / {consts['scale']}",
                f"atan(sinh({northing} / {consts['scale']}))",
            )
        ]


@dataclass(frozen=True, kw_only=True)
class LambertConic(Projection):
    """The Lambert conformal conic projection with one or two standard parallels."""

    method = "lcc"
    lat_1: float
    lat_2: float | None = None

    def __post_init__(self):
        super().__post_init__()
        lat_2 = self.lat_1 if self.lat_2 is None else self.lat_2
        if max(abs(self.lat_1), abs(lat_2)) >= 90 or self.lat_1 + lat_2 == 0:
            raise ValueError("the standard parallels define no cone")

    def _derived(self) -> dict[str, float]:
        """Compute ``cone`` and the projected distances from the apex to the equator (``scale``) and ``origin``."""
        ellipsoid = self.ellipsoid
        radius = ellipsoid.parallel_radius(self.lat_1)
        isometric = ellipsoid.isometric_at(self.lat_1)
        if self.lat_2 in (None, self.lat_1):
            n = math.sin(math.radians(self.lat_1))
        else:
            n = math.log(radius / ellipsoid.parallel_radius(self.lat_2)) / (
                ellipsoid.isometric_at(self.lat_2) - isometric
            )
        rho_equator = self.k_0 * radius / n * math.exp(n * isometric)
        return {
            "cone": n,
            "scale": rho_equator,
            "origin": rho_equator * math.exp(-n * ellipsoid.isometric_at(self.lat_0)),
        }

    @classmethod
    def _project(cls, consts: SqlConstants) -> TransformSteps:
        polar = _vertex(
            f"{consts['cone']} * p.x",
            f"{consts['scale']} * exp(-({consts['cone']}) * p.y)",
        )
        return [
            polar,
            _to_map_coordinates_sql(
                consts, "p.y * sin(p.x)", f"{consts['origin']} - p.y * cos(p.x)"
            ),
        ]

    @classmethod
    def _unproject(
        cls, consts: SqlConstants, easting: str, northing: str
    ) -> TransformSteps:
        apex_offset = _vertex(
            f"{easting} / {consts['scale']}",
            f"({consts['origin']} - {northing}) / {consts['scale']}",
        )
        conformal = f"atan(sinh(ln(p.x * p.x + p.y * p.y) / (-2 * {consts['cone']})))"
        return [apex_offset, _vertex(f"atan2(p.x, p.y) / {consts['cone']}", conformal)]


@dataclass(frozen=True, kw_only=True)
class TransverseMercator(Projection):
    """The transverse Mercator projection, as used by UTM and many state plane zones."""

    method = "tmerc"

    def _derived(self) -> dict[str, float]:
        """Compute ``scale`` and ``origin``, the rectifying latitude of ``lat_0``."""
        ellipsoid = self.ellipsoid
        n = ellipsoid.third_flattening
        chi = math.atan(math.sinh(ellipsoid.isometric_at(self.lat_0)))
        origin = chi + sum(
            coeff * math.sin(2 * k * chi)
            for k, coeff in ellipsoid.series("rectifying").items()
        )
        return {
            "scale": self.k_0 * ellipsoid.radius / (1 + n) * (1 + n**2 / 4 + n**4 / 64),
            "origin": origin,
        }

    @classmethod
    def _project(cls, consts: SqlConstants) -> TransformSteps:
        spherical_forward = _vertex(
            "atanh(sin(p.x) / cosh(p.y))", "atan2(sinh(p.y), cos(p.x))"
        )
        projected = _to_map_coordinates_sql(
            consts,
            f"{consts['scale']} * p.x",
            f"{consts['scale']} * (p.y - {consts['origin']})",
        )
        return [spherical_forward, _apply_series_sql(consts, "rectifying"), projected]

    @classmethod
    def _unproject(
        cls, consts: SqlConstants, easting: str, northing: str
    ) -> TransformSteps:
        scaled = _vertex(
            f"{easting} / {consts['scale']}",
            f"{northing} / {consts['scale']} + {consts['origin']}",
        )
        spherical_inverse = _vertex(
            "atan2(sinh(p.x), cos(p.y))", "asin(sin(p.y) / cosh(p.x))"
        )
        return [scaled, _apply_series_sql(consts, "conformal"), spherical_inverse]


def _series_terms(consts: SqlConstants, name: str) -> list[tuple[int, str]]:
    """Return an (angle multiplier, coefficient) pair for each term of the named series."""
    return [(2 * k, consts[f"{name}_{k}"]) for k in range(1, len(_SERIES[name]) + 1)]


def _apply_series_sql(consts: SqlConstants, series: str) -> str:
    dx = " + ".join(
        f"{coeff} * sinh({k}d * p.x) * cos({k}d * p.y)"
        for k, coeff in _series_terms(consts, series)
    )
    dy = " + ".join(
        f"{coeff} * cosh({k}d * p.x) * sin({k}d * p.y)"
        for k, coeff in _series_terms(consts, series)
    )
    return _vertex(f"p.x + ({dx})", f"p.y + ({dy})")


def _to_map_coordinates_sql(consts: SqlConstants, easting: str, northing: str) -> str:
    if (consts["x_0"], consts["y_0"], consts["to_meter"]) == (_ZERO, _ZERO, _ONE):
        return _vertex(easting, northing)
    return _vertex(
        f"({easting} + {consts['x_0']}) / {consts['to_meter']}",
        f"({northing} + {consts['y_0']}) / {consts['to_meter']}",
    )


def _vertex(x: str, y: str) -> str:
    return f"struct({x} AS x, {y} AS y)"
