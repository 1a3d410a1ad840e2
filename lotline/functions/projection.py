"""Column expressions for reprojecting between coordinate reference systems (CRS) given as EPSG, PROJ or WKT."""

import json
import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import bind_sql, compute_once_sql
from lotline.functions.coordinate_systems import (
    CONSTANT_NAMES,
    ELLIPSOIDS,
    CoordinateSystem,
    GeographicSystem,
    Ellipsoid,
    LambertConic,
    Mercator,
    TransformSteps,
    TransverseMercator,
)

WGS84 = 4326
WEB_MERCATOR = 3857
STATE_PLANE = 2248

# Lengths of the PROJ linear units, in metres.
UNITS = {"m": 1.0, "km": 1000.0, "ft": 0.3048, "us-ft": 1200 / 3937}

# Maps WKT projection and parameter names to their PROJ equivalents.
_WKT_NAMES = {
    "lambert_conformal_conic": "lcc",
    "mercator": "merc",
    "transverse_mercator": "tmerc",
    "central_meridian": "lon_0",
    "false_easting": "x_0",
    "false_northing": "y_0",
    "latitude_of_origin": "lat_0",
    "scale_factor": "k_0",
    "standard_parallel_1": "lat_1",
    "standard_parallel_2": "lat_2",
}


class CoordinateSystemError(ValueError):
    """Raised when a CRS is malformed, unsupported or does not match the expected CRS."""


# CRS definitions by EPSG code. UTM zones are generated on demand in ``crs_from_epsg``.
EPSG_SYSTEMS: dict[int, CoordinateSystem] = {
    WGS84: GeographicSystem(),
    4269: GeographicSystem(),
    WEB_MERCATOR: Mercator(ellipsoid=Ellipsoid(6378137.0)),
    900913: Mercator(ellipsoid=Ellipsoid(6378137.0)),
    STATE_PLANE: LambertConic(
        ellipsoid=ELLIPSOIDS["GRS80"],
        lat_1=38.3,
        lat_2=39.45,
        lat_0=37 + 40 / 60,
        lon_0=-77.0,
        x_0=1312333.333 * UNITS["us-ft"],
        to_meter=UNITS["us-ft"],
    ),
}

_PROJECTIONS = {
    projection.method: projection
    for projection in (Mercator, LambertConic, TransverseMercator)
}

# Maps each UTM EPSG prefix (code // 100) to its datum and zone count.
_UTM_SERIES = {326: ("WGS84", 60), 327: ("WGS84", 60), 269: ("NAD83", 23)}

# Schema of a CRS struct column.
CRS_TYPE = (
    f"struct<method: string, {', '.join(f'{name}: double' for name in CONSTANT_NAMES)}>"
)


def crs_from_epsg(epsg_code: int) -> CoordinateSystem:
    """Return the CRS for an EPSG code."""
    if epsg_code in EPSG_SYSTEMS:
        return EPSG_SYSTEMS[epsg_code]
    series, zone = divmod(epsg_code, 100)
    datum, zone_count = _UTM_SERIES.get(series, (None, 0))
    if 1 <= zone <= zone_count:
        return TransverseMercator(
            ellipsoid=ELLIPSOIDS[datum], **_utm_parameters(zone, south=series == 327)
        )
    raise CoordinateSystemError(
        f"EPSG code {epsg_code} is not supported; describe the system with a PROJ string"
    )


def crs_from_proj(proj_string: str) -> CoordinateSystem:
    """Parse a PROJ string into a CRS. Supports longlat, merc, lcc, tmerc and utm."""
    with _reading(proj_string):
        if not all(token.startswith("+") for token in proj_string.split()):
            raise ValueError("every parameter must start with '+'")
        return _crs_from_options(
            dict(token[1:].partition("=")[::2] for token in proj_string.split())
        )


def crs_from_wkt(wkt: str) -> CoordinateSystem:
    """Parse the WKT from a .prj file into a CRS. The datum must be equivalent to WGS84 for mapping purposes."""

    def find_entries(keyword: str) -> list[tuple[str, str, str]]:
        return re.findall(
            rf'{keyword}\s*\["([^"]*)"(?:,([^,\]]*))?(?:,([^,\]]*))?', wkt.lower()
        )

    with _reading(wkt):
        _, radius, inverse_flattening = find_entries("spheroid")[0]
        if float(radius) != ELLIPSOIDS["WGS84"].radius:
            raise ValueError("datum shifts are not supported")
        if not find_entries("projcs"):
            return GeographicSystem()
        name = re.sub(r"_[12]sp$", "", find_entries("projection")[0][0])
        unit = float(find_entries("unit")[-1][1])
        if name == "mercator_auxiliary_sphere":
            return EPSG_SYSTEMS[WEB_MERCATOR]
        options = {
            "proj": _WKT_NAMES[name],
            "a": radius,
            "rf": inverse_flattening,
            "to_meter": unit,
        }
        for parameter, value, _ in find_entries("parameter"):
            options[_WKT_NAMES[parameter]] = float(value) * (
                unit if parameter.startswith("false_") else 1
            )
        if name == "mercator":
            options["lat_ts"] = options.pop("lat_1", 0)
        return _crs_from_options(options)


def resolve_declared_crs(
    epsg_code: int | None, definition: str | None
) -> CoordinateSystem | None:
    """Resolve a layer's declared CRS. A code in ``EPSG_SYSTEMS`` takes precedence over the WKT or PROJ definition."""
    if definition and epsg_code not in EPSG_SYSTEMS:
        return (
            crs_from_proj(definition)
            if definition.startswith("+")
            else crs_from_wkt(definition)
        )
    return None if epsg_code is None else crs_from_epsg(epsg_code)


def get_crs_error(
    epsg_code: int | None, definition: str | None, expected_epsg: int | None = None
) -> str | None:
    """Return an error message for an unusable or mismatched declared CRS, or None if it is valid or absent."""
    try:
        crs = resolve_declared_crs(epsg_code, definition)
    except CoordinateSystemError as error:
        return str(error)
    if (
        crs is None
        or expected_epsg is None
        or _are_equivalent(crs, crs_from_epsg(expected_epsg))
    ):
        return None
    return f"the layer is in another coordinate system than EPSG {expected_epsg}"


def _are_equivalent(left: CoordinateSystem, right: CoordinateSystem) -> bool:
    """Check whether two CRS definitions are equal within a rounding tolerance."""

    def get_parameters(crs: CoordinateSystem) -> list[float]:
        fields = asdict(crs)
        parallels = sorted(
            value
            for name in ("lat_1", "lat_2")
            if (value := fields.pop(name, None)) is not None
        )
        return [
            *fields.pop("ellipsoid", {}).values(),
            *parallels[:1],
            *parallels[-1:],
            *fields.values(),
        ]

    pairs = zip(get_parameters(left), get_parameters(right))
    return type(left) is type(right) and all(
        math.isclose(a, b, rel_tol=1e-8) for a, b in pairs
    )


@contextmanager
def _reading(definition: str) -> Iterator[None]:
    try:
        yield
    except KeyError as error:
        raise CoordinateSystemError(
            f"{error} is missing or not supported in {definition!r}"
        ) from error
    except (IndexError, TypeError, ValueError, ZeroDivisionError) as error:
        raise CoordinateSystemError(
            f"cannot use the coordinate system {definition!r}: {error}"
        ) from error


def _crs_from_options(options: dict) -> CoordinateSystem:
    for flag in ("no_defs", "wktext", "type"):
        options.pop(flag, None)
    if options.pop("nadgrids", "@null") != "@null" or any(
        map(float, options.pop("towgs84", "0").split(","))
    ):
        raise ValueError("datum shifts are not supported")
    name = options.pop("proj")
    ellipsoid = _pop_ellipsoid(options)
    if name in ("longlat", "latlong"):
        return GeographicSystem(**options)
    parameters = {"to_meter": UNITS[options.pop("units", "m")]}
    if name == "utm":
        name = "tmerc"
        parameters |= _utm_parameters(
            int(options.pop("zone")), south=options.pop("south", None) is not None
        )
    parameters |= {
        "k_0" if key == "k" else key: float(value) for key, value in options.items()
    }
    if not all(map(math.isfinite, parameters.values())):
        raise ValueError("parameters must be finite numbers")
    crs = _PROJECTIONS[name](ellipsoid=ellipsoid, **parameters)
    if not all(map(math.isfinite, crs.constants().values())):
        raise ValueError("the parameters define no map")
    return crs


def _pop_ellipsoid(options: dict) -> Ellipsoid:
    named_ellipsoid = ELLIPSOIDS[options.pop("datum", "GRS80")]
    if "ellps" in options:
        named_ellipsoid = ELLIPSOIDS[options.pop("ellps")]
    if "a" not in options and "R" not in options:
        return named_ellipsoid
    radius = float(options.pop("a" if "a" in options else "R"))
    if "rf" in options:
        return Ellipsoid(radius, 1 / float(options.pop("rf")))
    return Ellipsoid(radius, 1 - float(options.pop("b", radius)) / radius)


def _utm_parameters(zone: int, south: bool) -> dict[str, float]:
    if not 1 <= zone <= 60:
        raise ValueError(f"there is no UTM zone {zone}")
    return {
        "lon_0": zone * 6.0 - 183,
        "k_0": 0.9996,
        "x_0": 500_000.0,
        "y_0": 10_000_000.0 if south else 0.0,
    }


def reproject(column: str, source: int | CoordinateSystem, target: int) -> Column:
    """Reproject a geometry column to the target EPSG code. Identical vertices remain exactly equal."""
    return F.expr(_map_vertices(column, _steps(source, target), target))


def reproject_points(
    df: DataFrame, source: int | CoordinateSystem, target: int | CoordinateSystem
) -> DataFrame:
    """Reproject the ``x`` and ``y`` columns using codegen-compatible expressions. Results match ``reproject``."""
    points_df = df.selectExpr("* EXCEPT (x, y)", "struct(x, y) AS p")
    for step in _steps(source, target):
        points_df = points_df.selectExpr(
            "* EXCEPT (p)", compute_once_sql(f"{step} AS p")
        )
    return points_df.selectExpr("* EXCEPT (p)", "p.x", "p.y")


def crs_to_struct(crs: CoordinateSystem) -> dict:
    """Convert a CRS to a dict matching the ``CRS_TYPE`` schema."""
    return {"method": crs.method} | {
        name: float(value) for name, value in crs.constants().items()
    }


def crs_from_epsg_sql(epsg_expr: str) -> str:
    """Build SQL that looks up the ``CRS_TYPE`` struct for an EPSG code. An unsupported code fails the job."""
    utm_codes = [
        100 * series + zone
        for series, (_, count) in _UTM_SERIES.items()
        for zone in range(1, count + 1)
    ]
    crs_json = json.dumps(
        {
            code: crs_to_struct(crs_from_epsg(code))
            for code in (*EPSG_SYSTEMS, *utm_codes)
        }
    )
    crs_by_code = f"CAST(from_json('{crs_json}', 'map<string, {CRS_TYPE}>') AS map<int, {CRS_TYPE}>)"
    lookup = f"try_element_at({crs_by_code}, {epsg_expr})"
    return f"coalesce({lookup}, raise_error('EPSG code ' || {epsg_expr} || ' is not supported'))"


def unproject_sql(geom: str, crs: str) -> str:
    """Build SQL that converts a geometry to degrees using a per-row ``CRS_TYPE`` struct. Results match ``reproject``.

    The query plan has one branch per projection method, regardless of how many distinct CRSs the data contains.
    """
    constants = {name: f"{crs}.{name}" for name in CONSTANT_NAMES}
    return _transform_by_method_sql(
        geom,
        crs,
        {
            method: projection.inverse(constants)
            for method, projection in _PROJECTIONS.items()
        },
        WGS84,
    )


def project_sql(geom: str, crs: str, srid: str) -> str:
    """Build SQL that projects a geometry from degrees and sets its ``srid``. Inverse of ``unproject_sql``."""
    constants = {name: f"{crs}.{name}" for name in CONSTANT_NAMES}
    steps_by_method = {
        method: projection.forward(constants)
        for method, projection in _PROJECTIONS.items()
    }
    return bind_sql(
        "in_degrees",
        geom,
        _transform_by_method_sql("in_degrees", crs, steps_by_method, srid),
    )


def _transform_by_method_sql(
    geom: str, crs: str, steps_by_method: dict[str, TransformSteps], srid: int | str
) -> str:
    cases = " ".join(
        f"WHEN '{method}' THEN {_map_vertices(geom, steps, srid)}"
        for method, steps in steps_by_method.items()
    )
    return f"CASE {crs}.method {cases} ELSE {_map_vertices(geom, [], srid)} END"


def _steps(
    source: int | CoordinateSystem, target: int | CoordinateSystem
) -> TransformSteps:
    source, target = (
        crs_from_epsg(crs) if isinstance(crs, int) else crs for crs in (source, target)
    )
    return [] if source == target else source.to_degrees() + target.from_degrees()


def _map_vertices(geom: str, steps: TransformSteps, srid: int | str) -> str:
    pieces, ring = f"{geom}.pieces", "ring"
    for step in steps:
        ring = f"transform({ring}, p -> {step})"
    if steps:
        piece = f"struct(piece.kind AS kind, transform(piece.rings, ring -> {ring}) AS rings)"
        pieces = f"transform({pieces}, piece -> {piece})"
    return f"IF({geom} IS NULL, NULL, struct({geom}.kind AS kind, {srid} AS srid, {pieces} AS pieces))"
