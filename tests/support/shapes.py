"""Builders for small test geometries and DataFrames."""

import math
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from lotline.sources.tables import SCHEMAS


def box(xmin, ymin, xmax, ymax) -> list:
    return closed_ring((xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax))


def closed_ring(*points) -> list:
    return [*points, points[0]]


def geometry(
    kind: str, pieces: list[tuple[str, list]], srid: int | None = 2248
) -> dict:
    def as_structs(rings):
        return [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings]

    return {
        "kind": kind,
        "srid": srid,
        "pieces": [{"kind": k, "rings": as_structs(rings)} for k, rings in pieces],
    }


def point(x, y, srid=2248) -> dict:
    return geometry("Point", [("Point", [[(x, y)]])], srid)


def line(*points, srid=2248) -> dict:
    return geometry("LineString", [("LineString", [points])], srid)


def multiline(*lines, srid=2248) -> dict:
    return geometry(
        "MultiLineString", [("LineString", [points]) for points in lines], srid
    )


def polygon(*rings, srid=2248) -> dict:
    return geometry("Polygon", [("Polygon", rings)] if rings else [], srid)


def multipolygon(*polygons, srid=2248) -> dict:
    return geometry("MultiPolygon", [("Polygon", rings) for rings in polygons], srid)


def get_pieces(geom: dict | None) -> list[list[list[tuple]]]:
    return (
        [
            [[(p["x"], p["y"]) for p in ring] for ring in piece["rings"]]
            for piece in geom["pieces"]
        ]
        if geom
        else []
    )


def get_rings(geom: dict | None) -> list[list[tuple]]:
    return [ring for piece in get_pieces(geom) for ring in piece]


def bounds(points) -> tuple:
    xs, ys = zip(*points)
    return min(xs), min(ys), max(xs), max(ys)


def transform_vertices(geom: dict | None, transform, srid: int | None) -> dict | None:
    """Return the geometry with ``transform(x, y)`` applied to every vertex."""
    if geom is None:
        return None
    kinds = [piece["kind"] for piece in geom["pieces"]]
    pieces = [
        [[transform(*p) for p in ring] for ring in rings] for rings in get_pieces(geom)
    ]
    return geometry(geom["kind"], list(zip(kinds, pieces)), srid)


def turned(geom: dict, east: float = 0, angle: float = 0.5, digits: int = 20) -> dict:
    """Rotate the geometry and translate it far from the origin, so that rounding breaks exact collinearity."""
    cos, sin = math.cos(angle), math.sin(angle)

    def rotate_and_translate(x: float, y: float) -> tuple:
        return round(1422717 + east + x * cos - y * sin, digits), round(
            591442 + x * sin + y * cos, digits
        )

    return transform_vertices(geom, rotate_and_translate, 2248)


def near_degenerate_polygon() -> dict:
    """Build a polygon with spikes and self-intersections that are collinear to within rounding error.

    Its even-odd area is 4280 / 11.
    """
    rings = closed_ring((20, 20), (10, 50), (10, 50), (20, 10), (20, 50)), closed_ring(
        (20, 0), (0, 50), (50, 10), (20, 40)
    )
    return turned(polygon(*rings), angle=0.3)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. ``schema`` is a DDL string or the name of an input table."""
    struct_type = DataType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_footprints_df(spark: SparkSession, *geoms) -> DataFrame:
    """Create a buildings DataFrame from the geometries, with sequential gids starting at 1."""
    return make_df(spark, "buildings", enumerate(geoms, start=1))


def address(gid: int, x=None, y=None, **fields) -> dict:
    """Build a synthetic address row. The defaults pass the import filter; ``fields`` overrides them."""
    defaults = {
        "addrpt_src": "parcel",
        "full_addr": "1 ELM ST",
        "addr_numbe": gid,
        "st_name": "ELM",
        "st_type": "ST",
    }
    return {"gid": gid, "geom": None if x is None else point(x, y)} | defaults | fields


def random_grid_polygons(seed: int, count: int, spread: int) -> list[dict]:
    """Generate random polygons on a coarse grid, so edges cross, touch and overlap within and between polygons."""
    rng = random.Random(seed)

    def make_multipolygon(x: int, y: int) -> dict:
        def make_ring() -> list:
            return closed_ring(
                *[
                    (x + 2 * rng.randint(0, 6), y + 2 * rng.randint(0, 6))
                    for _ in range(rng.randint(3, 5))
                ]
            )

        return multipolygon(
            *[
                [make_ring() for _ in range(rng.choice([1, 1, 2]))]
                for _ in range(rng.choice([1, 1, 2]))
            ]
        )

    return [
        make_multipolygon(*(2 * rng.randint(-spread // 2, spread // 2) for _ in "xy"))
        for _ in range(count)
    ]
