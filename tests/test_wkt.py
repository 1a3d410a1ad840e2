"""Tests for WKT parsing and serialization against JTS, malformed input, and tables with WKT columns."""

import csv
import random
import uuid

import pytest

from lotline.cli import main
from lotline.functions.geometry import GEOMETRY_TYPE
from lotline.plans.convert import convert_source
from tests.support.shapes import (
    box,
    make_footprints_df,
    geometry,
    line,
    multiline,
    multipolygon,
    point,
    polygon,
    random_grid_polygons,
    turned,
)

TWO_POINTS = geometry("MultiPoint", [("Point", [[(1, 2)]]), ("Point", [[(3, 4)]])])
MIXED = geometry(
    "GeometryCollection",
    [
        ("Point", [[(1, 2)]]),
        ("LineString", [[(0, 0), (1, 1)]]),
        ("Polygon", [box(0, 0, 1, 1)]),
    ],
)
SHAPES = [
    point(-1e-300, 1.7e308),
    line((0.1, 0.2), (1 / 3, 12345678.9)),
    polygon(box(0, 0, 9, 9), box(2, 2, 4, 4)),
    multipolygon([box(0, 0, 9, 9), box(2, 2, 4, 4)], [box(10, 10, 15, 15)]),
    multiline([(0, 0), (1, 1)], [(2, 2), (3, 3), (4, 5)]),
    TWO_POINTS,
    MIXED,
    polygon(),
    geometry("GeometryCollection", []),
    *map(turned, random_grid_polygons(seed=4, count=40, spread=100)),
]
SQUARE = "((0 0, 1 0, 1 1, 0 1, 0 0))"
WKT_VARIANTS = {
    " point\t( +1.  .2e1 )\n": point(1, 2),
    "SRID=3857;Point(1 2)": point(1, 2, 3857),
    "POINT Z (1 2 3)": point(1, 2),
    "POINTM(1 2 3)": point(1, 2),
    "LINESTRING ZM (0 0 7 8, 1 1 7 8)": line((0, 0), (1, 1)),
    "POLYGON Z EMPTY": polygon(),
    "MULTIPOINT (1 2, 3 4)": TWO_POINTS,
    "MULTIPOINT ((1 2), EMPTY, (3 4))": TWO_POINTS,
    f"MULTIPOLYGON (EMPTY, {SQUARE})": multipolygon([box(0, 0, 1, 1)]),
    "GEOMETRYCOLLECTION (GEOMETRYCOLLECTION (MULTIPOINT (1 2), GEOMETRYCOLLECTION EMPTY), POINT EMPTY,"
    f" GEOMETRYCOLLECTION Z (LINESTRING Z (0 0 5, 1 1 5), MULTIPOLYGON ({SQUARE})))": MIXED,
}
# Synthetic, deliberately malformed WKT strings.
MALFORMED = [
    "#",
    "POINT",
    "POINT (1)",
    "POINT (1 2",
    "POINT (1 2))",
    "POINT (1 2, 3 4)",
    "POINT (1 two)",
    "POINT (NaN 2)",
    "POINT (1e999 2)",
    "POINT (1 2) junk",
    "POINT (1 2), POINT (3 4)",
    "SRID=x;POINT (1 2)",
    "LINESTRING (0 0)",
    "POLYGON ((0 0, 1 0, 1 1, 0 1))",
    "POLYGON (0 0, 1 0, 1 1, 0 0)",
    "CIRCULARSTRING (0 0, 1 1, 2 0)",
    "GEOMETRYCOLLECTION ()",
    "GEOMETRYCOLLECTION (POINT (1 2)",
    "GEOMETRYCOLLECTION (POINT (1 2)), GEOMETRYCOLLECTION (POINT (1 2))",
]


def test_cli_writes_csv(spark, tmp_path):
    make_footprints_df(spark, point(1, 2)).write.parquet(
        str(tmp_path / "wells.parquet")
    )
    main(["csv", str(tmp_path / "wells.parquet"), str(tmp_path / "out"), "--with-srid"])
    csv_contents = [
        path.read_text() for path in (tmp_path / "out").glob("*/wells.csv/*.csv")
    ]
    assert "wkt,gid\nSRID=2248;POINT (1.0 2.0),1\n" in csv_contents
