"""Tests for coordinate reference systems, checked against the worked examples in Snyder's manual."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.geometry import GEOMETRY_TYPE
from lotline.functions.projection import (
    CoordinateSystemError,
    reproject,
    reproject_points,
    crs_from_epsg,
    crs_from_proj,
    crs_from_wkt,
)
from lotline.operators.features import SourceSystem, to_degrees
from lotline.sources.files import files_from_table
from lotline.sources.layers import scan_layers
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.file_builders import POINT, build_shapefile
from tests.support.shapes import make_df, get_pieces, point

EXAMPLES = [
    (
        "+proj=lcc +ellps=clrk66 +lat_1=33 +lat_2=45 +lat_0=23 +lon_0=-96",
        (-75, 35),
        (1894410.9, 1564649.5),
    ),
    (
        "+proj=lcc +ellps=clrk66 +lat_1=-33 +lat_2=-45 +lat_0=-23 +lon_0=-96",
        (-75, -35),
        (1894410.9, -1564649.5),
    ),
    (
        "+proj=tmerc +ellps=clrk66 +lon_0=-75 +k=0.9996",
        (-73.5, 40.5),
        (127106.5, 4484124.4),
    ),
    (
        "+proj=utm +zone=18 +south +ellps=clrk66 +no_defs",
        (-73.5, -40.5),
        (627106.5, 5515875.6),
    ),
    (
        "+proj=tmerc +lat_0=49 +lon_0=-2 +x_0=400000 +y_0=-100000",
        (-2, 49),
        (400000, -100000),
    ),
    ("+proj=merc +ellps=clrk66 +lon_0=-180", (-75, 35), (11688673.7, 4139145.6)),
    (
        "+proj=merc +a=6378137 +b=6378137 +nadgrids=@null",
        (-76.61, 39.29),
        (-8528186.2, 4763297.1),
    ),
    (2248, (-77, 37 + 2 / 3), (1312333.3, 0)),
    (2248, (-76.61, 39.29), (1422717.1, 591442.9)),
    (900913, (-76.61, 39.29), (-8528186.2, 4763297.1)),
    (32618, (-75, 0), (500000, 0)),
]


@pytest.mark.parametrize(("definition", "degrees", "projected"), EXAMPLES)
def test_reproject_points_round_trip(spark, definition, degrees, projected):
    crs = (
        crs_from_epsg(definition)
        if isinstance(definition, int)
        else crs_from_proj(definition)
    )
    projected_df = reproject_points(
        make_df(spark, "x double, y double", [degrees]), 4326, crs
    )
    assert_same_rows(projected_df, [projected], tolerance=0.1)
    assert_same_rows(
        reproject_points(projected_df, crs, 4326), [degrees], tolerance=1e-10
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "proj=lcc",
        "+proj=robin",
        "+proj=lcc +lat_0=37",
        "+proj=lcc +lat_1=north",
        "+proj=lcc +lat_1=30 +lat_2=-30",
        "+proj=merc +units=furlong",
        "+proj=merc +pm=paris",
        "+proj=merc +x_0=nan",
        "+proj=longlat +towgs84=1,2,3",
        "+proj=utm +zone=61",
    ],
)
def test_rejects_invalid_or_unsupported_proj_strings(text):
    with pytest.raises(CoordinateSystemError):
        crs_from_proj(text)


def test_shapefile_without_epsg_code_is_reprojected_using_prj_wkt(spark):
    geographic_wkt = 'GEOGCS["x",DATUM["x",SPHEROID["GRS_1980",6378137.0,298.257222101]],UNIT["Degree",0.0174532925]]'
    projected_wkt = (
        f'PROJCS["x",{geographic_wkt},PROJECTION["Lambert_Conformal_Conic"],PARAMETER["False_Easting",1312333.333],'
        'PARAMETER["Central_Meridian",-77.0],PARAMETER["Standard_Parallel_1",38.3],'
        'PARAMETER["Standard_Parallel_2",39.45],PARAMETER["Latitude_Of_Origin",37.66666666666666],'
        'UNIT["Foot_US",0.3048006096012192]]'
    )
    files = build_shapefile("a", POINT, [[[(1422717.1, 591442.9)]]]) | build_shapefile(
        "b", POINT, [[[(3, 4)]]]
    )
    files |= {"a.prj": projected_wkt.encode(), "b.prj": geographic_wkt.encode()}
    scan = scan_layers(
        files_from_table(
            make_df(spark, "file_path string, file_bytes binary", files.items())
        )
    )
    result = to_degrees(scan.records("prj")).selectExpr(
        "chosen_by", "inline(geom.pieces[0].rings[0])"
    )
    assert_same_rows(
        result, [("layer", -76.61, 39.29), ("layer", 3, 4)], tolerance=1e-6
    )
    for bad_wkt in (
        "nonsense",
        projected_wkt.replace("6378137.0", "6378206.4"),
        projected_wkt.replace("Lambert", "Other"),
    ):
        with pytest.raises(CoordinateSystemError):
            crs_from_wkt(bad_wkt)


def test_crs_precedence_is_proj_string_then_epsg_code_then_layer(spark):
    geoms = {
        "a": point(1, 2, 999),
        "b": point(0, 0, 999),
        "c": point(500000, 0, 32618),
        "d": point(3, 4, None),
    }
    features = make_df(
        spark, "layer_features", [(0, layer, [], geom) for layer, geom in geoms.items()]
    )
    overrides = {
        "a": SourceSystem("+proj=longlat +datum=WGS84", 2248),
        "b": SourceSystem(epsg=3857),
    }
    result = to_degrees(features, overrides).select(
        "chosen_by", F.expr("inline(geom.pieces[0].rings[0])")
    )
    assert_same_rows(
        result, [("proj", 1, 2), ("epsg", 0, 0), ("layer", -75, 0), ("default", 3, 4)]
    )
    with pytest.raises(CoordinateSystemError, match="999"):
        to_degrees(features)


def test_reprojection_plan_does_not_grow_with_crs_count(spark):
    def build_wkt(n: int) -> str:
        projection_name, parameter_name = [
            ("Lambert_Conformal_Conic", "Standard_Parallel_1"),
            ("Transverse_Mercator", "Latitude_Of_Origin"),
            ("Mercator", "Standard_Parallel_1"),
        ][n % 3]
        return (
            f'PROJCS["local",GEOGCS["x",DATUM["x",SPHEROID["GRS_1980",6378137.0,298.257222101]]],PROJECTION["{projection_name}"],'
            f'PARAMETER["Central_Meridian",{n / 10}],PARAMETER["{parameter_name}",{20 + n % 40}],UNIT["Meter",1]]'
        )

    def make_reprojected_df(crs_indices) -> DataFrame:
        rows = [(n, build_wkt(n), point(0, 5000, None)) for n in crs_indices]
        return to_degrees(
            make_df(spark, f"n int, prj string, geom {GEOMETRY_TYPE}", rows)
        ).orderBy("n")

    def count_plan_branches(df: DataFrame) -> int:
        return df._jdf.queryExecution().analyzed().toString().count("DEGREES(")

    many_crs_df = make_reprojected_df(range(1000))
    few_crs_df = make_reprojected_df(range(3))
    geoms = [geom for (geom,) in collect_rows(many_crs_df.select("geom"))]
    assert [get_pieces(geom)[0][0][0][0] for geom in geoms] == pytest.approx(
        [n / 10 for n in range(1000)]
    )
    assert count_plan_branches(many_crs_df) == count_plan_branches(few_crs_df) > 0
    literal_crs_cols = [
        reproject("geom", crs_from_wkt(build_wkt(n)), 4326) for n in (500, 501, 502)
    ]
    assert collect_rows(
        make_df(spark, "buildings", [(1, point(0, 5000))]).select(
            F.array(*literal_crs_cols)
        )
    ) == [(geoms[500:503],)]
