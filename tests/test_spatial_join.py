"""Tests for spatial joins and overlap areas against brute force, on geometries of varying size and validity."""

import math
import random

import pytest

from lotline.functions.projection import CoordinateSystemError
from lotline.operators.grid import Boxes, BoxSizeStats, box_join
from lotline.operators.repair import make_valid
from lotline.operators.shapes import require_srids
from lotline.operators.spatial_join import overlap_areas, points_in_shapes, spatial_join
from lotline.operators.streets import nearest_line
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.layer_model import LayerModel
from tests.support.planar_model import intersecting_box_pairs, covers, is_on_boundary
from tests.support.shapes import (
    box,
    closed_ring,
    make_footprints_df,
    make_df,
    line,
    multipolygon,
    point,
    polygon,
    random_grid_polygons,
)


def gear_ring(x, y, radius, num_vertices):
    """Build a concave, gear-shaped ring with vertices snapped to a 1/8-unit grid."""
    polar_coords = [
        (math.tau * i / num_vertices, radius * (1 - i % 2 / 8))
        for i in range(num_vertices)
    ]
    return closed_ring(
        *[
            (x + round(8 * r * math.cos(a)) / 8, y + round(8 * r * math.sin(a)) / 8)
            for a, r in polar_coords
        ]
    )


@pytest.fixture(scope="module")
def shapes():
    gear_polygons = [
        polygon(gear_ring(0, 0, 60, 400), gear_ring(3, 2, 25, 150)),
        polygon(gear_ring(-30, 20, 45, 200)),
    ]
    return [
        *random_grid_polygons(seed=1, count=70, spread=60),
        *gear_polygons,
        polygon(box(-9e4, -9e4, 9e4, 40)),
        polygon(),
        None,
    ]


@pytest.mark.parametrize(
    "sizes", [None, BoxSizeStats(), BoxSizeStats(small=9, present=0)]
)
def test_box_join_returns_each_pair_once_for_any_grid(spark, sizes):
    rng = random.Random(2)
    box_specs = [
        (
            rng.randint(-99, 99),
            rng.randint(-99, 99),
            rng.choice([0, 1, 1, 2, 8, 64, 300]),
        )
        for _ in range(150)
    ]
    boxes = [(x, y, x + width, y + rng.randint(0, width)) for x, y, width in box_specs]
    boxes_df = make_df(
        spark,
        "n int, xmin double, ymin double, xmax double, ymax double",
        [(n, *b) for n, b in enumerate(boxes)],
    )
    left_boxes = Boxes.measure(boxes_df) if sizes is None else Boxes(boxes_df, sizes)
    assert_same_rows(
        box_join(left_boxes, Boxes.checkpoint(boxes_df)).select("a.n", "b.n"),
        intersecting_box_pairs(boxes, boxes),
    )


def test_points_in_shapes(spark, shapes):
    points = [
        (float(x), float(y)) for x in range(-66, 67, 3) for y in range(-66, 67, 6)
    ]
    matches_df = points_in_shapes(
        make_df(spark, "x double, y double", [*points, (None, None)]),
        make_footprints_df(spark, *shapes),
    )
    model = LayerModel(None, dict(enumerate(shapes, start=1)))
    candidates = [
        (points[i], model.keys[j])
        for i, j in intersecting_box_pairs([(*p, *p) for p in points], model.boxes)
    ]
    boundary_checks = [
        (p, gid, is_on_boundary(model.geoms[gid], p)) for p, gid in candidates
    ]
    assert_same_rows(
        matches_df,
        [
            (*p, gid, on_edge)
            for p, gid, on_edge in boundary_checks
            if on_edge or covers(model.geoms[gid], p)
        ],
    )


def test_spatial_join_and_overlap_areas_match_reference(spark, jts, shapes):
    right_geoms = random_grid_polygons(seed=3, count=70, spread=60) + [
        polygon(gear_ring(10, -15, 50, 300))
    ]
    left_df = make_footprints_df(spark, *shapes)
    right_df = make_footprints_df(spark, *right_geoms).withColumnRenamed("gid", "other")
    expected = LayerModel(jts, dict(enumerate(shapes, 1))).overlaps(
        LayerModel(jts, dict(enumerate(right_geoms, 1)))
    )
    assert_same_rows(spatial_join(left_df, right_df, "gid", "other"), expected)
    areas_df = overlap_areas(make_valid(left_df), make_valid(right_df)).filter(
        "overlap_area > 1e-6"
    )
    assert_same_rows(
        areas_df,
        [(*pair, area) for pair, area in expected.items() if area > 1e-6],
        tolerance=1e-6,
    )


def test_semi_and_anti_joins_handle_touching_crossing_and_holes(spark):
    polygon_with_hole = polygon(box(0, 0, 30, 30), box(10, 10, 20, 20))
    intersecting = [
        polygon(box(30, 30, 40, 40)),
        polygon(box(2, -5, 4, 35)),
        point(10, 15),
        line((1, 1), (2, 2)),
    ]
    disjoint = [
        polygon(box(12, 12, 18, 18)),
        point(15, 15),
        line(*box(-1, -1, 31, 31)),
        polygon(),
        None,
    ]
    left_df = make_footprints_df(spark, *intersecting, *disjoint)
    right_df = make_footprints_df(spark, polygon_with_hole, polygon_with_hole)
    assert_same_rows(
        spatial_join(left_df, right_df, "gid", "gid", "left_semi").select("gid"),
        [(n,) for n in range(1, 5)],
    )
    assert_same_rows(
        spatial_join(left_df, right_df, "gid", "gid", "left_anti").select("gid"),
        [(n,) for n in range(5, 10)],
    )


def test_duplicate_rows_and_polygon_parts_yield_one_match(spark):
    square = [box(0, 0, 4, 4)]
    shapes_df = make_footprints_df(
        spark, multipolygon(square, square), polygon(*square), polygon(*square)
    ).drop("gid")
    assert collect_rows(
        points_in_shapes(make_df(spark, "x double, y double", [(1.0, 1.0)]), shapes_df)
    ) == [(1, 1, False)]


def test_nearest_line_uses_inclusive_radius_and_breaks_ties_by_lowest_gid(spark):
    lines_df = make_footprints_df(
        spark,
        line((0, 10.0000005), (9, 10.0000005)),
        line((0, 0), (0, 0), (9, 0)),
        None,
    )
    points_df = make_df(
        spark,
        "gid long, x double, y double",
        [(1, 4.0, 5.0), (2, -3.0, -4.0), (3, 4.0, -6.0), (4, 4.0, -6.1)],
    )
    nearest_df = nearest_line(
        points_df, lines_df.withColumnRenamed("gid", "line_gid"), radius=6.0
    )
    assert_same_rows(
        nearest_df, [(1, 1, 5.0000005), (2, 2, 5.0), (3, 2, 6.0)], tolerance=1e-9
    )


def test_require_srids_rejects_mismatched_srid(spark):
    points_df = make_footprints_df(spark, point(0, 0, 900913), point(0, 0, None), None)
    require_srids({"points": (points_df, 3857)})
    with pytest.raises(
        CoordinateSystemError, match="points must be in 2248, not 900913"
    ):
        require_srids({"points": (points_df, 2248)})
