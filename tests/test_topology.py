"""Tests for noding, edge chains, simplification, polygonization and cleaning on small layers."""

import math
import random

import pytest

from lotline.functions import geometry as G
from lotline.operators.faces import dissolve, polygonize_outlines
from lotline.operators.noding import build_planar_edges
from lotline.operators.repair import make_valid
from tests.support.compare import collect_rows
from tests.support.jts import describe
from tests.support.planar_model import merge_edge_chains, exact_noded_edges
from tests.support.shapes import (
    box,
    closed_ring,
    make_footprints_df,
    make_df,
    transform_vertices,
    get_pieces,
    polygon,
    random_grid_polygons,
    turned,
)

HOUSE = box(0, 0, 40, 30)
YARD = box(15, 10, 25, 20)
POLYGONS_AROUND_GAP = [
    polygon(box(*bounds))
    for bounds in ((0, 0, 30, 10), (0, 20, 30, 30), (0, 10, 10, 20), (20, 10, 30, 20))
]

# Each case pairs input footprints with the expected (hole count, vertex count, area) of each cleaned building.
LOT_CASES = {
    "nearly collinear vertex": (
        [polygon(closed_ring((0, 0), (20, 0.0005), *HOUSE[1:4]))],
        [(0, 4, 1200)],
    ),
    "bulge at the least vertex": (
        [polygon(closed_ring(*HOUSE[:4], (-0.0005, 15)))],
        [(0, 4, 1200)],
    ),
    "party wall": (
        [polygon(HOUSE), polygon(box(40, 10, 60, 30)[::-1])],
        [(0, 5, 1200), (0, 4, 400)],
    ),
    "copies": ([polygon(HOUSE), polygon(HOUSE[::-1]), None, polygon()], [(0, 4, 1200)]),
    "kiosk in a courtyard": (
        [polygon(HOUSE, YARD), polygon(box(16, 11, 24, 19))],
        [(1, 8, 1100), (0, 4, 64)],
    ),
    "overlap": (
        [polygon(HOUSE), polygon(box(30, 20, 60, 40))],
        [(0, 6, 1100), (0, 6, 500), (0, 4, 100)],
    ),
    "island in a void": (
        [*POLYGONS_AROUND_GAP, polygon(box(11, 11, 19, 19))],
        [(0, 6, 300), (0, 6, 300), (0, 4, 100), (0, 4, 100), (0, 4, 64)],
    ),
    "bow tie": (
        [polygon(closed_ring((0, 0), (10, 10), (10, 0), (0, 10)))],
        [(0, 3, 25), (0, 3, 25)],
    ),
    "spike": (
        [polygon(closed_ring(*HOUSE[:2], (50, -5), *HOUSE[1:4]))],
        [(0, 4, 1200)],
    ),
    "flat ring": ([polygon(closed_ring((0, 0), (5, 5), (9, 9)))], []),
}


def collect_polygons(df) -> list:
    return [
        rings
        for (geom,) in collect_rows(df.select("geom"))
        for rings in get_pieces(geom)
    ]


def collect_lines(df) -> list:
    return sorted(
        [(p["x"], p["y"]) for p in points]
        for (points,) in collect_rows(df.select("points"))
    )


def make_lines_df(spark, *lines):
    return make_df(
        spark,
        f"points {G.RING_TYPE}, is_ring boolean",
        [(points, points[0] == points[-1]) for points in lines],
    )


def test_rounding_intersections_creates_no_new_intersections(spark):
    rng = random.Random(6)

    def make_triangle(angle: float) -> dict:
        dx = 40 * math.cos(angle)
        dy = 40 * math.sin(angle)
        return polygon(
            closed_ring(
                (3e5 + 0.1 + dx, 6e4 + 0.1 + dy),
                (3e5 + 0.1 - dx, 6e4 + 0.1 - dy),
                (3e5 + dy, 6e4 - dx),
            )
        )

    # The first edge of every triangle passes through the same point, up to endpoint rounding error.
    footprints_df = make_footprints_df(
        spark, *[make_triangle(rng.uniform(0, math.tau)) for _ in range(8)]
    )
    edges = {
        (row[:2], row[2:]) for row in collect_rows(build_planar_edges(footprints_df))
    }
    assert set(exact_noded_edges([(0, edges)])) == edges


def test_vertex_within_rounding_error_of_edge_stays_on_correct_side(spark):
    vertex = (3.075137867982538, -9.51543625342001)
    edge = [
        (-15.955734638857482, -15.665711989385086),
        (8.784399620034543, -7.670353532630487),
    ]
    footprints_df = make_footprints_df(
        spark,
        polygon(closed_ring(*edge, (-18, 25))),
        polygon(closed_ring(vertex, (15, -16), (15, -12))),
    )
    assert [
        len(rings)
        for rings in collect_polygons(polygonize_outlines(footprints_df, None))
    ] == [1, 1]


def test_polygonize_by_gid_yields_valid_faces_containing_all_repaired_edges(spark, jts):
    rng = random.Random(9)
    geoms = [
        turned(geom, angle=rng.random())
        for geom in random_grid_polygons(seed=9, count=150, spread=0)
    ]
    geoms += [
        transform_vertices(geom, lambda x, y: (0.1 * x - 0.7, 0.3 * y - 0.1 * x), None)
        for geom in random_grid_polygons(10, 150, 0)
    ]
    footprints_df = make_footprints_df(spark, *geoms)
    faces = collect_rows(
        polygonize_outlines(footprints_df, None, ["gid"]).select("gid", "geom")
    )
    assert all(jts.is_valid(geom) for _, geom in faces)

    def extract_edges(rows) -> set:
        rings = [
            (gid, ring)
            for gid, geom in rows
            for part in get_pieces(geom)
            for ring in part
        ]
        return {(gid, *edge) for gid, ring in rings for edge in zip(ring, ring[1:])}

    repaired = [
        (gid, geom)
        for gid, geom in collect_rows(make_valid(footprints_df))
        if geom != geoms[gid - 1]
    ]
    assert len(repaired) > 200 and extract_edges(repaired) <= extract_edges(faces)


def test_shared_edges_are_deduplicated_regardless_of_direction(spark):
    assert (
        build_planar_edges(
            make_footprints_df(spark, polygon(HOUSE), polygon(HOUSE[::-1]))
        ).count()
        == 4
    )


def test_dissolve_does_not_treat_polygon_with_thin_spike_as_hole(spark):
    footprint = turned(
        polygon(closed_ring((20, 50), (10, 40), (10, 0), (10, 30), (50, 40))),
        east=19400,
    )
    dissolved = collect_polygons(
        dissolve(make_footprints_df(spark, footprint), 2248)[0]
    )
    assert sum(describe(rings)[1] for rings in dissolved) == pytest.approx(400)
