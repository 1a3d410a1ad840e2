"""Tests that small patches are solved after one shuffle and exactly match the join-based results."""

import random

import numpy as np
import pytest

from lotline.kernels import linework
from lotline.kernels.linework import PatchResult, group_intersecting_boxes
from lotline.kernels.sweep import Segments
from lotline.operators import faces, patches
from lotline.operators.faces import dissolve, polygonize_outlines
from lotline.operators.patches import solve_patches
from tests.support.compare import collect_rows
from tests.support.shapes import (
    box,
    closed_ring,
    make_footprints_df,
    line,
    transform_vertices,
    point,
    polygon,
    random_grid_polygons,
    turned,
)

TERRACE = [polygon(box(0, 0, 40, 30), box(15, 10, 25, 20)), polygon(box(40, 0, 60, 30))]
POLYGONS_AROUND_ISLAND = [
    polygon(box(*bounds))
    for bounds in (
        (0, 500, 30, 510),
        (0, 520, 30, 530),
        (0, 510, 10, 520),
        (20, 510, 30, 520),
        (11, 511, 19, 519),
    )
]


def listed(table) -> list:
    return sorted(map(repr, collect_rows(table)))


@pytest.fixture(scope="module")
def town(spark):
    """Build rotated and unrotated clusters of overlapping polygons, plus lots that are hard to simplify or classify."""
    rng = random.Random(3)
    geoms = [*TERRACE, TERRACE[1], polygon(box(16, 11, 24, 19)), None, polygon()]
    for n in range(1, 13):
        angle = rng.random() * (n % 2)
        cluster = [
            turned(geom, angle=angle)
            for geom in random_grid_polygons(seed=n, count=3, spread=4)
        ]
        geoms += [
            transform_vertices(geom, lambda x, y, n=n: (x + 300 * n, y), 2248)
            for geom in cluster
        ]
    geoms += [
        polygon(closed_ring((0, 100), (20, 100.0005), (40, 100), (40, 130), (0, 130))),
        polygon(closed_ring((0, 100), (20, 99.9999), (40, 100), (40, 70), (0, 70))),
        polygon(
            closed_ring(
                (0, 200), (20, 200.0005), (40, 200), (40, 200.003), (0, 200.003)
            )
        ),
    ]
    return make_footprints_df(spark, *geoms, *POLYGONS_AROUND_ISLAND)


@pytest.mark.parametrize(
    "limit", ["MAX_PATCH_VERTICES", "MAX_PATCH_CONTACTS", "MAX_TILE_VERTICES"]
)
def test_each_patch_is_fully_solved_or_returned_unsolved(spark, monkeypatch, limit):
    def compute_sizes(rows, patch_ids):
        return PatchResult(
            patch_ids,
            {"gid": rows.field("gid"), "size": np.bincount(patch_ids)[patch_ids]},
        )

    monkeypatch.setattr(patches, limit, 200)
    cluster = [polygon(box(n / 8, 9000, n / 8 + 10, 9010)) for n in range(60)]
    long_line_and_point = [line((0, -9000), (20_000, -9000)), point(15_000, -9000)]
    pairs = [
        polygon(box(x + dx, 0, x + dx + 10, 10))
        for x in range(0, 30_000, 101)
        for dx in (0, 10)
    ]
    solved_df, unsolved_df = solve_patches(
        make_footprints_df(spark, *cluster, *long_line_and_point, *pairs),
        compute_sizes,
        "gid long, size long",
    )
    assert sorted(collect_rows(unsolved_df.select("gid"))) == [
        (gid,) for gid in range(1, 63)
    ]
    assert sorted(collect_rows(solved_df)) == [(63 + n, 2) for n in range(len(pairs))]


def test_group_intersecting_boxes_stops_when_contact_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(linework, "_MAX_CONTACTS", 10)
    corners = np.arange(6) + 0j
    group_ids, contact_counts = group_intersecting_boxes(
        Segments(np.zeros(6, int), corners, corners + 9 + 9j)
    )
    assert (group_ids.tolist(), contact_counts.tolist()) == ([0] * 6, [np.inf])


def test_patch_based_dissolve_matches_join_fallback(town, monkeypatch):
    patch_results = list(map(listed, dissolve(town, 2248)))
    monkeypatch.setattr(patches, "MAX_PATCH_VERTICES", 0)
    assert patch_results == list(map(listed, dissolve(town, 2248)))


def test_patch_based_polygonize_matches_join_fallback(town, monkeypatch):
    patch_results = listed(polygonize_outlines(town, 2248))
    monkeypatch.setattr(patches, "MAX_PATCH_VERTICES", 5)
    assert patch_results == listed(polygonize_outlines(town, 2248))
