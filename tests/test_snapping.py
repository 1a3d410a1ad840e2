"""Tests for exact geometric predicates and snap rounding, checked against rational arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest

from lotline.kernels.loops import next_ccw_rays
from lotline.kernels.planar import find_proper_intersections, orientation
from lotline.kernels.snapping import node_planes
from lotline.kernels.sweep import Segments, bbox_join
from tests.support.planar_model import point_segment_distance, exact_noded_edges

PLANES, SEGMENTS = 150, 7


def random_points_within_ulps(
    rng, center: float, max_ulps: int, count: int
) -> np.ndarray:
    """Generate random points whose coordinates are within ``max_ulps`` ULPs of ``center``."""
    bits = np.full((count, 2), center).view(np.int64) + rng.integers(
        -max_ulps, max_ulps + 1, (count, 2)
    )
    return bits.view(complex).ravel()


POINT_GENERATORS = {
    "a few doubles wide": lambda rng, count: random_points_within_ulps(
        rng, 1422717.0, 6, count
    ),
    "where the doubles change their spacing": lambda rng, count: random_points_within_ulps(
        rng, 2.0, 25, count
    ),
    "around zero": lambda rng, count: (rng.integers(-6, 7, (count, 2)) * 0.1)
    .view(complex)
    .ravel(),
    "a rotated grid": (
        lambda rng, count: (rng.integers(0, 4, (count, 2)) * 10.0).view(complex).ravel()
        * np.exp(0.3j)
        + 1e6
    ),
}


def as_tuple(point: complex) -> tuple[float, float]:
    return float(point.real), float(point.imag)


def exact_orientation(*points: complex) -> int:
    (ax, ay), (bx, by), (cx, cy) = (map(Fraction, as_tuple(point)) for point in points)
    cross = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return (cross > 0) - (cross < 0)


def noded(*segments: tuple[complex, complex]) -> list[tuple[complex, complex]]:
    a, b = np.array(segments, complex).T
    _, edges, _ = node_planes(Segments(np.zeros(len(a), int), a, b).eastward())
    return list(zip(edges.a.tolist(), edges.b.tolist()))


@pytest.mark.parametrize("scale", [1e-200, 1.0, 1e200])
def test_orientation_is_exact_for_nearly_collinear_points(scale):
    rng = np.random.default_rng(0)
    a = random_points_within_ulps(rng, 0.5, 40, 2000) * scale
    b = np.full(2000, 12 + 12j) * scale
    c = np.full(2000, 24 + 24j) * scale
    expected = [exact_orientation(*points) for points in zip(a, b, c)]
    assert orientation(a, b, c).tolist() == expected and set(expected) == {-1, 0, 1}


def test_concurrent_segments_intersect_at_same_rounded_point():
    lines = np.array([(0, 1 + 1j), (1j, 0.5), (0.5j, 1), (-1 + 3j, 1 - 1j)])
    i, j = np.triu_indices(len(lines), 1)
    rows, points = find_proper_intersections(*lines[i].T, *lines[j].T)
    assert len(rows) == 5 and set(points.tolist()) == {complex(1 / 3, 1 / 3)}


@pytest.mark.parametrize("place", POINT_GENERATORS)
def test_single_pass_fully_nodes_segments_within_rounding_tolerance(place):
    a, b = POINT_GENERATORS[place](
        np.random.default_rng(1), 2 * PLANES * SEGMENTS
    ).reshape(2, -1)
    segments = Segments(
        np.repeat(np.arange(PLANES), SEGMENTS)[a != b], a[a != b], b[a != b]
    ).eastward()
    source_ids, edges, _ = node_planes(segments)
    for plane in range(PLANES):
        plane_edges = {
            (as_tuple(p), as_tuple(q))
            for p, q in zip(
                edges.a[edges.plane == plane], edges.b[edges.plane == plane]
            )
        }
        assert set(exact_noded_edges([(0, plane_edges)])) == plane_edges
    for i, (_, start, end) in enumerate(zip(*segments)):
        nodes, degrees = np.unique(
            np.append(edges.a[source_ids == i], edges.b[source_ids == i]),
            return_counts=True,
        )
        assert nodes[degrees != 2].tolist() == [start, end]
        tolerance = 3 * math.ulp(max(map(abs, (*as_tuple(start), *as_tuple(end)))))
        assert (
            max(
                point_segment_distance(as_tuple(node), as_tuple(start), as_tuple(end))
                for node in nodes
            )
            <= tolerance
        )


def test_nearly_touching_segments_are_not_snapped():
    wall, near_point = (0j, 3 + 1j), complex(1, 1 / 3)
    assert noded(wall, (1 - 5j, near_point)) == [wall, (1 - 5j, near_point)]
    assert len(noded(wall, (1.5 - 5j, 1.5 + 0.5j))) == 3


def test_ray_order_is_exact_when_float_angles_tie():
    targets = np.array(
        [complex(2**53 - offset, 2**53 - offset - 1) for offset in (5, 1, 9, 3)] + [-1]
    )
    assert len(set(np.angle(targets))) < len(targets)
    assert next_ccw_rays(np.zeros(5, int), np.zeros(5, complex), targets).tolist() == [
        3,
        4,
        0,
        1,
        2,
    ]


def test_bbox_join_returns_each_intersecting_pair_once():
    rng = np.random.default_rng(2)
    left, right = (
        Segments(
            rng.integers(0, 4, count),
            *(rng.integers(0, 9, (2, count, 2)) * 1.0).view(complex)[..., 0]
        )
        for count in (120, 90)
    )
    intersects = left.plane[:, None] == right.plane
    for axis in ("real", "imag"):
        (left_min, left_max), (right_min, right_max) = left.extent(axis), right.extent(
            axis
        )
        intersects &= (left_min[:, None] <= right_max) & (
            right_min <= left_max[:, None]
        )
    assert sorted(
        pair for batch in bbox_join(left, right) for pair in zip(*batch)
    ) == list(zip(*np.nonzero(intersects)))
