"""Snap rounding on the float64 grid, which nodes linework in a single pass.

The pixel of every rounded intersection is *hot*, and each segment passing through it is snapped to its centre
(Hobby, "Practical segment intersection with finite precision output", 1999). Between those nodes a segment
follows the shortest path that keeps every other vertex on its original side, which also works on a non-uniform
grid (Milenkovic, "Shortest path geometric rounding", 2000). No new crossings are introduced, input vertices
never move, and segments with no nearby intersection stay straight.
"""

import numpy as np

from lotline.kernels.arrays import (
    argmin_by_group,
    factorize_keys,
    is_run_start,
    argsort_by_keys,
    sizes_to_parent_indices,
)
from lotline.kernels.planar import (
    find_proper_intersections,
    exact_cross,
    orientation,
    intersects_hot_pixel,
)
from lotline.kernels.sweep import Segments, bbox_join_where, bbox_self_join

# Maximum distance at which a vertex can affect a segment, relative to the segment's largest absolute coordinate.
SNAP_TOLERANCE = 2.0**-48


def route(
    a: np.ndarray,
    b: np.ndarray,
    segment_idx: np.ndarray,
    points: np.ndarray,
    is_hot: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split eastward segments by routing them through nearby vertices and intersections.

    ``segment_idx`` maps each of the ``points`` to a row of ``a`` and ``b``. Each point must lie in that segment's
    bounding box and within ``SNAP_TOLERANCE``. Returns each edge's source segment and its min and max endpoints.
    """
    sides = orientation(a[segment_idx], b[segment_idx], points)
    off_line = np.flatnonzero(is_hot & (sides != 0))
    sides[
        off_line[
            intersects_hot_pixel(
                a[segment_idx[off_line]],
                b[segment_idx[off_line]],
                points[off_line],
                sides[off_line],
            )
        ]
    ] = 0

    segment_idx = np.concatenate([segment_idx, *[np.arange(len(a))] * 2])
    points = np.concatenate([points, a, b])
    sides = np.pad(sides, (0, 2 * len(a)))
    # Mirror descending segments so that both coordinates are non-decreasing along every path.
    mirrored = np.where((b.imag < a.imag)[segment_idx], points.conj(), points)
    order = argsort_by_keys(segment_idx, mirrored, np.abs(sides))
    order = order[is_run_start(segment_idx[order], points[order])]
    segment_idx = segment_idx[order]
    points = points[order]
    heights = mirrored.imag[order]
    sides = sides[order]

    pending = np.flatnonzero(sides)
    while len(pending):
        nodes = np.flatnonzero(sides == 0)
        chord = np.searchsorted(nodes, pending)
        start, end = nodes[chord - 1], nodes[chord]
        in_bbox = (heights[start] <= heights[pending]) & (
            heights[pending] <= heights[end]
        )
        violated = in_bbox & (
            sides[pending] * orientation(points[start], points[end], points[pending])
            <= 0
        )
        # Of the vertices no longer on their original side of a chord, the farthest must be on the shortest path.
        deviation = np.abs(
            exact_cross(
                points[start[violated]],
                points[end[violated]],
                points[pending[violated]],
            )
        )
        sides[
            pending[violated][
                argmin_by_group(
                    chord[violated], -np.unique(deviation, return_inverse=True)[1]
                )
            ]
        ] = 0
        pending = pending[
            in_bbox & np.isin(chord, chord[violated]) & (sides[pending] != 0)
        ]

    segment_idx = segment_idx[sides == 0]
    points = points[sides == 0]
    edge_starts = np.flatnonzero(segment_idx[1:] == segment_idx[:-1])
    return Segments(
        segment_idx[edge_starts], points[edge_starts], points[edge_starts + 1]
    ).eastward()


def node_planes(
    segments: Segments, vertices: tuple[np.ndarray, np.ndarray] | None = None
) -> tuple[np.ndarray, Segments, np.ndarray]:
    """Node eastward segments whose planes are fully contained in this batch.

    Returns each edge's source segment, the edges, and the plane of each intersection. ``vertices`` optionally
    supplies the precomputed planes and points of the segments' distinct endpoints.
    """
    plane, a, b = segments
    intersections = []
    for i, j in bbox_self_join(segments):
        no_shared_endpoint = (
            (a[i] != a[j]) & (a[i] != b[j]) & (b[i] != a[j]) & (b[i] != b[j])
        )
        i, j = i[no_shared_endpoint], j[no_shared_endpoint]
        rows, points = find_proper_intersections(a[i], b[i], a[j], b[j])
        intersections.append((plane[i[rows]], points))
    hot_planes, hot_points = map(np.concatenate, zip(*intersections))

    planes, points = map(
        np.append,
        (hot_planes, hot_points),
        vertices or (np.tile(plane, 2), np.append(a, b)),
    )
    _, unique_idx = factorize_keys(planes, points)
    points, delta = points[unique_idx], b - a
    tolerance = (
        SNAP_TOLERANCE
        * np.abs([a.real, a.imag, b.real, b.imag]).max(axis=0)
        * (np.abs(delta.real) + np.abs(delta.imag))
    )

    def is_near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        deviation = np.abs(((points[j] - a[i]) * delta[i].conj()).imag)
        return (deviation <= tolerance[i]) & (points[j] != a[i]) & (points[j] != b[i])

    i, j = bbox_join_where(
        segments, Segments(planes[unique_idx], points, points), is_near
    )
    needs_routing = np.bincount(i, minlength=len(a)) > 0
    edge_counts = np.ones(len(a), np.int64)
    routed_idx, *endpoints = route(
        a[needs_routing],
        b[needs_routing],
        (needs_routing.cumsum() - 1)[i],
        points[j],
        unique_idx[j] < len(hot_points),
    )
    edge_counts[needs_routing] = np.bincount(routed_idx, minlength=needs_routing.sum())
    source_idx = sizes_to_parent_indices(edge_counts)
    edges = Segments(plane[source_idx], a[source_idx], b[source_idx])
    edges.a[needs_routing[source_idx]], edges.b[needs_routing[source_idx]] = endpoints
    return source_idx, edges, hot_planes
