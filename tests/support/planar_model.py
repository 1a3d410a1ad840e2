"""Brute-force reference implementations of planar linework operations, using exact rational arithmetic."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tests.support.shapes import bounds, get_pieces, get_rings


def intersecting_box_pairs(left, right):
    """Yield the index pairs of intersecting bounding boxes."""
    right_bounds = np.array(right).reshape(-1, 4).T.copy()
    for i, (xmin, ymin, xmax, ymax) in enumerate(left):
        x_matches = np.flatnonzero(
            (right_bounds[0] <= xmax) & (right_bounds[2] >= xmin)
        )
        yield from (
            (i, int(j))
            for j in x_matches[
                (right_bounds[1][x_matches] <= ymax)
                & (right_bounds[3][x_matches] >= ymin)
            ]
        )


def exact_noded_edges(features) -> dict[tuple, set]:
    """Split the segments of ``(owner, rings)`` pairs at every intersection and map each edge to its owners."""
    owners = defaultdict(set)
    for owner, rings in features:
        for a, b in (
            segment
            for ring in rings
            for segment in pairwise(ring)
            if segment[0] != segment[1]
        ):
            owners[min(a, b), max(a, b)].add(owner)
    scale = max(
        (Fraction(v).denominator for segment in owners for p in segment for v in p),
        default=1,
    )
    segments = [
        [tuple(int(Fraction(v) * scale) for v in p) for p in segment]
        for segment in owners
    ]
    split_fractions = [{0, 1} for _ in segments]
    boxes = [bounds(segment) for segment in owners]
    for i, j in intersecting_box_pairs(boxes, boxes):
        (a, b), (c, d) = segments[i], segments[j]
        u, v, w = _subtract(b, a), _subtract(d, c), _subtract(c, a)
        if det := _cross(u, v):
            if (
                0 < _cross(w, v) * det < det * det
                and 0 <= _cross(w, u) * det <= det * det
            ):
                split_fractions[i].add(Fraction(_cross(w, v), det))
        elif not _cross(w, u):
            split_fractions[i] |= {
                Fraction(_dot(_subtract(p, a), u), _dot(u, u))
                for p in (c, d)
                if a < p < b
            }
    edges = defaultdict(set)
    for (a, b), fractions, owner in zip(segments, split_fractions, owners.values()):
        points = [
            tuple(float((p + t * (q - p)) / scale) for p, q in zip(a, b))
            for t in sorted(fractions)
        ]
        for p, q in pairwise(points):
            if p != q:
                edges[min(p, q), max(p, q)] |= owner
    return edges


def even_odd_area(*pieces) -> float:
    """Return the area of the union of the pieces, each a list of rings filled by the even-odd rule.

    The area is summed over vertical slabs within which no segments cross.
    """
    segments = [
        (piece_index, *sorted(tuple(map(Fraction, p)) for p in segment))
        for piece_index, rings in enumerate(pieces)
        for ring in rings
        for segment in pairwise(ring)
    ]
    slab_bounds = sorted(
        {Fraction(x) for edge in exact_noded_edges(enumerate(pieces)) for x, _ in edge}
    )
    area = 0
    for xmin, xmax in pairwise(slab_bounds):
        x, active_pieces = (xmin + xmax) / 2, set()
        crossings = sorted(
            (a[1] + (x - a[0]) * (b[1] - a[1]) / (b[0] - a[0]), n)
            for n, a, b in segments
            if a[0] < x < b[0]
        )
        for (ymin, piece_index), (ymax, _) in pairwise(crossings):
            active_pieces ^= {piece_index}
            area += float((xmax - xmin) * (ymax - ymin)) if active_pieces else 0
    return area


def groups(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def merge_edge_chains(edges) -> list[list[tuple]]:
    """Merge edges into chains at vertices of degree two and return the ordered vertices of each chain."""
    incident = defaultdict(list)
    for edge in edges:
        incident[edge[0]].append(edge)
        incident[edge[1]].append(edge)
    chains = {
        id(chain): chain
        for chain in groups(
            edges, (pair for pair in incident.values() if len(pair) == 2)
        ).values()
    }
    result = []
    for chain in map(set, chains.values()):
        path = [
            min(
                Counter(p for edge in chain for p in edge),
                key=lambda p: (len(incident[p]) == 2, p),
            )
        ]
        while chain:
            edge = next(edge for edge in incident[path[-1]] if edge in chain)
            chain.remove(edge)
            path.append(edge[edge[0] == path[-1]])
        result.append(path)
    return result


def point_segment_distance(p, a, b) -> float:
    u, w = _subtract(b, a), _subtract(p, a)
    t = min(max(_dot(w, u) / _dot(u, u), 0), 1) if a != b else 0
    return math.hypot(w[0] - t * u[0], w[1] - t * u[1])


def douglas_peucker(points, tolerance: float) -> list:
    distances = [point_segment_distance(p, points[0], points[-1]) for p in points]
    if max(distances) <= tolerance:
        return [points[0], points[-1]]
    split = distances.index(max(distances))
    return douglas_peucker(points[: split + 1], tolerance)[:-1] + douglas_peucker(
        points[split:], tolerance
    )


def covers(geom: dict | None, p) -> bool:
    """Return whether a point is inside any piece under the even-odd rule. The point must not lie on a ring."""

    def count_crossings(rings) -> int:
        segments = [
            (a, b)
            for ring in rings
            for a, b in pairwise(ring)
            if (a[1] > p[1]) != (b[1] > p[1])
        ]
        exact_coords = [
            [tuple(map(Fraction, q)) for q in (a, b, p)] for a, b in segments
        ]
        return sum(
            _cross(_subtract(b, a), _subtract(q, a)) * (b[1] - a[1]) > 0
            for a, b, q in exact_coords
        )

    return any(count_crossings(rings) % 2 for rings in get_pieces(geom))


def is_on_boundary(geom: dict | None, p) -> bool:
    """Return whether a point lies exactly on a ring."""
    segments = [
        (a, b)
        for ring in get_rings(geom)
        for a, b in pairwise(ring)
        if min(a, b) <= p <= max(a, b)
    ]
    exact_coords = [[tuple(map(Fraction, q)) for q in (a, b, p)] for a, b in segments]
    return any(
        _cross(_subtract(b, a), _subtract(q, a)) == 0 for a, b, q in exact_coords
    )


def _subtract(a, b):
    return a[0] - b[0], a[1] - b[1]


def _cross(u, v):
    return u[0] * v[1] - u[1] * v[0]


def _dot(u, v):
    return u[0] * v[0] + u[1] * v[1]
