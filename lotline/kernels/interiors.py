"""Vectorized interior point computation for batches of polygons."""

import numpy as np
import pyarrow as pa

from lotline.kernels.arrays import (
    argmin_by_group,
    argsort_by_keys,
    sizes_to_parent_indices,
    to_complex,
    vertices_to_points,
    concat_ranges,
    unnest,
    points_to_vertices,
)


def tallest_band_points(polygons: pa.Array, least_room: float) -> pa.Array:
    """Return an interior point for each polygon, given as a list of rings.

    A horizontal scanline bisects the tallest band between vertices, and the point is the midpoint of its widest
    interior interval. The result is null unless interval width times band height, as a fraction of the bounding
    box area, exceeds ``least_room``.
    """
    rings, ring_counts = unnest(polygons)
    vertices, sizes = unnest(rings)
    count = len(polygons)
    ring_ids = sizes_to_parent_indices(sizes)
    points = vertices_to_points(vertices)
    polygon_ids = sizes_to_parent_indices(ring_counts)[ring_ids]
    height, y = _widest_gaps(count, polygon_ids, points.imag, every=1)

    is_above = points.imag > y[polygon_ids]
    crossing_idx = np.flatnonzero(
        (ring_ids[1:] == ring_ids[:-1]) & (is_above[1:] != is_above[:-1])
    )
    crossing_polygon_ids = polygon_ids[crossing_idx]
    a = points[crossing_idx]
    b = points[crossing_idx + 1]
    crossing_xs = a.real + (y[crossing_polygon_ids] - a.imag) / (b.imag - a.imag) * (
        b.real - a.real
    )
    width, x = _widest_gaps(count, crossing_polygon_ids, crossing_xs, every=2)

    bbox_area = _range_by_group(count, polygon_ids, points.real) * _range_by_group(
        count, polygon_ids, points.imag
    )
    return points_to_vertices(
        to_complex(x, y), is_null=~(width * height > least_room * bbox_area)
    )


def _widest_gaps(
    num_groups: int, groups: np.ndarray, values: np.ndarray, every: int
) -> np.ndarray:
    """Return the width and midpoint of the widest gap between each group's sorted values.

    ``every`` is the stride: 1 considers all gaps, and 2 considers alternate gaps.
    """
    order = argsort_by_keys(groups, values)
    groups, values = groups[order], values[order]
    gap_idx = np.flatnonzero(
        (groups[1:] == groups[:-1])
        & (concat_ranges(0, np.bincount(groups))[:-1] % every == 0)
    )
    groups = groups[gap_idx]
    low = values[gap_idx]
    high = values[gap_idx + 1]
    gap_stats = np.stack([high - low, (low + high) / 2])
    result = np.full((2, num_groups), np.nan)
    widest = argmin_by_group(groups, -gap_stats[0], -gap_idx)
    result[:, groups[widest]] = gap_stats[:, widest]
    return result


def _range_by_group(
    num_groups: int, groups: np.ndarray, values: np.ndarray
) -> np.ndarray:
    low = np.full(num_groups, np.inf)
    high = np.full(num_groups, -np.inf)
    np.minimum.at(low, groups, values)
    np.maximum.at(high, groups, values)
    return high - low
