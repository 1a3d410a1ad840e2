"""Trace the simple loops that bound the faces of a planar graph."""

from functools import cmp_to_key
from typing import NamedTuple

import numpy as np

from lotline.kernels.arrays import (
    argmin_by_group,
    factorize_keys,
    sizes_to_offsets,
    is_run_start,
    argsort_by_keys,
    sizes_to_parent_indices,
    rotated_indices,
)
from lotline.kernels.planar import orientation
from lotline.kernels.sweep import Segments, find_enclosing_outlines

# Angles within this many radians of each other may sort incorrectly due to rounding error.
_ANGLE_TOLERANCE = 1e-14


class Faces(NamedTuple):
    """Boundary loops, stored as half-edges (``steps``) and loop ``sizes``, sorted by their first two vertices.

    ``shell`` is the exterior loop of the face to each loop's left: the loop itself, another loop, or -1 for the
    unbounded face. A shell's ``depth`` is the number of other shells enclosing it. ``probes`` holds one probe
    segment per loop for locating its face.
    """

    steps: np.ndarray
    sizes: np.ndarray
    shell: np.ndarray
    depth: np.ndarray
    probes: Segments


def next_ccw_rays(
    nodes: np.ndarray, origins: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """For each ray, return the index of the next ray counter-clockwise around the same node."""
    # Only junctions need an angular sort: two rays follow each other regardless of direction.
    is_junction = np.bincount(nodes)[nodes] > 2
    angles = np.zeros(len(nodes))
    order = argsort_by_keys(nodes)
    rays = np.flatnonzero(is_junction)
    angles[rays] = np.angle(targets[rays] - origins[rays] + 0j)
    order[is_junction[order]] = rays[argsort_by_keys(nodes[rays], angles[rays])]
    is_new_run = (
        is_run_start(nodes[order])
        | ~is_junction[order]
        | (np.diff(angles[order], prepend=0) > _ANGLE_TOLERANCE)
    )
    offsets = np.append(np.flatnonzero(is_new_run), len(order))
    exact_key = cmp_to_key(
        lambda i, j: -orientation(origins[[i]], targets[[i]], targets[[j]])[0]
    )
    for run in np.flatnonzero(np.diff(offsets) > 1):
        order[offsets[run] : offsets[run + 1]] = sorted(
            order[offsets[run] : offsets[run + 1]], key=exact_key
        )
    return _cyclic_shift_in_groups(order, nodes, 1)


def split_into_simple_loops(
    points: np.ndarray, sizes: np.ndarray, ranks: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split closed walks around faces at repeated vertices, dropping sections traversed in both directions.

    Returns the indices into ``points`` along each loop from its smallest vertex, the size of each loop, and whether
    it is counter-clockwise. Neither walks nor loops repeat their first vertex at the end. ``ranks`` are optional
    integer sort keys that order each walk's points the same way, which avoids sorting the coordinates.
    """
    ranks = points if ranks is None else ranks
    vertex_ids, _ = factorize_keys(sizes_to_parent_indices(sizes), ranks)
    # At each vertex, a loop takes the outgoing edge from the walk's previous visit to that vertex.
    indices, sizes = _permutation_cycles(
        _cyclic_shift_in_groups(argsort_by_keys(vertex_ids), vertex_ids, -1)[
            rotated_indices(sizes, 1)
        ]
    )
    indices, sizes = indices[np.repeat(sizes > 2, sizes)], sizes[sizes > 2]
    offsets = sizes_to_offsets(sizes)
    indices = indices[
        rotated_indices(
            sizes,
            argmin_by_group(sizes_to_parent_indices(sizes), ranks[indices])
            - offsets[:-1],
        )
    ]
    # The orientation at a simple loop's smallest vertex determines its winding order.
    winding = orientation(
        *[
            points[indices[pos]]
            for pos in (offsets[:-1], offsets[:-1] + 1, offsets[1:] - 1)
        ]
    )
    return indices, sizes, winding > 0


def trace_faces(
    planes: np.ndarray, points: np.ndarray, origins: np.ndarray, mask: np.ndarray
) -> Faces:
    """Trace the faces to the left of the half-edges selected by ``mask``. Each plane must be entirely in this batch.

    Edge ``e`` has half-edges ``2e`` and ``2e + 1``. ``origins`` gives each half-edge's start vertex as an index
    into the sorted ``planes`` and ``points``. Edges with neither half-edge selected are ignored.
    """
    active = np.flatnonzero(np.repeat(mask[::2] | mask[1::2], 2))
    next_ccw = next_ccw_rays(
        origins[active], points[origins[active]], points[origins[active ^ 1]]
    )
    successors = np.zeros(len(origins), np.int64)
    successors[active[next_ccw] ^ 1] = active
    selected = np.flatnonzero(mask)
    indices, sizes = _permutation_cycles(sizes_to_offsets(mask)[successors[selected]])
    selected = selected[indices]
    indices, sizes, is_shell = split_into_simple_loops(
        points[origins[selected]], sizes, origins[selected]
    )
    half_edges = selected[indices]

    first_edges = half_edges[sizes_to_offsets(sizes)[:-1]]
    rank, order = factorize_keys(origins[first_edges], origins[first_edges ^ 1])
    half_edges, sizes, is_shell = (
        half_edges[argsort_by_keys(np.repeat(rank, sizes))],
        sizes[order],
        is_shell[order],
    )
    loop_ids = sizes_to_parent_indices(sizes)
    edges = Segments(
        planes[origins[half_edges]],
        points[origins[half_edges]],
        points[origins[half_edges ^ 1]],
    )
    eastward = argmin_by_group(loop_ids, edges.a.real >= edges.b.real)
    probes = Segments(*[column[eastward] for column in edges])

    inner, outer = find_enclosing_outlines(
        probes,
        Segments(*[column[is_shell[loop_ids]] for column in edges]),
        loop_ids[is_shell[loop_ids]],
    )
    depth = np.bincount(inner, minlength=len(sizes)) - 1
    shell = np.full(len(sizes), -1)
    innermost = argmin_by_group(inner, -depth[outer])
    shell[inner[innermost]] = outer[innermost]
    return Faces(half_edges, sizes, shell, depth, probes)


def _cyclic_shift_in_groups(
    order: np.ndarray, groups: np.ndarray, shift: int
) -> np.ndarray:
    """For each row, return the row ``shift`` positions later in ``order``, wrapping around within its group."""
    shifted = np.empty(len(order), np.int64)
    shifted[order] = order[rotated_indices(np.bincount(groups), shift)]
    return shifted


def _permutation_cycles(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the items in each cycle of a permutation, starting from its smallest, and the size of each cycle.

    Uses pointer jumping: each item doubles its lookahead per iteration until both halves have the same minimum.
    """
    items = np.arange(len(successors))
    # Pack the smallest item seen so far into the high 32 bits, and the distance to it into the low 32 bits.
    packed = items << 32
    pointers = successors.copy()
    active = items
    for iteration in range(len(items).bit_length()):
        targets = pointers[active]
        current = packed[active]
        candidate = packed[targets] + (1 << iteration)
        packed[active], pointers[active] = (
            np.minimum(current, candidate),
            pointers[targets],
        )
        active = active[current >> 32 != candidate >> 32]
    cycle_min = packed >> 32
    distances = packed & 0xFFFFFFFF
    indices = np.zeros_like(items)
    sizes = np.bincount(cycle_min)
    indices[sizes_to_offsets(sizes)[cycle_min + (distances > 0)] - distances] = items
    return indices, sizes[sizes > 0]
