"""Topology kernels keyed by geometry: each geometry in a batch is noded and traced in its own plane."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from lotline.kernels.arrays import (
    factorize_keys,
    rows_isin,
    nest,
    sizes_to_offsets,
    argsort_by_keys,
    sizes_to_parent_indices,
    vertices_to_points,
    concat_ranges,
    unnest,
    points_to_vertices,
)
from lotline.kernels.contraction import match_endpoints, trace_walks
from lotline.kernels.loops import Faces, trace_faces
from lotline.kernels.snapping import node_planes
from lotline.kernels.sweep import Segments, find_enclosing_outlines


class Outlines:
    """The noded rings of a batch of geometries. Each geometry is a list of pieces, and each piece a list of rings.

    A *pass* is a single traversal of an edge by a ring.
    """

    def __init__(self, shapes: pa.Array):
        pieces, piece_counts = unnest(shapes)
        rings, ring_counts = unnest(pieces)
        vertices, self._ring_sizes = unnest(rings)
        self._count = len(shapes)
        self._stored = vertices_to_points(vertices)
        self._piece_shape = sizes_to_parent_indices(piece_counts)
        self._ring_piece = sizes_to_parent_indices(ring_counts)
        self._ring_shape = self._piece_shape[self._ring_piece]
        self._is_shell = concat_ranges(0, ring_counts) == 0

        ring_ids = sizes_to_parent_indices(self._ring_sizes)
        points = self._stored
        starts = np.flatnonzero(
            (ring_ids[1:] == ring_ids[:-1]) & (points[1:] != points[:-1])
        )
        segments = Segments(
            self._ring_shape[ring_ids[starts]], points[starts], points[starts + 1]
        ).eastward()
        source, self._passes, self._crossed = node_planes(segments)
        self._pass_ring = ring_ids[starts[source]]

        planes = np.tile(self._passes.plane, 2)
        points = np.concatenate(self._passes[1:])
        vertex_ids, first_idx = factorize_keys(planes, points)
        self._planes = planes[first_idx]
        self._points = points[first_idx]
        self._pass_ends = vertex_ids.reshape(2, -1)
        self._pass_edge, first_idx = factorize_keys(*self._pass_ends)
        self._origins = self._pass_ends[:, first_idx].T.ravel()

    def defects(self) -> pa.Array:
        """Return the first Simple Features violation of each polygonal geometry, or null if it is valid.

        Noding shows whether each ring is simple and shares no edges. Such rings form a valid geometry if and
        only if each piece matches one of the faces they enclose.
        """
        geom_ids = self._passes.plane
        ring_ids = self._pass_ring
        is_unmatched = self._lost_pieces()
        has_holes = np.bincount(self._ring_piece, minlength=len(is_unmatched)) > 1
        violations = {
            "a ring encloses no area": self._ring_shape[
                np.bincount(ring_ids, minlength=len(self._ring_shape)) == 0
            ],
            "a ring retraces itself": geom_ids[
                _count_by_keys(self._pass_edge, ring_ids) > 1
            ],
            "two rings share a stretch": geom_ids[_count_by_keys(self._pass_edge) > 1],
            "a ring crosses or touches itself": np.tile(geom_ids, 2)[
                _count_by_keys(self._pass_ends.ravel(), np.tile(ring_ids, 2)) > 2
            ],
            "a hole is misplaced or cuts the interior apart": self._piece_shape[
                is_unmatched & has_holes
            ],
            "pieces overlap": self._piece_shape[is_unmatched],
            "two rings cross": self._crossed,
        }
        reasons = np.full(self._count, None)
        for reason, invalid_ids in reversed(violations.items()):
            reasons[invalid_ids] = reason
        return pa.array(reasons, pa.string())

    def even_depth_polygons(self) -> pa.Array:
        """Union each invalid geometry's faces at even nesting depth. Valid geometries return null."""
        return self._united(self._faces.depth % 2 == 0)

    def even_odd_polygons(self) -> pa.Array:
        """Union each invalid geometry's faces inside any piece by the even-odd rule. Valid geometries return null."""
        covered_faces, _ = find_enclosing_outlines(
            self._faces.probes, self._passes, self._ring_piece[self._pass_ring]
        )
        return self._united(
            np.bincount(covered_faces, minlength=len(self._faces.sizes)) > 0
        )

    def split_lines(self) -> pa.Array:
        """Split each linear geometry into chains at its junctions and line endpoints.

        Each chain is a single-ring piece in its lexicographically smaller direction. Returns null for a single
        line that already forms one such chain.
        """
        offsets = sizes_to_offsets(self._ring_sizes)
        non_empty = np.tile(self._ring_sizes > 0, 2)
        endpoints = (
            np.tile(self._ring_shape, 2)[non_empty],
            self._stored[np.append(offsets[:-1], offsets[1:] - 1)[non_empty]],
        )
        origins = self._origins
        is_endpoint = (np.bincount(origins) != 2) | rows_isin(
            (self._planes, self._points), endpoints
        )
        half_edges, sizes = trace_chains(origins, is_endpoint)
        lines = self._lines(half_edges, sizes)
        chain_counts = self._per_shape(half_edges[sizes_to_offsets(sizes)[:-1]])
        vertex_counts = np.bincount(self._ring_shape, self._ring_sizes, self._count)
        is_single_chain = (chain_counts == 1) & (
            self._per_shape(half_edges) == vertex_counts - 1
        )
        return nest(
            nest(lines, np.ones(len(lines), int)), chain_counts, is_single_chain
        )

    @cached_property
    def _faces(self) -> Faces:
        return trace_faces(
            self._planes, self._points, self._origins, np.ones(len(self._origins), bool)
        )

    def _lost_pieces(self) -> np.ndarray:
        """Flag pieces whose shell and holes do not exactly match any face."""
        half_edges, sizes, shell, *_ = self._faces
        loop_ids = sizes_to_parent_indices(sizes)
        ring_ids = np.zeros(len(self._origins) // 2, np.int64)
        ring_ids[self._pass_edge] = self._pass_ring
        face_ids = shell[loop_ids]
        ring_ids = ring_ids[half_edges >> 1]
        piece_ids = self._ring_piece[ring_ids]
        role_matches = (face_ids >= 0) & (
            self._is_shell[ring_ids] == (face_ids == loop_ids)
        )
        edge_counts = np.bincount(
            self._ring_piece[self._pass_ring], minlength=len(self._piece_shape)
        )
        shared_counts = _count_by_keys(face_ids, piece_ids, role_matches)
        return (
            np.bincount(
                piece_ids[
                    role_matches
                    & (shared_counts == edge_counts[piece_ids])
                    & (shared_counts == _count_by_keys(face_ids))
                ],
                minlength=len(edge_counts),
            )
            == 0
        )

    def _united(self, face_mask: np.ndarray) -> pa.Array:
        """Dissolve the faces selected by ``face_mask`` into polygons by removing their shared edges."""
        is_valid = self.defects().is_null().to_numpy(zero_copy_only=False)
        is_inside = np.zeros(len(self._origins), bool)
        is_inside[self._faces.steps] = np.repeat(
            np.append(face_mask, False)[self._faces.shell], self._faces.sizes
        )
        is_boundary = (
            is_inside
            & ~is_inside[np.arange(len(is_inside)) ^ 1]
            & ~is_valid[self._planes[self._origins]]
        )
        half_edges, sizes, shell, *_ = trace_faces(
            self._planes, self._points, self._origins, is_boundary
        )
        is_shell = shell == np.arange(len(shell))
        starts = sizes_to_offsets(sizes)[:-1]
        order = argsort_by_keys(shell, ~is_shell)
        rings = self._lines(
            half_edges[concat_ranges(starts[order], sizes[order])], sizes[order]
        )
        polygons = nest(rings, np.bincount(shell, minlength=len(shell))[is_shell])
        return nest(polygons, self._per_shape(half_edges[starts[is_shell]]), is_valid)

    def _lines(self, half_edges: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Convert sequences of half-edges to lists of vertices."""
        ends = sizes_to_offsets(sizes)[1:]
        return nest(
            points_to_vertices(
                self._points[
                    self._origins[np.insert(half_edges, ends, half_edges[ends - 1] ^ 1)]
                ]
            ),
            sizes + 1,
        )

    def _per_shape(self, half_edges: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._planes[self._origins[half_edges]], minlength=self._count
        )


def trace_chains(
    origins: np.ndarray, is_endpoint: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-edges of each chain in its lexicographically smaller direction, and the size of each chain."""
    half_edges, offsets = trace_walks(
        match_endpoints(pa.array(origins, mask=is_endpoint[origins]))
    )

    starts = np.append(half_edges[offsets[:-1]], half_edges[offsets[1:] - 1] ^ 1)
    ranks = factorize_keys(origins[starts], origins[starts ^ 1])[0].reshape(2, -1)
    rank, is_reversed = (
        np.repeat(values, np.diff(offsets))
        for values in (ranks.min(axis=0), ranks.argmin(axis=0))
    )
    order = argsort_by_keys(rank, np.arange(len(half_edges)) * (1 - 2 * is_reversed))
    return (half_edges ^ is_reversed)[order], np.diff(offsets)[
        np.argsort(ranks.min(axis=0))
    ]


def _count_by_keys(*keys: np.ndarray) -> np.ndarray:
    """For each row, return the number of rows with the same keys."""
    group_ids, _ = factorize_keys(*keys)
    return np.bincount(group_ids)[group_ids]
