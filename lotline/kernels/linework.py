"""Topology kernels keyed by patch: each patch in a batch is processed in its own plane."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotline.kernels.arrays import (
    argmin_by_group,
    factorize_keys,
    rows_isin,
    nest,
    sizes_to_offsets,
    is_run_start,
    argsort_by_keys,
    sizes_to_parent_indices,
    to_complex,
    vertices_to_points,
    concat_ranges,
    rotated_indices,
    build_struct_array,
    unnest,
    points_to_vertices,
)
from lotline.kernels.batches import apply_masked
from lotline.kernels.contraction import label_connected_components
from lotline.kernels.loops import Faces, trace_faces
from lotline.kernels.outlines import trace_chains
from lotline.kernels.simplify import SLACK, TIE, distances_to, simplify_lines
from lotline.kernels.snapping import SNAP_TOLERANCE, node_planes
from lotline.kernels.sweep import (
    Segments,
    find_enclosing_outlines,
    bbox_join_where,
    bbox_self_join,
)

# Stop the self-join early if a batch has more intersecting bounding box pairs than this.
_MAX_CONTACTS = 2_000_000


class PatchResult(NamedTuple):
    """Output ``columns`` and the ``patch`` of each row. Rows from ``declined`` patches must be ignored."""

    patch: np.ndarray
    columns: dict[str, pa.Array | np.ndarray]
    declined: np.ndarray | tuple = ()


def group_intersecting_boxes(boxes: Segments) -> tuple[np.ndarray, np.ndarray]:
    """Return a connected group ID for each box, and the number of intersecting pairs of distinct boxes per group.

    If there are more than ``_MAX_CONTACTS`` pairs, fall back to one group per plane with an infinite count.
    """
    box_ids, first_idx = factorize_keys(*boxes)
    unique_boxes = Segments(*[column[first_idx] for column in boxes])
    pair_batches = []
    pair_count = 0
    for pairs in bbox_self_join(unique_boxes):
        pair_batches.append(np.stack(pairs))
        if (pair_count := pair_count + pair_batches[-1].shape[1]) > _MAX_CONTACTS:
            group_ids, first_idx = factorize_keys(boxes.plane)
            return group_ids, np.full(len(first_idx), np.inf)
    i, j = np.concatenate(pair_batches, axis=1)
    group_ids, first_idx = factorize_keys(
        label_connected_components(len(first_idx), i, j)
    )
    return group_ids[box_ids], np.bincount(group_ids[i], minlength=len(first_idx))


def extract_rings(geoms: pa.StructArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all rings and lines, with the geometry index and piece index of each."""
    pieces, piece_counts = unnest(pc.struct_field(geoms, "pieces"))
    rings, ring_counts = unnest(pc.struct_field(pieces, "rings"))
    piece_ids = sizes_to_parent_indices(ring_counts)
    return rings, sizes_to_parent_indices(piece_counts)[piece_ids], piece_ids


def extract_segments(
    lines: pa.Array, planes: np.ndarray
) -> tuple[np.ndarray, Segments]:
    """Return each segment's line index and the segments, preserving direction and dropping zero-length segments."""
    vertices, sizes = unnest(lines)
    line_ids = sizes_to_parent_indices(sizes)
    points = vertices_to_points(vertices) + 0j
    starts = np.flatnonzero(
        (line_ids[1:] == line_ids[:-1]) & (points[1:] != points[:-1])
    )
    return line_ids[starts], Segments(
        planes[line_ids[starts]], points[starts], points[starts + 1]
    )


class Linework(NamedTuple):
    """Deduplicated edges between vertices sorted by ``planes`` and ``points``.

    Half-edges and ``origins`` follow the conventions of ``trace_faces``.
    """

    planes: np.ndarray
    points: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, segments: Segments) -> tuple["Linework", np.ndarray]:
        """Deduplicate segments into edges, returning the linework and the half-edge of each segment."""
        planes = np.repeat(segments.plane, 2)
        points = np.stack(segments[1:], axis=1).ravel()
        # Most segments start where the previous one ends, so drop consecutive duplicates first.
        is_new = is_run_start(planes, points)
        planes, points = planes[is_new], points[is_new]
        return cls._between(planes, points, is_new.cumsum().reshape(-1, 2) - 1)

    @classmethod
    def _between(
        cls, planes: np.ndarray, points: np.ndarray, pairs: np.ndarray
    ) -> tuple["Linework", np.ndarray]:
        """Like ``of``, but for segments given as ``pairs`` of indices into ``points``."""
        vertex_ids, first_idx = factorize_keys(planes, points.real, points.imag)
        start, end = vertex_ids[pairs].T
        endpoints = np.stack([np.minimum(start, end), np.maximum(start, end)])
        edge_ids, unique_idx = factorize_keys(
            endpoints[0] * len(first_idx) + endpoints[1]
        )
        return cls(
            planes[first_idx], points[first_idx], endpoints[:, unique_idx].T.ravel()
        ), 2 * edge_ids + (start > end)

    def noded(self) -> tuple["Linework", np.ndarray, np.ndarray]:
        """Return the noded linework, the half-edges each original edge splits into, and their count per edge."""
        source, (plane, a, b), _ = node_planes(
            self.segments(), (self.planes, self.points)
        )
        counts = np.bincount(source)
        pairs = self.origins.reshape(-1, 2)[source]
        splits = np.flatnonzero(counts[source] > 1)
        pairs[splits] = len(self.points) + np.arange(2 * len(splits)).reshape(2, -1).T
        planes = np.append(self.planes, [plane[splits]] * 2)
        points = np.append(self.points, [a[splits], b[splits]])
        return *self._between(planes, points, pairs), counts

    def segments(self, half_edges: np.ndarray | None = None) -> Segments:
        """Return ``half_edges`` as segments, defaulting to every edge with its smaller endpoint first."""
        half_edges = (
            np.arange(0, len(self.origins), 2) if half_edges is None else half_edges
        )
        start = self.origins[half_edges]
        end = self.origins[half_edges ^ 1]
        return Segments(self.planes[start], self.points[start], self.points[end])

    def lines(self, half_edges: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Convert sequences of half-edges to lists of vertices."""
        ends = sizes_to_offsets(sizes)[1:]
        return nest(
            points_to_vertices(
                self.points[
                    self.origins[np.insert(half_edges, ends, half_edges[ends - 1] ^ 1)]
                ]
            ),
            sizes + 1,
        )

    def polygons(self, wanted: np.ndarray | None = None) -> "Polygons":
        """Return the bounded faces to the left of the half-edges in the ``wanted`` mask (all by default)."""
        return Polygons(
            self,
            trace_faces(
                *self, np.ones(len(self.origins), bool) if wanted is None else wanted
            ),
        )


class Polygons:
    """Bounded faces, each with one entry in ``plane`` and ``probes``.

    ``steps`` holds the boundary half-edges, and ``face`` gives the face to the left of each.
    """

    def __init__(self, linework: Linework, faces: Faces):
        half_edges, sizes, shell, _, probes = faces
        is_shell = shell == np.arange(len(shell))
        loops = argsort_by_keys(shell, ~is_shell)
        loops = loops[shell[loops] >= 0]
        self._linework = linework
        self._sizes = sizes[loops]
        self._loop_face = is_shell[loops].cumsum() - 1
        self.steps = half_edges[
            concat_ranges(sizes_to_offsets(sizes)[loops], self._sizes)
        ]
        self.face = np.repeat(self._loop_face, self._sizes)
        self.probes = Segments(*[column[is_shell] for column in probes])
        self.plane = self.probes.plane
        self._island_plane = probes.plane[shell < 0]
        self._islands = half_edges[np.repeat(shell < 0, sizes)], sizes[shell < 0]

    @cached_property
    def sides(self) -> Segments:
        """The boundary half-edges (``steps``) as segments."""
        return self._linework.segments(self.steps)

    def rings(self) -> pa.Array:
        """Return each face's shell followed by its sorted holes, with every ring starting at its smallest vertex."""
        return nest(
            self._linework.lines(self.steps, self._sizes), np.bincount(self._loop_face)
        )

    def with_islands(self, geoms: pa.StructArray, planes: np.ndarray) -> PatchResult:
        """Return the ``rings`` of each face, followed by the linework's outer boundaries, flagged ``is_island``.

        ``is_final`` marks faces within the bounding box of an input geometry. The rest may enclose other patches.
        """
        rings, geom_ids, _ = extract_rings(geoms)
        vertices, sizes = unnest(rings)
        face_boxes = _bounding_boxes(self.plane, self.face, self.sides.a)
        geom_boxes = _bounding_boxes(
            planes,
            geom_ids[sizes_to_parent_indices(sizes)],
            vertices_to_points(vertices),
        )

        def is_within(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            margins = np.stack(
                [face_boxes.a[i] - geom_boxes.a[j], geom_boxes.b[j] - face_boxes.b[i]]
            )
            return ((margins.real >= 0) & (margins.imag >= 0)).all(axis=0)

        plane = np.append(self.plane, self._island_plane)
        islands = nest(
            self._linework.lines(*self._islands), np.ones_like(self._island_plane)
        )
        columns = {
            "rings": pa.concat_arrays([self.rings(), islands]),
            "is_island": pa.array(np.arange(len(plane)) >= len(self.plane)),
            "is_final": pa.array(
                np.bincount(
                    bbox_join_where(face_boxes, geom_boxes, is_within)[0],
                    minlength=len(plane),
                )
                > 0
            ),
        }
        return PatchResult(plane, columns)

    def are_thin(self, max_shift: np.ndarray | float = 0.0) -> np.ndarray:
        """Flag slivers: faces whose area could change by 25% if each edge moved by ``max_shift`` plus rounding error."""
        _, a, b = self.sides
        max_shift = max_shift + 4 * SNAP_TOLERANCE * np.maximum(np.abs(a), np.abs(b))
        origin = self.probes.a[self.face]
        area = ((a - origin).conj() * (b - a)).imag / 2
        buffer_area = max_shift * (2 * np.abs(b - a) + np.pi * max_shift)
        return np.bincount(self.face, area - 4 * buffer_area) <= 0


class Chains:
    """Half-edge sequences of the given ``sizes``. ``is_ring`` marks closed chains that have no junction."""

    def __init__(
        self,
        linework: Linework,
        half_edges: np.ndarray,
        sizes: np.ndarray,
        is_ring: np.ndarray,
    ):
        self._linework = linework
        self._sizes = sizes
        self._starts = sizes_to_offsets(sizes)[:-1]
        self._ends = linework.origins[
            [half_edges[self._starts], half_edges[self._starts + self._sizes - 1] ^ 1]
        ]
        self.plane = linework.planes[self._ends[0]]
        self.is_ring = is_ring
        self.chain = sizes_to_parent_indices(self._sizes)
        self.sides = linework.segments(half_edges)
        self.lines = linework.lines(half_edges, self._sizes)

    @classmethod
    def of(cls, linework: Linework) -> "Chains":
        """Build the maximal chains between junctions, each in its lexicographically smaller direction."""
        is_endpoint = np.bincount(linework.origins) != 2
        half_edges, sizes = trace_chains(linework.origins, is_endpoint)
        return cls(
            linework,
            half_edges,
            sizes,
            ~is_endpoint[linework.origins[half_edges[sizes_to_offsets(sizes)[:-1]]]],
        )

    def simplified(self, tolerance: float) -> tuple[pa.Array, np.ndarray]:
        """Return the simplified lines, and the planes where two chains tie for collapsing to the same edge."""
        radius, (first, last), (_, a, b) = tolerance * SLACK, self._ends, self.sides
        is_inner = np.ones(len(a), bool)
        is_inner[self._starts + self._sizes - 1] = False
        chord = b[rotated_indices(self._sizes, 1)] - a
        delta = b - a
        l1_length = (
            np.abs(chord.real)
            + np.abs(chord.imag)
            + np.abs(delta.real)
            + np.abs(delta.imag)
        )
        is_near_collinear = (
            np.abs(chord.real * delta.imag - chord.imag * delta.real)
            <= 2 * radius * l1_length
        )
        is_candidate = (
            np.bincount(
                self.chain, is_near_collinear & (is_inner | self.is_ring[self.chain])
            )
            > 0
        )

        # When nearly straight chains share both endpoints, only the straightest may collapse to a single edge.
        deviation = np.where(is_candidate | (self._sizes == 1), -1.0, np.inf)
        chain_ids = self.chain[is_inner]
        np.maximum.at(
            deviation,
            chain_ids,
            distances_to(b[is_inner], *self._linework.points[self._ends[:, chain_ids]]),
        )
        pair_ids, _ = factorize_keys(first, last)
        straightest = argmin_by_group(pair_ids, deviation)[pair_ids]
        has_conflict = (
            (deviation <= radius)
            & (straightest != np.arange(len(deviation)))
            & (first != last)
        )
        is_tied = has_conflict & (deviation * (1 - TIE) <= deviation[straightest])

        inputs = build_struct_array(
            points=self.lines,
            is_ring=self.is_ring,
            obstacles=self._obstacles(np.flatnonzero(is_candidate[self.chain]), radius),
            min_edges=np.where(first == last, 3, 1 + has_conflict),
        )
        simplified = apply_masked(
            pa.array(is_candidate),
            lambda batch: simplify_lines(batch, tolerance),
            inputs,
            self.lines.type,
        )
        lines = pa.concat_arrays([self.lines, simplified]).take(
            np.arange(len(deviation)) + len(deviation) * is_candidate
        )
        return lines, self.plane[is_tied]

    def probes(self, chain_ids: np.ndarray, is_forward: np.ndarray) -> Segments:
        """Return a probe for the face to the left of each given chain.

        Each chain must have an eastward segment when traversed in the direction given by ``is_forward``.
        """
        plane, a, b = self.sides
        segment_lookup = np.zeros((len(self.plane), 2), np.int64)
        non_vertical = np.flatnonzero(a.real != b.real)
        segment_lookup[
            self.chain[non_vertical], (a.real < b.real)[non_vertical].astype(int)
        ] = non_vertical
        selected = segment_lookup[chain_ids, is_forward.astype(int)]
        return Segments(plane[selected], a[selected], b[selected]).eastward()

    def _obstacles(self, segment_idx: np.ndarray, radius: float) -> pa.Array:
        """For each chain, return the vertices within ``radius`` of its segments listed in ``segment_idx``."""
        (planes, points, _), edges = self._linework, Segments(
            *[column[segment_idx] for column in self.sides]
        )
        (xmin, xmax), (ymin, ymax), (_, a, b) = (
            edges.extent("real"),
            edges.extent("imag"),
            edges,
        )

        def is_near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            return (
                (points[j] != a[i])
                & (points[j] != b[i])
                & (distances_to(points[j], a[i], b[i]) <= radius)
            )

        search_boxes = Segments(
            edges.plane,
            to_complex(xmin - radius, ymin - radius),
            to_complex(xmax + radius, ymax + radius),
        )
        i, j = bbox_join_where(search_boxes, Segments(planes, points, points), is_near)
        chain_ids = self.chain[segment_idx[i]]
        _, unique_idx = factorize_keys(chain_ids, j)
        return nest(
            points_to_vertices(points[j[unique_idx]]),
            np.bincount(chain_ids[unique_idx], minlength=len(self.plane)),
        )


class Arrangement:
    """Geometry boundaries as noded ``linework``. A *pass* is a single traversal of an edge by a ring."""

    def __init__(self, geoms: pa.StructArray, planes: np.ndarray):
        self._geoms, self._planes = geoms, planes
        self._rings, self._ring_shape, self._ring_piece = extract_rings(geoms)
        ring_ids, segments = extract_segments(self._rings, planes[self._ring_shape])
        raw_linework, half_edges = Linework.of(segments)
        self.linework, noded_half_edges, counts = raw_linework.noded()
        self._passes = noded_half_edges[
            concat_ranges(
                sizes_to_offsets(counts)[half_edges >> 1], counts[half_edges >> 1]
            )
        ]
        self._pass_ring = np.repeat(ring_ids, counts[half_edges >> 1])

    def owners(self, probes: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Return (probe, geometry) index pairs, one for each piece that contains the probe by the even-odd rule."""
        probe_ids, piece_ids = find_enclosing_outlines(
            probes,
            self.linework.segments(self._passes),
            self._ring_piece[self._pass_ring],
        )
        return probe_ids, self._ring_shape[np.searchsorted(self._ring_piece, piece_ids)]

    def irregular_planes(self) -> np.ndarray:
        """Return the planes that contain non-polygonal geometries or unclosed rings."""
        vertices, sizes = unnest(self._rings)
        points = vertices_to_points(vertices)
        offsets = sizes_to_offsets(sizes)
        non_empty = np.flatnonzero(sizes)
        unclosed = non_empty[
            points[offsets[non_empty]] != points[offsets[non_empty + 1] - 1]
        ]
        pieces, counts = unnest(self._geoms.field("pieces"))
        non_polygon_geoms, non_polygon_pieces = (
            np.flatnonzero(
                pc.invert(pc.is_in(pc.struct_field(rows, "kind"), pa.array(kinds)))
            )
            for rows, kinds in (
                (self._geoms, ["Polygon", "MultiPolygon"]),
                (pieces, ["Polygon"]),
            )
        )
        return self._planes[
            np.concatenate(
                [
                    self._ring_shape[unclosed],
                    non_polygon_geoms,
                    sizes_to_parent_indices(counts)[non_polygon_pieces],
                ]
            )
        ]


def build_cleaned_faces(
    rows: pa.StructArray, patch_ids: np.ndarray, tolerance: float
) -> PatchResult:
    """Polygonize the simplified boundaries in ``with_islands`` format, flagging covered faces as ``is_built``.

    A face of the noded boundaries is either fully covered or not covered at all. The same status applies to most
    of the simplified face unless it is a sliver. For slivers, ``is_built`` is null and the patch's geometries are
    appended as ``cover`` rows.
    """
    arrangement = Arrangement(rows.field("geom"), patch_ids)
    chains = Chains.of(arrangement.linework)
    lines, tied_planes = chains.simplified(tolerance)
    chain_ids, segments = extract_segments(lines, chains.plane)
    linework, half_edges = Linework.of(segments)
    faces = linework.polygons()
    segment_idx = np.zeros(len(linework.origins) // 2, np.int64)
    segment_idx[half_edges >> 1] = np.arange(len(half_edges))
    segment_idx = segment_idx[faces.steps >> 1]

    eastward = argmin_by_group(faces.face, faces.sides.a.real >= faces.sides.b.real)
    covered_faces, _ = arrangement.owners(
        chains.probes(
            chain_ids[segment_idx[eastward]],
            (half_edges[segment_idx] == faces.steps)[eastward],
        )
    )
    is_changed = np.bincount(chain_ids) != np.bincount(chains.chain)
    is_shortcut = is_changed[chain_ids]
    is_replaced = is_changed[chains.chain]
    is_shortcut[is_changed[chain_ids]] = ~rows_isin(
        tuple(column[is_shortcut] for column in segments),
        tuple(column[is_replaced] for column in chains.sides),
    )
    is_unresolved = faces.are_thin(
        tolerance * SLACK * is_shortcut[segment_idx]
    ) | np.isin(faces.plane, arrangement.irregular_planes())

    cover_idx = np.flatnonzero(np.isin(patch_ids, faces.plane[is_unresolved]))
    plane, columns, _ = faces.with_islands(rows.field("geom"), patch_ids)
    columns["is_built"] = pa.array(
        np.bincount(covered_faces, minlength=len(is_unresolved)) > 0, mask=is_unresolved
    )
    columns["cover"] = pa.concat_arrays(
        [
            pa.nulls(len(plane), rows.field("geom").type),
            rows.field("geom").take(cover_idx),
        ]
    )
    plane = np.append(plane, patch_ids[cover_idx])
    for name, values in columns.items():
        columns[name] = pa.concat_arrays(
            [values, pa.nulls(len(plane) - len(values), values.type)]
        )
    return PatchResult(plane, columns, tied_planes)


def noded_edges(rows: pa.StructArray, patch_ids: np.ndarray) -> PatchResult:
    """Return the distinct edges of the noded boundaries, with the smaller endpoint first."""
    plane, a, b = Arrangement(rows.field("geom"), patch_ids).linework.segments()
    return PatchResult(plane, {"x1": a.real, "y1": a.imag, "x2": b.real, "y2": b.imag})


def simplify_noded_lines(
    rows: pa.StructArray, patch_ids: np.ndarray, tolerance: float
) -> PatchResult:
    """Merge already noded lines into chains and return the simplified ``points`` of each."""
    chains = Chains.of(_build_raw_linework(rows.field("geom"), patch_ids))
    lines, tied_planes = chains.simplified(tolerance)
    return PatchResult(chains.plane, {"points": lines}, tied_planes)


def simplify_prebuilt_chains(
    rows: pa.StructArray, patch_ids: np.ndarray, tolerance: float
) -> PatchResult:
    """Simplify one chain per row, returning its ``source`` and ``points``. ``source.is_ring`` marks rings.

    Patches containing a zero-length chain or consecutive duplicate vertices are declined.
    """
    lines, _, _ = extract_rings(rows.field("geom"))
    chain_ids, segments = extract_segments(lines, patch_ids)
    sizes = np.bincount(chain_ids, minlength=len(lines))
    is_valid = (sizes > 0) & (sizes == unnest(lines)[1] - 1)
    sources = rows.field("source").filter(is_valid)
    linework, half_edges = Linework.of(
        Segments(*[column[is_valid[chain_ids]] for column in segments])
    )
    is_ring = sources.field("is_ring").fill_null(False).to_numpy(zero_copy_only=False)
    points, tied_planes = Chains(
        linework, half_edges, sizes[is_valid], is_ring
    ).simplified(tolerance)
    return PatchResult(
        patch_ids[is_valid],
        {"source": sources, "points": points},
        np.append(tied_planes, patch_ids[~is_valid]),
    )


def polygonize_noded_lines(rows: pa.StructArray, patch_ids: np.ndarray) -> PatchResult:
    """Return the bounded faces of already noded lines in ``with_islands`` format."""
    return (
        _build_raw_linework(rows.field("geom"), patch_ids)
        .polygons()
        .with_islands(rows.field("geom"), patch_ids)
    )


def enclosed_faces(rows: pa.StructArray, patch_ids: np.ndarray) -> PatchResult:
    """Node the geometry boundaries and return their bounded faces in ``with_islands`` format."""
    return (
        Arrangement(rows.field("geom"), patch_ids)
        .linework.polygons()
        .with_islands(rows.field("geom"), patch_ids)
    )


def united_polygons(rows: pa.StructArray, patch_ids: np.ndarray) -> PatchResult:
    """Return the ``rings`` of each union polygon, with the ``source`` of each row contributing area as ``sources``.

    Patches containing a face no wider than the rounding error are declined.
    """
    arrangement = Arrangement(rows.field("geom"), patch_ids)
    faces = arrangement.linework.polygons()
    is_inside = np.zeros(len(arrangement.linework.origins), bool)
    face_ids, geom_ids = arrangement.owners(faces.probes)
    is_inside[faces.steps] = np.isin(faces.face, face_ids)
    union = arrangement.linework.polygons(
        is_inside & ~is_inside[np.arange(len(is_inside)) ^ 1]
    )
    polygon_ids = np.zeros_like(faces.plane)
    covered_faces, enclosing_polygons = find_enclosing_outlines(
        faces.probes, union.sides, union.face
    )
    polygon_ids[covered_faces] = enclosing_polygons
    _, unique_idx = factorize_keys(polygon_ids[face_ids], geom_ids)
    sources = nest(
        rows.field("source").take(geom_ids[unique_idx]),
        np.bincount(polygon_ids[face_ids[unique_idx]]),
    )
    return PatchResult(
        union.plane,
        {"rings": union.rings(), "sources": sources},
        faces.plane[faces.are_thin()],
    )


def patch_blocks(
    rows: pa.StructArray, patch_ids: np.ndarray, margin: float
) -> PatchResult:
    """Return each ``gid`` and ``geom`` with its patch's minimum gid (``block``) and padded bounding box (``extent``)."""
    gids = rows.field("gid")
    geoms = rows.field("geom")
    rings, geom_ids, _ = extract_rings(geoms)
    vertices, sizes = unnest(rings)
    _, low, high = _bounding_boxes(
        np.unique(patch_ids),
        patch_ids[geom_ids[sizes_to_parent_indices(sizes)]],
        vertices_to_points(vertices),
    )
    extents = build_struct_array(
        xmin=low.real - margin,
        ymin=low.imag - margin,
        xmax=high.real + margin,
        ymax=high.imag + margin,
    )
    min_gid_idx = argmin_by_group(patch_ids, gids.to_numpy(zero_copy_only=False))
    return PatchResult(
        patch_ids,
        {
            "gid": gids,
            "geom": geoms,
            "block": gids.take(min_gid_idx[patch_ids]),
            "extent": extents.take(patch_ids),
        },
    )


def _bounding_boxes(
    planes: np.ndarray, groups: np.ndarray, points: np.ndarray
) -> Segments:
    """Return the bounding box, as a diagonal segment, of each run of points in the same group."""
    starts = np.flatnonzero(is_run_start(groups))
    bounds = [
        op.reduceat(axis, starts)
        for op in (np.minimum, np.maximum)
        for axis in (points.real, points.imag)
    ]
    return Segments(planes, to_complex(*bounds[:2]), to_complex(*bounds[2:]))


def _build_raw_linework(geoms: pa.StructArray, planes: np.ndarray) -> Linework:
    rings, geom_ids, _ = extract_rings(geoms)
    return Linework.of(extract_segments(rings, planes[geom_ids])[1])[0]
