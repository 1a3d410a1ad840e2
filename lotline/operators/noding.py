"""Noding: split all outlines into edges that intersect only at their endpoints.

Linework is a table of segments ``(x1, y1, x2, y2)`` with the lexicographically smaller endpoint first. Where a
function takes ``by``, those columns define groups that are processed independently, as separate planes.

Joins only collect candidates near each segment, using predicates that tolerate their own rounding error. The snap
rounding in ``kernels.snapping`` then determines exactly which ones touch, cross or are merely close.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.columns import compute_once_sql
from lotline.functions.segments import Segment
from lotline.kernels.arrays import (
    nest,
    sizes_to_parent_indices,
    point_columns,
    vertices_to_points,
    unnest,
    points_to_vertices,
)
from lotline.kernels.batches import make_batch_udf
from lotline.kernels.linework import noded_edges
from lotline.kernels.planar import find_proper_intersections
from lotline.kernels.snapping import SNAP_TOLERANCE, route
from lotline.operators.grid import Boxes, box_join
from lotline.operators.patches import solve_patches
from lotline.operators.skew import lookup
from lotline.runtime import checkpoint, checkpoint_with_count

_EDGE_TYPE = f"struct<{', '.join(f'{name}: double' for name in G.SEGMENT_COLUMNS)}>"
_EDGES_TYPE = f"array<{_EDGE_TYPE}>"
_ENDPOINTS_SQL = "array(struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y))"


def explode_outline_segments(features: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode every ring or line of ``geom`` into segments of nonzero length, keeping ``passthrough_cols``."""
    return explode_line_segments(
        features.select(
            *passthrough_cols, F.explode(G.rings(F.col("geom"))).alias("points")
        )
    )


def explode_line_segments(lines: DataFrame, with_direction: bool = False) -> DataFrame:
    """Explode ``points`` into segments of nonzero length. ``direction`` is -1 if the endpoints were swapped."""
    direction_exprs = (
        [f"IF({_vertex_precedes('_p', '_q')}, 1, -1) AS direction"]
        if with_direction
        else []
    )
    start_vertices = lines.selectExpr("*", "posexplode_outer(points) AS (_index, _p)")
    vertex_pairs = start_vertices.selectExpr(
        "* EXCEPT (points, _index)", "get(points, _index + 1) AS _q"
    )
    vertex_pairs = vertex_pairs.filter("_p.x != _q.x OR _p.y != _q.y")
    return vertex_pairs.selectExpr(
        "* EXCEPT (_p, _q)",
        compute_once_sql(*_order_endpoints("_p", "_q"), *direction_exprs),
    )


def edges_to_lines(edges: DataFrame) -> DataFrame:
    """Convert segments to lines of two ``points``."""
    return edges.withColumn("points", F.expr(_ENDPOINTS_SQL)).drop(*G.SEGMENT_COLUMNS)


def build_planar_edges(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Node the outlines of all features and deduplicate shared edges."""
    patch_result = solve_patches(
        features.select(*by, "geom"), noded_edges, _EDGE_TYPE, by
    )
    return patch_result.completed(lambda remaining: build_edges_by_joins(remaining, by))


def build_edges_by_joins(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join-based fallback of ``build_planar_edges`` for features that cannot be grouped into small patches."""
    return node_segments(explode_outline_segments(features, *by), by).distinct()


def node_segments(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Split each segment wherever another crosses it, touches it or ends on it. Other columns are preserved.

    This takes two spatial joins regardless of input complexity. The first is a self-join that finds crossings
    and the endpoints near each segment. The second matches each crossing to all segments that pass near it.
    """
    keys = [*G.SEGMENT_COLUMNS, *by]
    segment_a = Segment.named("a.")
    segment_b = Segment.named("b.")
    segment_boxes = Boxes.checkpoint(
        segments.select(keys).distinct().withColumns(G.segment_bbox())
    )
    endpoint_exprs = [
        f"IF({_is_near(segment_a, x, y)}, struct({x} AS x, {y} AS y), NULL) AS end{n}"
        for n, (x, y) in enumerate(segment_b.ends)
    ]
    a_precedes_b = "(a.x1 < b.x1 OR a.x1 = b.x1 AND a.y1 < b.y1)"
    pair_expr = f"IF({a_precedes_b} AND {segment_a.may_cross(segment_b)}, array({', '.join([*segment_a, *segment_b])}), NULL) AS pair"
    pairs = box_join(segment_boxes, segment_boxes, by).selectExpr(
        *[f"a.`{name}`" for name in keys], compute_once_sql(*endpoint_exprs, pair_expr)
    )
    pairs = pairs.filter("end0 IS NOT NULL OR end1 IS NOT NULL OR pair IS NOT NULL")
    candidate_points = F.array(
        "end0", "end1", make_batch_udf(_crossing_points, G.VERTEX_TYPE)("pair")
    )
    nearby_points = pairs.select(
        *keys, F.posexplode_outer(candidate_points).alias("origin", "point")
    ).filter("point IS NOT NULL")
    nearby_points, crossing_count = checkpoint_with_count(
        nearby_points.select(*keys, "point.*", F.expr("origin = 2 AS is_hot")), "is_hot"
    )
    if crossing_count:
        crossing_boxes = Boxes.of_points(
            nearby_points.filter("is_hot").select(*by, "x", "y").distinct(),
            crossing_count,
        )
        crossing_matches = box_join(crossing_boxes, segment_boxes, by).filter(
            _is_near(segment_b, "x", "y")
        )
        nearby_points = nearby_points.filter("NOT is_hot").union(
            crossing_matches.selectExpr(
                *[f"b.`{name}`" for name in keys], "x", "y", "true"
            )
        )

    points_by_segment = nearby_points.groupBy(keys).agg(
        F.collect_set(F.struct("x", "y", "is_hot")).alias("near")
    )
    edges = make_batch_udf(_route_edges, _EDGES_TYPE)(
        F.struct(F.array(*G.SEGMENT_COLUMNS).alias("ends"), "near")
    )
    edges_by_segment = checkpoint(points_by_segment.select(*keys, edges.alias("edges")))
    return _split_segments(
        (
            segment_boxes.rows.select(keys)
            if len(segments.columns) == len(keys)
            else segments
        ),
        edges_by_segment,
        keys,
    )


def _is_near(segment: Segment, x: str, y: str) -> str:
    """Build a SQL predicate for whether a point is within snap tolerance of a segment, excluding its endpoints."""
    magnitude = f"greatest({', '.join(f'abs({value})' for value in segment)})"
    tolerance = f"{magnitude} * (abs{segment.dx} + abs{segment.dy}) * {SNAP_TOLERANCE}"
    return f"({segment.box_meets(x, y, x, y)} AND NOT {segment.ends_at(x, y)} AND abs{segment.cross(x, y)} <= {tolerance})"


def _crossing_points(pairs: pa.Array) -> pa.Array:
    row_indices, intersections = find_proper_intersections(*point_columns(pairs))
    points = np.full(len(pairs), np.nan, complex)
    points[row_indices] = intersections
    return points_to_vertices(points, np.isnan(points))


def _route_edges(segments: pa.StructArray) -> pa.Array:
    nearby_points, counts = unnest(segments.field("near"))
    is_hot = nearby_points.field("is_hot").to_numpy(zero_copy_only=False)
    segment_indices, starts, ends = route(
        *point_columns(segments.field("ends")),
        sizes_to_parent_indices(counts),
        vertices_to_points(nearby_points),
        is_hot,
    )
    return nest(
        pa.StructArray.from_arrays(
            [starts.real, starts.imag, ends.real, ends.imag], G.SEGMENT_COLUMNS
        ),
        np.bincount(segment_indices),
    )


def _split_segments(
    segments: DataFrame, edges_by_segment: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined = lookup(
        segments, edges_by_segment.selectExpr(*keys, "explode(edges) AS _edge"), keys
    )
    return joined.withColumns(
        {name: F.coalesce(f"_edge.{name}", name) for name in G.SEGMENT_COLUMNS}
    ).select(segments.columns)


def _vertex_precedes(p: str, q: str) -> str:
    return f"{p}.x < {q}.x OR {p}.x = {q}.x AND {p}.y < {q}.y"


def _order_endpoints(p: str, q: str) -> list[str]:
    """Return SQL for the four coordinates of the segment between two vertices, smaller endpoint first."""
    endpoints = (1, p, q), (2, q, p)
    return [
        f"IF({_vertex_precedes(p, q)}, {a}.{axis}, {b}.{axis}) AS {axis}{endpoint_no}"
        for endpoint_no, a, b in endpoints
        for axis in "xy"
    ]
