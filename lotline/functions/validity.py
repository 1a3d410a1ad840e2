"""Fast SQL prechecks that identify geometries needing no repair.

Nearly all valid footprints and most streets pass. The rest are not necessarily invalid, but need full validation.
"""

from lotline.functions.columns import bind_sql
from lotline.functions.geometry import LINE_KINDS, POLYGON_KINDS
from lotline.functions.segments import Segment

# Relative tolerance: a product must exceed this fraction of the largest one to be safely above its rounding error.
_MARGIN = 1e-9

# Up to this vertex count, pairwise segment comparison in SQL is cheaper than passing the row to a kernel.
_MAX_COMPARED_VERTICES = 64


def doubtful_polygon(geom: str) -> str:
    """Build a SQL predicate that flags non-empty polygonal geometries that fail both validity prechecks.

    The first is a single-pass check for one ring that winds monotonically once around its vertex centroid. The
    second accepts small shapes with simple, non-intersecting rings, such as a building with a courtyard.
    """
    mean = "aggregate(slice(ring, 2, size(ring)), 0d, (total, p) -> total + p.{0}) / (size(ring) - 1) AS {0}"
    cross_products = _steps(
        "(ring[i].x - c.x) * (p.y - c.y) - (ring[i].y - c.y) * (p.x - c.x)"
    )
    winds_once = (
        "size(filter(ring, (p, i) -> p.y > c.y AND get(ring, i - 1).y <= c.y)) = 1"
    )
    precheck = bind_sql(
        "c",
        f"struct({mean.format('x')}, {mean.format('y')})",
        f"{_has_same_sign_sql(cross_products)} AND {winds_once}",
    )
    return f"IF({_needs_validation_sql(geom, POLYGON_KINDS, precheck)}, NOT {_has_valid_rings_sql(geom)}, false)"


def doubtful_line(geom: str) -> str:
    """Build a SQL predicate that flags non-empty linear geometries, except single lines monotonic from start to end."""
    dot_product = " + ".join(
        f"(p.{a} - ring[i].{a}) * (element_at(ring, -1).{a} - ring[0].{a})"
        for a in "xy"
    )
    return _needs_validation_sql(
        geom, LINE_KINDS, _has_same_sign_sql(_steps(dot_product))
    )


def _needs_validation_sql(geom: str, kinds: list[str], precheck: str) -> str:
    rings = f"{geom}.pieces[0].rings"
    return f"""CASE
        WHEN NOT coalesce({geom}.kind IN {tuple(kinds)} AND size({geom}.pieces) > 0, false) THEN false
        WHEN size({geom}.pieces) > 1 OR size({rings}) != 1 OR size({rings}[0]) < 2 THEN true
        ELSE NOT {bind_sql("ring", f"{rings}[0]", precheck)}
    END"""


def _has_valid_rings_sql(geom: str) -> str:
    """Build SQL checking that a geometry is small and its rings are simple, non-intersecting and correctly nested."""
    rings = f"flatten({geom}.pieces.rings)"
    edge = """struct(
        ring[i].x AS x1, ring[i].y AS y1, p.x AS x2, p.y AS y2, abs(p.x - ring[i].x) + abs(p.y - ring[i].y) AS span,
        shiftleft(1L, n) AS piece, k AS ring_no, i AS place, size(ring) - 2 AS last_place)"""
    ring_edges = bind_sql(
        "ring", "filter(stored, (p, i) -> NOT p <=> get(stored, i - 1))", _steps(edge)
    )
    piece_edges = f"transform({geom}.pieces, (piece, n) -> flatten(transform(piece.rings, (stored, k) -> {ring_edges})))"

    s, t = Segment.named("s."), Segment.named("t.")
    same_ring = "(s.piece = t.piece AND s.ring_no = t.ring_no)"
    tolerance = f"{_MARGIN} * pow(s.span + t.span, 2)"

    def is_on_one_side(line: Segment, other: Segment) -> str:
        cross_products = ", ".join(line.cross(x, y) for x, y in other.ends)
        return f"least({cross_products}) > {tolerance} OR greatest({cross_products}) < -{tolerance}"

    no_spike = f"{s.dx} * {t.dx} + {s.dy} * {t.dy} > 0 OR abs({s.dx} * {t.dy} - {s.dy} * {t.dx}) > {tolerance}"
    disjoint = (
        f"NOT {s.box_meets(*t.box)} OR {is_on_one_side(s, t)} OR {is_on_one_side(t, s)}"
    )
    pair_valid = f"IF({same_ring} AND t.place - s.place IN (1, s.last_place), {no_spike}, {disjoint})"
    all_pairs_valid = f"array_min(transform(edges, (s, i) -> forall(slice(edges, i + 2, size(edges)), t -> {pair_valid})))"

    # Ray casting builds a bitmask of the polygons containing a ring: only its own for a hole, and none for a shell.
    crossed_edges = (
        f"filter(edges, t -> NOT {same_ring} AND {t.crosses_ray(s.x1, s.y1)})"
    )
    nesting_valid = f"aggregate({crossed_edges}, 0L, (bits, t) -> bits ^ t.piece) = IF(s.ring_no > 0, s.piece, 0L)"
    all_nesting_valid = (
        f"size(filter(edges, s -> s.place = 0 AND {nesting_valid})) = size({rings})"
    )
    precheck = bind_sql(
        "edges", f"flatten({piece_edges})", f"{all_nesting_valid} AND {all_pairs_valid}"
    )
    return f"IF(size(flatten({rings})) <= {_MAX_COMPARED_VERTICES}, coalesce({precheck}, false), false)"


def _steps(segment_expr: str) -> str:
    """Build SQL that evaluates ``segment_expr`` for each segment from ``ring[i]`` to ``p``."""
    return f"transform(slice(ring, 2, size(ring)), (p, i) -> {segment_expr})"


def _has_same_sign_sql(values: str) -> str:
    minimum = "array_min(terms)"
    maximum = "array_max(terms)"
    return bind_sql(
        "terms",
        values,
        f"{minimum} > {_MARGIN} * abs({maximum}) OR {maximum} < -{_MARGIN} * abs({minimum})",
    )
