"""Exact spatial joins, evaluated in the JVM on top of the grid join.

Two shapes *intersect* if they share a point, so touching counts. A polygon consists of its boundary and its
even-odd interior, which is also well defined for invalid polygons. Null and empty shapes intersect nothing.

Shapes are joined as slabs, whose segments are exploded and tested as flat rows, so the loops over them
use codegen. Non-geometry columns from both sides are passed through, so their names must not collide.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import compute_once_sql
from lotline.functions.segments import Segment
from lotline.kernels.arrays import point_columns
from lotline.kernels.batches import make_batch_udf
from lotline.kernels.planar import orientation
from lotline.operators.grid import Boxes, box_join
from lotline.operators.slabs import piece_slabs, ring_slabs

_A, _B = Segment.named("a_"), Segment.named("b_")


def spatial_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner"
) -> DataFrame:
    """Join two tables on intersecting ``geom`` columns, which must use the same coordinate system.

    'inner' returns the distinct pairs of matching keys. 'left_semi' and 'left_anti' return the full left
    rows with and without a match, respectively.
    """
    pairs = intersecting_pairs(
        left.select(left_key, "geom"),
        right.select(F.col(right_key).alias("_right"), "geom"),
    )
    if how == "inner":
        return pairs.withColumnRenamed("_right", right_key)
    if how in ("left_semi", "left_anti"):
        return left.join(pairs.select(left_key).distinct(), left_key, how)
    raise ValueError(f"unknown join type {how!r}")


def intersecting_pairs(
    left: DataFrame, right: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return the distinct combinations of non-geometry columns for row pairs whose ``geom`` values intersect.

    ``condition`` filters on those columns before the geometry test. Two slabs intersect if any of
    their segments do, or if a ring of one starts inside the other.
    """

    def ray_crossing_sql(
        side: str, segment: Segment, other_side: str, other_segment: Segment
    ) -> str:
        in_both_bands = f"{segment.y1} >= greatest(a.ymin, b.ymin) AND {segment.y1} <= least(a.ymax, b.ymax)"
        crosses = f"{side}_index = 0 AND {other_side}.is_area AND {in_both_bands} AND {other_segment.crosses_ray(*segment.ends[0])}"
        return f"IF({crosses}, xxhash64(_pair, '{side}', {side}_run_no), 0)"

    candidates = _candidate_pairs(
        box_join(piece_slabs(left), piece_slabs(right)), condition
    )
    segments = _segment_pairs(candidates)
    ray_hash = (
        f"{ray_crossing_sql('a', _A, 'b', _B)} ^ {ray_crossing_sql('b', _B, 'a', _A)}"
    )
    return _reduce_to_intersecting_pairs(
        segments, _passthrough_columns(left, right), _A.meets(_B), ray_hash
    ).drop("on_outline")


def points_in_shapes(
    points: DataFrame,
    shapes: DataFrame,
    on: Sequence[str] = (),
    count: int | None = None,
    exact: bool = False,
) -> DataFrame:
    """Join points (``x``, ``y``) to the non-geometry columns of the shapes they intersect, returning distinct rows.

    Only rows with equal ``on`` keys are compared. ``on_outline`` flags points that lie exactly on a ring.
    If the point ``count`` is given and small, the shapes are not shuffled. With ``exact``, the orientation
    test uses exact arithmetic for points within rounding error of a segment.
    """
    segments = _explode_segments(
        _candidate_pairs(
            box_join(Boxes.of_points(points, count), piece_slabs(shapes), on)
        ),
        "b",
    )
    segments, side_col = (
        (_with_exact_side(segments, "a.x", "a.y"), "_side")
        if exact
        else (segments, None)
    )
    ray_hash = f"IF(b.is_area AND {_B.crosses_ray('a.x', 'a.y', side_col)}, xxhash64(_pair), 0)"
    return _reduce_to_intersecting_pairs(
        segments,
        _passthrough_columns(points, shapes, on),
        _B.holds("a.x", "a.y", side_col),
        ray_hash,
    )


def overlap_areas(
    left: DataFrame, right: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Sum the ``overlap_area`` of *valid* polygons, grouped by the non-geometry columns. Distant pairs are omitted.

    No intersection geometry is built. At each y, the overlap width of two shapes is a signed sum of the
    distances between their edges, so the overlap area is a signed sum of the areas between edges.
    """
    passthrough_cols = _passthrough_columns(left, right)
    candidates = box_join(ring_slabs(left), ring_slabs(right))
    if condition is not None:
        candidates = candidates.filter(condition)
    segments = _segment_pairs(candidates)
    ymin = f"greatest(a.ymin, b.ymin, {_A.box[1]}, {_B.box[1]})"
    ymax = f"least(a.ymax, b.ymax, {_A.box[3]}, {_B.box[3]})"

    def x_offset_sql(y: str) -> str:
        return f"(a_x1 - b_x1) + ({y} - a_y1) * {_A.dx} / {_A.dy} - ({y} - b_y1) * {_B.dx} / {_B.dy}"

    strips = segments.filter(f"{ymin} < {ymax}").selectExpr(
        *passthrough_cols,
        f"-a.sense * b.sense * signum({_A.dy} * {_B.dy}) * ({ymax} - {ymin}) AS _height",
        f"{x_offset_sql(ymin)} AS _below",
        f"{x_offset_sql(ymax)} AS _above",
    )
    # Twice the mean width of a strip, which forms two triangles if the edges cross. Each area has weight 1/2.
    width = "IF(_below * _above >= 0, abs(_below + _above), (pow(_below, 2) + pow(_above, 2)) / abs(_below - _above))"
    area = F.expr(f"greatest(0d, sum(_height * {width}) / 4) AS overlap_area")
    return strips.groupBy(*strips.columns[: len(passthrough_cols)]).agg(area)


def _passthrough_columns(
    left: DataFrame, right: DataFrame, on: Sequence[str] = ()
) -> list[str]:
    left_cols = [f"a.`{name}`" for name in left.columns if name != "geom"]
    return left_cols + [
        f"b.`{name}`" for name in right.columns if name != "geom" and name not in on
    ]


def _candidate_pairs(
    slab_pairs: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Filter slab pairs and assign each a ``_pair`` ID, whose value matters only within the task that generates it."""
    if condition is not None:
        slab_pairs = slab_pairs.filter(condition)
    return slab_pairs.withColumn("_pair", F.monotonically_increasing_id())


def _explode_segments(slab_pairs: DataFrame, side: str) -> DataFrame:
    """Explode one side's slab into a segment from each vertex to the next. A run's last vertex connects to itself."""
    runs = slab_pairs.selectExpr(
        "*", f"posexplode_outer({side}.runs) AS ({side}_run_no, {side}_run)"
    )
    vertices = runs.selectExpr(
        "*", f"posexplode_outer({side}_run) AS ({side}_index, {side}_start)"
    )
    endpoints = {
        "1": f"{side}_start",
        "2": f"coalesce(get({side}_run, {side}_index + 1), {side}_start)",
    }
    fields = [
        f"{vertex}.{axis} AS {side}_{axis}{end}"
        for end, vertex in endpoints.items()
        for axis in "xy"
    ]
    return vertices.selectExpr("*", compute_once_sql(*fields))


def _with_exact_side(segments: DataFrame, x: str, y: str) -> DataFrame:
    """Keep right-side segments whose y-range includes the point, and add its exact orientation as ``_side``."""
    segments = segments.filter(_B.reaches(y, y)).selectExpr(
        "*", compute_once_sql(f"int({_B.sure_side(x, y)}) AS _side")
    )
    ambiguous_coords = F.expr(
        f"IF(_side = 0 AND NOT {_B.ends_at(x, y)}, array({', '.join([*_B, x, y])}), NULL)"
    )
    orientation_udf = make_batch_udf(
        lambda rows: pa.array(orientation(*point_columns(rows))),
        "int",
        orientation.__name__,
    )
    return segments.withColumn(
        "_side", F.coalesce(orientation_udf(ambiguous_coords), "_side")
    )


def _segment_pairs(slab_pairs: DataFrame) -> DataFrame:
    """Pair each left segment with each right one overlapping the left slab's y-range. Put larger shapes on the right."""
    return _explode_segments(
        _explode_segments(slab_pairs, "b").filter(_B.reaches("a.ymin", "a.ymax")), "a"
    )


def _reduce_to_intersecting_pairs(
    segments: DataFrame, passthrough_cols: list[str], touches: str, ray_hash: str
) -> DataFrame:
    """Aggregate segment rows into intersecting pairs. Each crossing emits its ray's hash, so XOR cancels even counts."""
    tested = segments.selectExpr(
        *passthrough_cols,
        compute_once_sql(f"{touches} AS _touching", f"{ray_hash} AS _ray"),
    )
    pairs = tested.filter("_touching OR _ray != 0").groupBy(
        *tested.columns[: len(passthrough_cols)]
    )
    pairs = pairs.agg(
        F.expr("bool_or(_touching) AS on_outline"), F.expr("bit_xor(_ray) AS _odd")
    )
    return pairs.filter("on_outline OR _odd != 0").drop("_odd")
