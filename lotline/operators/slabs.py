"""Slab decomposition of shapes for spatial joins.

A slab has a bounding box and ``runs`` of vertices. An outline with few vertices is one slab, with its rings as
runs. A larger one is split into horizontal bands containing only the runs that overlap them. A band is enough
for any query in its y-range, so testing an address against a county outline takes only a few dozen segments.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.columns import bind_sql, compute_once_sql
from lotline.functions.segments import Segment
from lotline.operators.grid import Boxes, BoxSizeStats
from lotline.runtime import checkpoint_with_metrics

_MAX_UNSPLIT_VERTICES = 128
_RUNS_PER_BAND = 4
_SIZES_HINT = "box_sizes"


def checkpoint_shapes(features: DataFrame, *extra_geom_cols: str) -> DataFrame:
    """Checkpoint features and store box size statistics in geometry column metadata, saving joins an extra pass."""
    geom_cols = ["geom", *extra_geom_cols]
    extents = {}
    for name in geom_cols:
        bbox = G.bounding_box(G.vertices(F.col(name)))
        extents |= {
            f"_{name}_width": bbox["xmax"] - bbox["xmin"],
            f"_{name}_height": bbox["ymax"] - bbox["ymin"],
        }
    # Observed aggregates run without codegen, so pass them precomputed numeric columns.
    size_stats = {
        name: BoxSizeStats.aggregate(f"_{name}_width", f"_{name}_height")
        for name in geom_cols
    }
    checkpointed, metrics = checkpoint_with_metrics(
        features.withColumns(extents), drop=list(extents), **size_stats
    )
    for name in geom_cols:
        checkpointed = checkpointed.withMetadata(
            name, {_SIZES_HINT: json.dumps(metrics[name] or ())}
        )
    return checkpointed


def shape_count(features: DataFrame) -> int | None:
    """Return the row count from ``checkpoint_shapes``, if any. For planning only: task retries may double-count."""
    hint = features.schema["geom"].metadata.get(_SIZES_HINT)
    return hint and (BoxSizeStats(*json.loads(hint)).count or 0)


def piece_slabs(shapes: DataFrame) -> Boxes:
    """Build slabs for each piece of ``geom``, flagging polygon pieces with ``is_area``."""
    pieces = shapes.selectExpr("* EXCEPT (geom)", "explode(geom.pieces) AS _piece")
    outlines = pieces.selectExpr(
        "* EXCEPT (_piece)",
        "_piece.kind = 'Polygon' AS is_area",
        "_piece.rings AS runs",
    )
    return _build_sized_slabs(_build_slabs, outlines, "flatten(runs)", shapes)


def ring_slabs(shapes: DataFrame) -> Boxes:
    """Build slabs for each ring of valid polygons. ``sense`` is 1 if the interior is on the ring's left, else -1."""
    pieces = shapes.selectExpr(
        "* EXCEPT (geom)", "explode(geom.pieces.rings) AS _rings"
    )
    rings = pieces.selectExpr(
        "* EXCEPT (_rings)", "posexplode_outer(_rings) AS (_ring_no, _ring)"
    )
    return _build_sized_slabs(_build_oriented_slabs, rings, "_ring", shapes)


def _build_sized_slabs(
    to_slabs: Callable[[DataFrame], DataFrame],
    outlines: DataFrame,
    vertices_sql: str,
    shapes: DataFrame,
) -> Boxes:
    """Apply ``to_slabs`` and attach size statistics and a sampler. ``vertices_sql`` selects an outline's vertices."""

    def sample(fraction: float) -> DataFrame:
        # Sample the bands of a large outline individually; sampled together they would look like a hotspot.
        flagged = outlines.selectExpr(
            "*", f"size({vertices_sql}) > {_MAX_UNSPLIT_VERTICES} AS _is_detailed"
        )
        sampled = to_slabs(flagged.filter(f"rand(0) < {fraction} OR _is_detailed"))
        return sampled.filter(f"NOT _is_detailed OR rand(1) < {fraction}").drop(
            "_is_detailed"
        )

    slabs = to_slabs(outlines)
    hint = shapes.schema["geom"].metadata.get(_SIZES_HINT)
    return (
        Boxes(slabs, BoxSizeStats(*json.loads(hint))) if hint else Boxes.measure(slabs)
    )._replace(sample=sample)


def _build_oriented_slabs(rings: DataFrame) -> DataFrame:
    # The turn at a simple ring's minimum vertex gives its orientation. That vertex may be repeated consecutively.
    prev_vertex, next_vertex = (
        f"get(_rest, pmod(_place - {offset}, greatest(size(_rest), 1)))"
        for offset in (2, 1)
    )
    cross_product = Segment("_before.x", "_before.y", "_least.x", "_least.y").cross(
        "_after.x", "_after.y"
    )
    passthrough_cols = [
        f"`{name}`" for name in rings.columns if name not in ("_ring_no", "_ring")
    ]
    return _build_slabs(
        rings.selectExpr("*", compute_once_sql("array_min(_ring) AS _least"))
        .selectExpr(
            "*",
            "array_remove(_ring, _least) AS _rest",
            "int(array_position(_ring, _least)) AS _place",
        )
        .selectExpr(
            "*",
            compute_once_sql(f"{prev_vertex} AS _before", f"{next_vertex} AS _after"),
        )
        .selectExpr(
            *passthrough_cols,
            f"signum{cross_product} * IF(_ring_no = 0, 1, -1) AS sense",
            "array(_ring) AS runs",
        )
    )


def _build_slabs(outlines: DataFrame) -> DataFrame:
    """Compute the bounding box of each row's ``runs``, and split rows with many vertices into bands."""
    bounds = [
        f"array_{extreme}(_all.{axis}) AS {axis}{extreme}"
        for extreme in ("min", "max")
        for axis in "xy"
    ]
    bands = f"IF(_vertices <= {_MAX_UNSPLIT_VERTICES}, array(struct(ymin, ymax, runs)), {_bands_sql()})"
    return (
        outlines.selectExpr("*", compute_once_sql("flatten(runs) AS _all"))
        .selectExpr(
            "* EXCEPT (_all)", compute_once_sql(*bounds, "size(_all) AS _vertices")
        )
        .selectExpr("* EXCEPT (ymin, ymax, runs, _vertices)", f"inline({bands})")
    )


def _bands_sql() -> str:
    """Build SQL that splits rings into short runs and assigns each run to the bands it overlaps.

    Run length grows with the square root of the vertex count, so comparing all runs with all bands stays linear.
    """
    run_length = "greatest(int(sqrt(_vertices) / 8), 8)"
    num_bands = f"int(_vertices / {_RUNS_PER_BAND} / {run_length})"

    def boundary_sql(index: str) -> str:
        return f"IF({index} = {num_bands}, ymax, least(ymin + (ymax - ymin) * ({index}) / {num_bands}, ymax))"

    split_ring = f"ring -> transform(sequence(1, size(ring) - 1, {run_length}), i -> slice(ring, i, {run_length} + 1))"
    add_y_range = (
        "run -> struct(array_min(run.y) AS low, array_max(run.y) AS high, run AS run)"
    )
    short_runs = f"transform(flatten(transform(runs, {split_ring})), {add_y_range})"
    y_ranges = f"transform(sequence(0, {num_bands} - 1), i -> struct({boundary_sql('i')} AS low, {boundary_sql('i + 1')} AS high))"
    overlapping_runs = "filter(short_runs, short -> short.low <= band.high AND band.low <= short.high).run"
    bands = f"transform({y_ranges}, band -> struct(band.low AS ymin, band.high AS ymax, {overlapping_runs} AS runs))"
    return bind_sql("short_runs", short_runs, bands)
