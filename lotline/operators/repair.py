"""Validity checks and repair for geometry tables.

Repair builds a layer topology keyed by shape: node the rings, trace the faces, then union the selected faces.
All rings of a shape are already in one row, so every step preserves the scan partitioning. Nothing is
shuffled, sampled or checkpointed, and each operator is a column expression that also works on streams and in SQL.

A pre-check using built-in functions proves most rows valid. Only the rest reach the kernels, the same ones that node
and trace whole layers, which process all potentially invalid shapes in a batch as a single edge table.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lotline.functions import geometry as G
from lotline.functions.columns import compute_once, hash_key
from lotline.functions.validity import doubtful_line, doubtful_polygon
from lotline.kernels.arrays import (
    split_by_weight,
    nest,
    sizes_to_offsets,
    build_struct_array,
    unnest,
)
from lotline.kernels.batches import apply_masked, make_batch_udf
from lotline.kernels.outlines import Outlines
from lotline.operators.shapes import explode_pieces, geometry_hash

_VERTICES_PER_STEP = 100_000

_Step = Callable[[Outlines], pa.Array]


def flag_invalid(features: DataFrame) -> DataFrame:
    """Add a ``valid`` flag, and a ``reason`` for invalid rows. Only polygonal geometry can be invalid."""
    df = _with_step_results(
        features,
        doubtful_polygon,
        partial(_apply_step_in_chunks, Outlines.defects),
        "string",
    )
    is_valid = F.when(F.col("geom").isNotNull(), F.col("_found").isNull())
    return df.withColumns({"reason": F.col("_found"), "valid": is_valid}).drop("_found")


def repair_polygons(features: DataFrame) -> DataFrame:
    """Rebuild invalid polygons from their boundaries and flag them as ``repaired``.

    The result is the union of the faces with an even nesting depth. A bow tie becomes two
    triangles, spikes are removed, and overlapping pieces are merged.
    """
    df = _apply_repair(
        features, doubtful_polygon, Outlines.even_depth_polygons, "Polygon"
    )
    return df.withColumn("repaired", F.col("_found").isNotNull()).drop("_found")


def make_valid(features: DataFrame) -> DataFrame:
    """Replace each polygonal geometry with a valid one that covers exactly its even-odd interior."""
    return _apply_repair(
        features, doubtful_polygon, Outlines.even_odd_polygons, "Polygon"
    ).drop("_found")


def extract_valid_parts(features: DataFrame) -> DataFrame:
    """Deduplicate polygonal features and split them into valid polygons covering the same area, keyed by ``part``."""
    shapes = features.select(
        geometry_hash(F.col("geom")).alias("shape"), "geom"
    ).dropDuplicates(["shape"])
    return explode_pieces(make_valid(shapes)).select(
        hash_key("shape", "piece_no").alias("part"), "geom"
    )


def repair_lines(features: DataFrame) -> DataFrame:
    """Split lines at self-intersections and deduplicate overlapping segments. Simple lines are unchanged."""
    return _apply_repair(
        features, doubtful_line, Outlines.split_lines, "LineString"
    ).drop("_found")


def count_unrepairable_kinds(features: DataFrame, *by: str) -> DataFrame:
    """Count the rows of each geometry kind that repair passes through unchanged."""
    unsupported = features.where(
        ~F.col("geom.kind").isin(G.POLYGON_KINDS + G.LINE_KINDS)
    )
    return unsupported.groupBy(*by, F.col("geom.kind").alias("kind")).agg(
        F.count("*").alias("features")
    )


def repair_functions() -> dict[str, Callable[[Column | str], Column]]:
    """Return the operators as geometry UDFs keyed by SQL name. They skip the pre-checks but give the same results."""
    geometry_type = to_arrow_type(DataType.fromDDL(G.GEOMETRY_TYPE))

    def is_kind(geoms: pa.StructArray, kind: str) -> pa.Array:
        return pc.is_in(geoms.field("kind"), pa.array([kind, f"Multi{kind}"]))

    def repair_batch(steps: dict[str, _Step], geoms: pa.StructArray) -> pa.Array:
        repaired = [
            apply_masked(
                is_kind(geoms, kind),
                partial(_rebuild_geometries, step, kind),
                geoms,
                geometry_type,
            )
            for kind, step in steps.items()
        ]
        return pc.coalesce(*repaired, geoms.cast(geometry_type))

    def get_invalid_reasons(geoms: pa.StructArray) -> pa.Array:
        return apply_masked(
            is_kind(geoms, "Polygon"),
            partial(_apply_step_in_chunks, Outlines.defects),
            geoms,
            pa.string(),
        )

    repair_steps = {
        "Polygon": Outlines.even_depth_polygons,
        "LineString": Outlines.split_lines,
    }
    functions = {
        "repair_geometry": (partial(repair_batch, repair_steps), G.GEOMETRY_TYPE),
        "make_valid": (
            partial(repair_batch, {"Polygon": Outlines.even_odd_polygons}),
            G.GEOMETRY_TYPE,
        ),
        "invalid_reason": (get_invalid_reasons, "string"),
    }
    return {
        name: make_batch_udf(*definition, name)
        for name, definition in functions.items()
    }


def _apply_step_in_chunks(step: _Step, geoms: pa.StructArray) -> pa.Array:
    """Apply ``step`` to the geometries' outlines in chunks with a bounded vertex count."""
    pieces, counts = unnest(geoms.field("pieces"))
    items = pieces.field("rings")
    offsets = sizes_to_offsets(counts)
    shapes = nest(items, counts)
    while not pa.types.is_struct(items.type):
        items, sizes = unnest(items)
        offsets = sizes_to_offsets(sizes)[offsets]
    chunks = split_by_weight(np.diff(offsets), _VERTICES_PER_STEP)
    return pa.concat_arrays(
        [step(Outlines(shapes.take(indices))) for indices in chunks]
    )


def _rebuild_geometries(step: _Step, kind: str, geoms: pa.StructArray) -> pa.Array:
    """Rebuild each geometry from the pieces ``step`` returns: null if no repair is needed, Multi if there are several."""
    new_pieces = _apply_step_in_chunks(step, geoms)
    rings, counts = unnest(new_pieces)
    return build_struct_array(
        absent=new_pieces.is_null(),
        kind=pc.if_else(counts > 1, f"Multi{kind}", geoms.field("kind")),
        srid=geoms.field("srid"),
        pieces=nest(
            build_struct_array(kind=pa.repeat(kind, len(rings)), rings=rings), counts
        ),
    )


def _with_step_results(
    features: DataFrame,
    may_be_invalid: Callable[[str], str],
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> DataFrame:
    """Add ``_found``: the kernel result for potentially invalid geometries, and null for all others."""
    # Spark cannot plan a Python UDF whose argument contains nested lambdas, so the pre-check needs its own column.
    prechecked = features.select(
        "*", compute_once(_found=F.expr(f"IF({may_be_invalid('geom')}, geom, NULL)"))
    )
    return prechecked.withColumn(
        "_found", make_batch_udf(kernel, result_type, "inspect_outlines")("_found")
    )


def _apply_repair(
    features: DataFrame, may_be_invalid: Callable[[str], str], step: _Step, kind: str
) -> DataFrame:
    df = _with_step_results(
        features,
        may_be_invalid,
        partial(_rebuild_geometries, step, kind),
        G.GEOMETRY_TYPE,
    )
    return df.withColumn("geom", F.coalesce("_found", "geom"))
