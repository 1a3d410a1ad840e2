"""Process patches: connected groups of shapes whose bounding boxes intersect no box outside the group.

No outside boundary touches a patch, and most of a town splits into small ones, such as a house with its garage or
one terrace. A single shuffle by tile co-locates each patch, avoiding the many joins needed to build the topology of
a connected layer. Patches too large or complex for one task, and oversized tiles, fall back to those joins.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from lotline.functions import geometry as G
from lotline.functions.columns import compute_once
from lotline.kernels.arrays import (
    split_by_weight,
    factorize_keys,
    sizes_to_offsets,
    is_run_start,
    to_complex,
    vertices_to_points,
    concat_ranges,
    build_struct_array,
)
from lotline.kernels.contraction import rebatch_by_key
from lotline.kernels.linework import (
    PatchResult,
    group_intersecting_boxes,
    extract_rings,
)
from lotline.kernels.sweep import Segments
from lotline.operators.skew import MAX_BROADCAST_ROWS
from lotline.runtime import (
    checkpoint_with_count,
    checkpoint_with_metrics,
    task_count_for_rows,
)

# These settings affect only performance and memory use, not results.
MAX_PATCH_VERTICES = 10_000
MAX_PATCH_CONTACTS = 20_000
MAX_TILE_VERTICES = 400_000
_VERTICES_PER_STEP = 40_000
_VERTICES_PER_TASK = 1_000_000
_TILE_TO_SHAPE_FACTOR = 128

# A patch smaller than a third of the tile size fits in a single tile for at least one of these shifts.
_TILE_SHIFTS = (1 / 6, 1 / 2, 5 / 6)

Solver = Callable[[pa.StructArray, np.ndarray], PatchResult]


class PatchResults(NamedTuple):
    """Results for the ``solved`` patches, plus the unprocessed features in ``rest`` (None if there are none)."""

    solved: DataFrame
    rest: DataFrame | None

    def completed(self, fallback: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return all results, using ``fallback`` to process any remaining features."""
        return (
            self.solved
            if self.rest is None
            else self.solved.unionByName(fallback(self.rest))
        )


def solve_patches(
    features: DataFrame,
    solver: Solver,
    schema: str | StructType,
    by: Sequence[str] = (),
    margin: float = 0.0,
) -> PatchResults:
    """Run ``solver`` on batches of complete patches, passing it the rows and each row's patch ID.

    Results contain the ``by`` and ``schema`` columns. Rows that differ in ``by`` never share a patch, and boxes are
    expanded by ``margin``. Rows without vertices are dropped; every other row is solved or in ``rest``, exactly once.
    """
    spark = features.sparkSession
    solver_schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    result_schema = StructType(
        [*[features.schema[name] for name in by], *solver_schema]
    )
    output_schema = (
        StructType()
        .add("result", result_schema)
        .add("row", features.schema)
        .toNullable()
    )
    solve_partition = partial(
        _solve_tiles,
        solver,
        by,
        to_arrow_type(output_schema),
        MAX_PATCH_VERTICES,
        MAX_PATCH_CONTACTS,
    )

    width = F.expr("xmax - xmin")
    height = F.expr("ymax - ymin")
    extent = F.greatest(width, height)
    # Size tiles for the typical shape, but large enough that boxes are replicated only a few times on average.
    size_candidates = [
        _TILE_TO_SHAPE_FACTOR * F.percentile_approx(extent, 0.5, 100),
        F.avg(extent),
        F.sqrt(F.avg(width * height)),
    ]
    boxes, metrics = checkpoint_with_metrics(
        _with_bounding_boxes(features, margin),
        side=F.greatest(*size_candidates, F.max(extent) / 1024),
        vertices=F.sum("vertices"),
    )
    side, solved = metrics["side"] or 1.0, []
    if not math.isfinite(side):
        return PatchResults(spark.createDataFrame([], result_schema), features)
    for shift in _TILE_SHIFTS:
        within_limit, oversized = _split_off_oversized_tiles(
            _explode_to_tiles(boxes, side, shift, by)
        )
        num_partitions = task_count_for_rows(
            spark, metrics["vertices"] or 0, _VERTICES_PER_TASK
        )
        rows = (
            within_limit.repartition(num_partitions, "tile")
            .sortWithinPartitions("tile")
            .mapInArrow(solve_partition, output_schema)
        )
        if oversized is not None:
            rows = rows.unionByName(oversized, allowMissingColumns=True)
            side = side / 2
        rows, metrics = checkpoint_with_metrics(
            rows, vertices=F.sum(G.vertex_count(F.col("row.geom")))
        )
        solved.append(rows.where("result IS NOT NULL").select("result.*"))
        if not metrics["vertices"]:
            return PatchResults(reduce(DataFrame.union, solved), None)
        unsolved = rows.where("row IS NOT NULL").select("row.*")
        boxes, metrics = checkpoint_with_metrics(
            _with_bounding_boxes(unsolved, margin), vertices=F.sum("vertices")
        )
    return PatchResults(reduce(DataFrame.union, solved), boxes.select("row.*"))


def _with_bounding_boxes(features: DataFrame, margin: float) -> DataFrame:
    """Return each non-empty feature as ``row``, with its expanded bounding box and its number of ``vertices``."""
    rows = features.select(
        F.struct("*").alias("row"), compute_once(points=G.vertices(F.col("geom")))
    )
    bbox = G.bounding_box(F.col("points"))
    expanded = {
        bound: value - margin if bound.endswith("min") else value + margin
        for bound, value in bbox.items()
    }
    return rows.select(
        "row", compute_once(**expanded, vertices=F.size("points"))
    ).dropna(subset=G.BBOX_COLUMNS)


def _explode_to_tiles(
    boxes: DataFrame, side: float, shift: float, by: Sequence[str]
) -> DataFrame:
    """Replicate each box to every ``tile`` it intersects. Only the first copy includes the ``row``."""
    min_i, min_j, max_i, max_j = (
        F.floor(F.col(name) / side + shift) for name in G.BBOX_COLUMNS
    )
    keys = [F.col("row")[name] for name in by]
    is_inside = reduce(
        lambda acc, key: acc & key.isNotNull(),
        keys,
        (min_i == max_i) & (min_j == max_j),
    )
    copies = boxes.withColumn("i", F.explode(F.sequence(min_i, max_i)))
    return copies.withColumn("j", F.explode(F.sequence(min_j, max_j))).select(
        F.xxhash64("i", "j", *keys).alias("tile"),
        is_inside.alias("is_inside"),
        *G.BBOX_COLUMNS,
        "vertices",
        F.when((F.col("i") == min_i) & (F.col("j") == min_j), F.col("row")).alias(
            "row"
        ),
    )


def _split_off_oversized_tiles(copies: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the copies in tiles that fit in one task, and the ``row`` values of oversized tiles, if any."""
    tile_loads = copies.groupBy("tile").agg(
        F.sum(F.expr("IF(row IS NULL, 1, vertices)")).alias("load")
    )
    oversized_tiles, count = checkpoint_with_count(
        tile_loads.where(F.col("load") > MAX_TILE_VERTICES).select("tile")
    )
    if not count:
        return copies, None
    oversized_tiles = oversized_tiles.hint(
        "broadcast" if count <= MAX_BROADCAST_ROWS else "merge"
    )
    deferred_rows = copies.where("row IS NOT NULL").join(
        oversized_tiles, "tile", "left_semi"
    )
    return copies.join(oversized_tiles, "tile", "left_anti"), deferred_rows.select(
        "row"
    )


def _solve_tiles(
    solver: Solver,
    by: Sequence[str],
    output_type: pa.StructType,
    max_vertices: int,
    max_contacts: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_output_batch(name: str, values: pa.Array) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(values), field.type) for field in output_type
        }
        return pa.record_batch(
            null_columns | {name: values.cast(output_type[name].type)}
        )

    for batch in rebatch_by_key(batches, "tile"):
        rows = batch["row"]
        tile_ids = is_run_start(batch["tile"].to_numpy()).cumsum()
        xmin, ymin, xmax, ymax = (batch[bound].to_numpy() for bound in G.BBOX_COLUMNS)
        patch_ids, contacts = group_intersecting_boxes(
            Segments(tile_ids, to_complex(xmin, ymin), to_complex(xmax, ymax))
        )
        sizes = np.bincount(patch_ids)
        vertex_counts = np.bincount(patch_ids, batch["vertices"].to_numpy()).astype(
            np.int64
        )
        is_complete = (
            np.bincount(patch_ids, batch["is_inside"].to_numpy(zero_copy_only=False))
            == sizes
        )
        eligible = np.flatnonzero(
            is_complete & (vertex_counts <= max_vertices) & (contacts <= max_contacts)
        )
        order = np.argsort(patch_ids, kind="stable")
        offsets = sizes_to_offsets(sizes)
        is_unsolved = rows.is_valid().to_numpy(zero_copy_only=False)
        for chunk in split_by_weight(vertex_counts[eligible], _VERTICES_PER_STEP):
            members = order[
                concat_ranges(offsets[eligible[chunk]], sizes[eligible[chunk]])
            ]
            non_finite = members[
                _find_non_finite_geometries(rows.field("geom").take(members))
            ]
            if not len(
                members := members[~np.isin(patch_ids[members], patch_ids[non_finite])]
            ):
                continue
            chunk_rows, (local_ids, first_indices) = rows.take(members), factorize_keys(
                patch_ids[members]
            )
            result = solver(chunk_rows, local_ids)
            keys = {
                name: chunk_rows.field(name).take(first_indices[result.patch])
                for name in by
            }
            yield build_output_batch(
                "result",
                build_struct_array(**keys, **result.columns).filter(
                    ~np.isin(result.patch, result.declined)
                ),
            )
            is_unsolved[members] = np.isin(local_ids, result.declined)
        yield build_output_batch("row", rows.filter(is_unsolved))


def _find_non_finite_geometries(geoms: pa.StructArray) -> np.ndarray:
    rings, geom_indices, _ = extract_rings(geoms)
    return geom_indices[
        rings.value_parent_indices().to_numpy()[
            ~np.isfinite(vertices_to_points(rings.flatten()))
        ]
    ]
