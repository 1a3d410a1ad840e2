"""Concatenation of linked fragments into paths and rings of any length."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.geometry import normalize_ring_start
from lotline.kernels.contraction import coalesce_batches, local_paths
from lotline.runtime import checkpoint_with_count

FRAGMENTS_PER_TASK = 250_000

# Side length of the tiles used to co-locate nearby fragments. Affects only performance, not results.
_TILE_SIZE = 1024.0

SPATIAL_KEY = ["tile", "spot", "x", "y"]

_OPEN_FRAGMENT_CONDITION = "head IS NOT NULL OR tail IS NOT NULL"


def partition_spatially(df: DataFrame) -> DataFrame:
    """Repartition to co-locate rows with the same ``x, y``, and most nearby rows. Adds the ``SPATIAL_KEY`` columns.

    Range partitioning splits a dense tile across as many tasks as needed.
    """
    tile = f"xxhash64(floor(x / {_TILE_SIZE}d), floor(y / {_TILE_SIZE}d)) AS tile"
    # Windows normalise double keys, so they would not reuse a partitioning on the raw x and y columns.
    return df.selectExpr("*", tile, "xxhash64(x, y) AS spot").repartitionByRange(
        "tile", "spot"
    )


def join_fragments(
    fragments: DataFrame, fragments_per_task: int = FRAGMENTS_PER_TASK
) -> DataFrame:
    """Concatenate the ``points`` of fragments whose endpoints share a binary key.

    Each key must occur at exactly two endpoints, as ``head`` or ``tail``; a null key ends a path. Direction is
    preserved where tails only connect to heads. Fragments that form a cycle become a closed path flagged
    ``is_ring`` that starts at its minimum vertex. Other columns take their value from one of the fragments.

    The first pass runs within the existing partitions, so it completes nearly all paths after
    ``partition_spatially``. Each later pass repartitions open fragments by one endpoint, chosen by a
    reseeded hash, which merges a constant fraction of them regardless of location.
    """
    fragments = fragments.withColumn("is_ring", F.lit(False))
    schema = fragments.schema.toNullable()

    def merge_within_partitions(df: DataFrame) -> tuple[DataFrame, int]:
        merged = df.mapInArrow(
            lambda batches: map(
                local_paths, coalesce_batches(batches, fragments_per_task)
            ),
            schema,
        )
        return checkpoint_with_count(merged, _OPEN_FRAGMENT_CONDITION)

    finished = []
    for seed in count():
        merged, open_count = merge_within_partitions(fragments)
        finished.append(merged.filter(f"NOT ({_OPEN_FRAGMENT_CONDITION})"))
        fragments = merged.filter(_OPEN_FRAGMENT_CONDITION)
        if open_count <= fragments_per_task:
            break
        partition_key = F.least(
            *[
                F.when(F.col(end).isNotNull(), F.xxhash64(F.lit(seed), end))
                for end in ("head", "tail")
            ]
        )
        fragments = fragments.repartition(partition_key).sortWithinPartitions(
            partition_key
        )
    if open_count:
        finished.append(merge_within_partitions(fragments.repartition(1))[0])

    points = F.col("points")
    closed_ring = normalize_ring_start(F.concat(points, F.slice(points, 1, 1)))
    paths = reduce(DataFrame.union, finished).withColumn(
        "points", F.when(F.col("is_ring"), closed_ring).otherwise(points)
    )
    return paths.drop("head", "tail")
