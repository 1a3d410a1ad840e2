"""Quadtree tiles that adapt to point density."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Quadtree levels rolled up per shuffle, so no task sees more than 4**8 rows for one ancestor tile.
_LEVELS_PER_STEP = 8


def quadtree_tiles(
    points: DataFrame, capacity: int, largest: int, smallest: int
) -> DataFrame:
    """Return the leaf tiles ``(xmin, ymin, side, points)`` of a quadtree that splits tiles over ``capacity`` points.

    Tiles start with side length ``largest`` and are never split below ``smallest``. The tree is built
    bottom-up: points are counted per minimum-size tile, then tiles are merged into the largest
    ancestor that is within capacity.
    """
    levels = (largest // smallest).bit_length() - 1
    if levels < 0 or smallest << levels != largest:
        raise ValueError(
            "the largest side must be the smallest side times a power of two"
        )
    origin = [
        (F.floor(F.col(axis) / smallest) * smallest).alias(f"{axis}min")
        for axis in "xy"
    ]
    tiles = points.groupBy(*origin, F.lit(smallest).cast("long").alias("side")).agg(
        F.count("*").alias("points")
    )
    for start_level in range(1, levels + 1, _LEVELS_PER_STEP):
        sizes = [
            smallest << level
            for level in range(
                start_level, min(start_level + _LEVELS_PER_STEP, levels + 1)
            )
        ]
        tiles = _roll_up_tiles(tiles, sizes, capacity)
    return tiles


def _roll_up_tiles(tiles: DataFrame, sizes: list[int], capacity: int) -> DataFrame:
    def snap_to_grid(size) -> list:
        return [
            (F.col(name) - F.pmod(F.col(name), size)).alias(name)
            for name in ("xmin", "ymin")
        ]

    tiles = tiles.withColumn("top", F.xxhash64(*snap_to_grid(sizes[-1]))).repartition(
        "top"
    )
    sizes_within_capacity = [
        F.when(
            F.sum("points").over(Window.partitionBy("top", *snap_to_grid(size)))
            <= capacity,
            size,
        )
        for size in sizes
    ]
    tiles = tiles.withColumn("side", F.greatest("side", *sizes_within_capacity))
    return tiles.groupBy(*snap_to_grid(F.col("side")), "side").agg(
        F.sum("points").alias("points")
    )
