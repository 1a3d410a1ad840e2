"""Grid-based spatial join: find intersecting bounding boxes with an equi-join on grid cells.

Cell sizes are derived from the data. Most boxes use the finest grid; larger ones use coarser grids, so no
box is replicated to more than about 300 cells. Each pair is matched on the grid of its larger box and
emitted only in the cell containing the south-west corner of the boxes' intersection, which deduplicates
pairs without another shuffle (the reference point method; Dittrich and Seeger, ICDE 2000).

The join is a sort-merge join between two fresh shuffles, so it can spill and adaptive query execution (AQE)
can split cells that are large in bytes. A cell that is dense on both sides is small in bytes but produces very
many pairs, so such cells are detected by row count and salted. Only points with a known, small row count
are broadcast.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.skew import MAX_BROADCAST_ROWS, sift
from lotline.runtime import checkpoint_with_count, checkpoint_with_metrics, task_count

# All three are base-2 exponents: the finest cell size relative to a small box, the largest box size relative
# to its cell, and the minimum ratio between the cell sizes of two coarser grids.
_CELL_TO_BOX_FACTOR = 2
_BOX_TO_CELL_FACTOR = 4
_GRID_STEP = 3

# The finest grid is sized for this quantile of box sizes, so dense clusters of tiny shapes are spread out too.
_SMALL_BOX_QUANTILE = 0.3

# Range of base-2 size exponents that are tracked separately, each as one bit of a long.
_SIZE_EXPONENTS = range(-31, 32)

# Skewed cells are salted into buckets of about this many right-side boxes, estimated from a sample.
# The skew check is not worth its cost when that side is small.
_BOXES_PER_SALT = 1_000
_SAMPLE_FRACTION = 1 / 32
_SKEW_CHECK_THRESHOLD = 10_000

# Prefilter a large left side with several times the right's rows, to avoid shuffling cells that have no match.
_WORTH_SIFTING, _LOPSIDED = 100_000, 3
_CELLS_PER_BOX = 2

_CELL_JOIN_CONDITION = """
    a._key = b._key
    AND a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
    AND (a._on_own_grid OR b._on_own_grid)
    AND (a._first_column OR b._first_column)
    AND (a._first_row OR b._first_row)
"""


class BoxSizeStats(NamedTuple):
    """Box size statistics: a ``small`` quantile, the ``largest`` size and a bitmask of the sizes ``present``.

    The size of a box is the base-2 logarithm of its longer side, rounded up; points have no size. These
    statistics and ``count`` only select the join plan, so they affect performance but never the result.
    """

    small: int | None = None
    present: int | None = None
    count: int | None = None
    largest: int | None = None

    @staticmethod
    def aggregate(width: str = "xmax - xmin", height: str = "ymax - ymin") -> Column:
        """Return the aggregate expression that computes these statistics."""
        size = f"int(ceil(log2(greatest({width}, {height}))))"
        bit = f"shiftleft(1L, least(greatest({size} - {_SIZE_EXPONENTS[0]}, 0), {len(_SIZE_EXPONENTS) - 1}))"
        return F.expr(
            f"struct(percentile_approx({size}, {_SMALL_BOX_QUANTILE}, 100), bit_or({bit}), count(*), max({size}))"
        )


class Boxes(NamedTuple):
    """Rows with ``xmin``, ``ymin``, ``xmax`` and ``ymax``, and their size statistics. ``few`` allows a broadcast.

    The optional ``sample`` returns a fraction of the rows, for inputs that can be sampled before computing boxes.
    """

    rows: DataFrame
    sizes: BoxSizeStats
    few: bool = False
    sample: Callable[[float], DataFrame] | None = None

    @classmethod
    def measure(cls, df: DataFrame) -> "Boxes":
        """Compute size statistics in a separate pass."""
        return cls(df, BoxSizeStats(*df.agg(BoxSizeStats.aggregate()).first()[0]))

    @classmethod
    def checkpoint(cls, df: DataFrame) -> "Boxes":
        """Checkpoint the boxes and compute size statistics in the same pass."""
        df, metrics = checkpoint_with_metrics(df, sizes=BoxSizeStats.aggregate())
        return cls(df, BoxSizeStats(*metrics["sizes"] or ()))

    @classmethod
    def of_points(cls, points: DataFrame, count: int | None = None) -> "Boxes":
        """Build boxes from ``x`` and ``y``. Points need no size statistics. ``count`` is the row count, if known."""
        boxes = points.selectExpr(
            "*", "x AS xmin", "y AS ymin", "x AS xmax", "y AS ymax"
        )
        return cls(
            boxes, BoxSizeStats(), few=count is not None and count <= MAX_BROADCAST_ROWS
        )


def box_join(left: Boxes, right: Boxes, on: Sequence[str] = ()) -> DataFrame:
    """Join rows with equal ``on`` keys and intersecting boxes. Each pair appears once, aliased ``a`` and ``b``."""
    small_sizes = [
        side.sizes.small for side in (left, right) if side.sizes.small is not None
    ]
    finest_level = max(small_sizes, default=0) + _CELL_TO_BOX_FACTOR
    left_levels = _select_grid_levels(left.sizes, finest_level)
    right_levels = _select_grid_levels(right.sizes, finest_level)
    left_cells = _explode_to_cells(left.rows, left_levels, right_levels)
    right_cells = _explode_to_cells(right.rows, right_levels, left_levels)

    def join_cells(a: DataFrame, b: DataFrame, *extra_keys: str) -> DataFrame:
        condition = " AND ".join(
            [
                _CELL_JOIN_CONDITION,
                *[f"a.`{name}` = b.`{name}`" for name in (*extra_keys, *on)],
            ]
        )
        return a.alias("a").join(b.alias("b"), F.expr(condition))

    if left.few:
        return join_cells(F.broadcast(left_cells), right_cells)
    if right.sizes.count and (left.sizes.count or 0) > max(
        _LOPSIDED * right.sizes.count, _WORTH_SIFTING
    ):
        left_cells, _ = sift(
            left_cells, right_cells, "_key", _CELLS_PER_BOX * right.sizes.count
        )
    if (right.sizes.count or 0) <= _SKEW_CHECK_THRESHOLD:
        return join_cells(left_cells, right_cells.hint("merge"))

    join_keys = ["_key", *on]
    sampled_boxes = (
        right.sample(_SAMPLE_FRACTION)
        if right.sample
        else right.rows.sample(_SAMPLE_FRACTION, seed=0)
    )
    sampled_cells = _explode_to_cells(sampled_boxes, right_levels, left_levels)
    salt_count = F.ceil(F.count("*") / (_SAMPLE_FRACTION * _BOXES_PER_SALT)).alias(
        "_salts"
    )
    skewed_keys, skewed_count = checkpoint_with_count(
        sampled_cells.groupBy(join_keys).agg(salt_count).filter("_salts > 1")
    )
    if not skewed_count:
        return join_cells(left_cells, right_cells.hint("merge"))

    def split_and_salt(cells: DataFrame, salt: Column) -> tuple[DataFrame, DataFrame]:
        skew_lookup = skewed_keys.hint(
            "broadcast" if skewed_count <= MAX_BROADCAST_ROWS else "merge"
        )
        unsalted = cells.join(skew_lookup, join_keys, "left_anti").select(
            *cells.columns, F.lit(0).cast("long").alias("_salt")
        )
        salted = cells.join(skew_lookup, join_keys).select(
            *cells.columns, salt.alias("_salt")
        )
        # An explicit partition count stops AQE from coalescing these partitions, which are small in bytes.
        return unsalted.hint("merge"), salted.repartition(
            4 * task_count(cells.sparkSession), "_key", "_salt", *on
        )

    hashable_cols = [name for name, dtype in right_cells.dtypes if "map<" not in dtype]
    left_unsalted, left_salted = split_and_salt(
        left_cells, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    right_unsalted, right_salted = split_and_salt(
        right_cells, F.pmod(F.xxhash64(*hashable_cols), "_salts")
    )
    return join_cells(left_unsalted, right_unsalted).union(
        join_cells(left_salted, right_salted.hint("merge"), "_salt")
    )


def z_order(x: Column, y: Column, cell_size: float | Column) -> Column:
    """Return a Z-order (Morton) sort key, which keeps nearby cells together by interleaving their index bits."""

    def spread_bits(coordinate: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero between adjacent bits.
        bits = F.pmod(F.floor(coordinate / cell_size) + (1 << 30), 1 << 31)
        return F.conv(F.bin(bits), 4, 10).cast("long")

    return spread_bits(x) + 2 * spread_bits(y)


def _select_grid_levels(stats: BoxSizeStats, finest_level: int) -> list[int]:
    """Select the grid levels for the given box sizes. A level is the base-2 exponent of its cell size."""
    levels = [finest_level]
    present_sizes = [
        size
        for bit, size in enumerate(_SIZE_EXPONENTS)
        if (stats.present or 0) >> bit & 1
    ]
    for size in reversed(
        present_sizes if stats.largest is None else [*present_sizes, stats.largest]
    ):
        required_level = size - _BOX_TO_CELL_FACTOR
        if required_level > finest_level and not any(
            level < required_level + _GRID_STEP for level in levels[1:]
        ):
            levels.append(required_level)
    return sorted(levels)


def _explode_to_cells(
    boxes: DataFrame, own_levels: list[int], other_levels: list[int]
) -> DataFrame:
    """Explode each box to one row per intersecting cell, on its own grid and the other side's coarser grids."""
    own_cell_size = f"{2.0 ** own_levels[-1]}d"
    for level in reversed(own_levels[:-1]):
        own_cell_size = f"IF(greatest(xmax - xmin, ymax - ymin) > {2.0 ** (level + _BOX_TO_CELL_FACTOR)}d, {own_cell_size}, {2.0**level}d)"
    other_cell_sizes = ", ".join(f"{2.0**level}d" for level in other_levels)
    all_cell_sizes = ", ".join(
        f"{2.0**level}d" for level in sorted({*own_levels, *other_levels})
    )
    return (
        boxes.selectExpr(
            "*",
            f"{own_cell_size} AS _own_cell",
            f"explode(array({all_cell_sizes})) AS _cell",
        )
        .filter(
            f"_cell = _own_cell OR _cell > _own_cell AND _cell IN ({other_cell_sizes})"
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(xmin / _cell), floor(xmax / _cell))) AS _column",
        )
        .selectExpr(
            "*", "explode(sequence(floor(ymin / _cell), floor(ymax / _cell))) AS _row"
        )
        .selectExpr(
            "*",
            "xxhash64(_cell, _column, _row) AS _key",
            "_cell = _own_cell AS _on_own_grid",
            "_column = floor(xmin / _cell) AS _first_column",
            "_row = floor(ymin / _cell) AS _first_row",
        )
    )
