"""Partitioning schemes for stored tables that enable partition pruning in queries and updates.

Both layouts wrap around after a fixed number of partitions. That bounds the size of commit records and partition
lists regardless of a table's extent; distant rows that share a partition only add read overhead.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.columns import compute_once, bind_sql
from lotline.sinks.store import Partitioned

CELL_SIDE = 32_768.0

_PERIOD = 256
# A geometry is small if its width and height are at most this fraction of the cell size.
_SMALL_SHAPE_RATIO = 1 / 8
_LARGE, _NOWHERE = -1, -2


@dataclass(frozen=True)
class CellLayout:
    """Partitions rows by the square grid cell that contains the south-west corner of the ``geom`` bounding box.

    The few geometries that are large relative to a cell go in a dedicated partition that every query reads. Rows
    without a geometry go in another.
    """

    side: float = CELL_SIDE

    def of(self, features: DataFrame, *sort_columns: Column) -> Partitioned:
        """Wrap ``features`` with this layout's partitioning, ready to commit."""
        xmin, ymin = (f"array_min(points.{axis})" for axis in "xy")
        partition_expr = f"""CASE
            WHEN {xmin} IS NULL THEN {_NOWHERE}
            WHEN greatest(array_max(points.x) - {xmin}, array_max(points.y) - {ymin}) > {self._reach} THEN {_LARGE}
            ELSE {self._number(self._index(xmin), self._index(ymin))}
        END"""
        return Partitioned(
            features,
            bind_sql("points", "flatten(flatten(geom.pieces.rings))", partition_expr),
            sort_columns,
        )

    def near(self, search_areas: DataFrame, margin: float = 0.0) -> list[int]:
        """Return the partitions that may contain a geometry within ``margin`` of any input ``geom`` or bounding box."""
        if "geom" in search_areas.columns:
            search_areas = search_areas.select(
                compute_once(**G.bounding_box(G.vertices(F.col("geom"))))
            )

        def explode_cell_range(axis: str) -> str:
            first = self._index(f"{axis}min - {margin}d - {self._reach}")
            last = self._index(f"{axis}max + {margin}d")
            return f"explode_outer(sequence({first}, least({last}, {first} + {_PERIOD - 1}))) AS {axis}"

        cells = search_areas.selectExpr(
            explode_cell_range("x"), "ymin", "ymax"
        ).selectExpr("x", explode_cell_range("y"))
        return [
            _LARGE,
            *_collect_distinct(
                cells, f"coalesce({self._number('x', 'y')}, {_NOWHERE})"
            ),
        ]

    @property
    def _reach(self) -> str:
        return f"{self.side * _SMALL_SHAPE_RATIO}d"

    def _index(self, coordinate: str) -> str:
        return f"floor(({coordinate}) / {self.side}d)"

    @staticmethod
    def _number(cell_x: str, cell_y: str) -> str:
        return f"pmod({cell_x}, {_PERIOD}) * {_PERIOD} + pmod({cell_y}, {_PERIOD})"


@dataclass(frozen=True)
class KeyRangeLayout:
    """Partitions rows into ranges of ``run`` consecutive gids."""

    run: int = 1 << 20

    def of(self, df: DataFrame) -> Partitioned:
        """Wrap ``df`` with this layout's partitioning, ready to commit."""
        return Partitioned(df, self._number, (F.col("gid"),))

    def holding(self, keys: DataFrame) -> list[int]:
        """Return the partitions that may contain any gid in ``keys``."""
        return _collect_distinct(keys, self._number)

    @property
    def _number(self) -> str:
        return f"pmod(gid div {self.run:d}, {_PERIOD**2})"


def _collect_distinct(df: DataFrame, partition_expr: str) -> list[int]:
    return [value for (value,) in df.selectExpr(partition_expr).distinct().collect()]
