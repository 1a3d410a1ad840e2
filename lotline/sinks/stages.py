"""Spatially partitioned stage tables that support bounding box queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.columns import compute_once
from lotline.operators.grid import z_order
from lotline.sinks.layouts import CELL_SIDE, CellLayout
from lotline.sinks.store import OutputExistsError, Store

_Z_ORDER_STEPS = 512


def save_stage(
    store: Store,
    name: str,
    features: DataFrame,
    cell_size: float = CELL_SIDE,
    force: bool = False,
) -> None:
    """Save features with their bounding boxes, partitioned into grid cells of side length ``cell_size``.

    Rows are Z-ordered within each cell, so each Parquet row group and page also covers a compact area.
    """
    if name in store and not force:
        raise OutputExistsError(
            f"{store.root.uri} already holds the stage {name!r}; use force to replace it"
        )
    with_bbox = features.select(
        "*", compute_once(**G.bounding_box(G.vertices(F.col("geom"))))
    )
    partitioned = CellLayout(cell_size).of(
        with_bbox, z_order(F.col("xmin"), F.col("ymin"), cell_size / _Z_ORDER_STEPS)
    )
    store.commit({name: partitioned}, notes={f"cell_side/{name}": cell_size})


def stage_extent(store: Store, name: str) -> tuple[float, float, float, float] | None:
    """Return the bounding box of all features in a stage, or None if it has no vertices."""
    extent = (
        store.read(name)
        .agg(F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax"))
        .first()
    )
    return None if extent[0] is None else tuple(extent)


def read_window(
    store: Store, name: str, xmin: float, ymin: float, xmax: float, ymax: float
) -> DataFrame:
    """Read a stage's features whose bounding box intersects the window. Partitions are pruned before listing."""
    window = store.spark.range(1).withColumns(
        {
            col_name: F.lit(float(bound))
            for col_name, bound in zip(G.BBOX_COLUMNS, (xmin, ymin, xmax, ymax))
        }
    )
    candidates = store.read(
        name, partitions=CellLayout(store.notes[f"cell_side/{name}"]).near(window)
    )
    return candidates.filter(
        (F.col("xmin") <= xmax)
        & (F.col("xmax") >= xmin)
        & (F.col("ymin") <= ymax)
        & (F.col("ymax") >= ymin)
    )
