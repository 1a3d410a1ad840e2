"""Incrementally refresh stored clean buildings from footprint edits.

Footprints and buildings are partitioned by grid cell, and the footprint-to-block mapping by gid. This lets a merge
locate and rewrite the affected rows without reading unrelated partitions.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from lotline.functions import geometry as G
from lotline.functions.projection import STATE_PLANE
from lotline.kernels.linework import patch_blocks
from lotline.operators.cleaning import DEFAULT_TOLERANCE, clean_layer, number_faces
from lotline.operators.components import connected_components, relabel
from lotline.operators.edits import apply_edits, get_upserts
from lotline.operators.grid import Boxes, box_join
from lotline.operators.patches import solve_patches
from lotline.operators.shapes import (
    distinct_shapes,
    geometry_hash,
    join_shape_attributes,
)
from lotline.operators.skew import with_group_aggregates
from lotline.plans.edited_table import commit_refresh, unapplied_edits
from lotline.runtime import checkpoint, run_concurrently
from lotline.sinks.layouts import CellLayout, KeyRangeLayout
from lotline.sinks.store import Revision, Store

_BLOCK_COLUMNS = ["block", "extent"]
_BLOCK_SCHEMA = f"block bigint, extent struct<{', '.join(f'{side}: double' for side in G.BBOX_COLUMNS)}>"


def init_cleaning_store(
    footprints: DataFrame,
    output: str,
    tolerance: float = DEFAULT_TOLERANCE,
    srid: int = STATE_PLANE,
    force: bool = False,
    cells: CellLayout = CellLayout(),
    keys: KeyRangeLayout = KeyRangeLayout(),
) -> Store:
    """Create a store of clean ``buildings`` and raw ``footprints``, each footprint with its independent ``block``."""
    store = Store.create(footprints.sparkSession, output, force)
    steps = [
        partial(clean_layer, footprints, tolerance, srid),
        partial(_assign_blocks, footprints, tolerance),
    ]
    (faces, slivers), blocks = run_concurrently(store.spark, steps)
    buildings = number_faces(faces)
    metadata = {
        "tolerance": tolerance,
        "srid": srid,
        "last_building_id": buildings.count(),
    }
    tables = {
        "footprints": cells.of(blocks),
        "blocks": keys.of(blocks.drop("geom")),
        "buildings": cells.of(buildings),
    }
    return store.commit(
        tables | {"slivers": slivers},
        notes=metadata | {"cell_side": cells.side, "key_run": keys.run},
    )


def merge_footprint_edits(store: Store, edits: DataFrame) -> Store:
    """Merge footprint edits into stored clean buildings, committing both tables together.

    Only the blocks affected by an edit are cleaned again, and only their cell partitions are
    rewritten. Unchanged faces keep their ``building_id``, and the ids of deleted faces are never
    reused. ``slivers`` is an append-only log of the slivers discarded by each cleaning run.
    """
    cells = CellLayout(store.notes["cell_side"])
    keys = KeyRangeLayout(store.notes["key_run"])
    key_partitions = keys.holding(edits)
    pending_edits, edit_count = unapplied_edits(store, edits, key_partitions)
    if not edit_count:
        return store
    tolerance = store.notes["tolerance"]
    last_id = store.notes["last_building_id"]

    # A block is affected if one of its footprints is updated or deleted, or if an upserted shape would join it.
    nearby_footprints = store.read(
        "footprints", partitions=cells.near(get_upserts(pending_edits), 2 * tolerance)
    )
    overlaps = box_join(
        _distinct_bounding_boxes(nearby_footprints, tolerance, *_BLOCK_COLUMNS),
        _distinct_bounding_boxes(get_upserts(pending_edits), tolerance),
    )
    edited_blocks = store.read("blocks", partitions=key_partitions).join(
        pending_edits, "gid", "left_semi"
    )
    blocks = checkpoint(
        edited_blocks.select(_BLOCK_COLUMNS)
        .union(overlaps.select(_BLOCK_COLUMNS))
        .distinct()
    )
    cell_partitions = cells.near(blocks.select("extent.*"))
    footprints, buildings = (
        store.read(name, partitions=cell_partitions)
        for name in ("footprints", "buildings")
    )

    old_footprints = checkpoint(
        footprints.join(blocks, "block", "left_semi").select("gid", "geom")
    )
    new_footprints = checkpoint(apply_edits(old_footprints, pending_edits))
    steps = [
        partial(clean_layer, new_footprints, tolerance, store.notes["srid"]),
        partial(_filter_buildings_by_blocks, buildings, old_footprints),
        partial(_assign_blocks, new_footprints, tolerance),
    ]
    (new_faces, slivers), old_faces, new_blocks = run_concurrently(store.spark, steps)

    new_faces, old_faces = (
        df.withColumn("shape", geometry_hash(F.col("geom")))
        for df in (new_faces, old_faces)
    )
    added = number_faces(new_faces.join(old_faces, "shape", "left_anti"), last_id + 1)
    deleted = old_faces.join(new_faces, "shape", "left_anti")
    revisions = {
        "footprints": Revision("gid", old_footprints, new_blocks),
        "blocks": Revision("gid", old_footprints, new_blocks.drop("geom")),
        "buildings": Revision("building_id", deleted, added),
    }
    metadata = {"last_building_id": last_id + added.count()}
    return commit_refresh(
        store,
        pending_edits,
        keys,
        revisions,
        append={"slivers": slivers},
        notes=metadata,
    )


def _filter_buildings_by_blocks(buildings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the buildings derived from the footprints in ``blocks``, which must contain complete blocks.

    A bounding box join is sufficient because each face stays within the boxes of its own block.
    """
    matched_ids = box_join(
        _distinct_bounding_boxes(buildings, 0.0, "building_id"),
        _distinct_bounding_boxes(blocks, 0.0),
    ).select("building_id")
    return checkpoint(buildings.join(matched_ids, "building_id", "left_semi"))


def _distinct_bounding_boxes(
    features: DataFrame, margin: float, *extra_cols: str
) -> Boxes:
    """Return the distinct bounding boxes of features that have a geometry, expanded by ``margin``."""
    bbox = G.bounding_box(G.vertices(F.col("geom")))
    expanded = [
        (value - margin if side.endswith("min") else value + margin).alias(side)
        for side, value in bbox.items()
    ]
    return Boxes.checkpoint(
        features.filter(G.has_geometry(F.col("geom")))
        .select(*extra_cols, *expanded)
        .distinct()
    )


def _assign_blocks(footprints: DataFrame, tolerance: float) -> DataFrame:
    """Assign one ``block`` to footprints whose bounding boxes are within the tolerance, directly or transitively.

    Blocks can be cleaned independently. Bounding boxes, unlike outlines, also group an enclosed footprint with the
    one around it, such as a kiosk in a courtyard. ``extent`` is the block's bounding box. Small blocks are
    processed as patches, which need only a single shuffle.
    """
    footprints = footprints.select("gid", "geom")
    bbox = G.bounding_box(G.vertices(F.col("geom")))
    has_bbox = bbox["xmin"].isNotNull() & bbox["ymin"].isNotNull()
    schema = StructType([*footprints.schema, *DataType.fromDDL(_BLOCK_SCHEMA)])
    solver = partial(patch_blocks, margin=tolerance)
    patch_result = solve_patches(
        footprints.filter(has_bbox), solver, schema, margin=tolerance
    )
    assigned = patch_result.completed(
        partial(_assign_blocks_with_joins, tolerance=tolerance)
    )
    missing_bbox = checkpoint(
        footprints.filter(~has_bbox).withColumn("block", F.col("gid"))
    )
    return assigned.unionByName(missing_bbox, allowMissingColumns=True)


def _assign_blocks_with_joins(footprints: DataFrame, tolerance: float) -> DataFrame:
    boxes = _distinct_bounding_boxes(
        distinct_shapes(footprints), tolerance, "shape", "first_gid"
    )
    edges = (
        box_join(boxes, boxes)
        .selectExpr("a.first_gid AS src", "b.first_gid AS dst")
        .filter("src < dst")
    )
    blocks = relabel(
        boxes.rows.withColumnRenamed("first_gid", "block"),
        "block",
        connected_components(edges),
    )
    extent = F.expr(
        f"struct({', '.join(f'{side[1:]}({side}) AS {side}' for side in G.BBOX_COLUMNS)})"
    )
    shape_attributes = with_group_aggregates(
        blocks, ["block"], ["shape"], extent=extent
    ).select("shape", *_BLOCK_COLUMNS)
    assigned = join_shape_attributes(footprints, shape_attributes).withColumn(
        "block", F.coalesce("block", "gid")
    )
    return checkpoint(assigned.select("gid", "geom", *_BLOCK_COLUMNS))
