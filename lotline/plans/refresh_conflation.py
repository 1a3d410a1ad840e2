"""Incrementally update the five stored conflation datasets from address edits.

The datasets and their inputs are partitioned by grid cell, and the raw addresses by gid. A merge can
therefore find and rewrite the rows affected by an edit without reading unrelated partitions.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.columns import compute_once, first_matching_label
from lotline.functions.projection import STATE_PLANE
from lotline.functions.tags import ADDRESS_FIELDS
from lotline.operators.conflation import (
    ADDRESS_DATASETS,
    Conflation,
    flatten_points,
    validate_inputs,
    filter_importable_addresses,
    project_address_points,
    split_datasets,
)
from lotline.operators.edits import get_upserts
from lotline.operators.shapes import join_shape_attributes
from lotline.operators.skew import sparse_lookup
from lotline.operators.spatial_join import points_in_shapes
from lotline.plans.edited_table import (
    commit_refresh,
    read_current_rows,
    unapplied_edits,
)
from lotline.runtime import checkpoint, checkpoint_with_count, run_concurrently
from lotline.sinks.layouts import CellLayout, KeyRangeLayout
from lotline.sinks.store import Revision, Store

_MEMBER_KEY = ["gid", "dataset"]
_ADDRESS_COLUMNS = ["gid", *ADDRESS_FIELDS, "geom"]


def init_conflation_store(
    footprints: DataFrame,
    addresses: DataFrame,
    mapped: DataFrame,
    output: str,
    srid: int = STATE_PLANE,
    force: bool = False,
    cells: CellLayout = CellLayout(),
    keys: KeyRangeLayout = KeyRangeLayout(),
) -> Store:
    """Store the five datasets along with the inputs that ``merge_address_edits`` needs to update them."""
    store = Store.create(footprints.sparkSession, output, force)
    validate_inputs(footprints, addresses, mapped, srid)
    conflation = Conflation.of(
        footprints,
        filter_importable_addresses(addresses).select(_ADDRESS_COLUMNS),
        mapped,
        srid,
    )
    importable = _to_stored_addresses(conflation.addresses, srid)
    inputs = {
        "kept": importable,
        "shapes": conflation.shapes,
        "existing": conflation.existing,
    }
    spatial_tables = inputs | split_datasets(checkpoint(conflation.members(footprints)))
    tables = {name: cells.of(table) for name, table in spatial_tables.items()} | {
        "base": keys.of(addresses)
    }
    return store.commit(
        tables, notes={"srid": srid, "cell_side": cells.side, "key_run": keys.run}
    )


def merge_address_edits(store: Store, edits: DataFrame) -> DataFrame:
    """Merge address edits into a stored conflation, and return the members that were added, removed or changed.

    Conflation is rerun only for the new buildings at an edited address's old or new location, along with
    the addresses inside them. Only the cells containing those rows are rewritten. The ``changes`` table
    is written in the same commit.
    """
    cells = CellLayout(store.notes["cell_side"])
    keys = KeyRangeLayout(store.notes["key_run"])
    srid = store.notes["srid"]
    key_partitions = keys.holding(edits)
    latest_edits, edit_count = unapplied_edits(store, edits, key_partitions)
    upserts = filter_importable_addresses(get_upserts(latest_edits)).select(
        _ADDRESS_COLUMNS
    )
    current = filter_importable_addresses(
        read_current_rows(store, key_partitions)
    ).select(_ADDRESS_COLUMNS)
    superseded = checkpoint(sparse_lookup(current, latest_edits, "gid", "left_semi"))
    affected_shapes, affected_addresses = _find_affected_rows(
        store, cells, upserts.union(superseded), 2 * edit_count
    )

    addresses, address_count = checkpoint_with_count(
        upserts.union(affected_addresses.join(latest_edits, "gid", "left_anti"))
    )
    cell_partitions = cells.near(
        addresses.union(superseded).select("geom").union(affected_shapes.select("geom"))
    )
    projected_boxes = (
        project_address_points(addresses, srid=srid)
        .select("x", "y", "x", "y")
        .toDF(*G.BBOX_COLUMNS)
    )
    shapes = store.read("shapes", partitions=cell_partitions)
    existing = store.read("existing", partitions=cells.near(projected_boxes))
    conflation = Conflation(
        shapes,
        flatten_points(addresses, srid),
        existing,
        srid,
        affected_shapes,
        address_count,
    )
    new_buildings = store.read("new_buildings", partitions=cell_partitions)
    buildings = checkpoint(
        join_shape_attributes(new_buildings, affected_shapes, "left_semi").drop("shape")
    )

    # An address on a shared wall may also be assigned to an unaffected building. Preserve that stored assignment.
    assigned_gids = (
        new_buildings.join(buildings, "gid", "left_anti")
        .selectExpr("address_gid AS gid")
        .dropna()
        .distinct()
    )
    excluded_members = assigned_gids.withColumn("dataset", F.lit("shared_addresses"))
    after = conflation.members(buildings).join(
        excluded_members, _MEMBER_KEY, "left_anti"
    )

    gids = addresses.select("gid").union(latest_edits.select("gid"))
    stored = store.read(*ADDRESS_DATASETS, partitions=cell_partitions)
    before = sparse_lookup(stored, gids, "gid", "left_semi").unionByName(buildings)
    before, after = run_concurrently(
        store.spark, [partial(checkpoint, before), partial(checkpoint, after)]
    )
    changes = _diff_members(before, after)
    if not edit_count:
        return changes

    old = split_datasets(before)
    new = split_datasets(after)
    revisions = {
        name: Revision("gid", old[name], new[name])
        for name in (*ADDRESS_DATASETS, "new_buildings")
    }
    revisions["kept"] = Revision(
        "gid",
        *[
            _to_stored_addresses(flatten_points(df, srid), srid)
            for df in (superseded, upserts)
        ],
    )
    return commit_refresh(
        store, latest_edits, keys, revisions, replace={"changes": changes}
    ).read("changes")


def _to_stored_addresses(points: DataFrame, srid: int) -> DataFrame:
    """Convert ``flatten_points`` output to the ``kept`` table's schema, with the same ``geom`` as the datasets."""
    return points.withColumn(
        "geom", F.coalesce("geom", G.point(F.col("x"), F.col("y"), srid))
    ).select(_ADDRESS_COLUMNS)


def _find_affected_rows(
    store: Store, cells: CellLayout, edited_addresses: DataFrame, max_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the new buildings that intersect the edited addresses, and the stored addresses in those buildings.

    ``max_count`` is an upper bound on the number of rows in ``edited_addresses``.
    """

    def join_to_shapes(
        addresses: DataFrame, candidates: DataFrame, count: int | None = None
    ) -> DataFrame:
        points = addresses.select("gid", compute_once(**G.coordinates(F.col("geom"))))
        return points_in_shapes(points, candidates.select("shape", "geom"), count=count)

    shapes = store.read("shapes", partitions=cells.near(edited_addresses)).filter(
        "NOT conflicting"
    )
    matched_keys = (
        join_to_shapes(edited_addresses, shapes, max_count).select("shape").distinct()
    )
    affected_shapes = checkpoint(
        sparse_lookup(shapes, matched_keys, "shape", "left_semi")
    )
    stored = store.read("kept", partitions=cells.near(affected_shapes))
    return affected_shapes, sparse_lookup(
        stored, join_to_shapes(stored, affected_shapes), "gid", "left_semi"
    )


def _diff_members(before: DataFrame, after: DataFrame) -> DataFrame:
    position = F.when(
        F.col("dataset").isin(ADDRESS_DATASETS), G.position(F.col("geom"))
    ).alias("place")
    state = F.struct(*ADDRESS_FIELDS, position)
    old = F.col("old")
    new = F.col("new")
    change_type = first_matching_label(
        (old.isNull(), "added"), (new.isNull(), "removed"), otherwise="changed"
    )
    return (
        before.select(*_MEMBER_KEY, state.alias("old"))
        .join(after.select(*_MEMBER_KEY, state.alias("new")), _MEMBER_KEY, "full")
        .filter(~old.eqNullSafe(new))
        .withColumns({"change": change_type, "latest": F.coalesce(new, old)})
        .select(
            "dataset", "gid", "change", *[f"latest.{name}" for name in ADDRESS_FIELDS]
        )
    )
