"""Operations on an existing map graph: loading it from flat tables, merging nodes and checking references."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.components import propagate_labels
from lotline.operators.elements import (
    ELEMENT_SCHEMA,
    NODE,
    RELATION,
    WAY,
    collect_members,
    drop_consecutive_duplicate_refs,
    to_fixed_point,
    empty_members,
    filter_by_kind,
    explode_references,
)
from lotline.operators.skew import lookup, with_group_aggregates
from lotline.runtime import checkpoint

_KEY = ["id", "kind"]

# Coordinate precision of the map, in decimal places of a degree.
_MAP_DIGITS = 7


def deduplicate_elements(elements: DataFrame) -> DataFrame:
    """Deduplicate a flat ``map_elements`` table and return ``kind``, ``id``, ``lon``, ``lat`` and ``tags``."""
    deduplicated = elements.dropDuplicates(["element_id", "kind"])
    return deduplicated.selectExpr(
        "kind", "element_id AS id", "lon", "lat", "map_from_entries(tags) AS tags"
    )


def deduplicate_references(members: DataFrame) -> DataFrame:
    """Deduplicate a flat ``map_members`` table and return it in the format of ``elements.explode_references``."""
    member_exprs = [
        "member_kind AS kind",
        "member_id AS id",
        "coalesce(member_role, '') AS role",
    ]
    return members.selectExpr(
        "parent_id", "parent_kind", "seq_no", *member_exprs
    ).distinct()


def to_graph(elements: DataFrame, refs: DataFrame) -> DataFrame:
    """Combine deduplicated elements and references into a graph table, ignoring references from missing parents."""
    members = _aggregate_by_parent(refs, collect_members())
    columns = {"scope": F.lit(""), "members": F.coalesce("members", empty_members())}
    graph = elements.join(members, _KEY, "left").withColumns(columns)
    return graph.select(
        "scope",
        *ELEMENT_SCHEMA,
        *[name for name in elements.columns if name not in ELEMENT_SCHEMA],
    )


def merge_nodes(
    elements: DataFrame, refs: DataFrame, digits: int = 9
) -> tuple[DataFrame, DataFrame]:
    """Merge nodes whose coordinates are equal at ``digits`` decimals into the one with the lowest id.

    That node takes the tags of the tagged node with the highest id, and all references are remapped to it.
    Return the graph, with the number of nodes ``merged`` into each element, and a mapping from ``old_id``
    to ``new_id`` for the removed nodes.
    """
    is_located_node = (
        (F.col("kind") == NODE) & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    )
    nodes = elements.filter(is_located_node).withColumns(
        {"x": to_fixed_point("lon", digits), "y": to_fixed_point("lat", digits)}
    )
    last_tags = F.max_by("tags", F.when(F.size("tags") > 0, F.col("id")))
    aggregates = {
        "new_id": F.min("id"),
        "merged": F.count("*") - 1,
        "new_tags": last_tags,
    }
    nodes = checkpoint(with_group_aggregates(nodes, ["x", "y"], ["id"], **aggregates))

    id_mapping = nodes.filter(F.col("id") != F.col("new_id")).select(*_KEY, "new_id")
    canonical_nodes = nodes.filter(F.col("id") == F.col("new_id")).withColumn(
        "tags", F.coalesce("new_tags", "tags")
    )
    other_elements = elements.filter(~is_located_node).withColumn(
        "merged", F.lit(0).cast("long")
    )
    remapped_refs = refs.join(id_mapping, _KEY, "left").withColumn(
        "id", F.coalesce("new_id", "id")
    )
    graph = to_graph(
        other_elements.union(canonical_nodes.select(other_elements.columns)),
        remapped_refs,
    )
    return drop_consecutive_duplicate_refs(graph), id_mapping.selectExpr(
        "id AS old_id", "new_id"
    )


def check_references(elements: DataFrame, refs: DataFrame) -> DataFrame:
    """Return each way and relation with its ``members`` and ``missing`` counts and a ``complete`` flag.

    An element is complete if it has no dangling references, either direct or transitive.
    """
    existing_keys = elements.select(*_KEY, F.lit(True).alias("present"))
    counts = [
        F.count("*").alias("members"),
        F.count_if(F.col("present").isNull()).alias("missing"),
    ]
    parents = existing_keys.filter(F.col("kind") != NODE).join(
        _aggregate_by_parent(lookup(refs, existing_keys, _KEY), *counts), _KEY, "left"
    )
    parents = checkpoint(parents.drop("present").fillna(0))

    incomplete_parents = parents.filter(F.col("missing") > 0)
    relation_refs = refs.filter(F.col("parent_kind") == RELATION)
    incomplete_way_parents = relation_refs.join(
        filter_by_kind(incomplete_parents, WAY), _KEY, "left_semi"
    ).select("parent_id")
    seeds = (
        incomplete_way_parents.union(
            filter_by_kind(incomplete_parents, RELATION).select("id")
        )
        .distinct()
        .selectExpr("parent_id AS node", "false AS label")
    )
    child_to_parent_edges = filter_by_kind(relation_refs, RELATION).selectExpr(
        "id AS src", "parent_id AS dst"
    )
    incomplete_relations = propagate_labels(seeds, child_to_parent_edges).selectExpr(
        "node AS id", f"'{RELATION}' AS kind", "label"
    )
    return (
        parents.join(incomplete_relations, _KEY, "left")
        .withColumn("complete", F.coalesce("label", F.col("missing") == 0))
        .drop("label")
    )


def with_dependencies(graph: DataFrame, requested_keys: DataFrame) -> DataFrame:
    """Return the elements requested by ``kind`` and ``id``, plus their transitive dependencies in the graph."""

    def get_member_keys(kind: str, keys: DataFrame) -> DataFrame:
        return explode_references(
            filter_by_kind(graph, kind).join(keys, _KEY, "left_semi")
        ).select(_KEY)

    parent_to_child_edges = filter_by_kind(
        explode_references(filter_by_kind(graph, RELATION)), RELATION
    ).selectExpr("parent_id AS src", "id AS dst")
    reachable = propagate_labels(
        filter_by_kind(requested_keys, RELATION).selectExpr(
            "id AS node", "kind AS label"
        ),
        parent_to_child_edges,
    )
    keys = requested_keys.select(_KEY).union(reachable)
    for kind in (RELATION, WAY):
        keys = checkpoint(keys.union(get_member_keys(kind, keys)).distinct())
    return graph.join(keys, _KEY, "left_semi")


def build_tile_extracts(graph: DataFrame, tile_size: float) -> DataFrame:
    """Build an extract for each square tile (``tile_x``, ``tile_y``) that has a node. ``tile_size`` is in degrees.

    A tile's nodes, the ways that use them, and relations with a selected member at any depth are marked ``selected``.
    To keep geometries complete, it also includes the ways of selected multipolygons and the nodes of all its ways.
    """
    fixed_point_size = round(tile_size * 10**_MAP_DIGITS)
    if fixed_point_size < 1:
        raise ValueError(
            f"the side of a tile must be at least 1e-{_MAP_DIGITS} degrees"
        )

    def get_tile_index(axis: str) -> Column:
        return F.floor(to_fixed_point(axis, _MAP_DIGITS) / fixed_point_size)

    def assign_tiles_to_parents(kind: str, member_tiles: DataFrame) -> DataFrame:
        matched_refs = explode_references(filter_by_kind(graph, kind)).join(
            member_tiles, _KEY
        )
        return checkpoint(
            matched_refs.selectExpr(
                "parent_id AS id", "parent_kind AS kind", "tile"
            ).distinct()
        )

    def assign_tiles_to_members(
        kind: str, parents: DataFrame, parent_tiles: DataFrame
    ) -> DataFrame:
        return (
            filter_by_kind(
                explode_references(parents.join(parent_tiles, _KEY), "tile"), kind
            )
            .select(*_KEY, "tile")
            .distinct()
        )

    tile = F.concat_ws(" ", get_tile_index("lon"), get_tile_index("lat")).alias("tile")
    nodes = (
        filter_by_kind(graph, NODE).dropna(subset=["lon", "lat"]).select(*_KEY, tile)
    )
    ways = assign_tiles_to_parents(WAY, nodes)
    child_to_parent_edges = filter_by_kind(
        explode_references(filter_by_kind(graph, RELATION)), RELATION
    ).selectExpr("id AS src", "parent_id AS dst")
    reachable = propagate_labels(
        assign_tiles_to_parents(RELATION, nodes.union(ways)).selectExpr(
            "id AS node", "tile AS label"
        ),
        child_to_parent_edges,
    )
    relations = reachable.selectExpr(
        "node AS id", f"'{RELATION}' AS kind", "label AS tile"
    )

    multipolygons = filter_by_kind(graph, RELATION).filter(
        F.try_element_at("tags", F.lit("type")) == "multipolygon"
    )
    multipolygon_ways = assign_tiles_to_members(WAY, multipolygons, relations)
    dependencies = multipolygon_ways.union(
        assign_tiles_to_members(
            NODE, filter_by_kind(graph, WAY), ways.union(multipolygon_ways).distinct()
        )
    )
    tile_assignments = (
        nodes.union(ways)
        .union(relations)
        .withColumn("selected", F.lit(True))
        .union(dependencies.select("*", F.lit(False)))
    )
    tile_elements = tile_assignments.groupBy(*_KEY, "tile").agg(
        F.bool_or("selected").alias("selected")
    )
    index_cols = {
        name: F.split("tile", " ")[i].cast("long")
        for i, name in enumerate(("tile_x", "tile_y"))
    }
    return lookup(
        tile_elements.withColumns(index_cols).drop("tile"), graph, _KEY, "inner"
    )


def _aggregate_by_parent(refs: DataFrame, *aggregates) -> DataFrame:
    return (
        refs.groupBy("parent_id", "parent_kind")
        .agg(*aggregates)
        .withColumnsRenamed({"parent_id": "id", "parent_kind": "kind"})
    )
