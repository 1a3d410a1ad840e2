"""Convert features to map elements (nodes, ways and relations) that share one id sequence.

Results are determined by creation order: features in the given order, then depth first within each feature,
parents before children. That order is stored as a sort key, so every step is a plain aggregation or join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.text import empty_tags, with_tag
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
)
from lotline.operators.numbering import number_rows
from lotline.operators.shapes import explode_pieces
from lotline.operators.skew import broadcast_if_small, lookup, sift
from lotline.runtime import checkpoint, checkpoint_with_count, checkpoint_with_metrics

CONFLICT_RULES = {"last": F.max_by, "first": F.min_by}

_CELL_KEY = ["cell_x", "cell_y"]
_POSITION_KEY = ["x", "y", "scope"]
_CREATION_ORDER = ["feature", "piece_no", "ring_no", "step"]

# Number of decimal digits a double can hold without loss of precision.
_EXACT_DIGITS = 15

# Elements a ring may create before its vertices: the feature's relation, a nested polygon's relation,
# and its own way or node. Within a feature, the first has relation_no -1 and the second uses its piece_no.
_HEAD_ELEMENTS_SQL = """inline(array(
    struct(-3 AS step, in_relation AND piece_no = 0 AND ring_no = 0 AS created, 'relation' AS kind,
           -1 AS relation_no, NULL AS parent_no, NULL AS role, feature_tags AS tags),
    struct(-2 AS step, nested AND ring_no = 0 AS created, 'relation' AS kind,
           piece_no AS relation_no, -1 AS parent_no, 'member' AS role, map('type', 'multipolygon') AS tags),
    struct(-1 AS step, true AS created, IF(is_point, 'node', 'way') AS kind,
           NULL AS relation_no, CASE WHEN nested THEN piece_no WHEN in_relation THEN -1 END AS parent_no,
           CASE WHEN is_collection AND NOT nested THEN 'member' WHEN ring_no = 0 THEN 'outer' ELSE 'inner' END AS role,
           IF(in_relation, NULL, feature_tags) AS tags)
))"""

_NODE_REFS_SQL = f"""transform(
    sort_array(collect_list(struct(seq_no, node_id))).node_id, ref -> struct('{NODE}' AS kind, ref AS ref, '' AS role)
) AS members"""


@dataclass(frozen=True)
class GraphOptions:
    """Options for coordinate rounding and id assignment.

    Positions are rounded to ``digits`` decimals, and way vertices that are equal at ``snap_digits`` share a node.
    Ids descend from ``start_id - 1``, or ascend from ``start_id + 1`` if ``upward`` is set. When point features
    share a position, ``on_conflict`` selects whether the node gets the tags of the 'last' or the 'first' one.
    """

    digits: int = 9
    snap_digits: int = 7
    start_id: int = 0
    upward: bool = False
    on_conflict: str = "last"

    def __post_init__(self):
        if self.on_conflict not in CONFLICT_RULES:
            raise ValueError(
                f"the conflict rule must be one of {', '.join(CONFLICT_RULES)}"
            )

    @property
    def step(self) -> int:
        return 1 if self.upward else -1


@dataclass(frozen=True)
class Graph:
    """The generated ``elements`` and their id usage. Ways and relations record their source ``feature``.

    ``last_ids`` holds each scope's ``last_id``, and ``issued`` is the number of ids assigned across all scopes.
    Both include nodes that were removed by merging.
    """

    elements: DataFrame
    last_ids: DataFrame
    issued: int
    _created: DataFrame
    _nodes: DataFrame
    _conflicts: int

    def origins(self) -> DataFrame:
        """Return each ``feature`` with its count of top-level ``elements`` and the first one's ``kind`` and ``id``."""
        top_level = self._created.filter("step < 0 AND parent_no IS NULL")
        points = _match_points_to_nodes(self._created, self._nodes).selectExpr(
            "scope", "feature", "1 AS elements", "kind", "id"
        )
        first_element_aggs = [
            F.min_by(name, "seq_no").alias(name) for name in ("kind", "id")
        ]
        non_nodes_by_feature = top_level.filter(F.col("kind") != NODE).groupBy(
            "scope", "feature"
        )
        return points.union(
            non_nodes_by_feature.agg(F.count("*").cast("int"), *first_element_aggs)
        )

    def overwritten(self) -> DataFrame:
        """Return each point ``feature`` whose tags were overwritten by another feature, the ``winner``.

        Rows include the node's ``id``, the feature's own ``tags``, and ``lost_tags``: the tags that are missing
        from the node or have a different value there.
        """
        conflicting_nodes = self._nodes.filter("contenders > 1")
        candidates, _ = _split_by_position(
            self._created, conflicting_nodes.select(_spot()), self._conflicts
        )
        overwritten_points = _match_points_to_nodes(
            candidates, conflicting_nodes
        ).filter("feature != winner")
        lost_tags_sql = "map_filter(tags, (key, value) -> NOT value <=> try_element_at(node_tags, key)) AS lost_tags"
        return overwritten_points.selectExpr(
            "scope", "feature", "winner", "id", "tags", lost_tags_sql
        )


def build_graph(
    features: DataFrame,
    order: Sequence[str],
    options: GraphOptions = GraphOptions(),
    restart_ids: bool = False,
) -> Graph:
    """Build a map graph from features with ``scope``, ``tags`` and a usable ``geom`` in degrees.

    A point becomes a node, and a line or single ring becomes a way. A polygon with several rings becomes a
    multipolygon relation, and a multipoint or collection becomes a relation of its pieces. Nodes at the same
    position are then merged into the first one, which takes the tags of one of the point features there.

    ``order`` lists the columns that sort features within a scope. Scopes never share nodes, but they
    share one id sequence unless ``restart_ids`` is set.
    """
    rings, metrics = checkpoint_with_metrics(
        _rings(features, order).withColumn("ring_id", F.monotonically_increasing_id()),
        points=F.bool_or("is_point"),
        ways=F.bool_or(~F.col("is_point")),
        relations=F.bool_or("in_relation"),
        member_points=F.count_if(F.col("is_point") & F.col("in_relation")),
    )
    # Spark prunes plan branches with a constant false filter, so point-only layers skip most of the work.
    has_ways = F.lit(bool(metrics["ways"]))
    has_relations = F.lit(bool(metrics["relations"]))
    vertices = _first_vertex_per_cell(rings.filter(has_ways), options)
    created = _build_head_elements(rings, options).unionByName(
        vertices, allowMissingColumns=True
    )
    created, id_count = number_rows(created, ["scope", *_CREATION_ORDER], "seq_no")
    if restart_ids:
        created = _renumber_per_scope(created)
    created = created.withColumn(
        "id", options.start_id + options.step * F.col("seq_no")
    )

    candidates, unique_nodes = _split_collision_candidates(
        filter_by_kind(created, NODE),
        rings,
        metrics["points"],
        metrics["ways"],
        options,
    )
    merged, conflict_count = checkpoint_with_count(
        _merged_nodes(candidates, options), "contenders > 1"
    )
    cells = merged.selectExpr("scope", "inline(cells)", "id AS node_id").union(
        unique_nodes.select("scope", "cell.*", "id")
    )
    ways = _build_ways(created.filter(has_ways), rings.filter(has_ways), cells, options)
    parents = ways.unionByName(
        _build_relations(
            created.filter(has_relations), merged, metrics["member_points"] or 0
        )
    )
    lon_lat_exprs = [
        f"{axis} / 1e{options.digits}d AS {name}"
        for axis, name in (("x", "lon"), ("y", "lat"))
    ]
    nodes = merged.unionByName(
        unique_nodes.select("x", "y", "scope", "id"), allowMissingColumns=True
    )
    nodes = nodes.selectExpr("*", f"'{NODE}' AS kind", *lon_lat_exprs).withColumn(
        "members", empty_members()
    )
    elements = nodes.unionByName(checkpoint(parents), allowMissingColumns=True)
    elements = elements.withColumn("tags", F.coalesce("tags", empty_tags())).select(
        "scope", *ELEMENT_SCHEMA, "feature"
    )
    last_ids = created.groupBy("scope").agg(F.max_by("id", "seq_no").alias("last_id"))
    return Graph(elements, last_ids, id_count, created, merged, conflict_count)


def snap_cell(vertex: str, options: GraphOptions) -> dict[str, Column]:
    """Return the snap cell key columns of a vertex. Way vertices with the same key share a node."""
    return {
        f"cell_{axis}": to_fixed_point(f"{vertex}.{axis}", options.snap_digits)
        for axis in "xy"
    }


def node_position(vertex: str, options: GraphOptions) -> dict[str, Column]:
    """Return the fixed-point ``x`` and ``y`` columns of a vertex."""
    return {axis: to_fixed_point(f"{vertex}.{axis}", options.digits) for axis in "xy"}


def _rings(features: DataFrame, order: Sequence[str]) -> DataFrame:
    """Explode features to one row per ring, line or point, with flags that determine which elements to create."""
    geom = F.col("geom")
    tags = F.coalesce("tags", empty_tags())
    is_collection = geom["kind"].isin(G.COLLECTION_KINDS)
    is_multipolygon = geom["kind"].isin(G.POLYGON_KINDS) & (F.size(G.rings(geom)) > 1)
    classified = features.select(
        "scope",
        F.struct(*order).alias("feature"),
        F.when(is_multipolygon, with_tag(tags, "type", F.lit("multipolygon")))
        .otherwise(tags)
        .alias("feature_tags"),
        is_collection.alias("is_collection"),
        (is_collection | is_multipolygon).alias("in_relation"),
        geom,
    )
    return explode_pieces(classified).selectExpr(
        "* EXCEPT (geom)",
        "geom.kind = 'Point' AS is_point",
        "is_collection AND size(geom.pieces[0].rings) > 1 AS nested",
        "posexplode(geom.pieces[0].rings) AS (ring_no, points)",
    )


def _build_head_elements(rings: DataFrame, options: GraphOptions) -> DataFrame:
    """Build the elements that precede each ring's vertices. Ways hold a ring id so sorting shuffles no geometry."""
    heads = (
        rings.selectExpr("*", _HEAD_ELEMENTS_SQL)
        .filter("created")
        .withColumns(node_position("get(points, 0)", options))
    )
    ring_id = F.when(F.col("kind") == WAY, F.col("ring_id")).alias("ring_id")
    return heads.select(
        "scope",
        *_CREATION_ORDER,
        "kind",
        "relation_no",
        "parent_no",
        "role",
        "tags",
        "x",
        "y",
        ring_id,
    )


def _first_vertex_per_cell(rings: DataFrame, options: GraphOptions) -> DataFrame:
    """Return the first way vertex in each snap cell, which becomes the cell's node."""
    vertices = rings.filter("NOT is_point").selectExpr(
        "*", "posexplode(points) AS (step, vertex)"
    )
    vertices = vertices.withColumns(
        snap_cell("vertex", options) | node_position("vertex", options)
    )
    first_vertices = vertices.groupBy(*_CELL_KEY, "scope").agg(
        F.min(F.struct(*_CREATION_ORDER, "x", "y")).alias("first")
    )
    return first_vertices.select(
        "scope",
        "first.*",
        F.lit(NODE).alias("kind"),
        F.struct(*_CELL_KEY).alias("cell"),
    )


def _renumber_per_scope(created: DataFrame) -> DataFrame:
    scope_offsets = broadcast_if_small(
        created.groupBy("scope").agg((F.min("seq_no") - 1).alias("earlier"))
    )
    return checkpoint(
        created.join(scope_offsets, "scope").withColumn(
            "seq_no", F.col("seq_no") - F.col("earlier")
        )
    )


def _split_collision_candidates(
    nodes: DataFrame,
    rings: DataFrame,
    has_points: bool,
    has_ways: bool,
    options: GraphOptions,
) -> tuple[DataFrame, DataFrame]:
    """Split nodes into those that may share a position and those whose position is guaranteed to be unique.

    Each snap cell has one node. It can only collide with a point in the same scope or, on the cell boundary,
    with the node of an adjacent cell.
    """
    if not has_ways or not 0 < options.digits - options.snap_digits < _EXACT_DIGITS:
        return nodes, nodes.limit(0)
    cell_size = 10 ** (options.digits - options.snap_digits)
    unique_conditions = [
        f"abs(abs({axis}) % {cell_size} - {cell_size // 2}) > 1 AND abs({axis}) < {10**_EXACT_DIGITS}"
        for axis in "xy"
    ]
    if has_points:
        scopes_with_points = broadcast_if_small(
            rings.filter("is_point").select("scope", "is_point").distinct()
        )
        nodes = nodes.join(scopes_with_points, "scope", "left")
        unique_conditions.append("is_point IS NULL AND scope IS NOT NULL")
    is_unique = F.expr(" AND ".join(unique_conditions)).eqNullSafe(True)
    return nodes.filter(~is_unique), nodes.filter(is_unique)


def _spot() -> Column:
    """Return a hash of the position key."""
    return F.xxhash64(*_POSITION_KEY).alias("_spot")


def _split_by_position(
    rows: DataFrame, position_hashes: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``position_hashes`` and non-matches. ``count`` estimates the hash count."""
    candidates, unmatched = sift(
        rows.select("*", _spot()), position_hashes, "_spot", count
    )
    return candidates.drop("_spot"), unmatched.drop("_spot")


def _merged_nodes(nodes: DataFrame, options: GraphOptions) -> DataFrame:
    """Deduplicate nodes by position, collecting the few snap ``cells`` that map to each. Only points supply tags.

    Positions are counted first to avoid shuffling the tags of nodes whose position is unique.
    """
    duplicate_hashes, count = checkpoint_with_count(
        nodes.groupBy(_spot()).count().filter("count > 1").select("_spot")
    )
    candidates, unique_nodes = _split_by_position(nodes, duplicate_hashes, count)
    resolve_conflict = CONFLICT_RULES[options.on_conflict]
    tag_order = F.expr("IF(tags IS NULL, NULL, seq_no)")
    merged = candidates.groupBy(_POSITION_KEY).agg(
        F.min_by("id", "seq_no").alias("id"),
        resolve_conflict("tags", tag_order).alias("tags"),
        resolve_conflict("feature", tag_order).alias("winner"),
        F.count("tags").alias("contenders"),
        F.collect_list("cell").alias("cells"),
    )
    unmerged = unique_nodes.selectExpr(
        *_POSITION_KEY,
        "id",
        "tags",
        "IF(tags IS NULL, NULL, feature) AS winner",
        "IF(tags IS NULL, 0L, 1L) AS contenders",
        "IF(cell IS NULL, array(), array(cell)) AS cells",
    )
    return merged.unionByName(unmerged)


def _match_points_to_nodes(created: DataFrame, nodes: DataFrame) -> DataFrame:
    """Inner join point features to the given merged nodes on position."""
    points = filter_by_kind(created, NODE).filter("tags IS NOT NULL").drop("id")
    return lookup(
        points,
        nodes.selectExpr(*_POSITION_KEY, "id", "winner", "tags AS node_tags"),
        _POSITION_KEY,
        "inner",
    )


def _build_ways(
    created: DataFrame, rings: DataFrame, cells: DataFrame, options: GraphOptions
) -> DataFrame:
    ways = filter_by_kind(created, WAY).select(
        "ring_id", "scope", "kind", "id", "tags", "feature"
    )
    lines = rings.filter("is_point IS NOT TRUE")
    vertices = lines.selectExpr(
        "scope", "ring_id", "posexplode(points) AS (seq_no, vertex)"
    )
    refs = vertices.withColumns(snap_cell("vertex", options)).join(
        cells, [*_CELL_KEY, "scope"]
    )
    # Repartition first: the join scatters each way, so partial aggregation would only build single-vertex lists.
    members = refs.repartition("ring_id").groupBy("ring_id").agg(F.expr(_NODE_REFS_SQL))
    return drop_consecutive_duplicate_refs(
        ways.join(members, "ring_id").drop("ring_id")
    )


def _build_relations(
    created: DataFrame, nodes: DataFrame, member_points: int
) -> DataFrame:
    keys = ["feature", "relation_no", "scope"]
    refs = created.filter(F.col("parent_no").isNotNull()).withColumn(
        "relation_no", F.col("parent_no")
    )
    points = filter_by_kind(refs, NODE).drop("id")
    candidates, _ = _split_by_position(
        nodes.select(*_POSITION_KEY, "id"), points.select(_spot()), member_points
    )
    node_refs = points.join(candidates, _POSITION_KEY)
    members = (
        refs.filter(F.col("kind") != NODE)
        .unionByName(node_refs)
        .groupBy(keys)
        .agg(collect_members())
    )
    return (
        filter_by_kind(created, RELATION)
        .select(*keys, "kind", "id", "tags")
        .join(members, keys)
        .drop("relation_no")
    )
