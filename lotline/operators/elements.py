"""The map graph as one table of nodes, ways and relations.

An element's composite key is ``scope``, ``kind`` and ``id``. Scopes are independent graphs that
share a table, such as the datasets of one import; a standalone graph has the scope ''. A way's members
are its nodes, with an empty role.
"""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import TAGS_TYPE
from lotline.runtime import checkpoint, run_concurrently

NODE, WAY, RELATION = KINDS = ["node", "way", "relation"]

MEMBERS_TYPE = "array<struct<kind:string,ref:bigint,role:string>>"
ELEMENT_SCHEMA = {
    "kind": "string",
    "id": "bigint",
    "lon": "double",
    "lat": "double",
    "members": MEMBERS_TYPE,
    "tags": TAGS_TYPE,
}
ELEMENT_KEY = ["id", "kind", "scope"]


def filter_by_kind(graph: DataFrame, kind: str) -> DataFrame:
    """Return the elements of one kind: nodes, ways or relations."""
    return graph.filter(F.col("kind") == kind)


def split_by_kind(graph: DataFrame) -> dict[str, DataFrame]:
    """Split a graph into ``nodes``, ``ways`` and ``relations``, dropping the columns that each kind does not use."""
    return {
        f"{kind}s": filter_by_kind(graph, kind).drop(
            *(["members"] if kind == NODE else ["lon", "lat"])
        )
        for kind in KINDS
    }


def checkpoint_by_kind(graph: DataFrame) -> DataFrame:
    """Checkpoint nodes, ways and relations separately, so that reading one kind does not scan the others."""
    checkpoints = run_concurrently(
        graph.sparkSession,
        [
            partial(checkpoint, filter_by_kind(graph, kind).drop("kind"))
            for kind in KINDS
        ],
    )
    labelled = [
        df.withColumn("kind", F.lit(kind)).select(graph.columns)
        for kind, df in zip(KINDS, checkpoints)
    ]
    return reduce(DataFrame.union, labelled)


def kind_counts() -> list[Column]:
    """Return aggregate expressions that count ``nodes``, ``ways`` and ``relations``."""
    return [F.count_if(F.col("kind") == kind).alias(f"{kind}s") for kind in KINDS]


def explode_references(graph: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per member: its key and ``role``, with ``parent_kind``, ``parent_id`` and ``seq_no``."""
    members = graph.selectExpr(
        "scope",
        "kind AS parent_kind",
        "id AS parent_id",
        *passthrough_cols,
        "posexplode(members) AS (seq_no, _m)",
    )
    return members.selectExpr(
        "* EXCEPT (_m)", "_m.kind AS kind", "_m.ref AS id", "_m.role AS role"
    )


def collect_members() -> Column:
    """Return an aggregate expression that rebuilds a parent's ``members`` from its ``explode_references`` rows."""
    return F.expr(
        "sort_array(collect_list(struct(seq_no, struct(kind, id AS ref, role) AS member))).member AS members"
    )


def empty_members() -> Column:
    """Return an empty array of members."""
    return F.array().cast(MEMBERS_TYPE)


def drop_consecutive_duplicate_refs(graph: DataFrame) -> DataFrame:
    """Drop consecutive duplicate node references from ways. Other duplicates are kept, so rings stay closed."""
    deduplicate_sql = (
        "filter(members, (member, i) -> i = 0 OR member != members[i - 1])"
    )
    return graph.withColumn(
        "members", F.expr(f"IF(kind = '{WAY}', {deduplicate_sql}, members)")
    )


def is_building_or_address() -> Column:
    """Return whether an element has a building tag or any address tag."""
    return F.expr(
        "exists(map_keys(tags), key -> key = 'building' OR startswith(key, 'addr:'))"
    )


def with_bounds(graph: DataFrame, nesting: int = 1) -> DataFrame:
    """Add the ``west``, ``south``, ``east`` and ``north`` bounds of each element's nodes, up to ``nesting`` relations deep."""
    agg_by_side = {"west": F.min, "south": F.min, "east": F.max, "north": F.max}
    bound_cols = list(agg_by_side)
    coord_cols = ["lon", "lat"] * 2

    def propagate_to_parents(
        refs: DataFrame, children: DataFrame, *columns: str
    ) -> DataFrame:
        joined = refs.join(children, ELEMENT_KEY)
        return joined.selectExpr(
            "parent_id AS id", "parent_kind AS kind", "scope", *columns
        )

    def aggregate_bounds(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.groupBy(ELEMENT_KEY).agg(
            *[
                agg_by_side[side](name).alias(side)
                for side, name in zip(bound_cols, columns)
            ]
        )

    # Nodes make up most of a graph, so join them only once for both ways and relations.
    nodes = filter_by_kind(graph, NODE)
    parents = graph.filter(F.col("kind").isin(WAY, RELATION))
    positions = propagate_to_parents(
        filter_by_kind(explode_references(parents), NODE), nodes, "lon", "lat"
    )
    direct_bounds = checkpoint(
        aggregate_bounds(positions.repartition(*ELEMENT_KEY), coord_cols)
    )
    nested_refs = explode_references(filter_by_kind(graph, RELATION)).filter(
        F.col("kind") != NODE
    )
    bounds = way_bounds = filter_by_kind(direct_bounds, WAY)
    for _ in range(nesting):
        bounds = way_bounds.union(
            aggregate_bounds(
                filter_by_kind(direct_bounds, RELATION).union(
                    propagate_to_parents(nested_refs, bounds, *bound_cols)
                ),
                bound_cols,
            )
        )
    return parents.join(bounds, ELEMENT_KEY).unionByName(
        nodes.withColumns(dict(zip(bound_cols, map(F.col, coord_cols))))
    )


def drop_unreferenced(graph: DataFrame, condition: Column) -> DataFrame:
    """Drop the elements that match ``condition`` and are not referenced by any element."""
    referenced = explode_references(graph).select(ELEMENT_KEY).distinct()
    return graph.filter(~condition).unionByName(
        graph.filter(condition).join(referenced, ELEMENT_KEY, "left_semi")
    )


def members_as_text() -> Column:
    """Format the members in order as ``kind:id:role``, separated by '|'."""
    return F.expr(
        "array_join(transform(members, member -> concat_ws(':', member.kind, member.ref, member.role)), '|')"
    )


def tag_columns(names: Iterable[str], prefix: str = "") -> list[Column]:
    """Extract each ``<prefix><name>`` tag as a column called ``name``, null where the tag is missing."""
    return [
        F.try_element_at("tags", F.lit(prefix + name)).alias(name) for name in names
    ]


def to_fixed_point(column: str, digits: int) -> Column:
    """Scale a numeric column by ``10 ** digits`` and round to an integer, with halves rounded away from zero."""
    return F.expr(
        f"floor(abs({column} * 1e{digits}d) + 0.5d) * IF({column} < 0, -1, 1)"
    )
