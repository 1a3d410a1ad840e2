"""Tests for graph assembly, node merging and referential integrity on small maps with each kind of defect."""

from pyspark.sql import functions as F
from lotline.functions.text import tags_as_text
from lotline.operators.elements import members_as_text
from lotline.operators.map_graph import (
    check_references,
    deduplicate_elements,
    deduplicate_references,
    merge_nodes,
)
from tests.support.compare import assert_same_rows
from tests.support.shapes import make_df


def make_flat_tables(spark, elements):
    """Build element and member DataFrames from ``(kind, id, position, members, tags)`` tuples.

    Every row is supplied twice to exercise deduplication.
    """
    element_rows = [
        (osm_id, kind, *(position or (None, None)), list(tags.items()))
        for kind, osm_id, position, _, tags in elements
    ]
    member_rows = [
        (e[1], e[0], index, ref, kind, None)
        for e in elements
        for index, (kind, ref) in enumerate(e[3])
    ]
    return (
        deduplicate_elements(make_df(spark, "map_elements", element_rows * 2)),
        deduplicate_references(
            make_df(
                spark,
                "map_members",
                member_rows * 2 + [(77, "relation", 0, 99, "way", "")],
            )
        ),
    )


def way(way_id, *node_ids, **tags):
    return "way", way_id, None, [("node", node_id) for node_id in node_ids], tags


def relation(relation_id, *members, **tags):
    return (
        "relation",
        relation_id,
        None,
        [("way", m) if isinstance(m, int) else m for m in members],
        tags,
    )


def test_merge_nodes_merges_coincident_nodes_and_remaps_references(spark):
    nodes = [
        ("node", 1, (1.0, 2.0), [], {"a": "first"}),
        ("node", 2, (1.0000000004, 2.0), [], {"b": "last with tags"}),
        ("node", 3, (1.0, 2.0), [], {}),
        ("node", 4, None, [], {}),
        ("node", 5, None, [], {}),
    ]
    graph_df, id_mapping_df = merge_nodes(
        *make_flat_tables(
            spark,
            [*nodes, way(3, 3, 2, 9, 9, 1), relation(1, ("node", 2), ("node", 3), 3)],
        )
    )
    assert_same_rows(id_mapping_df, [(2, 1), (3, 1)])
    assert_same_rows(
        graph_df.select(
            "kind", "id", "merged", members_as_text(), tags_as_text(F.col("tags"))
        ),
        [
            ("node", 1, 2, "", "b=last with tags"),
            ("node", 4, 0, "", ""),
            ("node", 5, 0, "", ""),
            ("way", 3, 0, "node:1:|node:9:|node:1:", ""),
            ("relation", 1, 0, "node:1:|node:1:|way:3:", ""),
        ],
    )


def test_check_references_propagates_incompleteness_transitively_and_allows_cycles(
    spark,
):
    chain = [relation(n, ("relation", n + 1)) for n in range(100, 400)] + [
        relation(400, 2)
    ]
    cycle = [relation(1, ("relation", 2), 1), relation(2, ("relation", 1)), relation(3)]
    result = check_references(
        *make_flat_tables(
            spark,
            [("node", 1, None, [], {}), way(1, 1, 1), way(2, 1, 2), *chain, *cycle],
        )
    )
    assert_same_rows(
        result.filter("complete").select("kind", "id"),
        [("way", 1), *[("relation", n) for n in (1, 2, 3)]],
    )
    assert_same_rows(
        result.filter("missing > 0").select("kind", "id", "members", "missing"),
        [("way", 2, 2, 1)],
    )
