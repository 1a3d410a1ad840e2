"""Tests that node merging shuffles only nodes that could coincide with another node."""

from lotline.functions.geometry import GEOMETRY_TYPE
from lotline.operators import graph
from tests.support.compare import collect_rows
from tests.support.shapes import make_df, geometry, line, point


def test_only_nodes_near_points_or_on_cell_boundaries_are_merge_candidates(
    spark, monkeypatch
):
    original_merge = graph._merged_nodes
    candidate_scopes = []

    def merge_spy(nodes, options):
        candidate_scopes.extend(
            scope for (scope,) in collect_rows(nodes.select("scope"))
        )
        return original_merge(nodes, options)

    monkeypatch.setattr(graph, "_merged_nodes", merge_spy)
    shapes = [
        ("lone", line((1, 1), (2, 2))),
        ("mixed", line((1, 1), (2, 2))),
        ("mixed", point(2, 2)),
        ("rim", line((1, 1), (-3.0000000499, 1))),
        ("rim", line((-3.0000000501, 1), (2, 2))),
    ]
    rows = [
        (scope, gid, [("name", "x")], geom) for gid, (scope, geom) in enumerate(shapes)
    ]
    features = make_df(
        spark,
        f"scope string, gid long, tags map<string,string>, geom {GEOMETRY_TYPE}",
        rows,
    )
    elements = graph.build_graph(features, ["gid"]).elements
    actual = {
        row[0]: row[1:]
        for row in collect_rows(elements.selectExpr("id", "members.ref", "size(tags)"))
    }
    expected_tagged = {
        -1: ([-2, -3], 1),
        -4: ([-5, -6], 1),
        -6: ([], 1),
        -8: ([-9, -10], 1),
        -11: ([-10, -13], 1),
    }
    assert actual == expected_tagged | dict.fromkeys(
        [-2, -3, -5, -9, -10, -13], ([], 0)
    )
    assert sorted(candidate_scopes) == ["mixed"] * 3 + ["rim"] * 2


def build_graph_from_shapes(spark, shapes: list[tuple]) -> graph.Graph:
    """Build a graph from ``(scope, gid, geom)`` tuples, using each gid as the feature's name tag."""
    rows = [(scope, gid, [("name", str(gid))], geom) for scope, gid, geom in shapes]
    features = make_df(
        spark,
        f"scope string, gid long, tags map<string,string>, geom {GEOMETRY_TYPE}",
        rows,
    )
    return graph.build_graph(features, ["gid"])


def test_overwritten_tag_lookup_does_not_shuffle_points_with_unique_coordinates(
    spark, monkeypatch
):
    original_lookup = graph.lookup
    input_row_counts = []

    def lookup_spy(points, *args):
        input_row_counts.append(points.count())
        return original_lookup(points, *args)

    monkeypatch.setattr(graph, "lookup", lookup_spy)
    result = build_graph_from_shapes(
        spark, [("", gid, point(gid % 200, 1)) for gid in range(201)]
    )
    assert collect_rows(
        result.overwritten().select("feature.gid", "winner.gid", "id")
    ) == [(0, 200, -1)]
    assert 2 <= input_row_counts[0] < 20
    assert result.elements.count() == 200 and result.origins().count() == 201


def test_build_graph_preserves_elements_with_duplicate_ids_null_scopes_and_empty_rings(
    spark,
):
    empty_point = geometry("Point", [("Point", [[]])])
    multipoint = geometry("MultiPoint", [("Point", [[(5, 5)]]), ("Point", [[(6, 6)]])])
    shapes = [
        (None, 1, point(5, 5)),
        (None, 2, point(5, 5)),
        (None, 3, line((1, 1), (2, 2))),
    ]
    shapes += [("a", 4, line((1, 1), (2, 2)))] * 2 + [
        ("a", 5, line()),
        ("a", 6, empty_point),
        ("a", 7, empty_point),
    ]
    shapes += [("a", 8, point(5, 5)), ("a", 9, multipoint)]
    elements = build_graph_from_shapes(spark, shapes).elements.selectExpr(
        "id", "kind", "lon", "members.ref", "get(map_values(tags), 0)"
    )
    assert sorted(collect_rows(elements), reverse=True) == [
        (-1, "node", 5, [], "2"),
        (-4, "node", 1, [], None),
        (-5, "node", 2, [], None),
        (-6, "way", None, [-8, -9], "4"),
        (-7, "way", None, [-8, -9], "4"),
        (-8, "node", 1, [], None),
        (-9, "node", 2, [], None),
        (-11, "node", None, [], "7"),
        (-13, "node", 5, [], "8"),
        (-14, "relation", None, [-13, -16], "9"),
        (-16, "node", 6, [], None),
    ]
