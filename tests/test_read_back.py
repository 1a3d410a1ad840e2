"""Tests for reading multiple OSM XML documents into a single graph."""

from lotline.sinks.osm_xml import read_graph
from tests.support.compare import collect_rows
from tests.support.shapes import make_df


def test_read_graph_deduplicates_elements_with_single_sort(spark, tmp_path, capsys):
    documents = []
    for node_id in (-2, -3):
        path = tmp_path / f"part{node_id}.osm"
        size = path.write_text(
            f'<osm><node id="-1" lon="1" lat="1"/><node id="{node_id}" lon="2" lat="2"/></osm>'
        )
        documents.append(("", path.as_uri(), size))
    graph_df = read_graph(
        make_df(spark, "scope string, uri string, size long", documents)
    )
    graph_df.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    assert sorted(collect_rows(graph_df.select("id", "lon", "copies"))) == [
        (-3, 2, 1),
        (-2, 2, 1),
        (-1, 1, 2),
    ]
