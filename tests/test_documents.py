"""Tests that elements referenced only within their own document are assigned to it without a join."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotline.operators import skew
from lotline.operators.elements import MEMBERS_TYPE
from lotline.operators.graph import Graph
from lotline.sinks import osm_xml
from tests.support.compare import collect_rows
from tests.support.shapes import make_df

PER_DOCUMENT = 100


@pytest.fixture(scope="module")
def elements(spark):
    """Create elements for three documents, with null keys, a duplicate node, an empty way and a dangling reference."""
    members = {
        ("way", -99): [("node", -98), ("node", -101), ("node", -999), ("node", None)],
        ("way", -199): [("node", -98), ("node", -102)],
        ("way", -200): [],
        ("relation", -299): [("way", -199), ("node", -1)],
    }
    rows = [
        ("a", 0, *key, [(*ref, "") for ref in refs]) for key, refs in members.items()
    ]
    rows += [
        ("a", 0, "node", -n, []) for n in (98, *range(1, 99), *range(101, 199))
    ] + [("a", 0, "node", None, [])]
    rows += [
        (None, 0, "node", -98, []),
        ("b", -300, "node", -301, []),
        ("b", -300, "way", -401, [("node", -301, "")]),
    ]
    return make_df(
        spark,
        f"scope string, start_id long, kind string, id long, members {MEMBERS_TYPE}",
        rows,
    )


@pytest.mark.parametrize(("words", "bits", "most_joined"), [(1000, 3, 15), (1, 1, 300)])
def test_only_elements_referenced_across_documents_are_joined(
    elements, monkeypatch, words, bits, most_joined
):
    def sift_spy(df, *args):
        candidates_df, remaining_df = skew.sift(df, *args)
        joined_counts.append(candidates_df.count())
        return candidates_df, remaining_df

    joined_counts = []
    monkeypatch.setattr(skew, "_MAX_SIEVE_WORDS", words)
    monkeypatch.setattr(skew, "_BITS_PER_KEY", bits)
    monkeypatch.setattr(osm_xml, "sift", sift_spy)
    graph = Graph(elements, elements.limit(0), 401, elements, elements, 0)
    assigned_df = osm_xml.assign_documents_in_creation_order(
        graph, F.col("start_id"), PER_DOCUMENT
    )
    actual = Counter(collect_rows(assigned_df.select("scope", "id", "document")))

    reassigned = {
        ("a", -1): [2],
        ("a", -98): [0, 2],
        ("a", -101): [0],
        ("a", -102): [2],
        ("a", -199): [2],
        ("b", -301): [1],
    }
    expected = Counter(
        (scope, osm_id, document)
        for scope, start_id, osm_id in collect_rows(
            elements.select("scope", "start_id", "id")
        )
        for document in reassigned.get(
            (scope, osm_id), [osm_id and (start_id - osm_id - 1) // PER_DOCUMENT]
        )
    )
    assert actual == expected
    assert 0 < max(joined_counts) <= most_joined
