"""Tests for jobs that export parts of an existing map: building tag edits and tile extracts."""

import pytest

from lotline.cli import main
from lotline.sinks.store import OutputExistsError, Store
from tests.support import file_builders as build
from tests.support.compare import assert_same_rows
from tests.support.file_model import read_xml
from tests.support.projection_model import feet_to_degrees
from tests.support.shapes import near_degenerate_polygon, get_rings
from tests.support.town import address_at, lot_ring

PLACE_TAGS = {"addr:city": "Elmwick", "addr:state": "EW", "addr:country": "US"}


def node(node_id: int, lon: float | None, lat: float | None) -> tuple:
    return "node", node_id, lon, lat, [], {}


def way(way_id: int, refs: list[int], tags: dict | None = None) -> tuple:
    return "way", way_id, None, None, [("node", ref, "") for ref in refs], tags or {}


def relation(relation_id: int, members: list[tuple], tags: dict | None = None) -> tuple:
    return (
        "relation",
        relation_id,
        None,
        None,
        [(*member, "") for member in members],
        tags or {},
    )


def test_edit_buildings_adds_missing_tags_to_buildings_with_one_address(
    spark, tmp_path
):
    corners = {
        10 * n + k: corner
        for n in range(1, 5)
        for k, corner in enumerate(lot_ring(100 * n, 0, 100 * n + 40, 30)[:4])
    }
    tags = [
        {"building": "yes", "addr:street": " Old ", "addr:city": ""},
        {"building": "yes"},
        {},
        {"building": "yes"},
    ]
    elements = [
        node(node_id, *[round(value, 7) for value in feet_to_degrees(*corner)])
        for node_id, corner in corners.items()
    ]
    elements += [
        way(n, [10 * n + k % 4 for k in range(5)], way_tags)
        for n, way_tags in enumerate(tags, start=1)
    ]
    elements += [
        relation(
            1,
            [("way", 3), ("relation", 2), ("node", 999)],
            {"type": "multipolygon", "building": "house"},
        )
    ]
    elements += [relation(2, [("relation", 1), ("node", 40)])]
    addresses = [
        address_at(1, 110, 5),
        address_at(2, 110, 5, addr_numbe=1),
        address_at(3, 210, 5),
        address_at(4, 220, 5),
        address_at(5, 310, 5),
    ]
    files = build.build_address_shapefile("a/address", addresses) | {
        "a/map.osm": build.osm_xml(elements),
        "b/notes.txt": b"",
    }
    files |= build.build_shapefile(
        "a/building", build.POLYGON, [get_rings(near_degenerate_polygon())]
    )
    command = [
        "edit-buildings",
        build.write_folder(tmp_path / "in", files),
        str(tmp_path / "out"),
    ]
    main([*command, *"--city Elmwick --state EW --country US".split()])

    (osm_path,) = tmp_path.glob("out/osm/*/*.osm")
    written = {element[:2]: element for element in read_xml(osm_path.read_bytes())}
    assert written.pop(("way", 1))[5] == tags[0] | PLACE_TAGS | {
        "addr:housenumber": "1"
    }
    added_tags = PLACE_TAGS | {"addr:housenumber": "5", "addr:street": "Elm Street"}
    assert written.pop(("relation", 1))[4:] == (
        elements[-2][4],
        elements[-2][5] | added_tags,
    )
    referenced = {
        ("way", 3),
        ("relation", 2),
        *[("node", node_id) for node_id in (10, 11, 12, 13, 30, 31, 32, 33, 40)],
    }
    assert written == {
        element[:2]: element for element in elements if element[:2] in referenced
    }
    assert osm_path.read_text().count('action="modify"') == 2
    store = Store(spark, str(tmp_path / "out"))
    assert_same_rows(store.read("for_review").select("addr_numbe"), [(3,), (4,)])
    assert {row.folder for row in store.read("left_out_folders").collect()} == {"b"}


def test_extract_completes_only_ways_and_multipolygons(spark, tmp_path):
    elements = [
        node(1, -0.0000001, 0.5),
        node(2, 0.0, 0.5),
        node(3, 1.0, 0.5),
        node(4, 2.5, 0.5),
    ]
    elements += [way(1, [1, 2, 99]), way(2, [3]), way(3, [4])]
    elements += [
        relation(
            1,
            [("way", 1), ("way", 2), ("way", 99), ("node", 4)],
            {"type": "multipolygon"},
        )
    ]
    elements += [
        relation(2, [("relation", 1), ("relation", 3), ("way", 3)]),
        relation(3, [("relation", 2)]),
    ]
    elements += [relation(4, [("way", 2)])]
    input_dir = build.write_folder(
        tmp_path / "in", {"region.osm": build.osm_xml(elements)}
    )
    command = ["cut", f"{input_dir}/region.osm", str(tmp_path / "out"), "--side", "1"]
    main(command)

    extracts = {
        path.parent.name: read_xml(path.read_bytes())
        for path in tmp_path.glob("out/osm/*/*/map.osm")
    }
    assert set(extracts) == {"-1_0", "0_0", "1_0", "2_0"}
    assert extracts["-1_0"] == [
        elem
        for elem in elements
        if elem[:2] not in (("node", 4), ("way", 3), ("relation", 4))
    ]
    added_df = (
        Store(spark, str(tmp_path / "out"))
        .read("contents")
        .filter("tile_x = -1 AND NOT selected")
    )
    assert_same_rows(
        added_df.select("kind", "id"), [("node", 2), ("node", 3), ("way", 2)]
    )
    with pytest.raises(OutputExistsError):
        main(command)
