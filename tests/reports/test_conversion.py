"""Compare graph conversion and export reports with a sequential reference model."""

from collections import defaultdict
from functools import partial
from itertools import groupby

import pytest
from lotline.queries import conversion, map_graph
from lotline.queries.sql import plain_sql
from tests.support.compare import assert_same_rows, parametrize_reports, read_table_rows
from tests.support.graph_model import (
    GraphModel,
    default_tags,
    is_usable,
    quantize_position,
    format_tags,
)
from tests.support.import_model import assemble_areas, rule_set, format_street_name
from tests.support.jts import describe
from tests.support.layer_model import LayerModel
from tests.support.projection_model import (
    feet_to_degrees,
    to_degrees,
    mercator_to_degrees,
)
from tests.support.shapes import bounds, transform_vertices, get_pieces, polygon
from tests.support.sql import run_sql

COORDINATE_TOLERANCE = 1.1e-9


@pytest.fixture(scope="module")
def features(data_dir):
    return sorted(
        read_table_rows(data_dir, "layer_features"),
        key=lambda row: (row["layer"], row["feature_id"]),
    )


@pytest.fixture(scope="module")
def raw_map(data_dir):
    """Return the longitude, latitude, members and tags of each raw map element, keyed by kind and ID."""
    members = defaultdict(dict)
    for row in sorted(
        read_table_rows(data_dir, "map_members"), key=lambda row: row["seq_no"]
    ):
        members[row["parent_kind"], row["parent_id"]][row["seq_no"]] = (
            row["member_kind"],
            row["member_id"],
            row["member_role"] or "",
        )
    elements_by_key = {
        (row["kind"], row["element_id"]): row
        for row in read_table_rows(data_dir, "map_elements")
    }
    return {
        key: (
            e["lon"],
            e["lat"],
            list(members[key].values()),
            {t["k"]: t["v"] for t in e["tags"]},
        )
        for key, e in elements_by_key.items()
    }


def build_graph_model(features, start_id=0):
    return GraphModel(
        [
            (row["feature_id"], row["geom"], default_tags(row["attrs"]))
            for row in features
        ],
        start_id,
    )


def enumerate_vertices(geom):
    return [
        (i, j, k, p)
        for i, rings in enumerate(get_pieces(geom))
        for j, ring in enumerate(rings)
        for k, p in enumerate(ring)
    ]


def read_trimmed_rows(data_dir, table):
    rows = sorted(read_table_rows(data_dir, table), key=lambda row: row["gid"])
    return [
        (
            row["gid"],
            row["geom"],
            {
                k: "" if v is None else str(v).strip()
                for k, v in row.items()
                if k != "geom"
            },
        )
        for row in rows
    ]


@parametrize_reports(conversion.reproject_layers)
def test_reprojection(report, features):
    overrides = {
        "parcels": (
            "proj",
            partial(feet_to_degrees, origin=37.5, false_easting=400000),
        ),
        "ponds": ("epsg", mercator_to_degrees),
    }
    expected = []
    for row in (row for row in features if row["geom"]):
        crs_source, transform = overrides.get(
            row["layer"], ("layer" if row["geom"]["srid"] else "default", None)
        )
        geom = (
            transform_vertices(row["geom"], transform, 4326)
            if transform
            else to_degrees(row["geom"])
        )
        expected += [
            (row["feature_id"], *indices, *p, crs_source)
            for *indices, p in enumerate_vertices(geom)
        ]
    assert_same_rows(report, expected, tolerance=1e-12)


@parametrize_reports(conversion.snap_line_vertices)
def test_snapping(report, features):
    cells = defaultdict(list)
    for row in (row for row in features if is_usable(row["geom"])):
        for *indices, p in enumerate_vertices(to_degrees(row["geom"])):
            if row["geom"]["pieces"][indices[0]]["kind"] != "Point":
                cells[quantize_position(p, 7)].append(
                    (
                        (row["feature_id"], *indices),
                        [v / 1e9 for v in quantize_position(p, 9)],
                    )
                )
    expected = [
        (*key, cell[0][0][0], i == 0, len(cell), *cell[0][1])
        for cell in cells.values()
        for i, (key, _) in enumerate(cell)
    ]
    assert_same_rows(report, expected, COORDINATE_TOLERANCE)


@parametrize_reports(conversion.convert_layers_to_osm)
def test_conversion(report, features):
    assert_same_rows(report, build_graph_model(features).rows(), COORDINATE_TOLERANCE)


@parametrize_reports(conversion.graph_way_nodes)
def test_way_nodes(report, features):
    ways = {
        element_id: e
        for element_id, e in build_graph_model(features).elements.items()
        if e["kind"] == "way"
    }
    assert_same_rows(
        report,
        [
            (n, i, member[1], e["feature"])
            for n, e in ways.items()
            for i, member in enumerate(e["members"])
        ],
    )


@parametrize_reports(conversion.graph_relation_members)
def test_relation_members(report, features):
    relations = {
        element_id: e
        for element_id, e in build_graph_model(features).elements.items()
        if e["kind"] == "relation"
    }
    assert_same_rows(
        report,
        [
            (n, i, *member, e["feature"])
            for n, e in relations.items()
            for i, member in enumerate(e["members"])
        ],
    )


@parametrize_reports(conversion.export_with_continued_ids)
def test_ids_continue_across_layers(report, features):
    expected, start_id = [], 0
    for layer, rows in groupby(features, key=lambda row: row["layer"]):
        model = build_graph_model(rows, start_id)
        expected.append((layer, start_id, model.last_id, *model.counts()))
        start_id = model.last_id
    assert_same_rows(report, expected)


@parametrize_reports(conversion.export_with_translation_hooks)
def test_translation_hooks(report, features):
    def build_tags(row):
        non_empty_tags = {
            key.lower(): value
            for key, value in default_tags(row["attrs"]).items()
            if value
        }
        return non_empty_tags | {"source:layer": row["layer"]}

    named_features = [
        row
        for row in features
        if row["layer"] != "ponds" and default_tags(row["attrs"]).get("NAME")
    ]
    model = GraphModel(
        [(row["feature_id"], row["geom"], build_tags(row)) for row in named_features]
    )
    for kind, is_prunable in (
        ("way", lambda e: len(e["members"]) < 2),
        ("node", lambda e: not e["tags"]),
    ):
        referenced_ids = {
            ref for e in model.elements.values() for _, ref, _ in e["members"]
        }
        model.elements = {
            n: e
            for n, e in model.elements.items()
            if e["kind"] != kind or n in referenced_ids or not is_prunable(e)
        }
    assert_same_rows(report, model.rows(), COORDINATE_TOLERANCE)


@parametrize_reports(conversion.export_address_layer)
def test_address_export(report, data_dir):
    rules = rule_set(data_dir, "standalone")

    def build_tags(fields):
        address_parts = [
            format_street_name(
                rules, fields["st_dir"], fields["st_name"], fields["st_type"]
            )
        ]
        address_parts += [
            rules["constant"][f"addr:{name}"] for name in ("city", "state", "country")
        ]
        house_number = (
            None
            if fields["addr_numbe"] == "0"
            else " ".join(filter(None, [fields["addr_numbe"], fields["addr_frac"]]))
        )
        return dict(
            enumerate(
                [
                    house_number,
                    address_parts[0],
                    fields["zip_code"] or None,
                    *address_parts[1:],
                ]
            )
        ) | ({} if fields["st_name"] else dict.fromkeys([1, 3, 4, 5]))

    model = GraphModel(
        [
            (gid, geom, build_tags(fields))
            for gid, geom, fields in read_trimmed_rows(data_dir, "raw_addresses")
        ]
    )
    assert_same_rows(
        report,
        [(n, *e["position"], *e["tags"].values()) for n, e in model.elements.items()],
        COORDINATE_TOLERANCE,
    )


@parametrize_reports(conversion.export_centerline_layer)
def test_centerline_export(report, data_dir):
    rules = rule_set(data_dir, "centerline")
    roads = run_sql(data_dir, plain_sql("classify_roads"))
    class_tags = {
        gid: {key: v for key, v in zip(roads.columns[1:], values) if v}
        for gid, *values in roads.rows
    }

    def build_tags(fields):
        name = format_street_name(
            rules,
            fields["dirpre"],
            fields["feanme"],
            fields["featype"],
            fields["dirsuf"],
        )
        return rules["constant"] | {
            "name": name,
            "note:blocknumber": fields["block_num"],
        }

    model = GraphModel(
        [
            (gid, geom, build_tags(fields) | class_tags[gid])
            for gid, geom, fields in read_trimmed_rows(data_dir, "centerlines")
        ]
    )
    ways = [
        (n, e["members"], format_tags(e["tags"]))
        for n, e in model.elements.items()
        if e["kind"] == "way"
    ]
    assert_same_rows(
        report,
        [(n, refs[0][1], refs[-1][1], len(refs), tags) for n, refs, tags in ways],
    )


@parametrize_reports(conversion.convert_parquet_layers)
def test_parquet_layers(report, data_dir):
    expected = []
    for name in conversion.PARQUET_LAYERS:
        rows = read_table_rows(data_dir, name)
        features = [
            (
                0,
                row.pop("geom"),
                {k: "" if v is None else str(v).strip() for k, v in row.items()},
            )
            for row in rows
        ]
        expected += [
            (name, format_tags(tags), *element)
            for *element, tags in GraphModel(features).tagged()
        ]
    assert_same_rows(
        report.select(["source", "tags", "kind", "children", "west", "south"]), expected
    )
    assert len(set(zip(report["source"], report["element_id"]))) == report.num_rows


@parametrize_reports(map_graph.write_osm_shards)
def test_osm_shards_round_trip(report, raw_map):
    expected = [
        (
            *key,
            lon,
            lat,
            "|".join(":".join(map(str, m)) for m in members),
            format_tags(tags),
            "1",
            "2024-04-01T00:00:00Z",
        )
        for key, (lon, lat, members, tags) in raw_map.items()
    ]
    assert_same_rows(report.drop_columns("copies"), expected, tolerance=0)


@parametrize_reports(map_graph.assemble_map_polygons)
def test_polygon_assembly(report, jts, raw_map):
    def build_expected_row(key, polygons):
        tags = raw_map[key][3]
        rings = [ring for polygon_rings in polygons for ring in polygon_rings]
        counts = (
            len(polygons),
            len(rings) - len(polygons),
            sum(map(len, rings)) - len(rings),
        )
        area = sum(describe(polygon_rings)[1] for polygon_rings in polygons)
        return *key, tags.get("building"), tags.get("addr:housenumber"), *counts, area

    assert_same_rows(
        report,
        [build_expected_row(*item) for item in assemble_areas(jts, raw_map).items()],
        tolerance=1e-4,
    )


@parametrize_reports(conversion.trace_converted_features)
def test_lineage_covers_every_feature(report, features):
    model, expected = build_graph_model(features), []
    last_writers = {
        model.top_level[row["feature_id"]][0]: row["feature_id"]
        for row in features
        if is_usable(row["geom"])
    }
    for row in features:
        first_id = next(iter(element_ids := model.top_level[row["feature_id"]]), None)
        element = model.elements.get(first_id, {})
        status = "written" if element_ids else "skipped"
        overwrite_details = (None, None)
        if element_ids and last_writers[first_id] != row["feature_id"]:
            status = "overwritten"
            overwrite_details = (
                last_writers[first_id],
                format_tags(
                    default_tags(row["attrs"]).items() - element["tags"].items()
                ),
            )
        expected.append(
            (
                row["feature_id"],
                row["layer"],
                status,
                len(element_ids),
                element.get("kind"),
                first_id,
                *overwrite_details,
            )
        )
    assert_same_rows(report, expected)
    assert set(report["fate"].to_pylist()) == {"written", "overwritten", "skipped"}


@parametrize_reports(conversion.export_dissolved_zones)
def test_dissolved_zones_match_jts_union(report, jts, features):
    by_zoning = defaultdict(dict)
    output_features = [row for row in features if row["layer"] != "parcels"]
    for row in features:
        if row["layer"] == "parcels" and is_usable(row["geom"]):
            polygon_geom = row["geom"] | {
                "pieces": [
                    piece
                    for piece in row["geom"]["pieces"]
                    if piece["kind"] == "Polygon"
                ]
            }
            by_zoning[
                default_tags(row["attrs"]).get("ZONING", ""), row["geom"]["srid"]
            ][row["feature_id"]] = polygon_geom
    for (zoning, srid), parcels in by_zoning.items():
        for rings, parcel_ids in LayerModel(jts, parcels).union():
            attrs = [
                {"k": "ZONING", "v": zoning},
                {"k": "PARCELS", "v": str(len(parcel_ids))},
            ]
            output_features.append(
                {
                    "feature_id": 0,
                    "layer": "parcels",
                    "attrs": attrs,
                    "geom": polygon(*rings, srid=srid),
                }
            )
    model = build_graph_model(sorted(output_features, key=lambda row: row["layer"]))
    expected = [
        (e["kind"], *bounds(model.positions(n)), format_tags(e["tags"]))
        for n, e in model.elements.items()
        if e["tags"]
    ]
    assert_same_rows(report.drop_columns("element_id"), expected, tolerance=2e-7)


@parametrize_reports(map_graph.cut_map_extracts)
def test_tile_extracts_match_graph_traversal(report, raw_map):
    def get_member_keys(key: tuple) -> set[tuple]:
        return {member[:2] for member in raw_map[key][2]} & raw_map.keys()

    tiles, expected = defaultdict(set), []
    for key, (lon, lat, *_) in raw_map.items():
        if key[0] == "node" and None not in (lon, lat):
            tiles[
                tuple(units // 100_000 for units in quantize_position((lon, lat), 7))
            ].add(key)
    for tile, selected in tiles.items():
        while parents := {
            key for key in raw_map.keys() - selected if get_member_keys(key) & selected
        }:
            selected |= parents
        multipolygons = [
            key
            for key in selected
            if key[0] == "relation" and raw_map[key][3].get("type") == "multipolygon"
        ]
        ways = {
            key
            for key in selected.union(*map(get_member_keys, multipolygons))
            if key[0] == "way"
        }
        for key in selected.union(ways, *map(get_member_keys, ways)):
            lon, lat, members, tags = raw_map[key]
            expected.append(
                (
                    *tile,
                    *key,
                    key in selected,
                    lon,
                    lat,
                    len(members),
                    format_tags(tags),
                )
            )
    assert_same_rows(report, expected, tolerance=0)
