"""Compare source file reports and end-to-end imports with in-memory reference models."""

import math
from collections import Counter, defaultdict
from pathlib import PurePosixPath

import pytest

from lotline.functions.geometry import KNOWN_KINDS
from lotline.queries import conversion, files, streams
from lotline.sources.tables import ADDRESS_ATTRIBUTES
from tests.support import file_model
from tests.support.compare import (
    assert_same_rows,
    parametrize_reports,
    collect_rows,
    read_table_rows,
)
from tests.support.file_builders import encode_wkb
from tests.support.graph_model import GraphModel, is_usable, format_tags
from tests.support.import_model import (
    reference_import_rows,
    rule_set,
    format_street_name,
)
from tests.support.shapes import bounds, get_pieces, get_rings

IMPORT_COLUMNS = [
    "dataset",
    "kind",
    "building",
    "housenumber",
    "street",
    "postcode",
    "west",
    "south",
]


@pytest.fixture(scope="module")
def delivered(data_dir):
    return file_model.load_source_files(data_dir)


@pytest.fixture(scope="module")
def sources(delivered):
    return file_model.read_sources(delivered)


@pytest.fixture(scope="module")
def records(sources):
    """Return the path, archive member, record number, attributes and geometry of every readable feature."""
    readable = {
        path: layers for path, layers in sources.items() if isinstance(layers, dict)
    }
    return [
        (path, member, *record)
        for path, layers in readable.items()
        for member in layers
        for record in layers[member]
    ]


@pytest.fixture(scope="module")
def table_import(jts, data_dir):
    addresses = sorted(
        read_table_rows(data_dir, "raw_addresses"), key=lambda row: row["gid"]
    )
    footprints = [row["geom"] for row in read_table_rows(data_dir, "buildings")]
    return reference_import_rows(
        jts,
        footprints,
        addresses,
        read_table_rows(data_dir, "mapped_polygons"),
        rule_set(data_dir, "import"),
    )


def stringify_attributes(attributes: dict) -> dict:
    return {
        name: "" if value is None else str(value).strip()
        for name, value in attributes.items()
    }


def summarize_feature(attributes, geom) -> tuple:
    points = [p for ring in get_rings(geom) for p in ring]
    return (
        len(points),
        *(points[0] if points else (None, None)),
        format_tags(stringify_attributes(attributes)),
    )


def cast_attributes(attributes: dict) -> dict:
    values = {name: attributes[name.upper()] or None for name in ADDRESS_ATTRIBUTES}
    house_number = values["addr_numbe"] or ""
    return values | {
        "addr_numbe": (
            int(house_number) if house_number.removeprefix("-").isdigit() else None
        )
    }


@parametrize_reports(files.load_address_shapefiles)
def test_address_shapefiles(report, records):
    rows = [record for record in records if record[0].endswith("/address.shp")]
    assert_same_rows(
        report,
        [
            (path, n, *cast_attributes(a).values(), *summarize_feature(a, g)[1:3])
            for path, _, n, a, g in rows
        ],
        tolerance=0,
    )


@parametrize_reports(files.load_shapefile_geometry)
def test_shapefile_geometry(report, records):
    def summarize_geometry(geom):
        piece_count = len(get_pieces(geom))
        points = [p for ring in get_rings(geom) for p in ring]
        counts = piece_count, len(get_rings(geom)) - piece_count, len(points)
        return (
            (geom["pieces"][0]["kind"], *counts, *bounds(points))
            if points
            else (None, *counts, *[None] * 4)
        )

    assert_same_rows(
        report,
        [
            (path, n, 2248, *summarize_geometry(g))
            for path, _, n, _, g in records
            if path.endswith(".shp")
        ],
        0,
    )


@parametrize_reports(files.read_text_layers)
def test_text_layers(report, records):
    rows = [record for record in records if record[0].endswith((".csv", ".geojson"))]
    assert_same_rows(
        report,
        [
            (path, n, g and g["kind"], *summarize_feature(a, g))
            for path, _, n, a, g in rows
        ],
        tolerance=0,
    )


@parametrize_reports(files.read_archived_layers)
def test_archives(report, records):
    expected = [
        (path, m, n, 2248 if m.endswith(".shp") else 4326, *summarize_feature(a, g))
        for path, m, n, a, g in records
        if m
    ]
    assert_same_rows(report, expected, tolerance=0)


@parametrize_reports(files.discover_layer_fields)
def test_field_discovery(report, sources):
    lengths = defaultdict(list)
    for path, layers in sources.items():
        for member, rows in layers.items() if isinstance(layers, dict) else ():
            for field in {field for _, attributes, _ in rows for field in attributes}:
                lengths[PurePosixPath(member or path).stem, field].append(
                    [len(stringify_attributes(a).get(field, "")) for _, a, _ in rows]
                )
    flat_lengths = {
        key: [size for file_lengths in per_file for size in file_lengths]
        for key, per_file in lengths.items()
    }
    assert_same_rows(
        report,
        [
            (*key, len(lengths[key]), len(v), len(v) - v.count(0), max(v))
            for key, v in flat_lengths.items()
        ],
    )


@parametrize_reports(conversion.convert_files_to_osm)
def test_per_file_conversion(report, sources):
    def summarize_conversion(layers):
        model = GraphModel(
            [
                (n, geom, stringify_attributes(attributes))
                for rows in layers.values()
                for n, attributes, geom in rows
            ]
        )
        return True, *model.counts(), model.last_id

    assert_same_rows(
        report,
        [
            (
                p,
                *(
                    summarize_conversion(result)
                    if isinstance(result, dict)
                    else [False] + [None] * 4
                ),
            )
            for p, result in sources.items()
        ],
    )


@parametrize_reports(conversion.convert_street_files)
def test_street_file_conversion(report, sources, data_dir):
    rules = rule_set(data_dir, "centerline")
    expected = []

    def build_tags(attributes):
        return {
            "name": format_street_name(
                rules,
                *map(
                    stringify_attributes(attributes).get,
                    ["DIRPRE", "FEANME", "FEATYPE", "DIRSUF"],
                ),
            )
        }

    for path, layers in sources.items():
        for member, rows in layers.items() if isinstance(layers, dict) else ():
            if (member or path).endswith("streets.shp"):
                elements = GraphModel(
                    [(n, geom, build_tags(attributes)) for n, attributes, geom in rows]
                ).elements
                expected += [
                    (path, n, e["tags"]["name"])
                    for n, e in elements.items()
                    if e["kind"] == "way"
                ]
    assert_same_rows(report.drop_columns("highway"), expected)
    assert "service" in report["highway"].to_pylist()


@parametrize_reports(conversion.convert_address_files)
def test_address_file_conversion(report, sources, data_dir):
    rules = rule_set(data_dir, "standalone")
    expected = []

    def build_tags(attributes):
        fields = stringify_attributes(attributes)
        house_number = (
            None
            if fields["ADDR_NUMBE"] == "0"
            else f"{fields['ADDR_NUMBE']} {fields['ADDR_FRAC']}".strip()
        )
        street = [
            format_street_name(
                rules, fields["ST_DIR"], fields["ST_NAME"], fields["ST_TYPE"]
            )
        ]
        street += [
            rules["constant"][f"addr:{name}"] for name in ("city", "state", "country")
        ]
        street, *locality = street if fields["ST_NAME"] else [None] * 4
        return dict(
            enumerate([house_number, street, fields["ZIP_CODE"] or None, *locality])
        )

    for path, layers in sources.items():
        if path.endswith("/address.shp") and isinstance(layers, dict):
            nodes = GraphModel(
                [
                    (n, geom, build_tags(attributes))
                    for n, attributes, geom in layers[""]
                ]
            ).elements
            expected += [
                (path, n, *node["position"], *node["tags"].values())
                for n, node in nodes.items()
            ]
    assert_same_rows(report, expected, tolerance=1.1e-9)


@parametrize_reports(streams.stream_ingest_deliveries)
def test_delivery_ingestion(report, sources, data_dir):
    required_files = {
        f"{layer}.{suffix}"
        for layer in ("building", "address")
        for suffix in ("shp", "shx", "dbf", "prj")
    }
    required_files.add("map.osm")
    arrivals = defaultdict(dict)
    for row in sorted(
        read_table_rows(data_dir, "source_files"), key=lambda row: row["delivered_at"]
    ):
        folder, _, name = row["file_path"].rpartition("/")
        arrivals[folder].setdefault(name.removesuffix(".pbf"), row["delivered_at"])

    def summarize_delivery(folder, arrival_times):
        if len(arrival_times) < 9:
            return len(arrival_times), False, None, None, None
        layers = [sources[f"{folder}/{layer}.shp"] for layer in ("building", "address")]
        return (
            9,
            True,
            max(arrival_times),
            *[
                len(result[""]) if isinstance(result, dict) else None
                for result in layers
            ],
        )

    assert_same_rows(
        report,
        [
            (
                folder,
                *summarize_delivery(
                    folder, [times[n] for n in required_files & times.keys()]
                ),
            )
            for folder, times in arrivals.items()
        ],
    )


@parametrize_reports(files.delivered_street_postcodes)
def test_street_postcode_counts(report, records):
    pair_counts = Counter(
        (attrs["ST_NAME"], attrs["ZIP_CODE"])
        for path, _, _, attrs, _ in records
        if path.endswith("/address.shp")
    )
    assert_same_rows(
        report, [(*pair, count) for pair, count in pair_counts.items() if pair[0]]
    )


@parametrize_reports(files.exchange_geoparquet)
def test_geoparquet_round_trip_is_lossless(report, data_dir):
    def summarize_geometry(geom: dict | None, default_srid: int) -> tuple:
        if not is_usable(geom):
            return None, None, None, 0, 0, *[None] * 4
        points = [point for ring in get_rings(geom) for point in ring]
        return (
            encode_wkb(geom).hex().upper(),
            geom["srid"] or default_srid,
            geom["kind"],
            len(geom["pieces"]),
            len(points),
            *bounds(points),
        )

    expected = [
        (
            name,
            row.get("gid", row.get("feature_id")),
            row.get("layer"),
            *summarize_geometry(row["geom"], 4326 if "layer" in row else 2248),
        )
        for name in files.EXCHANGED_TABLES
        for row in read_table_rows(data_dir, name)
    ]
    assert set(collect_rows(report)) == set(expected) and report.num_rows == len(
        expected
    )


@parametrize_reports(files.exchange_wkt_tables)
def test_wkt_round_trip_is_lossless(report, data_dir):
    def summarize_geometry(geom: dict | None) -> tuple:
        if geom is None or geom["kind"] not in KNOWN_KINDS:
            return None, None, 0, 0, *[None] * 4
        points = [point for ring in get_rings(geom) for point in ring]
        return (
            geom["srid"],
            geom["kind"],
            len(geom["pieces"]),
            len(points),
            *(bounds(points) if points else [None] * 4),
        )

    expected = [
        (name, row.get("gid", row.get("feature_id")), *summarize_geometry(row["geom"]))
        for name in files.EXCHANGED_TABLES
        for row in read_table_rows(data_dir, name)
    ]
    assert set(collect_rows(report)) == set(expected) and report.num_rows == len(
        expected
    )
