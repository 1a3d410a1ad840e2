"""End-to-end CLI tests, from synthetic input files to OSM XML documents."""

import json

import pytest

from lotline.cli import main
from lotline.functions.geometry import area
from lotline.sinks.store import Store
from tests.support import file_builders as build
from tests.support.compare import assert_same_rows
from tests.support.file_model import read_xml
from tests.support.shapes import make_df, near_degenerate_polygon
from tests.support.town import address_at, lot_ring

PLACE_TAGS = {"addr:city": "Elmwick", "addr:state": "EW", "addr:country": "US"}
PLACE_OPTIONS = "--city Elmwick --state EW --tag addr:country=US".split()
MINIMAL_ADDRESS = {
    "ADDRPT_SRC": "parcel",
    "FULL_ADDR": "7 OAK",
    "ADDR_NUMBE": "7",
    "ST_NAME": "OAK",
}


def read_exported_tags(output_dir) -> list[dict]:
    return [
        tags
        for path in output_dir.glob("osm/*/*/*.osm")
        for *_, tags in read_xml(path.read_bytes())
        if tags
    ]


def test_convert_applies_translation_and_epsg_override(spark, tmp_path, capsys):
    fields = {
        "BLOCK_NUM": 100,
        "DIRPRE": "N",
        "FEANME": "MCKAY",
        "FEATYPE": "ST",
        "DIRSUF": None,
        "SUBTYPE": "STRURB",
    }
    street = {
        "properties": fields,
        "geometry": {"type": "LineString", "coordinates": [[0, 0], [111319.49, 0]]},
    }
    input_dir = build.write_folder(
        tmp_path / "in",
        {"streets.geojson": json.dumps({"features": [street]}).encode()},
    )
    options = "--translation centerlines --epsg 3857 --digits 5 --start-id -10".split()
    main(
        [
            "convert",
            f"{input_dir}/streets.geojson",
            str(tmp_path / "out"),
            *options,
            *PLACE_OPTIONS,
        ]
    )

    (document,) = tmp_path.glob("out/osm/*/*.osm")
    tags = PLACE_TAGS | {
        "note:blocknumber": "100",
        "name": "North McKay Street",
        "highway": "track",
    }
    assert read_xml(document.read_bytes()) == [
        ("node", -12, 0, 0, [], {}),
        ("node", -13, 1, 0, [], {}),
        ("way", -11, None, None, [("node", -12, ""), ("node", -13, "")], tags),
    ]
    assert "skipped" in capsys.readouterr().out


def test_import_skips_only_districts_with_missing_or_corrupt_files_or_unsupported_crs(
    spark, tmp_path
):
    files = {}
    for n, name in enumerate(["whole", "no map", "cut", "foreign", "sparse"]):
        files |= build.build_shapefile(
            f"{name}/building", build.POLYGON, [[lot_ring(99 * n, 0, 99 * n + 40, 30)]]
        )
        files |= build.build_address_shapefile(
            f"{name}/address", [address_at(n + 1, 99 * n + 5, 5)]
        )
        files[f"{name}/map.osm"] = build.osm_xml([])
    del files["no map/map.osm"]
    files |= build.build_shapefile(
        "sparse/address",
        build.POINT,
        [[lot_ring(400, 5, 400, 5)[:1]]],
        MINIMAL_ADDRESS,
        [list(MINIMAL_ADDRESS.values())],
    )
    files |= {
        "cut/map.osm": build.osm_xml([])[:-1],
        "whole/building.prj": build.PRJ_WITHOUT_EPSG,
        "foreign/building.prj": build.PRJ_WITHOUT_EPSG.replace(b"-77.0", b"-79.0"),
    }
    main(
        [
            "import",
            build.write_folder(tmp_path / "in", files),
            str(tmp_path / "out"),
            *PLACE_OPTIONS,
        ]
    )

    store = Store(spark, str(tmp_path / "out"))
    assert_same_rows(
        store.read("left_out_folders").select("folder", "input", "status"),
        [
            ("no map", "map", "missing"),
            ("cut", "map", "corrupt"),
            ("foreign", "building", "unsupported"),
        ],
    )
    assert_same_rows(
        store.read("missing_fields").select("file_path"), [("sparse/address.shp",)]
    )
    assert sorted(
        read_exported_tags(tmp_path / "out"), key=lambda tags: tags["addr:housenumber"]
    ) == [
        PLACE_TAGS
        | {"building": "yes", "addr:housenumber": number, "addr:street": street}
        for number, street in (("1", "Elm Street"), ("7", "Oak"))
    ]


def test_import_from_explicit_paths_requires_all_inputs_and_place_tags(spark, tmp_path):
    files = build.build_shapefile(
        "a/outlines", build.POLYGON, [[lot_ring(0, 0, 40, 30)]]
    )
    files |= build.build_address_shapefile("b/points", [address_at(1, 5, 5)]) | {
        "state.osm.pbf": build.osm_pbf([]),
        "cut.osm": b"<osm",
    }
    input_dir = build.write_folder(tmp_path / "in", files)
    command = [
        "import",
        f"{input_dir}/a/outlines.shp",
        str(tmp_path / "out"),
        "--addresses",
        f"{input_dir}/b/points.shp",
        "--map",
    ]
    with pytest.raises(ValueError, match="addr:state, addr:country"):
        main([*command, f"{input_dir}/state.osm.pbf", "--city", "Elmwick"])
    for extract, error in (
        ("absent.osm", FileNotFoundError),
        ("cut.osm", ValueError),
        ("b/points.shp", ValueError),
    ):
        with pytest.raises(error):
            main([*command, f"{input_dir}/{extract}", *PLACE_OPTIONS])
    assert not (tmp_path / "out").exists()

    main([*command, f"{input_dir}/state.osm.pbf", *PLACE_OPTIONS])
    assert read_exported_tags(tmp_path / "out") == [
        PLACE_TAGS
        | {"building": "yes", "addr:housenumber": "1", "addr:street": "Elm Street"}
    ]
    main(
        [
            "package",
            str(tmp_path / "out"),
            str(tmp_path / "tiles"),
            "--side",
            "500",
            *PLACE_OPTIONS,
        ]
    )
    assert [path.parts[-2:] for path in tmp_path.glob("tiles/osm/*/*/*.osm")] == [
        ("1400000_570000", "new_buildings.osm")
    ]


def test_import_handles_near_degenerate_polygon(spark, tmp_path):
    for name, rows in (
        ("buildings", [(1, near_degenerate_polygon())]),
        ("raw_addresses", []),
        ("mapped_polygons", []),
    ):
        make_df(spark, name, rows).write.parquet(
            str(tmp_path / "in" / f"{name}.parquet")
        )
    main(
        [
            "import",
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            "--tables",
            *PLACE_OPTIONS,
        ]
    )
    buildings_df = Store(spark, str(tmp_path / "out")).read("new_buildings")
    areas = [row[0] for row in buildings_df.select(area(buildings_df.geom)).collect()]
    assert sum(areas) == pytest.approx(4280 / 11) and read_exported_tags(
        tmp_path / "out"
    ) == [{"building": "yes"}] * len(areas)
