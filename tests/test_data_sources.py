"""Tests for the 'shapefile' and 'osm' data sources, using synthetic files, some deliberately corrupted."""

import struct

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.datasource import EqualTo, In, Not, StringStartsWith
from pyspark.sql.types import DataType

from lotline.sources.data_sources import (
    ExtractSource,
    ShapefileSource,
    register_sources,
)
from tests.support import file_builders as build
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shapes import point

ELEMENTS = [("node", n, n / 2, 1.0, [], {"name": str(n)}) for n in range(9)]
ELEMENTS += [
    ("way", 1, None, None, [("node", 1, "")], {}),
    ("relation", 1, None, None, [("way", 1, "outer")], {}),
]
LOTS = [[str(n), "ELM" if n % 3 else "OAK", "x"] for n in range(30)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    register_sources(spark)
    files = build.build_shapefile(
        "north/lots",
        build.POINT,
        [[[(n, 2)]] for n in range(30)],
        ["N", "STREET", "NOTE"],
        LOTS,
        [2],
    )
    files |= build.build_shapefile(
        "south/deep/lots", build.POINT, [[[(5, 6)]]], ["N"], [["99"]]
    )
    files |= {
        "north/map.osm": build.osm_xml(ELEMENTS),
        "south/map.osm.pbf": build.osm_pbf(ELEMENTS),
    }
    return build.write_folder(tmp_path_factory.mktemp("deliveries"), files)


def read_with_pushdown(source_cls, filters: list, **options) -> list[tuple]:
    """Return the rows a data source emits with ``filters`` pushed down, before Spark's own filtering."""
    source = source_cls(options | {"pushFilters": "true"})
    reader = source.reader(DataType.fromDDL(source.schema()))
    assert list(reader.pushFilters(filters)) == filters
    return [
        tuple(row.values())
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def test_shapefiles_load_in_chunks_using_schema_of_first_file(spark, folder):
    lots_df = spark.read.format("shapefile").load(folder, chunkBytes=500)
    assert (
        lots_df.columns == ["file_path", "n", "street", "note", "geom"]
        and lots_df.rdd.getNumPartitions() > 3
    )
    expected = [
        ("north/lots.shp", *row, point(n, 2)) for n, row in enumerate(LOTS) if n != 1
    ]
    assert collect_rows(lots_df) == [
        *expected,
        ("south/deep/lots.shp", "99", None, None, point(5, 6)),
    ]
    north_df = spark.read.format("shapefile").load(
        f"{folder}/north/lots.shp", columns="STREET, n", pushFilters=True
    )
    assert_same_rows(
        north_df.filter("street = 'OAK' AND n < '2'"),
        [("OAK", n) for n in ("0", "12", "15", "18")],
    )


def test_osm_xml_and_pbf_load_identically_and_dataframe_can_be_filtered_twice(
    spark, folder
):
    elements_df = spark.read.format("osm").load(folder, chunkBytes=200)
    for file_path in ("north/map.osm", "south/map.osm.pbf"):
        rows = (
            elements_df.filter(elements_df.file_path == file_path)
            .drop("file_path")
            .collect()
        )
        assert [
            (*row[:4], list(map(tuple, row.members)), row.tags) for row in rows
        ] == ELEMENTS
    assert_same_rows(
        spark.read.format("osm").load(folder, columns="kind", kinds="way"),
        [("way",)] * 2,
    )


def test_filter_pushdown_prunes_files_element_kinds_and_rows(spark, folder):
    path_filter = StringStartsWith(("file_path",), "south")
    assert read_with_pushdown(
        ExtractSource,
        [path_filter, Not(EqualTo(("kind",), "node"))],
        path=folder,
        columns="kind, id",
    ) == [
        ("way", 1),
        ("relation", 1),
    ]
    assert read_with_pushdown(
        ShapefileSource, [In(("n",), ("3", "99"))], path=folder, columns="n"
    ) == [("3",), ("99",)]


def test_geometry_is_decoded_only_for_selected_rows_and_columns(spark, tmp_path):
    files = build.build_shapefile(
        "lots", build.POINT, [[[(1, 2)]], [[(3, 4)]]], ["N"], [["good"], ["bad"]]
    )
    files["lots.shp"] = files["lots.shp"][:-8] + struct.pack("<d", float("nan"))
    path = build.write_folder(tmp_path, files)
    assert read_with_pushdown(ShapefileSource, [], path=path, columns="n") == [
        ("good",),
        ("bad",),
    ]
    assert read_with_pushdown(
        ShapefileSource, [EqualTo(("n",), "good")], path=path, columns="n, geom"
    ) == [("good", point(1, 2))]
    with pytest.raises(ValueError, match="lots.shp cannot be read"):
        read_with_pushdown(ShapefileSource, [], path=path)


def test_corrupt_file_fails_read_unless_ignore_corrupt_files_is_set(
    spark, folder, tmp_path
):
    path = build.write_folder(
        tmp_path,
        {"a.osm": build.osm_xml(ELEMENTS)[:-9], "b.osm": build.osm_xml(ELEMENTS)},
    )
    with pytest.raises(PySparkException, match="a.osm cannot be read"):
        spark.read.format("osm").load(path).count()
    assert spark.read.format("osm").load(path, ignoreCorruptFiles=True).count() == len(
        ELEMENTS
    )
    assert spark.read.format("osm").load(path, pathGlobFilter="c*").count() == 0
