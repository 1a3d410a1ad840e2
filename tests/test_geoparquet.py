"""Tests for columnar well-known binary (WKB) and GeoParquet interoperability with other tools."""

import json
import math
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from lotline.operators.features import to_degrees
from lotline.plans.convert import convert_source
from lotline.sinks.geoparquet import export_table
from tests.support.shapes import (
    box,
    geometry,
    line,
    multiline,
    multipolygon,
    point,
    polygon,
)

COURTYARD_RINGS = [box(0, 0, 9, 9), box(3, 3, 6, 6)]
SHAPES = [
    point(-0.0, 5e-324),
    line((0.1, 0.2), (3, 4), (3, 4)),
    polygon(*COURTYARD_RINGS),
    geometry("MultiPoint", [("Point", [[(1, 2)]])] * 2),
    multiline([(0, 0), (1, 1)]),
    multipolygon(COURTYARD_RINGS, COURTYARD_RINGS[1:]),
    geometry(
        "GeometryCollection",
        [
            ("Polygon", COURTYARD_RINGS),
            ("Point", [[(1, 2)]]),
            ("LineString", [[(0, 0), (1, 1)]]),
        ],
    ),
]


def write_external_geoparquet(path, columns: dict, column_metadata: dict | None) -> str:
    """Write a Parquet file as an external tool would, with its geometry in the 'shape' column."""
    geo = {
        "version": "1.0.0",
        "primary_column": "shape",
        "columns": {"shape": {"encoding": "WKB"} | (column_metadata or {})},
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            columns,
            metadata=None if column_metadata is None else {"geo": json.dumps(geo)},
        ),
        path,
    )
    return str(path)


def test_convert_produces_identical_documents_from_struct_and_wkb_geometry(
    spark, data_dir, tmp_path
):
    source_path = f"{data_dir}/buildings.parquet"
    export_table(
        spark.read.parquet(source_path), "buildings", str(tmp_path / "exchanged")
    )
    (geoparquet_path,) = tmp_path.glob("exchanged/datasets/*/buildings.parquet")
    for name, path in (("struct", source_path), ("binary", geoparquet_path)):
        convert_source(spark, str(path), str(tmp_path / name))
    struct_documents, wkb_documents = (
        {path.name: path.read_bytes() for path in tmp_path.glob(f"{name}/osm/*/*.osm")}
        for name in ("struct", "binary")
    )
    assert struct_documents == wkb_documents != {}
