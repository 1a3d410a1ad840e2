"""Reference readers that parse source files sequentially in memory using the standard library."""

import csv
import gzip
import io
import json
import re
import struct
import tarfile
import zipfile
from itertools import pairwise
from xml.etree import ElementTree

from tests.support.compare import read_table_rows
from tests.support.shapes import geometry, point

ARCHIVE_EXTENSIONS = (".zip", ".tar", ".tgz", ".gz")
LAYER_EXTENSIONS = (".shp", ".geojson", ".csv")


def load_source_files(data_dir: str) -> dict[str, bytes]:
    return {
        row["file_path"]: row["file_bytes"]
        for row in read_table_rows(data_dir, "source_files")
    }


def read_sources(files: dict[str, bytes]) -> dict[str, dict[str, list] | str]:
    """Map each layer file or archive to ``(number, attributes, geom)`` lists by member, or a status if unreadable."""
    results = {}
    for path in sorted(
        name for name in files if name.endswith(LAYER_EXTENSIONS + ARCHIVE_EXTENSIONS)
    ):
        try:
            if path.endswith(LAYER_EXTENSIONS):
                results[path] = {"": _read_layer(path, files)}
            else:
                members = _extract_members(path, files[path])
                results[path] = {
                    name: _read_layer(name, members)
                    for name in sorted(members)
                    if name.endswith(LAYER_EXTENSIONS)
                }
        except KeyError:
            results[path] = "incomplete" if path.endswith(".shp") else "corrupt"
        except (
            ValueError,
            EOFError,
            struct.error,
            zipfile.BadZipFile,
            tarfile.TarError,
        ):
            results[path] = "corrupt"
    return results


def read_xml(document: bytes) -> list[tuple]:
    """Parse an OSM XML document into ``(kind, id, lon, lat, members, tags)`` tuples."""
    return [
        (
            e.tag,
            int(e.get("id")),
            *[e.get(axis) and float(e.get(axis)) for axis in ("lon", "lat")],
            [
                (m.get("type", "node"), int(m.get("ref")), m.get("role", ""))
                for m in e
                if m.tag != "tag"
            ],
            {tag.get("k"): tag.get("v") for tag in e.iter("tag")},
        )
        for e in ElementTree.fromstring(document)
    ]


def _extract_members(path: str, data: bytes) -> dict[str, bytes]:
    if path.endswith(".zip"):
        archive = zipfile.ZipFile(io.BytesIO(data))
        return {name: archive.read(name) for name in archive.namelist()}
    if path.endswith((".tar", ".tgz", ".tar.gz")):
        archive = tarfile.open(fileobj=io.BytesIO(data))
        return {entry.name: archive.extractfile(entry).read() for entry in archive}
    return {path.split("/")[-1][:-3]: gzip.decompress(data)}


def _read_layer(name: str, files: dict[str, bytes]) -> list[tuple]:
    if name.endswith(".shp"):
        shx = files[name[:-3] + "shx"]
        dbf = files[name[:-3] + "dbf"]
        cpg = files.get(name[:-3] + "cpg", b"utf-8")
        records = zip(
            _read_dbf(dbf, cpg.decode()),
            _read_shp(files[name]),
            struct.iter_unpack(">2i", shx[100:]),
            strict=True,
        )
        return [
            (number, row, shape)
            for number, (row, shape, _) in enumerate(records, start=1)
            if row is not None
        ]
    if name.endswith(".geojson"):
        features = [
            (feature["properties"], feature["geometry"])
            for feature in json.loads(files[name])["features"]
        ]
        return [
            (
                i,
                properties,
                shape and geometry(shape["type"], _parse_geojson_pieces(shape), 4326),
            )
            for i, (properties, shape) in enumerate(features, 1)
        ]
    results = []
    for number, row in enumerate(
        csv.DictReader(io.StringIO(files[name].decode(), newline="")), start=1
    ):
        position = row.pop("lon"), row.pop("lat")
        results.append(
            (
                number,
                row,
                (
                    point(*position, 4326)
                    if all(re.fullmatch(r"-?[\d.]+", v) for v in position)
                    else None
                ),
            )
        )
    return results


def _parse_geojson_pieces(shape: dict) -> list:
    kind = shape["type"]
    coordinates = shape.get("coordinates")
    if kind == "GeometryCollection":
        return [
            piece
            for member in shape["geometries"]
            for piece in _parse_geojson_pieces(member)
        ]
    if kind.startswith("Multi"):
        return [
            _parse_geojson_pieces({"type": kind[5:], "coordinates": part})[0]
            for part in coordinates
        ]
    rings = (
        [[coordinates]]
        if kind == "Point"
        else [coordinates] if kind == "LineString" else coordinates
    )
    return [(kind, [[p[:2] for p in ring] for ring in rings])] if coordinates else []


def _read_dbf(dbf: bytes, encoding: str):
    row_count, header_size, row_size = struct.unpack_from("<IHH", dbf, 4)
    fields = list(struct.iter_unpack("11s5xB15x", dbf[32 : header_size - 1]))
    row_format = "c" + "".join(f"{width}s" for _, width in fields)
    for row_index in range(row_count):
        deletion_flag, *values = struct.unpack_from(
            row_format, dbf, header_size + row_index * row_size
        )
        row = {
            name.rstrip(b"\0").decode(): value.decode(encoding).strip(" ")
            for (name, _), value in zip(fields, values)
        }
        yield None if deletion_flag == b"*" else row


def _read_shp(shp: bytes):
    stream = io.BytesIO(shp[100:])
    while header := stream.read(8):
        size = 2 * struct.unpack(">2i", header)[1]
        (record,) = struct.unpack(f"{size}s", stream.read(size))
        if record[0] in (0, 1, 11):
            yield point(*struct.unpack_from("<2d", record, 4)) if record[0] else None
            continue
        part_count, point_count = struct.unpack_from("<2i", record, 36)
        points = list(
            struct.iter_unpack("<2d", record[44 + 4 * part_count :][: 16 * point_count])
        )
        kind = "Polygon" if record[0] % 10 == 5 else "LineString"
        pieces = []
        for start, end in pairwise(
            [*struct.unpack_from(f"<{part_count}i", record, 44), point_count]
        ):
            ring = points[start:end]
            is_clockwise = (
                sum(
                    (b[0] - a[0]) * (a[1] + b[1] - 2 * ring[0][1])
                    for a, b in pairwise(ring)
                )
                > 0
            )
            if kind == "Polygon" and pieces and not is_clockwise:
                pieces[-1][1].append(ring)
            else:
                pieces.append((kind, [ring]))
        yield geometry(f"Multi{kind}", pieces)
