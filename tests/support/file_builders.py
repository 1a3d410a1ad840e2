"""Byte-level builders for synthetic source files."""

import io
import struct
import tarfile
import zipfile
import zlib
from itertools import accumulate, pairwise
from xml.sax.saxutils import quoteattr

from lotline.sources.tables import ADDRESS_ATTRIBUTES

PRJ = (
    b'PROJCS["Feet",GEOGCS["NAD83",AUTHORITY["EPSG","4269"]],AUTHORITY["EPSG","2248"]]'
)
PRJ_WITHOUT_EPSG = (
    b'PROJCS["x",GEOGCS["x",DATUM["x",SPHEROID["GRS_1980",6378137.0,298.257222101]],UNIT["Degree",0.0174532925]],'
    b'PROJECTION["Lambert_Conformal_Conic"],PARAMETER["False_Easting",1312333.333333333],'
    b'PARAMETER["Central_Meridian",-77.0],PARAMETER["Standard_Parallel_1",39.45],PARAMETER["Standard_Parallel_2",38.3],'
    b'PARAMETER["Latitude_Of_Origin",37.66666666666666],UNIT["Foot_US",0.3048006096012192]]'
)
POINT = 1
LINE = 3
POLYGON = 5
MULTIPOINT = 8
POINT_Z = 11


def build_shapefile(
    stem: str,
    shape_type: int,
    shapes: list,
    fields=("ID",),
    rows=None,
    deleted=(),
    encoding="utf-8",
) -> dict:
    """Build a layer's .shp, .shx, .dbf and .prj files, keyed by file name. Each shape is a list of rings or None."""
    records = [
        struct.pack("<i", 0) if rings is None else _encode_shape(shape_type, rings)
        for rings in shapes
    ]
    offsets = accumulate((8 + len(record) for record in records), initial=100)
    shp_body = b"".join(
        struct.pack(">2i", n, len(record) // 2) + record
        for n, record in enumerate(records, start=1)
    )
    shx_body = b"".join(
        struct.pack(">2i", offset // 2, len(record) // 2)
        for offset, record in zip(offsets, records)
    )

    dbf = struct.pack(
        "<B3xIHH20x", 3, len(shapes), 33 + 32 * len(fields), 1 + 24 * len(fields)
    )
    dbf += (
        b"".join(struct.pack("11sc4xB15x", name.encode(), b"C", 24) for name in fields)
        + b"\r"
    )
    for record_number, row in enumerate(
        rows or [[str(n + 1)] for n in range(len(shapes))], start=1
    ):
        dbf += (b"*" if record_number in deleted else b" ") + b"".join(
            value.encode(encoding).ljust(24) for value in row
        )

    def add_header(body: bytes) -> bytes:
        return (
            struct.pack(">i20xi", 9994, 50 + len(body) // 2)
            + struct.pack("<2i64x", 1000, shape_type)
            + body
        )

    components = {
        "shp": add_header(shp_body),
        "shx": add_header(shx_body),
        "dbf": dbf + b"\x1a",
        "prj": PRJ,
    }
    return {f"{stem}.{suffix}": content for suffix, content in components.items()}


def build_address_shapefile(stem: str, addresses: list[dict], **options) -> dict:
    """Build an address shapefile from rows in the ``shapes.address`` format."""
    shapes = [
        row["geom"] and [[tuple(row["geom"]["pieces"][0]["rings"][0][0].values())]]
        for row in addresses
    ]
    rows = [
        [str(row.get(name) or "") for name in ADDRESS_ATTRIBUTES] for row in addresses
    ]
    return build_shapefile(
        stem,
        POINT,
        shapes,
        [name.upper() for name in ADDRESS_ATTRIBUTES],
        rows,
        **options,
    )


def build_zip(files: dict) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in files.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_tar(files: dict, mode: str = "w") -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode=mode) as archive:
        for name, content in files.items():
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            archive.addfile(entry, io.BytesIO(content))
    return buffer.getvalue()


def osm_xml(elements: list[tuple]) -> bytes:
    """Build an OSM XML document from ``(kind, id, lon, lat, members, tags)`` tuples."""
    lines = [
        '<?xml version="1.0" encoding="UTF-8"?>',
        '<osm version="0.6">',
        '<bounds minlat="0"/>',
    ]
    for kind, element_id, lon, lat, members, tags in elements:
        lines.append(
            f'<{kind} id="{element_id}"'
            + (f' lon="{lon}" lat="{lat}">' if lon is not None else ">")
        )
        template = (
            '<nd ref="{1}"/>'
            if kind == "way"
            else '<member type="{0}" ref="{1}" role="{2}"/>'
        )
        lines += [template.format(*member) for member in members]
        lines += [
            f"<tag k={quoteattr(key)} v={quoteattr(value)}/>"
            for key, value in tags.items()
        ] + [f"</{kind}>"]
    return "\n".join([*lines, "</osm>"]).encode()


def osm_pbf(
    elements: list[tuple], dense: bool = True, compress: bool = True, per_block: int = 3
) -> bytes:
    """Build the PBF equivalent of ``osm_xml``. Elements must be ordered as nodes, ways, then relations."""
    blocks = [
        (
            b"OSMHeader",
            _encode_field(4, b"OsmSchema-V0.6") + _encode_field(4, b"DenseNodes"),
        )
    ]
    blocks += [
        (b"OSMData", _encode_block(elements[i : i + per_block], dense))
        for i in range(0, len(elements), per_block)
    ]
    content = b""
    for block_type, block in blocks:
        blob = (
            _encode_field(2, len(block)) + _encode_field(3, zlib.compress(block))
            if compress
            else _encode_field(1, block)
        )
        header = _encode_field(1, block_type) + _encode_field(3, len(blob))
        content += struct.pack(">i", len(header)) + header + blob
    return content


def write_folder(folder, files: dict) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def _encode_shape(shape_type: int, rings: list) -> bytes:
    points = b"".join(struct.pack("<2d", *p) for ring in rings for p in ring)
    if shape_type in (POINT, POINT_Z):
        return (
            struct.pack("<i", shape_type)
            + points
            + bytes(16 if shape_type == POINT_Z else 0)
        )
    if shape_type == MULTIPOINT:
        return struct.pack("<i32xi", shape_type, len(points) // 16) + points
    *part_offsets, point_count = accumulate(map(len, rings), initial=0)
    return (
        struct.pack(
            f"<i32x2i{len(rings)}i", shape_type, len(rings), point_count, *part_offsets
        )
        + points
    )


def _encode_block(elements: list[tuple], dense: bool) -> bytes:
    string_ids = {None: 0}
    groups = []
    lat_offset = 5_000_000_000

    def intern_string(text: str) -> int:
        return string_ids.setdefault(text, len(string_ids))

    def encode_tags(tags: dict) -> bytes:
        return _encode_packed_field(2, map(intern_string, tags)) + _encode_packed_field(
            3, map(intern_string, tags.values())
        )

    nodes = [
        (e[1], round(e[3] * 1e7) - lat_offset // 100, round(e[2] * 1e7), e[5])
        for e in elements
        if e[0] == "node"
    ]
    if dense and nodes:
        columns = b"".join(
            _encode_delta_field(field_number, values)
            for field_number, values in zip((1, 8, 9), zip(*nodes))
        )
        keys_vals = [
            sid
            for *_, tags in nodes
            for sid in [
                *[intern_string(text) for pair in tags.items() for text in pair],
                0,
            ]
        ]
        groups.append(_encode_field(2, columns + _encode_packed_field(10, keys_vals)))
    for *values, tags in [] if dense else nodes:
        groups.append(
            _encode_field(
                1,
                b"".join(map(_encode_field, (1, 8, 9), map(_encode_zigzag, values)))
                + encode_tags(tags),
            )
        )
    for kind, element_id, _, _, members, tags in elements[len(nodes) :]:
        common_fields = _encode_field(1, element_id) + encode_tags(tags)
        refs = [member[1] for member in members]
        roles = _encode_packed_field(
            8, [intern_string(member[2]) for member in members]
        )
        kinds = _encode_packed_field(
            10, [["node", "way", "relation"].index(member[0]) for member in members]
        )
        body = (
            _encode_delta_field(8, refs)
            if kind == "way"
            else roles + _encode_delta_field(9, refs) + kinds
        )
        groups.append(_encode_field(3 if kind == "way" else 4, common_fields + body))
    string_table = b"".join(
        _encode_field(1, (text or "").encode()) for text in string_ids
    )
    return (
        _encode_field(1, string_table)
        + b"".join(_encode_field(2, group) for group in groups)
        + _encode_field(19, lat_offset)
    )


def _encode_varint(number: int) -> bytes:
    number %= 1 << 64
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + _encode_varint(number // 128)
    )


def _encode_zigzag(number: int) -> int:
    return 2 * number if number >= 0 else -2 * number - 1


def _encode_field(number: int, value: int | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(number * 8) + _encode_varint(value)
    return _encode_varint(number * 8 + 2) + _encode_varint(len(value)) + value


def _encode_packed_field(number: int, values) -> bytes:
    return _encode_field(number, b"".join(map(_encode_varint, values)))


def _encode_delta_field(number: int, values) -> bytes:
    return _encode_packed_field(
        number, [_encode_zigzag(b - a) for a, b in pairwise([0, *values])]
    )


def encode_wkb(geom: dict, byte_order: str = "<", extra_axes: int = 0) -> bytes:
    """Encode a geometry as ISO WKB, filling any extra axes (Z, or Z and M) with zeros."""
    kinds = [
        "Point",
        "LineString",
        "Polygon",
        "MultiPoint",
        "MultiLineString",
        "MultiPolygon",
        "GeometryCollection",
    ]

    def encode_header(kind: str) -> bytes:
        return struct.pack(
            f"{byte_order}BI",
            byte_order == "<",
            kinds.index(kind) + 1 + (0, 1000, 3000)[extra_axes],
        )

    def prefix_with_count(parts: list[bytes]) -> bytes:
        return struct.pack(f"{byte_order}I", len(parts)) + b"".join(parts)

    def encode_piece(kind: str, rings: list) -> bytes:
        rings = [
            [
                struct.pack(f"{byte_order}2d", p["x"], p["y"]) + bytes(8 * extra_axes)
                for p in ring
            ]
            for ring in rings
        ]
        lines = list(map(prefix_with_count, rings))
        return encode_header(kind) + (
            rings[0][0]
            if kind == "Point"
            else prefix_with_count(lines) if kind == "Polygon" else lines[0]
        )

    pieces = [encode_piece(**piece) for piece in geom["pieces"]]
    return (
        pieces[0]
        if geom["kind"] in kinds[:3]
        else encode_header(geom["kind"]) + prefix_with_count(pieces)
    )
