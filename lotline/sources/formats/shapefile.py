"""Shapefile reader, based on the ESRI Shapefile Technical Description (1998) and the dBASE III table format."""

import codecs
import re
import struct
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotline.functions.projection import EPSG_SYSTEMS
from lotline.kernels.arrays import (
    nest,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    build_struct_array,
    read_at_offsets,
)
from lotline.sources.formats.chunks import (
    Blob,
    Chunk,
    DecodedChunk,
    IncompleteLayerError,
    attribute_lists,
    is_selected,
)

SIDECARS = ["shx", "dbf", "prj", "cpg"]

_FILE_CODE = 9994
_HEADER_BYTES = 100
_INDEX_ENTRY_BYTES = 8
_NULL = 0
_POINT = 1
_LINE = 3
_POLYGON = 5
_MULTIPOINT = 8

# Z variants add 10 to the base shape type and M variants add 20. Both start with the base type's record layout.
_KNOWN_TYPES = [
    _NULL,
    *[
        base + offset
        for base in (_POINT, _LINE, _POLYGON, _MULTIPOINT)
        for offset in (0, 10, 20)
    ],
]
_PIECE_KINDS = {
    _POINT: "Point",
    _LINE: "LineString",
    _POLYGON: "Polygon",
    _MULTIPOINT: "Point",
}
_VERTEX_BYTES = 16


def split_shapefile(
    shp: Blob, sidecars: Mapping[str, Blob], chunk_bytes: int
) -> Iterator[Chunk]:
    """Split a layer into record ranges using its headers and index, without reading the records."""
    for suffix in ("shx", "dbf"):
        if suffix not in sidecars:
            raise IncompleteLayerError(f"the shapefile has no .{suffix}")
    shp = _slice_to_declared_length(shp)
    shx = _slice_to_declared_length(sidecars["shx"])
    dbf = sidecars["dbf"]
    total_records, header_bytes, row_bytes = struct.unpack(
        "<4xIHH", dbf.slice(0, 12).read()
    )
    if shx.size != _HEADER_BYTES + total_records * _INDEX_ENTRY_BYTES:
        raise ValueError("the .shx and the .dbf disagree on the number of records")
    prj = (
        sidecars["prj"].read().decode(errors="replace").strip()
        if "prj" in sidecars
        else ""
    )
    srid = _parse_srid(prj)
    encoding = parse_code_page(sidecars["cpg"].read()) if "cpg" in sidecars else None

    records_per_chunk = max(total_records * chunk_bytes // (shp.size + dbf.size), 1)
    for first_record in range(0, max(total_records, 1), records_per_chunk):
        num_records = min(records_per_chunk, total_records - first_record)
        index = shx.slice(
            _HEADER_BYTES + first_record * _INDEX_ENTRY_BYTES,
            num_records * _INDEX_ENTRY_BYTES,
        )
        starts, ends = _record_ranges(index.read())
        start, end = (starts.min(), ends.max()) if num_records else (0, 0)
        rows = dbf.slice(
            header_bytes + first_record * row_bytes, num_records * row_bytes
        )
        parts = [index, shp.slice(start, end - start), dbf.slice(0, header_bytes), rows]
        yield Chunk(
            parts, srid, encoding, None if srid in EPSG_SYSTEMS else prj or None
        )


class ShapefileRecords:
    """The records of one chunk. Columns are decoded lazily, and the .shp is read only for geometries."""

    def __init__(self, chunk: Chunk):
        self.index, self.shapes, header, rows = *chunk.parts[:2], *(
            part.read() for part in chunk.parts[2:]
        )
        self.encoding = chunk.encoding
        self.srid = chunk.srid
        self.fields = _fields(header, chunk.encoding)
        table_shape = (
            self.index.size // _INDEX_ENTRY_BYTES,
            struct.unpack_from("<H", header, 10)[0],
        )
        self.table = np.frombuffer(rows, np.uint8).reshape(table_shape)
        self.deleted = self.table[:, 0] == ord("*")

    def __len__(self) -> int:
        return len(self.table)

    def texts(self, field: str) -> pa.Array:
        """Decode one field as strings, trimming ASCII space padding."""
        return _decode_text_field([self], field)

    def geometries(self, skip_mask: np.ndarray) -> pa.Array:
        """Decode the geometries, dropping Z and M values. Records flagged in ``skip_mask`` become null shapes."""
        return _decode_shapes([self], skip_mask)


def decode_shapefile(
    chunk: Chunk, fields: Collection[str] | None = None
) -> DecodedChunk:
    """Decode one chunk's features into columnar form, with the selected ``fields`` as attributes."""
    return decode_shapefiles([chunk], fields)[0]


def decode_shapefiles(
    chunks: Sequence[Chunk], fields: Collection[str] | None = None
) -> list[DecodedChunk]:
    """Decode chunks like ``decode_shapefile``, batching those with the same field names, encoding and SRID."""
    groups = defaultdict(dict)
    decoded = [None] * len(chunks)
    for chunk_index, records in enumerate(map(ShapefileRecords, chunks)):
        groups[tuple(records.fields), records.encoding, records.srid][
            chunk_index
        ] = records
    for (field_names, *_), records_by_chunk in groups.items():
        layers = list(records_by_chunk.values())
        offsets = sizes_to_offsets(list(map(len, layers)))
        deleted = np.concatenate([layer.deleted for layer in layers])
        attrs = attribute_lists(
            {
                name: _decode_text_field(layers, name)
                for name in field_names
                if is_selected(name, fields)
            },
            len(deleted),
        )
        rows = build_struct_array(attrs=attrs, geom=_decode_shapes(layers, deleted))
        for (chunk_index, records), start, end in zip(
            records_by_chunk.items(), offsets, offsets[1:]
        ):
            decoded[chunk_index] = DecodedChunk(
                rows[start:end], field_names, records.deleted
            )
    return decoded


def _slice_to_declared_length(file: Blob) -> Blob:
    file_code, num_words = struct.unpack_from(
        ">i20xi", file.slice(0, _HEADER_BYTES).read()
    )
    if file_code != _FILE_CODE:
        raise ValueError("the file does not start like a shapefile")
    return file.slice(0, 2 * num_words)


def _record_ranges(index: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each record's content. Index values are in 16-bit words."""
    offsets, sizes = np.frombuffer(index, ">i4").astype(np.int64).reshape(-1, 2).T * 2
    return offsets + 8, offsets + 8 + sizes


def _parse_srid(prj: str) -> int | None:
    codes = re.findall(r'AUTHORITY\s*\[\s*"[^"]*"\s*,\s*"?(\d{1,9})"?\s*\]', prj)
    return int(codes[-1]) if codes else None


def parse_code_page(cpg: bytes) -> str | None:
    """Return the codec name for a .cpg file, which holds an encoding name or a code page number."""
    name = cpg.decode("utf-8-sig").strip().removeprefix("ANSI ")
    if name.isdigit():
        name = f"iso8859-{name[4:]}" if name.startswith("8859") else f"cp{name}"
    return codecs.lookup(name).name if name else None


def _fields(header: bytes, encoding: str) -> dict[str, slice]:
    """Map each field name to its byte range in a .dbf row. The first byte of a row is the deletion flag."""
    fields, start = {}, 1
    for offset in range(32, len(header) - 31, 32):
        if header[offset] == 0x0D:
            break
        name = header[offset : offset + 11].partition(b"\0")[0]
        width = header[offset + 16]
        fields[name.decode(encoding, "replace")] = slice(start, start + width)
        start += width
    return fields


def _decode_text_field(layers: list[ShapefileRecords], field: str) -> pa.Array:
    """Decode one field as strings for all rows. Only non-ASCII values are decoded individually."""
    columns = [layer.table[:, layer.fields[field]] for layer in layers]
    row_counts, widths = zip(*[column.shape for column in columns])
    data = np.concatenate(columns, axis=None)
    offsets = sizes_to_offsets(np.repeat(widths, row_counts)).astype(np.int32)
    values = pa.Array.from_buffers(
        pa.binary(), sum(row_counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    if len(non_ascii_offsets := np.flatnonzero(data >= 0x80)):
        is_non_ascii = (
            np.bincount(
                np.searchsorted(offsets, non_ascii_offsets, "right") - 1,
                minlength=len(values),
            )
            > 0
        )
        transcoded = [
            value.decode(layers[0].encoding, "replace").encode()
            for value in values.filter(is_non_ascii).to_pylist()
        ]
        values = pc.replace_with_mask(values, is_non_ascii, pa.array(transcoded))
    return pc.ascii_ltrim(pc.ascii_rtrim(values.view(pa.string()), " \0"), " ")


def _decode_shapes(layers: list[ShapefileRecords], skip_mask: np.ndarray) -> pa.Array:
    """Decode the geometries of all rows from the chunks' concatenated .shp bytes."""
    starts, ends = _record_ranges(b"".join(layer.index.read() for layer in layers))
    layer_indices = sizes_to_parent_indices(list(map(len, layers)))
    base_offsets = np.full(len(layers), 1 << 62)
    np.minimum.at(base_offsets, layer_indices, starts)
    shift = (
        sizes_to_offsets([layer.shapes.size for layer in layers])[:-1] - base_offsets
    )[layer_indices]
    data = b"".join(layer.shapes.read() for layer in layers)
    return _parse_geometries(
        data, starts + shift, ends + shift, skip_mask, layers[0].srid
    )


def _parse_geometries(
    data: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    deleted: np.ndarray,
    srid: int | None,
) -> pa.Array:
    def read_uint32(mask: np.ndarray, offset: int) -> np.ndarray:
        values = np.zeros(len(starts), np.int64)
        values[mask] = read_at_offsets(data, starts[mask] + offset, "<u4")
        return values

    shape_types = read_uint32(~deleted, 0)
    if unknown_types := set(shape_types.tolist()) - set(_KNOWN_TYPES):
        raise ValueError(f"shape type {min(unknown_types)} is not supported")
    shape_types %= 10
    has_parts = (shape_types == _LINE) | (shape_types == _POLYGON)
    part_counts = read_uint32(has_parts, 36)
    vertex_counts = (
        read_uint32(has_parts, 40)
        + read_uint32(shape_types == _MULTIPOINT, 36)
        + (shape_types == _POINT)
    )
    first_vertex = starts + np.select(
        [has_parts, shape_types == _MULTIPOINT], [44 + 4 * part_counts, 40], 4
    )
    if (first_vertex + _VERTEX_BYTES * vertex_counts > ends)[~deleted].any():
        raise ValueError("a shape is longer than its record")

    # Each part becomes a ring, as does each vertex of a shape without parts. Empty parts are dropped.
    ring_counts = np.where(has_parts, part_counts, vertex_counts)
    record_indices, ring_starts = np.repeat(
        np.arange(len(starts)), ring_counts
    ), concat_ranges(np.zeros_like(starts), ring_counts)
    ring_starts[has_parts[record_indices]] = read_at_offsets(
        data, concat_ranges(starts + 44, part_counts, 4), "<u4"
    )
    ring_ends = np.minimum(
        np.where(
            np.diff(record_indices, append=-1) == 0,
            np.roll(ring_starts, -1),
            vertex_counts[record_indices],
        ),
        vertex_counts[record_indices],
    )
    record_indices, ring_starts, ring_sizes = (
        column[ring_starts < ring_ends]
        for column in (record_indices, ring_starts, ring_ends - ring_starts)
    )
    vertex_offsets = concat_ranges(
        first_vertex[record_indices] + _VERTEX_BYTES * ring_starts,
        ring_sizes,
        _VERTEX_BYTES,
    )
    x = read_at_offsets(data, vertex_offsets, "<f8")
    y = read_at_offsets(data, vertex_offsets + 8, "<f8")
    if not (np.isfinite(x).all() and np.isfinite(y).all()):
        raise ValueError("a coordinate is not a finite number")

    is_first_ring = np.diff(record_indices, prepend=-1) != 0
    piece_starts = np.flatnonzero(
        (shape_types[record_indices] != _POLYGON)
        | is_first_ring
        | _are_clockwise(x, y, ring_sizes)
    )
    piece_counts = np.bincount(record_indices[piece_starts], minlength=len(starts))
    type_names = pa.array(
        [
            prefix + _PIECE_KINDS.get(type_code, "")
            for prefix in ("", "Multi")
            for type_code in range(10)
        ]
    )
    piece_rings = nest(
        nest(build_struct_array(x=x, y=y), ring_sizes),
        np.diff(piece_starts, append=len(record_indices)),
    )
    return build_struct_array(
        absent=shape_types == _NULL,
        kind=type_names.take(
            shape_types + 10 * ((piece_counts > 1) | (shape_types == _MULTIPOINT))
        ),
        srid=pa.repeat(pa.scalar(srid, pa.int32()), len(starts)),
        pieces=nest(
            build_struct_array(
                kind=type_names.take(shape_types[record_indices[piece_starts]]),
                rings=piece_rings,
            ),
            piece_counts,
        ),
    )


def _are_clockwise(x: np.ndarray, y: np.ndarray, ring_sizes: np.ndarray) -> np.ndarray:
    ring_indices = np.repeat(np.arange(len(ring_sizes)), ring_sizes)
    x = x - x[np.cumsum(ring_sizes) - ring_sizes][ring_indices]
    return (
        np.bincount(
            ring_indices[1:],
            (x[1:] + x[:-1]) * np.diff(y) * (np.diff(ring_indices) == 0),
            len(ring_sizes),
        )
        < 0
    )
