"""GeoJSON feature collections (RFC 7946) and CSV files of points (RFC 4180), both in degrees.

Neither format has an index, so large files are split at record boundaries guessed from the bytes near each
split point. The first incorrect split always produces a chunk that fails to parse. The file must then be
split again with ``careful=True``, which tracks quoting from the start of the file.
"""

import codecs
import json
import re
from array import array
from collections.abc import Collection, Iterator, Mapping
from itertools import chain, compress
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

from lotline.functions.projection import WGS84
from lotline.kernels.arrays import nest, sizes_to_parent_indices, build_struct_array
from lotline.sources.formats.chunks import (
    Blob,
    Chunk,
    DecodedChunk,
    attribute_lists,
    is_selected,
)

_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_FEATURES_KEY = re.compile(rb'"features"\s*:\s*\Z')
_KEY_WINDOW = 256
_SEARCH_BYTES = 1 << 16

_FIELD = rb'(?:"[^"]*+")*+(?!")[^,\r\n]*+'
_RECORD = rb"%s(?:,%s)*+[\r\n]" % (_FIELD, _FIELD)
_HEADER = re.compile(rb"(?:%s)?+[\r\n]*+%s" % (codecs.BOM_UTF8, _RECORD))
_RECORDS = re.compile(rb"(?:%s)++" % _RECORD)
_WELL_QUOTED = re.compile(rb'(?:[^"]++|(?<=[^,\r\n])"|(?:"[^"]*+")++(?![^,\r\n]))*+')
_CLOSING_QUOTE = re.compile(rb'[^,\r\n"]"(?:"")*+(?=[,\r\n])')
_REST_OF_RECORD = re.compile(rb'(?:[^"\r\n]++|"[^"]*+")*+[\r\n]')
_BEFORE_FEATURE = re.compile(
    rb'\}\s*+(,)\s*+\{[^{}]*?"(?:Feature"|(?:geometry|properties)"\s*:)'
)


def split_csv(
    file: Blob, sidecars: Mapping[str, Blob], chunk_bytes: int, careful: bool = False
) -> Iterator[Chunk]:
    """Split a CSV file into chunks of about ``chunk_bytes``, each with a copy of the header."""
    start = (
        _find_match_end(_HEADER, file, 0, _SEARCH_BYTES)
        if file.size > chunk_bytes
        else 0
    )
    header = file.slice(0, start)
    while start + chunk_bytes < file.size:
        end = (
            _find_match_end(_RECORDS, file, start, chunk_bytes)
            if careful
            else _likely_record_end(file, start + chunk_bytes)
        )
        yield Chunk([header, file.slice(start, end - start)], WGS84)
        start = end
    yield Chunk([header, file.slice(start, file.size - start)], WGS84)


def decode_csv(chunk: Chunk, fields: Collection[str] | None = None) -> DecodedChunk:
    """Decode CSV records into columnar features. Geometry is null unless ``lon`` and ``lat`` are finite numbers."""
    data = (
        chunk.joined().decode(chunk.encoding).encode().removeprefix(codecs.BOM_UTF8)
        + b"\n"
    )
    if not _WELL_QUOTED.fullmatch(data):
        raise ValueError(
            "a quoted field is not closed, or text follows its closing quote"
        )

    def parse(text: bytes, **convert_options) -> pa.Table:
        read_options = csv.ReadOptions(use_threads=False, block_size=len(text))
        parse_options = csv.ParseOptions(newlines_in_values=True)
        return csv.read_csv(
            pa.py_buffer(text),
            read_options,
            parse_options,
            csv.ConvertOptions(**convert_options),
        )

    header = parse(data[: _HEADER.match(data).end()]).column_names
    if not {"lon", "lat"} <= set(header):
        raise ValueError("the header does not name lon and lat")
    names = [name for name in dict.fromkeys(header) if name not in ("lon", "lat")]
    selected_names = [name for name in names if is_selected(name, fields)]
    # Duplicate column names resolve to the last occurrence, which requires reading all columns.
    include_columns = (
        ["lon", "lat", *selected_names] if len(set(header)) == len(header) else []
    )
    table = parse(
        data,
        column_types=dict.fromkeys(header, pa.string()),
        include_columns=include_columns,
    )
    columns = {
        name: column.combine_chunks()
        for name, column in zip(table.column_names, table.columns)
    }

    x = _parse_numbers(columns["lon"])
    y = _parse_numbers(columns["lat"])
    ones = np.ones(len(table), np.int64)
    geom_types = pa.repeat("Point", len(table))
    pieces = nest(
        build_struct_array(
            kind=geom_types, rings=nest(nest(build_struct_array(x=x, y=y), ones), ones)
        ),
        ones,
    )
    geom = build_struct_array(
        ~(np.isfinite(x) & np.isfinite(y)),
        kind=geom_types,
        srid=np.int32(WGS84 * ones),
        pieces=pieces,
    )
    attrs = attribute_lists(
        {name: columns[name] for name in selected_names}, len(table)
    )
    return DecodedChunk(build_struct_array(attrs=attrs, geom=geom), tuple(names))


def _parse_numbers(strings: pa.Array) -> np.ndarray:
    strings = pc.ascii_trim_whitespace(strings)
    return (
        pc.if_else(pc.match_substring_regex(strings, _NUMBER_PATTERN), strings, "nan")
        .cast(pa.float64())
        .to_numpy()
    )


def split_geojson(
    file: Blob, sidecars: Mapping[str, Blob], chunk_bytes: int, careful: bool = False
) -> Iterator[Chunk]:
    """Split a feature collection at the commas between its features.

    The last chunk is the original document with only the remaining features. Every other chunk has three
    parts that form a bare JSON array, which fails to parse if it extends past the end of the features.
    """
    if file.size <= chunk_bytes:
        yield Chunk([file], WGS84)
        return
    separators = _feature_separators(file, chunk_bytes if careful else _SEARCH_BYTES)
    features_start = start = next(separators) + 1
    for split_offset in (
        separators
        if careful
        else _likely_feature_commas(file, features_start, chunk_bytes)
    ):
        yield Chunk(
            [Blob.of(b"["), file.slice(start, split_offset - start), Blob.of(b"]")],
            WGS84,
        )
        start = split_offset + 1
    yield Chunk(
        [file.slice(0, features_start), file.slice(start, file.size - start)], WGS84
    )


def decode_geojson(chunk: Chunk, fields: Collection[str] | None = None) -> DecodedChunk:
    """Decode GeoJSON into columnar features. Non-string values of the selected ``fields`` are kept as JSON text."""
    parsed = json.loads(chunk.joined().decode("utf-8-sig"))
    features = parsed if len(chunk.parts) == 3 else parsed["features"]
    properties = [feature.get("properties") or {} for feature in features]
    keys, sizes = _flatten_with_sizes(properties)
    selected_by_name = {name: is_selected(name, fields) for name in dict.fromkeys(keys)}
    mask = np.fromiter(map(selected_by_name.get, keys), bool, len(keys))
    values = compress(chain.from_iterable(map(dict.values, properties)), mask.tolist())
    pairs = build_struct_array(
        k=_to_string_array(keys).filter(mask),
        v=_to_string_array(list(map(_property_text, values))),
    )
    attrs = nest(
        pairs, np.bincount(sizes_to_parent_indices(sizes)[mask], minlength=len(sizes))
    )
    geom = geometries_from_geojson([feature.get("geometry") for feature in features])
    return DecodedChunk(
        build_struct_array(attrs=attrs, geom=geom),
        tuple(_to_string_array(list(selected_by_name)).to_pylist()),
    )


def geometries_from_geojson(
    geometries: list[dict | None], srid: int | None = WGS84
) -> pa.StructArray:
    """Convert parsed GeoJSON geometries to a geometry column, dropping Z and flattening nested collections."""
    geom_types = _to_string_array(
        ["" if geometry is None else geometry["type"] for geometry in geometries]
    )
    pieces, piece_counts = _flatten_with_sizes(
        [
            () if geometry is None else list(_iter_geometry_pieces(geometry))
            for geometry in geometries
        ]
    )
    rings, ring_counts = _flatten_with_sizes([rings for _, rings in pieces])
    positions, vertex_counts = _flatten_with_sizes(rings)
    x, y = (np.asarray(array("d", map(itemgetter(axis), positions))) for axis in (0, 1))
    if not (np.isfinite(x) & np.isfinite(y)).all():
        raise ValueError("a coordinate is not a finite number")
    piece_rings = nest(nest(build_struct_array(x=x, y=y), vertex_counts), ring_counts)
    return build_struct_array(
        np.array([geometry is None for geometry in geometries], bool),
        kind=geom_types,
        srid=pa.repeat(pa.scalar(srid, pa.int32()), len(geometries)),
        pieces=nest(
            build_struct_array(
                kind=_to_string_array([piece_type for piece_type, _ in pieces]),
                rings=piece_rings,
            ),
            piece_counts,
        ),
    )


def _iter_geometry_pieces(geometry: dict) -> Iterator[tuple[str, list]]:
    geom_type = geometry["type"]
    coordinates = geometry.get("coordinates")
    for member in geometry["geometries"] if geom_type == "GeometryCollection" else ():
        yield from _iter_geometry_pieces(member)
    piece_type = geom_type.removeprefix("Multi")
    if piece_type in ("Point", "LineString", "Polygon") and coordinates:
        for part in (
            [coordinates] if piece_type == geom_type else filter(None, coordinates)
        ):
            yield piece_type, (
                part
                if piece_type == "Polygon"
                else [part] if piece_type == "LineString" else [[part]]
            )


def _flatten_with_sizes(lists: list[Collection]) -> tuple[list, np.ndarray]:
    """Return the flattened items and the size of each input list."""
    return list(chain.from_iterable(lists)), np.fromiter(
        map(len, lists), np.int64, len(lists)
    )


def _property_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return str(value) if type(value) is int else json.dumps(value, ensure_ascii=False)


def _to_string_array(strings: list[str | None]) -> pa.Array:
    """Build an Arrow string array, replacing lone surrogates (allowed in JSON but not in UTF-8) with ``?``."""
    try:
        return pa.array(strings, pa.string())
    except UnicodeEncodeError:
        return pa.array(
            [text and text.encode("utf-8", "replace").decode() for text in strings],
            pa.string(),
        )


def _find_match_end(
    pattern: re.Pattern, file: Blob, start: int, window_bytes: int
) -> int:
    """Return the end offset of a match at ``start``, growing the window as needed, or the file size if none."""
    while (
        not (match := pattern.match(file.peek(start, window_bytes)))
        and start + window_bytes < file.size
    ):
        window_bytes *= 2
    return start + match.end() if match else file.size


def _likely_record_end(file: Blob, start: int) -> int:
    """Guess the next record boundary. Quote parity up to a closing quote shows if ``start`` is in a quoted field."""
    for offset in range(start, file.size, _SEARCH_BYTES):
        window = file.peek(offset, _SEARCH_BYTES)
        closing_quote = _CLOSING_QUOTE.search(window)
        is_quoted = closing_quote and window.count(b'"', 0, closing_quote.end()) % 2
        if match := _REST_OF_RECORD.match(
            window, window.index(b'"') + 1 if is_quoted else 0
        ):
            return offset + match.end()
    return file.size


def _likely_feature_commas(file: Blob, start: int, chunk_bytes: int) -> Iterator[int]:
    """About every ``chunk_bytes``, yield the offset of a comma between an object and what looks like a feature."""
    offset = start + chunk_bytes
    while offset < file.size:
        if match := _BEFORE_FEATURE.search(file.peek(offset, _SEARCH_BYTES)):
            yield offset + match.start(1)
        offset += match.start(1) + chunk_bytes if match else _SEARCH_BYTES - _KEY_WINDOW


def _feature_separators(file: Blob, block_bytes: int) -> Iterator[int]:
    """Yield the offset of the features array's opening bracket, then of each block's last comma between features."""

    def is_features_start(position: int) -> bool:
        return bool(
            _FEATURES_KEY.search(
                file.peek(max(position - _KEY_WINDOW, 0), min(position, _KEY_WINDOW))
            )
        )

    depth, start = 0, None
    for offset, block in _iter_string_masked_blocks(file, block_bytes):
        depth_deltas = np.isin(block, list(b"[{")).astype(np.int32) - np.isin(
            block, list(b"]}")
        )
        depths = depth + np.cumsum(depth_deltas)
        positions = offset + np.arange(len(block))
        depth = depths[-1]
        if start is None:
            start = next(
                filter(
                    is_features_start,
                    positions[(block == ord("[")) & (depths == 2)].tolist(),
                ),
                None,
            )
            if start is None:
                continue
            yield start
        end = min(positions[(depths < 2) & (positions > start)][:1], default=file.size)
        yield from positions[
            (block == ord(","))
            & (depths == 2)
            & (positions > start)
            & (positions < end)
        ][-1:].tolist()
        if end < file.size:
            return
    raise ValueError("the file has no complete list of features")


def _iter_string_masked_blocks(
    file: Blob, block_bytes: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the offset and bytes of each block of JSON, with string literals zeroed out."""
    quoted = escaped = False
    for offset in range(0, file.size, block_bytes):
        data = file.peek(offset, block_bytes)
        data = re.sub(
            rb"\\.", b"__", b"_" + data[1:] if escaped else data, flags=re.DOTALL
        )
        escaped = data.endswith(b"\\")
        block = np.frombuffer(data, np.uint8)
        in_quotes = np.logical_xor.accumulate(block == ord('"')) ^ quoted
        quoted = in_quotes[-1]
        yield offset, np.where(in_quotes, 0, block)
