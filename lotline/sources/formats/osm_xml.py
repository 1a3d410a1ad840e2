"""Reader for OSM 0.6 XML."""

import re
from collections.abc import Collection, Iterator, Mapping
from xml.parsers import expat

from lotline.sources.formats.chunks import Blob, Chunk, DecodedChunk, is_selected

_KINDS = ("node", "way", "relation")
_ELEMENT_START = re.compile(rb"<(?:node|way|relation)\s")
_SEARCH_BYTES = 1 << 16
_MAX_MATCH_LENGTH = len("<relation ")

# Delimiters of comments, CDATA sections and processing instructions, all of which can contain arbitrary text.
_OPAQUE_ENDS = {
    b"<!--": re.compile(rb"-->"),
    b"<![CDATA[": re.compile(rb"]]>"),
    b"<?": re.compile(rb"\?>"),
}
_OPAQUE_START = re.compile(b"|".join(map(re.escape, _OPAQUE_ENDS)))


def split_osm_xml(
    file: Blob, sidecars: Mapping[str, Blob], chunk_bytes: int, careful: bool = False
) -> Iterator[Chunk]:
    """Split a document at element boundaries and wrap each chunk as a standalone document.

    Attribute values cannot contain an unescaped '<', so only the bytes near each split point are read. A split
    inside a comment produces a chunk that fails to parse. Such a file must be split again with
    ``careful=True``, which scans the entire file for comments.
    """
    header_end = (
        _find_next_element(file, 0, 0) if file.size > chunk_bytes else file.size
    )
    start = header_end
    while (
        end := _find_next_element(
            file, start + chunk_bytes, start if careful else file.size
        )
    ) < file.size:
        yield Chunk(
            [
                file.slice(0, header_end),
                file.slice(start, end - start),
                Blob.of(b"</osm>"),
            ]
        )
        start = end
    yield Chunk([file.slice(0, header_end), file.slice(start, file.size - start)])


def decode_osm_xml(
    chunk: Chunk,
    kinds: Collection[str] = _KINDS,
    columns: Collection[str] | None = None,
) -> DecodedChunk:
    """Decode the elements of the given ``kinds``. Tags and members are left empty unless ``columns`` selects them."""
    elements, current = [], None
    include_members, include_tags = is_selected("members", columns), is_selected(
        "tags", columns
    )

    def handle_root_element(name: str, attributes: dict) -> None:
        if name != "osm":
            raise ValueError(f"the root element is <{name}>, not <osm>")
        parser.StartElementHandler = handle_start_element

    def handle_start_element(name: str, attributes: dict) -> None:
        nonlocal current
        if name == "nd" and current and include_members:
            current["members"].append(("node", _parse_id(attributes["ref"]), ""))
        elif name == "tag" and current and include_tags:
            current["tags"][attributes["k"]] = attributes["v"]
        elif name == "member" and current and include_members:
            current["members"].append(
                (
                    attributes["type"],
                    _parse_id(attributes["ref"]),
                    attributes.get("role", ""),
                )
            )
        elif name in kinds:
            current = {
                "kind": name,
                "id": _parse_id(attributes["id"]),
                "members": [],
                "tags": {},
            }
            if name == "node":
                current.update(
                    (axis, float(attributes[axis]))
                    for axis in ("lon", "lat")
                    if axis in attributes
                )
            current["version"], current["timestamp"] = attributes.get(
                "version"
            ), attributes.get("timestamp")
            current["action"] = attributes.get("action")
            elements.append(current)
        elif name in _KINDS or name == "changeset":
            current = None

    parser = expat.ParserCreate()
    parser.StartElementHandler = handle_root_element
    parser.Parse(chunk.joined(), True)
    return DecodedChunk(elements)


def _parse_id(text: str) -> int:
    osm_id = int(text)
    if osm_id.bit_length() > 63:
        raise ValueError(f"the id {text} does not fit in 64 bits")
    return osm_id


def _find_next_element(file: Blob, offset: int, scan_from: int) -> int:
    """Find the first element start at or after ``offset``, skipping comments that open at or after ``scan_from``."""
    while True:
        element_start, _ = _find_pattern(file, _ELEMENT_START, offset, file.size)
        opaque_start, delimiter = _find_pattern(
            file, _OPAQUE_START, scan_from, element_start
        )
        if opaque_start >= element_start:
            return element_start
        scan_from, _ = _find_pattern(
            file, _OPAQUE_ENDS[delimiter], opaque_start + len(delimiter), file.size
        )
        offset = max(offset, scan_from)


def _find_pattern(
    file: Blob, pattern: re.Pattern, start: int, stop: int
) -> tuple[int, bytes]:
    """Return the offset and bytes of the first match from ``start``, or an offset >= ``stop`` if none precedes it."""
    for offset in range(start, stop, _SEARCH_BYTES):
        if match := pattern.search(
            file.peek(offset, _SEARCH_BYTES + _MAX_MATCH_LENGTH)
        ):
            return offset + match.start(), match[0]
    return file.size, b""
