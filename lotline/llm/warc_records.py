"""Parse and serialize individual WARC records (ISO 28500), each stored as one gzip member."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

NO_URL = "about:blank"

_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 20


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        header, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = header.decode(errors="replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError("the data does not start like a WARC record")
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        return cls(fields, rest[: int(fields["content-length"])])

    @classmethod
    def unpack(cls, gzip_member: bytes) -> "Record":
        return cls.parse(zlib.decompress(gzip_member, _GZIP_WBITS))

    @property
    def page_id(self) -> int | None:
        return int(self.fields["page-id"]) if "page-id" in self.fields else None

    @property
    def payload(self) -> bytes:
        """The raw HTTP message body, or the whole block if it is not an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(b"\r\n\r\n")[2] if is_http else self.block

    def describes(self, payload: bytes) -> bool:
        """Check a payload against the record's hex or Base32 digest. A missing or unsupported digest passes."""
        algorithm, _, expected = (
            self.fields.get("warc-payload-digest", "").lower().partition(":")
        )
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            return True
        digest = hashlib.new(algorithm, payload).digest()
        return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
            digest
        ).decode().lower().rstrip("=")


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record into a single gzip member."""
    return zlib.compress(record, level, _GZIP_WBITS)


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: lotline\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    digest: str,
    payload: bytes,
    original: list | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit with only the HTTP headers if ``original`` (id and URL) is given."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(*original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original[1]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return _serialize_record(
        fields, http_headers if original else http_headers + payload
    )


def iter_record_headers(file: BinaryIO) -> Iterator[tuple[Record, int, int]]:
    """Yield each record without its block, plus the offset and length of its gzip member. Uses bounded memory."""
    offset, data = 0, b""
    while data := data or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        prefix = b""
        length = 0
        uncompressed_size = 0
        while not decompressor.eof:
            if not (data := data or file.read(_READ_BYTES)):
                raise ValueError("the file ends within a record")
            chunk = decompressor.decompress(data)
            prefix += chunk[: _MAX_HEADER_BYTES - len(prefix)]
            length = length + len(data) - len(decompressor.unused_data)
            uncompressed_size = uncompressed_size + len(chunk)
            data = decompressor.unused_data
        record = Record.parse(prefix)
        if (
            uncompressed_size
            > prefix.index(b"\r\n\r\n") + int(record.fields["content-length"]) + 8
        ):
            raise ValueError(
                "the file is not compressed record by record, so it cannot be read by byte range"
            )
        yield record._replace(block=b""), offset, length
        offset += length


def _serialize_record(fields: dict, block: bytes) -> bytes:
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )


def _record_id(*key_parts) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _target_uri(url: str | None) -> str:
    return quote(url, _URI_PUNCTUATION) if url else NO_URL
