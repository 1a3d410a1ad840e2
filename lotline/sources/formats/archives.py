"""Readers for zip, tar and gzip archives."""

import gzip
import math
import struct
import tarfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import BinaryIO, NamedTuple

from lotline.sources.formats.chunks import BLOB_TYPE, Blob

ZIP_ENTRY_TYPE = f"struct<name:string,method:int,checksum:bigint,size:bigint,packed_size:bigint,content:{BLOB_TYPE}>"

# Zip local file header: the signature, then the lengths of the file name and extra field that follow the header.
_LOCAL_HEADER = "<4s22xHH"
_LOCAL_SIGNATURE = b"PK\3\4"


class ZipEntry(NamedTuple):
    """A zip member's central directory metadata and its byte range in the archive."""

    name: str
    method: int
    checksum: int
    size: int
    packed_size: int
    content: Blob

    @contextmanager
    def open(self) -> Iterator[BinaryIO]:
        """Open the member as a decompressed stream. The CRC is verified once the stream is fully read."""
        header = self.content.slice(0, struct.calcsize(_LOCAL_HEADER))
        signature, *lengths = struct.unpack(_LOCAL_HEADER, header.read())
        if signature != _LOCAL_SIGNATURE:
            raise ValueError(f"the directory does not point at the member {self.name}")
        entry = zipfile.ZipInfo(self.name)
        entry.compress_type, entry.CRC, entry.file_size, entry.compress_size = self[1:5]
        with self.content.open() as stream:
            stream.seek(self.content.start + header.size + sum(lengths))
            yield zipfile.ZipExtFile(stream, "r", entry)


def zip_entries(archive: Blob) -> Iterator[ZipEntry]:
    """Yield a zip's members, reading only its central directory. Duplicate names resolve to the last entry."""
    with archive.open() as stream, zipfile.ZipFile(stream) as zip_file:
        entries = zip_file.infolist()
    end_offsets = dict(
        pairwise([*sorted({entry.header_offset for entry in entries}), archive.size])
    )
    for name, entry in {entry.filename: entry for entry in entries}.items():
        content = archive.slice(
            entry.header_offset, end_offsets[entry.header_offset] - entry.header_offset
        )
        yield ZipEntry(
            name,
            entry.compress_type,
            entry.CRC,
            entry.file_size,
            entry.compress_size,
            content,
        )


def archive_members(file_path: str, archive: Blob) -> Iterator[tuple[str, BinaryIO]]:
    """Yield each member's name and a stream to consume immediately. Duplicate names resolve to the last entry."""
    with archive.open() as stream:
        if file_path.endswith(".zip"):
            with zipfile.ZipFile(stream) as zip_file:
                yield from (
                    (name, zip_file.open(name))
                    for name in dict.fromkeys(zip_file.namelist())
                )
        elif file_path.endswith(".tar"):
            yield from _tar_members(stream, archive.size)
        elif not archive.size:
            raise ValueError("the file is empty")
        elif file_path.endswith((".tgz", ".tar.gz")):
            yield from _tar_members(gzip.GzipFile(fileobj=stream, mode="rb"))
        else:
            yield file_path.rpartition("/")[2].removesuffix(".gz"), gzip.GzipFile(
                fileobj=stream, mode="rb"
            )


def _tar_members(
    stream: BinaryIO, size: float = math.inf
) -> Iterator[tuple[str, BinaryIO]]:
    with tarfile.open(fileobj=stream, mode="r:") as tar_file:
        entries = {}
        for entry in tar_file:
            if tar_file.offset > size:
                raise ValueError("the archive is shorter than its headers say")
            entries[entry.name] = entry
        yield from (
            (name, tar_file.extractfile(entry))
            for name, entry in entries.items()
            if entry.isfile()
        )
        # tarfile treats truncation between two entries as a normal EOF, so check for the end-of-archive marker.
        stream.seek(tar_file.offset)
        if not stream.read().startswith(bytes(tarfile.BLOCKSIZE)):
            raise ValueError("the archive has no end marker")
