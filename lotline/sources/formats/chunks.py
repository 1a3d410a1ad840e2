"""Data types and helpers shared by the format readers and the Spark jobs that run them."""

import io
from collections.abc import Collection, Mapping
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from lotline.kernels.arrays import nest, build_struct_array
from lotline.paths import task_file_system

BLOB_TYPE = "struct<uri:string,start:bigint,size:bigint,data:binary>"
CHUNK_TYPE = f"struct<parts:array<{BLOB_TYPE}>,srid:int,encoding:string,prj:string>"


class IncompleteLayerError(ValueError):
    """Raised when a layer is missing a required file."""


class Blob(NamedTuple):
    """Bytes stored inline in ``data``, or a lazily read byte range of the file at ``uri``."""

    uri: str | None
    start: int
    size: int
    data: bytes | None

    @classmethod
    def of(cls, data: bytes) -> "Blob":
        return cls(None, 0, len(data), data)

    def slice(self, start: int, size: int) -> "Blob":
        """Return a byte range of this blob. An out-of-bounds range indicates a truncated file and raises ValueError."""
        start, size = int(start), int(size)
        if min(start, size) < 0 or start + size > self.size:
            raise ValueError("the file is shorter than its header says")
        if self.data is not None:
            return Blob.of(self.data[start : start + size])
        return Blob(self.uri, self.start + start, size, None)

    def read(self) -> bytes:
        if self.data is not None:
            return self.data
        with self.open() as stream:
            return stream.read_at(self.size, self.start)

    def peek(self, start: int, size: int) -> bytes:
        """Read up to ``size`` bytes from offset ``start``."""
        return self.slice(start, min(size, self.size - start)).read()

    def open(self) -> BinaryIO:
        """Open the entire underlying file for random access."""
        if self.data is not None:
            return io.BytesIO(self.data)
        file_system, path = task_file_system(self.uri)
        return file_system.open_input_file(path)


class Chunk(NamedTuple):
    """A range of records that can be decoded independently. The layout of ``parts`` is format-specific."""

    parts: list[Blob]
    srid: int | None = None
    encoding: str | None = None
    prj: str | None = None

    def joined(self) -> bytes:
        return b"".join(part.read() for part in self.parts)


class DecodedChunk(NamedTuple):
    """A chunk's ``rows`` in file order (a struct array or dictionaries), with its field names and deletion mask."""

    rows: pa.StructArray | list[dict]
    fields: tuple[str, ...] = ()
    deleted: np.ndarray | None = None

    @property
    def live(self) -> np.ndarray:
        """The indices of the rows that are not deleted."""
        return (
            np.arange(len(self.rows))
            if self.deleted is None
            else np.flatnonzero(~self.deleted)
        )

    @property
    def records(self) -> list[dict]:
        """The rows that are not deleted, as dictionaries."""
        return (
            self.rows
            if isinstance(self.rows, list)
            else self.rows.take(self.live).to_pylist()
        )


def is_selected(name: str, selected_names: Collection[str] | None) -> bool:
    """Return whether the lowercased field or column name is in ``selected_names``. None selects all names."""
    return selected_names is None or name.lower() in selected_names


def attribute_lists(columns: Mapping[str, pa.Array], num_rows: int) -> pa.Array:
    """Convert string columns to one list of (field name, value) pairs per row."""
    row_indices, field_indices = np.divmod(
        np.arange(num_rows * len(columns)), max(len(columns), 1)
    )
    values = (
        pa.chunked_array(list(columns.values()), pa.string())
        .combine_chunks()
        .take(field_indices * num_rows + row_indices)
    )
    return nest(
        build_struct_array(
            k=pa.array(list(columns), pa.string()).take(field_indices), v=values
        ),
        np.full(num_rows, len(columns)),
    )
