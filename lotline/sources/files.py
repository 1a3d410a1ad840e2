"""File tables for input files, and the Spark job that splits them into chunks and decodes them in parallel.

A *file table* has a ``file_path`` column and a ``content`` column, which holds either inline bytes or a file
reference. Files in a directory are stored by reference, so tasks read only the byte ranges they decode. Spark's
``binaryFile`` source would load each file in full, and it skips empty files and certain file names.
"""

import gzip
import lzma
import struct
import tarfile
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple
from xml.parsers.expat import ExpatError

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lotline.functions.columns import first_matching_label
from lotline.kernels.arrays import sizes_to_offsets, sizes_to_parent_indices
from lotline.kernels.batches import flat_map_rows, python_values
from lotline.kernels.contraction import coalesce_batches
from lotline.operators.skew import broadcast_if_small
from lotline.paths import SharedPath
from lotline.runtime import (
    checkpoint,
    checkpoint_with_count,
    configure_arrow_batch_size,
    task_count,
)
from lotline.sources.formats.chunks import (
    BLOB_TYPE,
    CHUNK_TYPE,
    Blob,
    Chunk,
    DecodedChunk,
    IncompleteLayerError,
)
from lotline.sources.listing import list_tree

CHUNK_BYTES = 8 << 20

OK = "ok"
CORRUPT = "corrupt"
INCOMPLETE = "incomplete"
UNSUPPORTED = "unsupported"
SKIPPED = "skipped"

# Maps file name suffixes to formats.
FORMATS = {
    ".shp": "shapefile",
    ".shx": "sidecar",
    ".dbf": "sidecar",
    ".prj": "sidecar",
    ".cpg": "sidecar",
    ".geojson": "geojson",
    ".csv": "csv",
    ".osm": "osm_xml",
    ".osm.pbf": "osm_pbf",
    ".zip": "zip",
    ".tar": "tar",
    ".tgz": "tar",
    ".tar.gz": "tar",
    ".gz": "gzip",
}

# Exceptions that the decoders raise on corrupt content. Storage errors are deliberately excluded: they fail
# the task so that Spark retries it, and never mark a valid file as corrupt.
CONTENT_ERRORS = (
    ArithmeticError,
    AttributeError,
    EOFError,
    ExpatError,
    LookupError,
    RuntimeError,
    TypeError,
    ValueError,
    gzip.BadGzipFile,
    lzma.LZMAError,
    struct.error,
    tarfile.TarError,
    zipfile.BadZipFile,
    zlib.error,
)

_CHUNK_ID_SCHEMA = "file_path string, member string, format string, status string, reason string, chunk_no int"
_CHUNK_SUMMARY_SCHEMA = f"{_CHUNK_ID_SCHEMA}, srid int, prj string, fields array<string>, slots bigint, features bigint"
_ROWS_PER_BATCH = 4096

# The fixed overhead of columnar decoding dominates for small files, so small chunks are bundled to amortize it.
_BYTES_PER_BUNDLE = 512 << 10


class Reader(NamedTuple):
    """The split and decode functions for one file format.

    ``split_again`` is the reliable fallback for formats where ``split`` can pick an invalid chunk boundary.
    ``decode_all`` is a faster, batched equivalent of calling ``decode`` on each chunk.
    """

    split: Callable[[Blob, Mapping[str, Blob], int], Iterator[Chunk]]
    decode: Callable[[Chunk], DecodedChunk]
    split_again: Callable[[Blob, Mapping[str, Blob], int], Iterator[Chunk]] | None = (
        None
    )
    decode_all: Callable[[list[Chunk]], list[DecodedChunk]] | None = None

    def decoding(self, **options) -> "Reader":
        """Return a copy of this reader with ``options`` bound to its decode functions."""
        decode_all = self.decode_all and partial(self.decode_all, **options)
        return self._replace(
            decode=partial(self.decode, **options), decode_all=decode_all
        )


@dataclass(frozen=True)
class Scan:
    """The result of a file scan. A file that cannot be read in full contributes no records."""

    _rows: DataFrame
    _chunks: DataFrame
    _record_columns: list[str]

    @property
    def report(self) -> DataFrame:
        """One row per file, with its ``status`` and either its ``features`` count or the failure ``reason``."""
        chunks_by_file = self._chunks.groupBy("file_path")
        return chunks_by_file.agg(
            F.coalesce(F.min("status"), F.lit(OK)).alias("status"),
            F.when(
                F.count("status") == 0, F.coalesce(F.sum("features"), F.lit(0))
            ).alias("features"),
            F.min("reason").alias("reason"),
        )

    @property
    def problems(self) -> DataFrame:
        """The report rows for files that could not be read."""
        return self.report.where(F.col("status") != OK).drop("features")

    @property
    def chunks(self) -> DataFrame:
        """The chunk summaries of readable files, with their ``fields`` and ``features`` count."""
        return self._chunks.where(F.col("chunk_no").isNotNull()).join(
            self.problems, "file_path", "left_anti"
        )

    def rejecting(self, problems: DataFrame) -> "Scan":
        """Return a copy that also rejects the files in ``problems`` (``file_path``, ``status``, ``reason``)."""
        return replace(
            self,
            _chunks=self._chunks.unionByName(
                checkpoint(problems), allowMissingColumns=True
            ),
        )

    def records(self, *metadata_columns: str) -> DataFrame:
        """Return records with ``file_path``, ``member`` ('' outside archives), 1-based ``record_no`` and ``srid``.

        ``metadata_columns`` names extra columns to join from ``chunks``, such as a shapefile's ``prj`` text.
        """
        join_keys = ["file_path", "member", "chunk_no"]
        record_offset = F.sum("slots").over(
            Window.partitionBy("file_path", "member").orderBy("chunk_no")
        ) - F.col("slots")
        # A valid single-chunk file needs no offset or error flag, so this lookup stays small even with many files.
        chunks = self.chunks.select(
            *join_keys, *metadata_columns, F.nullifzero(record_offset).alias("earlier")
        )
        unreadable = self._chunks.join(
            self.problems, "file_path", "left_semi"
        ).selectExpr(*join_keys, "true AS unreadable")
        chunk_lookup = chunks.dropna(
            "all", subset=[*metadata_columns, "earlier"]
        ).unionByName(unreadable, allowMissingColumns=True)
        records = self._rows.where("slot IS NOT NULL").select(
            *join_keys, "slot", "srid", *self._record_columns
        )
        records = records.join(
            broadcast_if_small(chunk_lookup), join_keys, "left"
        ).where("unreadable IS NULL")
        record_no = (F.zeroifnull("earlier") + F.col("slot") + 1).alias("record_no")
        return records.select(
            "file_path",
            "member",
            record_no,
            "srid",
            *metadata_columns,
            *self._record_columns,
        )


def file_format(name: Column) -> Column:
    """Return the format for the longest matching suffix, or 'other' if none matches."""
    longest_first = sorted(FORMATS, key=len, reverse=True)
    return first_matching_label(
        *[(name.endswith(suffix), FORMATS[suffix]) for suffix in longest_first],
        otherwise="other",
    )


def file_name(path: Column | str) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the parent directory of a path, without the trailing '/'."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def without_suffix(path: Column | str) -> Column:
    """Strip the last suffix from a path."""
    return F.regexp_replace(path, r"\.[^./]*\z", "")


def files_from_table(deliveries: DataFrame) -> DataFrame:
    """Build a file table from a DataFrame with ``file_path`` and ``file_bytes`` columns."""
    return deliveries.selectExpr(
        "file_path",
        f"CAST(struct(NULL, 0, length(file_bytes), file_bytes) AS {BLOB_TYPE}) AS content",
    )


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Build a file table with relative paths for a directory tree, or for a single file and its sidecars."""
    path = SharedPath(spark, source)
    if not path.exists():
        raise FileNotFoundError(f"the source {path.uri} does not exist")
    schema, root = f"file_path string, content {BLOB_TYPE}", path.uri
    if path.is_file():
        root, source_name = path.uri.rsplit("/", 1)
        sidecars = [
            source_name.removesuffix(".shp") + suffix
            for suffix, fmt in FORMATS.items()
            if fmt == "sidecar"
        ]
        files = {
            name: file
            for name in (source_name, *sidecars)
            if (file := SharedPath(spark, f"{root}/{name}")).is_file()
        }
        return spark.createDataFrame(
            [(name, (file.uri, 0, file.size(), None)) for name, file in files.items()],
            schema,
        )
    content = F.struct(
        F.concat(F.lit(f"{root}/"), "path"), F.lit(0), "size", F.lit(None)
    ).cast(BLOB_TYPE)
    return list_tree(spark, root).select(
        F.col("path").alias("file_path"), content.alias("content")
    )


def scan_files(
    sources: DataFrame,
    readers: Mapping[str, Reader],
    record_schema: Mapping[str, str],
    encoding: str = "utf-8",
    chunk_bytes: int = CHUNK_BYTES,
    keep_records: bool = True,
) -> Scan:
    """Split each source into chunks, repartition the chunks across the cluster, and decode them in parallel.

    ``sources`` has ``file_path``, ``member``, ``format``, ``content`` and an optional ``sidecars``
    map. Rows with null content only pass their ``status`` and ``reason`` through to the report.
    ``encoding`` is the default for layers that declare none. If ``keep_records`` is false, records are only counted.
    """
    configure_arrow_batch_size(sources.sparkSession)
    record_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in record_schema.items()
    )
    fallback_readers = {
        fmt: Reader(reader.split_again, reader.decode)
        for fmt, reader in readers.items()
        if reader.split_again
    }
    can_retry = F.col("status").isNotNull() & F.col("format").isin(*fallback_readers)

    def split_and_decode(
        files: DataFrame, format_readers: Mapping[str, Reader]
    ) -> tuple[DataFrame, DataFrame, int]:
        chunks = flat_map_rows(
            files,
            partial(_split_source, format_readers, chunk_bytes),
            f"{_CHUNK_ID_SCHEMA}, chunk {CHUNK_TYPE}",
            _size,
        )
        chunks = chunks.repartition(
            task_count(sources.sparkSession), "file_path", "member", "chunk_no"
        )
        rows = _decode_chunks(
            chunks, format_readers, encoding, record_ddl, keep_records
        )
        rows = checkpoint(rows) if keep_records else rows
        summaries = rows.where("slot IS NULL").drop("slot", *record_schema)
        # Only a file with multiple chunks can have an invalid chunk boundary.
        was_split = (
            F.max("chunk_no").over(Window.partitionBy("file_path")) > 0
            if fallback_readers
            else F.lit(False)
        )
        summaries, retryable_count = checkpoint_with_count(
            summaries.withColumn("retry", was_split & can_retry), "retry"
        )
        return rows if keep_records else rows.limit(0), summaries, retryable_count

    rows, summaries, retryable_count = split_and_decode(sources, readers)
    if retryable_count:
        retry_paths = broadcast_if_small(
            summaries.where("retry").select("file_path").distinct()
        )
        retry_rows, retry_summaries, _ = split_and_decode(
            sources.join(retry_paths, "file_path", "left_semi"),
            {**readers, **fallback_readers},
        )
        rows = rows.join(retry_paths, "file_path", "left_anti").unionByName(retry_rows)
        summaries = summaries.join(retry_paths, "file_path", "left_anti").unionByName(
            retry_summaries
        )
    return Scan(rows, summaries.drop("retry"), list(record_schema))


def failure_status(error: Exception, member: str = "") -> dict:
    """Map an exception to a file status and reason. An invalid layer inside an archive marks the archive corrupt."""
    is_incomplete = isinstance(error, IncompleteLayerError) and not member
    reason = (
        str(error)
        if type(error) in (ValueError, IncompleteLayerError)
        else f"{type(error).__name__}: {error}"
    )
    return {
        "status": INCOMPLETE if is_incomplete else CORRUPT,
        "reason": f"{member}: {reason}" if member else reason,
    }


def _split_source(
    readers: Mapping[str, Reader], chunk_bytes: int, source: dict
) -> Iterator[dict]:
    content = source.pop("content")
    sidecars = {suffix: Blob(**blob) for suffix, blob in source.pop("sidecars", ())}
    if content is None:
        yield source
        return
    try:
        for chunk_no, chunk in enumerate(
            readers[source["format"]].split(Blob(**content), sidecars, chunk_bytes)
        ):
            yield source | {"chunk_no": chunk_no, "chunk": chunk}
    except CONTENT_ERRORS as error:
        yield source | failure_status(error, source["member"])


def _select_and_cast(
    rows: pa.StructArray, target_type: pa.StructType
) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [rows.field(field.name).cast(field.type) for field in target_type],
        fields=list(target_type),
    )


def _size(row: dict) -> int:
    return (
        sum(len(part.data or b"") for part in row["chunk"].parts)
        if "chunk" in row
        else 0
    )


def _decode_chunks(
    chunks: DataFrame,
    readers: Mapping[str, Reader],
    encoding: str,
    record_ddl: str,
    keep_records: bool,
) -> DataFrame:
    """Decode each chunk into one row per record, indexed by ``slot``, plus a summary row with a null ``slot``."""
    schema = DataType.fromDDL(f"{_CHUNK_SUMMARY_SCHEMA}, slot int, {record_ddl}")
    row_type = to_arrow_type(schema)
    summary_type, record_type = (
        to_arrow_type(DataType.fromDDL(ddl))
        for ddl in (_CHUNK_SUMMARY_SCHEMA, record_ddl)
    )

    def deserialize_chunk(chunk: dict) -> Chunk:
        parts = [Blob(**part) for part in chunk["parts"]]
        return Chunk(
            **chunk | {"parts": parts, "encoding": chunk["encoding"] or encoding}
        )

    def concat_records(row_groups: list) -> pa.StructArray:
        if isinstance(row_groups[0], list):
            return pa.array(list(chain.from_iterable(row_groups)), record_type)
        return _select_and_cast(pa.concat_arrays(row_groups), record_type)

    def build_record_batch(
        chunk_metadata: tuple[dict], decoded: tuple[DecodedChunk]
    ) -> pa.RecordBatch:
        row_groups = [chunk.rows for chunk in decoded]
        live_indices = [chunk.live for chunk in decoded]
        arrays = [
            concat_records(list(same_type))
            for _, same_type in groupby(
                row_groups, lambda rows: getattr(rows, "type", None)
            )
        ]
        chunk_indices = sizes_to_parent_indices(list(map(len, live_indices)))
        slots = np.concatenate(live_indices)
        records = pa.concat_arrays(arrays).take(
            sizes_to_offsets(list(map(len, row_groups)))[chunk_indices] + slots
        )
        metadata = pa.array(chunk_metadata, summary_type).take(chunk_indices)
        return pa.record_batch(
            [*metadata.flatten(), slots, *records.flatten()], schema=pa.schema(row_type)
        )

    def decode_bundle(bundle: list[dict]) -> Iterator[pa.RecordBatch]:
        summaries, rows_by_format = [], defaultdict(list)
        for row in bundle:
            (rows_by_format[row["format"]] if row["chunk"] else summaries).append(row)
        for fmt, rows in rows_by_format.items():
            format_chunks = [deserialize_chunk(row.pop("chunk")) for row in rows]
            readable = []
            for row, chunk, decoded in zip(
                rows,
                format_chunks,
                _decode_isolating_errors(readers[fmt], format_chunks),
            ):
                if isinstance(decoded, Exception):
                    summaries.append(row | failure_status(decoded, row["member"]))
                    continue
                row["srid"], counts = chunk.srid, {
                    "slots": len(decoded.rows),
                    "features": len(decoded.live),
                }
                summaries.append(
                    row | counts | {"prj": chunk.prj, "fields": decoded.fields}
                )
                readable.append((row, decoded))
            if keep_records and readable:
                yield build_record_batch(*zip(*readable))
        yield pa.RecordBatch.from_struct_array(pa.array(summaries, row_type))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles = _bundle_chunks(chain.from_iterable(map(python_values, batches)))
        return coalesce_batches(
            chain.from_iterable(map(decode_bundle, bundles)), _ROWS_PER_BATCH
        )

    return chunks.mapInArrow(decode_partition, schema)


def _bundle_chunks(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Group chunk rows into bundles limited by byte size and row count. An oversized chunk gets its own bundle."""
    bundle, bundle_size = [], 0
    for row in rows:
        size = (
            sum(part["size"] for part in row["chunk"]["parts"]) if row["chunk"] else 0
        )
        if bundle and (
            bundle_size + size > _BYTES_PER_BUNDLE or len(bundle) == _ROWS_PER_BATCH
        ):
            yield bundle
            bundle, bundle_size = [], 0
        bundle.append(row)
        bundle_size += size
    if bundle:
        yield bundle


def _decode_isolating_errors(
    reader: Reader, chunks: list[Chunk]
) -> list[DecodedChunk | Exception]:
    """Return the decoded result or exception for each chunk. A failed batch is bisected to isolate corrupt chunks."""
    if len(chunks) == 1:
        try:
            return [reader.decode(chunks[0])]
        except CONTENT_ERRORS as error:
            return [error.with_traceback(None)]
    if reader.decode_all:
        with suppress(*CONTENT_ERRORS):
            return reader.decode_all(chunks)
    mid = len(chunks) // 2
    return _decode_isolating_errors(reader, chunks[:mid]) + _decode_isolating_errors(
        reader, chunks[mid:]
    )
