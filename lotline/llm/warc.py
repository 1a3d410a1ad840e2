"""Web archives: WARC 1.1 files with one gzip member per record, and random access through a capture index.

An archive folder contains ``records/*.warc.gz``, the ``index``, and ``files``, a manifest table of the
record files. Retried tasks write new files; any file missing from the manifest is an orphan.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.arrays import stream_rows
from lotline.llm.capture_index import (
    LINES_PER_BLOCK,
    LINES_PER_SHARD,
    search_index,
    url_key,
    write_index,
)
from lotline.llm.frames import (
    as_id,
    as_text,
    null_safe_join,
    materialize,
    materialize_with_join_hint,
)
from lotline.llm.warc_records import (
    Record,
    build_info_record,
    compress_record,
    build_page_record,
    iter_record_headers,
)
from lotline.paths import SharedPath, atomic_output, task_file_system
from lotline.runtime import task_count
from lotline.sinks.store import OutputExistsError
from lotline.sources.files import list_files

_LOCATION_TYPE = "struct<filename: string, offset: long, length: long>"
_CAPTURE_SCHEMA = f"page_id long, url string, date string, type string, digest string, record {_LOCATION_TYPE}"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)
_READ_RUN_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveOptions:
    """Archive write options. ``captured_at`` is the timestamp of all records and defaults to the write time."""

    captured_at: datetime | None = None
    min_revisit_bytes: int = 100
    file_bytes: int = 1 << 30
    compression_level: int = 1
    lines_per_block: int = LINES_PER_BLOCK
    lines_per_shard: int = LINES_PER_SHARD


def write_archive(
    pages: DataFrame, folder: str, options: ArchiveOptions = ArchiveOptions()
) -> None:
    """Write and index one record per row of ``page_id``, ``url`` and ``html``. The folder must be new or empty.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is stored
    as a response, and the others as revisits of it. Null ids sort last, and the URL breaks ties. Null HTML is
    written as an empty payload, a null URL as about:blank, and duplicate rows are each written with the same
    record id. Long pages are not truncated, other columns are ignored, and empty input produces an archive
    whose lookups return no rows.
    """
    root = SharedPath(pages.sparkSession, folder)
    if root.names():
        raise OutputExistsError(f"{folder} is not empty")
    date = f"{(options.captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    annotated_pages = _with_originals(pages, options.min_revisit_bytes)
    records_uri = f"{root.uri}/records"
    _index(
        stream_rows(
            annotated_pages,
            lambda rows: _write_files(rows, records_uri, date, options),
            _CAPTURE_SCHEMA,
        ),
        root.uri,
        options,
    )


def index_archive(
    spark: SparkSession, folder: str, options: ArchiveOptions = ArchiveOptions()
) -> None:
    """Index the responses and revisits in the ``.warc.gz`` files under ``<folder>/records``, from any WARC writer.

    Each file is streamed by one task. The job fails if a file is corrupt or the index already exists.
    """
    root = SharedPath(spark, folder).uri

    def scan_files(files: Iterator[tuple]) -> Iterator[tuple]:
        filesystem, records_path = task_file_system(f"{root}/records")
        for (name,) in files:
            with filesystem.open_input_stream(
                f"{records_path}/{name}", compression=None, buffer_size=1 << 20
            ) as file:
                for record, offset, length in iter_record_headers(file):
                    url, date, record_type, digest = (
                        record.fields.get(f"warc-{field}")
                        for field in ("target-uri", "date", "type", "payload-digest")
                    )
                    if record_type in ("response", "revisit"):
                        yield record.page_id, url and url.strip(
                            "<>"
                        ), date, record_type, digest, (name, offset, length)

    file_paths = (
        list_files(spark, f"{root}/records")
        .filter(F.col("file_path").endswith(".warc.gz"))
        .select("file_path")
    )
    _index(
        stream_rows(
            file_paths.repartition(task_count(spark)), scan_files, _CAPTURE_SCHEMA
        ),
        root,
        options,
    )


def find_captures(urls: DataFrame, folder: str, prefix: bool = False) -> DataFrame:
    """Look up the captures of each distinct ``url``, using a prefix match if ``prefix`` is set.

    URLs are compared by ``url_key``, and a null URL matches pages that had no URL. Returns one row per
    key and capture: ``key``, ``page_id``, ``url``, ``date``, ``type``, ``digest``, and the locations of
    the ``record`` and, for a revisit, its ``response``.
    """
    entries = search_index(
        urls.select(url_key(as_text("url")).alias("key")), f"{folder}/index", prefix
    )
    fields = F.from_json(
        F.expr("substring(value, instr(value, ' ') + 1)"),
        f"{_CAPTURE_SCHEMA}, response {_LOCATION_TYPE}",
    )
    return entries.select("key", F.inline(F.array(fields)))


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Read the captures returned by ``find_captures`` by byte range. A corrupt record fails the job.

    Returns one row per capture, with all values read from the records: ``page_id``, ``url``, ``record_type``,
    ``refers_to`` (the id of a revisit's original page) and the full ``payload``. The payload is null for a
    revisit whose response is not in this archive.
    """
    spark = captures.sparkSession
    records_uri = SharedPath(spark, f"{folder}/records").uri
    locations = captures.selectExpr(
        "record.*",
        "response.filename AS a",
        "response.offset AS b",
        "response.length AS c",
    )
    partitioned = locations.repartition(
        task_count(spark), "filename", F.floor(F.col("offset") / _READ_RUN_BYTES)
    )
    return stream_rows(
        partitioned.sortWithinPartitions("filename", "offset"),
        lambda rows: _read_records(rows, records_uri),
        _RECORD_SCHEMA,
    )


def _index(captures: DataFrame, folder: str, options: ArchiveOptions) -> None:
    """Write the index and file manifest. Revisit entries include the response location to avoid a second lookup."""
    captures = materialize(captures)
    responses, revisits = (
        captures.filter(F.col("type") == record_type)
        for record_type in ("response", "revisit")
    )
    index_rows = responses.withColumn("response", F.lit(None).cast(_LOCATION_TYPE))
    if not revisits.isEmpty():
        response_locations = (
            responses.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("record").alias("response"))
        )
        index_rows = index_rows.unionByName(
            null_safe_join(
                revisits, response_locations.hint("merge"), ["digest"], "left"
            )
        )
    value = F.concat_ws(
        " ",
        F.left(F.regexp_replace(as_text("date"), "[^0-9]", ""), F.lit(14)),
        F.to_json(F.struct("*")),
    )
    entries = materialize(
        index_rows.select(url_key("url").alias("key"), value.alias("value"))
    )
    captures.groupBy("record.filename").count().write.parquet(f"{folder}/files")
    write_index(
        entries, f"{folder}/index", options.lines_per_block, options.lines_per_shard
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload digest, a revisit flag and, for duplicate payloads, the original page's id and URL."""
    url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
    payloads = pages.select(
        as_id("page_id"), url, as_text("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn(
        "digest", F.concat(F.lit("sha256:"), F.sha2("payload", 256))
    )
    sort_key = F.struct(F.isnull("page_id").alias("is_nameless"), "page_id", "url")
    digest_groups = payloads.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = digest_groups.agg(
        F.min(sort_key).alias("first"), F.count("*").alias("count")
    ).filter("count > 1")
    originals = materialize_with_join_hint(
        duplicates.selectExpr(
            "digest", "count", "first.page_id AS first_id", "first.url AS first_url"
        )
    )
    is_revisit = F.expr(
        "count IS NOT NULL AND NOT (page_id <=> first_id AND url <=> first_url)"
    ).alias("is_revisit")
    joined = null_safe_join(payloads, originals, ["digest"], "left")
    return joined.select(
        "page_id", "url", "digest", "payload", is_revisit, "first_id", "first_url"
    )


def _write_files(
    rows: Iterator[tuple], folder: str, date: str, options: ArchiveOptions
) -> Iterator[tuple]:
    for first_row in rows:
        name = f"{uuid.uuid4().hex}.warc.gz"
        with atomic_output(f"{folder}/{name}") as stream:
            offset = stream.write(
                compress_record(
                    build_info_record(name, date), options.compression_level
                )
            )
            for page_id, url, digest, payload, is_revisit, *original in chain(
                [first_row], rows
            ):
                record = build_page_record(
                    page_id,
                    url,
                    digest,
                    payload,
                    original if is_revisit else None,
                    date,
                )
                length = stream.write(
                    compress_record(record, options.compression_level)
                )
                yield page_id, url, date, (
                    "revisit" if is_revisit else "response"
                ), digest, (name, offset, length)
                offset += length
                if offset >= options.file_bytes:
                    break


def _read_records(locations: Iterator[tuple], folder: str) -> Iterator[tuple]:
    with _RangeReader(folder) as record_reader, _RangeReader(folder) as response_reader:
        for location in locations:
            record = record_reader.record(*location[:3])
            record_type, payload, refers_to = (
                record.fields["warc-type"],
                record.payload,
                None,
            )
            if record_type == "revisit":
                response = (
                    response_reader.record(*location[3:]) if location[3] else None
                )
                payload, refers_to = (
                    (response.payload, response.page_id) if response else (None, None)
                )
            if payload is not None and not record.describes(payload):
                raise ValueError(
                    f"the payload of {record.fields['warc-record-id']} does not match its digest"
                )
            yield record.page_id, record.fields["warc-target-uri"].strip(
                "<>"
            ), record_type, refers_to, payload


class _RangeReader(ExitStack):
    """Reads individual records by byte range, keeping the most recently used file open."""

    def __init__(self, folder: str):
        super().__init__()
        self._system, self._folder = task_file_system(folder)
        self._name = self._file = None

    def record(self, name: str, offset: int, length: int) -> Record:
        if name != self._name:
            self.close()
            self._name, self._file = name, self.enter_context(
                self._system.open_input_file(f"{self._folder}/{name}")
            )
        return Record.unpack(self._file.read_at(length, offset))
