"""Spark data sources for shapefiles and OSM extracts, with column pruning and filter pushdown.

    register_sources(spark)
    spark.read.format("shapefile").option("columns", "st_name, zip_code").load("deliveries/")
    spark.read.format("osm").options(columns="id, tags", kinds="node").load("region.osm.pbf")

Options:

- ``columns``: the columns to read, since Spark does not push projections down to Python data sources.
- ``kinds``: the OSM element kinds to read.
- ``pushFilters``: also skip files, blocks and shapes excluded by the query's filters. Spark 4.1 reuses pushed
  filters for every later use of the same loaded DataFrame, so enable this only if it is scanned once.
- ``encoding``: the fallback encoding for shapefiles that do not declare one.
- ``pathGlobFilter`` (matched against file names), ``ignoreCorruptFiles`` and ``chunkBytes``.

Unlike ``scan_layers`` and ``scan_extracts``, these sources do not shuffle or persist data. They produce no report, and
cannot roll back chunks already emitted from a large file that turns out to be corrupt.
"""

import operator
from abc import abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from fnmatch import fnmatchcase
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import SparkSession, datasource
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotline.functions.geometry import GEOMETRY_TYPE
from lotline.kernels.arrays import split_by_weight
from lotline.operators.elements import ELEMENT_SCHEMA, KINDS
from lotline.paths import as_uri, task_file_system
from lotline.sources.files import CHUNK_BYTES, CONTENT_ERRORS
from lotline.sources.formats.chunks import Blob, Chunk
from lotline.sources.formats.osm_pbf import decode_osm_pbf, split_osm_pbf
from lotline.sources.formats.osm_xml import decode_osm_xml, split_osm_xml
from lotline.sources.formats.shapefile import (
    SIDECARS,
    ShapefileRecords,
    split_shapefile,
)

_LISTING_THREADS = 32
# Opening a file takes about as long as decoding this many bytes.
_FILE_OPEN_COST_BYTES = 1 << 14

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringContains: pc.match_substring,
    datasource.StringStartsWith: pc.starts_with,
    datasource.StringEndsWith: pc.ends_with,
}


class _FileSplit(NamedTuple):
    """An input split: a small file with its sidecars, or one ``chunk`` of a large file."""

    file_path: str
    file: Blob
    sidecars: dict[str, Blob]
    chunk: Chunk | None = None

    @property
    def size(self) -> int:
        return sum(blob.size for blob in (self.file, *self.sidecars.values()))


class _FileReader(DataSourceReader):
    """Base reader that lists files, splits large ones using headers and indexes, and packs small ones into partitions."""

    suffixes: tuple[str, ...]

    def __init__(self, options: Mapping[str, str], schema: StructType | None = None):
        self._uri = as_uri(options["path"])
        self._pattern = options.get("pathGlobFilter", "*")
        self._ignores_corrupt = (
            options.get("ignoreCorruptFiles", "false").lower() == "true"
        )
        self._encoding = options.get("encoding", "utf-8")
        self._chunk_bytes = int(options.get("chunkBytes", CHUNK_BYTES))
        self._takes_filters = options.get("pushFilters", "false").lower() == "true"
        self._schema = schema and to_arrow_schema(schema)
        self._kinds = _parse_list_option(options, "kinds")
        self._filters = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Push down single-column comparisons if enabled. Spark still evaluates every filter after the scan."""
        if self._takes_filters:
            self._filters = [
                (name, predicate)
                for name, predicate in map(_filter_to_predicate, filters)
                if predicate is not None
            ]
        return filters

    def partitions(self) -> list[InputPartition]:
        def split_if_large(split: _FileSplit) -> list[_FileSplit]:
            if split.size <= self._chunk_bytes:
                return [split]
            return [split._replace(chunk=chunk) for chunk in self.chunks(split)]

        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            splits = list(chain.from_iterable(pool.map(split_if_large, self.files())))
        costs = np.array(
            [
                min(split.size, self._chunk_bytes) + _FILE_OPEN_COST_BYTES
                for split in splits
            ],
            np.int64,
        )
        return [
            InputPartition([splits[i] for i in indices])
            for indices in split_by_weight(costs, self._chunk_bytes)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for split in partition.value:
            with self._reading(split):
                for chunk in [split.chunk] if split.chunk else self.chunks(split):
                    table = self.decode(split.file_path, chunk)
                    table = table.append_column(
                        "file_path", pa.repeat(split.file_path, len(table))
                    )
                    yield from table.select(self._schema.names).cast(
                        self._schema
                    ).to_batches()

    def files(self) -> list[_FileSplit]:
        """List the files that match the glob pattern and the pushed filters on ``file_path``."""
        blobs = _list_blobs(self._uri)
        names = [
            name
            for name in blobs
            if name.endswith(self.suffixes)
            and fnmatchcase(name.rpartition("/")[2], self._pattern)
        ]
        splits = []
        for name in self.passing("file_path", sorted(names)):
            sidecars = {
                suffix: blobs.get(f"{name.removesuffix('.shp')}.{suffix}")
                for suffix in SIDECARS
            }
            splits.append(
                _FileSplit(
                    name,
                    blobs[name],
                    {suffix: blob for suffix, blob in sidecars.items() if blob},
                )
            )
        return splits

    def chunks(self, split: _FileSplit) -> list[Chunk]:
        with self._reading(split):
            return [
                chunk._replace(encoding=chunk.encoding or self._encoding)
                for chunk in self.cut(split)
            ]
        return []

    def passing(self, col_name: str, values: list[str]) -> list[str]:
        return self.filtered(pa.table({col_name: pa.array(values, pa.string())}))[
            col_name
        ].to_pylist()

    def filtered(self, table: pa.Table) -> pa.Table:
        """Apply the pushed filters whose columns are present in ``table``."""
        predicates = [
            predicate for name, predicate in self._filters if name in table.column_names
        ]
        return table.filter(reduce(operator.and_, predicates)) if predicates else table

    @abstractmethod
    def cut(self, split: _FileSplit) -> Iterator[Chunk]: ...

    @abstractmethod
    def decode(self, file_path: str, chunk: Chunk) -> pa.Table: ...

    @contextmanager
    def _reading(self, split: _FileSplit) -> Iterator[None]:
        try:
            yield
        except CONTENT_ERRORS as error:
            if not self._ignores_corrupt:
                raise ValueError(
                    f"{split.file_path} cannot be read: {error}"
                ) from error


class _ShapefileReader(_FileReader):
    """Shapefile reader that filters on attributes first, so geometries are decoded only for matching rows."""

    suffixes = (".shp",)

    def cut(self, split: _FileSplit) -> Iterator[Chunk]:
        return split_shapefile(split.file, split.sidecars, self._chunk_bytes)

    def decode(self, file_path: str, chunk: Chunk) -> pa.Table:
        records = ShapefileRecords(chunk)
        source_names = {name.lower(): name for name in records.fields}
        attributes = {
            name: (
                records.texts(source_names[name.lower()])
                if name.lower() in source_names
                else pa.nulls(len(records), pa.string())
            )
            for name in self._schema.names
            if name not in ("file_path", "geom")
        }
        table = self.filtered(
            pa.table({"": np.arange(len(records))} | attributes).filter(
                ~records.deleted
            )
        )
        if "geom" not in self._schema.names:
            return table
        skip_mask = np.isin(np.arange(len(records)), table[""], invert=True)
        return table.append_column(
            "geom", records.geometries(skip_mask).take(table[""])
        )


class _ExtractReader(_FileReader):
    """OSM reader that skips blocks of filtered-out element kinds and decodes tags and members only if selected."""

    suffixes = (".osm", ".osm.pbf")

    def cut(self, split: _FileSplit) -> Iterator[Chunk]:
        return (split_osm_xml if split.file_path.endswith(".osm") else split_osm_pbf)(
            split.file, {}, self._chunk_bytes
        )

    def decode(self, file_path: str, chunk: Chunk) -> pa.Table:
        decode = decode_osm_xml if file_path.endswith(".osm") else decode_osm_pbf
        rows = decode(
            chunk, self.passing("kind", self._kinds or KINDS), self._schema.names
        ).rows
        if isinstance(rows, list):
            fields = {"id": pa.int64()} | {
                field.name: field.type
                for field in self._schema
                if field.name != "file_path"
            }
            rows = pa.array(rows, pa.struct(fields))
        return self.filtered(pa.Table.from_struct_array(rows))


class ShapefileSource(DataSource):
    """Data source with one row per non-deleted record: ``file_path``, a string column per field, and ``geom``.

    Field names are lowercased and inferred from the first readable file by default. Fields missing from a file are null.
    """

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def schema(self) -> str:
        if not (names := _parse_list_option(self.options, "columns")):
            reader = _ShapefileReader(self.options)
            first_chunk = next(
                chain.from_iterable(map(reader.chunks, reader.files())), None
            )
            names = dict.fromkeys(
                [
                    "file_path",
                    *map(
                        str.lower,
                        ShapefileRecords(first_chunk).fields if first_chunk else (),
                    ),
                    "geom",
                ]
            )
        return ", ".join(
            f"`{name}` {GEOMETRY_TYPE if name == 'geom' else 'string'}"
            for name in names
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        return _ShapefileReader(self.options, schema)


class ExtractSource(DataSource):
    """OSM PBF and XML data source with one row per element: ``file_path`` and the ``ELEMENT_SCHEMA`` columns."""

    @classmethod
    def name(cls) -> str:
        return "osm"

    def schema(self) -> str:
        column_types = {"file_path": "string"} | ELEMENT_SCHEMA
        return ", ".join(
            f"{name} {column_types[name]}"
            for name in _parse_list_option(self.options, "columns") or column_types
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        return _ExtractReader(self.options, schema)


def register_sources(spark: SparkSession) -> None:
    """Register the 'shapefile' and 'osm' formats and enable Python filter pushdown for the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    for source in (ShapefileSource, ExtractSource):
        spark.dataSource.register(source)


def _parse_list_option(options: Mapping[str, str], name: str) -> list[str]:
    return options.get(name, "").lower().replace(",", " ").split()


def _filter_to_predicate(spark_filter: Filter) -> tuple[str, pc.Expression | None]:
    """Return a filter's column name and Arrow predicate (None unless it is a supported string or integer comparison)."""
    is_negated = isinstance(spark_filter, datasource.Not)
    base_filter = spark_filter.child if is_negated else spark_filter
    name = ".".join(base_filter.attribute)
    value = getattr(base_filter, "value", None)
    if (
        isinstance(base_filter, datasource.In)
        and not is_negated
        and all(isinstance(item, str | int) for item in value)
    ):
        return name, pc.field(name).isin(value)
    if type(base_filter) not in _COMPARISONS or not isinstance(value, str | int):
        return name, None
    predicate = _COMPARISONS[type(base_filter)](pc.field(name), value)
    return name, ~predicate if is_negated else predicate


def _list_blobs(uri: str) -> dict[str, Blob]:
    """Return blobs by relative path for a folder tree, or for one file and its sidecars. Subfolders are listed in parallel."""
    file_system, path = task_file_system(uri)
    root_info = file_system.get_file_info(path)
    if root_info.is_file:
        entries = file_system.get_file_info(
            [path, *[f"{path.removesuffix('.shp')}.{suffix}" for suffix in SIDECARS]]
        )
        uri, path = uri.rpartition("/")[0], path.rpartition("/")[0]
    else:
        entries = file_system.get_file_info(fs.FileSelector(path))
        subfolder_selectors = [
            fs.FileSelector(entry.path, recursive=True)
            for entry in entries
            if not entry.is_file
        ]
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            entries += chain.from_iterable(
                pool.map(file_system.get_file_info, subfolder_selectors)
            )
    sizes = {
        entry.path.removeprefix(path).lstrip("/"): entry.size
        for entry in entries
        if entry.is_file
    }
    return {name: Blob(f"{uri}/{name}", 0, size, None) for name, size in sizes.items()}
