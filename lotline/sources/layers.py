"""Vector layer readers for shapefiles, GeoJSON and point CSV (standalone or archived), and for Parquet tables."""

import uuid
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.columns import compute_once_sql
from lotline.functions.geometry import GEOMETRY_TYPE
from lotline.functions.projection import get_crs_error
from lotline.functions.text import PAIRS_TYPE, columns_to_pairs
from lotline.kernels.batches import flat_map_rows, make_elementwise_udf
from lotline.operators.numbering import number_in_groups, number_rows
from lotline.paths import SharedPath, atomic_output
from lotline.runtime import scratch_folder, task_count
from lotline.sources.files import (
    CHUNK_BYTES,
    CONTENT_ERRORS,
    FORMATS,
    INCOMPLETE,
    UNSUPPORTED,
    Reader,
    Scan,
    failure_status,
    file_format,
    file_name,
    scan_files,
    without_suffix,
)
from lotline.sources.formats.archives import (
    ZIP_ENTRY_TYPE,
    ZipEntry,
    archive_members,
    zip_entries,
)
from lotline.sources.formats.chunks import BLOB_TYPE, Blob
from lotline.sources.formats.shapefile import (
    decode_shapefile,
    decode_shapefiles,
    split_shapefile,
)
from lotline.sources.formats.text import (
    decode_csv,
    decode_geojson,
    split_csv,
    split_geojson,
)
from lotline.sources.geoparquet import read_geoparquet
from lotline.sources.tables import ADDRESS_ATTRIBUTES, read_parquet
from lotline.sources.wkt_tables import decode_wkt_table, read_csv_table, wkt_column

TEXT_FORMATS = ["geojson", "csv"]
SHAPEFILE_FORMATS = ["shapefile", "sidecar"]
ARCHIVE_FORMATS = ["zip", "tar", "gzip"]
LAYER_FORMATS = [*TEXT_FORMATS, "shapefile", *ARCHIVE_FORMATS]
CSV_SUFFIX = ".csv"
PARQUET_SUFFIX = ".parquet"

_READERS = {
    "shapefile": Reader(
        split_shapefile, decode_shapefile, decode_all=decode_shapefiles
    ),
    "geojson": Reader(
        split_geojson, decode_geojson, partial(split_geojson, careful=True)
    ),
    "csv": Reader(split_csv, decode_csv, partial(split_csv, careful=True)),
}
_LAYER_SUFFIXES = tuple(
    suffix
    for suffix, format_name in FORMATS.items()
    if format_name in TEXT_FORMATS + SHAPEFILE_FORMATS
)


def scan_layers(
    files: DataFrame,
    encoding: str = "utf-8",
    chunk_bytes: int = CHUNK_BYTES,
    keep_records: bool = True,
    fields: Collection[str] | None = None,
) -> Scan:
    """Read every layer in a file table. Records have ``attrs`` and ``geom``; non-layer files are ignored.

    If ``fields`` is given, only those attributes are decoded and kept. Names are matched case-insensitively.

    The members of a zip that is larger than a chunk are decompressed in parallel tasks. An archive member that is
    larger than a chunk is spilled to shared scratch space, then read in byte ranges like a standalone file.
    """
    files = files.withColumn("format", file_format(F.col("file_path")))
    members = _archive_members(
        files.filter(F.col("format").isin(ARCHIVE_FORMATS)), chunk_bytes
    )
    members = members.withColumn("format", file_format(F.col("member")))
    standalone = files.filter(
        F.col("format").isin(TEXT_FORMATS + SHAPEFILE_FORMATS)
    ).withColumn("member", F.lit(""))
    sources = _with_sidecars(members.unionByName(standalone, allowMissingColumns=True))
    selected_fields = None if fields is None else {name.lower() for name in fields}
    readers = {
        name: reader.decoding(fields=selected_fields)
        for name, reader in _READERS.items()
    }
    return scan_files(
        sources,
        readers,
        {"attrs": PAIRS_TYPE, "geom": GEOMETRY_TYPE},
        encoding,
        chunk_bytes,
        keep_records,
    )


def read_parquet_layer(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet table with one geometry column as layer features. All other columns become attributes.

    Geometry comes from this library's struct type, WKB detected by ``read_geoparquet``, or else a ``wkt_column``.
    Values that cannot be decoded get a null geometry and a ``problem``. Table rows are unordered, so features,
    including duplicates, are numbered in order of their content hash.
    """
    df = read_parquet(spark, location)
    layer = F.lit(location.rstrip("/").rpartition("/")[2].removesuffix(PARQUET_SUFFIX))
    geom_cols = [name for name, dtype in df.dtypes if dtype == GEOMETRY_TYPE]
    if len(geom_cols) == 1:
        attrs = columns_to_pairs(df.drop(*geom_cols).columns)
        features = df.select(
            layer.alias("layer"),
            attrs.alias("attrs"),
            F.col(f"`{geom_cols[0]}`").alias("geom"),
        )
    elif not geom_cols and "binary" in dict(df.dtypes).values():
        features = read_geoparquet(spark, location)
        features = features.select(
            F.coalesce("layer", layer).alias("layer"), "attrs", "geom", "problem", "prj"
        )
    elif not geom_cols and wkt_column(df):
        features = _wkt_features(df, layer)
    else:
        raise ValueError(
            f"{location} must have one geometry column, but has {len(geom_cols)}"
        )
    return number_rows(features, [F.xxhash64("attrs", "geom")], "feature_id").rows


def read_wkt_layer(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV file or folder with a ``wkt_column`` as layer features, numbered as in ``read_parquet_layer``."""
    layer = F.lit(location.rstrip("/").rpartition("/")[2].removesuffix(CSV_SUFFIX))
    features = _wkt_features(read_csv_table(spark, location), layer)
    return number_rows(features, [F.xxhash64("attrs", "geom")], "feature_id").rows


def _wkt_features(df: DataFrame, layer: Column) -> DataFrame:
    wkt_col = wkt_column(df)
    wkt_df = df.select(
        columns_to_pairs(df.drop(wkt_col).columns).alias("attrs"), wkt_col
    )
    return decode_wkt_table(wkt_df).select(
        layer.alias("layer"), "row.attrs", "geom", "problem"
    )


def filter_by_format(files: DataFrame, formats: list[str]) -> DataFrame:
    """Return the rows whose ``file_path`` has one of the given formats."""
    return files.filter(file_format(F.col("file_path")).isin(formats))


def filter_shapefiles_by_name(files: DataFrame, *layer_names: str) -> DataFrame:
    """Return the shapefiles and sidecars with the given base names, in any folder."""
    return filter_by_format(files, SHAPEFILE_FORMATS).filter(
        without_suffix(file_name("file_path")).isin(*layer_names)
    )


def layer_name() -> Column:
    """Return a scanned row's layer name: the base name of its file or archive member, without the suffix."""
    return without_suffix(
        file_name(F.coalesce(F.nullif("member", F.lit("")), "file_path"))
    )


def missing_fields(
    chunks: DataFrame, fields: Sequence[str], any_case: bool = True
) -> DataFrame:
    """Report the files in ``Scan.chunks`` that are missing any of the given fields."""
    present = (
        F.transform("fields", lambda field: F.lower(field))
        if any_case
        else F.col("fields")
    )
    missing = F.array_except(F.lit(list(fields)).cast("array<string>"), present)
    reason = F.concat(
        F.lit("the layer lacks the field(s) "), F.array_join(missing, ", ")
    )
    # Only shapefiles declare their fields even when they have no features.
    incomplete = chunks.filter("format = 'shapefile' OR features > 0").filter(
        F.size(missing) > 0
    )
    return incomplete.select(
        "file_path", F.lit(INCOMPLETE).alias("status"), reason.alias("reason")
    ).distinct()


def report_invalid_crs(
    chunks: DataFrame, expected_srid: int | None = None
) -> DataFrame:
    """Report the files in ``Scan.chunks`` whose CRS is unsupported or does not match ``expected_srid``."""
    crs_error_udf = make_elementwise_udf(
        lambda crs: get_crs_error(crs["srid"], crs["prj"], expected_srid), "string"
    )
    declared_crs = chunks.select("file_path", "srid", "prj").distinct()
    reason = crs_error_udf(F.struct("srid", "prj")).alias("reason")
    return declared_crs.select(
        "file_path", F.lit(UNSUPPORTED).alias("status"), reason
    ).filter("reason IS NOT NULL")


def with_gid(records: DataFrame) -> DataFrame:
    """Add a surrogate key ``gid``, ordered by file and then by record position within the file."""
    return number_in_groups(records, ["file_path", "member"], "record_no", "gid")


def typed_addresses(records: DataFrame) -> DataFrame:
    """Replace ``attrs`` with the declared address columns. Empty values and invalid numbers become null."""
    columns = []
    for name, dtype in ADDRESS_ATTRIBUTES.items():
        string_expr = (
            f"nullif(get(attrs, int(array_position(_names, '{name}')) - 1).v, '')"
        )
        integer_expr = (
            rf"try_cast(regexp_substr({string_expr}, r'\A[+-]?[0-9]+\z') AS {dtype})"
        )
        columns.append(
            f"{string_expr if dtype == 'string' else integer_expr} AS {name}"
        )
    with_names = records.selectExpr(
        "*", compute_once_sql("transform(attrs.k, name -> lower(name)) AS _names")
    )
    return with_names.selectExpr(
        "* EXCEPT (attrs, _names, geom)", compute_once_sql(*columns), "geom"
    )


def _archive_members(archives: DataFrame, chunk_bytes: int) -> DataFrame:
    """Extract each archive with ``_unpack``. Large zips are first listed and repartitioned by entry."""
    spark = archives.sparkSession
    status_ddl = "status string, reason string"
    is_large_zip = F.expr(f"format = 'zip' AND content.size > {chunk_bytes:d}")
    entry_schema = f"file_path string, entry {ZIP_ENTRY_TYPE}, {status_ddl}"
    entries = flat_map_rows(
        archives.filter(is_large_zip),
        _list_zip,
        entry_schema,
        lambda row: row["entry"].packed_size if "entry" in row else 0,
    )
    repartitioned = entries.repartition(task_count(spark), "file_path", "entry.name")
    unpack = partial(
        _unpack, SharedPath(spark, scratch_folder(spark, "unpacked")).uri, chunk_bytes
    )
    return flat_map_rows(
        archives.filter(~is_large_zip)
        .select("file_path", "content")
        .unionByName(repartitioned, allowMissingColumns=True),
        unpack,
        f"file_path string, member string, content {BLOB_TYPE}, {status_ddl}",
        lambda row: row["content"].size if "content" in row else 0,
    )


def _list_zip(archive: dict) -> Iterator[dict]:
    """Yield one row per zip entry, then a status row with no entry for the archive itself."""
    row = {"file_path": archive["file_path"]}
    try:
        yield from (
            row | {"entry": entry} for entry in zip_entries(Blob(**archive["content"]))
        )
        yield row
    except CONTENT_ERRORS as error:
        yield row | failure_status(error)


def _open_members(archive: dict) -> Iterator[tuple[str, BinaryIO]]:
    if entry := archive.get("entry"):
        with ZipEntry(**entry | {"content": Blob(**entry["content"])}).open() as stream:
            yield entry["name"], stream
    elif archive["content"]:
        yield from archive_members(archive["file_path"], Blob(**archive["content"]))


def _unpack(scratch_uri: str, chunk_bytes: int, archive: dict) -> Iterator[dict]:
    """Yield the layer files of an archive or single zip entry, then a status row with no content for the archive."""
    row = {"file_path": archive["file_path"], "member": ""}
    try:
        for name, stream in _open_members(archive):
            if name.endswith(_LAYER_SUFFIXES):
                member = name.encode("utf-8", "backslashreplace").decode()
                yield row | {
                    "member": member,
                    "content": _buffer_or_spill(stream, scratch_uri, chunk_bytes),
                }
            # Read non-layer members to the end to verify their integrity.
            while stream.read(chunk_bytes):
                pass
        yield row | {"status": archive.get("status"), "reason": archive.get("reason")}
    except CONTENT_ERRORS as error:
        yield row | failure_status(error)


def _buffer_or_spill(stream: BinaryIO, scratch_uri: str, chunk_bytes: int) -> Blob:
    head = stream.read(chunk_bytes + 1)
    if len(head) <= chunk_bytes:
        return Blob.of(head)
    uri = f"{scratch_uri}/{uuid.uuid4().hex}"
    with atomic_output(uri) as file:
        size = sum(
            map(file.write, chain([head], iter(partial(stream.read, chunk_bytes), b"")))
        )
    return Blob(uri, 0, size, None)


def _with_sidecars(files: DataFrame) -> DataFrame:
    """Return one row per layer, with shapefile sidecars collected into a map keyed by suffix."""
    name = F.when(F.col("member") == "", F.col("file_path")).otherwise(F.col("member"))
    is_sidecar = F.col("format") == "sidecar"
    main_name = F.when(
        is_sidecar, F.concat(without_suffix(name), F.lit(".shp"))
    ).otherwise(name)
    archive = F.when(F.col("member") != "", F.col("file_path"))
    sidecars = F.collect_list(
        F.when(is_sidecar, F.struct(F.substring_index(name, ".", -1), "content"))
    )
    main = F.any_value(F.when(~is_sidecar, F.struct(*files.columns)), True)
    layers = files.groupBy(main_name, archive).agg(
        main.alias("main"), F.map_from_entries(sidecars).alias("sidecars")
    )
    return layers.filter(F.col("main").isNotNull()).select("main.*", "sidecars")
