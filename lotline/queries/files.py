"""Reports on delivered files: validation, loading and profiling."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.projection import STATE_PLANE, WGS84
from lotline.functions.text import pairs_to_tags, tags_as_text, trimmed
from lotline.operators.address_nodes import SEARCH_METRES, match_address_nodes
from lotline.operators.conflation import filter_importable_addresses
from lotline.operators.elements import NODE, split_by_kind, members_as_text
from lotline.plans.convert import union_layers
from lotline.plans.load import (
    ADDRESS_LAYER,
    check_address_fields,
    load_addresses,
    unite_layers,
    validate_files,
)
from lotline.runtime import checkpoint, run_concurrently, scratch_folder
from lotline.sinks.files import restore_files
from lotline.sinks.geoparquet import dataset_pattern, export_layers, export_table
from lotline.sinks.store import Store
from lotline.sinks.wkt_tables import write_wkt_csv
from lotline.sources.data_sources import register_sources
from lotline.sources.extracts import MAP_FORMATS, first_occurrences, scan_extracts
from lotline.sources.files import CORRUPT, INCOMPLETE, files_from_table, list_files
from lotline.sources.geoparquet import read_geoparquet
from lotline.sources.layers import (
    ARCHIVE_FORMATS,
    SHAPEFILE_FORMATS,
    TEXT_FORMATS,
    layer_name,
    filter_shapefiles_by_name,
    filter_by_format,
    scan_layers,
    typed_addresses,
)
from lotline.sources.tables import ADDRESS_ATTRIBUTES, read_table
from lotline.sources.wkt_tables import decode_wkt_table, read_csv_table

EXCHANGED_TABLES = ["buildings", "centerlines", "raw_addresses", "layer_features"]


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered file and quarantine unreadable files with the failure reason."""
    deliveries = read_deliveries(spark, data_dir)
    report = checkpoint(validate_files(files_from_table(deliveries)))
    unreadable = report.filter(F.col("status").isin(INCOMPLETE, CORRUPT)).drop(
        "features"
    )
    Store.scratch(spark, "validation").commit(
        {"quarantine": unreadable.join(deliveries, "file_path")}
    )
    return report.drop("reason")


def load_address_shapefiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readable address shapefiles into one typed table and return its records."""
    source_dir = restore_to_scratch_folder(
        filter_shapefiles_by_name(read_deliveries(spark, data_dir), ADDRESS_LAYER)
    )
    scan = scan_layers(list_files(spark, source_dir), fields=ADDRESS_ATTRIBUTES)
    reports = {
        "unreadable": scan.problems,
        "missing_fields": check_address_fields(scan),
    }
    tables = {"addresses": load_addresses(scan.records(), STATE_PLANE), **reports}
    addresses = (
        Store.scratch(spark, "addresses")
        .commit(tables)
        .read("addresses")
        .withColumns(G.coordinates(F.col("geom")))
    )
    return addresses.select(
        "file_path", F.col("record_no").cast("int"), *ADDRESS_ATTRIBUTES, "x", "y"
    )


def load_shapefile_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readable shapefiles into a table and summarize each feature's geometry."""
    scan = scan_layers(
        list_files(
            spark,
            restore_to_scratch_folder(
                filter_by_format(read_deliveries(spark, data_dir), SHAPEFILE_FORMATS)
            ),
        )
    )
    features = (
        Store.scratch(spark, "shapefiles")
        .commit({"features": scan.records(), "unreadable": scan.problems})
        .read("features")
    )
    geom = F.col("geom")
    counts = {
        "pieces": G.piece_count(geom),
        "holes": G.hole_count(geom),
        "vertices": G.vertex_count(geom),
    }
    summary = features.withColumns(
        {"piece_kind": F.get("geom.pieces.kind", 0)}
        | counts
        | G.bounding_box(G.vertices(geom))
    )
    summary = summary.fillna(0, list(counts))
    return summary.select(
        "file_path",
        F.col("record_no").cast("int"),
        "srid",
        "piece_kind",
        *counts,
        *G.BBOX_COLUMNS
    )


def read_text_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the features from all parseable GeoJSON and point CSV files."""
    scan = scan_layers(
        list_files(
            spark,
            restore_to_scratch_folder(
                filter_by_format(read_deliveries(spark, data_dir), TEXT_FORMATS)
            ),
        )
    )
    Store.scratch(spark, "text-layers").commit({"unreadable": scan.problems})
    return scan.records().select(
        "file_path", _feature_no(), "geom.kind", *_feature_summary()
    )


def read_archived_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the layer features from all readable zip, tar and gzip deliveries."""
    scan = scan_layers(
        files_from_table(
            filter_by_format(read_deliveries(spark, data_dir), ARCHIVE_FORMATS)
        )
    )
    Store.scratch(spark, "archives").commit({"unreadable": scan.problems})
    return (
        scan.records()
        .select("file_path", "member", _feature_no(), "srid", *_feature_summary())
        .fillna({"srid": WGS84})
    )


def discover_layer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each layer's fields and their completeness, as a reference for writing a translation."""
    scan = scan_layers(files_from_table(read_deliveries(spark, data_dir)))
    declared_fields = scan.chunks.select(
        layer_name().alias("layer"),
        F.explode("fields").alias("field"),
        "file_path",
        "member",
        "features",
    )
    declared_fields = declared_fields.groupBy("layer", "field").agg(
        F.count_distinct("file_path", "member").alias("files"),
        F.sum("features").alias("features"),
    )
    length = F.length(trimmed("value"))
    values = scan.records().select(
        layer_name().alias("layer"), F.inline("attrs").alias("field", "value")
    )
    value_stats = values.groupBy("layer", "field").agg(
        F.count_if(length > 0).alias("filled"), F.max(length).alias("longest")
    )
    return declared_fields.join(value_stats, ["layer", "field"], "left").fillna(0)


def load_map_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all parseable map extracts into node, way and relation tables and return the elements."""
    scan = scan_extracts(
        list_files(
            spark,
            restore_to_scratch_folder(
                filter_by_format(read_deliveries(spark, data_dir), MAP_FORMATS)
            ),
        )
    )
    tables = split_by_kind(checkpoint(first_occurrences(scan.records(), "file_path")))
    store = Store.scratch(spark, "extracts").commit(
        tables | {"unreadable": scan.problems}
    )
    text_columns = {
        "members": F.coalesce(members_as_text(), F.lit("")),
        "tags": tags_as_text(F.col("tags")),
    }
    elements = union_layers([store.read(name) for name in tables]).withColumns(
        text_columns
    )
    return elements.select(
        "file_path",
        "kind",
        F.col("id").alias("element_id"),
        "lon",
        "lat",
        *text_columns
    )


def audit_mapped_address_nodes(
    spark: SparkSession, data_dir: str, radius_metres: float = SEARCH_METRES
) -> DataFrame:
    """Find delivered addresses that would duplicate a nearby map node with the same house number."""
    files = files_from_table(read_deliveries(spark, data_dir))
    scans = [
        partial(
            scan_layers,
            filter_shapefiles_by_name(files, ADDRESS_LAYER),
            fields=ADDRESS_ATTRIBUTES,
        ),
        partial(
            scan_extracts,
            files,
            kinds=[NODE],
            columns=["kind", "id", "lon", "lat", "tags"],
        ),
    ]
    layers, extracts = run_concurrently(spark, scans)
    Store.scratch(spark, "address-nodes").commit(
        {"unreadable": layers.problems.union(extracts.problems)}
    )
    nodes = first_occurrences(extracts.records())
    return match_address_nodes(
        filter_importable_addresses(typed_addresses(layers.records())),
        nodes,
        radius_metres,
    ).select(
        "file_path",
        F.col("record_no").cast("int"),
        "housenumber",
        "matches",
        "node_id",
        "mapped_number",
        "distance_m",
    )


def mapped_node_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct nodes and values per tag key in the map extracts, to show what an import could duplicate."""
    source_dir = restore_to_scratch_folder(
        filter_by_format(read_deliveries(spark, data_dir), MAP_FORMATS)
    )
    nodes = _load_once(spark, "osm", source_dir, columns="kind, id, tags").filter(
        F.col("kind") == NODE
    )
    by_tag_key = nodes.select(
        "id", F.explode("tags").alias("tag_key", "value")
    ).groupBy("tag_key")
    return checkpoint(
        by_tag_key.agg(
            F.count_distinct("id").alias("nodes"),
            F.count_distinct("value").alias("different_values"),
        )
    )


def delivered_street_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered addresses by street name and postcode, to detect outliers before an import."""
    source_dir = restore_to_scratch_folder(
        filter_shapefiles_by_name(read_deliveries(spark, data_dir), ADDRESS_LAYER)
    )
    addresses = _load_once(
        spark, "shapefile", source_dir, columns="st_name, zip_code"
    ).filter("st_name != ''")
    return checkpoint(
        addresses.groupBy("st_name", "zip_code").agg(F.count("*").alias("addresses"))
    )


def exchange_geoparquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three tables and every layer as GeoParquet, read them back, and summarize each feature."""

    def round_trip(name: str) -> DataFrame | None:
        table = read_table(spark, data_dir, name)
        output_dir = scratch_folder(spark, "geoparquet")
        has_layers = "layer" in table.columns
        store = (
            export_layers(table, output_dir)
            if has_layers
            else export_table(table, name, output_dir, STATE_PLANE)
        )
        if store.read("files").isEmpty():
            return None
        key_columns = {
            "feature_id": F.col("row")[table.columns[0]],
            "layer": F.when(F.lit(has_layers), F.col("layer")),
        }
        loaded = read_geoparquet(spark, dataset_pattern(store)).withColumns(key_columns)
        return loaded.select(F.lit(name).alias("source"), *key_columns, "wkb", "geom")

    tables = run_concurrently(
        spark, [partial(round_trip, name) for name in EXCHANGED_TABLES]
    )
    features = reduce(DataFrame.union, [table for table in tables if table is not None])
    geom = F.col("geom")
    counts = {
        "pieces": F.zeroifnull(G.piece_count(geom)),
        "vertices": F.zeroifnull(G.vertex_count(geom)),
    }
    summary = features.withColumns(
        {"wkb": F.hex("wkb")} | counts | G.bounding_box(G.vertices(geom))
    )
    return summary.select(
        "source",
        "feature_id",
        "layer",
        "wkb",
        "geom.srid",
        "geom.kind",
        *counts,
        *G.BBOX_COLUMNS
    )


def exchange_wkt_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three tables and all layers as CSV with WKT geometry, read them back, and summarize each feature."""

    def round_trip(name: str) -> DataFrame:
        table = read_table(spark, data_dir, name)
        output_dir = scratch_folder(spark, "wkt")
        write_wkt_csv(table, output_dir, with_srid=True)
        feature_id = F.col("row")[table.columns[0]].cast("long").alias("feature_id")
        return decode_wkt_table(read_csv_table(spark, output_dir)).select(
            F.lit(name).alias("source"), feature_id, "geom"
        )

    tables = run_concurrently(
        spark, [partial(round_trip, name) for name in EXCHANGED_TABLES]
    )
    features = reduce(DataFrame.union, tables)
    geom = F.col("geom")
    counts = {
        "pieces": F.zeroifnull(G.piece_count(geom)),
        "vertices": F.zeroifnull(G.vertex_count(geom)),
    }
    summary = features.withColumns(counts | G.bounding_box(G.vertices(geom)))
    return summary.select(
        "source", "feature_id", "geom.srid", "geom.kind", *counts, *G.BBOX_COLUMNS
    )


def united_layer_bounds(deliveries: DataFrame) -> DataFrame:
    """Union delivered layers into one stored table in degrees and return each feature's vertex count and bounds."""
    spark = deliveries.sparkSession
    geom = F.col("geom")
    features = unite_layers(
        spark, restore_to_scratch_folder(deliveries), scratch_folder(spark, "united")
    ).read("features")
    bounds = dict(
        zip(
            ("west", "south", "east", "north"),
            G.bounding_box(G.vertices(geom)).values(),
        )
    )
    summary = features.withColumns(
        {"vertices": F.zeroifnull(G.vertex_count(geom))} | bounds
    )
    return summary.select(
        "file_path", F.col("record_no").cast("int"), "vertices", *bounds
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table that archives the delivered files."""
    return read_table(spark, data_dir, "source_files")


def restore_to_scratch_folder(deliveries: DataFrame) -> str:
    """Restore archived deliveries to a scratch folder, for jobs that read from folders."""
    return restore_files(
        deliveries, scratch_folder(deliveries.sparkSession, "deliveries")
    )


def _load_once(
    spark: SparkSession, source_format: str, source_dir: str, columns: str
) -> DataFrame:
    register_sources(spark)
    return spark.read.format(source_format).load(
        source_dir, columns=columns, pushFilters=True, ignoreCorruptFiles=True
    )


def _feature_no() -> Column:
    return F.col("record_no").cast("int").alias("feature_no")


def _feature_summary() -> list[Column]:
    geom = F.col("geom")
    summary = {"vertices": F.coalesce(G.vertex_count(geom), F.lit(0))} | G.coordinates(
        geom
    )
    summary["attrs"] = tags_as_text(pairs_to_tags(F.col("attrs")))
    return [column.alias(name) for name, column in summary.items()]
