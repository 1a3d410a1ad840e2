"""Reports on converting vector layers to map elements. Export reports are built by reading back the output."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.projection import STATE_PLANE
from lotline.functions.tags import ADDRESS_FIELDS, STATUS_KEPT
from lotline.functions.text import tags_as_text, trimmed
from lotline.operators.elements import (
    RELATION,
    WAY,
    split_by_kind,
    kind_counts,
    filter_by_kind,
    explode_references,
    tag_columns,
    with_bounds,
)
from lotline.operators.features import (
    SourceSystem,
    feature_validation_status,
    to_degrees,
)
from lotline.operators.graph import GraphOptions, node_position, snap_cell
from lotline.operators.shapes import explode_vertices
from lotline.operators.skew import with_group_aggregates
from lotline.plans import convert
from lotline.plans.convert import DOCUMENTS_TABLE, Conversion
from lotline.plans.load import ADDRESS_LAYER
from lotline.plans.translations import (
    Translation,
    address_translation,
    centerline_translation,
    dissolving_translation,
    named_features_translation,
)
from lotline.queries.addresses import ADDRESS_TAG_NAMES
from lotline.queries.files import restore_to_scratch_folder, read_deliveries
from lotline.runtime import checkpoint, run_concurrently, scratch_folder
from lotline.sinks.osm_xml import committed_documents, read_documents, read_graph
from lotline.sinks.store import Store
from lotline.sources.files import folder_name, without_suffix
from lotline.sources.layers import (
    ARCHIVE_FORMATS,
    filter_shapefiles_by_name,
    filter_by_format,
)
from lotline.sources.tables import read_rules, read_table

# Per-layer overrides for the declared coordinate reference system (CRS).
LAYER_SYSTEMS = {
    "parcels": SourceSystem(
        proj="+proj=lcc +lat_1=38.3 +lat_2=39.45 +lat_0=37.5 +lon_0=-77 +x_0=400000 +y_0=0 +ellps=GRS80 +units=us-ft",
        epsg=3857,
    ),
    "ponds": SourceSystem(epsg=900913),
}

PARCELS_AS_ZONES = dissolving_translation("parcels", "ZONING", "PARCELS")
STREET_LAYER = "streets"
PARQUET_LAYERS = ["buildings", "centerlines", "mapped_polygons"]

_FROM_STATE_PLANE = Conversion(systems=SourceSystem(epsg=STATE_PLANE))
_VERTEX_KEY = ["feature_id", "piece_no", "ring_no", "vertex_no"]


def attributes_to_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default translation, which converts every feature attribute to a tag with a trimmed value."""
    pairs = _read_layer_features(spark, data_dir).select(
        "feature_id", "layer", F.inline("attrs").alias("tag_key", "tag_value")
    )
    return pairs.withColumn("tag_value", trimmed("tag_value"))


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's validation status and write unconvertible features to a quarantine table."""
    validated = _read_layer_features(spark, data_dir).withColumn(
        "verdict", feature_validation_status()
    )
    Store.scratch(spark, "screening").commit(
        {"quarantine": validated.filter(F.col("verdict") != STATUS_KEPT)}
    )
    return validated.select("feature_id", "layer", "verdict")


def reproject_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject every feature vertex to degrees and report how its source CRS was determined."""
    vertices = explode_vertices(
        to_degrees(_read_layer_features(spark, data_dir), LAYER_SYSTEMS)
    )
    return vertices.selectExpr(
        *_VERTEX_KEY, "vertex.x AS lon", "vertex.y AS lat", "chosen_by"
    )


def snap_line_vertices(
    spark: SparkSession, data_dir: str, options: GraphOptions = GraphOptions()
) -> DataFrame:
    """Snap line and ring vertices to shared nodes, each positioned at the first vertex in its snap cell."""
    features = to_degrees(
        _read_layer_features(spark, data_dir).filter(
            feature_validation_status() == STATUS_KEPT
        )
    )
    vertices = explode_vertices(
        features.selectExpr("feature_id", "layer", "geom.pieces.kind AS kinds", "geom")
    )
    cell = snap_cell("vertex", options)
    vertices = vertices.filter("kinds[piece_no] != 'Point'").withColumns(
        cell | node_position("vertex", options)
    )
    vertices = checkpoint(
        vertices.select(*cell, F.struct("layer", *_VERTEX_KEY, "x", "y").alias("own"))
    )
    snapped = with_group_aggregates(
        vertices, list(cell), ["own"], first=F.min("own"), sharers=F.count("*")
    )
    return snapped.selectExpr(
        *[f"own.{name}" for name in _VERTEX_KEY],
        "first.feature_id AS owner_feature_id",
        "first = own AS is_first",
        "sharers",
        f"first.x / 1e{options.digits}d AS lon",
        f"first.y / 1e{options.digits}d AS lat",
    )


def graph_way_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the converted graph's nodes and ways and return each way's nodes with sequence numbers."""
    tables = split_by_kind(
        convert.layers_to_graph(_read_layer_features(spark, data_dir))[0].elements
    )
    way_nodes = explode_references(tables["ways"], "feature.feature_id").selectExpr(
        "parent_id AS way_id", "seq_no", "id AS node_id", "feature_id"
    )
    output_tables = {
        "nodes": tables["nodes"],
        "ways": tables["ways"],
        "way_nodes": way_nodes,
    }
    return Store.scratch(spark, "graph").commit(output_tables).read("way_nodes")


def graph_relation_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the converted graph's relations and return each relation's members with sequence numbers."""
    relations = filter_by_kind(
        convert.layers_to_graph(_read_layer_features(spark, data_dir))[0].elements,
        RELATION,
    )
    members = explode_references(relations, "feature.feature_id").selectExpr(
        "parent_id AS relation_id",
        "seq_no",
        "kind AS member_kind",
        "id AS member_id",
        "role AS member_role",
        "feature_id",
    )
    return (
        Store.scratch(spark, "graph")
        .commit({"relations": relations, "members": members})
        .read("members")
    )


def convert_layers_to_osm(
    spark: SparkSession, data_dir: str, conversion: Conversion = Conversion()
) -> DataFrame:
    """Export all layers to OSM XML as a single graph and return its elements."""
    store = convert.convert_layers(
        _read_layer_features(spark, data_dir),
        scratch_folder(spark, "layers"),
        conversion,
    )
    summary = read_export(store).withColumns(
        {"children": F.size("members"), "tags": tags_as_text(F.col("tags"))}
    )
    return summary.select("element_id", "kind", "lon", "lat", "children", "tags")


def export_with_translation_hooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``convert_layers_to_osm`` with a translation that keeps named features and skips the ponds layer."""
    translation = named_features_translation(skipped_layers=["ponds"])
    return convert_layers_to_osm(spark, data_dir, Conversion(translation=translation))


def export_dissolved_zones(
    spark: SparkSession, data_dir: str, translation: Translation = PARCELS_AS_ZONES
) -> DataFrame:
    """Export all layers with parcels dissolved by zoning and return the tagged elements."""
    output_dir = scratch_folder(spark, "zones")
    store = convert.convert_layers(
        _read_layer_features(spark, data_dir),
        output_dir,
        Conversion(translation=translation),
    )
    tagged = with_bounds(
        checkpoint(read_graph(committed_documents(store, DOCUMENTS_TABLE))), nesting=2
    ).filter("size(tags) > 0")
    summary = tagged.withColumn("tags", tags_as_text(F.col("tags")))
    return summary.selectExpr(
        "kind", "id AS element_id", "west", "south", "east", "north", "tags"
    )


def trace_converted_features(
    spark: SparkSession, data_dir: str, options: GraphOptions = GraphOptions()
) -> DataFrame:
    """Export all layers and return each feature's lineage: its outcome, output element and any overwritten tags."""
    conversion = Conversion(graph=options, trace=True)
    store = convert.convert_layers(
        _read_layer_features(spark, data_dir),
        scratch_folder(spark, "layers"),
        conversion,
    )
    lost_tags = tags_as_text(F.col("lost_tags")).alias("lost_tags")
    overwritten = store.read("overwritten").select(
        "feature", F.col("winner.feature_id").alias("winner_id"), lost_tags
    )
    converted = (
        store.read("origins")
        .join(overwritten, "feature", "left")
        .selectExpr(
            "feature.feature_id",
            "feature.layer",
            "IF(winner_id IS NULL, 'written', 'overwritten') AS fate",
            "elements",
            "kind",
            "id AS element_id",
            "winner_id",
            "lost_tags",
        )
    )
    skipped = store.read("skipped").selectExpr(
        "feature_id", "layer", "'skipped' AS fate", "0 AS elements"
    )
    return converted.unionByName(skipped, allowMissingColumns=True)


def export_with_continued_ids(
    spark: SparkSession,
    data_dir: str,
    options: GraphOptions = GraphOptions(),
    num_runs: int = 3,
) -> DataFrame:
    """Export layers separately, resuming each run from the saved id, and return their id ranges and element counts."""

    def summarize_run(store: Store) -> DataFrame:
        graph = read_graph(
            committed_documents(store, DOCUMENTS_TABLE, folder_name("file_path"))
        )
        counts = graph.groupBy(F.col("scope").alias("folder")).agg(*kind_counts())
        return (
            store.read("layers").join(counts, "folder", "left").fillna(0).drop("folder")
        )

    output_dir = scratch_folder(spark, "layers")
    stores = convert.convert_in_runs(
        _read_layer_features(spark, data_dir),
        output_dir,
        num_runs,
        Conversion(graph=options),
    )
    return reduce(DataFrame.union, map(summarize_run, stores))


def convert_files_to_osm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one OSM XML document per delivered layer file or archive and return the element counts of each."""
    store = convert.convert_each_file(
        spark,
        restore_to_scratch_folder(read_deliveries(spark, data_dir)),
        scratch_folder(spark, "files"),
    )
    counts = (
        read_documents(committed_documents(store, DOCUMENTS_TABLE, F.col("file_path")))
        .groupBy("scope")
        .agg(*kind_counts())
    )
    sources = store.read("sources").selectExpr(
        "*", "file_path || '.osm' AS scope", "status = 'ok' AS converted"
    )
    count_exprs = [
        f"IF(converted, coalesce({name}, 0), NULL) AS {name}"
        for name in counts.columns[1:]
    ]
    return sources.join(counts, "scope", "left").selectExpr(
        "file_path", "converted", *count_exprs, "last_id"
    )


def convert_street_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each delivered street layer, archived or not, with the centerline translation and return the ways."""
    translation = centerline_translation(
        read_rules(spark, data_dir, "centerline")
    ).only_layers(STREET_LAYER)
    deliveries = read_deliveries(spark, data_dir)
    source_dir = restore_to_scratch_folder(
        filter_shapefiles_by_name(deliveries, STREET_LAYER).union(
            filter_by_format(deliveries, ARCHIVE_FORMATS)
        )
    )
    store = convert.convert_each_file(
        spark,
        source_dir,
        scratch_folder(spark, "streets"),
        Conversion(translation=translation),
    )
    ways = filter_by_kind(
        read_documents(
            committed_documents(store, DOCUMENTS_TABLE, without_suffix("file_path"))
        ),
        WAY,
    )
    return ways.select(
        F.col("scope").alias("file_path"),
        F.col("id").alias("element_id"),
        *tag_columns(["name", "highway"]),
    )


def convert_address_files(
    spark: SparkSession, data_dir: str, translation: Translation | None = None
) -> DataFrame:
    """Export each delivered address shapefile, unfiltered, to a separate document and return the nodes.

    The default translation uses the standalone rules. Use ``python_tags`` to build one from a plain Python function.
    """
    translation = translation or address_translation(
        read_rules(spark, data_dir, "standalone")
    )
    conversion = Conversion(
        translation=replace(
            translation, required_fields=[name.upper() for name in ADDRESS_FIELDS]
        )
    )
    source_dir = restore_to_scratch_folder(
        filter_shapefiles_by_name(read_deliveries(spark, data_dir), ADDRESS_LAYER)
    )
    store = convert.convert_each_file(
        spark, source_dir, scratch_folder(spark, "addresses"), conversion
    )
    nodes = read_documents(
        committed_documents(store, DOCUMENTS_TABLE, without_suffix("file_path"))
    )
    nodes = nodes.withColumnsRenamed({"scope": "file_path", "id": "element_id"})
    return nodes.select(
        "file_path",
        "element_id",
        "lon",
        "lat",
        *tag_columns(ADDRESS_TAG_NAMES, prefix="addr:"),
    )


def convert_parquet_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export three Parquet tables as separate graphs, with their columns as tags, and return the tagged elements."""

    def convert_table(name: str) -> DataFrame:
        store = convert.convert_source(
            spark, f"{data_dir}/{name}.parquet", scratch_folder(spark, name)
        )
        return committed_documents(store, DOCUMENTS_TABLE, F.lit(name))

    documents = reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(convert_table, name) for name in PARQUET_LAYERS]
        ),
    )
    tagged = with_bounds(checkpoint(read_graph(documents))).filter(F.size("tags") > 0)
    return tagged.withColumn("tags", tags_as_text(F.col("tags"))).selectExpr(
        "scope AS source",
        "kind",
        "id AS element_id",
        "size(members) AS children",
        "west",
        "south",
        "tags",
    )


def export_address_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all raw address points as tagged nodes and return the nodes."""
    addresses = read_table(spark, data_dir, "raw_addresses")
    rules = read_rules(spark, data_dir, "standalone")
    store = convert.export_addresses(
        addresses, rules, scratch_folder(spark, "addresses"), _FROM_STATE_PLANE
    )
    return read_export(store).select(
        "element_id", "lon", "lat", *tag_columns(ADDRESS_TAG_NAMES, prefix="addr:")
    )


def export_centerline_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the centerlines as named, classified ways and return the ways."""
    centerlines = read_table(spark, data_dir, "centerlines")
    rules = read_rules(spark, data_dir, "centerline")
    store = convert.export_centerlines(
        centerlines, rules, scratch_folder(spark, "centerlines"), _FROM_STATE_PLANE
    )
    ways = filter_by_kind(read_export(store), WAY).withColumn(
        "tags", tags_as_text(F.col("tags"))
    )
    return ways.selectExpr(
        "element_id",
        "members[0].ref AS first_node",
        "element_at(members, -1).ref AS last_node",
        "size(members) AS refs",
        "tags",
    )


def read_export(store: Store) -> DataFrame:
    """Read the distinct elements from a converter's output, renaming ``id`` to ``element_id``."""
    return read_graph(committed_documents(store, DOCUMENTS_TABLE)).withColumnRenamed(
        "id", "element_id"
    )


def _read_layer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "layer_features")
