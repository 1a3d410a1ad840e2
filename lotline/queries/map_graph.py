"""Reports on a raw map graph of nodes, ways and relations."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.text import tags_as_text
from lotline.operators.assembly import assemble_polygons
from lotline.operators.elements import members_as_text
from lotline.operators.map_graph import (
    to_graph,
    check_references,
    deduplicate_elements,
    deduplicate_references,
    merge_nodes,
)
from lotline.plans.convert import DOCUMENTS_TABLE, export_graph
from lotline.plans.local_extracts import TILE_DEGREES, export_tile_extracts
from lotline.queries.conversion import read_export
from lotline.queries.outlines import face_measures
from lotline.runtime import scratch_folder
from lotline.sinks.osm_xml import XmlOptions, committed_documents, read_documents
from lotline.sinks.store import Store
from lotline.sources.tables import read_table

SHARD_XML_OPTIONS = XmlOptions(version=1, timestamp=datetime(2024, 4, 1, tzinfo=UTC))


def assemble_map_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the assembled polygons and a report of assembly failures, and return metrics for each polygon."""
    polygons, unassembled = assemble_polygons(
        to_graph(*_read_flat_graph(spark, data_dir))
    )
    stored = (
        Store.scratch(spark, "map-polygons")
        .commit({"polygons": polygons, "unassembled": unassembled})
        .read("polygons")
    )
    with_metrics = stored.withColumns(
        face_measures()
        | {"element_id": F.col("id"), "shells": G.piece_count(F.col("geom"))}
    )
    return with_metrics.select(
        "kind",
        "element_id",
        "building",
        "housenumber",
        "shells",
        "holes",
        "vertices",
        "area",
    )


def unassembled_map_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the areas that fail assembly, with the reason. Conflation cannot match them and may duplicate them."""
    return assemble_polygons(to_graph(*_read_flat_graph(spark, data_dir)))[
        1
    ].withColumnRenamed("id", "element_id")


def check_map_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each way and relation with its missing members and whether it is recursively complete."""
    return check_references(*_read_flat_graph(spark, data_dir)).selectExpr(
        "kind", "id AS element_id", "* EXCEPT (kind, id)"
    )


def merge_duplicate_map_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge nodes with identical coordinates, store the resulting graph, and return its elements."""
    graph, node_id_mapping = merge_nodes(*_read_flat_graph(spark, data_dir))
    stored = (
        Store.scratch(spark, "merged-map")
        .commit({"elements": graph, "node_ids": node_id_mapping})
        .read("elements")
    )
    return stored.withColumns(_text_columns()).select(
        "kind", F.col("id").alias("element_id"), "merged", "members", "tags"
    )


def write_osm_shards(
    spark: SparkSession,
    data_dir: str,
    options: XmlOptions = SHARD_XML_OPTIONS,
    min_documents: int = 8,
) -> DataFrame:
    """Write the graph as self-contained OSM XML shards, and return each element with its number of copies."""
    graph = to_graph(*_read_flat_graph(spark, data_dir))
    store = export_graph(
        graph, scratch_folder(spark, "shards"), options, min_documents=min_documents
    )
    elements = (
        read_export(store)
        .withColumns(_text_columns())
        .withColumnRenamed("timestamp", "stamp")
    )
    return elements.select(
        "kind",
        "element_id",
        "lon",
        "lat",
        "members",
        "tags",
        "version",
        "stamp",
        "copies",
    )


def cut_map_extracts(
    spark: SparkSession, data_dir: str, side: float = TILE_DEGREES
) -> DataFrame:
    """Export one extract per tile, with complete ways and multipolygons, and return the elements of each extract."""
    store = export_tile_extracts(
        to_graph(*_read_flat_graph(spark, data_dir)),
        scratch_folder(spark, "extracts"),
        side,
    )
    elements = read_documents(
        committed_documents(store, DOCUMENTS_TABLE, F.col("file_path"))
    )
    with_tiles = elements.withColumnRenamed("scope", "file_path").join(
        store.read("contents"), ["file_path", "kind", "id"]
    )
    report = with_tiles.withColumns(
        {"children": F.size("members"), "tags": tags_as_text(F.col("tags"))}
    )
    return report.selectExpr(
        "tile_x",
        "tile_y",
        "kind",
        "id AS element_id",
        "selected",
        "lon",
        "lat",
        "children",
        "tags",
    )


def _read_flat_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    elements, members = (
        read_table(spark, data_dir, name) for name in ("map_elements", "map_members")
    )
    return deduplicate_elements(elements), deduplicate_references(members)


def _text_columns() -> dict[str, Column]:
    return {"members": members_as_text(), "tags": tags_as_text(F.col("tags"))}
