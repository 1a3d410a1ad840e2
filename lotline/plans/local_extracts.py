"""Split a region-wide map into tile extracts, so that an import loads only the area it needs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.map_graph import build_tile_extracts
from lotline.plans.convert import DOCUMENTS_TABLE
from lotline.runtime import checkpoint
from lotline.sinks.osm_xml import write_documents
from lotline.sinks.store import Store

TILE_DEGREES = 0.01


def export_tile_extracts(
    graph: DataFrame, output: str, tile_size: float = TILE_DEGREES, force: bool = False
) -> Store:
    """Write the ``build_tile_extracts`` output to ``<tile_x>_<tile_y>/map.osm`` for each tile containing a node.

    Elements are written unchanged, so a relation may reference members missing from its extract. The ``contents``
    table lists each document's elements, with ``selected`` marking those that the tile selected directly.
    """
    store = Store.create(graph.sparkSession, output, force)
    path = F.format_string("%d_%d/map.osm", "tile_x", "tile_y")
    tile_elements = checkpoint(
        build_tile_extracts(checkpoint(graph), tile_size).withColumn("file_path", path)
    )
    documents = write_documents(
        store, DOCUMENTS_TABLE, tile_elements, file_paths=tile_elements.limit(0)
    )
    contents = tile_elements.select(
        "file_path", "tile_x", "tile_y", "kind", "id", "selected"
    )
    return store.commit({DOCUMENTS_TABLE: documents, "contents": contents})
