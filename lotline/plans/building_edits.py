"""Generate tag edits for existing OSM buildings from the addresses that an import assigns to them."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.columns import compute_once, compute_once_sql
from lotline.functions.projection import WEB_MERCATOR, reproject_points
from lotline.functions.tags import address_tags
from lotline.functions.text import non_null_tags
from lotline.operators.cleaning import clean_faces, number_faces
from lotline.operators.conflation import (
    Conflation,
    deduplicate_addresses,
    filter_importable_addresses,
    mapped_buildings,
)
from lotline.operators.elements import NODE, RELATION
from lotline.operators.map_graph import with_dependencies
from lotline.operators.spatial_join import points_in_shapes
from lotline.plans.convert import DOCUMENTS_TABLE
from lotline.plans.importer import ImportSettings
from lotline.plans.load import load_districts
from lotline.runtime import checkpoint, checkpoint_with_count
from lotline.sinks.osm_xml import assign_documents, write_documents
from lotline.sinks.store import Store
from lotline.sources.files import list_files


def export_building_edits(
    spark: SparkSession,
    source: str,
    output: str,
    settings: ImportSettings = ImportSettings(),
    force: bool = False,
) -> Store:
    """Load and conflate the district directories under ``source`` as an import does, then write the ``address_edits``.

    The documents contain the edited buildings, marked as modified, and every element they reference. Also commits
    the ``edits``, ``for_review`` (addresses not applied to any building) and ``left_out_folders`` tables.
    """
    store = Store.create(spark, output, force)
    inputs = load_districts(
        list_files(spark, source), settings.srid, with_elements=True
    )
    faces = number_faces(
        clean_faces(inputs["raw_footprints"], settings.tolerance, settings.srid)
    )
    importable = filter_importable_addresses(
        inputs["raw_addresses"], settings.excluded_sources
    )
    mapped = inputs["mapped_polygons"]
    classified = Conflation.of(
        faces.withColumnRenamed("building_id", "gid"), importable, mapped, settings.srid
    ).fates()
    addresses = checkpoint(
        deduplicate_addresses(classified.filter("fate = 'for_existing'"))
    )

    graph = inputs["map_elements"].drop("file_path").withColumn("scope", F.lit(""))
    edits = checkpoint(address_edits(addresses, mapped, graph, settings))
    required_elements = with_dependencies(graph, edits).join(
        edits.drop("gid"), ["id", "kind"], "left"
    )
    merged_tags_sql = "map_concat(map_filter(tags, (key, _) -> NOT map_contains_key(gained, key)), gained)"
    elements, element_count = checkpoint_with_count(
        required_elements.selectExpr(
            "* EXCEPT (tags, gained)",
            f"coalesce({merged_tags_sql}, tags) AS tags",
            "gained IS NOT NULL AS modified",
        )
    )
    num_documents = max(
        math.ceil(element_count / (settings.elements_per_document or math.inf)), 1
    )
    documents = write_documents(
        store,
        DOCUMENTS_TABLE,
        assign_documents(elements, F.pmod(F.xxhash64("kind", "id"), num_documents)),
    )
    reports = {
        "for_review": addresses.join(edits, "gid", "left_anti"),
        "left_out_folders": inputs["left_out_folders"],
    }
    return store.commit({DOCUMENTS_TABLE: documents, "edits": edits, **reports})


def address_edits(
    addresses: DataFrame, mapped: DataFrame, graph: DataFrame, settings: ImportSettings
) -> DataFrame:
    """Return each edited building's ``kind`` and ``id``, its new tags (``gained``) and the source address ``gid``.

    A building that intersects exactly one of the deduplicated addresses receives the address tags that are missing
    or set to '' on the building. One address may match several buildings.
    """
    mapped_with_id = mapped.withColumn(
        "id", F.expr(f"IF(kind = '{RELATION}', -osm_id, osm_id)")
    )
    points = reproject_points(
        addresses.select("gid", "x", "y"), settings.srid, WEB_MERCATOR
    )
    matches_by_building = points_in_shapes(
        points, mapped_buildings(mapped_with_id, "kind", "id")
    ).groupBy("kind", "id")
    unique_matches = matches_by_building.agg(
        F.min("gid").alias("gid"), F.max("gid").alias("last")
    ).filter("gid = last")
    candidates = unique_matches.join(addresses, "gid")
    candidates = candidates.select(
        "kind",
        "id",
        "gid",
        compute_once(offered=non_null_tags(address_tags(settings.rules))),
    )
    is_missing_sql = "coalesce(try_element_at(tags, key), '') = ''"
    new_tags_sql = f"map_filter(offered, (key, value) -> value != '' AND {is_missing_sql}) AS gained"
    with_existing_tags = candidates.join(
        graph.filter(F.col("kind") != NODE), ["id", "kind"]
    )
    return with_existing_tags.selectExpr(
        "kind", "id", "gid", compute_once_sql(new_tags_sql)
    ).filter("size(gained) > 0")
