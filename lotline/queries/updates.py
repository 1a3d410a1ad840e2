"""Reports that merge edits into stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.plans.edited_table import (
    read_current_rows,
    merge_edit_feed,
    init_edited_table,
)
from lotline.plans.refresh_cleaning import merge_footprint_edits, init_cleaning_store
from lotline.plans.refresh_conflation import merge_address_edits, init_conflation_store
from lotline.queries.outlines import face_measures
from lotline.runtime import scratch_folder
from lotline.sources.tables import (
    ADDRESS_ATTRIBUTES,
    read_conflation_inputs,
    read_table,
)


def upsert_address_edits(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Merge edits into the stored address table, batched by arrival time, and return its current rows."""
    store = init_edited_table(
        read_table(spark, data_dir, "raw_addresses"), scratch_folder(spark, "addresses")
    )
    merge_edit_feed(store, read_table(spark, data_dir, "address_edits"), num_batches)
    addresses = read_current_rows(store).withColumns(G.coordinates(F.col("geom")))
    return addresses.select("gid", "last_edit_id", *ADDRESS_ATTRIBUTES, "x", "y")


def refresh_conflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the five conflation datasets, merge the address edits into them, and return the changed records."""
    store = init_conflation_store(
        *read_conflation_inputs(spark, data_dir), scratch_folder(spark, "conflation")
    )
    return merge_address_edits(store, read_table(spark, data_dir, "address_edits"))


def refresh_cleaned_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned buildings, merge the footprint edits into them, and return metrics for each stored face."""
    store = init_cleaning_store(
        read_table(spark, data_dir, "buildings"), scratch_folder(spark, "clean")
    )
    buildings = merge_footprint_edits(
        store, read_table(spark, data_dir, "building_edits")
    ).read("buildings")
    return buildings.withColumns(face_measures()).select(
        "building_id", "holes", "area", *G.BBOX_COLUMNS
    )
