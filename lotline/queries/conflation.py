"""Reports on the conflation of footprints, addresses and the existing map."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.columns import compute_once
from lotline.functions.projection import WEB_MERCATOR, reproject_points
from lotline.functions.tags import (
    ADDRESS_FIELDS,
    STATUS_KEPT,
    address_parts,
    address_validation_status,
    house_number,
)
from lotline.functions.text import ascii_lower, trimmed
from lotline.operators.conflation import (
    ADDRESS_DATASETS,
    Conflation,
    filter_importable_addresses,
    mapped_buildings,
)
from lotline.operators.shapes import distinct_shapes, join_shape_attributes
from lotline.operators.skew import (
    filter_first_equals_last,
    lookup,
    with_group_aggregates,
)
from lotline.operators.slabs import checkpoint_shapes
from lotline.operators.spatial_join import points_in_shapes
from lotline.plans.conflate import read_members, store_conflation
from lotline.runtime import checkpoint, scratch_folder
from lotline.sources.tables import read_conflation_inputs, read_rules, read_table


def conflate_five_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five conflation tables for mapper review and return their members with address fields."""
    store = store_conflation(
        *read_conflation_inputs(spark, data_dir), scratch_folder(spark, "conflation")
    )
    return read_members(store).select("dataset", "gid", *ADDRESS_FIELDS)


def new_buildings_with_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-conflicting footprints, with address tags for those containing exactly one address."""
    footprints, conflation = _conflate(spark, data_dir)
    tags = {"building": F.lit("yes")} | address_parts(
        read_rules(spark, data_dir, "import")
    )
    new_buildings = (
        conflation.buildings(footprints).filter(~F.col("conflicting")).withColumns(tags)
    )
    return new_buildings.select(
        F.col("gid").alias("building_gid"), "address_gid", *tags
    )


def building_address_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the address points and distinct addresses in each new building."""
    footprints, conflation = _conflate(spark, data_dir)
    new_buildings = (
        conflation.buildings(footprints)
        .filter(~F.col("conflicting"))
        .withColumn("single", F.col("addresses") == 1)
    )
    return new_buildings.select(
        F.col("gid").alias("building_gid"),
        "points",
        "addresses",
        "first_address_gid",
        "last_address_gid",
        "single",
    )


def address_fate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw address's outcome: its assigned dataset or building, or the reason it was dropped."""
    _, conflation = _conflate(spark, data_dir)
    rejected = read_table(spark, data_dir, "raw_addresses").filter(
        address_validation_status() != STATUS_KEPT
    )
    outcomes = conflation.fates().select("gid", "fate", "building_gid")
    return outcomes.unionByName(
        rejected.select("gid", F.lit("filtered").alias("fate")),
        allowMissingColumns=True,
    )


def address_building_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join raw addresses to the footprints that contain them, including points on the boundary."""
    footprints, addresses, _ = read_conflation_inputs(spark, data_dir)
    points = addresses.select(
        F.col("gid").alias("address_gid"), compute_once(**G.coordinates(F.col("geom")))
    )
    matches = points_in_shapes(
        points, checkpoint_shapes(distinct_shapes(footprints).select("shape", "geom"))
    )
    return join_shape_attributes(footprints, matches, "inner").selectExpr(
        "address_gid", "gid AS building_gid", "on_outline"
    )


def single_address_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new buildings whose first and last distinct addresses are equal, with that address's raw fields.

    These are the same address assignments the import makes, computed by a different method and before translation.
    """
    footprints, conflation = _conflate(spark, data_dir)
    single_address_shapes = filter_first_equals_last(
        conflation.tenancies.select("shape", "address_gid", *ADDRESS_FIELDS),
        ["shape"],
        ["address_gid"],
    )
    return join_shape_attributes(footprints, single_address_shapes, "inner").selectExpr(
        "gid AS building_gid", "address_gid", *ADDRESS_FIELDS
    )


def party_wall_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct addresses that intersect multiple new buildings and count the buildings each is assigned to."""
    _, conflation = _conflate(spark, data_dir)
    address_shape_pairs = lookup(
        conflation.tenancies,
        conflation.occupancy.select("shape", "addresses"),
        ["shape"],
    )
    per_address = address_shape_pairs.groupBy("address_gid").agg(
        F.sum("copies").alias("buildings"),
        F.min("first_gid").alias("first_building_gid"),
        F.max("last_gid").alias("last_building_gid"),
        F.sum(F.when(F.col("addresses") == 1, F.col("copies")).otherwise(0)).alias(
            "taken_by"
        ),
    )
    return per_address.filter(F.col("buildings") > 1)


def already_addressed_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses dropped because a mapped building already has a house number, and whether the numbers match."""
    _, conflation = _conflate(spark, data_dir)
    mapped = read_table(spark, data_dir, "mapped_polygons")
    numbered_buildings = mapped_buildings(mapped, "osm_id", "housenumber").filter(
        "numbered"
    )
    unmatched = conflation.addresses.join(
        conflation.hits.filter(~F.col("conflicting")), "gid", "left_anti"
    )
    points = unmatched.filter("x IS NOT NULL").select(
        "gid", house_number().alias("city_number"), "x", "y"
    )
    points = reproject_points(points, conflation.srid, WEB_MERCATOR)
    pairs = points_in_shapes(points, numbered_buildings).groupBy(
        F.col("gid").alias("address_gid"), "osm_id", "city_number"
    )
    pairs = pairs.agg(F.min("housenumber").alias("mapped_number"))
    mapped_numbers = F.transform(
        F.split(ascii_lower(F.col("mapped_number")), ";"),
        lambda number: trimmed(number),
    )
    return pairs.withColumn(
        "agrees",
        F.coalesce(
            F.array_contains(mapped_numbers, ascii_lower(F.col("city_number"))),
            F.lit(False),
        ),
    )


def stacked_address_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses whose tags are overwritten on export by a higher-gid address at the same coordinates."""
    _, conflation = _conflate(spark, data_dir)
    tags = address_parts(read_rules(spark, data_dir, "import"))
    members = (
        conflation.fates()
        .filter(F.col("fate").isin(ADDRESS_DATASETS))
        .withColumns(tags | G.coordinates(F.col("geom")))
    )
    members = checkpoint(
        members.select(
            "gid",
            F.col("fate").alias("dataset"),
            "x",
            "y",
            F.struct(*tags).alias("tags"),
        )
    )
    aggregates = {
        "winner_gid": F.max("gid"),
        "stack_size": F.count("*"),
        "winner_tags": F.max_by("tags", "gid"),
    }
    overwritten = with_group_aggregates(
        members, ["x", "y", "dataset"], ["gid"], **aggregates
    ).filter("gid != winner_gid")
    same_tags = (F.col("tags") == F.col("winner_tags")).alias("same_tags")
    return overwritten.select(
        "gid", "dataset", "winner_gid", "stack_size", "tags.*", same_tags
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of each of the five datasets for manual review."""
    footprints, conflation = _conflate(spark, data_dir)
    members = checkpoint(conflation.members(footprints).select("dataset", "gid"))
    # Spark applies the rank limit in each task before the shuffle, so no partition receives an entire dataset.
    sample_window = Window.partitionBy("dataset").orderBy(
        F.xxhash64(F.lit(seed), "dataset", "gid"), "gid"
    )
    sampled = members.withColumn("draw_no", F.row_number().over(sample_window)).filter(
        F.col("draw_no") <= size
    )
    populations = members.groupBy("dataset").agg(F.count("*").alias("population"))
    return sampled.join(populations, "dataset").select(
        "dataset", "draw_no", "gid", "population"
    )


def _conflate(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Conflation]:
    footprints, addresses, mapped = read_conflation_inputs(spark, data_dir)
    return footprints, Conflation.of(
        footprints, filter_importable_addresses(addresses), mapped
    )
