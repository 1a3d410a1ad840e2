"""Reports that compare the city's data with the existing map, in the map's coordinate system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.projection import STATE_PLANE, WEB_MERCATOR, reproject
from lotline.operators.conflation import (
    classify_shapes,
    footprint_shapes,
    filter_importable_addresses,
    mapped_buildings,
    select_projected_shapes,
    project_address_points,
)
from lotline.operators.overlay import areas_by_cell, overlay_covers, unite_groups
from lotline.operators.repair import make_valid
from lotline.operators.shapes import deduplicate_features, join_shape_attributes
from lotline.operators.skew import lookup, with_group_aggregates
from lotline.operators.slabs import checkpoint_shapes
from lotline.operators.spatial_join import (
    intersecting_pairs,
    overlap_areas,
    points_in_shapes,
)
from lotline.runtime import checkpoint, run_concurrently
from lotline.sources.tables import read_conflation_inputs, read_table

# Match scores within this tolerance are treated as ties.
_SCORE_TIE_TOLERANCE = 1e-9


def footprint_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every footprint with the number of mapped buildings it intersects."""
    footprints, _, mapped = read_conflation_inputs(spark, data_dir)
    pairs = intersecting_pairs(
        select_projected_shapes(footprint_shapes(footprints), "shape"),
        mapped_buildings(mapped, "osm_id"),
    )
    conflict_stats = pairs.groupBy("shape").agg(
        F.count_distinct("osm_id").alias("mapped_count"),
        F.min("osm_id").alias("first_osm_id"),
        F.bool_or("numbered").alias("numbered"),
    )
    report = join_shape_attributes(footprints, conflict_stats).fillna(
        {"mapped_count": 0, "numbered": False}
    )
    return report.select(
        "gid",
        "mapped_count",
        "first_osm_id",
        (F.col("mapped_count") > 0).alias("conflicting"),
        "numbered",
    )


def footprint_map_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each footprint's overlap with each mapped building it intersects, in Web Mercator square metres."""
    footprints, _, mapped = read_conflation_inputs(spark, data_dir)
    report = join_shape_attributes(
        footprints, _compute_overlaps(footprints, mapped), "inner"
    )
    return report.select(
        "gid", "osm_id", "footprint_area", "mapped_area", "overlap_area", "union_area"
    )


def best_map_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each conflicting footprint to the mapped building it most likely duplicates.

    Candidates cover more than half of the footprint, and the best has the highest
    intersection over union (IoU). ``rivals`` counts the other footprints with the same best match.
    """
    footprints, _, mapped = read_conflation_inputs(spark, data_dir)
    overlap = F.col("overlap_area")
    area = F.col("footprint_area")
    score = F.when((area > 0) & (overlap > area / 2), overlap / F.col("union_area"))
    scored = checkpoint(
        _compute_overlaps(footprints, mapped).select(
            "shape", "copies", "osm_id", score.alias("score")
        )
    )
    scored = with_group_aggregates(
        scored, ["shape"], ["osm_id"], top_score=F.max("score")
    )
    top_candidate_id = F.when(
        F.col("score") >= F.col("top_score") - _SCORE_TIE_TOLERANCE, F.col("osm_id")
    )
    best_matches = scored.groupBy("shape", "copies").agg(
        F.count("score").alias("candidates"),
        F.min(top_candidate_id).alias("osm_id"),
        F.min_by("score", top_candidate_id).alias("score"),
    )
    other_match_counts = best_matches.groupBy("osm_id").agg(
        (F.sum("copies") - 1).alias("rivals")
    )
    report = join_shape_attributes(
        footprints, lookup(best_matches, other_match_counts, ["osm_id"]), "inner"
    )
    return report.select("gid", "candidates", "osm_id", "score", "rivals")


def mapped_buildings_without_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapped buildings that intersect no footprint (possibly demolished) and count their importable addresses."""
    footprints, addresses, mapped = read_conflation_inputs(spark, data_dir)
    buildings = mapped_buildings(mapped, "osm_id", "building").filter(
        G.has_geometry(F.col("geom"))
    )
    matched = intersecting_pairs(
        buildings.select("osm_id", "geom"),
        select_projected_shapes(footprint_shapes(footprints)),
    )
    unmatched = checkpoint(lookup(buildings, matched, ["osm_id"], "left_anti"))
    address_matches = points_in_shapes(
        project_address_points(filter_importable_addresses(addresses)),
        unmatched.select("osm_id", "geom"),
    )
    counts = address_matches.groupBy("osm_id").agg(F.count("*").alias("addresses"))
    return (
        unmatched.groupBy("osm_id")
        .agg(F.min("building").alias("building"))
        .join(counts, "osm_id", "left")
        .fillna(0)
    )


def coverage_by_map_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return address and footprint counts and the share of new footprints per land use, town or county polygon."""
    footprints, addresses, mapped = read_conflation_inputs(spark, data_dir)
    areas = checkpoint_shapes(
        deduplicate_features(
            mapped.filter(F.coalesce("building", F.lit("")) == "").select(
                "osm_id", "geom"
            )
        )
    )

    def count_addresses() -> DataFrame:
        matches = points_in_shapes(
            project_address_points(filter_importable_addresses(addresses)), areas
        )
        return checkpoint(
            matches.groupBy("osm_id").agg(F.count("*").alias("addresses"))
        )

    def count_footprints() -> DataFrame:
        shapes = classify_shapes(footprint_shapes(footprints), mapped_buildings(mapped))
        shapes = select_projected_shapes(shapes, "first_gid", "copies", "conflicting")
        conflict_count = F.sum(F.when(F.col("conflicting"), F.col("copies")))
        matches = intersecting_pairs(shapes, areas)
        return matches.groupBy("osm_id").agg(
            F.sum("copies").alias("footprints"), conflict_count.alias("conflicting")
        )

    address_counts, footprint_counts = run_concurrently(
        spark, [count_addresses, count_footprints]
    )
    counts = (
        areas.select("osm_id")
        .distinct()
        .join(address_counts, "osm_id", "left")
        .join(footprint_counts, "osm_id", "left")
        .fillna(0)
    )
    return counts.withColumn(
        "new_share",
        F.try_divide(F.col("footprints") - F.col("conflicting"), F.col("footprints")),
    )


def overlay_built_ground(
    spark: SparkSession, data_dir: str, cell_size: float = 250.0
) -> DataFrame:
    """Compute the area covered by city footprints, by mapped buildings, and by both in each square grid cell."""
    layers = {
        "city": (
            read_table(spark, data_dir, "buildings").withColumn(
                "geom", reproject("geom", STATE_PLANE, WEB_MERCATOR)
            )
        ),
        "mapped": read_table(spark, data_dir, "mapped_polygons").filter(
            "building != ''"
        ),
    }
    covered_by = {name: F.array_contains("covers", name) for name in layers} | {
        "shared": F.size("covers") == len(layers)
    }
    area_sums = [
        F.sum(F.when(is_covered, F.col("area")).otherwise(0.0)).alias(f"{name}_area")
        for name, is_covered in covered_by.items()
    ]
    cell_areas = areas_by_cell(overlay_covers(layers, WEB_MERCATOR), cell_size)
    return cell_areas.groupBy("cell_x", "cell_y").agg(*area_sums)


def _compute_overlaps(footprints: DataFrame, mapped: DataFrame) -> DataFrame:
    """Compute footprint, mapped, overlap and union areas for each intersecting footprint shape and mapped building.

    Rows with the same ``osm_id`` are treated as one building.
    """
    shapes = footprint_shapes(footprints)
    buildings = mapped_buildings(mapped, "osm_id").select("osm_id", "geom")
    area = G.area(F.col("geom"))
    pairs, valid_shapes, dissolved_buildings = run_concurrently(
        footprints.sparkSession,
        [
            lambda: intersecting_pairs(
                select_projected_shapes(shapes, "shape", "copies"), buildings
            ),
            lambda: checkpoint_shapes(
                make_valid(select_projected_shapes(shapes, "shape"))
            ),
            lambda: checkpoint_shapes(unite_groups(buildings, "osm_id", WEB_MERCATOR)),
        ],
    )
    pairs = pairs.join(
        overlap_areas(valid_shapes, dissolved_buildings), ["shape", "osm_id"], "left"
    )
    pairs = lookup(
        pairs, valid_shapes.select("shape", area.alias("footprint_area")), ["shape"]
    )
    pairs = lookup(
        pairs,
        dissolved_buildings.groupBy("osm_id").agg(F.sum(area).alias("mapped_area")),
        ["osm_id"],
    ).fillna(0.0)
    pairs = pairs.withColumn(
        "overlap_area", F.least("overlap_area", "footprint_area", "mapped_area")
    )
    return pairs.withColumn(
        "union_area",
        F.col("footprint_area") + F.col("mapped_area") - F.col("overlap_area"),
    )
