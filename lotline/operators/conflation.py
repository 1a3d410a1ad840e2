"""Conflation of footprints and address points with the buildings that are already on the map.

A footprint that intersects a mapped building is *conflicting*; any other is *new*. Addresses with the
same position and the same six address fields are deduplicated into one *distinct address*, identified by
their lowest gid. A new building that contains exactly one distinct address is *assigned* that address.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.columns import compute_once
from lotline.functions.projection import (
    STATE_PLANE,
    WEB_MERCATOR,
    reproject,
    reproject_points,
)
from lotline.functions.rules import EXCLUDED_SOURCES
from lotline.functions.tags import ADDRESS_FIELDS, address_validation_checks
from lotline.operators.shapes import (
    distinct_shapes,
    deduplicate_features,
    require_srids,
    join_shape_attributes,
)
from lotline.operators.skew import sparse_lookup
from lotline.operators.slabs import checkpoint_shapes
from lotline.operators.spatial_join import intersecting_pairs, points_in_shapes
from lotline.runtime import checkpoint, run_concurrently
from lotline.sources.tables import ADDRESS_ATTRIBUTES, require_columns

ADDRESS_DATASETS = ["shared_addresses", "empty_lot", "for_existing"]
BUILDING_DATASETS = ["new_buildings", "conflicting_buildings"]
DATASETS = ADDRESS_DATASETS + BUILDING_DATASETS

# Outcome and location labels for an importable address, in priority order. The first match wins.
_ADDRESS_OUTCOMES = [
    "attached",
    "shared_addresses",
    "repeat",
    "already_addressed",
    "for_existing",
    "empty_lot",
]
_LOCATION_LABELS = ["new_building", "already_addressed", "for_existing", "empty_lot"]


def validate_inputs(
    footprints: DataFrame,
    addresses: DataFrame,
    mapped: DataFrame,
    srid: int = STATE_PLANE,
) -> None:
    """Raise an error unless all three inputs have the required columns and coordinate systems."""
    require_columns(footprints, ["gid", "geom"], "footprints")
    require_columns(addresses, ["gid", *ADDRESS_ATTRIBUTES, "geom"], "addresses")
    require_columns(mapped, ["building", "housenumber", "geom"], "mapped polygons")
    require_srids(
        {
            "footprints": (footprints, srid),
            "addresses": (addresses, srid),
            "mapped polygons": (mapped, WEB_MERCATOR),
        }
    )


def filter_importable_addresses(
    addresses: DataFrame, excluded_sources: Iterable[str] = EXCLUDED_SOURCES
) -> DataFrame:
    """Return the address rows that pass all import validation checks."""
    return addresses.filter(
        reduce(and_, address_validation_checks(excluded_sources).values())
    )


def flatten_points(addresses: DataFrame, srid: int = STATE_PLANE) -> DataFrame:
    """Add ``x`` and ``y`` columns. Keep ``geom`` only where it cannot be rebuilt from them, as for an empty point."""
    with_coords = addresses.select("*", compute_once(**G.coordinates(F.col("geom"))))
    is_restorable = F.expr(
        f"x IS NOT NULL AND geom.kind = 'Point' AND geom.srid = {srid}"
    )
    return with_coords.withColumn(
        "geom", F.when(is_restorable, None).otherwise(F.col("geom"))
    )


def deduplicate_addresses(addresses: DataFrame) -> DataFrame:
    """Return one row per distinct address: ``gid``, ``copies``, the six address fields, ``x`` and ``y``."""
    with_coords = addresses.withColumns(G.coordinates(F.col("geom")))
    return with_coords.groupBy(*ADDRESS_FIELDS, "x", "y").agg(
        F.min("gid").alias("gid"), F.count("*").alias("copies")
    )


def mapped_buildings(mapped: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct mapped polygons with a building value, flagged ``numbered`` if they have a house number."""
    has_house_number = F.coalesce(F.col("housenumber") != "", F.lit(False)).alias(
        "numbered"
    )
    return checkpoint_shapes(
        deduplicate_features(
            mapped.filter(F.col("building") != "").select(
                *columns, has_house_number, "geom"
            )
        )
    )


def footprint_shapes(footprints: DataFrame, srid: int = STATE_PLANE) -> DataFrame:
    """Return the distinct footprint shapes, adding their Web Mercator geometry as ``map_geom``."""
    projected = distinct_shapes(footprints).withColumn(
        "map_geom", reproject("geom", srid, WEB_MERCATOR)
    )
    return checkpoint_shapes(projected, "map_geom")


def select_projected_shapes(shapes: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from ``footprint_shapes``, with the projected geometry as ``geom``."""
    return shapes.select(*columns, F.col("map_geom").alias("geom"))


def project_address_points(
    addresses: DataFrame, columns: Sequence[str] = ("gid",), srid: int = STATE_PLANE
) -> DataFrame:
    """Select ``columns`` from each address that has a point, with ``x`` and ``y`` in Web Mercator."""
    points = addresses.select(
        *columns, compute_once(**G.coordinates(F.col("geom")))
    ).filter("x IS NOT NULL")
    return reproject_points(points, srid, WEB_MERCATOR)


def classify_shapes(shapes: DataFrame, existing: DataFrame) -> DataFrame:
    """Flag ``footprint_shapes`` as ``conflicting`` where they intersect any of the ``mapped_buildings``."""
    intersections = intersecting_pairs(
        select_projected_shapes(shapes, "shape"), existing.select("geom")
    )
    return sparse_lookup(
        shapes, intersections.withColumn("conflicting", F.lit(True)), "shape"
    ).fillna({"conflicting": False})


def prepare_buildings(
    footprints: DataFrame, mapped: DataFrame, srid: int = STATE_PLANE
) -> tuple[DataFrame, DataFrame]:
    """Run the conflation steps that do not depend on addresses: ``classify_shapes`` and ``mapped_buildings``."""
    steps = [
        partial(footprint_shapes, footprints, srid),
        partial(mapped_buildings, mapped),
    ]
    shapes, existing = run_concurrently(footprints.sparkSession, steps)
    return checkpoint(classify_shapes(shapes, existing).drop("map_geom")), existing


@dataclass(frozen=True)
class Conflation:
    """Results of conflating importable addresses from ``flatten_points`` with the tables from ``prepare_buildings``.

    Results are computed lazily, and the spatial joins that several of them share run once.
    If ``addresses`` is a subset, ``takers`` lists the shapes whose addresses are all in that subset.
    Only those shapes are then assigned an address, and only their footprints may be queried. A small
    ``address_count`` avoids shuffling the buildings.
    """

    shapes: DataFrame
    addresses: DataFrame
    existing: DataFrame
    srid: int = STATE_PLANE
    takers: DataFrame | None = None
    address_count: int | None = None

    @classmethod
    def of(
        cls,
        footprints: DataFrame,
        addresses: DataFrame,
        mapped: DataFrame,
        srid: int = STATE_PLANE,
    ) -> "Conflation":
        """Classify the footprints, then conflate the given importable addresses with them. Each input is read once."""
        steps = [
            partial(prepare_buildings, footprints, mapped, srid),
            lambda: checkpoint(flatten_points(addresses, srid)),
        ]
        (shapes, existing), points = run_concurrently(footprints.sparkSession, steps)
        return cls(shapes, points, existing, srid)

    @cached_property
    def hits(self) -> DataFrame:
        """The spatial join of address rows to the footprint shapes that they intersect."""
        points = self.addresses.select("gid", *ADDRESS_FIELDS, "x", "y")
        return checkpoint(
            points_in_shapes(points, self.shapes, count=self.address_count).drop(
                "on_outline"
            )
        )

    @cached_property
    def tenancies(self) -> DataFrame:
        """One row per distinct address (``address_gid``) and intersecting new shape, with a ``points`` count."""
        new_building_hits = self.hits.filter(~F.col("conflicting"))
        groups = new_building_hits.groupBy(
            *[name for name in new_building_hits.columns if name != "gid"]
        )
        return groups.agg(
            F.min("gid").alias("address_gid"), F.count("*").alias("points")
        )

    @cached_property
    def occupancy(self) -> DataFrame:
        """The address counts and the assigned ``address``, if any, for each new shape that contains addresses."""
        address = F.min(F.struct("address_gid", *ADDRESS_FIELDS))
        eligible_matches = (
            self.tenancies
            if self.takers is None
            else self.tenancies.join(self.takers, "shape", "left_semi")
        )
        return eligible_matches.groupBy("shape", "first_gid").agg(
            F.sum("points").alias("points"),
            F.count("*").alias("addresses"),
            F.min("address_gid").alias("first_address_gid"),
            F.max("address_gid").alias("last_address_gid"),
            F.when(F.count("*") == 1, address).alias("address"),
        )

    def buildings(self, footprints: DataFrame) -> DataFrame:
        """Return the footprint rows with their ``conflicting`` flag, address counts and assigned address."""
        shapes = self.shapes if self.takers is None else self.takers
        conflicting = shapes.filter("conflicting").select("shape", "conflicting")
        shape_attributes = self.occupancy.drop("first_gid").unionByName(
            conflicting, allowMissingColumns=True
        )
        enriched = (
            join_shape_attributes(footprints.select("gid", "geom"), shape_attributes)
            .select("*", "address.*")
            .drop("shape", "address")
        )
        return enriched.fillna({"conflicting": False, "points": 0, "addresses": 0})

    def places(self) -> DataFrame:
        """Label each address with its location (``place``) and first intersecting new building (``building_gid``)."""
        location_label = F.when(F.col("conflicting"), "for_existing").otherwise(
            "new_building"
        )
        new_building_gid = F.when(~F.col("conflicting"), F.col("first_gid"))
        return self._first_finding(
            "place",
            _LOCATION_LABELS,
            [_select_labelled_rows(self.hits, "gid", location_label, new_building_gid)],
        )

    def fates(self) -> DataFrame:
        """Label each address with its outcome (``fate``) and first assigned building (``building_gid``)."""
        single_address_shapes = self.occupancy.filter(F.col("addresses") == 1)
        candidates = [
            _select_labelled_rows(
                single_address_shapes,
                "first_address_gid",
                F.lit("attached"),
                F.col("first_gid"),
            ),
            _select_labelled_rows(
                self.tenancies, "address_gid", F.lit("shared_addresses")
            ),
            _select_labelled_rows(
                self.hits,
                "gid",
                F.when(F.col("conflicting"), "for_existing").otherwise("repeat"),
            ),
        ]
        return self._first_finding("fate", _ADDRESS_OUTCOMES, candidates)

    def members(self, footprints: DataFrame) -> DataFrame:
        """Return the rows of all five datasets: ``dataset``, ``gid``, address fields, ``address_gid`` and ``geom``."""
        addresses = self.fates().filter(F.col("fate").isin(ADDRESS_DATASETS))
        addresses = addresses.select(
            F.col("fate").alias("dataset"), "gid", *ADDRESS_FIELDS, "geom"
        )
        dataset = F.when(F.col("conflicting"), "conflicting_buildings").otherwise(
            "new_buildings"
        )
        buildings = self.buildings(footprints).select(
            dataset.alias("dataset"), "gid", *ADDRESS_FIELDS, "address_gid", "geom"
        )
        return buildings.unionByName(addresses, allowMissingColumns=True)

    def _first_finding(
        self, output_col: str, label_priority: list[str], candidates: list[DataFrame]
    ) -> DataFrame:
        points = reproject_points(
            self.addresses.select("gid", "x", "y").dropna(), self.srid, WEB_MERCATOR
        )
        map_hits = points_in_shapes(points, self.existing, count=self.address_count)
        map_candidates = _select_labelled_rows(
            map_hits,
            "gid",
            F.when(F.col("numbered"), "already_addressed").otherwise("for_existing"),
        )
        labels = F.lit(label_priority)
        rank = F.min(F.array_position(labels, F.col("label")))
        best_ranks = (
            reduce(DataFrame.union, candidates, map_candidates)
            .groupBy("gid")
            .agg(rank.alias("_rank"), F.min("building_gid").alias("building_gid"))
        )
        label = F.element_at(
            labels, F.coalesce("_rank", F.lit(len(label_priority))).cast("int")
        )
        geom = F.coalesce("geom", G.point(F.col("x"), F.col("y"), self.srid))
        return (
            self.addresses.join(best_ranks, "gid", "left")
            .withColumns({"geom": geom, output_col: label})
            .drop("_rank", "x", "y")
        )


def split_datasets(members: DataFrame) -> dict[str, DataFrame]:
    """Split ``Conflation.members`` into one DataFrame per dataset."""
    return {name: members.filter(F.col("dataset") == name) for name in DATASETS}


def _select_labelled_rows(
    df: DataFrame, gid_col: str, label: Column, building_gid: Column | None = None
) -> DataFrame:
    building_gid_expr = F.lit(building_gid).cast("long").alias("building_gid")
    return df.select(
        F.col(gid_col).alias("gid"), label.alias("label"), building_gid_expr
    )
