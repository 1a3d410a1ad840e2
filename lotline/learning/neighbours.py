"""Postcode and road class prediction by weighted voting among similar training rows.

Instead of a nearest-neighbour search, rows are counted in nested and shifted grid cells. Training is one
aggregation and prediction one equi-join, and many rows at the same location cost no more than a single row.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.text import capitalize_words, trimmed
from lotline.operators.skew import lookup

ROAD_CLASSES = ["INT", "FWY", "PART", "MART", "COLL", "LOC"]


class Neighbourhood(NamedTuple):
    """Rows are neighbours if they match on the ``same`` columns and, given a ``cell`` size, share a grid cell."""

    weight: float
    cell: float | None = None
    same: Sequence[str] = ()


POSTCODE_NEIGHBOURHOODS = [
    Neighbourhood(2.0, 256, ["street"]),
    Neighbourhood(1.0, 128),
    Neighbourhood(0.5, 512),
    Neighbourhood(0.05, 4096),
    Neighbourhood(0.005, 65536),
]

ROAD_NEIGHBOURHOODS = [
    Neighbourhood(2.0, 2048, ["street", "street_type"]),
    Neighbourhood(1.0, 8192, ["street", "street_type"]),
    Neighbourhood(0.5, 8192, ["street"]),
    Neighbourhood(1.0, 4096, ["bearing", "offset"]),
    Neighbourhood(0.2, None, ["street", "street_type"]),
]


def build_postcode_examples(addresses: DataFrame) -> DataFrame:
    """Build examples from addresses that have a geometry, with the five-digit postcode as ``label`` where valid."""
    zip_code = trimmed("zip_code")
    label = F.when(
        zip_code.rlike(r"\A[0-9]{5}(-[0-9]{4})?\z"), F.substring(zip_code, 1, 5)
    )
    with_coords = addresses.filter(G.has_geometry(F.col("geom"))).withColumns(
        G.coordinates(F.col("geom"))
    )
    return with_coords.select(
        "gid", label.alias("label"), "x", "y", trimmed("st_name").alias("street")
    )


def build_road_examples(centerlines: DataFrame, subtype: str = "STRPRD") -> DataFrame:
    """Build examples from roads of one subtype, with the functional class as ``label`` where it is recognized.

    Segments of one straight street share a ``bearing`` and an ``offset``, even where their name is wrong.
    """
    road_class = trimmed("sha_class")
    roads = centerlines.filter(trimmed("subtype") == subtype).select(
        "gid",
        F.when(road_class.isin(ROAD_CLASSES), road_class).alias("label"),
        F.nullif(capitalize_words(trimmed("feanme")), F.lit("")).alias("street"),
        trimmed("featype").alias("street_type"),
        F.array_min(G.vertices(F.col("geom"))).alias("a"),
        F.array_max(G.vertices(F.col("geom"))).alias("b"),
    )
    return roads.selectExpr(
        "* EXCEPT (a, b)",
        "(a.x + b.x) / 2 AS x",
        "(a.y + b.y) / 2 AS y",
        "rint(degrees(atan2(b.y - a.y, b.x - a.x)) / 5) AS bearing",
        "rint(try_divide(a.x * (b.y - a.y) - a.y * (b.x - a.x), hypot(b.x - a.x, b.y - a.y)) / 50) AS offset",
    )


def predict_by_vote(
    training: DataFrame,
    targets: DataFrame,
    neighbourhoods: Sequence[Neighbourhood],
    fallback: str | None,
) -> DataFrame:
    """Add a ``predicted`` label to each target, using ``fallback`` for targets with no neighbours.

    Each neighbourhood votes for its most frequent label, with its weight times that label's share of its rows.
    """
    counts = (
        training.select("label", _explode_neighbourhood_keys(neighbourhoods))
        .dropna()
        .groupBy("place", "label")
        .count()
    )
    top_label = F.min(F.struct(-F.col("count"), "label"))["label"]
    # Add one to the denominator so that a single, possibly mislabelled, row does not get full confidence.
    model = counts.groupBy("place").agg(
        top_label.alias("vote"), (F.max("count") / (F.sum("count") + 1)).alias("share")
    )

    votes = lookup(
        targets.select("gid", _explode_neighbourhood_keys(neighbourhoods)),
        model,
        ["place"],
        "inner",
    )
    # Decimal sums are order-independent, so ties do not depend on partitioning.
    scores = votes.groupBy("gid", "vote").agg(
        F.expr("sum(CAST(weight * share AS decimal(18, 9))) AS score")
    )
    predictions = scores.groupBy("gid").agg(
        F.min(F.struct(-F.col("score"), "vote"))["vote"].alias("predicted")
    )
    return targets.join(predictions, "gid", "left").withColumn(
        "predicted", F.coalesce("predicted", F.lit(fallback))
    )


def _explode_neighbourhood_keys(neighbourhoods: Sequence[Neighbourhood]) -> Column:
    """Explode a row into its ``place`` join keys and weights. Two grids, half a cell apart, reduce boundary effects."""
    key_structs = []
    for weight, cell_size, match_cols in neighbourhoods:
        for shift in (0.0, 0.5) if cell_size else (0.0,):
            key_parts = [
                *match_cols,
                *(
                    [f"floor({axis} / {cell_size} + {shift}d)" for axis in "xy"]
                    if cell_size
                    else []
                ),
            ]
            not_null_sql = " AND ".join(f"{part} IS NOT NULL" for part in key_parts)
            key_sql = f"xxhash64({len(key_structs)}, {', '.join(key_parts)})"
            key_structs.append(
                f"struct(IF({not_null_sql}, {key_sql}, NULL) AS place, {weight}d AS weight)"
            )
    return F.expr(f"inline(array({', '.join(key_structs)}))")
