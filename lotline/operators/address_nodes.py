"""Match addresses to existing map nodes. Conflation misses these because it only compares against polygons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.projection import (
    STATE_PLANE,
    WEB_MERCATOR,
    WGS84,
    reproject_points,
)
from lotline.functions.tags import house_number
from lotline.functions.text import ascii_lower, trimmed
from lotline.operators.conflation import project_address_points
from lotline.operators.elements import tag_columns
from lotline.operators.grid import Boxes, box_join
from lotline.operators.skew import lookup, with_group_aggregates
from lotline.runtime import checkpoint

SEARCH_METRES = 30.0

# Distances within this tolerance are treated as equal.
_TIE_TOLERANCE_METRES = 1e-6
_MATCH_KEY = ["x", "y", "number"]


def match_address_nodes(
    addresses: DataFrame,
    nodes: DataFrame,
    radius_metres: float = SEARCH_METRES,
    srid: int = STATE_PLANE,
) -> DataFrame:
    """Return the addresses that have a node with the same ``housenumber`` within ``radius_metres`` (Web Mercator).

    A node may list several numbers separated by ';'. Matching is case-insensitive, and ranges are not expanded.
    Each address keeps all columns except ``geom``, and gains a count of ``matches`` and the nearest match's
    ``node_id``, ``mapped_number`` and ``distance_m``. Addresses and nodes are deduplicated by location and
    number before the spatial join.
    """
    numbered_addresses = addresses.withColumn("housenumber", house_number()).filter(
        "housenumber IS NOT NULL"
    )
    points = project_address_points(
        numbered_addresses, numbered_addresses.drop("geom").columns, srid
    )
    points = checkpoint(points.withColumn("number", ascii_lower(F.col("housenumber"))))

    tagged_nodes = nodes.selectExpr("id", "lon AS x", "lat AS y", "tags").select(
        "*", *tag_columns(["housenumber"], "addr:")
    )
    node_numbers = F.array_distinct(
        F.transform(
            F.split("housenumber", ";"), lambda number: ascii_lower(trimmed(number))
        )
    )
    node_points = reproject_points(
        tagged_nodes.drop("tags").dropna(), WGS84, WEB_MERCATOR
    )
    node_points = node_points.withColumn("number", F.explode(node_numbers))
    node_groups = node_points.groupBy(_MATCH_KEY).agg(
        F.count("*").alias("nodes"), F.min(F.struct("id", "housenumber")).alias("node")
    )
    buffer_metres = radius_metres + _TIE_TOLERANCE_METRES
    bbox_cols = {
        f"{axis}{side}": F.col(axis) + sign * buffer_metres
        for side, sign in (("min", -1), ("max", 1))
        for axis in "xy"
    }

    address_boxes = Boxes.of_points(points.select(_MATCH_KEY).distinct())
    candidates = box_join(
        address_boxes, Boxes.checkpoint(node_groups.withColumns(bbox_cols)), ["number"]
    )
    candidates = candidates.selectExpr(
        "a.x",
        "a.y",
        "a.number",
        "nodes",
        "node",
        "hypot(a.x - b.x, a.y - b.y) AS distance",
    )
    candidates = checkpoint(candidates.filter(F.col("distance") <= radius_metres))
    candidates = with_group_aggregates(
        candidates, _MATCH_KEY, ["node"], least=F.min("distance")
    )
    nearest = F.min(
        F.when(
            F.col("distance") <= F.col("least") + _TIE_TOLERANCE_METRES,
            F.struct("node.*", "distance"),
        )
    )
    best_matches = (
        candidates.groupBy(_MATCH_KEY)
        .agg(F.sum("nodes").alias("matches"), nearest.alias("best"))
        .selectExpr(
            *_MATCH_KEY,
            "matches",
            "best.id AS node_id",
            "best.housenumber AS mapped_number",
            "best.distance AS distance_m",
        )
    )
    return lookup(points, best_matches, _MATCH_KEY, "inner").drop(*_MATCH_KEY)
