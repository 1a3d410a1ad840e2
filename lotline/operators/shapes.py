"""Change the grain of geometry tables to one row per piece, ring, vertex or distinct shape."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.columns import hash_key, record
from lotline.functions.projection import EPSG_SYSTEMS, CoordinateSystemError
from lotline.operators.skew import lookup, sparse_lookup


def explode_pieces(features: DataFrame) -> DataFrame:
    """Explode to one row per piece, with a zero-based ``piece_no`` and that piece as ``geom``."""
    # An inner explode would make Spark infer a filter that re-evaluates the expression behind ``geom``.
    pieces = features.selectExpr(
        "*", "posexplode_outer(geom.pieces) AS (piece_no, _piece)"
    ).filter("piece_no >= 0")
    piece_geom = record(
        kind=F.col("_piece.kind"), srid=F.col("geom.srid"), pieces=F.array("_piece")
    )
    return pieces.withColumn("geom", piece_geom).drop("_piece")


def explode_rings(features: DataFrame) -> DataFrame:
    """Explode all rings, including holes, replacing ``geom`` with ``piece_no``, ``ring_no`` (0 = shell) and ``points``."""
    pieces = explode_pieces(features)
    return pieces.selectExpr(
        "* EXCEPT (geom)", "posexplode(geom.pieces[0].rings) AS (ring_no, points)"
    )


def explode_vertices(features: DataFrame) -> DataFrame:
    """Explode all stored vertices, replacing ``geom`` with ``piece_no``, ``ring_no``, ``vertex_no`` and ``vertex``."""
    return (
        explode_rings(features)
        .select("*", F.posexplode("points").alias("vertex_no", "vertex"))
        .drop("points")
    )


def geometry_hash(geom: Column) -> Column:
    """Return a hash key shared by exact duplicates of a geometry."""
    return hash_key(geom["pieces"], F.size(G.rings(geom)))


def deduplicate_features(features: DataFrame) -> DataFrame:
    """Drop duplicate rows, comparing ``geom`` and all other columns."""
    attribute_cols = [name for name in features.columns if name != "geom"]
    return (
        features.withColumn("_shape", geometry_hash(F.col("geom")))
        .dropDuplicates(["_shape", *attribute_cols])
        .drop("_shape")
    )


def distinct_shapes(features: DataFrame, key: str = "gid") -> DataFrame:
    """Return each distinct non-empty ``geom`` with its ``shape`` key, ``first_gid``, ``last_gid`` and ``copies``.

    Spatial operations run on these rows, so duplicate geometries are processed only once.
    """
    geom = F.col("geom")
    return (
        features.filter(G.has_geometry(geom))
        .groupBy(geometry_hash(geom).alias("shape"))
        .agg(
            F.min(key).alias("first_gid"),
            F.max(key).alias("last_gid"),
            F.count("*").alias("copies"),
            F.any_value(geom).alias("geom"),
        )
    )


def join_shape_attributes(
    footprints: DataFrame, attributes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join attributes computed per ``shape`` back to every footprint with that geometry."""
    keyed = footprints.withColumn("shape", geometry_hash(F.col("geom")))
    return (
        sparse_lookup(keyed, attributes, "shape", how)
        if how == "left_semi"
        else lookup(keyed, attributes, ["shape"], how)
    )


def require_srids(inputs: Mapping[str, tuple[DataFrame, int]]) -> None:
    """Raise ``CoordinateSystemError`` if a geometry declares a different coordinate system than its table expects."""
    mismatches = []
    for name, (table, srid) in inputs.items():
        aliases = [
            code
            for code, system in EPSG_SYSTEMS.items()
            if system == EPSG_SYSTEMS.get(srid)
        ]
        mismatched_rows = table.filter(~F.col("geom.srid").isin(srid, *aliases))
        mismatches.append(
            mismatched_rows.select(
                F.lit(name).alias("name"),
                F.col("geom.srid").alias("found"),
                F.lit(srid).alias("srid"),
            )
        )
    examples = (
        reduce(DataFrame.union, mismatches)
        .groupBy("name", "srid")
        .agg(F.min("found"))
        .collect()
    )
    if examples:
        raise CoordinateSystemError(
            "; ".join(
                f"{name} must be in {srid}, not {actual_srid}"
                for name, srid, actual_srid in examples
            )
        )
