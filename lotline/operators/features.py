"""Validation and reprojection of vector layer features before conversion."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.columns import hash_key, first_matching_label, record
from lotline.functions.coordinate_systems import CoordinateSystem, GeographicSystem
from lotline.functions.projection import (
    EPSG_SYSTEMS,
    CRS_TYPE,
    WGS84,
    CoordinateSystemError,
    resolve_declared_crs,
    reproject,
    crs_from_epsg,
    crs_from_proj,
    crs_to_struct,
    unproject_sql,
)
from lotline.functions.tags import STATUS_KEPT
from lotline.kernels.batches import make_elementwise_udf
from lotline.runtime import checkpoint_with_metrics

# Each CRS takes about 250 bytes in a broadcast table.
_MAX_BROADCAST_SYSTEMS = 100_000


@dataclass(frozen=True)
class SourceSystem:
    """A user-specified source CRS. A PROJ string takes precedence over an EPSG code."""

    proj: str | None = None
    epsg: int | None = None

    def resolve(self) -> tuple[str, CoordinateSystem]:
        """Return which setting was used, 'proj' or 'epsg', and the CRS that it describes."""
        if self.proj is not None:
            return "proj", crs_from_proj(self.proj)
        if self.epsg is None:
            raise CoordinateSystemError("give a PROJ string or an EPSG code")
        return "epsg", crs_from_epsg(self.epsg)


Overrides = SourceSystem | Mapping[str, SourceSystem] | None
"""One CRS override for all layers, or overrides keyed by layer name."""


def feature_validation_status() -> Column:
    """Return 'kept' for a row whose ``geom`` can be converted, otherwise the rejection reason."""
    geom = F.col("geom")
    return first_matching_label(
        (geom.isNull(), "no_geometry"),
        (geom["kind"].isNull() | ~geom["kind"].isin(G.KNOWN_KINDS), "unknown_kind"),
        (~G.has_geometry(geom), "empty"),
        otherwise=STATUS_KEPT,
    )


def to_degrees(features: DataFrame, overrides: Overrides = None) -> DataFrame:
    """Reproject ``geom`` to longitude and latitude, and record in ``chosen_by`` how its source CRS was determined.

    An override takes precedence, then the geometry's SRID, then WKT or a PROJ string in a ``prj`` column.
    Without these, coordinates are assumed to be in degrees already. An unsupported CRS raises an error
    here, before anything is converted.

    Each distinct CRS declaration is parsed once on an executor, and its parameters are joined to the
    features, so every layer can have its own CRS.
    """
    if isinstance(overrides, SourceSystem):
        label, crs = overrides.resolve()
        return features.withColumns(
            {"geom": reproject("geom", crs, WGS84), "chosen_by": F.lit(label)}
        )

    srid = F.col("geom.srid")
    prj = F.col("prj") if "prj" in features.columns else F.lit(None).cast("string")
    prj = F.when(srid.isin(*EPSG_SYSTEMS), None).otherwise(prj)
    crs = F.col("_system")
    chosen_by = F.when(srid.isNull() & prj.isNull(), "default").otherwise("layer")
    for layer, override in (overrides or {}).items():
        label, override_crs = override.resolve()
        override_struct = F.from_json(
            F.lit(json.dumps(crs_to_struct(override_crs))), CRS_TYPE
        )
        crs = F.when(F.col("layer") == layer, override_struct).otherwise(crs)
        chosen_by = F.when(F.col("layer") == layer, label).otherwise(chosen_by)

    with_declared_crs = features.withColumns(
        {"_declared": record(srid=srid, prj=prj), "chosen_by": chosen_by}
    )
    crs_lookup = _resolve_declared_systems(
        with_declared_crs.filter(F.col("chosen_by").isin("default", "layer"))
    )
    joined = with_declared_crs.withColumn("_key", hash_key("_declared")).join(
        crs_lookup, "_key", "left"
    )
    reprojected = joined.withColumn("_system", crs).withColumn(
        "geom", F.expr(unproject_sql("geom", "_system"))
    )
    return reprojected.drop("_key", "_declared", "_system")


def _resolve_declared_systems(features: DataFrame) -> DataFrame:
    """Build a lookup of the CRS (``_system``) for each distinct ``_declared`` value, with ``_key`` as the join key."""

    def parse_crs(declared: dict) -> dict:
        try:
            return {
                "_system": crs_to_struct(
                    resolve_declared_crs(declared["srid"], declared["prj"])
                    or GeographicSystem()
                )
            }
        except CoordinateSystemError as error:
            return {"problem": str(error)}

    parsed = make_elementwise_udf(
        parse_crs, f"struct<_system: {CRS_TYPE}, problem: string>"
    )("_declared").alias("parsed")
    crs_lookup = (
        features.select("_declared")
        .distinct()
        .select(hash_key("_declared").alias("_key"), parsed)
    )
    metric_exprs = {"count": F.count("*"), "first_problem": F.min("problem")}
    crs_lookup, metrics = checkpoint_with_metrics(
        crs_lookup.select("_key", "parsed.*"), drop=["problem"], **metric_exprs
    )
    if metrics["first_problem"]:
        raise CoordinateSystemError(metrics["first_problem"])
    return crs_lookup.hint(
        "broadcast" if (metrics["count"] or 0) <= _MAX_BROADCAST_SYSTEMS else "merge"
    )
