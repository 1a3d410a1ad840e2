"""Build zones by dissolving a layer's adjacent polygons that share an attribute value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.columns import hash_key, record
from lotline.functions.tags import STATUS_KEPT
from lotline.functions.text import PAIRS_TYPE, trimmed
from lotline.operators.faces import dissolve
from lotline.operators.features import feature_validation_status
from lotline.operators.numbering import number_rows
from lotline.operators.shapes import explode_pieces
from lotline.operators.skew import lookup
from lotline.operators.slabs import checkpoint_shapes


def dissolve_by_field(features: DataFrame, field: str, count_field: str) -> DataFrame:
    """Dissolve features into zones, preserving the schema and coordinate system.

    Polygon parts with the same trimmed ``field`` value are unioned, each filled by the even-odd rule. Missing and
    null values are treated as ''. Each polygon of the union is a zone, so parts that touch only at a point stay
    separate and gaps are not closed. A zone has just two attributes: ``field``, and ``count_field``, the number of
    features that contribute area to it.

    Features that differ in any additional column, such as layer or source file, are never merged. Features
    without valid geometry pass through unchanged so that the converter can report them.
    """
    context_columns = [
        name for name in features.columns if name not in ("feature_id", "attrs", "geom")
    ]
    value = trimmed(F.get(F.filter("attrs", lambda pair: pair["k"] == field)["v"], 0))
    group = record(
        context=F.struct(*context_columns), srid=F.col("geom.srid"), value=value
    ).alias("group")
    parts = explode_pieces(
        features.filter(feature_validation_status() == STATUS_KEPT).select(
            "feature_id", group, "geom"
        )
    )
    parts = checkpoint_shapes(
        parts.filter("geom.kind = 'Polygon'").withColumn(
            "key", hash_key(F.to_json("group"))
        )
    )

    dissolved, face_owners = dissolve(
        parts.select("key", "feature_id", "geom"), None, ["key"]
    )
    with_counts = dissolved.join(face_owners.groupBy("face").count(), "face")
    zones = number_rows(
        lookup(with_counts, parts.select("key", "group").distinct(), ["key"]),
        ["face"],
        "feature_id",
    ).rows
    attributes = {
        field: F.col("group.value"),
        count_field: F.col("count").cast("string"),
    }
    attrs = F.array(
        *[record(k=F.lit(name), v=text) for name, text in attributes.items()]
    ).cast(PAIRS_TYPE)
    geom = F.col("geom").withField("srid", F.col("group.srid")).cast(G.GEOMETRY_TYPE)
    zones = zones.select(
        "feature_id", "group.context.*", attrs.alias("attrs"), geom.alias("geom")
    )
    return features.filter(feature_validation_status() != STATUS_KEPT).unionByName(
        zones
    )
