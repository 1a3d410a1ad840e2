"""Random forest classification of building types from footprint size and shape."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.projection import EPSG_SYSTEMS, UNITS, WEB_MERCATOR

BUILDING_TYPES = ["house", "terrace", "garage", "apartments", "commercial"]

_FEATURES = ["area", "perimeter", "holes", "compactness", "short_side", "long_side"]


def build_labelled_examples(osm_buildings: DataFrame) -> DataFrame:
    """Build one labelled example per ``id`` from OSM buildings of a known type, measured in ground metres."""
    geom = F.col("geom")
    labelled = osm_buildings.filter(
        F.col("building").isin(BUILDING_TYPES) & G.has_geometry(geom)
    )
    # Mercator scales lengths by cosh(northing / earth radius).
    metres_per_unit = 1 / F.cosh(
        G.position(geom)["y"] / EPSG_SYSTEMS[WEB_MERCATOR].ellipsoid.radius
    )
    grouped = labelled.groupBy(F.col("osm_id").alias("id"))
    return grouped.agg(
        F.min("building").alias("label"),
        F.max(_measure_largest_piece(metres_per_unit)).alias("piece"),
    )


def build_footprint_examples(
    footprints: DataFrame, metres_per_unit: float = UNITS["us-ft"]
) -> DataFrame:
    """Build unlabelled examples from the footprints that have a geometry."""
    label = F.lit(None).cast("string").alias("label")
    piece = _measure_largest_piece(F.lit(metres_per_unit)).alias("piece")
    return footprints.filter(G.has_geometry(F.col("geom"))).select(
        F.col("gid").alias("id"), label, piece
    )


def predict_building_types(
    training: DataFrame, targets: DataFrame, seed: int = 42
) -> DataFrame:
    """Add a ``predicted`` building type to each target, defaulting to house if the training set is empty."""
    if training.isEmpty():
        return targets.withColumn("predicted", F.lit(BUILDING_TYPES[0]))
    types = F.lit(BUILDING_TYPES)
    label_metadata = {"ml_attr": {"type": "nominal", "vals": BUILDING_TYPES}}
    label_index = (F.array_position(types, F.col("label")) - 1.0).alias(
        "class", metadata=label_metadata
    )
    classifier = RandomForestClassifier(
        labelCol="class",
        numTrees=20,
        maxDepth=8,
        maxBins=64,
        minInstancesPerNode=2,
        seed=seed,
    )
    model = classifier.fit(_with_features(training).select("features", label_index))
    predicted = F.get(types, F.col("prediction").cast("int")).alias("predicted")
    return model.transform(_with_features(targets)).select(*targets.columns, predicted)


def _measure_largest_piece(metres_per_unit: Column) -> Column:
    """Return the area, perimeter and hole count of the largest polygon, so a house is measured without its garage."""

    def measure_piece(rings: Column) -> Column:
        area = F.abs(G.piece_area(rings)) * metres_per_unit * metres_per_unit
        perimeter = G.ring_length(rings[0]) * metres_per_unit
        return F.struct(
            area.alias("area"),
            perimeter.alias("perimeter"),
            (F.size(rings) - 1).alias("holes"),
        )

    return F.array_max(F.transform("geom.pieces.rings", measure_piece))


def _with_features(examples: DataFrame) -> DataFrame:
    """Add the feature vector. For rotation invariance, sides come from the rectangle of equal area and perimeter."""
    side_delta_sql = "sqrt(greatest(perimeter * perimeter / 16 - area, 0))"
    features = examples.select("*", "piece.*").selectExpr(
        "*",
        "coalesce(try_divide(area, perimeter * perimeter), 0) AS compactness",
        f"perimeter / 4 - {side_delta_sql} AS short_side",
        f"perimeter / 4 + {side_delta_sql} AS long_side",
    )
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        features
    )
