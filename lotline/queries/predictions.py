"""Reports that predict missing values. Each also stores its error on a holdout set."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.learning import neighbours
from lotline.learning.building_type import (
    build_footprint_examples,
    build_labelled_examples,
    predict_building_types,
)
from lotline.learning.evaluation import (
    get_majority_label,
    compute_holdout_error,
    split_examples,
)
from lotline.runtime import checkpoint
from lotline.sinks.store import Store
from lotline.sources.tables import read_table

_log = logging.getLogger(__name__)


def learn_building_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each footprint's building type with a model trained on the geometry of already mapped buildings."""
    training, holdout = split_examples(
        checkpoint(
            build_labelled_examples(read_table(spark, data_dir, "mapped_polygons"))
        ),
        "id",
    )
    footprints = build_footprint_examples(
        read_table(spark, data_dir, "buildings")
    ).withColumn("source", F.lit("buildings"))
    targets = footprints.unionByName(
        holdout.drop("held_out").withColumn("source", F.lit("mapped_polygons"))
    )
    predictions = predict_building_types(training, targets).select(
        "source", "id", "label", "predicted"
    )
    return _store_predictions_with_error(
        predictions, get_majority_label(training), "building-types"
    )


def learn_road_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing functional classes for paved roads from other segments of the same street."""
    examples = neighbours.build_road_examples(
        read_table(spark, data_dir, "centerlines")
    )
    return _predict_by_vote(
        examples, neighbours.ROAD_NEIGHBOURHOODS, "road-classes", default="LOC"
    )


def learn_missing_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict postcodes from nearby addresses where the postcode is missing or invalid."""
    examples = neighbours.build_postcode_examples(
        read_table(spark, data_dir, "raw_addresses")
    )
    return _predict_by_vote(
        examples, neighbours.POSTCODE_NEIGHBOURHOODS, "postcodes", default=None
    )


def _predict_by_vote(
    examples: DataFrame,
    neighbourhoods: Sequence[neighbours.Neighbourhood],
    store_name: str,
    default: str | None,
) -> DataFrame:
    training, targets = split_examples(checkpoint(examples), "gid")
    baseline = get_majority_label(training) or default
    predictions = neighbours.predict_by_vote(
        training, targets, neighbourhoods, baseline
    )
    return _store_predictions_with_error(
        predictions.select("gid", "label", "held_out", "predicted"),
        baseline,
        store_name,
    )


def _store_predictions_with_error(
    predictions: DataFrame, baseline: str | None, store_name: str
) -> DataFrame:
    store = Store.scratch(predictions.sparkSession, store_name)
    stored = store.save("predictions", predictions)
    _log.info(
        "%s: %s",
        store_name,
        store.save("held_out_error", compute_holdout_error(stored, baseline)).first(),
    )
    return stored
