"""Persist trained models as small Parquet tables, so later jobs can apply them without the training data.

Model size depends only on the configuration. Values are stored losslessly, so a reloaded model gives
identical results. Existing folders are never overwritten.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.classifier import FourierFeatureMap, QualityModel
from lotline.llm.clustering import ClusteringResult, KMeansConfig, assign_clusters
from lotline.llm.frames import as_id
from lotline.llm.text_profile import PROFILE
from lotline.llm.vectors import to_matrix, quantize

_QUALITY_MODEL_SCHEMA = """
    statistics array<string>, center array<double>, frequencies array<array<double>>,
    weights array<double>, ridge_scores array<double>, probabilities array<double>
"""


class Centroids(NamedTuple):
    """Fitted centroid ``vectors``, ordered by cluster id, and their quantization ``scale``."""

    vectors: np.ndarray
    scale: float

    def assign(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``cluster`` and ``distance`` for rows that ``cluster_vectors`` accepts, without a shuffle."""
        quantized = quantize(
            embeddings, self.scale, as_id("vec_id"), dimensions=self.vectors.shape[1]
        )
        return assign_clusters(quantized, self.vectors)


def save_centroids(
    clustering: ClusteringResult, config: KMeansConfig, folder: str
) -> None:
    """Write the clusters table, with the quantization scale from the ``config`` used to fit it."""
    clustering.clusters.withColumn("scale", F.lit(float(config.scale))).write.parquet(
        folder
    )


def load_centroids(spark: SparkSession, folder: str) -> Centroids:
    """Load centroids written by ``save_centroids``. Raises ``ValueError`` if there are none, as after empty input."""
    table = spark.read.parquet(folder).toArrow().sort_by("cluster")
    if not len(table):
        raise ValueError(f"{folder} holds no centroid")
    return Centroids(
        to_matrix(table["centroid"].combine_chunks()), table["scale"][0].as_py()
    )


def save_quality_model(spark: SparkSession, model: QualityModel, folder: str) -> None:
    """Write the model as a single row, including the names of its input features."""
    arrays = *model.fourier, model.weights, model.ridge_scores, model.probabilities
    spark.createDataFrame(
        [(PROFILE, *[values.tolist() for values in arrays])], _QUALITY_MODEL_SCHEMA
    ).write.parquet(folder)


def load_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Load a model written by ``save_quality_model``. Raises ``ValueError`` if its features differ from ``PROFILE``."""
    feature_names, *arrays = (
        spark.read.schema(_QUALITY_MODEL_SCHEMA).parquet(folder).first()
    )
    if feature_names != PROFILE:
        raise ValueError(f"the model in {folder} was trained on other statistics")
    center, frequencies, *fitted_params = map(np.array, arrays)
    return QualityModel(FourierFeatureMap(center, frequencies), *fitted_params)
