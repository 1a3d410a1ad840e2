"""Holdout splitting and model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_held_out(key_col: str) -> Column:
    """Return true for the deterministic subset of labelled rows that is excluded from training."""
    return F.col("label").isNotNull() & (F.col(key_col) % HOLDOUT_MODULUS == 0)


def split_examples(examples: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame]:
    """Split examples into training rows and prediction targets (``held_out`` or unlabelled rows)."""
    flagged = examples.withColumn("held_out", is_held_out(key_col))
    is_target = F.col("held_out") | F.col("label").isNull()
    return flagged.filter(~is_target), flagged.filter(is_target)


def get_majority_label(training: DataFrame) -> str | None:
    """Return the most frequent label, or None if the training set is empty."""
    top_row = (
        training.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    )
    return top_row.label if top_row else None


def compute_holdout_error(predictions: DataFrame, baseline: str | None) -> DataFrame:
    """Return one row comparing the model's errors on labelled rows with those of always predicting ``baseline``."""
    error_count = F.count_if(~F.col("label").eqNullSafe(F.col("predicted")))
    return predictions.filter(F.col("label").isNotNull()).agg(
        F.count("*").alias("held_out"),
        error_count.alias("errors"),
        F.try_divide(error_count, F.count("*")).alias("error_rate"),
        F.count_if(~F.col("label").eqNullSafe(baseline)).alias("baseline_errors"),
    )
