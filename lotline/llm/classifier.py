"""Document quality classifier: kernel ridge regression on text profiles, calibrated to a probability.

Random Fourier features approximate a Gaussian kernel over the standardised profiles (Rahimi and Recht, "Random
features for large-scale kernel machines", 2007). Each task accumulates the normal equations for its partition and
Spark sums the partial results, so all labels are used and the data collected to the driver is bounded by the config.
The calibration is then fitted by isotonic regression on out-of-fold scores (Zadrozny and Elkan, 2002). Texts are
read once, to compute their profiles, and are never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.frames import (
    as_id,
    null_safe_join,
    pack_rows,
    materialize,
    unpack_rows,
)
from lotline.llm.text_profile import PROFILE, text_profile
from lotline.runtime import task_count_for_rows

_EXAMPLES_PER_TASK = 200_000
# Profiles and features are quantized to fixed point. This makes sums exact, so partitioning cannot affect the model.
_QUANTIZATION_SCALE = 256
# Lower bound on the standard deviation, so that near-constant statistics do not amplify small deviations.
_MIN_SPREAD = 0.05
# Number of equal-width bins and range of the ridge score histogram used for calibration.
_CALIBRATION_BINS = 2048
_SCORE_RANGE = (-0.5, 1.5)
# Weight of the ridge score in the final score, to break ties between documents with the same calibrated value.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for model size and regularisation.

    Each of the ``frequencies`` yields a sine and a cosine feature. ``bandwidth`` is the kernel's standard deviation,
    relative to the typical distance of a profile from the mean profile. ``ridge`` is the L2 penalty on the weights.
    Given several penalties, training selects the one with the lowest cross-validated squared error. That error is
    computed from the aggregated normal equations, so the selection needs no extra pass over the data.
    """

    frequencies: int = 128
    bandwidth: float = 1.0
    ridge: float | tuple[float, ...] = 0.1
    folds: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            self.frequencies < 1
            or self.folds < 2
            or self.bandwidth <= 0
            or min(self.penalties, default=0) <= 0
        ):
            raise ValueError(
                "frequencies, bandwidth and ridge must be positive, and there must be two folds or more"
            )

    @property
    def penalties(self) -> list[float]:
        """The ``ridge`` values in descending order, so that ties go to the more strongly regularised fit."""
        return sorted(np.ravel(self.ridge).tolist(), reverse=True)


class FourierFeatureMap(NamedTuple):
    """Maps profiles to features whose inner products, divided by the number of frequencies, approximate the kernel."""

    center: np.ndarray
    frequencies: np.ndarray

    def features(self, profiles: np.ndarray) -> np.ndarray:
        """Return the quantized cosine and sine features, followed by a constant 1 for the intercept."""
        angles = (profiles - self.center) @ self.frequencies
        raw_features = np.concatenate(
            [np.cos(angles), np.sin(angles), np.ones((len(angles), 1))], axis=1
        )
        return np.rint(raw_features * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


class QualityModel(NamedTuple):
    """Ridge ``weights`` over Fourier features, with an isotonic curve from ``ridge_scores`` to ``probabilities``."""

    fourier: FourierFeatureMap
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, profiles: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each profile."""
        raw_scores = (self.fourier.features(profiles) * self.weights).sum(axis=1)
        calibrated = np.interp(raw_scores, self.ridge_scores, self.probabilities)
        return calibrated + _TIE_BREAK * (
            np.interp(raw_scores, _SCORE_RANGE, (0, 1)) - calibrated
        )


def train_quality_model(
    profiles: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on all ``profile_documents`` rows whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Other label values, null labels, labels with unknown or null ids, and extra columns are ignored. Labels are
    deduplicated but documents are not, and a document with both labels counts once per label. Identical texts share
    a fold, which prevents leakage between folds. With no training examples, every document scores 0.5.
    """
    fold = F.pmod(F.xxhash64("profile"), config.folds).alias("fold")
    joined = null_safe_join(
        profiles.select("doc_id", "profile"), _known(labels), ["doc_id"]
    )
    examples = materialize(joined.select("profile", "quality", fold))
    num_examples, feature_map = _fit_fourier_map(examples, config)
    examples = examples.coalesce(
        task_count_for_rows(examples.sparkSession, num_examples, _EXAMPLES_PER_TASK)
    )

    equations = _build_normal_equations(examples, feature_map, config)
    ridge = min(config.penalties, key=partial(_cross_validation_error, equations))
    calibration_curve = _fit_calibration(
        examples, feature_map, _fit_leave_one_fold_out(equations, ridge)
    )
    return QualityModel(
        feature_map, _solve_ridge(equations.sum(axis=0), ridge), *calibration_curve
    )


def quality_score(profile: Column | str, model: QualityModel) -> Column:
    """Return the quality score of a ``text_profile`` column, between 0 and 1."""

    def score(profiles: pa.Array) -> pa.Array:
        return pa.array(model.score(_as_matrix(profiles)))

    return F.arrow_udf(score, "double")(profile)


def score_profiles(
    profiles: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= threshold) for each ``profile_documents`` row.

    The score depends only on the text, which is never truncated, so identical texts and duplicate rows get the
    same score. Null text is scored as empty, null ids are kept, and empty input returns no rows.
    """
    scored = profiles.select("doc_id", quality_score("profile", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` for which ``score_profiles`` would predict 1, unchanged and without a shuffle."""
    scored = pack_rows(docs, quality_score(text_profile("text"), model).alias("score"))
    return unpack_rows(scored.filter(F.col("score") >= threshold))


def compare_thresholds(
    scores: DataFrame, labels: DataFrame, num_steps: int = 100
) -> DataFrame:
    """Evaluate each ``threshold`` from 0 to 1 on the output of ``score_profiles``, for threshold selection.

    Returns the number of rows ``kept``, how many of those are labelled ``good`` and ``bad``, and the ``precision`` and
    ``recall``, which are null when undefined. Pass held-out labels; they are counted the same way as in training.
    Rows without a score are ignored, and empty input returns no rows.
    """
    if num_steps < 1:
        raise ValueError("there must be at least one step")
    label_flags = (
        _known(labels)
        .groupBy("doc_id")
        .agg(F.max("quality").alias("good"), (1 - F.min("quality")).alias("bad"))
    )
    joined = null_safe_join(
        scores.select("doc_id", "score").dropna(subset="score"),
        label_flags.hint("merge"),
        ["doc_id"],
        "left",
    )
    # Floating-point error can push the product across a step, so correct it with the comparison a filter would use.
    nearest_step = F.round(F.col("score") * num_steps).cast("int")
    highest_step = (
        nearest_step - (F.col("score") < nearest_step / num_steps).cast("int")
    ).alias("reached")
    count_exprs = {
        "kept": F.lit(1),
        "good": F.zeroifnull("good"),
        "bad": F.zeroifnull("bad"),
    }
    histogram = joined.groupBy(highest_step).agg(
        *[F.sum(expr).alias(name) for name, expr in count_exprs.items()]
    )

    passing_counts = [
        F.sum(F.when(F.col("reached") >= F.col("step"), F.col(n)).otherwise(0)).alias(n)
        for n in count_exprs
    ]
    exploded = histogram.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(num_steps)))
    )
    totals = exploded.groupBy("step").agg(
        *passing_counts, F.sum("good").alias("all_good")
    )
    metric_exprs = (
        "try_divide(good, good + bad) AS precision",
        "try_divide(good, all_good) AS recall",
    )
    return totals.selectExpr(
        f"step / {num_steps:d} AS threshold", *count_exprs, *metric_exprs
    )


def fit_isotonic_curve(
    scores: np.ndarray, totals: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators until ``totals / weights`` is increasing. Return each pool's mean score and rate."""
    pools = []
    for pool in np.stack([weights, totals, scores * weights], axis=1):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    weights, totals, weighted_scores = np.transpose(pools)
    return weighted_scores / weights, totals / weights


def _known(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        as_id("doc_id"), F.col("quality").cast("int")
    )
    return valid_labels.distinct().dropna().hint("merge")


def _as_matrix(profiles: pa.Array) -> np.ndarray:
    return profiles.flatten().to_numpy().reshape(-1, len(PROFILE)).astype(np.float64)


def _sum_over_batches(
    examples: DataFrame, shape: tuple[int, ...], batch_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Sum the integer-valued arrays that ``batch_fn`` computes from each batch's profiles, labels and folds."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            batch_sums = batch_fn(
                _as_matrix(batch["profile"]),
                batch["quality"].to_numpy(),
                batch["fold"].to_numpy(),
            )
            sums += batch_sums.astype(np.int64)
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch({"cell": nonzero_idx, "total": sums.ravel()[nonzero_idx]})

    partial_sums = examples.mapInArrow(sum_partition, "cell bigint, total bigint")
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(shape)
    sums.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return sums


def _fit_fourier_map(
    examples: DataFrame, config: TrainingConfig
) -> tuple[int, FourierFeatureMap]:
    """Return the example count and a feature map with frequencies scaled to each statistic's standard deviation."""

    def compute_moments(
        profiles: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        return np.stack(
            [
                (np.rint(profiles * _QUANTIZATION_SCALE) ** power).sum(axis=0)
                for power in range(3)
            ]
        )

    sums = _sum_over_batches(examples, (3, len(PROFILE)), compute_moments)
    mean, mean_square = sums[1:] / np.maximum(sums[0], 1)
    std = np.sqrt(
        np.maximum((mean_square - mean**2) / _QUANTIZATION_SCALE**2, _MIN_SPREAD**2)
    )
    normal_samples = np.random.default_rng(config.seed).standard_normal(
        (len(PROFILE), config.frequencies)
    )
    length_scales = std * config.bandwidth * np.sqrt(len(PROFILE))
    return int(sums[0, 0]), FourierFeatureMap(
        mean / _QUANTIZATION_SCALE, normal_samples / length_scales[:, None]
    )


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatureMap, config: TrainingConfig
) -> np.ndarray:
    """Return the Gram matrix of the features for each fold, with the label appended as the last feature."""

    def compute_gram_matrices(
        profiles: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        augmented = (
            np.column_stack([feature_map.features(profiles), labels])
            * _QUANTIZATION_SCALE
        )
        fold_matrices = (augmented[folds == fold] for fold in range(config.folds))
        return np.triu([matrix.T @ matrix for matrix in fold_matrices])

    num_cols = 2 * config.frequencies + 2
    upper = (
        _sum_over_batches(
            examples, (config.folds, num_cols, num_cols), compute_gram_matrices
        )
        / _QUANTIZATION_SCALE**2
    )
    return upper + np.triu(upper, 1).transpose(0, 2, 1)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    """Solve for the ridge weights. The intercept is shrunk towards 0.5 by a prior with the weight of one example."""
    num_features = len(equations) - 2
    penalty = np.append(np.full(num_features, ridge * (num_features // 2)), 1)
    prior = np.append(np.zeros(num_features), 0.5)
    return np.linalg.solve(
        equations[:-1, :-1] + np.diag(penalty), equations[:-1, -1] + prior
    )


def _fit_leave_one_fold_out(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.stack(
        [
            _solve_ridge(train_equations, ridge)
            for train_equations in equations.sum(axis=0) - equations
        ]
    )


def _cross_validation_error(equations: np.ndarray, ridge: float) -> float:
    """Return the total out-of-fold squared error, computed as a quadratic form with a weight of -1 for the label."""
    weights = np.pad(
        _fit_leave_one_fold_out(equations, ridge), ((0, 0), (0, 1)), constant_values=-1
    )
    return float(np.einsum("fi,fij,fj->", weights, equations, weights))


def _fit_calibration(
    examples: DataFrame, feature_map: FourierFeatureMap, cv_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def compute_histogram(
        profiles: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        raw_scores = (feature_map.features(profiles) * cv_weights[folds]).sum(axis=1)
        bins = np.rint(
            np.interp(raw_scores, _SCORE_RANGE, (0, _CALIBRATION_BINS - 1))
        ).astype(np.int64)
        return np.bincount(2 * bins + labels, minlength=2 * _CALIBRATION_BINS).reshape(
            _CALIBRATION_BINS, 2
        )

    counts = _sum_over_batches(examples, (_CALIBRATION_BINS, 2), compute_histogram)
    non_empty = counts.any(axis=1)
    if not non_empty.any():
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return fit_isotonic_curve(
        np.linspace(*_SCORE_RANGE, _CALIBRATION_BINS)[non_empty],
        counts[non_empty, 1],
        counts[non_empty].sum(axis=1),
    )
