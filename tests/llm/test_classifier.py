"""Test the quality classifier's text profiles, ridge regression and calibration against reference implementations."""

import math
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm import classifier, stored_models
from lotline.llm.classifier import (
    TrainingConfig,
    compare_thresholds,
    filter_by_score,
    fit_isotonic_curve,
    score_profiles,
    train_quality_model,
)
from lotline.llm.stored_models import load_quality_model, save_quality_model
from lotline.llm.text_profile import PROFILE, profile_documents, profile_matrix
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shapes import make_df

LABELS = "doc_id long, quality int"

# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(split_words(text)[:1] * 80),
    lambda text: "\n".join([text[:60]] * 12),
]


def make_example(doc_id: int) -> tuple[int, str, int]:
    text = generate_text(doc_id, 40 + doc_id * 7 % 300, ("aa", "bb", "cc")[doc_id % 3])
    return (
        (doc_id, TEXT_CORRUPTIONS[doc_id // 5 % 4](text), 0)
        if doc_id % 5 == 0
        else (doc_id, text, 1)
    )


EXAMPLES = [make_example(doc_id) for doc_id in range(600)]
TRAINING_LABELS = [(doc_id, label) for doc_id, _, label in EXAMPLES[:400]]


@pytest.fixture(scope="module")
def profiles(spark):
    return profile_documents(
        make_documents_df(spark, [row[:2] for row in EXAMPLES])
    ).cache()


@pytest.fixture(scope="module")
def model(spark, profiles):
    return train_quality_model(profiles, make_df(spark, LABELS, TRAINING_LABELS))


@pytest.fixture(scope="module")
def matrix(profiles):
    return np.array([profile for _, profile in sorted(collect_rows(profiles))])


def reference_text_features(text: str) -> dict[str, float]:
    words = split_words("".join(c.lower() if c.isascii() else c for c in text))
    trigrams = list(zip(words, words[1:], words[2:]))
    lines = [line.strip() for line in text.split("\n") if line.strip()]
    categories = Counter(unicodedata.category(c) for c in text)
    ratios = {
        "capital": (categories["Lu"], len(text)),
        "digit": (categories["Nd"], len(text)),
        "line_break": (text.count("\n"), len(text)),
        "outcry": (text.count("!") + text.count("?"), len(text)),
        "symbol": (text.count("#") + categories["So"], len(text)),
        "top_word": (max(Counter(words).values(), default=1) - 1, len(words) - 1),
        "repeated_word": (len(words) - len(set(words)), len(words) - 1),
        "repeated_triple": (len(trigrams) - len(set(trigrams)), len(trigrams)),
        "repeated_line": (len(lines) - len(set(lines)), len(lines)),
    }
    return {
        f"{name}_share": math.sqrt(count / max(total, 1))
        for name, (count, total) in ratios.items()
    } | {
        "log_words": math.log1p(len(words)),
        "log_word_length": math.log1p(sum(map(len, words)) / max(len(words), 1)),
        "log_line_length": math.log1p(len(words) / max(len(lines), 1)),
    }


def test_profiles_match_reference_features():
    texts = [
        "",
        " \n ",
        "a",
        "A a",
        "x y z x y z\n\nx y z x y z ",
        "Ünï 🙂 42?",
        *[text for _, text, _ in EXAMPLES[:40]],
    ]
    for text, row in zip(texts, profile_matrix(pa.array(texts)), strict=True):
        expected = reference_text_features(text)
        assert {name: row[PROFILE.index(name)] for name in expected} == pytest.approx(
            expected
        )
    assert not profile_matrix(pa.array([""])).any()


def test_fourier_features_approximate_gaussian_kernel(model, matrix):
    train_matrix = matrix[: len(TRAINING_LABELS)]
    scaled = train_matrix / np.maximum(train_matrix.std(axis=0), 0.05)
    kernel = np.exp(-((scaled[:, None] - scaled) ** 2).sum(axis=2) / (2 * len(PROFILE)))
    features = model.fourier.features(train_matrix)[:, :-1]
    assert (
        np.abs(features @ features.T / TrainingConfig().frequencies - kernel).mean()
        < 0.06
    )


def test_aggregated_normal_equations_match_least_squares_fit(model, matrix):
    features = model.fourier.features(matrix[: len(TRAINING_LABELS)])
    labels = [label for _, label in TRAINING_LABELS]
    num_features = 2 * TrainingConfig().frequencies
    penalty = np.diag(
        np.sqrt(
            [TrainingConfig().ridge * TrainingConfig().frequencies] * num_features + [1]
        )
    )
    expected = np.linalg.lstsq(
        np.vstack([features, penalty]), labels + [0] * num_features + [0.5]
    )[0]
    assert model.weights == pytest.approx(expected, abs=1e-9)


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(0)
    for _ in range(50):
        weights = rng.integers(1, 9, 12)
        totals = rng.binomial(weights, np.linspace(0.2, 0.8, 12))
        expected = [
            max(
                min(totals[i:j].sum() / weights[i:j].sum() for j in range(k + 1, 13))
                for i in range(k + 1)
            )
            for k in range(12)
        ]
        knots, rates = fit_isotonic_curve(np.arange(12.0), totals, weights)
        assert (
            rates == pytest.approx(sorted(set(expected))) and (np.diff(knots) > 0).all()
        )


def test_classifies_held_out_documents(profiles, model):
    scores = sorted(collect_rows(score_profiles(profiles, model, 0.7)))[
        len(TRAINING_LABELS) :
    ]
    assert (
        np.mean([predicted == EXAMPLES[doc_id][2] for doc_id, _, predicted in scores])
        >= 0.99
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scores
    )


def test_scores_are_calibrated_to_noisy_labels(spark, profiles, matrix):
    noisy_labels = [
        (doc_id, label ^ (doc_id % 7 == 3)) for doc_id, _, label in EXAMPLES
    ]
    scores = train_quality_model(profiles, make_df(spark, LABELS, noisy_labels)).score(
        matrix
    )
    is_clean = np.array([label for *_, label in EXAMPLES], bool)
    assert (scores[is_clean].mean(), scores[~is_clean].mean()) == pytest.approx(
        (6 / 7, 1 / 7), abs=0.04
    )


def test_model_is_unaffected_by_partitioning_and_invalid_or_duplicate_labels(
    spark, profiles, model
):
    labels_df = make_df(
        spark,
        LABELS,
        [
            *TRAINING_LABELS,
            *TRAINING_LABELS[:50],
            (500, None),
            (501, 7),
            (None, 0),
            (9999, 0),
        ],
    )
    retrained = train_quality_model(
        with_clashing_columns(profiles).repartition(7), with_clashing_columns(labels_df)
    )
    assert retrained.weights.tolist() == model.weights.tolist()
    assert retrained.probabilities.tolist() == model.probabilities.tolist()


def test_scores_all_edge_case_documents(spark, model):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None, None, None),
        (2, ""),
        (None, "word"),
        (4, long_text),
        (4, long_text),
        (5, "\x00�"),
        EXAMPLES[0][:2],
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, [*rows, EXAMPLES[6][:2]]))
    scored = collect_rows(score_profiles(profile_documents(docs_df), model))
    assert [row[0] for row in scored] == [1, 2, None, 4, 4, 5, 0, 6] and all(
        0 <= row[1] <= 1 for row in scored
    )
    assert (
        scored[0][1] == scored[1][1]
        and scored[3] == scored[4]
        and [row[2] for row in scored[-2:]] == [0, 1]
    )
    assert_same_rows(
        filter_by_score(docs_df, model),
        [
            row
            for row, (*_, predicted) in zip(collect_rows(docs_df), scored)
            if predicted
        ],
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1), (2, 1)], 1.0), ([(1, 0)], 0.0), ([(1, 0), (1, 1)], 0.5)],
)
def test_uninformative_labels_produce_constant_score(
    spark, profiles, matrix, labels, score
):
    assert train_quality_model(profiles, make_df(spark, LABELS, labels)).score(
        matrix
    ) == pytest.approx(score, abs=0.001)


def test_empty_input_returns_no_rows(spark):
    profiles_df = profile_documents(make_documents_df(spark, []))
    assert (
        score_profiles(
            profiles_df,
            train_quality_model(profiles_df, make_df(spark, LABELS, TRAINING_LABELS)),
        ).count()
        == 0
    )


def test_saved_model_round_trips_and_rejects_feature_mismatch(
    spark, model, matrix, tmp_path, monkeypatch
):
    save_quality_model(spark, model, model_dir := str(tmp_path / "model"))
    assert (
        load_quality_model(spark, model_dir).score(matrix).tolist()
        == model.score(matrix).tolist()
    )
    monkeypatch.setattr(stored_models, "PROFILE", PROFILE[::-1])
    with pytest.raises(ValueError, match="other statistics"):
        load_quality_model(spark, model_dir)


def test_selects_ridge_penalty_with_lowest_cross_validation_error(
    spark, profiles, matrix
):
    noisy_labels = np.array(
        [label ^ (doc_id % 7 == 3) for doc_id, label in TRAINING_LABELS]
    )
    config = TrainingConfig(frequencies=32, ridge=(1e-6, 1e-3, 1, 1e4))
    tuned_model = train_quality_model(
        profiles, make_df(spark, LABELS, enumerate(noisy_labels.tolist())), config
    )
    features = tuned_model.fourier.features(matrix[: len(noisy_labels)])
    folds = np.array(
        sorted(
            collect_rows(profiles.selectExpr("doc_id", "pmod(xxhash64(profile), 5)"))
        )
    )[: len(noisy_labels), 1]

    def fit_ridge(mask: np.ndarray, ridge: float) -> np.ndarray:
        augmented = np.column_stack([features, noisy_labels])[mask]
        return classifier._solve_ridge(augmented.T @ augmented, ridge)

    def compute_cv_error(ridge: float) -> float:
        return sum(
            (
                (features @ fit_ridge(folds != n, ridge) - noisy_labels)[folds == n]
                ** 2
            ).sum()
            for n in range(5)
        )

    best_ridge = min(config.ridge, key=compute_cv_error)
    assert best_ridge in config.ridge[1:-1]
    assert tuned_model.weights == pytest.approx(fit_ridge(folds >= 0, best_ridge))
    with pytest.raises(ValueError, match="must be positive"):
        TrainingConfig(ridge=())


def test_threshold_metrics_match_filtering_at_each_threshold(spark):
    scores = [(n, n / 100) for n in range(101)] + [
        (200 + n, math.nextafter(n / 100, 0)) for n in range(101)
    ]
    scores += [(None, 0.5), (70, 0.7), (500, None)]
    labels = [(n, int(n % 3 > 0)) for n in range(0, 290, 2)] + [
        (70, 1),
        (70, 0),
        (None, 1),
        (1, None),
        (3, 7),
    ]
    labels = [(doc_id, label) for doc_id, label in labels if doc_id != 100]
    scores_df = make_df(spark, "doc_id long, score double", scores)
    labels_df = make_df(spark, LABELS, labels)

    def count_retained(threshold: float) -> tuple:
        retained_ids = [
            doc_id
            for doc_id, score in scores
            if score is not None and score >= threshold
        ]
        return len(retained_ids), *[
            sum(
                doc_id is not None and (doc_id, label) in labels
                for doc_id in retained_ids
            )
            for label in (1, 0)
        ]

    expected = [
        (
            step / 100,
            num_retained,
            tp,
            fp,
            tp / (tp + fp) if tp + fp else None,
            tp / count_retained(0)[1],
        )
        for step in range(101)
        for num_retained, tp, fp in [count_retained(step / 100)]
    ]
    assert_same_rows(
        compare_thresholds(scores_df.withColumn("good", scores_df.score), labels_df),
        expected,
    )
    assert compare_thresholds(scores_df.limit(0), labels_df).count() == 0
