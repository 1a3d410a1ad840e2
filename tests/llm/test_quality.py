"""Tests for text statistics, minimum covariance determinant (MCD) estimation and quality filtering."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline.llm.quality import (
    FEATURE_SCALES,
    QualityRules,
    evaluate_quality,
    compute_text_statistics,
)
from lotline.llm.robust import chi_square_cdf, chi_square_quantile, fit_mcd
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    runs_python,
    with_clashing_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shapes import make_df


def reference_text_statistics(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts, joined = Counter(trigrams), "".join(words)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbols, non_letters = len(re.findall(r"[#*$%&|<>]", joined)), sum(
        not char.isalpha() for char in joined
    )
    return (
        len(words),
        len(joined),
        symbols,
        non_letters,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reweighted_mcd(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the reweighted MCD center and precision matrix by searching all subsets of n // 2 + 1 points."""
    num_features = points.shape[1]

    def estimate(subset: np.ndarray, support_fraction: float) -> tuple:
        consistency_factor = support_fraction / chi_square_cdf(
            chi_square_quantile(support_fraction, num_features), num_features + 2
        )
        return subset.mean(axis=0), np.linalg.inv(
            consistency_factor * np.cov(subset.T, bias=True) + np.eye(num_features)
        )

    candidates = (
        estimate(np.array(subset), 0.5)
        for subset in combinations(points, len(points) // 2 + 1)
    )
    center, precision = max(candidates, key=lambda model: np.linalg.det(model[1]))
    squared_distances = np.einsum(
        "ni,ij,nj->n", points - center, precision, points - center
    )
    return estimate(
        points[squared_distances <= chi_square_quantile(0.975, num_features)], 0.975
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "b#",
        "🙂",
        "é|",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\xa0",
        "\x1c",
    ]
    texts = [
        None,
        "",
        "a a a a",
        "a b c " * 30_000,
        *["".join(rng.choices(fragments, k=n)) for n in range(200)],
    ]
    result_df = compute_text_statistics(
        make_documents_df(spark, enumerate(texts)), F.col("doc_id")
    )
    assert_same_rows(
        result_df,
        [(n, *reference_text_statistics(text)) for n, text in enumerate(texts)],
    )


def test_chi_square_quantiles_match_published_tables():
    assert [
        chi_square_quantile(0.975, 5),
        chi_square_quantile(0.5, 2),
    ] == pytest.approx([12.8325, 1.3863], abs=1e-4)


def test_mcd_matches_brute_force_and_is_robust_to_large_outlier_cluster(spark):
    rng = np.random.default_rng(2)
    covariance = [[400, 360], [360, 400]]
    samples = [
        np.vstack([rng.normal(0, 0.8, (7, 2)), rng.normal(30, 5, (3, 2))]),
        np.vstack(
            [
                rng.multivariate_normal([50, -20], covariance, 3000),
                rng.normal([120, -90], 8, (1500, 2)),
            ]
        ),
        np.array([[4.0, 2.0]]),
    ]
    samples = [np.round(sample * 64) / 64 for sample in samples]
    rows = [
        (group, point)
        for group, sample in enumerate(samples)
        for point in sample.tolist()
    ]
    small_fit, large_fit, singleton_fit = (
        fit_mcd(make_df(spark, "group long, point array<double>", rows), 2)
        .orderBy("group")
        .collect()
    )
    center, precision = reweighted_mcd(samples[0])
    assert [*small_fit.center, *small_fit.precision] == pytest.approx(
        [*center, *precision.ravel()]
    )
    assert large_fit.center == pytest.approx([50, -20], abs=1.5)
    assert np.linalg.inv(np.reshape(large_fit.precision, (2, 2))) == pytest.approx(
        np.array(covariance), rel=0.12
    )
    assert (singleton_fit.center, singleton_fit.precision) == ([4, 2], [1, 0, 0, 1])


def test_quality_is_evaluated_relative_to_source_and_language(spark, checkpointed):
    def generate_menu_text(seed: int) -> str:
        return " | ".join(generate_text(seed, 60 + seed % 97).split())

    long_text = generate_text(0, 30_000)
    cases = {
        "prose": ([(generate_text(n, 60 + n), "aa", "web") for n in range(90)], True),
        "a pile of copies of junk": (
            [(generate_menu_text(1), "aa", "web")] * 200,
            False,
        ),
        "a source where such text is the norm": (
            [(generate_menu_text(n), "aa", "tables") for n in range(55)],
            True,
        ),
        "prose in that source": ([(generate_text(1, 99), "aa", "tables")], False),
        "junk that is all of a small source": (
            [(generate_menu_text(n), "aa", None) for n in range(3)],
            False,
        ),
        "prose without language and source": (
            [(generate_text(2, 80), None, None), (long_text, None, None)],
            True,
        ),
        "failing the base rules": (
            [
                (text, "aa", "web")
                for text in (None, "", generate_text(3, 49), long_text[:300] * 3)
            ],
            False,
        ),
    }
    rows = [
        (case_id or None, *row)
        for case_id, (case_rows, _) in enumerate(cases.values())
        for row in case_rows
    ]
    result_df = evaluate_quality(with_clashing_columns(make_documents_df(spark, rows)))
    actual = Counter(
        collect_rows(
            result_df.selectExpr("doc_id", "kept", "base_failed = isnull(distance)")
        )
    )
    assert actual == {
        (case_id or None, is_kept, True): len(case_rows)
        for case_id, (case_rows, is_kept) in enumerate(cases.values())
    }
    assert not any(map(runs_python, [result_df, *checkpointed]))


def test_mahalanobis_distances_match_brute_force_source_and_language_estimates(spark):
    def extract_features(text: str) -> np.ndarray:
        words, chars, symbols, non_letters, lines, repeated_lines, repeated_words = (
            reference_text_statistics(text)
        )
        sqrt_ratios = np.sqrt(
            [
                symbols / words,
                non_letters / chars,
                repeated_lines / lines,
                repeated_words / words,
            ]
        )
        return (
            np.rint(
                np.array([np.log(chars / words), *sqrt_ratios])
                / list(FEATURE_SCALES.values())
                * 64
            )
            / 64
        )

    # The last two texts are corrupted with symbols to make them outliers.
    texts = [generate_text(n, 300) for n in range(9)] + [
        separator.join(generate_text(9, 300).split()) for separator in ("### ", " | ")
    ]
    sources = np.array(list("aaaaaabbbab"))
    points = np.array(list(map(extract_features, texts)))
    language_fit = reweighted_mcd(points)
    expected = []
    for source, point in zip(sources, points):
        source_points = points[sources == source]
        weight = len(source_points) ** 2 / (len(source_points) ** 2 + 5**2)
        center, precision = (
            weight * estimate + (1 - weight) * prior
            for estimate, prior in zip(reweighted_mcd(source_points), language_fit)
        )
        squared_distance = (point - center) @ precision @ (point - center)
        expected.append(
            (
                squared_distance**0.5,
                bool(squared_distance <= chi_square_quantile(1 - 1e-5, 5)),
            )
        )
    docs = make_documents_df(
        spark,
        [
            (n, text, "aa", str(source))
            for n, (text, source) in enumerate(zip(texts, sources))
        ],
    )
    assert_same_rows(
        evaluate_quality(docs, QualityRules(half_trust=5)).select("distance", "kept"),
        expected,
    )
    assert [is_kept for _, is_kept in expected] == [True] * 9 + [False] * 2
