"""Tests for hard-negative mining and the vertical scan against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline.llm import vertical_scan
from lotline.llm.negatives import MiningConfig, mine_hard_negatives
from lotline.llm.vertical_scan import SCORE_BOUND, ColumnBlock
from tests.llm.corpus import with_clashing_columns
from tests.support.compare import assert_same_rows
from tests.support.shapes import make_df

EMBEDDINGS = "vec_id long, label int, embedding array<double>"


def brute_force_triples(
    rows: list[tuple], stride: int, config: MiningConfig
) -> list[tuple]:
    valid_rows = {}
    for vec_id, label, embedding in rows:
        if None not in (vec_id, label, embedding) and all(
            x is not None and math.isfinite(x) for x in embedding
        ):
            row = label, [math.floor(config.scale * x) for x in embedding]
            valid_rows[vec_id] = min(valid_rows.get(vec_id, row), row)
    triples = []
    for anchor, (label, vector) in valid_rows.items():
        if anchor % stride:
            continue
        scores = {
            other: sum(a * b for a, b in zip(vector, valid_rows[other][1]))
            for other in valid_rows
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if valid_rows[other][0] == label][
            : config.positives
        ]:
            low, high = (
                config.low_percent * scores[positive],
                config.high_percent * scores[positive],
            )
            hard_negatives = [
                other
                for other in ranked
                if valid_rows[other][0] != label and low <= 100 * scores[other] <= high
            ]
            triples += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(
                    hard_negatives[: config.negatives], start=1
                )
            ]
    return triples


def top_k_in_window(
    rows: np.ndarray, scores: np.ndarray, window: tuple, k: int
) -> list[tuple]:
    return sorted(
        (-score, row)
        for row, score in zip(rows, scores)
        if window[0] <= score <= window[1]
    )[:k]


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 9), (7, 1), (64, 100), (40, 2**26)]
)
def test_scan_retains_top_k_per_window_with_exact_scores(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    vectors = rng.integers(-spread, spread + 1, (2000, dimensions))
    block = ColumnBlock(np.arange(2000), np.zeros(2000), vectors)
    for query in vectors[:25]:
        eligible, exact_scores = rng.random(2000) < rng.random(), vectors @ query
        windows = [
            (-SCORE_BOUND, SCORE_BOUND),
            *[tuple(sorted(rng.choice(exact_scores, 2).tolist())) for _ in range(3)],
        ]
        rows, scores = block.candidates(query, eligible, windows, 6)
        assert scores.tolist() == exact_scores[rows].tolist()
        for window in windows:
            assert top_k_in_window(rows, scores, window, 6) == top_k_in_window(
                np.flatnonzero(eligible), exact_scores[eligible], window, 6
            )


def test_bounds_prune_most_rows_before_reading_small_components(monkeypatch):
    rng = np.random.default_rng(0)
    row_counts = []
    original_einsum = np.einsum
    monkeypatch.setattr(
        np,
        "einsum",
        lambda subscripts, weights, values: row_counts.append(values.shape[1])
        or original_einsum(subscripts, weights, values),
    )
    block = ColumnBlock(
        np.arange(5000), np.zeros(5000), rng.integers(-100, 100, (5000, 64))
    )
    query = rng.permutation((1000 * 0.85 ** np.arange(64)).astype(int))
    block.candidates(query, np.ones(5000, bool), [(-SCORE_BOUND, SCORE_BOUND)], 5)
    assert row_counts[0] == 5000 and max(row_counts[1:]) < 50


@pytest.mark.parametrize(("same_label", "share"), [(True, 0.08), (False, 0.8)])
def test_equal_norm_vectors_are_pruned_early(monkeypatch, same_label, share):
    rng = np.random.default_rng(0)
    cell_counts = []
    original_einsum = np.einsum
    directions = rng.normal(size=(20_000, 64))
    vectors = np.floor(
        256 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(int)
    block = ColumnBlock(np.arange(20_000), np.arange(20_000) % 10, vectors)
    monkeypatch.setattr(
        np,
        "einsum",
        lambda *args: cell_counts.append(args[-1].size) or original_einsum(*args),
    )
    for query in vectors[:10]:
        eligible = (block.labels == 3) == same_label
        exact_scores = vectors[block.ids] @ query
        rows, scores = block.candidates(query, eligible, [window := (7500, 22_500)], 5)
        assert top_k_in_window(rows, scores, window, 5) == top_k_in_window(
            np.flatnonzero(eligible), exact_scores[eligible], window, 5
        )
    assert sum(cell_counts) < share * 10 * vectors.size


def test_rows_exactly_at_norm_bound_are_not_pruned():
    query = np.arange(1, 41)
    vectors = np.array([query, -query, query, query[::-1], 0 * query])
    block = ColumnBlock(np.arange(5), np.zeros(5), vectors)
    squared_norm = int(query @ query)
    rows, _ = block.candidates(
        query,
        np.ones(5, bool),
        [(squared_norm, squared_norm), (-squared_norm, -squared_norm)],
        2,
    )
    assert rows.tolist() == [0, 1, 2]


@pytest.mark.parametrize("block_rows", [12, 100_000])
def test_triples_match_brute_force_with_edge_case_rows(spark, block_rows):
    rng = np.random.default_rng(2)
    rows = [
        (n - 50, int(rng.integers(4)), rng.normal(0.3, size=10).round(1).tolist())
        for n in range(400)
    ]
    rows += [(n, n % 3, [0.5] * 10) for n in range(1000, 1200)]
    rows += [
        rows[50],
        rows[51],
        (20, 9, [1.0] * 10),
        (2000, 77, [1.0] * 10),
        (2010, 1, [0.0] * 10),
        (2020, 1, []),
    ]
    rows += [
        (2030, 2, [3.0, 3.0]),
        (2040, 2, [0.5] * 12),
        (None, 1, [2.0] * 10),
        (2050, None, [2.0] * 10),
    ]
    rows += [
        (2060, 1, None),
        (2070, 1, [None] * 10),
        (2080, 1, [math.nan] * 10),
        (2090, 1, [math.inf] * 10),
    ]
    config = MiningConfig(
        positives=3,
        negatives=4,
        low_percent=25,
        high_percent=100,
        scale=4,
        block_rows=block_rows,
    )
    embeddings_df = with_clashing_columns(make_df(spark, EMBEDDINGS, rows)).repartition(
        3
    )
    expected = brute_force_triples(rows, 10, config)
    assert len(expected) > 500
    assert_same_rows(
        mine_hard_negatives(embeddings_df, F.col("vec_id") % 10 == 0, config), expected
    )


def test_score_window_bounds_are_inclusive(spark):
    negative_rows = [
        (n, 1, [float(score)]) for n, score in enumerate([29, 30, 90, 91], start=2)
    ]
    embeddings_df = make_df(
        spark,
        EMBEDDINGS,
        [
            (0, 0, [1.0]),
            (1, 0, [100.0]),
            (9, 0, [-100.0]),
            (10, 1, [-50.0]),
            *negative_rows,
        ],
    )
    triples = mine_hard_negatives(
        embeddings_df, F.col("vec_id") == 0, MiningConfig(scale=1)
    )
    assert_same_rows(triples, [(0, 1, 1, 4, 100, 90), (0, 1, 2, 3, 100, 30)])


@pytest.mark.parametrize(
    "rows", [[], [(1, 0, [1.0]), (2, 0, [1.0])], [(0, 0, [1.0]), (2, 1, [1.0])]]
)
def test_returns_no_triples_without_rows_anchors_or_positives(spark, rows):
    assert (
        mine_hard_negatives(
            make_df(spark, EMBEDDINGS, rows), F.col("vec_id") == 0
        ).count()
        == 0
    )


def test_anchors_are_partitioned_into_groups_despite_duplicate_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(9)
    tilings = []
    original_scan = vertical_scan._scan
    monkeypatch.setattr(
        vertical_scan,
        "_scan",
        lambda *args: tilings.append(args[1]) or original_scan(*args),
    )
    rows = [
        (n, n % 4, [0.5, 0.5, -0.25] if n % 3 == 0 else rng.normal(size=3).tolist())
        for n in range(120)
    ]
    config = MiningConfig(positives=2, negatives=3, block_rows=70, group_anchors=1)
    triples = mine_hard_negatives(
        make_df(spark, EMBEDDINGS, rows), F.col("vec_id") % 25 == 0, config
    )
    assert_same_rows(triples, brute_force_triples(rows, 25, config))
    assert [tiling.groups for tiling in tilings] == [5] * 4
