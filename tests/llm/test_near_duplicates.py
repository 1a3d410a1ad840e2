"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm import minhash, near_duplicates
from lotline.llm.minhash import (
    SimilarityConfig,
    merge_similar_texts,
    build_shingle_sets,
    compute_signatures,
)
from lotline.llm.near_duplicates import find_near_duplicates
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support.compare import assert_same_rows
from tests.support.planar_model import groups

SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def shingles(text: str | None, width: int) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_group_ids(texts: list, similarity: SimilarityConfig) -> list[int]:
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    return [min(group) for group in groups(range(len(texts)), edges).values()]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate clusters spanning the similarity threshold, a long chain of small edits, and texts sharing a passage."""
    rng = random.Random(seed)

    def replace_words(text: str, num_edits: int) -> str:
        words = text.split()
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = f"x{rng.randrange(40)}"
        return " ".join(words)

    chain = [generate_text("chain", 90)]
    while len(chain) < 60:
        chain.append(replace_words(chain[-1], 2))
    cluster_texts = [
        replace_words(generate_text(base, 120), rng.randint(0, 5))
        for base in (1, 2)
        for _ in range(70)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 40)} {generate_text(100 + n, rng.randint(1, 30))}"
        for n in range(50)
    ]
    texts = (
        chain
        + cluster_texts
        + shared_prefix_texts
        + [generate_text(200 + n, 50) for n in range(20)]
    )
    return rng.sample(texts, len(texts))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("aAbÉé\0 \t\n\x0b\x1c\xa0", max_size=40), max_size=6),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts, width):
    hashed = build_shingle_sets(pa.array(["left out", *texts]).slice(1), width)
    actual = [
        set(part.tolist()) for part in np.split(hashed.values, hashed.offsets[1:-1])
    ][: len(texts)]
    expected = [shingles(text, width) for text in texts]
    assert hashed.sizes.tolist() == list(map(len, expected))
    assert [len(a & b) for a, b in combinations(actual, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


def test_collisions_follow_binomial_distribution_assumed_by_match_threshold():
    texts = [
        " ".join(f"w{pair}.{n}" for n in range(shift, shift + 185))
        for pair in range(4000)
        for shift in (0, 15)
    ]
    signatures = compute_signatures(build_shingle_sets(pa.array(texts), 1), 64)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert (collisions.mean(), collisions.var()) == pytest.approx(
        (64 * 0.85, 64 * 0.85 * 0.15), rel=0.06
    )
    assert collisions.min() > SIMILARITY.min_collisions


@pytest.mark.parametrize(
    "similarity", [SIMILARITY, SimilarityConfig(), SimilarityConfig(1, 100)]
)
def test_single_block_groups_match_brute_force(similarity):
    texts = generate_near_duplicates(1)
    labels = merge_similar_texts(
        pa.array(texts), np.arange(len(texts)), similarity
    ).tolist()
    assert [labels.index(label) for label in labels] == reference_group_ids(
        texts, similarity
    )


def test_near_duplicate_cluster_needs_about_one_comparison_per_document(monkeypatch):
    def count_comparisons(self, probe, candidates):
        comparison_counts.append(len(candidates))
        return original_linked(self, probe, candidates)

    comparison_counts = []
    original_linked = minhash._OverlapVerifier.linked
    monkeypatch.setattr(minhash._OverlapVerifier, "linked", count_comparisons)
    texts = pa.array([f"{generate_text(1, 200)} copy{n}" for n in range(800)])
    assert len(set(merge_similar_texts(texts, np.arange(800), SIMILARITY))) == 1
    assert sum(comparison_counts) < 1000


def test_groups_spanning_multiple_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "_block_pair_tiles",
        block_pair_spy := Mock(wraps=near_duplicates._block_pair_tiles),
    )
    texts = generate_near_duplicates(2)
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)).repartition(3),
        SIMILARITY,
        block_shingles=5000,
    )
    expected = [
        (n, len(shingles(texts[n], 3)), group_id, n == group_id)
        for n, group_id in enumerate(reference_group_ids(texts, SIMILARITY))
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_shingles", "component_id", "kept"), expected
    )
    assert block_pair_spy.called


def test_shared_passages_and_duplicate_clusters_skip_block_pair_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr(near_duplicates, "_block_pair_tiles")
    shared_prefix_texts = [
        f"{generate_text(1, 60)} {' '.join(f'w{n}.{k}' for k in range(8))}"
        for n in range(600)
    ]
    cluster_texts = [
        f"{generate_text(2, 100)} {generate_text(3 + n % 2, 20)} copy{n}"
        for n in range(600)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate(shared_prefix_texts + cluster_texts)),
        SIMILARITY,
        block_shingles=60_000,
    )
    assert_same_rows(result_df.filter("kept").select("doc_id"), zip(range(602)))


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    words = [f"w{n}" for n in range(22)]
    cases = [
        ((1, None), (0, 1, True, 1)),
        ((2, " \n"), (0, 2, True, 1)),
        ((3, "Two words"), (1, -4, False, 1)),
        ((-4, "two\tWORDS "), (1, -4, True, 1)),
        ((5, "É"), (1, 5, True, 1)),
        ((6, "é"), (1, 6, True, 1)),
        ((7, long_text), (199_998, 7, True, 1)),
        ((8, f"{long_text} more"), (199_999, 7, False, 1)),
        ((9, " ".join(words)), (20, 9, True, 1)),
        ((10, " ".join(words[:19])), (17, 9, False, 1)),
        ((11, " ".join(words[4:])), (16, 11, True, 1)),
        ((12, "the longer of two texts"), (3, 12, True, 3)),
        ((None, "two words"), (1, None, True, 1)),
    ]
    rows = [(*row, None, None) for row, _ in cases] + [
        (12, "two words"),
        (12, "the longer of two texts"),
    ]
    result_df = find_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows)), SIMILARITY
    ).drop("text_hash")
    assert_same_rows(result_df, [(row[0], *expected) for row, expected in cases])


def test_rejects_invalid_config():
    for kwargs in ({"shingle_words": 0}, {"percent": 101}, {"percent": 5}):
        with pytest.raises(ValueError):
            SimilarityConfig(**kwargs)
