"""Test that weighted MinHash fingerprints estimate the generalised Jaccard similarity."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotline.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    odd_multipliers,
    splitmix64_mix,
    hash_words,
)
from lotline.llm.fingerprint_contrast import compare_fingerprints
from lotline.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_similarity,
    weighted_minhash,
)
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows


def jaccard(text_a: str, text_b: str) -> float:
    a = Counter(split_words(text_a))
    b = Counter(split_words(text_b))
    return (a & b).total() / (a | b).total()


@pytest.mark.parametrize(
    "texts",
    [
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a", "a a a a"),
        ("a b c", "d e"),
        ("c b a", "a b c"),
        (generate_text(1, 300), generate_text(1, 300)[:900] + generate_text(2, 150)),
        (generate_text(3, 20_000), generate_text(4, 20_000)),
    ],
    ids=range(6),
)
def test_collision_rate_matches_generalised_jaccard_similarity(texts):
    signature_a, signature_b = weighted_minhash(
        *hash_words(pa.array(texts)).tally(), 3000
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        jaccard(*texts), abs=0.03
    )


def test_samples_are_independent_and_support_fractional_weights():
    rng = np.random.default_rng(1)
    weights = rng.gamma(1, 1, (2, 30))
    terms = (
        splitmix64_mix(np.arange(1500 * 30, dtype=np.uint64))
        .reshape(-1, 1, 30)
        .repeat(2, axis=1)
    )
    signatures = weighted_minhash(
        Ragged(terms.ravel(), np.arange(3001) * 30), np.tile(weights.ravel(), 1500), 128
    )
    rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert rates.mean() == pytest.approx(expected, abs=0.005)
    assert rates.var() == pytest.approx(expected * (1 - expected) / 128, rel=0.15)


def test_fingerprint_documents_handles_edge_case_rows(spark):
    long_text = generate_text(5, 100_000)
    shuffled_text = " ".join(random.Random(1).sample(long_text.split(), 100_000))
    rows = [
        (1, None),
        (2, " "),
        (None, "One word"),
        (3, "word one"),
        (3, "word one"),
        (4, long_text),
        (5, shuffled_text),
        (6, f"{long_text} {long_text}"),
    ]
    fingerprints_df = fingerprint_documents(
        with_clashing_columns(make_documents_df(spark, rows)).repartition(3)
    )
    actual = collect_rows(fingerprints_df)
    by_id = dict(actual)
    assert len(actual) == len(rows)
    assert (
        by_id[1]
        == by_id[2]
        == bytes(256)
        != by_id[None]
        == by_id[3]
        != by_id[4]
        == by_id[5]
    )
    similarities = dict(
        collect_rows(
            fingerprints_df.select(
                "doc_id", fingerprint_similarity("fingerprint", F.lit(by_id[4]))
            )
        )
    )
    assert similarities == pytest.approx(
        {1: 0, 2: 0, None: 0, 3: 0, 4: 1, 5: 1, 6: 0.5}, abs=0.13
    )
    assert (
        fingerprints_df.select(
            fingerprint_similarity("fingerprint", F.lit(None))
        ).first()[0]
        is None
    )


def test_weighted_minhash_matches_scalar_reference():
    def sample_term(term: int, weight: int, sample_index: int) -> tuple[float, int]:
        """Return the term's sampling cost and its sample ID."""
        seeds = splitmix64_mix(np.uint64(term) + odd_multipliers(5)).tolist()
        bits = [
            seed * multiplier % 2**32 >> 9
            for seed, multiplier in zip(seeds, multipliers[5 * sample_index :])
        ]
        u = [(value + 0.5) / 2**23 for value in bits]
        r = -math.log(u[0] * u[1])
        c = -math.log(u[2] * u[3])
        beta = u[4]
        level = math.floor(math.log(weight) / r + beta)
        return (
            c / (math.exp(r * (level - beta)) * math.exp(r)),
            (term + level * int(GOLDEN_GAMMA)) % 2**64,
        )

    multipliers = odd_multipliers(5 * 16).tolist()
    terms, weights = hash_words(
        pa.array([generate_text(n, 30) + " again" * n for n in range(12)])
    ).tally()
    bags = [
        list(zip(terms.values[a:b].tolist(), weights[a:b]))
        for a, b in zip(terms.offsets, terms.offsets[1:])
    ]
    expected = [
        [min(sample_term(*entry, i) for entry in bag)[1] for i in range(16)]
        for bag in bags
    ]
    assert (
        weighted_minhash(terms, weights, 16).tolist()
        == splitmix64_mix(np.array(expected, np.uint64)).tolist()
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(5, "alone")],
        [
            (None, "b"),
            (None, None),
            (-(2**63), ""),
            *[(3, "x y")] * 2,
            (3, "a"),
            (2**63 - 1, generate_text(0, 50_000)),
        ],
        [(n // 2, generate_text(n, 20)) for n in range(60)],
    ],
    ids=["empty", "one row", "odd rows", "many ranges"],
)
def test_compares_each_document_with_edited_copy_and_next_document(spark, rows):
    def compute_fingerprint(text: str) -> np.ndarray:
        return weighted_minhash(*hash_words(pa.array([text])).tally(), 128)[0].astype(
            "<u2"
        )

    sorted_docs = sorted(
        (doc_id is not None, doc_id, text or "") for doc_id, text in rows
    )
    expected = []
    for (_, doc_id, text), (*_, next_text) in zip(
        sorted_docs, sorted_docs[1:] + sorted_docs[:1]
    ):
        original_fp, edited_fp, next_fp = map(
            compute_fingerprint, (text, text + next_text, next_text)
        )
        digest = hashlib.sha256((text + next_text).encode()).hexdigest()
        similarities = [np.mean(original_fp == fp) for fp in (edited_fp, next_fp)]
        expected.append(
            (
                doc_id,
                len(text),
                digest,
                original_fp.tobytes().hex(),
                edited_fp.tobytes().hex(),
                *similarities,
            )
        )
    assert_same_rows(
        compare_fingerprints(
            with_clashing_columns(make_documents_df(spark, rows)), F.concat, 2
        ),
        expected,
    )
