"""Weighted MinHash document fingerprints, using consistent weighted sampling (Ioffe, ICDM 2010).

Each text is treated as a bag of words weighted by term frequency. Corresponding samples of two fingerprints
match with probability equal to the generalised Jaccard similarity of the bags: the sum of the per-term minimum
weights divided by the sum of the per-term maximum weights.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import bind
from lotline.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    odd_multipliers,
    splitmix64_mix,
    rebatch_by_bytes,
    hash_words,
)
from lotline.llm.frames import as_id, as_text

SAMPLES = 128

# Truncated sample hashes collide with probability 2^-16, far below the sampling error.
_SAMPLE_BYTES = 2
_BATCH_BYTES = 4 << 20
_UNIFORMS_PER_SAMPLE = 5


def fingerprint(text_col: str, num_samples: int = SAMPLES) -> Column:
    """Return the binary fingerprint of the named text column.

    The fingerprint depends only on the words, ignoring ASCII case, so identical texts get identical fingerprints.
    Null and blank texts get all zeros.
    """
    if num_samples < 1:
        raise ValueError("a fingerprint needs at least one sample")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})], _BATCH_BYTES)
        signatures = (
            weighted_minhash(*hash_words(batch["text"]).tally(), num_samples)
            for batch in batches
        )
        return pa.array(
            [
                row.tobytes()
                for rows in signatures
                for row in rows.astype(f"<u{_SAMPLE_BYTES}")
            ],
            pa.binary(),
        )

    return F.arrow_udf(compute_fingerprints, "binary")(as_text(text_col))


def fingerprint_documents(docs: DataFrame, num_samples: int = SAMPLES) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null ids, without a shuffle.

    Null and blank texts get all zeros. Long texts are not truncated, extra columns are ignored, and empty input
    returns no rows.
    """
    return docs.select(
        as_id("doc_id"), fingerprint("text", num_samples).alias("fingerprint")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""

    def match_fraction(pair: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(pair[0]), F.lit(_SAMPLE_BYTES))
        width = F.lit(_SAMPLE_BYTES)
        matches = F.filter(
            positions,
            lambda pos: F.substring(pair[0], pos, width)
            == F.substring(pair[1], pos, width),
        )
        return F.when(
            F.length(pair[0]) == F.length(pair[1]), F.size(matches) / F.size(positions)
        )

    return bind(F.array(left, right), match_fraction)


def weighted_minhash(
    terms: Ragged, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return one hash per sample for each row of distinct hashed terms with positive weights. Empty rows get zeros.

    A term's random numbers are seeded by its hash, so they are consistent across documents. They are generated
    once per distinct (term, weight) pair in the batch.
    """
    pair_ids, unique_pairs = pd.factorize(
        terms.values + splitmix64_mix(weights.astype(np.float64).view(np.uint64))
    )
    term_hash = np.empty(len(unique_pairs), np.uint64)
    log_weight = np.empty(len(unique_pairs), np.float32)
    term_hash[pair_ids], log_weight[pair_ids] = terms.values, np.log(weights)
    seeds = splitmix64_mix(
        term_hash + odd_multipliers(_UNIFORMS_PER_SAMPLE)[:, None]
    ).astype(np.uint32)
    multipliers = (
        odd_multipliers(num_samples * _UNIFORMS_PER_SAMPLE)
        .astype(np.uint32)
        .reshape(num_samples, -1, 1)
    )

    non_empty = terms.sizes > 0
    starts = terms.offsets[:-1][non_empty]
    signatures = np.zeros((len(non_empty), num_samples), np.uint64)
    # Positive floats sort like their bit patterns. With the pair id in the low bits, the min also gives the argmin.
    packed_costs = np.empty(len(term_hash), [("pair", "<u4"), ("cost", "<f4")])
    packed_costs["pair"] = np.arange(len(term_hash))
    for sample_idx, multiplier in enumerate(multipliers):
        uniform = _to_open_unit_interval(seeds * multiplier)
        stride = -np.log(uniform[0] * uniform[1])
        gamma = -np.log(uniform[2] * uniform[3])
        level = np.floor(log_weight / stride + uniform[4])
        packed_costs["cost"] = gamma * np.exp(stride * (uniform[4] - level - 1))
        argmin = np.minimum.reduceat(
            packed_costs.view("<u8").take(pair_ids), starts
        ).astype(np.uint32)
        signatures[non_empty, sample_idx] = (
            term_hash[argmin]
            + level[argmin].astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
        )
    return splitmix64_mix(signatures)


def _to_open_unit_interval(bits: np.ndarray) -> np.ndarray:
    """Convert random 32-bit integers to floats strictly between 0 and 1, in place."""
    bits >>= 9
    bits |= np.float32(1).view(np.uint32)
    floats = bits.view(np.float32)
    floats -= np.float32(1 - 2**-24)
    return floats
