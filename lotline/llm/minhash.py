"""Task-local routines for near-duplicate detection: shingling, MinHash signatures and the per-block similarity join."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from lotline.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    odd_multipliers,
    sizes_to_offsets,
    sizes_to_local_indices,
    splitmix64_mix,
    hash_words,
)

_CACHED_VALUES = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Candidate pairs are found using MinHash signatures of length ``coordinates``. The false negative rate
    is at most ``miss_probability`` for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_probability: float = 1e-7

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent between 1 and 100"
            )
        if self.min_collisions < 1:
            raise ValueError("so low a similarity needs more coordinates")

    @property
    def min_collisions(self) -> int:
        """The number of signature coordinates a candidate pair must share, derived from ``miss_probability``."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_probability for probability in binomial_cdf)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's distinct 64-bit shingle hashes. Texts shorter than a shingle get one; blank texts get none."""
    words = hash_words(texts)
    positions = sizes_to_local_indices(words.sizes)
    remaining_words = np.repeat(words.sizes, words.sizes) - positions - 1
    rolling_hashes = words.values
    for shift in range(1, shingle_words):
        rolling_hashes = np.where(
            remaining_words >= shift,
            rolling_hashes * GOLDEN_GAMMA + np.roll(words.values, -shift),
            rolling_hashes,
        )
    shingle_counts = np.maximum(words.sizes - shingle_words + 1, words.sizes > 0)
    return Ragged(
        splitmix64_mix(
            rolling_hashes[(remaining_words >= shingle_words - 1) | (positions == 0)]
        ),
        sizes_to_offsets(shingle_counts),
    ).tally()[0]


def compute_set_digests(shingle_sets: Ragged) -> list[bytes]:
    """Return a 16-byte digest for each set. Equal sets have equal digests."""
    prefix_sums = [
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
        for hashes in (shingle_sets.values, splitmix64_mix(shingle_sets.values))
    ]
    return [
        row.tobytes()
        for row in np.stack(
            [np.diff(sums[shingle_sets.offsets]) for sums in prefix_sums], axis=1
        )
    ]


def compute_signatures(shingle_sets: Ragged, num_permutations: int) -> np.ndarray:
    """Compute each set's MinHash signature: its minimum value under each permutation, or 0 if the set is empty."""
    is_nonempty = shingle_sets.sizes > 0
    multipliers = odd_multipliers(num_permutations)
    starts = shingle_sets.offsets[:-1][is_nonempty]
    signatures = np.zeros((len(is_nonempty), num_permutations), np.uint64)
    chunk_size = max(_CACHED_VALUES // max(len(shingle_sets.values), 1), 1)
    for offset in range(0, num_permutations, chunk_size):
        permuted = multipliers[offset : offset + chunk_size, None] * shingle_sets.values
        signatures[is_nonempty, offset : offset + chunk_size] = np.minimum.reduceat(
            permuted, starts, axis=1
        ).T
    return signatures


def merge_similar_texts(
    texts: pa.Array, labels: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return new component labels, merging the ``labels`` of similar texts. Texts must not be blank.

    Each text probes only the posting lists of its rarest coordinate-value pairs (prefix filtering), which
    finds every candidate that can reach the collision threshold. Long lists are skipped; their collisions
    are counted by comparing signatures. Remaining candidates are verified on the full shingle sets. Texts
    already in the same component are not compared, so duplicates cost about one comparison each.
    """
    shingle_sets = build_shingle_sets(texts, config.shingle_words)
    signatures = compute_signatures(shingle_sets, config.coordinates)
    min_collisions = config.min_collisions
    prefixes, posting_lists = _build_prefix_index(
        signatures, config.coordinates - min_collisions + 1
    )
    verifier = _OverlapVerifier(shingle_sets, config.percent)
    labels = labels.copy()
    for probe in range(len(labels) - 1):
        candidates = posting_lists.take(prefixes[probe]).values
        candidates = np.unique(
            candidates[(candidates > probe) & (labels[candidates] != labels[probe])]
        )
        collisions = (signatures[candidates] == signatures[probe]).sum(axis=1)
        matches = candidates[
            np.argsort(-collisions, kind="stable")[
                : np.count_nonzero(collisions >= min_collisions)
            ]
        ]
        if not len(matches):
            continue
        # One edge is enough to merge a component, so verify each component's best match first.
        best_indices = np.unique(labels[matches], return_index=True)[1]
        for to_verify in (matches[best_indices], np.delete(matches, best_indices)):
            to_verify = to_verify[labels[to_verify] != labels[probe]]
            if len(to_verify):
                labels[np.isin(labels, labels[verifier.linked(probe, to_verify)])] = (
                    labels[probe]
                )
    return labels


def _build_prefix_index(
    signatures: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, Ragged]:
    """Return the ids of each row's ``prefix_length`` rarest coordinate-value pairs, and an inverted index from id to rows."""
    tokens = splitmix64_mix(signatures) + np.arange(
        signatures.shape[1], dtype=np.uint64
    )
    _, token_ids, frequencies = np.unique(
        tokens.ravel(), return_inverse=True, return_counts=True
    )
    frequency_ranks = np.argsort(np.argsort(frequencies, kind="stable"))[
        token_ids
    ].reshape(signatures.shape)
    prefixes = np.sort(frequency_ranks, axis=1)[:, :prefix_length]
    row_indices = np.argsort(prefixes.ravel(), kind="stable") // prefix_length
    return prefixes, Ragged(
        row_indices,
        sizes_to_offsets(np.bincount(prefixes.ravel(), minlength=len(frequencies))),
    )


class _OverlapVerifier:
    """Checks the exact Jaccard similarity of one set against many, using a membership mask over the block's shingles."""

    def __init__(self, shingle_sets: Ragged, percent: int):
        unique_shingles, shingle_ids = np.unique(
            shingle_sets.values, return_inverse=True
        )
        self._sets = Ragged(shingle_ids, shingle_sets.offsets)
        self._percent = percent
        self._marked = np.zeros(len(unique_shingles), np.int32)

    def linked(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_shingles = self._sets.values[
            self._sets.offsets[probe] : self._sets.offsets[probe + 1]
        ]
        candidate_sets = self._sets.take(candidates)
        self._marked[probe_shingles] = 1
        intersection_sizes = np.add.reduceat(
            self._marked[candidate_sets.values],
            candidate_sets.offsets[:-1],
            dtype=np.int64,
        )
        self._marked[probe_shingles] = 0
        return candidates[
            100 * intersection_sizes
            >= self._percent
            * (len(probe_shingles) + candidate_sets.sizes - intersection_sizes)
        ]
