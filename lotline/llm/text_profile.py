"""Numeric text-style features that are independent of language and topic."""

import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    sizes_to_offsets,
    splitmix64_mix,
    rebatch_by_bytes,
    utf8_bytes,
    hash_words,
)
from lotline.llm.frames import as_id, as_text

CHARACTER_CLASSES = [
    "letter",
    "capital",
    "digit",
    "space",
    "line_break",
    "stop",
    "outcry",
    "pause",
    "symbol",
    "broken",
]

# The share features are square-root transformed to stabilize their sampling variance.
PROFILE = [
    *[f"{name}_share" for name in CHARACTER_CLASSES],
    "top_word_share",
    "repeated_word_share",
    "repeated_triple_share",
    "repeated_line_share",
    "log_words",
    "log_word_length",
    "log_line_length",
]

_CHARACTERS_BY_CLASS = {
    "line_break": "\n",
    "space": "\t\v\f\r",
    "stop": ".。।",
    "outcry": "!?¡¿！？",
    "pause": ",;:'\"-()，、’“”«»",
}
# Keyed by Unicode general category, or by its first letter (the major class).
_CLASS_BY_UNICODE_CATEGORY = {
    "Lu": "capital",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "Z": "space",
    "C": "broken",
}
_BATCH_BYTES = 1 << 20


def profile_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``profile`` of ``text`` for each input row. Other columns are ignored."""
    return docs.select(as_id("doc_id"), text_profile("text").alias("profile"))


def text_profile(column: str) -> Column:
    """Compute the ``PROFILE`` features of the full text as a float array. Null or empty text yields all zeros."""

    def compute_profiles(texts: pa.Array) -> pa.Array:
        matrices = [
            profile_matrix(batch["text"])
            for batch in rebatch_by_bytes(
                [pa.record_batch({"text": texts})], _BATCH_BYTES
            )
        ]
        values = np.concatenate(matrices or [np.zeros(0)], axis=None).astype(np.float32)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(PROFILE), values
        )

    return F.arrow_udf(compute_profiles, "array<float>")(as_text(column))


def profile_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``PROFILE`` features per text. ``texts`` must not contain nulls."""
    class_counts = _count_character_classes(texts)
    words = hash_words(texts)
    distinct_words, word_counts = words.tally()
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, _parent_indices(distinct_words.sizes), word_counts)
    trigrams = _hash_trigrams(words)
    lines = _lines(texts)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    shares = [
        *safe_divide(class_counts.T, class_counts.sum(axis=1)),
        safe_divide(np.maximum(top_word_counts - 1, 0), words.sizes - 1),
        safe_divide(words.sizes - distinct_words.sizes, words.sizes - 1),
        *[
            safe_divide(items.sizes - items.tally()[0].sizes, items.sizes)
            for items in (trigrams, lines)
        ],
    ]
    whitespace_classes = [
        CHARACTER_CLASSES.index(name) for name in ("space", "line_break")
    ]
    word_char_counts = class_counts.sum(axis=1) - class_counts[
        :, whitespace_classes
    ].sum(axis=1)
    sizes = [
        words.sizes,
        safe_divide(word_char_counts, words.sizes),
        safe_divide(words.sizes, lines.sizes),
    ]
    return np.concatenate([np.sqrt(shares), np.log1p(sizes)]).T


def _parent_indices(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(sizes)), sizes)


def _classify_character(character: str) -> int:
    category = (
        "C"
        if character == "\N{REPLACEMENT CHARACTER}"
        else unicodedata.category(character)
    )
    matches = [
        name
        for name, characters in _CHARACTERS_BY_CLASS.items()
        if character in characters
    ]
    name = (
        matches[0]
        if matches
        else _CLASS_BY_UNICODE_CATEGORY.get(
            category, _CLASS_BY_UNICODE_CATEGORY.get(category[0], "symbol")
        )
    )
    return CHARACTER_CLASSES.index(name)


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count the code points in each of the ``CHARACTER_CLASSES``, per text."""
    code_points = np.frombuffer(
        utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(sys.maxunicode + 1, np.uint8)
    class_lookup[distinct_code_points] = [
        _classify_character(chr(code_point)) for code_point in distinct_code_points
    ]
    num_classes = len(CHARACTER_CLASSES)
    bins = (
        np.repeat(np.arange(len(texts)) * num_classes, pc.utf8_length(texts).to_numpy())
        + class_lookup[code_points]
    )
    return np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )


def _hash_trigrams(words: Ragged) -> Ragged:
    """Hash the word trigrams of each text."""
    text_indices = _parent_indices(words.sizes)
    values = words.values
    hashes = splitmix64_mix(values[:-2] * GOLDEN_GAMMA + values[1:-1]) + values[2:]
    return Ragged(
        hashes[text_indices[:-2] == text_indices[2:]],
        sizes_to_offsets(np.maximum(words.sizes - 2, 0)),
    )


def _lines(texts: pa.Array) -> Ragged:
    """Dictionary-encode the non-blank lines of each text, so that identical trimmed lines share an id."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_non_blank = pc.binary_length(lines).to_numpy() > 0
    sizes = np.bincount(
        _parent_indices(pc.list_value_length(line_lists).to_numpy())[is_non_blank],
        minlength=len(texts),
    )
    return Ragged(
        lines.dictionary_encode().indices.to_numpy()[is_non_blank],
        sizes_to_offsets(sizes),
    )
