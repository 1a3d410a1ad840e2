"""Word segmentation by Unicode script, and feature hashing for the resulting words."""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotline.llm.arrays import sizes_to_offsets

# The main Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script table codes: 0 for non-letters, then the scripts above, all other letters, and combining marks.
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
SCRIPT_CODES = OTHER_SCRIPT + 1
_COMBINING_MARK = SCRIPT_CODES

FEATURE_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Words(NamedTuple):
    """Word spans for a batch of texts. Slice the other arrays by ``offsets[i]:offsets[i + 1]`` for text ``i``."""

    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script code."""
    table = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
    for code, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            table[first : last + 1] = code
    table[~np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))] = 0
    table[
        [
            code_point
            for code_point in range(0x20000)
            if unicodedata.category(chr(code_point))[0] == "M"
        ]
    ] = _COMBINING_MARK
    return table


def split_words(texts: pa.Array, script_table: np.ndarray) -> tuple[Words, np.ndarray]:
    """Return single-script words and their lowercased code points. Combining marks attach to the preceding letter."""
    joined_text = "".join([" ", " ".join(pc.utf8_lower(texts).to_pylist()), " "])
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    scripts = script_table.take(code_points)
    if (is_mark := scripts == _COMBINING_MARK).any():
        scripts = scripts[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(scripts))))
        ]
    bounds = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    is_word = scripts[bounds[:-1]] > 0
    starts = bounds[:-1][is_word]
    lengths = np.diff(bounds)[is_word]
    text_starts = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
    offsets = np.searchsorted(starts, text_starts)
    local_starts = starts - np.repeat(text_starts[:-1], np.diff(offsets))
    return (
        Words(
            offsets,
            local_starts.astype(np.int32),
            lengths.astype(np.int32),
            scripts[starts],
        ),
        code_points[scripts > 0],
    )


def hash_ngram_features(
    code_points: np.ndarray, word_lengths: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return hash buckets for each character's within-word 1-, 2- and 3-gram, and for each whole word."""
    bounds = sizes_to_offsets(word_lengths)
    prev_chars = np.roll(code_points, 1)
    next_chars = np.roll(code_points, -1)
    prev_chars[bounds[:-1]], next_chars[bounds[1:] - 1] = ord(" "), ord(" ")
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for neighbour in (prev_chars, next_chars):
        ngram_hashes.append(
            ((ngram_hashes[-1] ^ (ngram_hashes[-1] >> 15)) + neighbour)
            * _HASH_MULTIPLIER
        )
    word_hashes = (
        np.add.reduceat(
            ngram_hashes[-1] ^ (ngram_hashes[-1] >> 15), bounds[:-1], dtype=np.uint32
        )
        * _HASH_MULTIPLIER
    )
    return [hashes >> (32 - FEATURE_BITS) for hashes in ngram_hashes], word_hashes >> (
        32 - FEATURE_BITS
    )
