"""Batch tokenization using a ``tokenizers`` definition file."""

import json
import os
import re
from itertools import chain, repeat
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotline.llm.arrays import Ragged, sizes_to_offsets, utf8_bytes

if TYPE_CHECKING:
    from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_WORDS = 600_000
_MAX_CACHED_TOKENS = 8_000_000
_WORDS_PER_INPUT = 16
_INPUTS_PER_CALL = 64

# Byte-level BPE maps printable Latin-1 bytes to themselves, and these bytes to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
# Its pre-tokenizer never splits a run of Latin, Greek or Cyrillic letters with an optional leading space.
_NEVER_SPLIT = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"

_ENDS_SENTENCE = re.compile(r"""[.!?…]["'”’)\]]*$""")
_ENDS_SENTENCE_WITHOUT_SPACE = re.compile(r"[\n。！？]$")


def default_tokenizer_path() -> str:
    """Return the path to ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class SentenceBoundaryDetector:
    """Detects sentence and line boundaries in token ids, using the decoded text of each vocabulary token."""

    def __init__(self, tokenizer_json: str):
        tokenizer = _load_tokenizer(tokenizer_json)
        token_texts = tokenizer.decode_batch(
            [[token_id] for token_id in range(tokenizer.get_vocab_size())]
        )
        self._stops = np.array(
            [bool(_ENDS_SENTENCE.search(text.rstrip(" "))) for text in token_texts]
        )
        self._breaks = np.array(
            [bool(_ENDS_SENTENCE_WITHOUT_SPACE.search(text)) for text in token_texts]
        )
        has_leading_space = np.array([text[:1].isspace() for text in token_texts])
        # A vocabulary that drops whitespace cannot distinguish "3.14" from a sentence boundary.
        self._spaced = (
            has_leading_space
            if has_leading_space.mean() > 0.01
            else np.ones_like(has_leading_space)
        )

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the index just past each sentence-ending token."""
        current_ids, next_ids = ids[:-1], ids[1:]
        is_sentence_end = self._stops.take(
            current_ids, mode="clip"
        ) & self._spaced.take(next_ids, mode="clip")
        return (
            np.flatnonzero(
                is_sentence_end | self._breaks.take(current_ids, mode="clip")
            )
            + 1
        )


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE never merges a word with the whitespace or period that follows it. For these
    tokenizers, texts are split at those boundaries and each distinct word is encoded once, which is
    several times faster. The word cache is cleared when it exceeds its size limit.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = _load_tokenizer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        self._merges_only = type(self._tokenizer)(self._tokenizer.model)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self._by_word:
            return _encode(self._tokenizer, texts.to_pylist())
        if (
            len(self._numbers) > _REMEMBERED_WORDS
            or len(self._known.values) > _MAX_CACHED_TOKENS
        ):
            self._forget()
        data, offsets = utf8_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        cache_rows = self._remember(words.dictionary)
        ids = self._known.take(cache_rows[words.indices.to_numpy()])
        return Ragged(ids.values, ids.offsets[np.searchsorted(boundaries, offsets)])

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._known = Ragged(np.zeros(0, "<u4"), np.zeros(1, np.int64))

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return each word's row in the ``_known`` cache, encoding and adding any misses. Words must be distinct."""
        word_texts = words.to_numpy(zero_copy_only=False)
        cache_rows = np.fromiter(
            map(self._numbers.get, word_texts, repeat(-1)), np.int64, len(word_texts)
        )
        misses = np.flatnonzero(cache_rows < 0)
        is_letter_run = pc.match_substring_regex(
            words.take(misses), _NEVER_SPLIT
        ).to_numpy(zero_copy_only=False)
        letter_run_misses = misses[is_letter_run]
        other_misses = misses[~is_letter_run]
        ids = np.concatenate(
            [
                _encode_words(
                    self._merges_only,
                    _to_byte_alphabet(word_texts[letter_run_misses].tolist()),
                ),
                _encode_words(self._tokenizer, word_texts[other_misses].tolist()),
            ]
        )
        misses = np.concatenate([letter_run_misses, other_misses])
        cache_rows[misses] = len(self._numbers) + np.arange(len(misses))
        self._numbers.update(zip(word_texts[misses], cache_rows[misses].tolist()))
        # Each token character represents one byte, so cumulative byte lengths locate the end of each word's ids.
        end_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            np.cumsum(utf8_bytes(words).sizes[misses]),
        )
        values, offsets = self._known
        self._known = Ragged(
            np.concatenate([values, ids]),
            np.concatenate([offsets, len(values) + end_offsets]),
        )
        return cache_rows


def _load_tokenizer(tokenizer_json: str) -> "Tokenizer":
    """Load a tokenizer from JSON. Only packing needs ``tokenizers``; the lazy import keeps it optional elsewhere."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json)


def _encode(
    tokenizer: "Tokenizer", inputs: list, is_pretokenized: bool = False
) -> Ragged:
    ids = []
    for start in range(0, len(inputs), _INPUTS_PER_CALL):
        batch = inputs[start : start + _INPUTS_PER_CALL]
        ids += [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                batch, is_pretokenized, add_special_tokens=False
            )
        ]
    return Ragged(
        np.fromiter(chain.from_iterable(ids), "<u4"),
        sizes_to_offsets(np.array(list(map(len, ids)))),
    )


def _encode_words(tokenizer: "Tokenizer", words: list[str]) -> np.ndarray:
    groups = [
        words[start : start + _WORDS_PER_INPUT]
        for start in range(0, len(words), _WORDS_PER_INPUT)
    ]
    return _encode(tokenizer, groups, is_pretokenized=True).values


def _to_byte_alphabet(words: list[str]) -> list[str]:
    """Map words to the byte-level alphabet used by the BPE merges. Words must not contain commas."""
    alphabet = np.arange(256, dtype="<u2")
    alphabet[_NON_PRINTABLE_BYTES] = 256 + np.arange(len(_NON_PRINTABLE_BYTES))
    data = np.frombuffer(",".join([*words, ""]).encode(), np.uint8)
    return alphabet[data].tobytes().decode("utf-16-le").split(",")[:-1]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(
            re.fullmatch(r"[<\[][\w<>|/\[\]]+", token["content"], re.ASCII)
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans: all text boundaries and a subset of word boundaries."""
    ends_non_whitespace = (data > 0x20) & (data < 0x7F)
    # These two- and three-byte UTF-8 lead bytes never start a whitespace character.
    ends_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    ends_non_whitespace[2:] |= (data[:-2] == 0xE0) | (data[:-2] >= 0xE4) & (
        data[:-2] <= 0xEF
    )
    before, after = data[:-1] | 0x20, data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_whitespace[:-1] & (
        (after == ord(" ")) | (after == ord("\n"))
    )
    is_boundary[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(".")) | (after == ord(",")))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
