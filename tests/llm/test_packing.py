"""Tests for tokenization, cut point selection and lossless sequence packing."""

import os
import random
from collections import defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lotline.llm import tokens
from lotline.llm.arrays import Ragged
from lotline.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    find_cut_candidates,
    pack_documents,
)
from lotline.llm.tokens import Encoder, SentenceBoundaryDetector, default_tokenizer_path
from tests.llm.corpus import make_documents_df, generate_text, with_clashing_columns
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 5000)
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )
    encoder = Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(1)
    fragments = [
        *"ab  \n\n\t\r.,'!1é×ñя東क🙂\0\x1c\x85\xa0  　́",
        "'s",
        "'ll",
        "<|endoftext|>",
        " the",
    ]
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(500)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("seed", range(40))
def test_cut_cost_matches_brute_force_minimum(seed):
    rng = random.Random(seed)
    positions = list(accumulate(rng.choices(range(1, 9), k=10), initial=0))
    penalties = dict(zip(positions, rng.choices([0, 1, 4, 15], k=11)))

    def compute_cost(cuts) -> float:
        return sum(
            12 - (b - a) + penalties[b] if b - a <= 12 else np.inf
            for a, b in pairwise(cuts)
        )

    candidates = (
        [0, *inner, positions[-1]]
        for count in range(10)
        for inner in combinations(positions[1:-1], count)
    )
    cuts = find_optimal_cuts(positions, list(penalties.values()), 12)
    assert (cuts[0], cuts[-1], compute_cost(cuts)) == (
        0,
        positions[-1],
        min(map(compute_cost, candidates)),
    )


@pytest.mark.parametrize(
    ("sizes", "sentence_ends", "expected"),
    [
        ([60, 30, 40, 50], [20, 100], [0, 90, 180]),
        ([70, 60, 70], [100], [0, 100, 200]),
        ([250], [], [0, 100, 200, 250]),
    ],
    ids=[
        "between documents",
        "between sentences to save a sequence",
        "inside an overlong sentence",
    ],
)
def test_selects_expected_cut_positions(sizes, sentence_ends, expected):
    ids = Ragged(np.zeros(sum(sizes)), np.cumsum([0, *sizes]))
    assert (
        find_optimal_cuts(
            *find_cut_candidates(
                ids, np.array(sentence_ends, int), PackingConfig(length=100)
            ),
            100,
        )
        == expected
    )


def test_sentences_split_on_punctuation_and_newlines_but_not_decimal_points(tokenizer):
    ids = np.array(tokenizer.encode('It is 3.14 now. Is it?" Yes\nand no').ids)
    sentences = np.split(ids, SentenceBoundaryDetector(tokenizer.to_str()).ends(ids))
    assert [tokenizer.decode(part) for part in sentences] == [
        "It is 3.14 now.",
        ' Is it?"',
        " Yes\n",
        "and no",
    ]


def test_sequences_preserve_token_stream_regardless_of_partitioning(spark, tokenizer):
    texts = {n * n - 900: generate_text(n, n % 50 * 4) for n in range(300)}
    config = PackingConfig(length=256, docs_per_range=100, block_bytes=40_000)
    docs = make_documents_df(spark, texts.items())
    sequences, repartitioned_sequences = (
        assemble_sequences(pack_documents(df, config), pad_id=7)
        .orderBy("sequence_id")
        .collect()
        for df in (docs, docs.repartition(5))
    )
    assert sequences == repartitioned_sequences
    assert len({row.sequence_id >> 32 for row in sequences}) == 3
    token_stream = [
        token for row in sequences for token in decode_token_ids(row.ids)[: row.length]
    ]
    assert token_stream == [
        token for text in texts.values() for token in (*tokenizer.encode(text).ids, 1)
    ]
    assert len(token_stream) > 0.88 * 256 * len(sequences)
    for row in sequences:
        padding = 0 if row.length.bit_count() == 1 else 256 - row.length
        assert (row.offsets[0], decode_token_ids(row.ids)[row.length :]) == (
            0,
            [7] * padding,
        )


def test_handles_edge_case_rows(spark, tokenizer):
    rows = [
        (None, "No id."),
        (None, None),
        (1, ""),
        (2, "Twice."),
        (2, "Twice."),
        (3, "z" * 40_000),
        (4, generate_text(1, 60_000)),
    ]
    pieces = pack_documents(
        with_clashing_columns(make_documents_df(spark, rows)),
        PackingConfig(block_bytes=300),
    ).collect()
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id, piece["copy"]])
            and piece.offset + piece.length <= 2048
        )
        tokens_by_doc[piece.doc_id, piece["copy"]] += decode_token_ids(piece.ids)
    copy_indices = [1, 0, 0, 0, 1, 0, 0]
    assert tokens_by_doc == {
        (doc_id, n): [*tokenizer.encode(text or "").ids, 1]
        for (doc_id, text), n in zip(rows, copy_indices)
    }


def test_sequences_include_every_piece_of_edge_case_rows(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(0, 3000)),
    ]
    pieces = with_clashing_columns(
        pack_documents(make_documents_df(spark, rows))
    ).cache()
    sequences = assemble_sequences(pieces).collect()
    assembled_pieces = [
        (doc_id, row.sequence_id, offset)
        for row in sequences
        for doc_id, offset in zip(row.doc_ids, row.offsets)
    ]
    assert_same_rows(pieces.select("doc_id", "sequence_id", "offset"), assembled_pieces)
    assert len(sequences) > 1 and assemble_sequences(pieces.limit(0)).count() == 0
