"""Tests for language identification: training, decoding and filtering."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm.language import (
    viterbi_decode,
    filter_languages,
    identify_languages,
    train_language_model,
)
from lotline.llm.scripts import (
    FEATURE_BITS,
    hash_ngram_features,
    build_script_table,
    split_words,
)
from tests.llm.corpus import make_documents_df, generate_text, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on heavily imbalanced classes, plus rows with no usable text or label."""
    rows = [
        (n, generate_text(n, 80, lang), lang)
        for lang, count in (("aa", 300), ("bb", 6), ("cc", 5))
        for n in range(count)
    ]
    rows += [(None, None, "aa"), (1, "1 2 3", "digits"), (2, "unlabelled", None)]
    return train_language_model(
        with_clashing_columns(make_documents_df(spark, rows)),
        documents_per_language=100,
    )


def predict_languages(spark, model, *texts) -> list:
    return (
        identify_languages(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_viterbi_matches_exhaustive_search():
    def score_path(scores: np.ndarray, path) -> float:
        return scores[np.arange(len(path)), list(path)].sum() - 1.5 * sum(
            a != b for a, b in pairwise(path)
        )

    offsets = np.cumsum([0, 3, 0, 7, 1, 7, 5, 0, 2, 6])
    scores = np.random.default_rng(1).normal(0, 2, (offsets[-1], 3))
    paths = viterbi_decode(scores, offsets, 1.5)
    for start, end in (span for span in pairwise(offsets) if span[0] < span[1]):
        best_score = max(
            score_path(scores[start:end], path)
            for path in product(range(3), repeat=end - start)
        )
        assert score_path(scores[start:end], paths[start:end]) == pytest.approx(
            best_score
        )


def test_split_words_breaks_on_script_change_and_keeps_combining_marks():
    texts = ["", "İab1цдé́ 東京へ", "́ 12", "हिन्दी"]
    words, _ = split_words(pa.array(texts), build_script_table())
    spans = list(zip(words.starts, words.starts + words.lengths))
    actual = [
        [text[a:b] for a, b in spans[start:end]]
        for text, (start, end) in zip(texts, pairwise(words.offsets))
    ]
    assert actual == [[], ["İab", "цд", "é́", "東京", "へ"], [], ["हिन्दी"]]


def test_identifies_language_of_short_unseen_texts(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    labels = ["aa", "bb", "cc"] * 50
    predictions = predict_languages(
        spark,
        model,
        *[generate_text(1000 + n, 3, lang).upper() for n, lang in enumerate(labels)],
    )
    assert sum(
        row.lang_pred == lang for row, lang in zip(predictions, labels)
    ) >= 0.98 * len(labels)


def test_spans_split_on_language_switch_but_not_on_single_loanword(spark, model):
    segments = [
        (generate_text(1, 30, "aa"), "aa"),
        (generate_text(2, 60, "bb"), "bb"),
        (generate_text(3, 1, "cc"), "cc"),
    ]
    mixed_text = " 🙂 ".join(text for text, _ in segments)
    mixed_row, loanword_row = predict_languages(
        spark,
        model,
        mixed_text,
        f"{generate_text(4, 9)} schöberung {generate_text(5, 9)}",
    )
    assert [(mixed_text[start:end], lang) for start, end, lang in mixed_row.spans] == [
        (t.rstrip(".,"), lang) for t, lang in segments
    ]
    assert mixed_row.lang_pred == "bb" and 0.6 < mixed_row.score < 0.9
    assert (len(loanword_row.spans), loanword_row.score) == (1, pytest.approx(1))


def test_identify_and_filter_languages_handle_edge_case_rows(spark, model):
    long_text = generate_text(1, 5_000, "aa") + " " + generate_text(2, 30_000, "bb")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ́"),
        (4, "γράμματα"),
        (5, long_text),
        (None, generate_text(3, 9)),
        (None, generate_text(3, 9)),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    assert_same_rows(
        identify_languages(docs_df, model).selectExpr(
            "doc_id", "lang_pred", "round(score)"
        ),
        [
            (1, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (4, "aa", 0),
            (5, "bb", 1),
            (None, "aa", 1),
            (None, "aa", 1),
        ],
    )
    assert collect_rows(
        filter_languages(docs_df, model, wanted=["bb"])
    ) == collect_rows(docs_df.filter("doc_id = 5"))


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs_df = make_documents_df(spark, [(1, "words", None), (2, "1 2", None)])
    empty_model = train_language_model(docs_df)
    assert_same_rows(
        identify_languages(docs_df, empty_model), [(1, "und", 0, []), (2, "und", 0, [])]
    )
    assert collect_rows(filter_languages(docs_df, empty_model).select("doc_id")) == [
        (1,)
    ]


def test_training_and_scoring_match_brute_force_reference(spark):
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W\d_]+", text.lower())

    def extract_features(word: str) -> list[int]:
        ngram_buckets, word_buckets = hash_ngram_features(
            np.array(list(map(ord, word)), np.uint32), np.array([len(word)])
        )
        return np.concatenate([*ngram_buckets, word_buckets]).tolist()

    def score_word(word: str) -> np.ndarray:
        rates = np.array(
            [
                [counter[bucket] / counter.total() for counter in counts.values()]
                for bucket in extract_features(word)
            ]
        )
        background_rates = rates.mean(axis=1, keepdims=True) + 0.01 / 2**FEATURE_BITS
        log_likelihoods = np.log(rates + 0.01 * background_rates).sum(axis=0) / 3
        return np.maximum(log_likelihoods - log_likelihoods.max(), -8)

    rows = [
        (n, generate_text(n, 50, lang), lang)
        for n, lang in enumerate(["aa"] * 5 + ["bb"] * 4)
    ]
    counts, expected = defaultdict(Counter), []
    for _, text, lang in rows:
        counts[lang].update(
            bucket for word in tokenize(text) for bucket in extract_features(word)
        )
    texts = [
        f"{generate_text(n, 1 + n % 4, 'aa')} {generate_text(n, n % 5, 'bb')} {generate_text(-n, n % 3, 'aa')}"
        for n in range(100, 130)
    ]
    for doc_id, text in enumerate(texts):
        scores = np.array(list(map(score_word, tokenize(text))))
        lengths = np.array(list(map(len, tokenize(text))))
        paths = np.array(list(product(range(2), repeat=len(scores))))
        best_path = paths[
            np.argmax(
                scores[np.arange(len(scores)), paths].sum(axis=1)
                - 7.3 * np.abs(np.diff(paths)).sum(axis=1)
            )
        ]
        top_lang = np.bincount(best_path, lengths, 2).argmax()
        odds = np.exp(scores[best_path == top_lang].sum(axis=0))
        expected.append(
            (
                doc_id,
                list(counts)[top_lang],
                lengths[best_path == top_lang].sum()
                / lengths.sum()
                * odds[top_lang]
                / math.fsum(odds),
            )
        )
    result_df = identify_languages(
        make_documents_df(spark, enumerate(texts)),
        train_language_model(make_documents_df(spark, rows)),
        7.3,
    )
    assert_same_rows(result_df.drop("spans"), expected, tolerance=1e-5)
