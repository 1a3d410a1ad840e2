"""Language identification for documents that may contain multiple languages.

Each word's script determines its candidate languages. A character n-gram naive Bayes model scores the
candidates, and Viterbi decoding labels the whole word sequence with a penalty for each language switch.
"""

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.arrays import (
    sizes_to_offsets,
    sizes_to_local_indices,
    rebatch_by_bytes,
)
from lotline.llm.frames import as_id, as_text, pack_rows, unpack_rows, uniform
from lotline.llm.scripts import (
    FEATURE_BITS,
    SCRIPT_CODES,
    Words,
    hash_ngram_features,
    build_script_table,
    split_words,
)

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
TRAINING_DOCUMENTS_PER_LANGUAGE = 20_000
# Each language adds 1 MB to the broadcast model.
MAX_LANGUAGES = 200

_BUCKETS = 1 << FEATURE_BITS
_MIN_SCRIPT_SHARE = 0.02
_SMOOTHING = 0.01
# Compensates for each letter appearing in three highly correlated n-grams.
_TEMPERATURE = 3.0
# Caps how much a single word, such as a name or a hash, can penalize a language.
_MAX_WORD_EVIDENCE = 8.0
_WRONG_SCRIPT_SCORE = -1e4
_SCORING_BYTES = 1 << 19
_DECODING_BYTES = 24 << 20
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


class LanguageModel(NamedTuple):
    """Model parameters: ``languages`` (most frequent first), log-probabilities per feature bucket and a script mask."""

    languages: list[str]
    weights: np.ndarray
    uses_script: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    documents_per_language: int = TRAINING_DOCUMENTS_PER_LANGUAGE,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null label or no letters.

    Languages with more than ``documents_per_language`` rows are downsampled to roughly that many by hashing
    id and text. Features are counted on the executors; only the fixed-size totals are collected to the driver.
    """
    training_df = labelled_df.select(
        as_id("doc_id"), as_text("text"), F.col("lang").cast("string")
    ).filter("lang IS NOT NULL")
    doc_counts = (
        training_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    counts = np.zeros((len(doc_counts), _BUCKETS + SCRIPT_CODES))
    if doc_counts:
        language_index = (
            F.array_position(F.lit([name for name, _ in doc_counts]), F.col("lang")) - 1
        ).cast("int")
        sample_rate = F.lit(
            [documents_per_language / num_docs for _, num_docs in doc_counts]
        )[language_index]
        sample_df = training_df.filter(uniform("doc_id", "text") < sample_rate).select(
            "text", language_index.alias("language")
        )
        script_table = build_script_table()
        num_languages = len(doc_counts)
        partial_counts_df = sample_df.mapInArrow(
            lambda batches: _count_features(batches, script_table, num_languages),
            "cell long, count long",
        )
        totals = partial_counts_df.groupBy("cell").sum("count").toArrow()
        counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()

    has_features = counts.any(axis=1)
    feature_probs, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[has_features], [_BUCKETS])
    )
    # Smooth towards the cross-language mean: additive smoothing would favour low-resource languages on unseen features.
    background_probs = (
        feature_probs.sum(axis=0) / max(len(feature_probs), 1) + _SMOOTHING / _BUCKETS
    )
    weights = np.log(feature_probs + _SMOOTHING * background_probs).T / _TEMPERATURE
    language_names = [
        name for (name, _), is_trained in zip(doc_counts, has_features) if is_trained
    ]
    return LanguageModel(
        language_names,
        np.ascontiguousarray(weights, np.float32),
        script_shares.T >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Predict each row's language from ``text``, returning ``doc_id``, ``lang_pred``, ``score`` and ``spans``.

    Each span is a code point range, from ``start`` to ``end`` (exclusive), in a single ``lang``. ``lang_pred``
    is the language with the most letters, with ties going to the one more frequent in training. ``score`` is
    its share of all letters multiplied by its probability on those letters. Letters in an unsupported script
    count towards no language. The result is ``UNDETERMINED`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Duplicate rows get identical predictions. No shuffle is needed.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        as_id("doc_id"), _prediction_column(docs, model, switch_penalty)
    ).select("doc_id", "verdict.*")


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows in a ``wanted`` language (default: any model language) that score at least ``min_score``.

    A model with no languages cannot classify anything, so it only drops texts that contain no letters.
    """
    if not model.languages:
        return docs.filter(as_text("text").rlike(r"\p{L}"))
    is_target_language = F.col("verdict.lang_pred").isin(
        *(model.languages if wanted is None else wanted)
    )
    predictions_df = pack_rows(docs, _prediction_column(docs, model, SWITCH_PENALTY))
    return unpack_rows(
        predictions_df.filter(
            is_target_language & (F.col("verdict.score") >= min_score)
        )
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's label on its text's highest-scoring path, given a word-by-label score matrix.

    Decoding is vectorized across texts. Words are ordered by time step, longest text first, so the texts
    still active at each step form a contiguous slice of the trellis.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    word_order = offsets[longest_first][
        sizes_to_local_indices(active_counts)
    ] + np.repeat(np.arange(len(active_counts)), active_counts)
    trellis = np.ascontiguousarray(scores.take(word_order, axis=0).T)
    step_offsets = sizes_to_offsets(active_counts).tolist()
    steps = list(zip(step_offsets, step_offsets[1:], active_counts[1:].tolist()))
    for prev_start, curr_start, count in steps:
        prev_scores = trellis[:, prev_start : prev_start + count]
        trellis[:, curr_start : curr_start + count] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -switch_penalty
        )

    path = trellis.argmax(axis=0)
    can_keep_label = trellis >= trellis.max(axis=0) - switch_penalty
    positions = np.arange(len(path))
    for prev_start, curr_start, count in reversed(steps):
        label = path[curr_start : curr_start + count]
        np.copyto(
            path[prev_start : prev_start + count],
            label,
            where=can_keep_label[label, positions[prev_start : prev_start + count]],
        )
    labels = np.empty_like(path)
    labels[word_order] = path
    return labels


def _count_features(
    batches: Iterator[pa.RecordBatch], script_table: np.ndarray, num_languages: int
) -> Iterator[pa.RecordBatch]:
    """Count feature buckets and scripts per language, yielding the non-zero cells of the flattened count matrix."""
    row_width = _BUCKETS + SCRIPT_CODES
    counts = np.zeros(num_languages * row_width, np.int64)
    for batch in rebatch_by_bytes(batches, _SCORING_BYTES):
        words, letters = split_words(batch["text"], script_table)
        ngram_buckets, word_buckets = hash_ngram_features(letters, words.lengths)
        word_row_offsets = np.repeat(
            batch["language"].to_numpy().astype(np.int64) * row_width,
            np.diff(words.offsets),
        )
        letter_row_offsets = np.repeat(word_row_offsets, words.lengths)
        for cells in (
            *(letter_row_offsets + buckets for buckets in ngram_buckets),
            word_row_offsets + word_buckets,
            word_row_offsets + _BUCKETS + words.scripts,
        ):
            np.add.at(counts, cells, 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})


def _prediction_column(
    docs: DataFrame, model: LanguageModel, switch_penalty: float
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tuple(model), build_script_table())
    )
    batch_bytes = _DECODING_BYTES // max(len(model.languages), 4)

    def identify(texts: pa.Array) -> pa.Array:
        model_fields, script_table = broadcast_model.value
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})], batch_bytes)
        return pa.concat_arrays(
            [
                _identify_batch(
                    batch, LanguageModel(*model_fields), script_table, switch_penalty
                )
                for batch in batches
            ]
        )

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each field a filter reads.
    return (
        F.arrow_udf(identify, _PREDICTION_SCHEMA)
        .asNondeterministic()(as_text("text"))
        .alias("verdict")
    )


def _identify_batch(
    batch: pa.RecordBatch,
    model: LanguageModel,
    script_table: np.ndarray,
    switch_penalty: float,
) -> pa.Array:
    num_rows, num_languages = batch.num_rows, len(model.languages)
    language_names = pa.array([*model.languages, UNDETERMINED])
    if not num_languages:
        batch = pa.record_batch({"text": pa.repeat("", num_rows)})
        model, num_languages = (
            LanguageModel(
                [], np.zeros((_BUCKETS, 1)), np.zeros((SCRIPT_CODES, 1), bool)
            ),
            1,
        )
    scored_chunks = [
        _score_words(chunk["text"], model, script_table)
        for chunk in rebatch_by_bytes([batch], _SCORING_BYTES // num_languages)
    ]
    word_counts, starts, lengths, scripts, scores = map(
        np.concatenate, zip(*scored_chunks)
    )
    words = Words(sizes_to_offsets(word_counts), starts, lengths, scripts)
    labels = viterbi_decode(scores, words.offsets, switch_penalty)

    row_indices = np.repeat(np.arange(num_rows), word_counts)
    supported_lengths = lengths * model.uses_script[scripts, labels]
    letter_counts = np.bincount(
        row_indices * num_languages + labels,
        supported_lengths,
        num_rows * num_languages,
    ).reshape(num_rows, num_languages)
    dominant_labels = letter_counts.argmax(axis=1)
    is_dominant = labels == dominant_labels[row_indices]
    log_likelihoods = np.stack(
        [
            np.bincount(row_indices, column * is_dominant, num_rows)
            for column in scores.T
        ],
        axis=1,
    )
    likelihood_ratios = np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    )
    dominant_share = letter_counts.max(axis=1) / np.maximum(
        np.bincount(row_indices, lengths, num_rows), 1
    )
    confidence = (
        dominant_share
        * likelihood_ratios[np.arange(num_rows), dominant_labels]
        / likelihood_ratios.sum(axis=1)
    )
    predictions = language_names.take(
        np.where(word_counts > 0, dominant_labels, len(language_names) - 1)
    )
    return pa.StructArray.from_arrays(
        [predictions, confidence, _build_spans(words, labels, language_names)],
        ["lang_pred", "score", "spans"],
    )


def _score_words(
    texts: pa.Array, model: LanguageModel, script_table: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return word counts per text, then each word's start, length, script and language scores (maximum shifted to 0)."""
    words, letters = split_words(texts, script_table)
    ngram_buckets, word_buckets = hash_ngram_features(letters, words.lengths)
    letter_scores = sum(
        model.weights.take(buckets, axis=0) for buckets in ngram_buckets
    )
    scores = np.add.reduceat(
        letter_scores, sizes_to_offsets(words.lengths)[:-1], axis=0
    ) + model.weights.take(word_buckets, axis=0)
    script_mask = np.ascontiguousarray(model.uses_script.take(words.scripts, axis=0).T)
    scores = np.where(
        script_mask, np.ascontiguousarray(scores.T), np.finfo(np.float32).min
    )
    scores = np.maximum(scores - scores.max(axis=0), -_MAX_WORD_EVIDENCE)
    scores[~script_mask & script_mask.any(axis=0)] = _WRONG_SCRIPT_SCORE
    return (
        np.diff(words.offsets),
        words.starts,
        words.lengths,
        words.scripts,
        np.ascontiguousarray(scores.T),
    )


def _build_spans(
    words: Words, labels: np.ndarray, language_names: pa.Array
) -> pa.Array:
    boundaries = np.union1d(
        np.flatnonzero(labels[1:] != labels[:-1]) + 1, words.offsets
    )
    first_word = boundaries[:-1]
    last_word = boundaries[1:] - 1
    fields = [
        words.starts[first_word],
        words.starts[last_word] + words.lengths[last_word],
        language_names.take(labels[first_word]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, words.offsets), spans)
