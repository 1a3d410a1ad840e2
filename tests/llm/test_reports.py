"""Tests for corpus reports on sample tables (against SQL, plain Python or held-out labels) and on empty tables."""

import re
import zlib
from collections import Counter, defaultdict
from functools import partial
from html import unescape

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotline.llm import queries
from lotline.llm.fingerprints import fingerprint_documents
from lotline.llm.frames import read_corpus_table
from lotline.llm.sql import load_corpus_sql
from lotline.llm.tokens import default_tokenizer_path
from lotline.runtime import run_concurrently
from tests.llm.corpus import split_words
from tests.support.compare import assert_same_rows, parametrize_reports, read_table_rows
from tests.support.sql import run_sql

SQL_QUERIES = {
    "near_duplicate_groups": queries.near_duplicate_groups,
    "base_quality_rules": queries.quality_verdicts,
    "chat_transcripts": queries.chat_transcripts,
    "archived_pages": queries.archived_pages,
    "embedding_clusters": queries.embedding_clusters,
    "hard_negatives": queries.hard_negatives,
}


@pytest.fixture(scope="module")
def docs(data_dir):
    return {row["doc_id"]: row for row in read_table_rows(data_dir, "documents")}


def index_by_doc_id(report, docs) -> dict:
    assert sorted(report["doc_id"].to_pylist()) == sorted(docs)
    return {row["doc_id"]: row for row in report.to_pylist()}


@pytest.mark.parametrize(
    ("name", "report"),
    list(SQL_QUERIES.items()),
    indirect=["report"],
    ids=list(SQL_QUERIES),
)
def test_report_matches_reference_sql(name, report, data_dir):
    expected = run_sql(data_dir, load_corpus_sql(name))
    assert_same_rows(report.select(expected.columns), expected.rows)


@parametrize_reports(queries.quality_scores)
def test_scores_predict_held_out_labels(report, docs, data_dir):
    scores = index_by_doc_id(report, docs)
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    labeled_rows = [
        (label["quality"], scores[label["doc_id"]])
        for label in read_table_rows(data_dir, "labels")
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == quality
                    for label, row in labeled_rows
                    if row["held_out"] and label == quality
                ]
            )
            > 0.9
        )


@parametrize_reports(queries.quality_verdicts)
def test_quality_filter_agrees_with_unseen_labels(report, docs, data_dir):
    results = index_by_doc_id(report, docs)
    labeled_rows = [
        (label["quality"], results.get(label["doc_id"]))
        for label in read_table_rows(data_dir, "labels")
    ]
    confusion = Counter(
        (quality, row["kept"])
        for quality, row in labeled_rows
        if row and not row["base_failed"]
    )
    assert (
        confusion[1, False] <= 0.005 * confusion[1, True]
        and confusion[0, True] <= 0.02 * confusion[0, False] > 0
    )
    assert not any(row["kept"] and row["base_failed"] for row in results.values())


@parametrize_reports(queries.source_mix)
def test_source_mix_meets_targets(report, docs):
    plan = index_by_doc_id(report, docs)
    doc_sizes_by_source = defaultdict(dict)
    for doc_id, doc in docs.items():
        doc_sizes_by_source[doc["source"]][doc_id] = len(split_words(doc["text"]))
    names = sorted(doc_sizes_by_source, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(names)}
    sizes = {name: sum(doc_sizes_by_source[name].values()) for name in names}
    remaining_budget = 1.5 * sum(sizes.values())
    targets = {}
    for name in sorted(names, key=lambda name: sizes[name] / weights[name]):
        targets[name] = min(
            2 * sizes[name],
            remaining_budget
            * weights[name]
            / sum(weights[n] for n in names if n not in targets),
        )
        remaining_budget -= targets[name]
    for name, doc_sizes in doc_sizes_by_source.items():
        assert (
            abs(sum(plan[doc_id]["taken"] for doc_id in doc_sizes) - targets[name])
            <= max(doc_sizes.values()) / 2
        )
        for doc_id, size in doc_sizes.items():
            row = plan[doc_id]
            assert (row["size"], row["source_size"], row["target"]) == (
                size,
                sizes[name],
                pytest.approx(targets[name]),
            )
            assert row["taken"] in (0, size, 2 * size)


@parametrize_reports(queries.document_shards)
def test_shard_manifest_has_valid_metadata_and_contiguous_slots(report, docs):
    slots_by_shard = defaultdict(list)
    for doc_id, row in index_by_doc_id(report, docs).items():
        text_bytes = (docs[doc_id]["text"] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
            "key",
        )
        assert 0 <= row["shard"] < 40 and row["grown_shard"] in (row["shard"], 40)
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@parametrize_reports(queries.packed_pieces)
def test_pieces_cover_documents_and_sequences_contiguously_with_little_padding(
    report, docs
):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    tokens_by_doc = {
        doc_id: np.array([*tokenizer.encode(doc["text"] or "").ids, 1], "<u4")
        for doc_id, doc in docs.items()
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for row in report.sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    ).to_pylist():
        token_ids = tokens_by_doc[row["doc_id"]]
        assert (row["start"], row["offset"]) == (
            doc_offsets[row["doc_id"]],
            sequence_lengths[row["sequence_id"]],
        )
        assert (row["doc_tokens"], row["ids_crc32"]) == (
            len(token_ids),
            zlib.crc32(token_ids[row["start"] :][: row["length"]]),
        )
        doc_offsets[row["doc_id"]] += row["length"]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert list(doc_offsets.items()) == [
        (doc_id, len(tokens_by_doc[doc_id])) for doc_id in sorted(tokens_by_doc)
    ]
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.97 * 2048 * len(sequence_lengths)


@parametrize_reports(queries.document_languages)
def test_predicts_languages_of_held_out_documents(report, docs):
    predictions = index_by_doc_id(report, docs)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        and 0 <= row["score"] <= 1
        for doc_id, row in predictions.items()
    )
    held_out_ids = [
        doc_id
        for doc_id, doc in docs.items()
        if predictions[doc_id]["held_out"] and doc["lang"] and doc["text"]
    ]
    assert sum(
        predictions[doc_id]["lang_pred"] == docs[doc_id]["lang"]
        for doc_id in held_out_ids
    ) > 0.97 * len(held_out_ids)


@parametrize_reports(queries.page_texts)
def test_page_texts_preserve_body_words_in_order(report, data_dir):
    def extract_words(text: str) -> list[str]:
        return [word for word in text.split() if word != "-"]

    def extract_body_text(html: str | None) -> str:
        return unescape(
            re.sub(r"(?s)<head>.*</head>|<!--.*?-->|<[^>]*>", " ", html or "")
        )

    expected = {
        page["page_id"]: extract_words(extract_body_text(page["html"]))
        for page in read_table_rows(data_dir, "pages")
    }
    assert {
        row["page_id"]: extract_words(row["text"]) for row in report.to_pylist()
    } == expected


def test_empty_tables_produce_empty_results(spark, data_dir, tmp_path):
    for name in ("documents", "pages", "conversations", "embeddings", "labels"):
        read_corpus_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    other_queries = [
        queries.source_mix,
        queries.document_shards,
        queries.packed_pieces,
        queries.document_languages,
    ]
    other_queries += [queries.quality_scores]

    def collect_report(query) -> list:
        return query(spark, str(tmp_path)).collect()

    assert not any(
        run_concurrently(
            spark,
            [
                partial(collect_report, query)
                for query in (*SQL_QUERIES.values(), *other_queries, queries.page_texts)
            ],
        )
    )
    assert (
        fingerprint_documents(
            read_corpus_table(spark, str(tmp_path), "documents")
        ).collect()
        == []
    )
