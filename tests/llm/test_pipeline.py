"""Tests for the five-stage pipeline that turns documents into packed sequences."""

from collections import Counter

import pytest

import corpus_pipeline
from arpent.llm.tables import DOCUMENT_COLUMNS
from arpent.scratch import materialize_to_parquet
from tests.llm.corpus import (
    index_by_id,
    documents,
    odd_rows,
    prose_rows,
    row,
    collect_rows,
    degrade_text,
    split_words,
    write_corpus,
)
from tests.llm.corpus import generate_prose
from tests.llm.test_conflict_packing import assert_valid_bins, assert_pieces_cover_docs
from tests.llm.test_mixing import reference_targets
from tests.support.tables import grouped, read_parquet_rows

ORIGINAL_TEXT = generate_prose(700, n_words=3000)
DUPLICATE_DOCS = [
    row(700, ORIGINAL_TEXT),
    row(701, ORIGINAL_TEXT),
    row(702, f"{ORIGINAL_TEXT} ka"),
]
LOW_QUALITY_DOCS = [
    row(800 + kind, degrade_text(generate_prose(kind, n_words=300), kind))
    for kind in range(4)
]


@pytest.fixture(scope="module")
def stages(spark):
    """Return the input rows followed by the output rows of each stage."""
    input_rows = prose_rows() + odd_rows() + DUPLICATE_DOCS + LOW_QUALITY_DOCS
    docs_df = documents(spark, input_rows, clashing=True)
    snapshots = [input_rows]
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize_to_parquet(stage(spark, docs_df, ""))
        snapshots.append(collect_rows(docs_df))
    return snapshots


def dropped_doc_ids(before, after):
    return Counter(doc["doc_id"] for doc in before) - Counter(
        doc["doc_id"] for doc in after
    )


def test_stages_before_packing_return_document_columns(stages):
    assert {tuple(rows[0]) for rows in stages[:-1]} == {DOCUMENT_COLUMNS}


def test_drops_texts_with_undetermined_language_and_fills_missing_labels(stages):
    assert dropped_doc_ids(*stages[0:2]) == Counter([1000, 1001, 1002, 1003, None])
    assert index_by_id(stages[1])[1011]["lang"] == "ka"


def test_predicts_missing_languages_from_corpus_in_input_directory(spark, tmp_path):
    unlabelled_df = documents(
        spark, [row(1, generate_prose(901, "st"), lang=None), row(2, None, lang=None)]
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, unlabelled_df, write_corpus(tmp_path, documents=prose_rows())
    )
    assert filtered_df.select("doc_id", "lang").collect() == [(1, "st")]


def test_drops_low_quality_and_short_documents(stages):
    assert dropped_doc_ids(*stages[1:3]) == Counter(
        [1004, 1005, *index_by_id(LOW_QUALITY_DOCS)]
    )


def test_keeps_one_row_per_duplicate_group(stages):
    assert dropped_doc_ids(*stages[2:4]) == Counter([701, 702, 1007, None, 2**63 - 1])


def test_mixing_meets_source_targets(stages):
    _, targets = reference_targets(stages[3])
    for source, docs in grouped(stages[3], "source").items():
        sampled_size = sum(
            len(split_words(doc["text"]))
            for doc in stages[4]
            if doc["source"] == source
        )
        assert abs(sampled_size - targets[source]) < max(
            len(split_words(doc["text"])) for doc in docs
        )


def test_packing_covers_every_word_of_mixed_corpus(stages):
    assert_pieces_cover_docs(stages[5], stages[4], 2048)
    assert_valid_bins(stages[5], 2048, 2)


def test_empty_table_writes_empty_output_for_every_stage(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_corpus(tmp_path), str(tmp_path / "out"))
        )
        == []
    )
    assert [
        read_parquet_rows(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
    ] == [[]] * 5
