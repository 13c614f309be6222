"""Tests for the weakly supervised quality classifier."""

import numpy as np
import pytest

from arpent.llm import jobs
from arpent.llm.quality_model import fit_label_model, fit_quality_model, score_quality
from tests.llm.corpus import (
    assert_preserves_input,
    index_by_id,
    documents,
    odd_rows,
    prose_rows,
    row,
    collect_rows,
    degrade_text,
    generate_prose,
)
from tests.support.tables import read_parquet_rows


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        prose_rows()
        + [row(500 + n, degrade_text(generate_prose(500 + n), n)) for n in range(40)],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_quality_model(corpus)


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.6, 0.55, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.8)
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    is_positive = true_labels[:, 0] > 0
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == is_positive)
        > np.mean((votes.sum(axis=1) >= 0) == is_positive) + 0.03
    )


def test_keeps_only_clean_prose_among_unseen_documents(spark, model):
    unseen_docs = [
        row(n, degrade_text(generate_prose(n), n // 2) if n % 2 else generate_prose(n))
        for n in range(2000, 2040)
    ]
    scored = collect_rows(score_quality(documents(spark, unseen_docs), model))
    assert {result["doc_id"] for result in scored if result["kept"]} == set(
        range(2000, 2040, 2)
    )


def test_model_is_independent_of_partitioning(corpus, model, scattered):
    assert np.array_equal(
        fit_quality_model(corpus.repartition(5)).weights, model.weights
    )


def test_max_bytes_limits_scorer_but_not_labelling_functions(corpus, model):
    limited_model = fit_quality_model(corpus, max_bytes=10)
    assert not limited_model.weights.any() and np.array_equal(
        limited_model.labels.confusion, model.labels.confusion
    )


def test_handles_edge_case_rows(odd):
    scored = collect_rows(score_quality(odd, fit_quality_model(odd)))
    assert_preserves_input(scored, prose_rows() + odd_rows(), "score", "kept")
    assert all(
        0 <= result["score"] <= 1 and 0 <= result["weak_label"] <= 1
        for result in scored
    )
    assert [index_by_id(scored)[doc_id]["score"] for doc_id in (1000, 1001, 1002)] == [
        0,
        0,
        0,
    ]
    assert index_by_id(scored)[1006]["kept"]


def test_model_fit_on_empty_table_scores_at_threshold_and_keeps_rows(nothing, prose):
    empty_model = fit_quality_model(nothing)
    assert collect_rows(score_quality(nothing, empty_model)) == []
    assert {
        (result["score"], result["kept"])
        for result in collect_rows(score_quality(prose, empty_model))
    } == {(0.5, True)}


def test_job_agrees_with_unseen_ground_truth_labels(spark, sample_data):
    scored = index_by_id(
        collect_rows(jobs.quality_scores(spark, str(sample_data / "sf0.01")))
    )
    labels = read_parquet_rows(sample_data / "sf0.01/labels.parquet")
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    scored[r["doc_id"]]["kept"] == quality
                    for r in labels
                    if r["quality"] == quality
                ]
            )
            > 0.9
        )
