"""Tests for language identification."""

import numpy as np
import pytest

from arpent.llm import jobs
from arpent.llm.language import (
    WINDOW_SIZE_BYTES,
    LanguageModel,
    fit_language_model,
    compute_gradients,
    identify_language,
)
from tests.llm.corpus import (
    LANGUAGES,
    assert_preserves_input,
    index_by_id,
    documents,
    odd_rows,
    prose_rows,
    row,
    collect_rows,
)
from tests.llm.corpus import write_corpus, generate_prose
from tests.support.tables import read_parquet_rows


@pytest.fixture(scope="module")
def model(odd):
    return fit_language_model(odd, n_steps=300)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    filters = [rng.normal(size=(width, 256, 3)) for width in (2, 3)]
    network = LanguageModel(
        ["a", "b"],
        filters,
        rng.normal(size=6),
        rng.normal(size=(6, 2)) / 9,
        np.zeros(2),
    )
    windows = rng.integers(97, 101, (5, WINDOW_SIZE_BYTES))
    labels = np.array([0, 1, 1, 0, 1])

    def compute_loss():
        return -np.log(
            network.classify(network.responses(windows))[1][np.arange(5), labels]
        ).mean()

    for parameter, gradient in zip(
        [*filters, *network[2:]], compute_gradients(network, windows, labels)
    ):
        perturbation = 1e-7 * rng.normal(size=parameter.shape)
        baseline_loss = compute_loss()
        parameter += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        parameter -= perturbation


def test_identifies_unseen_texts_regardless_of_case(spark, model):
    unseen_docs = [
        row(n, generate_prose(3000 + n, lang, 12 + n), lang)
        for n, lang in enumerate(list(LANGUAGES) * 10)
    ]
    unseen_docs += [doc | {"text": doc["text"].upper()} for doc in unseen_docs]
    for result in collect_rows(identify_language(documents(spark, unseen_docs), model)):
        assert result["lang_pred"] == result["lang"] and result["score"] > 0.8


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    mixed_text = generate_prose(1, "st", 3000) + " " + generate_prose(2, "él", 9000)
    (result,) = collect_rows(
        identify_language(documents(spark, [row(1, mixed_text)]), model)
    )
    assert result["lang_pred"] == "él" and 0.65 < result["score"] < 0.85


def test_handles_edge_case_rows(odd, model, scattered):
    results = collect_rows(identify_language(odd, model))
    assert_preserves_input(results, prose_rows() + odd_rows(), "score")
    for result in results:
        has_letter = any(map(str.isalpha, result["text"] or ""))
        assert result["lang_pred"] in (LANGUAGES if has_letter else ["und"])
        assert 1 / 3 <= result["score"] <= 1 if has_letter else result["score"] == 0


def test_tie_resolves_to_first_language(prose, model):
    uniform_model = model._replace(weights=0 * model.weights, biases=0 * model.biases)
    assert {
        result["lang_pred"]
        for result in collect_rows(identify_language(prose, uniform_model))
    } == {"ka"}


def test_model_fit_on_empty_table_predicts_undetermined(nothing, prose):
    empty_model = fit_language_model(nothing)
    assert collect_rows(identify_language(nothing, empty_model)) == []
    assert {
        (result["lang_pred"], result["score"])
        for result in collect_rows(identify_language(prose, empty_model))
    } == {("und", 0)}


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_data, tmp_path
):
    docs = read_parquet_rows(sample_data / "sf0.01/documents.parquet")
    results = index_by_id(
        collect_rows(jobs.document_languages(spark, str(sample_data / "sf0.01")))
    )
    held_out_ids = {doc_id for doc_id, result in results.items() if result["held_out"]}
    is_correct = [
        results[doc["doc_id"]]["lang_pred"] == doc["lang"]
        for doc in docs
        if doc["doc_id"] in held_out_ids
    ]
    assert np.mean(is_correct) > 0.97

    relabelled = [
        doc | {"lang": "xx"} if doc["doc_id"] in held_out_ids else doc for doc in docs
    ]
    assert (
        index_by_id(
            collect_rows(
                jobs.document_languages(
                    spark, write_corpus(tmp_path, documents=relabelled[::-1])
                )
            )
        )
        == results
    )
