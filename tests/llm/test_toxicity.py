"""Tests for toxicity features, boosted trees and isotonic calibration. All abusive text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arpent.llm import jobs
from arpent.llm.boosting import fit_isotonic, fit_boosted_trees
from arpent.llm.toxicity import (
    Lexicon,
    fit_toxicity_model,
    extract_dense_features,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_preserves_input,
    index_by_id,
    documents,
    odd_rows,
    prose_rows,
    row,
    collect_rows,
    write_corpus,
)
from tests.llm.corpus import generate_prose
from tests.support.tables import create_df, read_parquet_rows

EMPTY_LEXICON = Lexicon(pa.array([], pa.string()), np.zeros(0))


def abusive(seed):
    """Generate prose containing three insults. Odd seeds use insults that are not in any word list."""
    words = generate_prose(seed).split()
    rng = random.Random(seed)
    for position in rng.sample(range(len(words)), 3):
        unlisted_insult = f"zgorb{rng.choice('aeiou')}{rng.choice('lnrst')}"
        words[position] = (
            unlisted_insult if seed % 2 else rng.choice(["idiot", "Scum!"])
        )
    return " ".join(words)


def make_labelled_rows(doc_ids):
    return [row(n, abusive(n) if n % 5 == 0 else generate_prose(n)) for n in doc_ids]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_df(
        spark, [(n, int(n % 5 == 0)) for n in range(400)], "doc_id long, toxic int"
    )
    return fit_toxicity_model(
        documents(spark, make_labelled_rows(range(400))), labels_df
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 8), st.integers(0, 1)), min_size=1, max_size=25)
)
def test_isotonic_calibration_matches_minimax_formula(pairs):
    scores, labels = np.array(pairs, float).T
    for score in scores:
        interval_groups = [
            [(low, high) for high in scores[scores >= score]]
            for low in scores[scores <= score]
        ]
        expected = max(
            min(
                labels[(low <= scores) & (scores <= high)].mean() for low, high in group
            )
            for group in interval_groups
        )
        assert fit_isotonic(scores, labels)(score) == pytest.approx(expected)


def test_boosted_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(3).random((4000, 4))
    labels = (features[:, 1] > 0.4) ^ (features[:, 3] > 0.6)
    trees = fit_boosted_trees(features[:3000], labels[:3000], n_trees=40, depth=3)
    assert np.mean((trees.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.96


def test_features_detect_obfuscated_abuse_and_respect_text_boundaries():
    texts = [
        "You utter IDIOT!",
        "the 1d10t is stuuupid, f**k sh!t",
        "idiot",
        "you assess class as 455",
        "",
    ]
    features = {
        name: values.tolist()
        for name, values in extract_dense_features(
            pa.array(texts), EMPTY_LEXICON
        ).items()
    }
    assert (
        features["abuse count"] == features["abuse in worst passage"] == [1, 4, 1, 0, 0]
    )
    assert features["masked abuse"] == [0, 4 / 6, 0, 0, 0]
    assert (
        features["nearness of second person"]
        == features["abuse near second person"]
        == [1 / 3, 0, 0, 0, 0]
    )
    assert (features["capitals"], features["exclamations"]) == (
        [1 / 3, 0, 0, 0, 0],
        [1 / 3, 1 / 6, 0, 0, 0],
    )
    assert not any(values[-1] for values in features.values())


def test_flags_unseen_texts_with_listed_or_learned_insults(spark, model):
    scored = collect_rows(
        score_toxicity(documents(spark, make_labelled_rows(range(1000, 1100))), model)
    )
    assert {result["doc_id"] for result in scored if result["predicted"]} == set(
        range(1000, 1100, 5)
    )


def test_detects_abuse_at_end_of_long_text(spark, model):
    text = (
        generate_prose(1, n_words=20_000)
        + " "
        + " ".join(map(abusive, range(0, 300, 2)))
    )
    assert (
        collect_rows(score_toxicity(documents(spark, [row(1, text)]), model))[0][
            "predicted"
        ]
        == 1
    )


def test_handles_edge_case_rows_and_labels(spark, odd, model, scattered):
    labels = [
        (1000, 1),
        (1001, 0),
        (1007, 1),
        (1007, 0),
        (1008, 0),
        (None, 1),
        (5, None),
        (6, 7),
        (999_999, 1),
    ]
    edge_case_model = fit_toxicity_model(
        odd, create_df(spark, labels, "doc_id long, toxic long")
    )
    assert all(
        0 <= result["score"] <= 1
        for result in collect_rows(score_toxicity(odd, edge_case_model))
    )

    scored = collect_rows(score_toxicity(odd, model))
    assert_preserves_input(scored, prose_rows() + odd_rows(), "score")
    assert not any(result["predicted"] for result in scored)
    assert index_by_id(scored)[1000]["score"] == index_by_id(scored)[1001]["score"]


def test_model_fit_without_labels_scores_zero_and_threshold_is_inclusive(
    spark, nothing, prose
):
    empty_model = fit_toxicity_model(
        nothing, create_df(spark, [], "doc_id long, toxic int")
    )
    assert collect_rows(score_toxicity(nothing, empty_model)) == []
    assert {
        (result["score"], result["predicted"])
        for result in collect_rows(score_toxicity(prose, empty_model, 0))
    } == {(0, 1)}


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_data, tmp_path
):
    docs, labels = (
        read_parquet_rows(sample_data / f"sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    results = index_by_id(
        collect_rows(jobs.toxicity_scores(spark, str(sample_data / "sf0.01")))
    )
    held_out = [label for label in labels if results[label["doc_id"]]["held_out"]]
    positive_rates = [
        np.mean(
            [results[r["doc_id"]]["predicted"] for r in held_out if r["toxic"] == toxic]
        )
        for toxic in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.6

    flipped_labels = [
        label | {"toxic": 1 - label["toxic"]} if label in held_out else label
        for label in labels
    ]
    input_dir = write_corpus(tmp_path, documents=docs[::-1], labels=flipped_labels)
    assert index_by_id(collect_rows(jobs.toxicity_scores(spark, input_dir))) == results
