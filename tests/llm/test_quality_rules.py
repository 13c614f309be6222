"""Tests for base rule metrics and quality rules based on divergence from per-language reference distributions."""

import math
import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from arpent.llm import divergence, jobs
from arpent.llm.divergence import (
    DistanceThreshold,
    DistanceThresholds,
    apply_quality_rules,
    jensen_shannon_distance,
)
from tests.llm.corpus import (
    LANGUAGES,
    assert_preserves_input,
    assert_no_python_udfs,
    index_by_id,
    documents,
    odd_rows,
    prose_rows,
)
from tests.llm.corpus import (
    row,
    collect_rows,
    degrade_text,
    split_words,
    generate_prose,
)
from tests.support.executions import executed_plans
from tests.support.tables import grouped, read_parquet_rows


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(8)
            }
        ),
    }


def reference_js_distance(p_counts, q_counts):
    p = np.array(p_counts) / sum(p_counts)
    q = np.array(q_counts) / sum(q_counts)
    return math.sqrt(
        sum(
            x * math.log2(2 * x / (x + y))
            for a, b in ((p, q), (q, p))
            for x, y in zip(a, b)
            if x
        )
        / 2
    )


def reference_common_words(rows, n_words):
    words_by_lang = {}
    for lang, docs in grouped(rows, "lang").items():
        doc_frequencies = Counter(
            word for doc in docs for word in set(split_words(doc["text"]))
        )
        ranked = sorted(
            (-n, word)
            for word, n in doc_frequencies.items()
            if word.isalpha() and len(word) <= 30
        )
        if lang is not None and ranked:
            words_by_lang[lang] = sorted(word for _, word in ranked[:n_words])
    return words_by_lang


@pytest.fixture(scope="module")
def learnt(odd):
    common_words_df = divergence.find_common_words(odd, n_words=4).cache()
    return (
        common_words_df,
        divergence.build_language_references(
            divergence.add_text_metrics(odd, common_words_df)
        ).cache(),
    )


@pytest.fixture
def judged(spark, learnt):
    def evaluate_rows(rows, thresholds=DistanceThresholds()):
        return collect_rows(
            divergence.evaluate_quality(
                divergence.add_text_metrics(documents(spark, rows), learnt[0]),
                learnt[1],
                thresholds,
            )
        )

    return evaluate_rows


def test_counts_match_reference_implementation(judged):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "<&\t"], k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    texts += ["a " * 8, "a " * 9, *(doc["text"] for doc in odd_rows())]
    for result in judged([row(0, text) for text in texts]):
        assert reference_counts(result["text"]).items() <= result.items()


def test_jensen_shannon_distance_matches_definition(spark):
    pairs = [([1, 0, 3], [2, 0, 6]), ([5, 0], [0, 7]), ([9, 1, 0, 4], [1, 1, 1, 100])]
    distances_df = spark.createDataFrame(pairs, "p array<long>, q array<long>").select(
        jensen_shannon_distance(col("p"), col("q"))
    )
    assert [distance for (distance,) in distances_df.collect()] == pytest.approx(
        [0, 1, reference_js_distance(*pairs[2])], abs=1e-7
    )


@pytest.mark.parametrize(
    "settings", [{}, {"N_WORD_BUCKETS": 2}, {"MAX_BROADCAST_ROWS": 0}]
)
def test_common_words_match_reference_implementation(spark, monkeypatch, settings):
    # Synthetic languages, each named after the edge case its most frequent words cover.
    texts_by_lang = {
        "long ones lead": [
            "ponderous lengthy a b c",
            "ponderous lengthy a b",
            "ponderous lengthy seldom",
        ],
        "a long one wins a tie": ["x y z abcdefgh", "x y z abcdefgh zzzzzzzz", "x y"],
        "too few short ones": ["a b rarely", "a b"],
        "no short ones": [f"éééééé ponderous {'x' * 31}"],
        "short ones are not words": ["1 2 3 a. lengthy", "1 2 3 a. b"],
        "none": ["12 345678", "", None],
        None: ["ponderous a"],
    }
    rows = (
        prose_rows()
        + odd_rows()
        + [
            row(0, text, lang)
            for lang, texts in texts_by_lang.items()
            for text in texts
        ]
    )
    for name, value in settings.items():
        monkeypatch.setattr(divergence, name, value)
    assert dict(
        divergence.find_common_words(documents(spark, rows), 3).collect()
    ) == reference_common_words(rows, 3)


def test_rare_long_words_are_not_shuffled(spark):
    # Generate 100,000 synthetic words from random letters, each occurring once.
    rng = random.Random(0)
    rare_word_texts = (
        " ".join("".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(200))
        for _ in range(500)
    )
    docs_df = documents(
        spark,
        [
            row(doc_id, f"ka ti mikamuto {text}")
            for doc_id, text in enumerate(rare_word_texts)
        ],
    )
    with executed_plans(spark) as plans:
        assert dict(divergence.find_common_words(docs_df, 2).collect()) == {
            "ka": ["ka", "mikamuto"]
        }
    assert 0 < sum(plan.rows["Exchange"] for plan in plans) < 25_000


def test_compares_character_and_word_histograms_to_language_reference(learnt, judged):
    assert dict(learnt[0].collect()) == {
        lang: sorted(words) for lang, (words, _) in LANGUAGES.items()
    }
    reference, (result,) = index_by_id(collect_rows(learnt[1]), "lang")["ka"], judged(
        [row(1, "ka ka 42, RÏro\u00a0é+ ti\n" * 10)]
    )
    assert (result["character_counts"], result["word_counts"]) == (
        [90, 60, 20, 20, 10, 10],
        [20, 0, 0, 10, 20],
    )
    for kind in ("character", "word"):
        assert result[f"{kind}_distance"] == pytest.approx(
            reference_js_distance(result[f"{kind}_counts"], reference[kind])
        )


def test_rejects_low_quality_and_wrong_language_text_in_noisy_corpus(spark, plans):
    low_quality_docs = [
        row(500 + n, degrade_text(generate_prose(n, n_words=300), n)) for n in range(12)
    ]
    docs_df = documents(
        spark,
        prose_rows()
        + low_quality_docs
        + [row(600, generate_prose(1, "st", 300), "ka")],
    )
    results = collect_rows(apply_quality_rules(docs_df))
    assert {result["doc_id"] for result in results if result["kept"]} == set(
        index_by_id(prose_rows())
    )
    assert_no_python_udfs(plans)


def test_skips_divergence_rules_for_short_texts_and_unknown_languages(judged):
    for result in judged(
        [
            row(1, " ".join("ABCDEFGHIJKLMNOPQRSTUV")),
            row(2, degrade_text(generate_prose(1), 0), "xx"),
        ]
    ):
        assert (
            result["character_distance"],
            result["word_distance"],
            result["kept"],
        ) == (None, None, True)


def test_distance_threshold_is_inclusive(judged):
    docs = [row(1, generate_prose(77))]
    distance = judged(docs)[0]["word_distance"]
    for threshold, should_keep in ((distance, True), (distance - 1e-9, False)):
        assert (
            judged(docs, DistanceThresholds(word=DistanceThreshold(threshold, 0, 1)))[
                0
            ]["kept"]
            == should_keep
        )


def test_handles_edge_case_rows(odd):
    results = collect_rows(apply_quality_rules(odd))
    assert_preserves_input(results, prose_rows() + odd_rows(), "kept", "n_words")
    assert all(
        result["kept"]
        == (len(split_words(result["text"])) >= 20)
        != result["base_failed"]
        for result in results
    )


def test_handles_empty_table(nothing):
    assert collect_rows(apply_quality_rules(nothing)) == []


def test_job_keeps_clean_documents_and_rejects_most_low_quality_documents(
    spark, sample_data
):
    results = index_by_id(
        collect_rows(jobs.quality_rules(spark, str(sample_data / "sf0.01")))
    )
    for doc in read_parquet_rows(sample_data / "sf0.01/documents.parquet"):
        assert reference_counts(doc["text"]).items() <= results[doc["doc_id"]].items()
    labels = [
        r
        for r in read_parquet_rows(sample_data / "sf0.01/labels.parquet")
        if not results[r["doc_id"]]["base_failed"]
    ]
    pass_rates = [
        np.mean(
            [results[r["doc_id"]]["kept"] for r in labels if r["quality"] == quality]
        )
        for quality in (0, 1)
    ]
    assert pass_rates[0] < 0.25 and pass_rates[1] > 0.99
