"""Tests for per-source mixing targets and pivotal rounding to integer copy counts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc, xxhash64

from arpent.llm import jobs
from arpent.llm.mixing import apply_mix, round_robin_weights, named_weights, plan_mix
from tests.llm.corpus import (
    assert_preserves_input,
    assert_no_python_udfs,
    documents,
    odd_rows,
    prose_rows,
    collect_rows,
    split_words,
)
from tests.support.tables import grouped, read_parquet_rows


def reference_targets(docs, weights=(5, 2, 1), total_share=1.5, max_copies=2):
    by_source = grouped(docs, "source")
    sizes = {
        source: sum(len(split_words(doc["text"])) for doc in source_docs)
        for source, source_docs in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining = total_share * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            over_cap := [
                source
                for source in uncapped_weights
                if allocations[source] > max_copies * sizes[source]
            ]
        ):
            return sizes, targets | allocations
        for source in over_cap:
            targets[source] = max_copies * sizes[source]
            del uncapped_weights[source]


def assert_meets_targets(plan_rows, docs):
    sizes, targets = reference_targets(docs)
    assert set(grouped(plan_rows, "source")) == set(sizes)
    for source, rows in grouped(plan_rows, "source").items():
        sampling_rate = targets[source] / sizes[source]
        for row in rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert (
                abs(row["copies"] - sampling_rate) < 1
                and row["taken"] == row["copies"] * row["size"]
            )
        sampled_size = sum(row["taken"] for row in rows)
        assert abs(sampled_size - targets[source]) < max(row["size"] for row in rows)


def test_job_meets_targets_within_one_document(spark, sample_data, plans):
    plan_rows = collect_rows(jobs.source_mix(spark, str(sample_data / "sf0.01")))
    docs = read_parquet_rows(sample_data / "sf0.01/documents.parquet")
    assert {row["doc_id"]: row["size"] for row in plan_rows} == {
        doc["doc_id"]: len(split_words(doc["text"])) for doc in docs
    }
    assert_meets_targets(plan_rows, docs)
    assert_no_python_udfs(plans)


def test_deep_rounding_tree_preserves_total_without_document_size_bias(spark):
    text_expr = "repeat('w ', if(id % 3 = 0, 40, 3)) AS text"
    docs_df = spark.range(6000).selectExpr("id AS doc_id", text_expr, "'hot' AS source")

    def get_copy_counts(df, seed=0):
        plan_df = plan_mix(
            df, named_weights({"hot": 1}), total_share=1.3, seed=seed, block_size=6
        )
        return np.array(
            [count for _, count in sorted(plan_df.select("doc_id", "copies").collect())]
        )

    copy_counts = get_copy_counts(docs_df)
    is_large = np.arange(6000) % 3 == 0
    assert abs((copy_counts - 1.3) @ np.where(is_large, 40, 3)) < 40
    assert (
        copy_counts[is_large].mean(),
        copy_counts[~is_large].mean(),
    ) == pytest.approx((1.3, 1.3), abs=0.025)
    assert np.array_equal(
        copy_counts, get_copy_counts(docs_df.orderBy(desc("doc_id")).repartition(7))
    )
    assert not np.array_equal(copy_counts, get_copy_counts(docs_df, seed=1))


def test_excludes_unweighted_sources_and_enforces_caps_when_total_is_unreachable(prose):
    plan_rows = collect_rows(
        plan_mix(prose, named_weights({"news": 3, None: 1}), total_share=1.0)
    )
    assert {(row["source"] == "news", row["copies"]) for row in plan_rows} == {
        (True, 2),
        (False, 0),
    }


def test_plans_and_replicates_edge_case_rows_with_all_columns(odd):
    input_rows = prose_rows() + odd_rows()
    plan_df = plan_mix(odd, round_robin_weights([5, 2, 1]), 1.5)
    plan_rows = collect_rows(plan_df)
    assert_meets_targets(plan_rows, input_rows)
    assert Counter(row["doc_id"] for row in plan_rows) == Counter(
        doc["doc_id"] for doc in input_rows
    )

    text_hashes = dict(odd.select("text", xxhash64("text")).collect())
    by_key = {(doc["doc_id"], text_hashes[doc["text"]]): doc for doc in input_rows}
    expected = [
        by_key[tuple(row["key"]["document"].values())]
        for row in plan_rows
        for _ in range(row["copies"])
    ]
    assert_preserves_input(collect_rows(apply_mix(odd, plan_df)), expected)


def test_meets_targets_with_heavily_duplicated_row(spark):
    input_rows = prose_rows() + prose_rows()[:1] * 60
    docs_df = documents(spark, input_rows)
    plan_df = plan_mix(docs_df, round_robin_weights([5, 2, 1]), 1.5)
    plan_rows = collect_rows(plan_df)
    assert_meets_targets(plan_rows, input_rows)
    assert {row["copies"] for row in plan_rows if row["doc_id"] == 0} == {1, 2}
    assert apply_mix(docs_df, plan_df).count() == sum(
        row["copies"] for row in plan_rows
    )


def test_handles_empty_table(nothing):
    assert (
        collect_rows(apply_mix(nothing, plan_mix(nothing, round_robin_weights([1]))))
        == []
    )
