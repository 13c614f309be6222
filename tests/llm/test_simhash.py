"""Tests for SimHash fingerprints, BK-trees and near-duplicate grouping."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from arpent.llm import bk_trees, jobs
from arpent.llm.bk_trees import (
    N_DISTANCES,
    bucket_masks,
    build_forest,
    hamming_distance,
    find_hamming_links,
)
from arpent.llm.simhash import drop_near_duplicates, group_near_duplicates
from arpent.operators import joins
from tests.llm.corpus import (
    assert_preserves_input,
    documents,
    odd_rows,
    prose_rows,
    row,
    collect_rows,
    split_words,
    generate_prose,
)
from tests.llm.graphs import partition
from tests.support.tables import read_parquet_rows


def reference_fingerprint(text):
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_words(text)
    ]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_groups(docs):
    """Return a (document, fingerprint, near-duplicate group members) tuple for each document."""
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    groups = partition(
        (a, b)
        for a in set(fingerprints)
        for b in set(fingerprints)
        if (a ^ b).bit_count() <= 3
    )
    members = {
        fp: [doc for doc, doc_fp in zip(docs, fingerprints) if doc_fp in group]
        for group in groups
        for fp in group
    }
    return [(doc, fp, members[fp]) for doc, fp in zip(docs, fingerprints)]


def expected_rows(docs):
    def get_min_doc_id(group):
        return min(
            (doc["doc_id"] for doc in group if doc["doc_id"] is not None), default=None
        )

    groups = reference_groups(docs)
    return Counter(
        (doc["doc_id"], f"{fp:016x}", get_min_doc_id(group), len(group))
        for doc, fp, group in groups
    )


def generate_clustered_fingerprints(n_values, seed=0):
    """Generate distinct fingerprints within a small Hamming distance of one of three cluster centres."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(3, 10)))
        for _ in range(n_values)
    )
    return np.array(
        sorted({rng.choice(centres) ^ mask for mask in flip_masks}), np.uint64
    ).view(np.int64)


@pytest.mark.parametrize("radius", [0, 3, 63])
def test_bk_tree_edges_are_keyed_by_distance_and_radius_search_is_exact(
    monkeypatch, radius
):
    monkeypatch.setattr(bk_trees, "VISITS_AT_ONCE", 500)
    fingerprints = np.append(generate_clustered_fingerprints(300), [0, -1, 0, -1])
    tree_ids = np.arange(len(fingerprints)) % 2
    forest, node_rows = build_forest(fingerprints, tree_ids)
    parent, distance = np.divmod(forest.edges[2:], N_DISTANCES)
    assert np.array_equal(
        hamming_distance(forest.values[2:], forest.values[parent]), distance
    )

    matches = [
        pair
        for query, node in forest.search(fingerprints, tree_ids, radius)
        for pair in zip(query, node_rows[node])
    ]
    is_match = (hamming_distance(fingerprints[:, None], fingerprints) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    assert sorted(matches) == list(zip(*np.nonzero(is_match)))


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 63), max_size=5), st.sampled_from([0, 10**6, 10**9, 10**12])
)
def test_similar_fingerprints_share_bucket_at_any_corpus_size(bits, n_values):
    assert any(
        mask & sum(1 << bit for bit in bits) == 0
        for mask in bucket_masks(n_values, len(bits))
    )


def test_bucket_mask_count_scales_with_corpus_size():
    assert [
        len(bucket_masks(n_values, 3)) for n_values in (10**6, 10**9, 10**12)
    ] == [4, 10, 20]


@pytest.mark.parametrize("max_broadcast", [0, 10**6])
def test_sharding_skewed_buckets_preserves_connected_components(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    fingerprints = generate_clustered_fingerprints(1500)
    links_df = find_hamming_links(
        spark.createDataFrame(fingerprints.tolist(), "long"), 3, shard_size=16
    )
    a, b = np.nonzero(
        np.triu(hamming_distance(fingerprints[:, None], fingerprints) <= 3, 1)
    )
    expected = partition(zip(fingerprints[a].tolist(), fingerprints[b].tolist()))
    assert partition(links_df.collect()) == expected and len(expected) > 20


def test_job_matches_brute_force_pairwise_comparison(spark, sample_data):
    results = jobs.near_duplicates(spark, str(sample_data / "sf0.001")).collect()
    assert Counter(map(tuple, results)) == expected_rows(
        read_parquet_rows(sample_data / "sf0.001/documents.parquet")
    )


def test_groups_near_duplicates_transitively(spark):
    words = generate_prose(5, n_words=2300).split()
    docs = [
        row(offset, " ".join(words[offset : 2000 + offset]))
        for offset in range(0, 300, 2)
    ]
    results = collect_rows(group_near_duplicates(documents(spark, docs)))
    component_by_fp = {
        int(result["fingerprint"], 16): result["component_id"] for result in results
    }
    groups = partition(
        (a, b)
        for a in component_by_fp
        for b in component_by_fp
        if (a ^ b).bit_count() <= 3
    )
    assert groups == {
        frozenset(fp for fp in component_by_fp if component_by_fp[fp] == component)
        for component in component_by_fp.values()
    }
    assert (
        max((a ^ b).bit_count() for group in groups for a in group for b in group) > 3
    )


def test_handles_edge_case_rows(odd, scattered):
    assert Counter(map(tuple, group_near_duplicates(odd).collect())) == expected_rows(
        prose_rows() + odd_rows()
    )


def test_keeps_exactly_one_row_per_duplicate_group(odd):
    groups = [group for _, _, group in reference_groups(prose_rows() + odd_rows())]
    canonical_docs = [
        min(group, key=lambda doc: (doc["doc_id"] is None, doc["doc_id"]))
        for group in groups
    ]
    assert_preserves_input(
        collect_rows(drop_near_duplicates(odd)),
        list({id(doc): doc for doc in canonical_docs}.values()),
    )


def test_large_duplicate_group_is_salted_across_partitions(
    spark, monkeypatch, scattered
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    docs = prose_rows() + [
        row(500 + n, generate_prose(500 if n < 200 else 501)) for n in range(203)
    ]
    results = (
        group_near_duplicates(documents(spark, docs))
        .select("*", spark_partition_id())
        .collect()
    )
    assert Counter(result[:-1] for result in results) == expected_rows(docs)
    assert (
        max(
            Counter(
                result[-1] for result in results if result.group_size == 200
            ).values()
        )
        < 100
    )


def test_handles_empty_table(nothing):
    assert collect_rows(drop_near_duplicates(nothing)) == []
