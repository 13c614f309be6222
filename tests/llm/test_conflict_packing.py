"""Tests for best-fit bin packing with per-bin limits on duplicates and sources."""

from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from arpent.llm import jobs
from arpent.llm.conflict_packing import BINS_PER_SHARD, pack_with_conflicts, assign_bins
from tests.llm.corpus import odd_rows, prose_rows, collect_rows, split_words
from tests.support.tables import grouped, read_parquet_rows


def assert_valid_bins(chunks, capacity, max_per_source):
    assert all((chunk["bin_id"] is None) == (chunk["size"] == 0) for chunk in chunks)
    bins = grouped([chunk for chunk in chunks if chunk["size"]], "bin_id")
    for bin_chunks in bins.values():
        bin_chunks.sort(key=lambda chunk: chunk["bin_start"])
        *starts, end = accumulate((chunk["size"] for chunk in bin_chunks), initial=0)
        assert [
            chunk["bin_start"] for chunk in bin_chunks
        ] == starts and end <= capacity
        for column, limit in (("source", max_per_source), ("cluster", 1)):
            assert all(
                n <= limit
                for value, n in Counter(chunk[column] for chunk in bin_chunks).items()
                if value is not None
            )
    return sum(chunk["size"] for chunk in chunks) / capacity / len(bins)


def assert_pieces_cover_docs(chunks, docs, capacity):
    sizes = [(doc["doc_id"], len(split_words(doc["text"]))) for doc in docs]
    expected = [
        (doc_id, start, min(n - start, capacity))
        for doc_id, n in sizes
        for start in range(0, n or 1, capacity)
    ]
    assert Counter(
        (chunk["doc_id"], chunk["doc_start"], chunk["size"]) for chunk in chunks
    ) == Counter(expected)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), *[st.sampled_from([0, 1, 2, 4])] * 2), max_size=50
    ),
    st.integers(1, 3),
)
def test_assigns_best_fit_compatible_bin_and_breaks_ties_by_oldest(
    chunks, max_per_source
):
    bins = defaultdict(list)
    for (size, source, cluster), assignment in zip(
        chunks, assign_bins(chunks, 10, max_per_source), strict=True
    ):
        candidates = []
        for bin_id, bin_chunks in bins.items():
            sizes, sources, clusters = zip(*bin_chunks)
            has_conflict = (
                source
                and sources.count(source) == max_per_source
                or cluster
                and cluster in clusters
            )
            if sum(sizes) + size <= 10 and not has_conflict:
                candidates.append((bin_id, sum(sizes)))
        assert assignment == max(
            candidates, key=lambda candidate: candidate[1], default=(len(bins), 0)
        )
        bins[assignment[0]].append((size, source, cluster))


def test_balances_skewed_sources_clusters_and_duplicates_across_shards(spark):
    docs = spark.range(6000).selectExpr("if(id % 3 = 0, 0, id) AS doc_id")
    docs = docs.selectExpr(
        "doc_id",
        "string(doc_id % 20) AS source",
        "doc_id div 2 AS copies",
        "10 + doc_id % 37 AS n",
    )

    def pack(df):
        chunks = collect_rows(
            pack_with_conflicts(
                df, 100, 1, size="n", cluster="copies", shard_pieces=500
            )
        )
        return sorted(chunks, key=lambda chunk: (chunk["doc_id"], chunk["copy"]))

    chunks = pack(docs)
    assert_valid_bins(chunks, 100, 1)
    assert len({(chunk["doc_id"], chunk["copy"]) for chunk in chunks}) == 6000
    assert (
        max(Counter(chunk["bin_id"] // BINS_PER_SHARD for chunk in chunks).values())
        < 600
    )
    assert pack(docs.repartition(5)) == chunks


def test_packs_edge_case_rows(odd, scattered):
    chunks = collect_rows(pack_with_conflicts(odd, capacity=400))
    assert_valid_bins(chunks, 400, 2)
    assert_pieces_cover_docs(chunks, prose_rows() + odd_rows(), 400)


def test_empty_input_returns_no_rows(nothing):
    assert collect_rows(pack_with_conflicts(nothing)) == []


def test_job_achieves_high_packing_efficiency(spark, sample_data):
    chunks = collect_rows(jobs.packed_sequences(spark, str(sample_data / "sf0.01")))
    assert assert_valid_bins(chunks, 2048, 2) > 0.98
    assert_pieces_cover_docs(
        chunks, read_parquet_rows(sample_data / "sf0.01/documents.parquet"), 2048
    )
