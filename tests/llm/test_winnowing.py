"""Tests for document fingerprinting with the winnowing algorithm."""

import random

import pytest

from arpent.llm import jobs
from arpent.llm.winnowing import (
    BASE,
    GRAMS_PER_BLOCK,
    GRAM,
    POSITION_BITS,
    SCRAMBLER,
    WINDOW,
)
from arpent.llm.winnowing import (
    digest,
    fingerprint_documents,
    jaccard_similarity,
    find_shared_hashes,
    winnow,
)
from tests.llm.corpus import (
    assert_preserves_input,
    documents,
    odd_rows,
    prose_rows,
    row,
    collect_rows,
    write_corpus,
    generate_prose,
)


def reference_hash(gram):
    value = (
        sum((ord(char) + 1) * pow(BASE, i, 2**64) for i, char in enumerate(gram))
        % 2**64
    )
    return (value ^ value >> 32) * int(SCRAMBLER) % 2**64 >> POSITION_BITS


def reference_fingerprint(text, gram, window):
    if not text:
        return [], []
    hashes = [
        reference_hash(text[start : start + gram])
        for start in range(max(len(text) - gram + 1, 1))
    ]
    windows = (
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window + 1, 1))
    )
    positions = sorted(
        {min(reversed(indices), key=hashes.__getitem__) for indices in windows}
    )
    return [hashes[position] for position in positions], positions


@pytest.mark.parametrize(("gram", "window"), [(1, 1), (3, 4), (5, 11)])
def test_fingerprints_match_reference_with_ties_and_across_blocks(spark, gram, window):
    rng = random.Random(window)
    sizes = [
        *range(20),
        *(GRAMS_PER_BLOCK + gram + offset for offset in (-2, -1, 0)),
        2 * GRAMS_PER_BLOCK + 50,
    ]
    texts = ["".join(rng.choices("aaab😀\x00", k=size)) for size in sizes] + [
        "a" * 40,
        None,
    ]
    for doc in collect_rows(
        fingerprint_documents(
            documents(spark, [row(0, text) for text in texts]), gram, window
        )
    ):
        assert (doc["hashes"], doc["positions"]) == reference_fingerprint(
            doc["text"], gram, window
        )


def test_detects_shared_passages_at_guarantee_threshold_but_not_below_gram_size(spark):
    rng = random.Random(1)

    def random_text(alphabet, size):
        return "".join(rng.choices(alphabet, k=size))

    sizes = [GRAM - 1, GRAM + WINDOW - 1] * 100
    cases = [
        (random_text("mnopq", size), rng.randint(0, 99), rng.randint(0, 99))
        for size in sizes
    ]
    pairs = [
        (
            random_text("abc", a) + passage + random_text("abc", 50),
            random_text("xyz", b) + passage + "z",
        )
        for passage, a, b in cases
    ]
    result = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(find_shared_hashes(winnow("a"), winnow("b")))
        .collect()
    )
    for (passage, a, b), (matches,) in zip(cases, result):
        assert bool(matches) == (len(passage) >= GRAM)
        assert all(
            0 <= pos_a - a == pos_b - b <= len(passage) - GRAM
            for pos_a, pos_b in matches
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_prose(1, n_words=4000)
    other_text = generate_prose(2, n_words=4000)
    half = len(text) // 2
    pairs = [
        (text, text),
        (text, text[:half] + other_text[:half]),
        (text, other_text),
        (None, ""),
        ("", "a"),
    ]
    fingerprints_df = spark.createDataFrame(pairs, "a string, b string").select(
        winnow("a").alias("a"), winnow("b").alias("b")
    )
    similarities, digests_match = zip(
        *fingerprints_df.select(
            jaccard_similarity("a", "b"), digest("a") == digest("b")
        ).collect()
    )
    assert similarities == pytest.approx(
        [1, 1 / 3, 0, 1, 0], abs=0.02
    ) and digests_match == (True, False, False, True, False)


def test_preserves_edge_case_rows_and_covers_every_window(odd, scattered):
    result = collect_rows(fingerprint_documents(odd))
    assert_preserves_input(result, prose_rows() + odd_rows(), "hashes")
    for doc in result:
        boundaries = [-1, *doc["positions"], len(doc["text"] or "") - GRAM + 1]
        assert all(
            end - start <= WINDOW for start, end in zip(boundaries, boundaries[1:])
        )


def test_document_fingerprints_job_handles_empty_table(spark, tmp_path):
    assert collect_rows(jobs.document_fingerprints(spark, write_corpus(tmp_path))) == []
