"""Tests for the row and batch utilities shared by corpus operators."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from arpent.llm import batches
from arpent.llm.rows import REPEATS_PER_STEP, repeat_rows, sample_training_rows
from tests.llm.corpus import split_words


def test_rows_are_repeated_and_numbered(spark):
    repeat_counts = [0, 1, REPEATS_PER_STEP, 2 * REPEATS_PER_STEP + 1, None]
    repeated_df = repeat_rows(
        spark.createDataFrame([(n,) for n in repeat_counts], "n int"), "n", "copy"
    )
    assert sorted(repeated_df.collect()) == [
        (n, copy_index) for n in repeat_counts if n for copy_index in range(n)
    ]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    kind_expr = "CASE WHEN id < 500 THEN 'rare' WHEN id > 600 THEN 'common' END AS kind"
    df = spark.range(20_000).selectExpr("id", kind_expr)
    sample = sample_training_rows(df, 400, by="kind").collect()
    counts = Counter(row.kind for row in sample)
    assert (
        len(set(sample)) == 400
        and set(counts) == {"rare", "common"}
        and 160 < counts["rare"] < 240
    )
    assert sample_training_rows(df.repartition(5), 400, by="kind").collect() == sample


@settings(deadline=None)
@given(
    st.lists(
        st.text(" \t\n\x0b\x0c\r\x1c\x00\u00a0aB.é😀", max_size=12),
        min_size=1,
        max_size=6,
    ),
    st.integers(1, 20),
)
def test_batch_slicing_preserves_all_words(texts, max_bytes):
    actual = []
    for batch_slice in batches.iter_slices(pa.array(texts), max_bytes):
        words = batches.split_words(pa.array(texts)[batch_slice])
        assert batches.compute_word_shapes(words.vocabulary).length.tolist() == [
            len(word) for word in words.vocabulary.to_pylist()
        ]
        actual += [
            words.vocabulary.take(words.code[words.text == n]).to_pylist()
            for n in range(len(words.per_text))
        ]
    assert actual == [split_words(text) for text in texts]


def test_invalid_utf8_does_not_fail_task(spark):
    # The input is intentionally invalid UTF-8.
    texts_df = spark.sql("SELECT CAST(x'61FF62' AS string) AS text")
    round_trip_col = batches.map_texts(
        lambda batch: pa.array(batch.to_pylist()), "text", "string"
    )
    assert texts_df.select(round_trip_col).first()[0] == "a\ufffdb"
