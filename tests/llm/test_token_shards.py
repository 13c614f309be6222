"""Tests for tokenizers, best-fit-decreasing bin packing and token shard round trips."""

import base64
import json
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from arpent.llm import jobs
from arpent.llm.token_shards import best_fit_decreasing, read_shard, write_token_shards
from arpent.llm.vocabularies import SPLIT_PATTERN, Vocabulary, read_vocabulary
from tests.llm.corpus import odd_rows, prose_rows, collect_rows, write_corpus
from tests.support.tables import grouped

# Synthetic byte-level vocabulary. Its whitespace merges expose incorrect splits at word boundaries.
TOKENS = [
    *(bytes([byte]) for byte in range(256)),
    b"  ",
    b"\n ",
    b" \n",
    b" a",
    b"ka",
    b" ka",
    b"'s",
    b" '",
    b" \xc2",
]
VOCABULARY = Vocabulary(
    ".tiktoken",
    b"".join(
        b"%s %d\n" % (base64.b64encode(token), n) for n, token in enumerate(TOKENS)
    ),
)
END_ID = len(TOKENS)
RANK_BY_TOKEN = {token: rank for rank, token in enumerate(TOKENS)}
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANK_BY_TOKEN, special_tokens={}
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("  \n\t\x1c\u00a0\u0085\u2003\u3000ka's1.é😀", max_size=14),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert VOCABULARY.tokenizer().encode(pa.array(["x", *texts])[1:]).to_pylist() == [
        REFERENCE_ENCODING.encode(text) for text in texts
    ]


def test_encoding_preserves_long_whitespace_runs():
    text = "\n" * 1_200_000 + "ka"
    assert (
        REFERENCE_ENCODING.decode(
            VOCABULARY.tokenizer().encode(pa.array([text]))[0].as_py()
        )
        == text
    )


def test_json_vocabulary_gets_dedicated_eos_id(tmp_path):
    model = {"type": "WordLevel", "vocab": {"?": 0, "ka": 1}, "unk_token": "?"}
    (tmp_path / "words.json").write_text(
        json.dumps({"pre_tokenizer": {"type": "Whitespace"}, "model": model})
    )
    encode, vocab_size, end_id = read_vocabulary(
        str(tmp_path / "words.json")
    ).tokenizer()
    assert (encode(pa.array(["ka mu ka", ""])).to_pylist(), vocab_size, end_id) == (
        [[1, 0, 1], []],
        3,
        2,
    )
    with pytest.raises(ValueError, match="should end in"):
        read_vocabulary("words.txt")


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the folder of public tokenizers"
)
def test_sentencepiece_encodes_literal_eos_marker_as_plain_text():
    vocabulary = read_vocabulary(
        str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )
    encode, _, end_id = vocabulary.tokenizer()
    (token_ids,) = encode(pa.array(["où </s> 😀"])).to_pylist()
    assert end_id not in token_ids
    assert (
        sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content).decode(
            token_ids
        )
        == "où </s> 😀"
    )


@settings(deadline=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_best_fit_assigns_each_item_to_fullest_bin_that_fits(case):
    capacity, sizes = case
    bin_ids, offsets = best_fit_decreasing(np.array(sizes, int), capacity)
    bin_loads = Counter()
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fit_load = max(
            (load for load in bin_loads.values() if load + sizes[item] <= capacity),
            default=0,
        )
        assert offsets[item] == bin_loads[bin_ids[item]] == best_fit_load
        bin_loads[bin_ids[item]] += sizes[item]
    assert sorted(bin_loads) == list(range(len(bin_loads)))


def test_edge_case_rows_round_trip_through_shards(odd, tmp_path):
    index = collect_rows(
        write_token_shards(
            odd,
            VOCABULARY,
            str(tmp_path / "tokens"),
            sequence_length=1500,
            shard_tokens=20_000,
        )
    )
    decoded_docs = []
    for name, pieces in grouped(index, "shard").items():
        shard = read_shard(str(tmp_path / "tokens"), name)
        positions, token_ids = shard.position_ids(), []
        for piece in pieces:
            span = piece["row"], slice(
                piece["start"], piece["start"] + piece["n_tokens"]
            )
            assert zlib.crc32(shard.input_ids[span]) == piece["ids_crc32"]
            assert positions[span].tolist() == list(range(piece["n_tokens"]))
            assert len(token_ids) == 1500 * piece["piece"]
            token_ids += shard.input_ids[span].tolist()
            if piece["piece"] == piece["n_pieces"] - 1:
                assert token_ids.pop() == END_ID
                decoded_docs.append(
                    (piece["doc_id"], REFERENCE_ENCODING.decode(token_ids))
                )
                token_ids = []

        end_offsets = {
            1500 * piece["row"] + piece["start"] + piece["n_tokens"] for piece in pieces
        }
        assert shard.cu_seqlens.tolist() == sorted(
            end_offsets | set(range(0, shard.input_ids.size + 1, 1500))
        )
        assert shard.lengths.sum() == sum(piece["n_tokens"] for piece in pieces)
        assert (
            shard.input_ids[np.arange(1500) >= shard.lengths[:, None]] == END_ID
        ).all()
    assert Counter(decoded_docs) == Counter(
        (doc["doc_id"], doc["text"] or "") for doc in prose_rows() + odd_rows()
    )
    assert (
        len(list((tmp_path / "tokens/shards").glob("*/*")))
        == 4 * len(grouped(index, "shard"))
        > 12
    )


def test_handles_empty_table(nothing, tmp_path):
    assert (
        collect_rows(write_token_shards(nothing, VOCABULARY, str(tmp_path / "tokens")))
        == []
    )


def test_job_packs_efficiently_and_is_idempotent(spark, tmp_path):
    (tmp_path / "bytes.tiktoken").write_bytes(VOCABULARY.content)
    job_args = (
        write_corpus(tmp_path, documents=prose_rows()),
        str(tmp_path),
        str(tmp_path / "bytes.tiktoken"),
        512,
    )
    index = collect_rows(jobs.token_shards(spark, *job_args))
    n_sequences = len({(piece["shard"], piece["row"]) for piece in index})
    assert sum(piece["n_tokens"] for piece in index) > 0.97 * 512 * n_sequences
    assert collect_rows(jobs.token_shards(spark, *job_args)) == index
