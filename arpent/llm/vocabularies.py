"""Pretrained tokenizers that encode a batch of texts into one flat array of token IDs.

The format is inferred from the file extension. Strings that look like special tokens are encoded as ordinary text.
Byte-level vocabularies round-trip text exactly; others do so only as far as their normalization allows.
"""

import base64
from array import array
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from arpent.kernels.arrays import to_list_array, offsets

END_OF_TEXT = "<|endoftext|>"
# Pre-tokenization pattern that the public byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible first bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"


class Tokenizer(NamedTuple):
    """A batch tokenizer. `encode` returns each text's token IDs, all below `n_ids`; `end_id` is the EOS token ID."""

    encode: Callable[[pa.Array], pa.ListArray]
    n_ids: int
    end_id: int


class Vocabulary(NamedTuple):
    """A serialized tokenizer that can be sent to executors."""

    suffix: str
    content: bytes

    def tokenizer(self) -> Tokenizer:
        """Load the tokenizer from the file contents."""
        return _LOADERS[self.suffix](self.content)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a local tiktoken (`.tiktoken`), Hugging Face (`.json`) or SentencePiece (`.model`) tokenizer file."""
    file = Path(path)
    if file.suffix not in _LOADERS:
        raise ValueError(f"{path} should end in one of {', '.join(_LOADERS)}")
    return Vocabulary(file.suffix, file.read_bytes())


def _load_tiktoken(content: bytes) -> Tokenizer:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> list[int]:
        # The regex overflows the stack at about 1M consecutive whitespace characters. Encoding in halves is lossless.
        if len(text) < 100_000:
            return encoding.encode_ordinary(text)
        try:
            return encoding.encode(text)
        except ValueError:
            return encode(text[: len(text) // 2]) + encode(text[len(text) // 2 :])

    end_id = max(ranks.values()) + 1
    return Tokenizer(partial(_encode_by_word, encode), end_id + 1, end_id)


def _load_huggingface(content: bytes) -> Tokenizer:
    model = tokenizers.Tokenizer.from_buffer(content)
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()
    end_id = model.get_vocab().get(END_OF_TEXT, model.get_vocab_size())

    def encode(texts: pa.Array) -> pa.ListArray:
        return _to_token_lists(
            model.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )

    return Tokenizer(encode, max(model.get_vocab_size(), end_id + 1), end_id)


def _load_sentencepiece(content: bytes) -> Tokenizer:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    end_id = model.eos_id() if model.eos_id() >= 0 else len(model)
    return Tokenizer(
        lambda texts: _to_token_lists(map(model.encode, texts.to_pylist())),
        max(len(model), end_id + 1),
        end_id,
    )


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}


def _encode_by_word(
    encode: Callable[[str], list[int]], texts: pa.Array
) -> pa.ListArray:
    """Encode each distinct word once. `SPLIT_PATTERN` always splits before a space followed by non-whitespace."""
    joined = b"".join(texts.cast(pa.binary()).to_pylist())
    data = np.frombuffer(joined, np.uint8)
    text_starts = offsets(pc.binary_length(texts).to_numpy())
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_starts] = True
    is_boundary[
        spaces[
            ~is_boundary[spaces + 1]
            & ~np.isin(data[spaces + 1], list(WHITESPACE_LEAD_BYTES))
        ]
    ] = True
    boundaries = np.flatnonzero(is_boundary)

    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(joined)
    )
    words = words.dictionary_encode()
    word_tokens = _to_token_lists(
        map(encode, words.dictionary.to_numpy(zero_copy_only=False))
    ).take(words.indices)
    return pa.ListArray.from_arrays(
        word_tokens.offsets.take(np.searchsorted(boundaries, text_starts)),
        word_tokens.values,
    )


def _to_token_lists(encoded: Iterable[list[int]]) -> pa.ListArray:
    flat_ids, sizes = array("i"), []
    for token_ids in encoded:
        flat_ids.fromlist(token_ids)
        sizes.append(len(token_ids))
    return to_list_array(np.asarray(flat_ids, np.int32), sizes)
