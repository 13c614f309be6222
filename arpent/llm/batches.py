"""Shared helpers for text batches: size-bounded slicing, word splitting and word shape features."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from arpent.functions.columns import ColumnOrName
from arpent.kernels.arrays import offsets

MAX_SLICE_BYTES = 2 << 20

# Character class bit flags. STRETCHED marks the third and later letters in a run of identical letters.
LOWER, UPPER, DIGIT, STOP, PUNCTUATION, SYMBOL, EXCLAMATION, STRETCHED = (
    1 << bit for bit in range(8)
)
LETTER = LOWER | UPPER
# Sentence terminators other than "!", and characters that Unicode classifies as punctuation but are rare in prose.
SENTENCE_TERMINATORS = ".?…。؟।"
SYMBOLIC_PUNCTUATION = "#%&*@\\_{}"


def sanitize_text(text: ColumnOrName) -> Column:
    """Make a text column safe for Arrow by converting nulls to empty strings and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: ColumnOrName, return_type: str
) -> Column:
    """Apply `func` to size-bounded slices of a text column in an Arrow UDF. Individual texts are never split."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in iter_slices(texts)])

    return arrow_udf(apply, return_type)(sanitize_text(text))


def iter_slices(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts totalling at most `max_bytes`, not counting the last text of each slice."""
    slice_id = offsets(pc.binary_length(texts).to_numpy())[:-1] // max_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_id, prepend=-1)).tolist(), len(texts)]
    ):
        yield slice(start, end)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch, in order. Per-word features are computed once, on the `vocabulary`."""

    vocabulary: pa.Array
    code: np.ndarray
    text: np.ndarray
    per_text: np.ndarray

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.bincount(self.text[mask], minlength=len(self.per_text))

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by `mask`, or 0 if it has no words."""
        return self.count(mask) / np.maximum(self.per_text, 1)

    def follows(self) -> np.ndarray:
        """Return whether each word is preceded by another in the same text."""
        return np.diff(self.text, prepend=-1) == 0


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    text_ids = pc.list_parent_indices(token_lists)
    is_word = pc.not_equal(tokens, "")
    tokens = tokens.filter(is_word).dictionary_encode()
    text_ids = text_ids.filter(is_word).to_numpy()
    codes = tokens.indices.to_numpy().astype(np.int64)
    return Words(
        tokens.dictionary, codes, text_ids, np.bincount(text_ids, minlength=len(texts))
    )


def count_pairs(
    text_ids: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text ID, item ID) pairs in sorted order, with their counts."""
    pairs, counts = np.unique(text_ids << 32 | item_ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


class WordShapes(NamedTuple):
    """Per-word features: length, first and last character class, and a bitmask of all classes present."""

    length: np.ndarray
    first: np.ndarray
    last: np.ndarray
    kinds: np.ndarray


def compute_word_shapes(vocabulary: pa.Array) -> WordShapes:
    """Compute the shape features of each word. Words must be non-empty."""
    length = pc.utf8_length(vocabulary).to_numpy()
    code_points = to_code_points("".join(vocabulary.to_numpy(zero_copy_only=False)))
    class_lookup = np.bincount(code_points).astype(bool).astype(np.uint8)
    class_lookup[class_lookup > 0] = [
        _classify_character(chr(code_point))
        for code_point in np.flatnonzero(class_lookup)
    ]
    char_classes = class_lookup[code_points]
    word_offsets = offsets(length)
    first = char_classes[word_offsets[:-1]]
    last = char_classes[word_offsets[1:] - 1]

    is_repeat = (code_points == np.roll(code_points, 1)) & (char_classes & LETTER > 0)
    is_repeat[word_offsets[:-1]] = False
    char_classes[is_repeat & np.roll(is_repeat, 1)] |= STRETCHED
    return WordShapes(
        length, first, last, np.bitwise_or.reduceat(char_classes, word_offsets[:-1])
    )


def _classify_character(character: str) -> int:
    """Return a character's class flag. Caseless letters and combining marks count as lowercase."""
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    if category[0] != "P" or character in SYMBOLIC_PUNCTUATION:
        return SYMBOL
    return (
        EXCLAMATION
        if character == "!"
        else STOP if character in SENTENCE_TERMINATORS else PUNCTUATION
    )
