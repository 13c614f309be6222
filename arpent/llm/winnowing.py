"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken 2003).

A rolling hash is computed for every n-gram of `gram` code points. The fingerprint keeps the minimum of every `window`
consecutive hashes, choosing the rightmost on ties. Two texts that share a substring of gram + window - 1 code points
therefore share a hash within it, and its positions locate the match. Substrings shorter than `gram` never match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_union,
    arrays_zip,
    bitwise_not,
    coalesce,
    concat,
    format_string,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from arpent.functions.columns import ColumnOrName, as_column
from arpent.kernels.arrays import to_list_array
from arpent.llm.batches import to_code_points, map_texts, to_struct_array
from arpent.llm.rows import let, with_struct_fields

GRAM, WINDOW = 25, 40

# Hash texts in blocks so that a hash and its position in the block can be packed into one 64-bit integer.
POSITION_BITS = 14
GRAMS_PER_BLOCK = 1 << POSITION_BITS
# Both constants are odd: the base of the polynomial hash modulo 2**64, and the bit-mixing multiplier.
BASE = 0x9E3779B97F4A7C15
SCRAMBLER = np.uint64(0xBF58476D1CE4E5B9)


def winnow(text: ColumnOrName, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Fingerprint the full text, returning a struct of `hashes` and their zero-based code point `positions`.

    Text shorter than one window yields its minimum hash, and text shorter than one n-gram is hashed whole. Null or
    empty text yields empty arrays.
    """
    if gram < 1 or not 1 <= window <= GRAMS_PER_BLOCK // 2:
        raise ValueError(
            f"gram must be positive, and window from 1 to {GRAMS_PER_BLOCK // 2}"
        )
    return map_texts(
        partial(_compute_fingerprints, gram, window),
        text,
        "hashes array<long>, positions array<int>",
    )


def fingerprint_documents(
    docs: DataFrame, gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Add the `hashes` and `positions` computed by `winnow` for each `text`. Duplicate rows are preserved."""
    return with_struct_fields(docs, winnow("text", gram, window))


def jaccard_similarity(fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    left = as_column(fingerprint)["hashes"]
    right = as_column(other)["hashes"]
    similarity = try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
    return coalesce(similarity, lit(1.0))


def find_shared_hashes(fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
    """Return each shared hash's first occurrence in `fingerprint` (`position`) and in `other` (`other_position`).

    Positions from `fingerprint` are made negative so that the two first occurrences are adjacent after sorting.
    """
    left = as_column(fingerprint)
    right = as_column(other)
    hashes = concat(left["hashes"], right["hashes"]).alias("hash")
    signed_positions = concat(
        transform(left["positions"], bitwise_not), right["positions"]
    ).alias("place")

    def find_matches(entries: Column) -> Column:
        def match_adjacent(entry: Column, index: Column) -> Column:
            next_entry = get(entries, index + 1)
            positions = struct(
                bitwise_not(entry.place).alias("position"),
                next_entry.place.alias("other_position"),
            )
            return when(
                (entry["hash"] == next_entry["hash"])
                & (entry.place < 0)
                & (next_entry.place >= 0),
                positions,
            )

        return array_compact(transform(entries, match_adjacent))

    return let(sort_array(arrays_zip(hashes, signed_positions)), find_matches)


def digest(fingerprint: ColumnOrName) -> Column:
    """Return a 16-character hex digest of a fingerprint's hashes and positions."""
    return format_string("%016x", xxhash64(fingerprint))


class RollingHash:
    """Karp-Rabin hashing of every n-gram in a block, computed from prefix sums."""

    def __init__(self, gram: int):
        self.gram = gram
        self.powers = np.full(GRAMS_PER_BLOCK + gram, BASE, np.uint64).cumprod()
        self.inverse_powers = np.full(
            GRAMS_PER_BLOCK + gram, pow(BASE, -1, 1 << 64), np.uint64
        ).cumprod()

    def __call__(self, block: str) -> np.ndarray:
        """Return hashes of 64 - POSITION_BITS bits. A block shorter than one n-gram yields a single hash."""
        gram = min(self.gram, len(block))
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(
            (to_code_points(block) + 1) * self.powers[: len(block)], out=prefix_sums[1:]
        )
        hashes = (prefix_sums[gram:] - prefix_sums[:-gram]) * self.inverse_powers[
            : len(prefix_sums) - gram
        ]
        return (hashes ^ hashes >> 32) * SCRAMBLER >> POSITION_BITS


def _compute_fingerprints(gram: int, window: int, texts: pa.Array) -> pa.Array:
    hasher = RollingHash(gram)
    fingerprints = [
        np.hstack(
            [np.empty((2, 0), np.int64), *_iter_window_minima(text, hasher, window)]
        )
        for text in texts.to_pylist()
    ]
    (hashes, positions), sizes = np.hstack(fingerprints), np.array(
        [fp.shape[1] for fp in fingerprints]
    )
    return to_struct_array(
        hashes=to_list_array(hashes, sizes),
        positions=to_list_array(positions.astype(np.int32), sizes),
    )


def _iter_window_minima(
    text: str, hasher: RollingHash, window: int
) -> Iterator[np.ndarray]:
    """Yield each block's window minima as [hashes, positions]. Blocks overlap so each window is in exactly one."""
    n_windows = max(len(text) - hasher.gram - window + 2, min(len(text), 1))
    last_position = -1
    for start in range(0, n_windows, GRAMS_PER_BLOCK - window + 1):
        hashes = hasher(text[start : start + GRAMS_PER_BLOCK + hasher.gram - 1])
        # Pack positions in descending order so that the rightmost hash wins ties.
        minima = hashes << POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)[::-1]
        span, width = 1, min(window, len(hashes))
        while span < width:
            step = min(span, width - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step

        selected = minima[np.append(True, minima[1:] != minima[:-1])]
        positions = (
            start + len(hashes) - 1 - (selected & GRAMS_PER_BLOCK - 1).view(np.int64)
        )
        yield np.array([(selected >> POSITION_BITS).view(np.int64), positions])[
            :, positions > last_position
        ]
        last_position = positions[-1]
