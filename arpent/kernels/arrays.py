"""Index arithmetic on ragged arrays, which hold many short lists in one flat array."""

import numpy as np
import pyarrow as pa


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges that begin at `starts` and have lengths `sizes`."""
    scaled_offsets = offsets(sizes) * step
    return np.repeat(starts - scaled_offsets[:-1], sizes) + np.arange(
        0, scaled_offsets[-1], step
    )


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that each item belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return slices of consecutive items whose total size, excluding the last item of each slice, is below `limit`."""
    starts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // limit, prepend=-1)).tolist()
    return list(map(slice, starts, [*starts[1:], len(sizes)]))


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group flat values into Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(offsets(sizes), values)


def distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode rows in order of appearance; return each row's code and each code's first row index."""
    records = np.rec.fromarrays(
        [column + 0 for column in columns]
    )  # Adding 0 turns -0.0 into 0.0.
    rows = pa.Array.from_buffers(
        pa.binary(records.itemsize),
        len(records),
        [None, pa.py_buffer(records.tobytes())],
    )
    codes = rows.dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes, np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges between `src` and `dst`."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent
