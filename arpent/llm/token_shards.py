"""Pack documents into token ID matrices using best-fit-decreasing bin packing (Ding et al. 2024).

A document is split only if it exceeds the sequence length, and no tokens are dropped. Each task packs its own input
partition, one bounded shard at a time, so text is never shuffled and there is no key skew.
"""

import hashlib
import io
import posixpath
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from arpent.kernels.arrays import offsets, parent_indices, concat_ranges
from arpent.llm.batches import iter_slices, sanitize_text
from arpent.llm.vocabularies import Tokenizer, Vocabulary
from arpent.scratch import materialize_to_parquet
from arpent.sources import folders

INDEX_SCHEMA = "doc_id long, piece int, n_pieces int, shard string, row int, start int, n_tokens int, ids_crc32 long"
ENCODE_BATCH_BYTES = 8 << 20


class Shard(NamedTuple):
    """The arrays of one shard, each stored as `<name>.<field>.npy`.

    `input_ids` has one training sequence per row; the first `lengths` IDs are tokens and the rest are padding.
    `cu_seqlens` holds the cumulative segment lengths over the flattened matrix, starting at 0, as expected by
    variable-length attention; a row's padding also counts as a segment. `position_resets` is a bitmask with one bit
    per token, packed along the rows, that is set wherever position IDs restart at 0.
    """

    input_ids: np.ndarray
    lengths: np.ndarray
    cu_seqlens: np.ndarray
    position_resets: np.ndarray

    def position_ids(self) -> np.ndarray:
        """Return each token's position within its segment."""
        col_indices = np.arange(self.input_ids.shape[1])
        is_reset = np.unpackbits(self.position_resets, axis=1, count=len(col_indices))
        return col_indices - np.maximum.accumulate(col_indices * is_reset, axis=1)


class CapacityTree:
    """Segment tree that indexes open rows by remaining capacity.

    Leaves correspond to capacities, and each node stores the maximum remaining capacity of any row in its subtree.
    """

    def __init__(self, max_capacity: int):
        self.n_leaves = 1 << max_capacity.bit_length()
        self.largest = [0] * (2 * self.n_leaves)
        self.rows = [[] for _ in range(max_capacity + 1)]

    def put(self, row: int, capacity: int) -> None:
        """Insert a row with the given remaining capacity."""
        self.rows[capacity].append(row)
        self._refresh(capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fitting row for a positive `size` and return it with its capacity, or None if no row fits."""
        if self.largest[1] < size:
            return None
        node = 1
        while node < self.n_leaves:
            node = 2 * node + (self.largest[2 * node] < size)
        capacity = node - self.n_leaves
        row = self.rows[capacity].pop()
        self._refresh(capacity)
        return row, capacity

    def _refresh(self, capacity: int) -> None:
        node = self.n_leaves + capacity
        value = capacity if self.rows[capacity] else 0
        while node and self.largest[node] != value:
            self.largest[node] = value
            node, value = node // 2, max(value, self.largest[node ^ 1])


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's assigned row and start offset. Items of equal size are placed in input order."""
    tree, n_rows = CapacityTree(capacity), 0
    rows, starts = np.empty((2, len(sizes)), np.int32)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        row, remaining = tree.take(size) or (n_rows, capacity)
        rows[item], starts[item], n_rows = (
            row,
            capacity - remaining,
            max(n_rows, row + 1),
        )
        tree.put(row, remaining - size)
    return rows, starts


def write_token_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    sequence_length: int = 2048,
    shard_tokens: int = 8 << 20,
) -> DataFrame:
    """Tokenize and pack each document's `text`, publish `shards` and `index` under `path`, and return the index.

    The index has one row per document piece: `doc_id`, zero-based `piece` out of `n_pieces`, `shard`, `row`, `start`,
    `n_tokens`, and the CRC-32 of the stored IDs. Concatenating the pieces gives the document's tokens plus one EOS
    token, which is also used for padding. A shard is flushed when it reaches `shard_tokens` or its partition ends.

    Null or empty text yields only the EOS token. Rows with null or duplicate IDs are packed like any other, and extra
    columns are ignored. Empty input produces an empty index.

    Each task attempt writes to its own staging directory, and only shards from the attempt Spark accepts are committed
    to `shards`, in one directory per partition. Listing the files yields each document once, even after failures.
    """
    spark = docs.sparkSession
    with folders.publishing(spark, path) as staging_dir, folders.workbench(
        spark, path
    ) as attempts:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokenizer = vocabulary.tokenizer()
            task = TaskContext.get()
            for shard_number, encoded in enumerate(
                _encode_shards(batches, tokenizer, shard_tokens)
            ):
                shard, index = _pack_shard(encoded, tokenizer, sequence_length)
                name = _write_shard(
                    shard,
                    f"{attempts}/{task.partitionId():06d}/{task.taskAttemptId()}",
                    shard_number,
                )
                index = index.add_column(
                    3,
                    "shard",
                    pa.repeat(f"{task.partitionId():06d}/{name}", len(index)),
                )
                yield index.append_column(
                    "attempt", pa.repeat(task.taskAttemptId(), len(index))
                )

        texts = docs.select(
            docs["doc_id"].cast("long"), sanitize_text("text").alias("text")
        )
        pieces = materialize_to_parquet(
            texts.mapInArrow(write_partition, f"{INDEX_SCHEMA}, attempt long")
        )
        accepted = (
            pieces.select("shard", "attempt")
            .distinct()
            .repartition(spark.sparkContext.defaultParallelism)
        )
        commits = accepted.mapInArrow(
            partial(_commit_shards, attempts, posixpath.join(staging_dir, "shards")),
            accepted.schema,
        )
        commits.write.format("noop").mode("append").save()
        pieces.drop("attempt").write.parquet(posixpath.join(staging_dir, "index"))
    return spark.read.schema(INDEX_SCHEMA).parquet(posixpath.join(path, "index"))


def read_shard(path: str, name: str) -> Shard:
    """Read the shard listed as `name` in the index under `path`. Does not require a Spark session."""
    fs, stem = folders.arrow_location(posixpath.join(path, "shards", name))

    def read_field(field: str) -> np.ndarray:
        with fs.open_input_stream(f"{stem}.{field}.npy") as file:
            return np.load(io.BytesIO(file.read()))

    return Shard(*map(read_field, Shard._fields))


def _encode_shards(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and yield one batch of `doc_id` and `ids` per shard."""
    buffer, n_tokens = [], 0
    n_bytes = min(ENCODE_BATCH_BYTES, shard_tokens)
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], n_bytes)
    ):
        ids = tokenizer.encode(docs["text"])
        buffer.append(
            pa.record_batch(
                {"doc_id": pa.array(docs["doc_id"].to_pylist(), pa.int64()), "ids": ids}
            )
        )
        n_tokens += len(ids.values) + len(ids)
        if n_tokens >= shard_tokens:
            shard_batch = pa.concat_batches(buffer)
            buffer = []
            n_tokens = 0
            yield shard_batch
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_shard(
    docs: pa.RecordBatch, tokenizer: Tokenizer, seq_len: int
) -> tuple[Shard, pa.RecordBatch]:
    ids = docs["ids"].values.to_numpy()
    doc_offsets = docs["ids"].offsets.to_numpy().astype(np.int64)
    doc_sizes = np.diff(doc_offsets) + 1
    n_pieces = -(-doc_sizes // seq_len)
    doc_idx = parent_indices(n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    sizes = np.minimum(doc_sizes[doc_idx] - piece_idx * seq_len, seq_len)
    rows, starts = best_fit_decreasing(sizes, seq_len)

    # Prefill the matrix with EOS tokens so each document's trailing EOS does not need to be copied.
    matrix = np.full(
        (rows.max() + 1, seq_len),
        tokenizer.end_id,
        "<u2" if tokenizer.n_ids <= 1 << 16 else "<u4",
    )
    src_starts = doc_offsets[doc_idx] + piece_idx * seq_len
    checksums = []
    src_ends = np.minimum(src_starts + sizes, doc_offsets[doc_idx + 1])
    for row, start, size, src_start, src_end in zip(
        rows, starts, sizes, src_starts, src_ends
    ):
        matrix[row, start : start + src_end - src_start] = ids[src_start:src_end]
        checksums.append(zlib.crc32(matrix[row, start : start + size]))

    lengths = np.bincount(rows, sizes).astype(np.int32)
    is_reset = np.zeros(matrix.shape, bool)
    is_reset[rows, starts] = is_reset[lengths < seq_len, lengths[lengths < seq_len]] = (
        True
    )
    cu_seqlens = offsets(np.diff(np.flatnonzero(is_reset), append=matrix.size)).astype(
        np.int32
    )

    columns = {
        "piece": piece_idx,
        "n_pieces": n_pieces[doc_idx],
        "row": rows,
        "start": starts,
        "n_tokens": sizes,
    }
    columns = {name: values.astype(np.int32) for name, values in columns.items()}
    index = pa.record_batch(
        {"doc_id": docs["doc_id"].take(doc_idx), **columns, "ids_crc32": checksums}
    )
    return Shard(matrix, lengths, cu_seqlens, np.packbits(is_reset, axis=1)), index


def _write_shard(shard: Shard, folder: str, shard_number: int) -> str:
    """Write a shard's files and return their common base name: the shard number and a content hash."""
    digest = hashlib.sha256(shard.input_ids)
    digest.update(shard.cu_seqlens)
    name = f"{shard_number:04d}-{digest.hexdigest()[:16]}"
    fs, folder = folders.arrow_location(folder)
    fs.create_dir(folder)
    for field, values in shard._asdict().items():
        with fs.open_output_stream(f"{folder}/{name}.{field}.npy") as file:
            np.save(file, values)
    return name


def _commit_shards(
    attempts: str, shards: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move each `shard` from its `attempt` directory to its final location. Retries skip files already moved."""
    (fs, attempts), (_, shards) = map(folders.arrow_location, (attempts, shards))
    for batch in batches:
        for shard, attempt in zip(
            batch["shard"].to_pylist(), batch["attempt"].to_pylist()
        ):
            partition, name = posixpath.split(shard)
            fs.create_dir(f"{shards}/{partition}")
            for filename in (f"{name}.{field}.npy" for field in Shard._fields):
                if not fs.get_file_info(
                    target := f"{shards}/{partition}/{filename}"
                ).is_file:
                    fs.move(f"{attempts}/{partition}/{attempt}/{filename}", target)
        yield batch
