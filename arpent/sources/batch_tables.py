"""Parquet tables partitioned by batch ID, for incremental and streaming jobs.

Each batch is an immutable directory that is committed atomically. Writing an existing batch ID is a no-op, which makes
job restarts and micro-batch replays idempotent. Concurrent writers are not supported.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import LongType, StructField, StructType

from arpent.operators.key_ranges import SMALL_PAGE_OPTIONS, key_range_filter
from arpent.operators.ranking import last_per_key
from arpent.scratch import checkpoint
from arpent.sources import folders
from arpent.sources.tables import from_records, write_table

INITIAL_LOAD_BATCH = -(2**63)

# Major compaction: write a new snapshot once the changes reach this many batches and this fraction of the snapshot size.
COMPACT_AFTER_BATCHES = 16
COMPACT_AFTER_SHARE = 0.25
# Minor compaction: between snapshots, merge this many batches of one tier into a single batch of the next tier.
COMPACTION_FACTOR = 4


@dataclass(frozen=True)
class BatchTable:
    """An append-only table partitioned by batch ID."""

    spark: SparkSession
    path: str
    schema: StructType

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = folders.list_folder(self.spark, self.path)
        return sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )

    def next_batch(self) -> int:
        """Return the next batch ID."""
        return max(self.batches(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return folders.exists(self.spark, self._folder(batch_id))

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write `df` as a batch, unless that batch already exists."""
        if not self.has(batch_id):
            write_table(
                df.select(*self.schema.names),
                self._folder(batch_id),
                **SMALL_PAGE_OPTIONS,
            )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the `batch` partition column."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        paths = [
            self._folder(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return from_records(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            folders.size_in_bytes(self.spark, self._folder(batch_id))
            for batch_id in batch_ids
        )

    def _folder(self, batch_id: int) -> str:
        return posixpath.join(self.path, f"batch={batch_id}")


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus change batches numbered from 0.

    The cost of an upsert scales with the rows it changes: it writes only those rows and, since all files are sorted,
    reads only the Parquet pages that may contain their keys. Minor compactions, stored in `folds`, keep the number of
    directories to read logarithmic in the number of batches.

    An incoming row replaces the existing one if its `version` columns are greater, with nulls sorting first. Without
    version columns, it always replaces it. The first column in `keys` must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        version: Sequence[str] = (),
    ):
        self.keys, self.version = list(keys), version
        self.snapshots, self.folds, self.changes = (
            BatchTable(spark, posixpath.join(path, name), schema)
            for name in ("snapshots", "folds", "changes")
        )

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless it already exists."""
        self.snapshots.append(INITIAL_LOAD_BATCH, df.orderBy(*self.keys))

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert `df` as a batch, unless that batch already exists. A new batch ID must exceed all previous ones."""
        if not self.changes.has(batch_id):
            if self.version:
                df = self.newer(checkpoint(last_per_key(df, self.keys, self.version)))
            self.changes.append(batch_id, df.orderBy(*self.keys))
        if self._is_due_for_compaction(batch_id):
            self.compact()
        elif _compaction_span(batch_id) > 1 and not self.folds.has(batch_id):
            _, compacted_ids, change_ids = self._parts(
                before=batch_id + 1, after=batch_id - _compaction_span(batch_id)
            )
            self.folds.append(
                batch_id,
                self._latest(self._versions([], compacted_ids, change_ids)).orderBy(
                    *self.keys
                ),
            )

    def newer(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that have a new key or a higher version than the existing row."""
        key = struct(*self.keys)
        version = struct(*self.version)
        existing_df = self.look_up(df).select(
            key.alias("_key"), version.alias("_version")
        )
        return df.join(
            existing_df,
            (key == col("_key")) & (version <= col("_version")),
            "left_anti",
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state before a given batch. Only the changes are deduplicated by key."""
        snapshot_ids, compacted_ids, change_ids = self._parts(before)
        snapshot_df = self.snapshots.read(snapshot_ids).drop("batch")
        key = struct(*self.keys)
        if not (compacted_ids or change_ids):
            return snapshot_df
        changes_df = self._versions([], compacted_ids, change_ids)
        unchanged_df = snapshot_df.join(
            changes_df.select(key.alias("_key")), key == col("_key"), "left_anti"
        )
        return unchanged_df.unionByName(self._latest(changes_df))

    def look_up(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of `read` whose keys appear in `df`, which should be cheap to recompute."""
        parts = self._parts(before)
        key = struct(*self.keys)
        pruned_df = self._versions(*parts).filter(
            key_range_filter(df, self.keys[0]) if any(parts) else "false"
        )
        return self._latest(
            pruned_df.join(
                df.select(key.alias("_key")).distinct(), key == col("_key"), "left_semi"
            )
        )

    def compact(self) -> None:
        """Compact all changes into a new snapshot, so that reads become a plain scan again."""
        if batch_ids := self.changes.batches():
            self.snapshots.append(batch_ids[-1], self.read().orderBy(*self.keys))

    def _versions(
        self, snapshot_ids: list[int], compacted_ids: list[int], change_ids: list[int]
    ) -> DataFrame:
        parts = (self.snapshots, snapshot_ids), (self.folds, compacted_ids)
        return reduce(
            DataFrame.union,
            (table.read(ids) for table, ids in parts if ids),
            self.changes.read(change_ids),
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return last_per_key(versions_df, self.keys, ["batch"]).drop("batch")

    def _is_due_for_compaction(self, batch_id: int) -> bool:
        snapshot_ids, compacted_ids, change_ids = self._parts()
        if batch_id - max([-1, *snapshot_ids]) < COMPACT_AFTER_BATCHES:
            return False
        changed_bytes = self.folds.size(compacted_ids) + self.changes.size(change_ids)
        return changed_bytes >= COMPACT_AFTER_SHARE * self.snapshots.size(snapshot_ids)

    def _parts(
        self, before: int | None = None, after: int = INITIAL_LOAD_BATCH
    ) -> tuple[list[int], list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and the fewest compacted and change batches covering the rest."""
        snapshot_ids, all_compacted_ids, all_change_ids = (
            [
                batch_id
                for batch_id in table.batches()
                if before is None or batch_id < before
            ]
            for table in (self.snapshots, self.folds, self.changes)
        )
        compacted_ids = []
        change_ids = []
        after = max([after, *snapshot_ids])
        for batch_id in reversed(all_change_ids):
            if batch_id > after and not (
                compacted_ids
                and batch_id > compacted_ids[-1] - _compaction_span(compacted_ids[-1])
            ):
                (compacted_ids if batch_id in all_compacted_ids else change_ids).append(
                    batch_id
                )
        return snapshot_ids[-1:], compacted_ids, change_ids


def _compaction_span(batch_id: int) -> int:
    """Return the number of batches covered by the minor compaction that ends at `batch_id`.

    This is the largest power of `COMPACTION_FACTOR` that divides `batch_id + 1`.
    """
    span = 1
    while (batch_id + 1) % (span * COMPACTION_FACTOR) == 0:
        span *= COMPACTION_FACTOR
    return span
