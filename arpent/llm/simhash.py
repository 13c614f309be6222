"""Near-duplicate detection with SimHash (Charikar 2002): texts with similar shingles get similar fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    lpad,
    struct,
    translate,
)

from arpent.functions.columns import ColumnOrName
from arpent.llm.batches import map_texts
from arpent.llm.bk_trees import SHARD_SIZE, find_hamming_links
from arpent.llm.rows import document_key, unique_column_name
from arpent.operators.graphs import connected_components
from arpent.operators.joins import join_groups
from arpent.scratch import materialize_to_parquet

SHINGLE_WORDS, MAX_DISTANCE, SEED = 3, 3, 42
SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a full text's 64-bit SimHash as a long: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and a shingle's words are joined by spaces. Repeated shingles count each time. A text
    with too few words forms a single shingle. A text that is null or has no words has fingerprint 0.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), text, "long")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's `doc_id` and hex `fingerprint`, with its group's `component_id` and `group_size`.

    Groups are the connected components formed by linking fingerprints within Hamming distance `max_distance`.
    `component_id` is the group's smallest id, and is null only if all its ids are. Texts without words are duplicates
    of each other. Duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    grouped = _group(docs, shingle_words, max_distance, shard_size)
    fingerprint = lpad(
        translate(F.hex("fingerprint"), "ABCDEF", "abcdef"), 16, "0"
    ).alias("fingerprint")
    return grouped.select(
        "key.doc_id",
        fingerprint,
        col("first.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `group_near_duplicates`, preserving all columns.

    Ties on id are broken by text hash. If both are equal, an arbitrary row is kept.
    """
    duplicates = materialize_to_parquet(
        _group(docs, shingle_words, max_distance, SHARD_SIZE).filter("group_size > 1")
    )
    key_col = unique_column_name(docs, "_key")
    keys_to_drop = (
        duplicates.filter("key != first").select(col("key").alias(key_col)).distinct()
    )
    keyed = docs.withColumn(key_col, document_key())
    # Deduplicate before the join: duplicate rows collapse map-side instead of creating a hot key.
    keyed = (
        keyed
        if duplicates.groupBy("key").count().filter("count > 1").isEmpty()
        else keyed.dropDuplicates([key_col])
    )
    return keyed.join(materialize_to_parquet(keys_to_drop), key_col, "left_anti").drop(
        key_col
    )


def _group(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its group's representative key (`first`) and `group_size`.

    Fingerprints are deduplicated before the search. Large groups are salted when joining the representative key back
    to their members.
    """
    rows = materialize_to_parquet(
        docs.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(isnull("key.doc_id").alias("is_unnamed"), "key")
    fingerprints = materialize_to_parquet(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), count("*").alias("n_rows")
        )
    )

    edges = find_hamming_links(
        fingerprints.select(col("fingerprint").alias("value")), max_distance, shard_size
    )
    members = fingerprints.join(
        connected_components(edges).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    members = members.filter("component IS NOT NULL OR n_rows > 1")
    members = materialize_to_parquet(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    groups = members.groupBy("component").agg(
        F.min("rank")["key"].alias("first"), F.sum("n_rows").alias("group_size")
    )
    members = join_groups(
        members, materialize_to_parquet(groups), ["component"], "group_size"
    )
    members = materialize_to_parquet(
        members.select("fingerprint", "n_rows", "first", "group_size")
    )

    singleton_defaults = {
        "first": coalesce("first", "key"),
        "group_size": coalesce("group_size", lit(1)),
    }
    return (
        join_groups(rows, members, ["fingerprint"], "n_rows", "left")
        .withColumns(singleton_defaults)
        .drop("n_rows")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for index, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            n_shingles += len(batch)
        fingerprint_bits[index] = 2 * bit_counts > n_shingles
    return pa.array(np.packbits(fingerprint_bits).view("<i8"))
