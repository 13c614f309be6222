"""Parallel reads and writes of JSON documents with fixed file names.

Spark's writers generate their own file names, but a website needs `lens.geojson` to be a single file. Here each task
writes the documents in its partition. A document that spans partitions, such as the map of a very large commune, is
written as part files that are merged afterwards. Items are written one per line, so reads can also run in parallel.
"""

import posixpath
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import btrim, col, lit

from arpent.functions.geojson import COLLECTION_HEAD, COLLECTION_TAIL
from arpent.sources import folders
from arpent.sources.splicing import Range, splice


class DocumentWrapper(NamedTuple):
    """The ASCII header and footer that enclose a document's items."""

    head: str
    tail: str


SEPARATOR = ",\n"
JSON_ARRAY = DocumentWrapper("[\n", "\n]\n")
JSON_OBJECT = DocumentWrapper("{\n", "\n}\n")
FEATURE_COLLECTION = DocumentWrapper(f"{COLLECTION_HEAD}\n", f"\n{COLLECTION_TAIL}\n")
NO_WRAPPER = DocumentWrapper("", "")


def write_documents(
    df: DataFrame, folder: str, frame: DocumentWrapper, name: str | None = None
) -> None:
    """Write each row's `item` to the document named by its `file` column, replacing each document atomically.

    A document's rows must be contiguous, as they are after `orderBy`, which also spreads a large document across
    partitions. A single null item produces an empty document. If `name` is given, all rows go to that document, which
    is written even if `df` is empty. Task retries are safe.
    """
    spark = df.sparkSession
    folder = folders.qualify_path(spark, folder)
    df = df.select(lit(name).alias("file") if name else "file", "item")
    with folders.workbench(spark, folder) as bench:
        write_partition = partial(
            _write_partition, folder=folder, bench=bench, frame=frame
        )
        parts_by_file = defaultdict(list)
        # Each task returns at most two part files.
        for part in sorted(
            df.mapInArrow(
                write_partition, "task long, file string, piece string, size long"
            ).collect()
        ):
            parts_by_file[part.file].append(part)
        staged_files = _merge_part_files(spark, parts_by_file, bench, frame)
        if name and not staged_files:
            folders.write_text(spark, f"{bench}/empty", frame.head + frame.tail)
            staged_files[name] = "empty"
        _commit_files(staged_files, bench, folder)


def write_document(df: DataFrame, path: str, frame: DocumentWrapper) -> None:
    """Publish the `item` column as a single document at `path`, preserving row order."""
    with folders.publishing(df.sparkSession, path) as staging_path:
        write_documents(
            df, posixpath.dirname(staging_path), frame, posixpath.basename(staging_path)
        )


def read_items(
    spark: SparkSession,
    path: str | list[str],
    frame: DocumentWrapper,
    pattern: str = "*",
) -> DataFrame:
    """Read documents written by this module as (`file`, `item`) rows, filtering file names by the glob `pattern`."""
    lines_df = spark.read.text(path, pathGlobFilter=pattern, recursiveFileLookup=True)
    return lines_df.filter(
        ~col("value").isin("", frame.head.strip(), frame.tail.strip())
    ).select(
        col("_metadata.file_path").alias("file"), btrim("value", lit(",")).alias("item")
    )


def retire_documents(files_df: DataFrame, folder: str) -> None:
    """Move the documents listed in the `file` column from `folder` to the trash, skipping missing files."""
    folder = folders.qualify_path(files_df.sparkSession, folder)
    trash_path = folders.new_trash_path(folder)

    def move_to_trash(batches):
        (fs, root), (_, trash_root) = folders.arrow_location(
            folder
        ), folders.arrow_location(trash_path)
        for batch in batches:
            for file in batch["file"].to_pylist():
                if fs.get_file_info(f"{root}/{file}").is_file:
                    _move_file(fs, f"{root}/{file}", f"{trash_root}/{file}")
        return iter(())

    files_df.select("file").mapInArrow(move_to_trash, "file string").collect()


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, bench: str, frame: DocumentWrapper
):
    """Write one partition's documents. The first and last may span partitions, so they stay staged as part files."""
    (fs, root), (_, staging_root) = folders.arrow_location(
        folder
    ), folders.arrow_location(bench)
    fs.create_dir(staging_root)
    parts = []
    for file, runs in groupby(_concat_items_by_file(batches), key=itemgetter(0)):
        part_id = uuid.uuid4().hex
        with fs.open_output_stream(f"{staging_root}/{part_id}") as out:
            out.write(frame.head.encode())
            for i, chunk in enumerate(chunk for _, chunk in runs if chunk.size):
                out.write(SEPARATOR.encode() if i else b"")
                out.write(chunk)
            out.write(frame.tail.encode())
            parts.append(
                {
                    "task": TaskContext.get().partitionId(),
                    "file": file,
                    "piece": part_id,
                    "size": out.tell(),
                }
            )
        if len(parts) == 3:
            completed = parts.pop(1)
            _move_file(
                fs,
                f"{staging_root}/{completed['piece']}",
                f"{root}/{completed['file']}",
            )
    if parts:
        yield pa.RecordBatch.from_pylist(parts)


def _concat_items_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the file name and concatenated items for each run of consecutive rows with the same `file`."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        for file, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            items = batch["item"][start:end].drop_null()
            joined = pc.binary_join(
                pa.ListArray.from_arrays([0, len(items)], items),
                pa.scalar(SEPARATOR, items.type),
            )
            yield file, joined[0].as_buffer()


def _merge_part_files(
    spark: SparkSession,
    pieces: Mapping[str, list[Row]],
    bench: str,
    frame: DocumentWrapper,
) -> dict[str, str]:
    """Merge each document's part files and return a mapping of document name to staged file name."""
    staged_files, ranges_by_target = {}, {}
    for file, parts in pieces.items():
        staged_files[file] = (
            parts[0].piece if len(parts) == 1 else f"{parts[0].piece}-joined"
        )
        if len(parts) > 1:
            # Every part file has its own header and footer; keep only the first header and the last footer.
            starts = [0] + [len(frame.head)] * (len(parts) - 1)
            suffixes = [SEPARATOR] * (len(parts) - 1) + [frame.tail]
            ranges_by_target[staged_files[file]] = [
                Range(part.piece, start, part.size - len(frame.tail), suffix.encode())
                for part, start, suffix in zip(parts, starts, suffixes)
            ]
    splice(spark, bench, ranges_by_target)
    return staged_files


def _commit_files(staged_files: Mapping[str, str], bench: str, folder: str) -> None:
    (fs, root), (_, staging_root) = folders.arrow_location(
        folder
    ), folders.arrow_location(bench)
    fs.create_dir(root)
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda file: _move_file(
                    fs, f"{staging_root}/{staged_files[file]}", f"{root}/{file}"
                ),
                staged_files,
            )
        )


def _move_file(fs: FileSystem, source: str, target: str) -> None:
    fs.create_dir(posixpath.dirname(target))
    fs.move(source, target)
