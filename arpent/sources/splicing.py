"""Concatenate byte ranges from several files into one file, copying the data on the executors.

On a mounted file system, each range is written at its offset by a separate task. HDFS does not support random writes
but can concatenate files without moving their blocks, so each task copies its range to a part file and the parts are
then concatenated. On storage that supports neither, a single task copies all of a file's ranges sequentially.
"""

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import SparkSession

from arpent.sources import folders

COPY_BYTES = 8 << 20


class Range(NamedTuple):
    """A byte range of a file, and a suffix to write after it."""

    file: str
    start: int
    end: int
    suffix: bytes


class _CopyTask(NamedTuple):
    """Byte ranges to copy to a new file or, if `offset` is set, into a file shared with other tasks."""

    ranges: Sequence[Range]
    target: str
    offset: int | None = None


def splice(
    spark: SparkSession, folder: str, targets: Mapping[str, Sequence[Range]]
) -> None:
    """Assemble each target file from its byte ranges. All file names are relative to the qualified `folder`."""
    if isinstance(folders.arrow_location(folder)[0], LocalFileSystem):
        _run_copy_tasks(
            spark,
            folder,
            [
                task
                for target, ranges in targets.items()
                for task in _plan_offset_copies(target, ranges)
            ],
        )
    elif folders.can_concatenate(spark, folder):
        tasks_by_target = {
            target: list(_plan_part_file_copies(target, ranges))
            for target, ranges in targets.items()
        }
        _run_copy_tasks(
            spark,
            folder,
            [task for tasks in tasks_by_target.values() for task in tasks],
        )
        for tasks in tasks_by_target.values():
            folders.concatenate(spark, *(f"{folder}/{task.target}" for task in tasks))
    else:
        _run_copy_tasks(
            spark,
            folder,
            [_CopyTask(ranges, target) for target, ranges in targets.items()],
        )


def _plan_offset_copies(target: str, ranges: Sequence[Range]) -> Iterator[_CopyTask]:
    offsets = accumulate(
        (part.end - part.start + len(part.suffix) for part in ranges), initial=0
    )
    return (_CopyTask([part], target, offset) for part, offset in zip(ranges, offsets))


def _plan_part_file_copies(target: str, ranges: Sequence[Range]) -> Iterator[_CopyTask]:
    """Yield a task that creates an empty target, then one part file task per range.

    The target must start empty, because concat appends to it on some file systems and overwrites it on others.
    """
    yield _CopyTask([], target)
    yield from (_CopyTask([part], f"{target}-{i}") for i, part in enumerate(ranges))


def _run_copy_tasks(
    spark: SparkSession, folder: str, copies: Sequence[_CopyTask]
) -> None:
    if copies:
        task_ids_df = spark.range(
            len(copies),
            numPartitions=min(len(copies), spark.sparkContext.defaultParallelism),
        )
        task_ids_df.mapInArrow(
            partial(_copy, folder=folder, copies=copies), "id long"
        ).collect()


def _copy(
    numbers: Iterable[pa.RecordBatch], folder: str, copies: Sequence[_CopyTask]
) -> Iterator[pa.RecordBatch]:
    fs, root = folders.arrow_location(folder)
    for ranges, target, offset in (
        copies[task_id] for batch in numbers for task_id in batch["id"].to_pylist()
    ):
        if offset is None:
            out = fs.open_output_stream(f"{root}/{target}")
        else:
            # Write through (O_DSYNC) so that a network file system does not cache pages the next task also writes to.
            out = open(
                os.open(
                    f"{root}/{target}", os.O_WRONLY | os.O_CREAT | os.O_DSYNC, 0o666
                ),
                "wb",
            )
            out.seek(offset)
        with out:
            for file, start, end, suffix in ranges:
                with fs.open_input_file(f"{root}/{file}") as source:
                    for position in range(start, end, COPY_BYTES):
                        out.write(
                            source.read_at(min(COPY_BYTES, end - position), position)
                        )
                out.write(suffix)
    return iter(())
