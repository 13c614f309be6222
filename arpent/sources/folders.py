"""Path utilities for any Spark-supported file system, and staged publishing of outputs.

An output is written to a sibling staging directory and renamed into place once complete. A file overwrites its
previous version. An existing directory is never deleted; it is moved to `_retired` to allow a rollback.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from arpent import __version__
from arpent.sources import web

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and host, so that Spark and Python tasks resolve it to the same location."""
    fs, location = hadoop_location(spark, path)
    return fs.makeQualified(location).toString()


def hadoop_location(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path."""
    location = getattr(spark._jvm, _HADOOP_PATH)(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def arrow_location(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified path. Python tasks can only access files through Arrow."""
    return arrow_fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, location = hadoop_location(spark, path)
    return fs.exists(location)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, location = hadoop_location(spark, path)
    return fs.isDirectory(location)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    fs, location = hadoop_location(spark, folder)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(location)]
        if fs.exists(location)
        else []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory tree in bytes."""
    fs, location = hadoop_location(spark, path)
    return fs.getContentSummary(location).getLength()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the names, sizes and modification times of all files at or under the paths."""
    metadata = [
        (
            web.fetch_size_and_version(path)
            if web.is_url(path)
            else _list_files(spark, path)
        )
        for path in paths
    ]
    return hashlib.sha256(repr((paths, metadata)).encode()).hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, location = arrow_location(qualify_path(spark, path))
    with fs.open_input_stream(location) as file:
        return file.read().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in place, without staging."""
    fs, location = arrow_location(qualify_path(spark, path))
    fs.create_dir(posixpath.dirname(location))
    with fs.open_output_stream(location) as file:
        file.write(text.encode())


def can_concatenate(spark: SparkSession, folder: str) -> bool:
    """Return whether the file system supports native file concatenation."""
    fs, location = hadoop_location(spark, folder)
    return fs.hasPathCapability(location, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, empty_file: str, *others: str) -> None:
    """Concatenate files from the same directory into `empty_file` using the file system's native concat."""
    fs, target = hadoop_location(spark, empty_file)
    sources = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, _HADOOP_PATH), len(others)
    )
    for i, source in enumerate(others):
        sources[i] = hadoop_location(spark, source)[1]
    fs.concat(target, sources)


def sidecar_path(path: str, area: str) -> str:
    """Return the path for an output's sidecar data, e.g. `a/_quarantine/b` for the quarantined records of `a/b`."""
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, area, name)


def new_trash_path(path: str) -> str:
    """Return a unique path under `_retired` for data removed from an output."""
    return sidecar_path(
        path, f"_retired/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )


@contextmanager
def workbench(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a unique staging directory path on the same file system as `target`, and delete it recursively on exit."""
    staging_dir = posixpath.join(
        posixpath.dirname(qualify_path(spark, target)), f"_staging-{uuid.uuid4().hex}"
    )
    fs, location = hadoop_location(spark, staging_dir)
    try:
        yield staging_dir
    finally:
        fs.delete(location, True)


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path for a file or directory, and rename it to `target` if the block succeeds."""
    with workbench(spark, target) as staging_dir:
        staging_path = posixpath.join(staging_dir, "draft")
        yield staging_path
        # Overwrite a file atomically where the file system supports it, so that readers never find it missing.
        if is_folder(spark, target) or not _rename(spark, staging_path, target):
            if not (
                _rename(spark, target, new_trash_path(target))
                and _rename(spark, staging_path, target)
            ):
                raise OSError(f"Could not publish {target}")


def build_if_stale(
    spark: SparkSession,
    target: str,
    inputs: Sequence[str],
    publish: Callable[[str], object],
) -> None:
    """Publish `target`, unless it exists and its `_built` marker matches the package version and input fingerprint."""
    marker_path = sidecar_path(target, "_built")
    expected = f"{__version__} {fingerprint(spark, *inputs)}"
    if not (
        exists(spark, target)
        and exists(spark, marker_path)
        and read_text(spark, marker_path) == expected
    ):
        write_text(spark, marker_path, "unfinished")
        publish(target)
        write_text(spark, marker_path, expected)


def _list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    fs, root = arrow_location(qualify_path(spark, path))
    entries = fs.get_file_info(
        arrow_fs.FileSelector(root, recursive=True)
        if is_folder(spark, path)
        else [root]
    )
    return sorted(
        (entry.path, entry.size, entry.mtime_ns) for entry in entries if entry.is_file
    )


def _rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, destination = hadoop_location(spark, qualify_path(spark, target))
    return fs.mkdirs(destination.getParent()) and fs.rename(
        hadoop_location(spark, source)[1], destination
    )
