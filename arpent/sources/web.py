"""Read Parquet files over HTTP(S), which Spark does not support natively.

Each task fetches one file, or one row group if there is only a single file. Only the requested columns are downloaded.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from http import HTTPStatus
from urllib.request import Request, urlopen

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

TIMEOUT_SECONDS = 120


def is_url(path: str) -> bool:
    """Return whether `path` is an HTTP(S) URL."""
    return path.startswith(("http://", "https://"))


def fetch_size_and_version(url: str) -> tuple[int, str | None]:
    """Return a remote file's size in bytes and its current version (ETag or Last-Modified)."""
    with urlopen(Request(url, method="HEAD"), timeout=TIMEOUT_SECONDS) as response:
        headers = response.headers
    return int(headers["Content-Length"]), headers.get("ETag") or headers.get(
        "Last-Modified"
    )


def read_bytes(url: str) -> bytes:
    """Download a small file into memory."""
    return _RemoteFile(url, fetch_size_and_version(url)[0]).read()


def read_parquet(
    spark: SparkSession, urls: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Read `columns` (all by default) from remote Parquet files that share a schema, ignoring missing columns.

    Downstream filters and projections are not pushed down, so persist the result if several jobs need it.
    """
    first_file = _open_remote_parquet(urls[0])
    schema = pa.schema(
        field
        for field in first_file.schema_arrow
        if columns is None or field.name in columns
    )
    tasks_per_file = max(first_file.num_row_groups, 1) if len(urls) == 1 else 1

    def fetch_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task_id in (
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ):
            file = _open_remote_parquet(urls[task_id // tasks_per_file])
            row_groups = range(
                task_id % tasks_per_file, file.num_row_groups, tasks_per_file
            )
            yield from file.iter_batches(
                row_groups=row_groups, columns=schema.names, use_threads=False
            )

    n_tasks = len(urls) * tasks_per_file
    return spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
        fetch_row_groups, from_arrow_schema(schema)
    )


def _open_remote_parquet(url: str) -> pq.ParquetFile:
    return pq.ParquetFile(_RemoteFile(url, fetch_size_and_version(url)[0]))


class _RemoteFile(io.RawIOBase):
    def __init__(self, url: str, size: int):
        self.url, self.size, self.position = url, size, 0

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self.position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self.position, io.SEEK_END: self.size}[
                whence
            ]
        )
        return self.position

    def read(self, length: int = -1) -> bytes:
        start = self.position
        end = self.size if length < 0 else min(self.position + length, self.size)
        if start >= end:
            return b""
        request = Request(self.url, headers={"Range": f"bytes={start}-{end - 1}"})
        with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            if (
                response.status != HTTPStatus.PARTIAL_CONTENT
                and end - start < self.size
            ):
                raise OSError(f"{self.url} is not served in ranges")
            self.position = end
            return response.read()
