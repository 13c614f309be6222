"""Reading and writing Parquet tables."""

import posixpath
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from arpent.session import run_concurrently
from arpent.sources import folders, web
from arpent.sources.schemas import TABLE_SCHEMAS

# Spark's minimum input split size, and a much smaller one that pays off for expensive per-row work.
SPLIT_BYTES = 4 << 20
COSTLY_SPLIT_BYTES = 128 << 10


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name` under `data_dir`."""
    return posixpath.join(data_dir, f"{name}.parquet")


def load(
    spark: SparkSession, data_dir: str, name: str, *columns: str, spread: bool = False
) -> DataFrame:
    """Load `columns` of an input table (all by default) and validate them against the declared schema.

    Spark prunes columns automatically for files, but for URLs every requested column is downloaded.
    See `read_table` for `spread`.
    """
    schema = (
        StructType([TABLE_SCHEMAS[name][column] for column in dict.fromkeys(columns)])
        if columns
        else TABLE_SCHEMAS[name]
    )
    return read_table(spark, table_path(data_dir, name), schema, spread)


def read_table(
    spark: SparkSession, path: str, schema: StructType, spread: bool = False
) -> DataFrame:
    """Read the columns in `schema` from a Parquet table.

    Set `spread` before expensive per-row work to repartition a table that is too small or has too few row groups to
    use all cores. Other tables are not shuffled.
    """
    df = scan_layer(spark, path, schema)
    return (
        _repartition_if_needed(df, folders.size_in_bytes(spark, path))
        if spread and not web.is_url(path)
        else df
    )


def load_layers(
    spark: SparkSession, data_dir: str, *columns: str, spread: bool = False
) -> dict[str, DataFrame]:
    """Load both polygon layers, keyed by table name."""
    return {
        name: load(spark, data_dir, name, *columns, spread=spread)
        for name in ("parcels", "land_cover")
    }


def load_crops(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Load the parcels (the crop code plus `columns`, or all columns by default) and the crop dictionary."""
    columns = columns and ("code_cultu", *columns)
    return load(spark, data_dir, "parcels", *columns), load(
        spark, data_dir, "crop_dictionary"
    )


def scan_layer(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file, directory or URL. If `schema` is given, validate and select its columns.

    Without validation, Spark would read a missing column as all nulls.
    """
    if web.is_url(path):
        df = web.read_parquet(spark, [path], schema and schema.names)
        mismatches = _schema_mismatches(schema or df.schema, df.schema)
    elif schema is None:
        return spark.read.parquet(path)
    else:
        df = spark.read.schema(schema).parquet(path)
        mismatches = (
            []
            if _footer_matches_schema(df)
            else _schema_mismatches(schema, spark.read.parquet(path).schema)
        )
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")
    return df


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame of known size from in-memory records. Missing fields are null and extra fields are ignored."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def register_records(
    spark: SparkSession, name: str, records: Iterable[Mapping], schema: StructType
) -> None:
    """Register in-memory records as a temporary view."""
    from_records(spark, records, schema).createOrReplaceTempView(name)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Atomically publish `df` as a Parquet table at `path` and return the stored table."""
    with folders.publishing(df.sparkSession, path) as staging_path:
        df.write.options(**options).partitionBy(*partition_by).parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine(
    rejected_df: DataFrame, output_path: str, publish_output: Callable[[], object]
) -> None:
    """Publish an output and write its rejected rows to the sidecar table `_quarantine/<output>`.

    Both are written concurrently, but the quarantine is committed last so that it never describes a failed output.
    """
    spark = rejected_df.sparkSession
    with folders.publishing(
        spark, folders.sidecar_path(output_path, "_quarantine")
    ) as staging_path:
        run_concurrently(
            spark, publish_output, lambda: rejected_df.write.parquet(staging_path)
        )


def _repartition_if_needed(df: DataFrame, size_bytes: int) -> DataFrame:
    target_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // COSTLY_SPLIT_BYTES,
    )
    files = df.inputFiles()
    footer = _read_first_footer(df)
    n_row_groups = len(files) * (footer.metadata.num_row_groups if footer else 1)
    n_tasks = max(len(files), min(n_row_groups, size_bytes // SPLIT_BYTES))
    return (
        df.repartition(target_partitions, df.columns[0])
        if n_tasks < target_partitions
        else df
    )


def _read_first_footer(df: DataFrame) -> pq.ParquetFile | None:
    """Read the first input file's footer without triggering a Spark job. Return None if Arrow cannot read it."""
    with suppress(IndexError, OSError, pa.ArrowException):
        fs, file_path = folders.arrow_location(unquote(df.inputFiles()[0]))
        return pq.ParquetFile(file_path, filesystem=fs)
    return None


def _footer_matches_schema(df: DataFrame) -> bool:
    """Check the first file's footer against `df.schema`. Unlike Spark, Arrow recognizes Parquet's GEOMETRY type."""
    footer = _read_first_footer(df)
    with suppress(TypeError):
        return footer is not None and not _schema_mismatches(
            df.schema, from_arrow_schema(footer.schema_arrow)
        )
    return False


def _schema_mismatches(expected: StructType, actual: StructType) -> list[str]:
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    return [
        f"column {field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
