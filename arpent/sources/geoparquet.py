"""Read and write GeoParquet 1.1 with a layout optimized for remote reads.

Rows are sorted along a Hilbert curve, so each row group covers a compact area and clients can prune row groups using
the `bbox` column statistics. Spark's writer cannot add file metadata and sizes row groups in bytes, so tasks write the
files with Arrow. The `_files.json` manifest lists the files for clients that cannot list a directory.
"""

import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    lit,
    regexp_extract,
    shiftleft,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from arpent.functions.positions import hilbert_index, bbox_center
from arpent.sources import folders, web

MANIFEST_FILE = "_files.json"
ROWS_PER_FILE = 250_000
# Geometries wider than this sort last, because a single outlier vertex would inflate the row group's bounding box.
WIDE_EXTENT_METRES = 5_000


def _with_epsg_id(code: int, **members: object) -> dict:
    return {**members, "id": {"authority": "EPSG", "code": code}}


def _coordinate_system(subtype: str, unit: str, *axes: tuple[str, str, str]) -> dict:
    keys = "name", "abbreviation", "direction"
    return {
        "subtype": subtype,
        "axis": [dict(zip(keys, axis), unit=unit) for axis in axes],
    }


# PROJJSON definition of the Lambert-93 CRS, with EPSG codes.
LAMBERT_93 = _with_epsg_id(
    2154,
    type="ProjectedCRS",
    name="RGF93 v1 / Lambert-93",
    base_crs=_with_epsg_id(
        4171,
        name="RGF93 v1",
        datum={
            "type": "GeodeticReferenceFrame",
            "name": "Reseau Geodesique Francais 1993 v1",
            "ellipsoid": {
                "name": "GRS 1980",
                "semi_major_axis": 6378137,
                "inverse_flattening": 298.257222101,
            },
        },
        coordinate_system=_coordinate_system(
            "ellipsoidal",
            "degree",
            ("Geodetic latitude", "Lat", "north"),
            ("Geodetic longitude", "Lon", "east"),
        ),
    ),
    conversion={
        "name": "Lambert-93",
        "method": _with_epsg_id(9802, name="Lambert Conic Conformal (2SP)"),
        "parameters": [
            _with_epsg_id(
                8821, name="Latitude of false origin", value=46.5, unit="degree"
            ),
            _with_epsg_id(
                8822, name="Longitude of false origin", value=3, unit="degree"
            ),
            _with_epsg_id(
                8823, name="Latitude of 1st standard parallel", value=49, unit="degree"
            ),
            _with_epsg_id(
                8824, name="Latitude of 2nd standard parallel", value=44, unit="degree"
            ),
            _with_epsg_id(
                8826, name="Easting at false origin", value=700000, unit="metre"
            ),
            _with_epsg_id(
                8827, name="Northing at false origin", value=6600000, unit="metre"
            ),
        ],
    },
    coordinate_system=_coordinate_system(
        "Cartesian", "metre", ("Easting", "X", "east"), ("Northing", "Y", "north")
    ),
)
GEO_METADATA = {
    "version": "1.1.0",
    "primary_column": "geom",
    "columns": {
        "geom": {
            "encoding": "WKB",
            "geometry_types": [],
            "crs": LAMBERT_93,
            "covering": {
                "bbox": {
                    bound: ["bbox", bound] for bound in ("xmin", "ymin", "xmax", "ymax")
                }
            },
        }
    },
}


def write_geoparquet(df: DataFrame, id_col: str, folder: str, group_rows: int) -> None:
    """Publish `df` as GeoParquet with at most `group_rows` rows per row group.

    `df` should be materialized and must have a `geom` column and its exact `bbox`.
    """
    spark = df.sparkSession
    n_rows = df.count()
    bbox = col("bbox")
    n_files = max(n_rows // ROWS_PER_FILE + 1, spark.sparkContext.defaultParallelism)
    n_files = min(n_files, n_rows // (2 * group_rows) + 1)
    is_wide = (
        greatest(bbox.xmax - bbox.xmin, bbox.ymax - bbox.ymin) > WIDE_EXTENT_METRES
    )
    keyed_df = df.withColumn(
        "_place", struct(is_wide, hilbert_index(*bbox_center(bbox)), id_col)
    )
    sorted_df = (
        keyed_df.repartitionByRange(n_files, "_place")
        .sortWithinPartitions("_place")
        .drop("_place")
    )
    with folders.publishing(spark, folder) as staging_path, folders.workbench(
        spark, folder
    ) as bench:
        written = sorted_df.mapInArrow(
            partial(_write_file, staging_path, bench, group_rows), "file string"
        ).collect()
        files = [file for (file,) in written] or [
            _write_parquet_file(
                staging_path, bench, 0, to_arrow_schema(sorted_df.schema), []
            )
        ]
        folders.write_text(
            spark, posixpath.join(staging_path, MANIFEST_FILE), json.dumps(files)
        )


def read_geoparquet(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read a published dataset from a path or URL, fetching only the given columns."""
    if not web.is_url(folder):
        return spark.read.parquet(folder).select(*columns)
    files = json.loads(web.read_bytes(posixpath.join(folder, MANIFEST_FILE)))
    return web.read_parquet(
        spark, [posixpath.join(folder, file) for file in files], columns
    ).select(*columns)


def row_group_id(group_rows: int) -> Column:
    """Return a row group ID that is unique within a dataset. The dataset must be read from a path, not a URL."""
    file_index = regexp_extract("_metadata.file_name", r"\d+", 0).cast("long")
    return shiftleft(file_index, 32) + call_function(
        "div", col("_metadata.row_index"), lit(group_rows)
    )


def _write_file(
    folder: str, bench: str, group_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    row_groups = _split_into_row_groups(batches, group_rows)
    if (first := next(row_groups, None)) is not None:
        name = _write_parquet_file(
            folder,
            bench,
            TaskContext.get().partitionId(),
            first.schema,
            chain([first], row_groups),
        )
        yield pa.record_batch({"file": [name]})


def _split_into_row_groups(
    batches: Iterator[pa.RecordBatch], group_rows: int
) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        n_ready = len(table) - len(table) % group_rows
        yield from (
            table.slice(start, group_rows) for start in range(0, n_ready, group_rows)
        )
        buffered = [chunk for chunk in table[n_ready:].to_batches() if len(chunk)]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _write_parquet_file(
    folder: str,
    bench: str,
    partition_id: int,
    schema: pa.Schema,
    row_groups: Iterable[pa.Table],
) -> str:
    """Write a Parquet file to the staging directory `bench`, move it to `folder` once complete, and return its name.

    Task retries are safe because every attempt writes the same rows.
    """
    (fs, root), (_, staging_root) = folders.arrow_location(
        folder
    ), folders.arrow_location(bench)
    fs.create_dir(root)
    fs.create_dir(staging_root)
    temp_path = f"{staging_root}/{uuid.uuid4().hex}"
    name = f"part-{partition_id:06d}.parquet"
    schema = schema.with_metadata({"geo": json.dumps(GEO_METADATA)})
    with pq.ParquetWriter(temp_path, schema, fs, compression="zstd") as writer:
        for row_group in row_groups:
            writer.write_table(row_group, row_group_size=len(row_group))
    fs.move(temp_path, f"{root}/{name}")
    return name
