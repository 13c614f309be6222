"""Indexed archive of published map files, for reading one commune's maps without a full scan.

Each commune's files are stored in a subfolder as `<layer>/<file_id>.geojson`. `index.json` maps communes to subfolders.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from arpent.functions.text import name_slug
from arpent.operators.aggregates import get_distinct_values
from arpent.session import run_concurrently
from arpent.sources import folders
from arpent.sources.documents import NO_WRAPPER, write_documents
from arpent.sources.features import read_features
from arpent.sources.indexes import look_up, write_index

MAX_SLUG_LENGTH = 80


def store_maps(files: DataFrame, folder: str) -> None:
    """Publish the map files unmodified to `folder`, along with the commune index."""
    layer = when(col("layer").rlike(r"\A[a-z]+\z"), col("layer")).otherwise(
        _commune_subfolder("layer")
    )
    file_path = concat_ws(
        "/",
        _commune_subfolder("nom_officiel"),
        layer,
        format_string("%d.geojson", "file_id"),
    )
    documents = files.select(file_path.alias("file"), col("geojson").alias("item"))
    communes = get_distinct_values(files, "nom_officiel")
    with folders.publishing(files.sparkSession, folder) as staging_dir:
        run_concurrently(
            files.sparkSession,
            lambda: write_documents(documents, staging_dir, NO_WRAPPER),
            lambda: write_index(
                communes,
                staging_dir,
                "nom_officiel",
                _commune_subfolder("nom_officiel"),
            ),
        )


def read_commune(
    spark: SparkSession, folder: str, commune_name: str, layer: str
) -> DataFrame:
    """Read one commune's features for a layer, with their `file_id`.

    Unreadable files are skipped. An unknown commune returns no rows.
    """
    subfolder = look_up(spark, folder, commune_name)
    path = f"{folder}/{subfolder}/{layer}"
    features = read_features(
        spark, [path] if subfolder and folders.exists(spark, path) else []
    )
    return features.withColumn(
        "file_id", substring_index("file", ".", 1).cast("long")
    ).drop("file")


def _commune_subfolder(name_col: str) -> Column:
    """Build a subfolder name from a readable slug and a hash suffix that resolves slug collisions."""
    slug = substring(name_slug(name_col), 1, MAX_SLUG_LENGTH)
    return coalesce(
        concat(slug, lit("-"), substring(sha2(name_col, 256), 1, 20)), lit("unnamed")
    )
