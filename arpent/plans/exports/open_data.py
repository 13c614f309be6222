"""Export a layer at full resolution as GeoParquet files that can be queried in place."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from arpent.functions.outlines import measure_geometry, get_parse_error
from arpent.functions.positions import BBOX_FIELDS
from arpent.plans.vocabulary import LayerColumns
from arpent.scratch import materialize_to_parquet
from arpent.sources.geoparquet import row_group_id, read_geoparquet, write_geoparquet
from arpent.sources.tables import quarantine


def export_geoparquet(
    layer: DataFrame, columns: LayerColumns, folder: str, group_rows: int
) -> DataFrame:
    """Write GeoParquet with exact bounding boxes, quarantine unparseable geometries, and return the rows read back."""
    validated = materialize_to_parquet(
        layer.withColumns(
            {"reason": get_parse_error("geom"), "outline": measure_geometry("geom")}
        )
    )
    bbox = when(
        col("outline.n_points") > 0,
        struct(*(col("outline")[field].alias(field) for field in BBOX_FIELDS)),
    )
    valid_rows = (
        validated.filter(isnull("reason"))
        .withColumn("bbox", bbox)
        .select(*layer.columns)
    )
    invalid_rows = validated.filter(isnotnull("reason")).drop("outline")
    quarantine(
        invalid_rows,
        folder,
        lambda: write_geoparquet(valid_rows, columns.id, folder, group_rows),
    )

    code_column = columns.codes["k"]
    return read_geoparquet(
        layer.sparkSession,
        folder,
        [columns.id, code_column, "nom_officiel", "area", "bbox"],
    ).select(
        col(columns.id).alias("feature_id"),
        col(code_column).alias("code"),
        "nom_officiel",
        "area",
        "bbox.*",
        row_group_id(group_rows).alias("group_no"),
    )
