"""Preprocess a layer's geometries in a single pass, reused for an export's plan, output files and quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from arpent.functions.geojson import to_geojson_geometry
from arpent.functions.outlines import decoded, get_parse_error, web_ready
from arpent.operators.estimates import null_safe_hash
from arpent.operators.selection import drop_missing
from arpent.plans.vocabulary import LayerColumns
from arpent.scratch import materialize_to_parquet


def prepare_layer(
    layer: DataFrame, columns: LayerColumns, with_shapes: bool = True
) -> DataFrame:
    """Materialize the id, `nom_officiel`, feature properties and `source_hash` of each row with a geometry.

    The hash covers the source columns used in maps. Parseable geometries are converted to web-ready `geometry_json`;
    `with_shapes=False` skips this expensive step. Unparseable rows keep their `geom`, with the error in `reason`.
    """
    shape_columns = {"shape": decoded(web_ready("geom"))} if with_shapes else {}
    validated = drop_missing(layer, "geom").withColumns(
        {"reason": get_parse_error("geom"), **shape_columns}
    )
    return materialize_to_parquet(
        validated.select(
            columns.id,
            "nom_officiel",
            *(value.alias(name) for name, value in columns.properties().items()),
            null_safe_hash(columns.mapped()).alias("source_hash"),
            when(isnotnull("reason"), col("geom")).alias("geom"),
            "reason",
            *(
                to_geojson_geometry(name).alias("geometry_json")
                for name in shape_columns
            ),
        )
    )


def readable(prepared: DataFrame) -> DataFrame:
    """Return the rows with a parseable geometry."""
    return prepared.filter(isnull("reason"))


def rejected_rows(prepared: DataFrame) -> DataFrame:
    """Return the rows with a rejection reason, in the quarantine schema."""
    return drop_missing(prepared, "reason").drop("source_hash", "geometry_json")
