"""Paginated GeoJSON FeatureCollections, stored as column values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from arpent.functions.columns import ColumnOrName
from arpent.functions.geojson import collection_json, feature_json
from arpent.functions.measures import sum_or_zero
from arpent.functions.outlines import decoded, reproject_geometry
from arpent.operators.aggregates import count_by
from arpent.operators.geometry import geometry_json, filter_valid_geometries
from arpent.operators.joins import broadcast_if_small
from arpent.operators.ranking import number_rows
from arpent.operators.selection import drop_missing, project_layer
from arpent.scratch import checkpoint

# A task holds the JSON for all its pages in memory at once.
FEATURES_PER_TASK = 8_000


def paginate_features(
    layer: DataFrame,
    zone: str,
    id_column: str,
    properties: Mapping[str, ColumnOrName],
    page_size: int,
) -> DataFrame:
    """Paginate each zone's valid geometries by id, reprojected to degrees, so values stay small even for large zones.

    Returns one row per page, with `page_no`, `n_features`, `first_id`, `last_id` and `collection_json`.
    """
    features = project_layer(
        drop_missing(layer, zone, "geom"), properties, keep=[zone, id_column, "geom"]
    )
    # Include null geometries in the counts to avoid reading the geometry column.
    zone_counts = checkpoint(count_by(drop_missing(layer, zone), [zone]))
    n_partitions = zone_counts.agg(sum_or_zero("n")).first()[0] // FEATURES_PER_TASK + 1
    paged = _with_page_no(features, zone_counts, zone, id_column, page_size)

    # Spark loses partitioning information across Python UDFs, so decode geometries before the shuffle.
    # Their JSON is larger, so serialize them after it.
    shapes = paged.withColumn("geom", decoded(reproject_geometry("geom"))).repartition(
        n_partitions, zone, "page_no"
    )

    feature = feature_json(list(properties), "geometry_json")
    sorted_features = sort_array(
        collect_list(struct(id_column, feature.alias("text")))
    ).text
    return (
        geometry_json(shapes, is_decoded=True)
        .groupBy(zone, "page_no")
        .agg(
            count("*").cast("int").alias("n_features"),
            F.min(id_column).alias("first_id"),
            F.max(id_column).alias("last_id"),
            collection_json(sorted_features).alias("collection_json"),
        )
    )


def _with_page_no(
    df: DataFrame, zone_counts: DataFrame, zone: str, id_column: str, page_size: int
) -> DataFrame:
    """Keep rows with a valid geometry and add `page_no`. Only zones larger than one page are sorted and numbered."""
    large_zones = broadcast_if_small(
        zone_counts.filter(col("n") > page_size).select(zone)
    )
    single_page = filter_valid_geometries(
        df.join(large_zones, zone, "left_anti")
    ).withColumn("page_no", lit(1))
    # A global sort scans its input twice, so filter and checkpoint the rows first.
    ordered = checkpoint(df.join(large_zones, zone, "left_semi")).orderBy(
        zone, id_column
    )
    numbered = number_rows(filter_valid_geometries(ordered), [zone])
    page_no = ceil(col("pos") / page_size).cast("int")
    return single_page.unionByName(numbered.withColumn("page_no", page_no).drop("pos"))
