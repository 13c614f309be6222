"""Export a layer as a single GeoJSON file or as a tile pyramid."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from arpent.functions.geojson import feature_json
from arpent.operators.geometry import filter_invalid_geometries
from arpent.operators.selection import drop_missing, project_layer
from arpent.operators.tiles import cut_into_tiles
from arpent.plans.exports.prepared import readable, rejected_rows
from arpent.plans.vocabulary import LayerColumns
from arpent.sources import folders
from arpent.sources.map_files import SUFFIX, write_geojson, write_geojson_by_zone
from arpent.sources.tables import quarantine


def with_feature_json(features: DataFrame, columns: LayerColumns) -> DataFrame:
    """Add a `feature_json` column built from the feature properties and `geometry_json`."""
    return features.withColumn(
        "feature_json", feature_json(list(columns.properties()), "geometry_json")
    )


def export_layer(prepared: DataFrame, columns: LayerColumns, path: str) -> DataFrame:
    """Publish a prepared layer as one file, quarantine unparseable geometries, and return the exported features."""
    features = readable(prepared).select(
        columns.id, *columns.properties(), "geometry_json"
    )
    quarantine(
        rejected_rows(prepared),
        path,
        lambda: write_geojson(with_feature_json(features, columns), path),
    )
    return features


def export_tiles(
    layer: DataFrame, columns: LayerColumns, folder: str, zooms: Sequence[int]
) -> DataFrame:
    """Publish a layer as `<zoom>/<x>/<y>.geojson` tiles with TileJSON metadata and return the tile features."""
    spark = layer.sparkSession
    features = project_layer(
        drop_missing(layer, "geom"), columns.properties(), keep=[columns.id, "geom"]
    )
    tile_keys = ["zoom", "tile_x", "tile_y"]
    tile_features = cut_into_tiles(features, zooms).select(
        *tile_keys, columns.id, *columns.properties(), "geometry_json"
    )
    by_tile = with_feature_json(
        tile_features.orderBy(*tile_keys, columns.id), columns
    ).withColumn("slug", concat_ws("/", *tile_keys))
    tilejson = {
        "tilejson": "3.0.0",
        "tiles": ["{z}/{x}/{y}" + SUFFIX],
        "minzoom": min(zooms),
        "maxzoom": max(zooms),
    }

    def publish() -> None:
        with folders.publishing(spark, folder) as staging_dir:
            folders.write_text(spark, f"{staging_dir}/tiles.json", json.dumps(tilejson))
            write_geojson_by_zone(by_tile, staging_dir)

    quarantine(filter_invalid_geometries(layer), folder, publish)
    return tile_features
