"""Entry points for the export jobs."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arpent.functions.columns import ranking_sort_keys
from arpent.operators.pages import paginate_features
from arpent.operators.ranking import number_rows
from arpent.plans.exports.by_zone import export_by_zone, refresh_by_zone
from arpent.plans.exports.open_data import export_geoparquet
from arpent.plans.exports.prepared import prepare_layer
from arpent.plans.exports.site import build_site
from arpent.plans.exports.whole_layer import export_layer, export_tiles
from arpent.plans.ingest.corrections import apply_corrections
from arpent.plans.published.listings import parcel_table
from arpent.plans.vocabulary import (
    CHAPTER_ALIASES,
    COVER_COLUMNS,
    DEFAULT_COMMUNE,
    LAYER_COLUMNS,
    PARCEL_COLUMNS,
    union_layers,
)
from arpent.scratch import new_scratch_path, output_path
from arpent.session import run_concurrently
from arpent.sources import folders
from arpent.sources.map_files import read_zone
from arpent.sources.tables import load, load_layers, table_path

PAGE_SIZE = 1_000
TILE_ZOOMS = (10, 11, 12, 13, 14)


def site_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all data files for the map site and return file and record counts per output.

    The outputs are the dictionary, four statistics files, the full parcel map and the commune maps of both layers.
    Reruns rebuild only outputs that are incomplete or whose inputs have changed.
    """
    input_paths = (
        table_path(data_dir, name)
        for name in ("parcels", "land_cover", "crop_dictionary")
    )
    return build_site(spark, *input_paths, out_dir or new_scratch_path(spark))


def export_parcels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `parcelles-full.geojson`, a map-ready FeatureCollection of all readable parcels.

    To keep it small, a feature carries only its crop code `k` and hectares `s`; pages add the labels.
    """
    path = output_path(spark, out_dir, "parcelles-full.geojson")
    return export_layer(
        _load_prepared_layer(spark, data_dir, "parcels"), PARCEL_COLUMNS, path
    )


def export_parcels_by_zone(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write one parcel GeoJSON file per commune to `communes`, so each page loads only its own data.

    Communes with a missing name or a slug collision are quarantined. With `strict`, the export fails before writing.
    """
    folder = output_path(spark, out_dir, "communes")
    return export_by_zone(
        _load_prepared_layer(spark, data_dir, "parcels"), PARCEL_COLUMNS, folder, strict
    )


def export_cover_by_zone(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write `communes-ocs`, with a land-cover map for each commune.

    It works like `export_parcels_by_zone`; a city's file is shared out among as many tasks as it needs.
    """
    folder = output_path(spark, out_dir, "communes-ocs")
    return export_by_zone(
        _load_prepared_layer(spark, data_dir, "land_cover"),
        COVER_COLUMNS,
        folder,
        strict,
    )


def export_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply parcel corrections to the `communes` export incrementally.

    Files with unchanged rows are not rewritten, so web caches stay valid. If no export exists yet, the uncorrected
    parcels are exported first.
    """
    corrected = apply_corrections(
        load(spark, data_dir, "parcels"), load(spark, data_dir, "parcel_updates")
    )
    return refresh_by_zone(
        corrected, PARCEL_COLUMNS, _ensure_parcel_export(spark, data_dir, out_dir)
    )


def exported_zone_parcels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    commune: str = DEFAULT_COMMUNE,
    aliases: Mapping[str, str] = CHAPTER_ALIASES,
) -> DataFrame:
    """Read a commune's file from `communes` and return the parcel table shown on its page.

    The export is created first if it does not exist.
    """
    features = read_zone(
        spark, _ensure_parcel_export(spark, data_dir, out_dir), commune
    )
    listing = parcel_table(
        features, load(spark, data_dir, "crop_dictionary"), [], aliases
    )
    return number_rows(listing.orderBy(*ranking_sort_keys("surface_ha", "code_cultu")))


def vector_tile_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zooms: Sequence[int] = TILE_ZOOMS,
) -> DataFrame:
    """Write parcels to `tiles` as `<zoom>/<x>/<y>.geojson`, simplified for each zoom level.

    Clients fetch only the tiles in the viewport, regardless of layer size.
    """
    folder = output_path(spark, out_dir, "tiles")
    return export_tiles(
        load(spark, data_dir, "parcels", spread=True), PARCEL_COLUMNS, folder, zooms
    )


def geoparquet_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    group_rows: int = 1_000,
) -> DataFrame:
    """Write both layers to `geoparquet` at full resolution, spatially clustered in row groups of `group_rows` rows.

    Remote clients can then fetch only the columns and the extent they need.
    """
    folder = output_path(spark, out_dir, "geoparquet")
    layers = load_layers(spark, data_dir, spread=True)
    exports = (
        partial(
            export_geoparquet,
            layer,
            LAYER_COLUMNS[name],
            f"{folder}/{name}",
            group_rows,
        )
        for name, layer in layers.items()
    )
    return union_layers(dict(zip(layers, run_concurrently(spark, *exports))))


def zone_feature_collections(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each commune's parcels into FeatureCollections of `page_size`, with unsimplified lon/lat geometries.

    Pages are returned as column values, ready to load into an API's serving store.
    """
    parcels = load(spark, data_dir, "parcels")
    pages = paginate_features(
        parcels, "nom_officiel", "parcel_id", PARCEL_COLUMNS.properties(), page_size
    )
    renames = {
        "nom_officiel": "commune",
        "first_id": "first_parcel_id",
        "last_id": "last_parcel_id",
    }
    return pages.withColumnsRenamed(renames)


def _load_prepared_layer(
    spark: SparkSession, data_dir: str, layer_name: str
) -> DataFrame:
    columns = LAYER_COLUMNS[layer_name]
    return prepare_layer(
        load(
            spark, data_dir, layer_name, *columns.mapped(), "nom_officiel", spread=True
        ),
        columns,
    )


def _ensure_parcel_export(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> str:
    """Return the folder of the per-commune parcel export, running the export first if it does not exist."""
    folder = output_path(spark, out_dir, "communes")
    if not folders.exists(spark, folder):
        export_by_zone(
            _load_prepared_layer(spark, data_dir, "parcels"), PARCEL_COLUMNS, folder
        )
    return folder
