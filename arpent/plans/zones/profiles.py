"""Per-commune profiles. Layers are pre-aggregated by commune and code to bound the row count per commune."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
)

from arpent.functions.measures import to_hectares
from arpent.functions.outlines import measure_geometry
from arpent.functions.text import name_slug
from arpent.operators.aggregates import (
    area_by,
    add_dominant_group,
    count_distinct_classes,
    rollup_envelope_sums,
    envelope_sums,
    extent_by,
    add_overview_coordinates,
    zone_centre,
)
from arpent.operators.estimates import (
    null_safe_hash,
    distinct_estimate,
    distinct_sketch,
    sample_per_group,
)
from arpent.operators.geometry import add_lon_lat
from arpent.operators.selection import drop_missing
from arpent.plans.cover.statistics import cover_profile, group_totals
from arpent.plans.vocabulary import commune, union_layers, join_all_entries
from arpent.sources.schemas import HISTORY_COLUMNS

PREVIEW_SIZE = 20


def zone_crop_totals(parcels: DataFrame) -> DataFrame:
    """Compute totals and bounding box sums per commune, department and crop code, including null keys."""
    keys = [
        commune(),
        col("code_insee_du_departement").alias("departement"),
        "code_cultu",
    ]
    return area_by(parcels, keys, *envelope_sums())


def zone_cover_totals(cover: DataFrame) -> DataFrame:
    """Compute totals and bounding box sums per commune and cover code, including null keys."""
    return area_by(cover, [commune(), "cs24"], *envelope_sums())


def zone_crop_profile(
    parcels: DataFrame, dictionary: DataFrame, totalled: bool = False
) -> DataFrame:
    """Compute totals, crop diversity and location per commune and department.

    The dominant crop family is computed by commune name only, so same-named communes in different departments share
    it. Set `totalled` if `parcels` is already aggregated by `zone_crop_totals`.
    """
    crop_totals = join_all_entries(
        drop_missing(parcels if totalled else zone_crop_totals(parcels), "commune"),
        dictionary,
    )
    by_zone = add_dominant_group(crop_totals, ["commune"], "nom_chapitre").groupBy(
        "commune", "departement", "dominant"
    )
    profile = by_zone.agg(
        F.sum("n").alias("n_parcelles"),
        to_hectares(F.sum("area")).alias("surface_ha"),
        count_distinct_classes("code_cultu").alias("n_cultures"),
        *zone_centre(),
    )
    slug = name_slug("commune").alias("slug")
    chapter = col("dominant").alias("chapitre_dominant")
    return add_lon_lat(profile).select(
        "commune",
        slug,
        "departement",
        "n_parcelles",
        "surface_ha",
        "n_cultures",
        chapter,
        "lon",
        "lat",
    )


def zone_cover_profile(cover: DataFrame, totalled: bool = False) -> DataFrame:
    """Compute totals, code diversity, dominant cover group and location per commune.

    Set `totalled` if `cover` is already aggregated by `zone_cover_totals`.
    """
    code_totals = drop_missing(
        cover if totalled else zone_cover_totals(cover), "commune"
    )
    groups = group_totals(code_totals, ["commune"], *rollup_envelope_sums())
    profile = add_lon_lat(
        cover_profile(groups, ["commune"], *zone_centre())
    ).withColumn("slug", name_slug("commune"))
    return profile.select(
        "commune",
        "slug",
        "n_polygones",
        "surface_ha",
        "n_codes",
        "cs_top_dominant",
        "lon",
        "lat",
    )


def overview_maps(crop_profiles: DataFrame, cover_profiles: DataFrame) -> DataFrame:
    """Build the points of both overview maps from the crop and land-cover profiles."""
    layers = {
        "parcels": crop_profiles.withColumnRenamed("n_cultures", "n_classes"),
        "land_cover": cover_profiles.withColumns(
            {"n_classes": col("n_codes"), "departement": lit(None)}
        ),
    }
    columns = ["commune", "departement", "surface_ha", "n_classes", "lon", "lat"]
    return union_layers(
        {
            name: add_overview_coordinates(zones.select(*columns))
            for name, zones in layers.items()
        }
    )


def zone_farm_share(parcels: DataFrame, cover: DataFrame) -> DataFrame:
    """Compute declared farmland as a share of all mapped land, for each commune in either layer."""

    def aggregate_layer(layer: DataFrame, count_col: str, area_col: str) -> DataFrame:
        totals = area_by(drop_missing(layer, "nom_officiel"), [commune()])
        return totals.select(
            "commune", col("n").alias(count_col), to_hectares("area").alias(area_col)
        )

    joined = aggregate_layer(parcels, "n_parcelles", "farm_ha").join(
        aggregate_layer(cover, "n_polygones", "cover_ha"), "commune", "full"
    )
    joined = joined.fillna({"n_parcelles": 0, "n_polygones": 0})
    share = try_divide("farm_ha", "cover_ha").alias("farm_share")
    return joined.select(
        "commune", "n_parcelles", "n_polygones", "farm_ha", "cover_ha", share
    )


def zone_extents(layer: DataFrame) -> DataFrame:
    """Compute each commune's extent from its geometries and count stored boxes that do not contain their geometry."""
    measured, stored = col("outline"), col("bbox")
    has_points = measured.n_points > 0
    contains_geometry = (stored.xmin <= measured.xmin) & (stored.ymin <= measured.ymin)
    contains_geometry &= (stored.xmax >= measured.xmax) & (stored.ymax >= measured.ymax)
    has_invalid_bbox = has_points & ~contains_geometry.eqNullSafe(True)
    counts = count_if(has_points).alias("n_shapes"), count_if(has_invalid_bbox).alias(
        "n_bad_bbox"
    )
    extents = extent_by(
        layer.withColumn("outline", measure_geometry("geom")),
        [commune()],
        "outline",
        *counts,
    )
    return extents.select(
        "commune", "n_shapes", "xmin", "ymin", "xmax", "ymax", "n_bad_bbox"
    )


def approx_zone_diversity(cover: DataFrame) -> DataFrame:
    """Estimate distinct counts of cover codes and land histories per commune, plus a total row with a null commune.

    The total merges the per-commune sketches to avoid a second scan. A zero-count row is added so that an empty
    layer still produces a total row.
    """
    sketches = cover.groupBy("nom_officiel").agg(
        count("*").alias("n"),
        distinct_sketch(col("cs24")).alias("codes"),
        distinct_sketch(null_safe_hash(HISTORY_COLUMNS)).alias("histories"),
    )
    sketches = sketches.unionByName(
        cover.sparkSession.range(1).toDF("n"), allowMissingColumns=True
    )
    rollup_rows = sketches.withColumn(
        "commune", explode(array_distinct(array("nom_officiel", lit(None))))
    )
    return rollup_rows.groupBy("commune").agg(
        F.sum("n").alias("n_polygones"),
        distinct_estimate("codes").alias("approx_codes"),
        distinct_estimate("histories").alias("approx_histories"),
    )


def sample_map_preview(
    cover: DataFrame, size: int = PREVIEW_SIZE, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of polygons, stratified by commune and weighted to represent the full layer."""
    polygons = cover.select("polygon_id", commune(), "cs24", "area")
    sample = sample_per_group(polygons, "commune", "polygon_id", size, seed)
    return sample.withColumnRenamed("n", "n_in_commune")
