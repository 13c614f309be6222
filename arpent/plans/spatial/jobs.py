"""Job entry points for spatial analysis across geometries."""

from pyspark.sql import DataFrame, SparkSession

from arpent.functions.outlines import WEB_TOLERANCE
from arpent.operators import borders, gaps
from arpent.plans.spatial import intersections, landscape
from arpent.sources.tables import load


def cover_at_parcel_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the land cover at each parcel's bounding box centre with a point-in-polygon join.

    This is a cheaper alternative to `parcel_cover_overlay`. Multiple matches indicate overlapping cover polygons.
    """
    parcels = load(spark, data_dir, "parcels", "parcel_id", "code_cultu", "bbox")
    cover = load(
        spark, data_dir, "land_cover", "polygon_id", "cs24", "us24", "geom", spread=True
    )
    return intersections.cover_at_parcel_centre(parcels, cover)


def parcel_cover_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parcel's intersection area with each cover group, in square metres.

    This reveals, for example, declared farmland that the cover layer classifies as woodland or built-up land.
    """
    parcels = load(
        spark, data_dir, "parcels", "parcel_id", "code_cultu", "geom", spread=True
    )
    cover = load(
        spark, data_dir, "land_cover", "polygon_id", "cs24", "geom", spread=True
    )
    return intersections.parcel_cover_overlay(parcels, cover)


def parcel_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcel pairs that overlap by at least 1 square metre, which suggests land declared twice.

    Adjacent parcels that only touch are excluded.
    """
    return intersections.parcel_overlaps(
        load(spark, data_dir, "parcels", "parcel_id", "geom", spread=True)
    )


def nearest_cover(spark: SparkSession, data_dir: str, group: str = "CS3") -> DataFrame:
    """Compute the distance from each parcel to the nearest polygon in a cover group.

    Spraying and spreading regulations depend on such distances to water or buildings.
    """
    parcels = load(
        spark, data_dir, "parcels", "parcel_id", "code_cultu", "geom", spread=True
    )
    cover = load(
        spark, data_dir, "land_cover", "polygon_id", "cs24", "geom", spread=True
    )
    return intersections.nearest_cover(parcels, cover, group)


def cover_gaps(spark: SparkSession, data_dir: str, min_area: float = 1.0) -> DataFrame:
    """Return the enclosed gaps of at least `min_area` square metres between land-cover polygons.

    The layer should be a continuous coverage, so each gap needs remapping. The area outside the layer is excluded.
    """
    return gaps.enclosed_gaps(
        load(spark, data_dir, "land_cover", "polygon_id", "geom", spread=True), min_area
    )


def dissolve_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve land-cover polygons by commune and cover group.

    The result renders much faster, and its area counts overlaps only once.
    """
    columns = "polygon_id", "nom_officiel", "cs24", "bbox", "geom"
    return landscape.dissolve_cover(load(spark, data_dir, "land_cover", *columns))


def cover_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each polygon with its patch, a connected component within its cover group.

    Polygons are connected by shared segments, even across communes, so a contiguous forest is measured as one patch.
    """
    cover = load(
        spark, data_dir, "land_cover", "polygon_id", "cs24", "area", "geom", spread=True
    )
    return landscape.cover_patches(cover)


def fill_missing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing commune names by propagating labels between adjacent polygons.

    Polygons without a commune are excluded from profiles and commune maps. Fewer `hops` mean a more reliable result.
    """
    return landscape.fill_missing_zone(
        load(spark, data_dir, "land_cover", "polygon_id", "nom_officiel", "geom")
    )


def simplify_shared_borders(
    spark: SparkSession, data_dir: str, tolerance: float = WEB_TOLERANCE
) -> DataFrame:
    """Simplify the shared borders of land-cover polygons, keeping adjacent polygons aligned.

    Unlike `simplify_layer`, this creates no slivers between neighbours. Unshared borders are left unchanged.
    """
    cover = load(spark, data_dir, "land_cover", "polygon_id", "geom", spread=True)
    return borders.simplify_shared_borders(cover, "polygon_id", tolerance=tolerance)
