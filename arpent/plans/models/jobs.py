"""Entry points for the model jobs."""

from pyspark.sql import DataFrame, SparkSession

from arpent.plans.models import predictions, typology
from arpent.sources.schemas import COVER_BY_YEAR
from arpent.sources.tables import load, load_crops


def zone_typology(
    spark: SparkSession, data_dir: str, n_types: int = typology.N_TYPES
) -> DataFrame:
    """Cluster communes into `n_types` farming types using k-means on crop family area shares.

    A large `distance` indicates that a commune is a poor fit for its cluster.
    """
    return typology.zone_typology(
        *load_crops(spark, data_dir, "nom_officiel", "area"), n_types
    )


def crop_chapter_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the crop family from commune, size and secondary crops for parcels whose code maps to no family.

    A holdout set of every fifth parcel id is also returned with true labels, for evaluating the predictions.
    """
    columns = "parcel_id", "nom_officiel", "area", "culture_d1", "culture_d2"
    return predictions.predict_chapters(*load_crops(spark, data_dir, *columns))


def cover_change_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a polygon's land cover changes, to prioritize areas for resurveying.

    The model is trained on changes between 2021 and 2024 and scores a holdout set of every fifth polygon id.
    """
    columns = "polygon_id", "nom_officiel", "area", *COVER_BY_YEAR.values()
    return predictions.predict_change_risk(
        load(spark, data_dir, "land_cover", *columns)
    )
