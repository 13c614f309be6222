"""Naive Bayes predictions for individual parcels and polygons.

Every fifth id is held out of training and returned with its true label and prediction, so each run can be evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, floor, isnotnull, lit, log2

from arpent.functions.text import code_prefix
from arpent.operators.bayes import NaiveBayes, most_likely_label
from arpent.operators.selection import drop_missing
from arpent.plans.vocabulary import join_last_entry

HOLDOUT_MODULUS = 5

# Communes vary widely in crop mix but little in rate of change, so the change model uses stronger smoothing.
CROP_SMOOTHING = 5.0
CHANGE_SMOOTHING = 100.0


def predict_chapters(parcels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Predict the most likely crop family for holdout parcels and parcels whose code maps to no family."""
    labelled = join_last_entry(parcels, dictionary, no_chapter=None).withColumnRenamed(
        "nom_chapitre", "true_chapter"
    )
    is_training = isnotnull("true_chapter") & ~_is_held_out("parcel_id")
    features = {
        "commune": col("nom_officiel"),
        "size": _size_class(),
        "first_secondary_crop": col("culture_d1"),
        "second_secondary_crop": col("culture_d2"),
    }
    model = NaiveBayes.fit(
        labelled.filter(is_training), "true_chapter", features, CROP_SMOOTHING
    )
    predictions = model.predict(
        labelled.filter(~is_training), keep=["parcel_id", "true_chapter"]
    )
    return predictions.withColumn("guess", most_likely_label()).select(
        "parcel_id",
        "true_chapter",
        col("guess.label").alias("predicted_chapter"),
        col("guess.probability").alias("confidence"),
    )


def predict_change_risk(cover: DataFrame) -> DataFrame:
    """Predict the probability of land-cover change after 2021 for holdout polygons, using features as of 2021."""
    polygons = drop_missing(cover, "cs21", "cs24").withColumn(
        "changed", col("cs21") != col("cs24")
    )
    features = {
        "group": code_prefix("cs21"),
        "earlier_changes": array(
            col("cs05") != col("cs15"), col("cs15") != col("cs21")
        ),
        "size": _size_class(),
        "commune": col("nom_officiel"),
    }
    model = NaiveBayes.fit(
        polygons.filter(~_is_held_out("polygon_id")),
        "changed",
        features,
        CHANGE_SMOOTHING,
    )
    predictions = model.predict(
        polygons.filter(_is_held_out("polygon_id")), keep=["polygon_id", "changed"]
    )
    return predictions.withColumn(
        "risk", coalesce(col("chances")["true"], lit(0.0))
    ).drop("chances")


def _is_held_out(id_column: str) -> Column:
    return col(id_column) % HOLDOUT_MODULUS == 0


def _size_class() -> Column:
    """Bin the area on a log scale, with two bins per doubling."""
    return floor(2 * log2(col("area") + 1))
