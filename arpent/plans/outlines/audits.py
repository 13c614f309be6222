"""Reports on geometry quality and simplification loss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from arpent.functions import outlines
from arpent.functions.outlines import LAMBERT_93, WGS_84
from arpent.operators.geometry import measure_area
from arpent.operators.joins import join_groups
from arpent.operators.neighbours import geometry_digests
from arpent.operators.selection import drop_missing
from arpent.plans.vocabulary import commune
from arpent.scratch import checkpoint

# Allowed error in a stored area: an absolute tolerance in square metres plus a fraction of the measured area.
AREA_SLACK_M2, AREA_SLACK_SHARE = 1.0, 0.01

TOLERANCES = (10, 20, 40, 80, 160)
BUDGET_PERCENT = 30


def area_check(layer: DataFrame, id_column: str) -> DataFrame:
    """Return each row's measured and stored area, flagging differences that exceed the tolerance."""
    measured = col("measured_m2")
    stored = col("area")
    is_mismatch = F.abs(measured - stored) > AREA_SLACK_M2 + AREA_SLACK_SHARE * F.abs(
        measured
    )
    return measure_area(layer).select(
        id_column, measured, stored.alias("stored_m2"), is_mismatch.alias("disagrees")
    )


def duplicate_parcels(parcels: DataFrame) -> DataFrame:
    """Return parcels with duplicate geometries (identical segments), each with a summary of its duplicate group."""
    digests = checkpoint(
        geometry_digests(parcels.select("parcel_id", "code_cultu", "geom"))
    )
    by_code = digests.groupBy("digest", "code_cultu").agg(
        F.min("parcel_id").alias("first"), count("*").alias("n")
    )
    duplicate_groups = by_code.groupBy("digest").agg(
        F.min("first").alias("first_parcel_id"),
        F.sum("n").alias("n_copies"),
        (count("*") > 1).alias("codes_differ"),
    )
    duplicate_groups = checkpoint(duplicate_groups.filter(col("n_copies") > 1))
    return join_groups(
        digests.drop("code_cultu"), duplicate_groups, ["digest"], "n_copies"
    ).drop("digest")


def web_export_loss(layer: DataFrame) -> DataFrame:
    """Compare vertex counts and areas of parseable geometries before and after web export, per commune."""
    projected_web_geom = outlines.reproject_geometry(
        outlines.web_ready("geom"), WGS_84, LAMBERT_93
    )
    measured = layer.withColumns(
        {
            "source": outlines.measure_geometry("geom"),
            "result": outlines.measure_geometry(projected_web_geom),
        }
    )
    is_collapsed = (col("source.n_points") > 0) & (col("result.n_points") == 0)
    return (
        drop_missing(measured, "source")
        .groupBy(commune())
        .agg(
            count("*").alias("n_shapes"),
            F.sum("source.n_points").alias("n_points_in"),
            F.sum("source.area").alias("area_in_m2"),
            F.sum("source.perimeter").alias("perimeter_m"),
            F.sum("result.n_points").alias("n_points_out"),
            F.sum("result.area").alias("area_out_m2"),
            count_if(is_collapsed).alias("n_emptied"),
        )
    )


def simplify_to_budget(
    layer: DataFrame,
    tolerances: Sequence[int] = TOLERANCES,
    budget_percent: int = BUDGET_PERCENT,
) -> DataFrame:
    """Select the first tolerance that keeps at most `budget_percent` of each commune's vertices, or else the last.

    A single pass over each ring yields its vertex count at every tolerance, so no iterative search is needed.
    """
    point_counts = drop_missing(layer, "nom_officiel").withColumn(
        "counts", outlines.count_simplified_points("geom", tolerances)
    )
    total_counts = array(*(F.sum(col("counts")[i]) for i in range(len(tolerances) + 1)))
    zones = (
        drop_missing(point_counts, "counts")
        .groupBy(commune())
        .agg(total_counts.alias("counts"))
    )

    n_points_in = col("counts")[0]
    candidates = [
        struct(
            lit(tolerance).alias("tolerance_m"),
            col("counts")[i].alias("n_points_out"),
            (100 * col("counts")[i] <= budget_percent * n_points_in).alias("fits"),
        )
        for i, tolerance in enumerate(tolerances, 1)
    ]
    selected = coalesce(
        *(when(candidate.fits, candidate) for candidate in candidates), candidates[-1]
    )
    return zones.withColumn("choice", selected).select(
        "commune", n_points_in.alias("n_points_in"), "choice.*"
    )
