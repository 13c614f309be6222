"""Land cover change over time. The input has one column per survey year, so a single scan reads all years."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, lit, posexplode, struct, when

from arpent.functions.measures import to_hectares, share_of_total, sum_or_zero
from arpent.functions.text import code_prefix
from arpent.operators.aggregates import area_by, roll_up
from arpent.operators.selection import drop_missing
from arpent.plans.vocabulary import (
    fill_missing_area,
    commune,
    cover_group,
    n_polygones,
    surface_ha,
)
from arpent.sources.schemas import COVER_BY_YEAR

PERIODS = ((2005, 2015), (2015, 2021), (2021, 2024), (2005, 2024))


def cover_transitions(
    cover: DataFrame, periods: Sequence[tuple[int, int]] = PERIODS
) -> DataFrame:
    """Compute the area of each cover group transition per period, and its share of the source group's area."""
    period_cols = ["from_year", "to_year"]

    def build_transition(start_year: int, end_year: int) -> Column:
        from_code = col(COVER_BY_YEAR[start_year]).alias("from_code")
        to_code = col(COVER_BY_YEAR[end_year]).alias("to_code")
        return struct(
            lit(start_year).alias("from_year"),
            lit(end_year).alias("to_year"),
            from_code,
            to_code,
        )

    transitions = cover.select(
        "area", inline(array(*(build_transition(*period) for period in periods)))
    )
    by_code = fill_missing_area(
        area_by(transitions, [*period_cols, "from_code", "to_code"])
    )
    by_group = roll_up(
        by_code,
        [
            *period_cols,
            *(
                code_prefix(f"{side}_code").alias(f"{side}_group")
                for side in ("from", "to")
            ),
        ],
    )
    origin_share = share_of_total("area", *period_cols, "from_group").alias(
        "part_of_origin"
    )
    return by_group.select(
        *period_cols,
        "from_group",
        "to_group",
        n_polygones(),
        surface_ha(),
        origin_share,
    )


def zone_cover_trend(cover: DataFrame) -> DataFrame:
    """Compute zero-filled hectares per commune, cover group and survey year, and the change since the prior survey."""
    years = list(COVER_BY_YEAR)
    unpivoted = drop_missing(cover, "nom_officiel").select(
        commune(),
        "area",
        posexplode(array(*COVER_BY_YEAR.values())).alias("step", "code"),
    )
    yearly_areas = array(
        *(sum_or_zero(when(col("step") == i, col("area"))) for i in range(len(years)))
    )
    time_series = unpivoted.groupBy("commune", cover_group("code")).agg(
        yearly_areas.alias("areas")
    )
    return time_series.select("*", posexplode("areas").alias("step", "area")).select(
        "commune",
        "cs_top",
        lit(years)[col("step")].alias("survey_year"),
        surface_ha(),
        to_hectares(col("area") - get("areas", col("step") - 1)).alias("change_ha"),
    )
