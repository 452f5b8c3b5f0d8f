"""The five business questions, answered using only the stored marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.periods import Quarter
from rentlens.plans import demand, rents, workforce
from rentlens.plans.panel import Panel
from rentlens.plans.warehouse import Project
from rentlens.sources.sheets import BOND_LAYOUT

HOUSING_QUESTIONS = {
    "rent_vs_market": rents.rent_vs_market,
    "rent_trend": rents.rent_trend,
    "dwelling_mix": demand.dwelling_mix,
    "rental_demand": demand.rental_demand,
}
QUESTIONS = (*HOUSING_QUESTIONS, "top_occupation_groups")


def answer_question(
    spark: SparkSession,
    root: str,
    question: str,
    quarter: str | None = None,
    year: int = workforce.CURRENT_YEAR,
    suburbs: Sequence[str] | None = None,
    areas: Sequence[str] | None = None,
) -> DataFrame:
    """Answer one of QUESTIONS from the project at `root`, for a quarter (default: the latest stored) or a year.

    Only that quarter and the four before it are read. `suburbs` and `areas` filter the output without affecting
    market-wide metrics. A period that is not in the marts returns no rows.
    """
    if question not in QUESTIONS:
        raise ValueError(f"{question!r} is not one of: {', '.join(QUESTIONS)}")
    warehouse = Project(spark, root).warehouse
    if question not in HOUSING_QUESTIONS:
        return workforce.top_groups(
            warehouse.mart("fct_occupations"),
            warehouse.mart("dim_occupations"),
            year,
            areas=areas,
        )
    target_quarter = Quarter.from_label(
        quarter or warehouse.housing.high_water_mark() or BOND_LAYOUT.quarters[-1].label
    )
    panel = Panel.from_fact(
        warehouse.mart("fct_housing"), target_quarter.plus(-4).through(target_quarter)
    )
    result = HOUSING_QUESTIONS[question](panel, suburbs=suburbs)
    return (
        result.filter(F.col("quarter") == target_quarter.label)
        if "quarter" in result.columns
        else result
    )
