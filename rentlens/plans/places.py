"""Bridge the housing and occupation marts. Suburbs and statistical areas only partly align; no fuzzy matching is used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.text import title_case
from rentlens.plans.demand import market_totals
from rentlens.plans.panel import Panel
from rentlens.plans.workforce import CURRENT_YEAR, filter_employed, sum_workers_by
from rentlens.sources.storage import materialize


def link_suburbs_to_areas(suburbs: DataFrame, geography: DataFrame) -> DataFrame:
    """Match suburbs to areas by name. `link` is 'whole' (full name), 'piece' (one part of 'A - B') or 'none'."""
    area = F.col("sa2_area")
    candidate_names = F.array_distinct(
        F.array_prepend(
            F.transform(F.split(area, " - "), lambda part: F.trim(part)), area
        )
    )
    areas = geography.filter(area.isNotNull()).select(
        "sa4_area", "sa2_area", F.explode(candidate_names).alias("name")
    )
    match_type = (
        F.when(area.isNull(), "none")
        .when(area == F.col("name"), "whole")
        .otherwise("piece")
    )
    return (
        suburbs.select("suburb")
        .distinct()
        .withColumn("name", title_case(F.col("suburb")))
        .join(areas, "name", "left")
        .select("suburb", "sa4_area", "sa2_area", match_type.alias("link"))
    )


def region_rollup(panel: Panel, links: DataFrame) -> DataFrame:
    """Aggregate rents and bonds by region and quarter. Suburbs in no region, or in several, get a null region."""
    unique_region = F.when(F.min("sa4_area") == F.max("sa4_area"), F.min("sa4_area"))
    regions = links.groupBy("suburb").agg(unique_region.alias("sa4_area"))
    panel_with_regions = Panel(
        panel.overall().series.join(regions, "suburb", "left"), panel.quarters
    )
    return (
        panel_with_regions.long()
        .groupBy("sa4_area", "quarter")
        .agg(F.count("*").alias("suburbs"), *market_totals())
    )


def rents_with_top_occupation(
    panel: Panel,
    links: DataFrame,
    staged_occupations: DataFrame,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Return each suburb's latest rent with the largest occupation group across its linked areas."""
    areas = materialize(links.select("suburb", "sa2_area").distinct(), "area-links")
    workers_by_group = sum_workers_by(
        filter_employed(staged_occupations, year), "sa2_area", "occupation_group"
    )
    top_groups = (
        areas.join(workers_by_group, "sa2_area")
        .groupBy("suburb", "occupation_group")
        .agg(F.sum("workers").alias("workers"))
        .groupBy("suburb")
        .agg(
            F.sum("workers").alias("workers"),
            F.min(F.struct(-F.col("workers"), "occupation_group"))[
                "occupation_group"
            ].alias("top_group"),
            (F.max("workers") / F.sum("workers")).alias("top_share"),
        )
    )
    return (
        areas.groupBy("suburb")
        .agg(F.count("sa2_area").alias("linked_areas"))
        .join(top_groups, "suburb", "left")
        .join(panel.overall().at().select("suburb", "median_rent"), "suburb", "left")
    )
