"""Analytical queries on residents' occupations and how they relate to the housing market."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.plans import marts, places, profiles, workforce
from rentlens.plans.panel import Panel
from rentlens.plans.staging import clean_occupations, stage_occupations
from rentlens.queries.results import publish_result
from rentlens.sources.tables import RawTables


def top_occupation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three occupation groups in each area, with their shares."""
    raw = RawTables.in_folder(spark, data_dir)
    fact_df = marts.occupation_fact(raw, years=[workforce.CURRENT_YEAR])
    return workforce.top_groups(fact_df, marts.occupation_dimension(raw))


def top_region_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten detailed occupations per region and projection year."""
    raw = RawTables.in_folder(spark, data_dir)
    dimensions = marts.occupation_dimension(raw), marts.geography_dimension(raw)
    return workforce.top_region_details(marts.occupation_fact(raw), *dimensions)


def workforce_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up projected workers along the geography and occupation hierarchies."""
    return workforce.rollup(
        clean_occupations(
            RawTables.in_folder(spark, data_dir).current("raw_occupations")
        )
    )


def occupation_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute projected growth or decline per occupation and region from 2021 to 2036."""
    years = (2021, 2036)
    return workforce.projected_growth(
        stage_occupations(RawTables.in_folder(spark, data_dir), years=years), *years
    )


def occupation_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute location quotients to show which occupation groups are over-represented in each area."""
    return workforce.location_quotients(
        _stage_current_occupations(RawTables.in_folder(spark, data_dir))
    )


def similar_workforce_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each area, find the five other areas with the most similar occupation mix."""
    return profiles.similar_areas(
        _stage_current_occupations(RawTables.in_folder(spark, data_dir))
    )


def workforce_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas into six clusters by occupation mix, and publish the cluster centres."""
    clusters = profiles.cluster_areas(
        _stage_current_occupations(RawTables.in_folder(spark, data_dir))
    )
    publish_result(clusters.centres, data_dir, "workforce_cluster_centres")
    return clusters.areas


def suburb_area_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match suburbs to statistical areas by name, keeping unmatched suburbs."""
    return _build_area_links(RawTables.in_folder(spark, data_dir))


def region_rent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rents and bonds by region, using the suburbs that can be mapped to one."""
    raw = RawTables.in_folder(spark, data_dir)
    return places.region_rollup(Panel.from_raw(raw), _build_area_links(raw))


def suburb_neighbour_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suburb's current rent with its residents' most common occupation."""
    raw = RawTables.in_folder(spark, data_dir)
    return places.rents_with_top_occupation(
        Panel.from_raw(raw, bonds=()),
        _build_area_links(raw),
        _stage_current_occupations(raw),
    )


def _stage_current_occupations(raw: RawTables) -> DataFrame:
    return stage_occupations(raw, years=[workforce.CURRENT_YEAR])


def _build_area_links(raw: RawTables) -> DataFrame:
    return places.link_suburbs_to_areas(
        marts.suburb_dimension(raw), marts.geography_dimension(raw)
    )
