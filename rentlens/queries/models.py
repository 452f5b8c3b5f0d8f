"""Staging views, marts, and the jobs that maintain them."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.plans import history, incremental, marts, staging
from rentlens.plans.panel import Panel
from rentlens.plans.warehouse import Warehouse
from rentlens.queries.results import publish_result
from rentlens.sources.storage import work_folder
from rentlens.sources.tables import RawTables


def stg_suburbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suburb list with title-cased names and coordinates."""
    return staging.stage_suburbs(RawTables.in_folder(spark, data_dir))


def stg_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median weekly rent per city suburb, dwelling and quarter."""
    return staging.stage_sheet(RawTables.in_folder(spark, data_dir), "sub_rents")


def stg_all_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bonds held per city suburb, dwelling and quarter."""
    return staging.stage_sheet(RawTables.in_folder(spark, data_dir), "sub_all_bonds")


def stg_new_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bonds lodged per city suburb, dwelling and quarter."""
    return staging.stage_sheet(RawTables.in_folder(spark, data_dir), "sub_new_bonds")


def stg_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return projected workers per area, occupation and year, with cleaned names."""
    return staging.stage_occupations(RawTables.in_folder(spark, data_dir))


def fct_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild and publish the housing fact table of rents, bonds held and new bonds."""
    return publish_result(
        marts.housing_fact(RawTables.in_folder(spark, data_dir)),
        data_dir,
        "fct_housing",
    )


def dim_suburbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the suburb dimension: every suburb with rent rows, and its coordinates."""
    return publish_result(
        marts.suburb_dimension(RawTables.in_folder(spark, data_dir)),
        data_dir,
        "dim_suburbs",
    )


def fct_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the occupation fact table: projected workers by area, detailed occupation and year."""
    return publish_result(
        marts.occupation_fact(RawTables.in_folder(spark, data_dir)),
        data_dir,
        "fct_occupations",
    )


def dim_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the occupation dimension: groups and their detailed occupations."""
    return publish_result(
        marts.occupation_dimension(RawTables.in_folder(spark, data_dir)),
        data_dir,
        "dim_occupations",
    )


def dim_sa_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the geography dimension: regions and their areas."""
    return publish_result(
        marts.geography_dimension(RawTables.in_folder(spark, data_dir)),
        data_dir,
        "dim_sa_geography",
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse, rebuild it to simulate a scheduled rerun, and return counts for its published tables."""
    raw = RawTables.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, work_folder(spark, "warehouse"))
    warehouse.build(raw)
    warehouse.build(raw)
    return warehouse.summary().drop("measure_total")


def fct_housing_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every release into the append-only housing fact table, tagging each row with its source release."""
    return incremental.append_releases(
        spark, RawTables.in_folder(spark, data_dir), work_folder(spark, "fct_housing")
    )


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the append-only fact table with a full rebuild to show when a full refresh is needed."""
    rebuilt_df = marts.housing_fact(RawTables.in_folder(spark, data_dir), weighted=True)
    return incremental.find_fact_drift(
        fct_housing_incremental(spark, data_dir), rebuilt_df
    )


def housing_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the housing fact table at its intended grain: one row per suburb, dwelling and quarter."""
    return Panel.from_raw(RawTables.in_folder(spark, data_dir)).rows()


def housing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every release into the housing table, including revised values and late-arriving suburbs."""
    return incremental.merge_releases(
        spark, RawTables.in_folder(spark, data_dir), work_folder(spark, "housing")
    )


def rent_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish a history table with every released version of each rent and its validity period."""
    versions = history.rent_revisions(RawTables.in_folder(spark, data_dir))
    return publish_result(versions, data_dir, "rent_revision_history")


def suburb_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suburbs added, removed or moved between snapshots of the suburb list."""
    return history.suburb_list_changes(RawTables.in_folder(spark, data_dir))


def projection_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the projections in the latest occupation release with those in the previous release."""
    return history.projection_revisions(RawTables.in_folder(spark, data_dir))
