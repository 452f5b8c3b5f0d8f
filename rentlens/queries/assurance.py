"""Data quality checks on the marts, and audits of the raw tables and the rows dropped in staging."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators.checks import build_check_report
from rentlens.plans import audits, marts, monitoring, quality, staging
from rentlens.plans.warehouse import MARTS, model_builders, log_test_summary
from rentlens.sources.storage import materialize
from rentlens.sources.tables import RawTables


def mart_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failures and status of all 17 data quality checks, and log the overall result."""
    report = build_check_report(
        _build_models(spark, data_dir, *MARTS), quality.mart_rules()
    )
    return log_test_summary(materialize(report, "test_report"))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return not-null violations in the marts by suburb, area or occupation."""
    return quality.null_violations(
        _build_models(spark, data_dir, *quality.ENTITY_COLUMNS), quality.mart_rules()
    )


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in the dimensions and the suburb list."""
    models = _build_models(
        spark, data_dir, "dim_sa_geography", "dim_occupations", "stg_suburbs"
    )
    return quality.duplicate_values(
        models, [*quality.mart_rules(), quality.SUBURB_LIST_RULE]
    )


def accepted_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dwelling types and bedroom counts in the housing fact table that are not accepted values."""
    return quality.unaccepted_values(
        _build_models(spark, data_dir, "fct_housing")["fct_housing"],
        quality.mart_rules(),
    )


def housing_grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the housing fact table, whether their values are identical or conflicting."""
    raw = RawTables.in_folder(spark, data_dir)
    return quality.grain_violations(
        marts.housing_fact(raw, weighted=True), staging.list_entries(raw)
    )


def suburb_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging outcome for each raw suburb label."""
    return audits.label_outcomes(RawTables.in_folder(spark, data_dir))


def suburb_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest matches from the suburb list for unmatched, possibly misspelled names in the sheets."""
    return audits.name_suggestions(RawTables.in_folder(spark, data_dir))


def orphan_bond_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bond series dropped from the housing fact table because they have no matching rent row."""
    return audits.orphan_bonds(RawTables.in_folder(spark, data_dir))


def suburb_rent_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rent data coverage for each listed suburb."""
    return audits.rent_coverage(RawTables.in_folder(spark, data_dir))


def bond_subtotal_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published bond subtotals that differ from the sum of their detail rows."""
    return audits.subtotal_mismatches(RawTables.in_folder(spark, data_dir))


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts for every column and snapshot of the raw tables."""
    return monitoring.raw_profile(RawTables.in_folder(spark, data_dir))


def approx_snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of places and series, per raw snapshot and cumulatively."""
    return monitoring.snapshot_coverage(RawTables.in_folder(spark, data_dir))


def _build_models(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Build the named models. Checks only count rows, so the housing fact table stays weighted."""
    raw = RawTables.in_folder(spark, data_dir)
    builders = model_builders(raw) | {
        "fct_housing": lambda: marts.housing_fact(raw, weighted=True)
    }
    return {name: builders[name]() for name in names}
