"""Queries on the download archive: workbooks, cell grids, feed pages and extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.plans import monitoring
from rentlens.queries.results import publish_result, results_folder
from rentlens.sources import sheets
from rentlens.sources.landing import report_rejected
from rentlens.sources.tables import read_table
from rentlens.sources.xlsx import decode_workbooks


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every download with its source and timestamp, flagging the latest per source."""
    archives = {
        name: read_table(spark, data_dir, name) for name in ("workbooks", "feed_pages")
    }
    return monitoring.download_catalog(archives)


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bond sheet cells of every workbook; unreadable files are logged and recorded by name."""
    workbooks = decode_workbooks(
        read_table(spark, data_dir, "workbooks"), sheets.BOND_SHEETS
    )
    unreadable = workbooks.files.filter(F.col("problem").startswith("unreadable"))
    report_rejected(
        unreadable,
        "workbooks",
        f"{results_folder(spark, data_dir)}/unreadable_workbooks",
    )
    return workbooks.cells


def sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sheet's flattened column names against the expected layout."""
    return sheets.check_headers(read_table(spark, data_dir, "sheet_cells"))


def sheet_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cell grids to wide tables of cleaned labels and whole numbers."""
    return sheets.wide_tables(read_table(spark, data_dir, "sheet_cells"))


def sheet_rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of the values that cleaning would silently drop, with rejection reasons."""
    rejected = sheets.rejected_cells(read_table(spark, data_dir, "sheet_cells"))
    return publish_result(rejected, data_dir, "sheet_rejected_cells")


def sheet_all_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values for every quarter in each sheet, resolving columns by header instead of position."""
    return sheets.long_figures(read_table(spark, data_dir, "sheet_cells"))


def feed_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each paginated fetch for completeness and report any problems."""
    return monitoring.fetch_audit(read_table(spark, data_dir, "feed_pages"))


def extract_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns that differ between landed extracts and their target tables."""
    return monitoring.schema_drift(read_table(spark, data_dir, "extract_files"))
