"""Monitoring reports for landed files and loaded tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.checks import profile_values
from rentlens.operators.columns import union_all
from rentlens.operators.snapshots import get_latest_downloads, with_download_metadata
from rentlens.sources.extracts import (
    first_schemas,
    inspect_extracts,
    select_parquet_files,
)
from rentlens.sources.feeds import PAGE_SIZE, parse_pages
from rentlens.sources.storage import materialize
from rentlens.sources.tables import REQUIRED_COLUMNS, SHEET_MEASURES, RawTables

# For each raw table: its place column and the column that distinguishes series within a place.
SERIES_COLUMNS = {
    **dict.fromkeys(SHEET_MEASURES, ("suburb", "dwelling")),
    "raw_occupations": ("sa2_name", "code_2"),
}


def download_catalog(archives: Mapping[str, DataFrame]) -> DataFrame:
    """List every file_name in each archive with its prefix, timestamp and `is_latest` flag."""
    files = union_all(
        df.select(F.lit(name).alias("source"), "file_name")
        for name, df in archives.items()
    )
    files = files.distinct()
    latest_downloads = get_latest_downloads(files, "source").withColumn(
        "is_latest", F.lit(True)
    )
    return (
        with_download_metadata(files)
        .join(latest_downloads, ["source", "file_name"], "left")
        .fillna({"is_latest": False})
    )


def fetch_audit(pages: DataFrame) -> DataFrame:
    """Count malformed, duplicate and missing pages per fetch, and reconcile its record count with the server's total."""
    offset = F.col("page_offset").cast("bigint")
    offset_stats = (
        parse_pages(pages)
        .groupBy("feed", "file_name", "page_offset")
        .agg(
            F.count("*").alias("pages"),
            F.count_if("malformed").alias("malformed_pages"),
            F.sum("record_count").alias("records"),
            F.max("total_count").alias("reported_total"),
        )
    )
    expected_pages = F.greatest(F.floor(F.max(offset) / PAGE_SIZE) + 1, F.lit(0))
    fetches = offset_stats.groupBy("feed", "file_name").agg(
        F.sum("pages").alias("pages"),
        F.sum("malformed_pages").alias("malformed_pages"),
        (F.sum("pages") - F.count("*")).alias("repeated_pages"),
        (expected_pages - F.count_if((offset >= 0) & (offset % PAGE_SIZE == 0))).alias(
            "missing_pages"
        ),
        F.sum("records").alias("records"),
        F.max("reported_total").alias("reported_total"),
    )
    has_no_page_errors = (
        F.greatest("malformed_pages", "repeated_pages", "missing_pages") == 0
    )
    return fetches.withColumn(
        "is_complete",
        has_no_page_errors & F.col("records").eqNullSafe(F.col("reported_total")),
    )


def schema_drift(files: DataFrame) -> DataFrame:
    """Report the columns 'added', 'removed' or 'retyped' in each landed extract relative to its table's first file."""
    valid_extracts = materialize(
        inspect_extracts(select_parquet_files(files)).filter(F.col("problem").isNull()),
        "extracts",
    )

    def build_type_map(schema_col: str):
        return F.map_from_entries(
            F.transform(schema_col, lambda c: F.struct(F.upper(c["name"]), c["type"]))
        )

    type_pairs = F.map_zip_with(
        build_type_map("table_columns"),
        build_type_map("columns"),
        lambda _, table_type, file_type: F.struct(
            table_type.alias("table_type"), file_type.alias("file_type")
        ),
    )
    table_type = F.col("types.table_type")
    file_type = F.col("types.file_type")
    change = (
        F.when(table_type.isNull(), "added")
        .when(file_type.isNull(), "removed")
        .otherwise("retyped")
    )
    return (
        valid_extracts.join(
            materialize(first_schemas(valid_extracts), "schemas"), "table_name"
        )
        .filter(F.col("columns") != F.col("table_columns"))
        .select(
            "file_id", "table_name", F.explode(type_pairs).alias("column_name", "types")
        )
        .filter(~table_type.eqNullSafe(file_type))
        .select(
            "file_id",
            "table_name",
            "column_name",
            change.alias("change"),
            table_type,
            file_type,
        )
    )


def raw_profile(raw: RawTables) -> DataFrame:
    """Compute exact row, null and distinct counts for every column of every snapshot of the raw tables."""
    return union_all(
        profile_values(raw.history(table), "snapshot_ts").select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in REQUIRED_COLUMNS
    )


def snapshot_coverage(raw: RawTables, precision: int = 14) -> DataFrame:
    """Estimate distinct place and series counts, per snapshot and cumulatively.

    One scan builds a HyperLogLog sketch per snapshot (about 1% error at the default precision); the
    cumulative counts merge those sketches instead of rescanning the rows.
    """
    keys = union_all(
        raw.history(table).select(
            F.lit(table).alias("table_name"),
            "snapshot_ts",
            F.col(place_col).alias("place"),
            F.col(series_col).alias("part"),
        )
        for table, (place_col, series_col) in SERIES_COLUMNS.items()
    )
    # Hash the keys first, because a sketch ignores empty strings.
    has_place = F.col("place").isNotNull()
    hashed_keys = {
        "places": F.when(has_place, F.xxhash64("place")),
        "series": F.when(
            has_place & F.col("part").isNotNull(), F.xxhash64("place", "part")
        ),
    }
    sketches = keys.groupBy("table_name", "snapshot_ts").agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(key, precision).alias(name)
            for name, key in hashed_keys.items()
        ),
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("snapshot_ts")
    return sketches.select(
        "table_name",
        "snapshot_ts",
        "row_count",
        *(F.hll_sketch_estimate(name).alias(name) for name in hashed_keys),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in hashed_keys
        ),
    )
