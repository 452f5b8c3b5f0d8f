"""The five staging models: raw tables cleaned, filtered to the city and unpivoted to long format."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.errors import SchemaError
from rentlens.functions import labels
from rentlens.functions.numbers import whole_number
from rentlens.functions.periods import Quarter, parse_quarter_columns
from rentlens.functions.text import title_case
from rentlens.operators.joins import splittable_join
from rentlens.operators.reshape import quarter_array, unpivot_quarters
from rentlens.settings import DEFAULT_CITY, City
from rentlens.sources.tables import SHEET_MEASURES, RawTables

SERIES_KEYS = ["suburb", "dwelling_type", "bedrooms"]
SEGMENT_KEYS = ["dwelling_type", "bedrooms"]


def stage_suburbs(raw: RawTables) -> DataFrame:
    """Return the suburb list with title-cased names. Duplicates are preserved."""
    return raw.current("raw_suburbs").select(
        title_case(F.col("suburb_name")).alias("suburb"), "longitude", "latitude"
    )


def list_entries(raw: RawTables) -> DataFrame:
    """Count suburb list entries per `listed_as` name, so that joins to the result are many-to-one."""
    return (
        stage_suburbs(raw)
        .groupBy(F.col("suburb").alias("listed_as"))
        .agg(F.count("*").alias("list_entries"))
    )


def with_suburb_join_key(df: DataFrame) -> DataFrame:
    """Add the `listed_as` join key: the suburb name, title-cased to match the staged suburb list."""
    return df.withColumn("listed_as", title_case(F.col("suburb")))


def join_suburb_entries(
    df: DataFrame, suburb_entries: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join to `suburb_entries` case-insensitively on `listed_as`, preserving each row's original suburb spelling."""
    return splittable_join(with_suburb_join_key(df), suburb_entries, ["listed_as"], how)


def clean_sheet(sheet: DataFrame, city: City = DEFAULT_CITY) -> DataFrame:
    """Parse the labels of a wide bond sheet. The postcode filter runs first, as cleaning strips the postcode."""
    label = F.col("suburb")
    dwelling = F.col("dwelling")
    return sheet.filter(labels.in_postcode_range(label, city)).withColumns(
        {
            "suburb": labels.suburb_name(label, city),
            "dwelling_type": labels.dwelling_type(dwelling),
            "bedrooms": labels.bedrooms(dwelling),
        }
    )


def with_dwelling_scope(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "dwelling_scope", labels.dwelling_scope(F.col("dwelling_type"))
    )


def sheet_quarters(raw: RawTables, table: str = "sub_rents") -> tuple[Quarter, ...]:
    """Return the quarters in a bond sheet's current snapshot, parsed from its column names."""
    return parse_quarter_columns(raw.current(table).columns)


def sheet_series(
    raw: RawTables, table: str, quarters: Sequence[Quarter], city: City = DEFAULT_CITY
) -> DataFrame:
    """Return a cleaned sheet with its values in a `<measure>_series` array, not yet joined to the suburb list."""
    sheet = raw.current(table)
    measure_series = quarter_array(sheet, quarters).alias(
        f"{SHEET_MEASURES[table]}_series"
    )
    return clean_sheet(sheet, city).select(*SERIES_KEYS, measure_series)


def stage_sheet(raw: RawTables, table: str, city: City = DEFAULT_CITY) -> DataFrame:
    """Unpivot one of the three bond sheets to one row per listed suburb, dwelling and quarter, preserving nulls.

    A sheet row is emitted once per matching suburb list entry. Only rents include a quarter_date.
    """
    raw.pin(table, "raw_suburbs")
    measure = SHEET_MEASURES[table]
    quarters = sheet_quarters(raw, table)
    suburb_entries = stage_suburbs(raw).select(F.col("suburb").alias("listed_as"))
    matched = join_suburb_entries(
        sheet_series(raw, table, quarters, city), suburb_entries
    )
    long_df = unpivot_quarters(with_dwelling_scope(matched), quarters, [measure])
    date_columns = ["quarter_date"] if table == "sub_rents" else []
    return long_df.select(
        *SERIES_KEYS, "dwelling_scope", "quarter", *date_columns, measure
    )


def place_labels(city: City = DEFAULT_CITY) -> list[Column]:
    """Return expressions for the cleaned region and area of a raw occupation row."""
    return [
        title_case(F.col("sa4_name")).alias("sa4_area"),
        title_case(
            labels.strip_qualifier(F.col("sa2_name"), city.area_qualifier)
        ).alias("sa2_area"),
    ]


def occupation_labels() -> list[Column]:
    """Return expressions for the cleaned codes and names of a raw occupation row."""
    return [
        F.trim("code_1").alias("occupation_group_code"),
        title_case(F.col("name_1")).alias("occupation_group"),
        F.trim("code_2").alias("occupation_detail_code"),
        title_case(F.col("name_2")).alias("occupation_detail"),
    ]


def projection_years(columns: Sequence[str]) -> list[int]:
    """Return the sorted years parsed from the `sc2_<year>` column names."""
    return sorted(
        int(name[-4:])
        for name in columns
        if re.fullmatch(r"sc2_[0-9]{4}", name.lower())
    )


def clean_occupations(
    snapshot: DataFrame, city: City = DEFAULT_CITY, years: Sequence[int] | None = None
) -> DataFrame:
    """Clean raw occupation labels and parse `sc2_<year>` as whole numbers; invalid counts become null."""
    years = years or projection_years(snapshot.columns)
    if not years:
        raise SchemaError("raw_occupations has no projection columns")
    counts = (
        whole_number(F.expr(f"trim(string(sc2_{year}))")).alias(f"sc2_{year}")
        for year in years
    )
    return snapshot.select(*place_labels(city), *occupation_labels(), *counts)


def unpivot_years(wide_df: DataFrame, **measures: str) -> DataFrame:
    """Unpivot to one row per projection year, preserving nulls. Each measure is read from `<prefix>_<year>`."""
    years = projection_years(wide_df.columns)

    def build_measure_fields(year: int) -> str:
        return ", ".join(
            f"{prefix}_{year} as {measure}" for measure, prefix in measures.items()
        )

    year_structs = ", ".join(
        f"struct({year}L as year, {build_measure_fields(year)})" for year in years
    )
    source_columns = (
        f"{prefix}_{year}" for prefix in measures.values() for year in years
    )
    return wide_df.selectExpr("*", f"inline(array({year_structs}))").drop(
        *source_columns
    )


def stage_occupations(
    raw: RawTables, city: City = DEFAULT_CITY, years: Sequence[int] | None = None
) -> DataFrame:
    """Return the latest occupation projections in long format. Pass `years` to prune the other years' columns."""
    return unpivot_years(
        clean_occupations(raw.current("raw_occupations"), city, years),
        projected_workers="sc2",
    )
