"""Fact and dimension tables for the housing and occupation star schemas.

As in SQL, the marts preserve duplicates: the assertions report them, and nothing is silently deduplicated here.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.labels import bedroom_key
from rentlens.functions.periods import Quarter
from rentlens.operators.columns import union_all
from rentlens.operators.joins import null_safe_join, pad_unmatched
from rentlens.operators.reshape import COPIES_COLUMN, replicate_rows, unpivot_quarters
from rentlens.plans import staging
from rentlens.plans.staging import SERIES_KEYS
from rentlens.settings import DEFAULT_CITY, City
from rentlens.sources.storage import materialize
from rentlens.sources.tables import SHEET_MEASURES, RawTables

MEASURES = list(SHEET_MEASURES.values())
HOUSING_COLUMNS = [
    *SERIES_KEYS,
    "dwelling_scope",
    "quarter",
    "quarter_date",
    "year",
    *MEASURES,
]
BOND_TABLES = ("sub_all_bonds", "sub_new_bonds")
JOIN_KEY = ["suburb", "dwelling_type", "bedroom_key"]
# A key is hot (skewed) if its row count across the three sheets exceeds this; a typical key has three rows.
HOT_KEY_THRESHOLD = 64


def with_join_key(series: DataFrame) -> DataFrame:
    """Add `bedroom_key`, completing the JOIN_KEY used to join bond series to rent series."""
    return series.withColumn("bedroom_key", bedroom_key(F.col("bedrooms")))


def housing_fact(
    raw: RawTables,
    city: City = DEFAULT_CITY,
    quarters: Sequence[Quarter] | None = None,
    weighted: bool = False,
) -> DataFrame:
    """Build the fact table of rents, bonds held and new bonds, for all quarters or only the given ones.

    Equivalent to left-joining the staged rents to both staged bond sheets and to the suburb list. The joins run before
    unpivoting, and the fan-out from duplicate suburb entries in each of the four inputs is tracked as a count. If
    `weighted`, that count is kept in COPIES_COLUMN as a row weight; otherwise rows are replicated after the joins.
    """
    raw.pin(*SHEET_MEASURES, "raw_suburbs")
    quarters = staging.sheet_quarters(raw) if quarters is None else quarters
    sheets = {
        table: with_join_key(staging.sheet_series(raw, table, quarters, city))
        for table in SHEET_MEASURES
    }
    bonds = [
        sheets[table].drop("bedrooms").dropna(subset=JOIN_KEY) for table in BOND_TABLES
    ]
    entry_counts = staging.list_entries(raw)
    rents = staging.join_suburb_entries(sheets["sub_rents"], entry_counts)

    # Only suburb entries that match a rent row cause fan-out; the list may contain any number of blank names.
    keys = union_all(
        [
            rents.select(*JOIN_KEY, "list_entries"),
            *(sheet.select(*JOIN_KEY) for sheet in bonds),
        ]
    )
    key_stats = keys.groupBy(*JOIN_KEY).agg(
        F.count("*").alias("count"), F.max("list_entries").alias("list_entries")
    )
    max_rows, max_entries = (
        key_stats.agg(F.max("count"), F.max("list_entries")).first()
        if quarters
        else (0, 0)
    )
    if (max_rows or 0) > HOT_KEY_THRESHOLD:
        series = _join_bonds_with_hot_keys(
            rents,
            bonds,
            materialize(
                key_stats.filter(F.col("count") > HOT_KEY_THRESHOLD), "hot-keys"
            ),
        )
    else:
        series = _join_bonds(rents, bonds)

    match_conditions = [
        F.col(f"{SHEET_MEASURES[table]}_series").isNotNull() for table in BOND_TABLES
    ]
    match_conditions.append(F.col("suburb") == F.col("listed_as"))
    entry_count = F.col("list_entries")
    series = series.withColumn(
        COPIES_COLUMN,
        math.prod(
            (
                F.when(condition, entry_count).otherwise(1)
                for condition in match_conditions
            ),
            start=entry_count,
        ),
    )
    if not weighted:
        series = replicate_rows(series, most=(max_entries or 1) ** 4)
    fact = unpivot_quarters(staging.with_dwelling_scope(series), quarters, MEASURES)
    return fact.select(*HOUSING_COLUMNS, *([COPIES_COLUMN] if weighted else []))


def _join_bonds(rents: DataFrame, bonds: list[DataFrame]) -> DataFrame:
    """Left-join the rents to each bond sheet on JOIN_KEY, reusing the same partitioning."""
    return reduce(
        lambda series, sheet: series.join(sheet, JOIN_KEY, "left"), bonds, rents
    )


def _join_bonds_with_hot_keys(
    rents: DataFrame, bonds: list[DataFrame], hot_keys: DataFrame
) -> DataFrame:
    """Return the same rows as `_join_bonds`, joining hot keys separately so Spark can split skew on either side."""

    def filter_sheets(how: str) -> list[DataFrame]:
        return [
            null_safe_join(sheet, hot_keys, JOIN_KEY, how) for sheet in (rents, *bonds)
        ]

    (regular_rents, *regular_bonds), (hot_series, *hot_bonds) = filter_sheets(
        "left_anti"
    ), filter_sheets("left_semi")
    for padded_bonds in pad_unmatched(hot_series, hot_bonds, JOIN_KEY):
        hot_series = null_safe_join(hot_series, padded_bonds, JOIN_KEY)
    return _join_bonds(regular_rents, regular_bonds).unionByName(hot_series)


def suburb_dimension(raw: RawTables, city: City = DEFAULT_CITY) -> DataFrame:
    """Return suburbs with rent rows. Coordinates require an exact name match, so 'McTarlo' does not match 'Mctarlo'."""
    entries = staging.stage_suburbs(raw).selectExpr(
        "suburb as listed_as", "true as exact", "longitude", "latitude"
    )
    # Inexact spellings match one placeholder per name, allowing an inner join in which Spark can split skewed keys.
    placeholders = entries.selectExpr("listed_as", "false as exact").distinct()
    rent_suburbs = (
        staging.clean_sheet(raw.current("sub_rents").dropna(subset="suburb"), city)
        .select("suburb")
        .distinct()
    )
    keyed_suburbs = staging.with_suburb_join_key(rent_suburbs).withColumn(
        "exact", F.col("suburb") == F.col("listed_as")
    )
    matched = null_safe_join(
        keyed_suburbs,
        entries.unionByName(placeholders, allowMissingColumns=True),
        ["listed_as", "exact"],
    )
    return matched.select("suburb", "longitude", "latitude")


def occupation_fact(
    raw: RawTables, city: City = DEFAULT_CITY, years: Sequence[int] | None = None
) -> DataFrame:
    """Return projected workers by area, detailed occupation and year, without aggregation."""
    staged = staging.stage_occupations(raw, city, years)
    return staged.select(
        "sa2_area", "occupation_detail_code", "year", "projected_workers"
    )


def occupation_dimension(raw: RawTables) -> DataFrame:
    """Return distinct pairs of occupation group and detailed occupation; a code with two names yields two rows."""
    names = raw.current("raw_occupations").select(
        "code_1", "name_1", "code_2", "name_2"
    )
    return _distinct_cleaned_rows(names, staging.occupation_labels())


def geography_dimension(raw: RawTables, city: City = DEFAULT_CITY) -> DataFrame:
    """Return distinct pairs of region and area; an area in two regions yields two rows."""
    return _distinct_cleaned_rows(
        raw.current("raw_occupations").select("sa4_name", "sa2_name"),
        staging.place_labels(city),
    )


def _distinct_cleaned_rows(
    df: DataFrame, cleaning_exprs: Sequence[Column]
) -> DataFrame:
    """Deduplicate before and after cleaning, so each distinct raw row is cleaned only once.

    Without the `inline` generator, Spark would merge the two steps and push later filters down, cleaning every row.
    """
    return df.distinct().select(F.inline(F.array(F.struct(*cleaning_exprs)))).distinct()
