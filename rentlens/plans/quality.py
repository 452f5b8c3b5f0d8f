"""Data quality rules for the marts, and queries that locate their violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.labels import ALL_DWELLINGS
from rentlens.operators.checks import (
    AcceptedValues,
    ExactRowCount,
    NotNull,
    Rule,
    Unique,
    select_values_to_check,
)
from rentlens.operators.columns import union_all
from rentlens.operators.reshape import COPIES_COLUMN, row_weight
from rentlens.plans.marts import MEASURES
from rentlens.plans.staging import SERIES_KEYS, join_suburb_entries
from rentlens.settings import DEFAULT_CITY, City

# The column in each mart that identifies the entity a violation belongs to.
ENTITY_COLUMNS = {
    "fct_housing": "suburb",
    "fct_occupations": "sa2_area",
    "dim_sa_geography": "sa2_area",
    "dim_occupations": "occupation_detail_code",
}

# Not a mart rule, but duplicates in the suburb list cause join fan-out in the housing fact.
SUBURB_LIST_RULE = Unique("stg_suburbs", "suburb")


def mart_rules(city: City = DEFAULT_CITY) -> list[Rule]:
    """Return the 17 data quality rules for the marts."""
    return [
        ExactRowCount("dim_suburbs", city.expected_suburbs, severity="warn"),
        NotNull("fct_housing", "suburb"),
        NotNull("fct_housing", "dwelling_type"),
        NotNull("fct_housing", "quarter"),
        NotNull("fct_housing", "year"),
        AcceptedValues(
            "fct_housing",
            "dwelling_type",
            ("Flat", "House", "Townhouse", ALL_DWELLINGS),
        ),
        AcceptedValues("fct_housing", "bedrooms", (1, 2, 3, 4)),
        NotNull("fct_occupations", "year"),
        NotNull("dim_sa_geography", "sa4_area"),
        NotNull("dim_sa_geography", "sa2_area"),
        Unique("dim_sa_geography", "sa2_area"),
        NotNull("dim_occupations", "occupation_group_code"),
        NotNull("dim_occupations", "occupation_group"),
        NotNull("dim_occupations", "occupation_detail_code"),
        NotNull("dim_occupations", "occupation_detail"),
        Unique("dim_occupations", "occupation_detail_code"),
        Unique("dim_occupations", "occupation_detail"),
    ]


def failed_rules(report: DataFrame) -> list[str]:
    """Return the names of the failed rules in a report with one row per rule. Warnings do not fail a run."""
    failed = report.filter(F.col("status") == "fail").collect()
    return sorted(
        f"{row.table_name}.{row.column_name or '*'} {row.rule}" for row in failed
    )


def null_violations(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Count the rows that violate the not-null rules per table, column and entity (`member`)."""
    rules = [rule for rule in rules if isinstance(rule, NotNull)]
    nulls = union_all(
        select_values_to_check(
            tables[table],
            [rule for rule in rules if rule.table == table],
            F.lit(table).alias("table_name"),
            F.col(ENTITY_COLUMNS[table]).alias("member"),
        )
        for table in dict.fromkeys(rule.table for rule in rules)
    )
    return nulls.groupBy("table_name", "column_name", "member").agg(
        F.sum(COPIES_COLUMN).alias("failing_rows")
    )


def duplicate_values(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return the values that violate the uniqueness rules, with their occurrence counts."""
    return union_all(
        rule.violations(tables[rule.table]).select(
            F.lit(rule.table).alias("table_name"),
            F.lit(rule.column).alias("column_name"),
            F.col(rule.column).alias("repeated_value"),
            "occurrences",
        )
        for rule in rules
        if isinstance(rule, Unique)
    )


def unaccepted_values(fact: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the housing fact values that violate the accepted-values rules, with row and suburb counts."""
    rules = [
        rule
        for rule in rules
        if isinstance(rule, AcceptedValues) and rule.table == "fct_housing"
    ]
    return (
        select_values_to_check(fact, rules, "suburb")
        .groupBy("column_name", F.col("value").alias("bad_value"))
        .agg(
            F.sum(COPIES_COLUMN).alias("occurrences"),
            F.count_distinct("suburb").alias("suburbs"),
        )
    )


def grain_violations(fact: DataFrame, suburb_entries: DataFrame) -> DataFrame:
    """Return the duplicate keys in the housing fact.

    `variants` = 1 indicates exact duplicates, and `list_entries` > 1 indicates fan-out from the suburb list.
    """
    grain_keys = [*SERIES_KEYS, "quarter"]
    duplicates = (
        fact.groupBy(*grain_keys, *MEASURES)
        .agg(F.sum(row_weight(fact)).alias("count"))
        .groupBy(*grain_keys)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .filter(F.col("row_count") > 1)
    )
    return join_suburb_entries(duplicates, suburb_entries, "left").select(
        *grain_keys, "row_count", "variants", "list_entries"
    )
