"""Data quality checks and profiling.

Each rule defines a `suspect` row filter, lists its `violations` (empty if it passes) and counts its `failures`.
In reports, each row of a weighted table is counted according to its weight.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.text import quote_identifier
from rentlens.operators.columns import union_all
from rentlens.operators.reshape import COPIES_COLUMN, row_weight


@dataclass(frozen=True)
class NotNull:
    """The column must not contain nulls."""

    name: ClassVar[str] = "not_null"
    table: str
    column: str
    severity: str = "error"

    def suspect(self) -> Column:
        return F.col(self.column).isNull()

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.suspect())

    def failures(self, occurrences: Column) -> Column:
        return F.sum(occurrences)


@dataclass(frozen=True)
class Unique:
    """Non-null values in the column must be unique."""

    name: ClassVar[str] = "unique"
    table: str
    column: str
    severity: str = "error"

    def suspect(self) -> Column:
        return F.col(self.column).isNotNull()

    def violations(self, df: DataFrame) -> DataFrame:
        counts = (
            df.filter(self.suspect())
            .groupBy(self.column)
            .agg(F.count("*").alias("occurrences"))
        )
        return counts.filter(F.col("occurrences") > 1)

    def failures(self, occurrences: Column) -> Column:
        return F.count_if(occurrences > 1)


@dataclass(frozen=True)
class AcceptedValues:
    """Non-null values must be in `values` for rows matching the SQL condition `where`."""

    name: ClassVar[str] = "accepted_values"
    table: str
    column: str
    values: tuple
    where: str = "true"
    severity: str = "error"

    def suspect(self) -> Column:
        return F.expr(self.where) & ~F.col(self.column).isin(*self.values)

    def violations(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(self.suspect())
            .groupBy(self.column)
            .agg(F.count("*").alias("occurrences"))
        )

    def failures(self, occurrences: Column) -> Column:
        return F.count(occurrences)


@dataclass(frozen=True)
class ExactRowCount:
    """The table must have exactly `expected` rows."""

    name: ClassVar[str] = "exact_row_count"
    column: ClassVar[None] = None
    table: str
    expected: int
    severity: str = "error"

    def suspect(self) -> Column:
        return F.lit(True)

    def violations(self, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("row_count")).filter(
            F.col("row_count") != self.expected
        )

    def failures(self, occurrences: Column) -> Column:
        return (F.coalesce(F.sum(occurrences), F.lit(0)) != self.expected).cast(
            "bigint"
        )


Rule = NotNull | Unique | AcceptedValues | ExactRowCount


def select_values_to_check(
    df: DataFrame, rules: Sequence[Rule], *extra_columns: Column | str
) -> DataFrame:
    """Return (COPIES_COLUMN, rule_no, column_name, value) per row and rule whose `suspect` matches it, in one pass."""
    rule_structs = [
        F.struct(
            F.lit(rule_no).alias("rule_no"),
            F.lit(rule.column).cast("string").alias("column_name"),
            (F.col(rule.column) if rule.column else F.lit(None))
            .cast("string")
            .alias("value"),
            rule.suspect().alias("suspect"),
        )
        for rule_no, rule in enumerate(rules)
    ]
    any_suspect = F.array_contains(F.array(*(rule.suspect() for rule in rules)), True)
    exploded = df.filter(any_suspect).select(
        *extra_columns,
        row_weight(df).alias(COPIES_COLUMN),
        F.inline(F.array(*rule_structs)),
    )
    return exploded.filter("suspect").drop("suspect")


def build_check_report(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule with its failure count and status ('pass', 'warn' or 'fail'). Scans each table once."""
    table_names = dict.fromkeys(rule.table for rule in rules)
    report = union_all(
        _build_table_report(tables[name], [r for r in rules if r.table == name])
        for name in table_names
    )
    status = (
        F.when(F.col("failures") == 0, "pass")
        .when(F.col("severity") == "warn", "warn")
        .otherwise("fail")
    )
    return report.withColumn("status", status)


def _build_table_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    # A rule's `failures` is an aggregate over the occurrence counts of its distinct suspect values.
    counts = (
        select_values_to_check(df, rules)
        .groupBy("rule_no", "value")
        .agg(F.sum(COPIES_COLUMN).alias("count"))
    )
    results = [
        F.struct(
            F.lit(rule.table).alias("table_name"),
            F.lit(rule.column).cast("string").alias("column_name"),
            F.lit(rule.name).alias("rule"),
            F.lit(rule.severity).alias("severity"),
            F.coalesce(
                rule.failures(F.when(F.col("rule_no") == rule_no, F.col("count"))),
                F.lit(0),
            ).alias("failures"),
        )
        for rule_no, rule in enumerate(rules)
    ]
    return counts.agg(F.array(*results).alias("outcomes")).select(F.inline("outcomes"))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return column_name, data_type, row_count and null_count for each column in one pass. Supports empty input."""
    null_count_exprs = ", ".join(
        f"count_if({quote_identifier(name)} is null)" for name in df.columns
    )
    counts = df.selectExpr(
        "count(*) as row_count", f"array({null_count_exprs}) as nulls"
    )
    column_counts = counts.select(
        "row_count", F.posexplode("nulls").alias("position", "null_count")
    )
    return column_counts.select(*_column_metadata(df.dtypes), "row_count", "null_count")


def profile_values(df: DataFrame, group_col: str) -> DataFrame:
    """Group by `group_col` and return each remaining column's type and exact row, null and distinct counts.

    Counts are pre-aggregated by (column, value), so frequent values are combined before the shuffle.
    """
    columns = [(name, dtype) for name, dtype in df.dtypes if name != group_col]
    # Adding zero normalizes -0.0 to 0.0; otherwise they would differ when cast to string.
    exprs = (
        quote_identifier(name) + (" + 0" if dtype in ("float", "double") else "")
        for name, dtype in columns
    )
    cast_exprs = ", ".join(f"cast({expr} as string)" for expr in exprs)
    return (
        df.selectExpr(
            group_col, f"posexplode(array({cast_exprs})) as (position, value)"
        )
        .groupBy(group_col, "position", "value")
        .count()
        .groupBy(group_col, "position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
        )
        .select(
            group_col,
            *_column_metadata(columns),
            "row_count",
            "null_count",
            "distinct_count",
        )
        .withColumn("all_null", F.col("null_count") == F.col("row_count"))
    )


def _column_metadata(columns: Sequence[tuple[str, str]]) -> list[Column]:
    names, dtypes = zip(*columns)
    return [
        F.get(F.lit(list(names)), F.col("position")).alias("column_name"),
        F.get(F.lit(list(dtypes)), F.col("position")).alias("data_type"),
    ]
