"""Reshaping from wide format (one column per period) to long format (one row per period).

Periods are kept in one array per measure and exploded last, so that joins and aggregations
shuffle each series once instead of once per quarter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.periods import (
    Quarter,
    calendar_columns_at,
    parse_quarter_columns,
)

# Weight column of a weighted table: the number of identical rows that each row represents.
COPIES_COLUMN = "row_copies"
# Maximum number of chunks that one task splits a row into.
_CHUNKS = 4096


def quarter_value_exprs(sheet: DataFrame, quarters: Sequence[Quarter]) -> list[str]:
    """Return a SQL expression for each quarter's value in a wide sheet, using null for missing quarters."""
    available = set(parse_quarter_columns(sheet.columns))
    return [
        f"try_cast({quarter.column if quarter in available else 'null'} as bigint)"
        for quarter in quarters
    ]


def array_from_exprs(exprs: Sequence[str]) -> Column:
    """Build an array column from SQL expressions. An empty input gives an empty array<bigint>."""
    return F.expr(
        f"array({', '.join(exprs)})" if exprs else "cast(array() as array<bigint>)"
    )


def quarter_array(
    sheet: DataFrame, quarters: Sequence[Quarter], template: str = "{0}"
) -> Column:
    """Build an array column by applying the SQL `template` to each quarter's value."""
    return array_from_exprs(
        [template.format(expr) for expr in quarter_value_exprs(sheet, quarters)]
    )


def unpivot_quarters(
    series: DataFrame, quarters: Sequence[Quarter], measures: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per series and quarter, preserving nulls.

    Each measure is read from the array `<measure>_series`. The `position`, quarter, quarter_date and
    year columns identify the row's quarter.
    """
    position = F.col("position")
    positions = F.expr(
        f"cast(array({', '.join(map(str, range(len(quarters))))}) as array<int>)"
    )
    measure_cols = {
        measure: F.get(f"{measure}_series", position) for measure in measures
    }
    return series.withColumn("position", F.explode(positions)).withColumns(
        calendar_columns_at(quarters, position) | measure_cols
    )


def row_weight(df: DataFrame) -> Column:
    """Return each row's weight: COPIES_COLUMN if present, otherwise 1."""
    return (
        F.col(COPIES_COLUMN) if COPIES_COLUMN in df.columns else F.lit(1).cast("bigint")
    )


def replicate_rows(df: DataFrame, most: int) -> DataFrame:
    """Replicate each row by its COPIES_COLUMN value, which must be between 1 and `most`.

    If `most` is large, the copies are first split into chunks and repartitioned across all tasks.
    """
    chunk_size, copies = 1, F.col(COPIES_COLUMN)
    while chunk_size * _CHUNKS < most:
        chunk_size *= _CHUNKS
    while chunk_size > 1:
        df = df.withColumn(
            "done", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(chunk_size)))
        )
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = (
            df.withColumn(
                COPIES_COLUMN, F.least(copies - F.col("done"), F.lit(chunk_size))
            )
            .drop("done")
            .repartition(num_partitions)
        )
        chunk_size //= _CHUNKS
    return df.withColumn("copy_no", F.explode(F.sequence(F.lit(1), copies))).drop(
        "copy_no", COPIES_COLUMN
    )
