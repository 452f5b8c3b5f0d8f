"""Column and schema operators for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rentlens.errors import SchemaError
from rentlens.functions.text import quote_identifier


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise SchemaError if any required column is missing. Names are compared case-insensitively."""
    existing_columns = {name.lower() for name in df.columns}
    missing = [
        name for name in required_columns if name.lower() not in existing_columns
    ]
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


def diff_schemas(existing: StructType, incoming: StructType) -> dict[str, str]:
    """Map each changed column to 'added', 'removed' or 'retyped', ignoring case and column order."""
    old, new = (
        {f.name.lower(): f.dataType.simpleString() for f in schema}
        for schema in (existing, incoming)
    )
    return {
        name: (
            "added" if name not in old else "removed" if name not in new else "retyped"
        )
        for name in sorted(old.keys() | new.keys())
        if old.get(name) != new.get(name)
    }


def require_same_columns(existing: StructType, incoming: StructType) -> None:
    """Raise SchemaError if a column was added, was removed or changed type."""
    changes = diff_schemas(existing, incoming)
    if changes:
        raise SchemaError(
            "Columns changed: "
            + ", ".join(f"{name} {change}" for name, change in changes.items())
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match `schema`. Missing columns become null; invalid or lossy casts fail."""
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    columns = []
    for field in schema:
        source_type = source_types.get(field.name.lower())
        value = (
            F.lit(None) if source_type is None else F.col(quote_identifier(field.name))
        )
        converted = value.try_cast(field.dataType)
        if source_type not in (None, field.dataType):
            is_lossless = (
                converted.isNotNull()
                if isinstance(source_type, StringType)
                else converted.try_cast(source_type) == value
            )
            cast_error = F.raise_error(
                F.lit(f"A value of {field.name} does not convert")
            )
            converted = F.when(value.isNull() | is_lossless, converted).otherwise(
                cast_error
            )
        columns.append(converted.alias(field.name))
    return df.select(*columns)


def upper_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.upper() for name in df.columns))


def lower_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_by_values(
    df: DataFrame, column: str, values: Sequence[str] | None
) -> DataFrame:
    """Return the rows whose `column` is in `values`, or all rows if `values` is None."""
    return df if values is None else df.filter(F.col(column).isin(list(values)))
