"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: DataFrame | list, expected: list) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding errors."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(map(tuple, actual), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        expected_types = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(result.columns, result.types)
        ]
        assert df.dtypes == expected_types, f"{df.dtypes} != {expected_types}"
        assert_same_rows(df, result.fetchall())


def _order(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [value is None for value in row],
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
