"""Read Parquet extracts stored as bytes, in parallel across files.

Spark's built-in reader needs one schema for all files and fails the scan on a corrupt file. Delivered files
have different schemas and must succeed or fail independently, so tasks read them with Arrow.
"""

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rentlens.functions.labels import table_name

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOAD_ORDER = ("landed_at", "file_name", "file_id")
# Lineage columns added to every loaded row to trace it back to its source file.
LINEAGE = StructType(
    [StructField("_file_id", LongType()), StructField("_landed_at", TimestampNTZType())]
)
RESERVED_COLUMNS = (*LINEAGE.names, "load_batch")

_INSPECTION_SCHEMA = "columns array<struct<name: string, type: string>>, schema_json string, row_count bigint, problem string"
_READ_ERRORS = (
    pa.ArrowInvalid,
    pa.ArrowNotImplementedError,
    OSError,
    TypeError,
    ValueError,
)


def stored_name(column: str) -> str:
    """Return the target name for a source column, appending '_' if needed to avoid a reserved column name."""
    return f"{column}_" if column.lower().rstrip("_") in RESERVED_COLUMNS else column


def select_parquet_files(files: DataFrame) -> DataFrame:
    """Filter landed files to Parquet extracts and add each file's target table_name."""
    return files.where(F.col("file_name").endswith(".parquet")).withColumn(
        "table_name", table_name(F.col("file_name"))
    )


def inspect_extracts(extracts: DataFrame) -> DataFrame:
    """Inspect each file, replacing its bytes with digest, columns, schema_json, row_count and problem (null if valid)."""
    files = extracts.select(
        *LOAD_ORDER,
        "table_name",
        F.sha2("file_bytes", 256).alias("digest"),
        "file_bytes",
    )
    inspection_schema = StructType.fromDDL(_INSPECTION_SCHEMA)
    arrow_schema = to_arrow_schema(inspection_schema)

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.RecordBatch.from_pylist(
                [_inspect_parquet(content) for content in batch["file_bytes"]],
                arrow_schema,
            )
            metadata = batch.drop_columns("file_bytes")
            yield pa.record_batch(
                metadata.columns + results.columns,
                metadata.schema.names + results.schema.names,
            )

    inspected_df = files.mapInArrow(
        inspect_partition,
        StructType(files.schema.fields[:-1] + inspection_schema.fields),
    )
    return inspected_df.withColumn(
        "problem",
        F.coalesce("problem", F.when(F.col("table_name") == "", "no table name")),
    )


def first_schemas(inspected_df: DataFrame) -> DataFrame:
    """Return table_columns and table_schema from the first valid file for each table_name."""
    sort_key = F.struct(*LOAD_ORDER)
    agg_exprs = F.min_by("columns", sort_key).alias("table_columns"), F.min_by(
        "schema_json", sort_key
    ).alias("table_schema")
    return (
        inspected_df.where(F.col("problem").isNull())
        .groupBy("table_name")
        .agg(*agg_exprs)
    )


def parse_table_schema(schema_row: Row) -> StructType:
    """Parse the table schema from a row returned by `first_schemas`."""
    return StructType.fromJson(json.loads(schema_row.table_schema))


def read_extract_rows(extracts: DataFrame, schema: StructType) -> DataFrame:
    """Read rows from readable extracts, cast them to `schema` and append the LINEAGE columns.

    Columns are matched by name, case-insensitively; missing columns are null and extra columns are dropped.
    A file is skipped entirely if any of its values cannot be cast.
    """
    target_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, landed_at, content in zip(*batch.columns):
                for rows in _convert_batches(content, target_schema):
                    lineage = [
                        pa.repeat(file_id, len(rows)),
                        pa.repeat(landed_at, len(rows)),
                    ]
                    yield pa.record_batch(
                        rows.columns + lineage, target_schema.names + LINEAGE.names
                    )

    files = extracts.select("file_id", "landed_at", "file_bytes")
    return files.mapInArrow(read_partition, StructType(schema.fields + LINEAGE.fields))


def _open_parquet(content: pa.BinaryScalar) -> pq.ParquetFile:
    return pq.ParquetFile(pa.BufferReader(content.as_buffer()))


def _inspect_parquet(content: pa.BinaryScalar) -> dict:
    try:
        file = _open_parquet(content)
        arrow_schema = file.schema_arrow
        fields = [
            arrow_schema.field(position)
            for position in _column_positions(arrow_schema).values()
        ]
        spark_schema = StructType(
            [
                StructField(stored_name(field.name), _to_spark_type(field.type))
                for field in fields
            ]
        )
        columns = [
            {"name": field.name, "type": spark_field.dataType.simpleString()}
            for field, spark_field in zip(fields, spark_schema)
        ]
        # A file with a valid footer can still have corrupt pages, so count rows by decoding them.
        row_count = sum(len(batch) for batch in file.iter_batches(use_threads=False))
    except _READ_ERRORS:
        return {"problem": "unreadable"}
    problem = None if columns else "no columns"
    return {
        "columns": columns,
        "schema_json": spark_schema.json(),
        "row_count": row_count,
        "problem": problem,
    }


def _column_positions(schema: pa.Schema) -> dict[str, int]:
    """Map each upper-cased target column name to the position of its first occurrence."""
    positions = {}
    for position, name in enumerate(schema.names):
        positions.setdefault(stored_name(name).upper(), position)
    return positions


def _to_spark_type(dtype: pa.DataType) -> DataType:
    """Convert an Arrow type to a Spark type. Types with no Spark equivalent are stored as strings."""
    if pa.types.is_struct(dtype):
        if len({field.name.upper() for field in dtype}) < dtype.num_fields:
            raise TypeError("Two fields of a struct differ only in case")
        return StructType(
            [StructField(field.name, _to_spark_type(field.type)) for field in dtype]
        )
    if pa.types.is_map(dtype):
        return MapType(_to_spark_type(dtype.key_type), _to_spark_type(dtype.item_type))
    if pa.types.is_nested(dtype):
        return ArrayType(_to_spark_type(dtype.value_type))
    if (
        pa.types.is_null(dtype)
        or pa.types.is_time(dtype)
        or (pa.types.is_decimal(dtype) and dtype.precision > 38)
    ):
        return StringType()
    return (
        LongType()
        if pa.types.is_unsigned_integer(dtype)
        else from_arrow_type(dtype, prefer_timestamp_ntz=True)
    )


def _convert_batches(
    content: pa.BinaryScalar, target_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    file = _open_parquet(content)
    source_schema = file.schema_arrow
    positions = _column_positions(source_schema)
    column_mapping = [
        (field.type, positions.get(field.name.upper())) for field in target_schema
    ]

    def cast_batches() -> Iterator[pa.RecordBatch]:
        for batch in file.iter_batches(use_threads=False):
            columns = [
                pa.nulls(len(batch), dtype) if pos is None else batch[pos].cast(dtype)
                for dtype, pos in column_mapping
            ]
            yield pa.record_batch(columns, schema=target_schema)

    if any(
        pos is not None and source_schema.field(pos).type != dtype
        for dtype, pos in column_mapping
    ):
        # Validate the casts first, so the file loads all-or-nothing without buffering all its rows in memory.
        try:
            for _ in cast_batches():
                pass
        except _READ_ERRORS:
            return
    yield from cast_batches()
