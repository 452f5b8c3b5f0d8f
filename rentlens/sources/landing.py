"""List and read downloaded files in landing folders for ingestion or loading.

A file may be stored under its original name. When the same name is delivered many times, as with paginated fetches or
repeated extracts, it is stored as `<delivery id>@<yyyyMMddTHHmmss.ffffff>@<URL-quoted name>`.

Executors list a folder into a manifest table. A single task lists the direct children of each folder, so write files
to `delivery_path`, which hashes them into subfolders that are listed in parallel. Jobs select files by joining the
manifest and read only the matches, so file contents are never shuffled. The folder may be on any file system that Arrow
supports: a shared mount, HDFS, S3, GCS or Azure.
"""

import logging
import math
import os
import sys
from collections.abc import Iterator
from datetime import datetime
from hashlib import sha256
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rentlens.errors import RejectedInputError
from rentlens.operators.columns import union_all
from rentlens.sources.storage import (
    matching_paths,
    materialize,
    path_exists,
    replace_table,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

_DELIVERY_NAME_PATTERN = (
    r"(?s)\A(-?\d+)@(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d\.\d{6})@(.*)\z"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_ENTRY_SCHEMA = "path string, is_folder boolean, size long, modified long"
_ENTRY_ARROW_TYPE = pa.struct(
    {"path": "string", "is_folder": "bool", "size": "int64", "modified": "int64"}
)
_BYTES_PER_BATCH = 16 << 20
_BYTES_PER_TASK = 4 << 20
_NAMES_PER_MESSAGE = 100


def delivery_name(delivery_id: int, landed_at: datetime, file_name: str) -> str:
    """Return the stored name for one delivery of `file_name`."""
    return f"{delivery_id}@{landed_at.year:04d}{landed_at:%m%dT%H%M%S.%f}@{quote(file_name, safe='')}"


def delivery_path(delivery_id: int, landed_at: datetime, file_name: str) -> str:
    """Prefix `delivery_name` with one of 256 subfolders, chosen by hash so that a retry writes to the same path."""
    name = delivery_name(delivery_id, landed_at, file_name)
    return f"{sha256(name.encode()).hexdigest()[:2]}/{name}"


def list_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Return a manifest (file_id, file_name, landed_at, size, location) of a folder's files, including empty ones.

    Subfolders at each depth, such as years, months and days, are listed in parallel. Names that start with '_'
    or '.' are skipped.
    """
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"No landing folder at {folder}")
    root_uri = (
        folder.replace("s3a://", "s3://", 1)
        if ":" in folder
        else os.path.abspath(folder)
    )

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_path = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for path in batch["path"].to_pylist():
                for entries in batched(
                    _list_entries(file_system, path or root_path), 10_000
                ):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(entries, _ENTRY_ARROW_TYPE)
                    )

    metadata_cols = _file_metadata_columns(
        F.substring_index("path", "/", -1), F.timestamp_millis("modified")
    )
    location = F.struct(F.lit(root_uri).alias("store"), "path").alias("location")
    folders_df = spark.sql("SELECT '' AS path")
    level_dfs = []
    while True:
        listing_df = folders_df.mapInArrow(list_children, _ENTRY_SCHEMA).select(
            *metadata_cols, "size", location, "is_folder"
        )
        level_dfs.append(materialize(listing_df, "manifest"))
        subfolders_df = level_dfs[-1].filter("is_folder").select("location.path")
        if subfolders_df.isEmpty():
            return union_all(level_dfs).filter("NOT is_folder").drop("is_folder")
        folders_df = _repartition_for_parallelism(subfolders_df, "path")


def open_files(manifest_df: DataFrame) -> DataFrame:
    """Read each file in a full or filtered manifest into a file_bytes column.

    Spark passes a task's files to the next Python step in large batches, regardless of the batch size used to read
    them. The task count therefore scales with total bytes, so worker memory does not grow with the archive.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_systems = {}
        for batch in batches:
            contents, buffered_bytes = [], 0
            for row_no, location in enumerate(batch["location"].to_pylist(), 1):
                if location["store"] not in file_systems:
                    file_systems[location["store"]] = fs.FileSystem.from_uri(
                        location["store"]
                    )[0]
                with file_systems[location["store"]].open_input_file(
                    location["path"]
                ) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or row_no == len(batch):
                    yield batch[row_no - len(contents) : row_no].append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    min_partitions = math.ceil(
        (manifest_df.agg(F.sum("size")).first()[0] or 0) / _BYTES_PER_TASK
    )
    return _repartition_for_parallelism(
        manifest_df, "location", min_partitions
    ).mapInArrow(read_files, f"{manifest_df.schema.toDDL()}, file_bytes binary")


def stream_landing(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream (file_id, file_name, landed_at, file_bytes). An empty file triggers a micro-batch but produces no row."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    name = F.url_decode(
        F.replace(
            F.substring_index("_metadata.file_path", "/", -1), F.lit("+"), F.lit("%2B")
        )
    )
    files_df = reader.option("maxFilesPerTrigger", files_per_batch).load(folder)
    return files_df.select(
        *_file_metadata_columns(name, F.col("modificationTime")),
        F.col("content").alias("file_bytes"),
    )


def report_rejected(
    rejected_df: DataFrame, description: str, path: str, strict: bool = False
) -> None:
    """Store the rejected files (file_name, problem) as the table at `location`, and name every one in warnings.

    If `strict` and there are any, raise a RejectedInputError that carries the table.
    """
    report_df = replace_table(
        rejected_df.select("file_name", "problem").orderBy("file_name"), path
    )
    first_message = None
    for batch in batched(_iter_stored_rows(report_df, path), _NAMES_PER_MESSAGE):
        message = f"Rejected {description}, all listed in {path}: " + "; ".join(
            f"{name} ({reason})" for name, reason in batch
        )
        first_message = first_message or message
        log.warning(message)
    if strict and first_message:
        raise RejectedInputError(first_message, report_df)


def _iter_stored_rows(df: DataFrame, path: str) -> Iterator[Row]:
    """Yield stored rows in order, one part file at a time, avoiding shuffle files that cleanup could delete mid-read."""
    spark = df.sparkSession
    for part_path in sorted(matching_paths(spark, f"{path}/part-*")):
        yield from spark.read.schema(df.schema).parquet(part_path).toLocalIterator()


def _list_entries(files: fs.FileSystem, folder: str) -> Iterator[tuple]:
    for entry in files.get_file_info(fs.FileSelector(folder)):
        if entry.base_name.startswith(("_", ".")):
            continue
        if entry.is_file:
            yield entry.path, False, entry.size, entry.mtime_ns // 1_000_000
        else:
            yield entry.path, True, 0, 0


def _repartition_for_parallelism(
    rows: DataFrame, key: str, min_partitions: int = 1
) -> DataFrame:
    """Repartition rows that are small but expensive to process, which Spark would otherwise run in a single task."""
    return rows.repartition(
        max(rows.sparkSession.sparkContext.defaultParallelism, min_partitions), key
    )


def _file_metadata_columns(name: Column, modified: Column) -> list[Column]:
    """Return the file_id, file_name and landed_at columns for a file stored as `name`."""

    def extract_from_name(template: str) -> Column:
        return F.when(
            name.rlike(_DELIVERY_NAME_PATTERN),
            F.regexp_replace(name, _DELIVERY_NAME_PATTERN, template),
        )

    landed_at = extract_from_name("$2-$3-$4 $5:$6:$7").try_cast("timestamp_ntz")
    return [
        F.coalesce(
            extract_from_name("$1").try_cast("bigint"), F.xxhash64(name, modified)
        ).alias("file_id"),
        F.coalesce(F.try_url_decode(extract_from_name("$8")), name).alias("file_name"),
        F.coalesce(landed_at, modified.cast("timestamp_ntz")).alias("landed_at"),
    ]
