"""Load extracts into raw tables idempotently, matching columns by name and recording outcomes in a ledger.

A run writes one batch to each table and then commits it by writing the same batch to the ledger. Readers
see only committed batches, so a run that fails in between exposes no rows, and the next run rewrites
that batch. A store supports only one writer at a time.

The ledger also assigns each file to a snapshot: the files of one run form one snapshot per table, and a later
run can append to it by passing its timestamp. A table with its own snapshot_ts column keeps those timestamps instead.
"""

import logging
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cache, partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlens.functions.labels import table_name
from rentlens.functions.periods import parse_quarter_columns
from rentlens.operators.columns import conform_to_schema, lower_case_columns, union_all
from rentlens.operators.joins import splittable_join
from rentlens.operators.snapshots import get_latest_snapshot, timestamp_ntz_literal
from rentlens.session import run_concurrently
from rentlens.sources import extracts
from rentlens.sources.batches import BatchTable
from rentlens.sources.landing import list_landing, open_files, report_rejected
from rentlens.sources.storage import matching_paths, materialize, path_exists
from rentlens.sources.tables import RawTables

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = (
    "file_id bigint, file_name string, table_name string, status string, rows_loaded bigint, "
    "landed_at timestamp_ntz, digest string, problem string"
)
_CONTENT_KEY = ["file_name", "digest"]


@dataclass(frozen=True)
class PendingLoad:
    """An uncommitted `batch`, invisible to readers until its `outcomes` are recorded in the ledger."""

    batch: int
    outcomes: DataFrame


class RawStore:
    """The raw tables and their ledger under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._ledger = BatchTable(spark, f"{root}/ledger")

    def ledger(self) -> DataFrame:
        """Return each processed file's status ('LOADED', 'SKIPPED' or 'FAILED'), row count, error and snapshot_ts."""
        batches = self._ledger.batches()
        if not batches:
            return self.spark.createDataFrame(
                [], f"{_LEDGER_SCHEMA}, snapshot_ts timestamp_ntz, load_batch int"
            ).limit(0)
        return self._ledger.read_batches(batches)

    def tables(self) -> dict[str, DataFrame]:
        """Return the raw tables by name, with the lineage columns `_file_id` and `_landed_at`."""
        return {
            name: self._read(name, batches).drop("load_batch")
            for name, batches in self._batches().items()
        }

    def raw_tables(self) -> RawTables:
        """Return the tables as model inputs. The ledger determines the latest snapshot, even if it is empty."""
        batches, ledger = self._batches(), self.ledger()

        @cache
        def read_table(name: str) -> DataFrame:
            if name.upper() not in batches:
                raise FileNotFoundError(
                    f"No table {name.upper()} has been loaded into {self.root}"
                )
            return lower_case_columns(self._read(name.upper(), batches[name.upper()]))

        @cache
        def get_snapshot_files(name: str) -> DataFrame:
            # Materialize, or Spark would overestimate this file list's size and broadcast the table instead.
            return materialize(
                _resolve_snapshot_files(ledger, name.upper()), "snapshot-files"
            )

        def read_history(name: str) -> DataFrame:
            df = read_table(name)
            if "snapshot_ts" not in df.columns:
                df = df.join(get_snapshot_files(name), ["_file_id", "load_batch"])
            return df.drop(*extracts.RESERVED_COLUMNS)

        def read_current(name: str) -> DataFrame:
            if "snapshot_ts" in read_table(name).columns:
                return get_latest_snapshot(read_history(name))
            snapshots = (
                get_snapshot_files(name)
                .groupBy("snapshot_ts")
                .agg(F.collect_set("load_batch"))
            )
            latest_ts, snapshot_batches = snapshots.orderBy(
                F.desc("snapshot_ts")
            ).first()
            latest_files = get_snapshot_files(name).filter(
                F.col("snapshot_ts") == timestamp_ntz_literal(latest_ts)
            )
            df = lower_case_columns(self._read(name.upper(), sorted(snapshot_batches)))
            snapshot_df = df.join(latest_files, ["_file_id", "load_batch"], "left_semi")
            return snapshot_df.withColumn(
                "snapshot_ts", timestamp_ntz_literal(latest_ts)
            ).drop(*extracts.RESERVED_COLUMNS)

        return RawTables(read_history, read_current, quarters=())

    def load_folder(
        self, landing_dir: str, strict: bool = True, snapshot: datetime | None = None
    ) -> DataFrame:
        """Load the Parquet files in `landing_dir` that are not yet in the ledger, and return the ledger.

        The files form a new snapshot, or are appended to `snapshot` if given. A failed file does not stop the others
        and is left in place for inspection. At the end of the run, failed files are logged as warnings and, if
        `strict`, reported in a RejectedInputError.
        """
        pending = self.write_rows(landing_dir)
        if pending:
            self.record(pending, strict, snapshot)
        return self.ledger()

    def write_rows(self, landing_dir: str) -> PendingLoad | None:
        """Write an uncommitted batch, or return None if no files are new. Files already in the ledger are not opened."""
        landed_files = extracts.select_parquet_files(
            list_landing(self.spark, landing_dir)
        )
        new_files = landed_files.join(
            self.ledger().select("file_id"), "file_id", "left_anti"
        )
        files = materialize(
            extracts.inspect_extracts(open_files(new_files)), "extracts"
        )
        if files.isEmpty():
            log.warning("No new Parquet files in %s", landing_dir)
            return None

        batch = self._ledger.next_batch()
        schemas = self._schemas()
        first_file_id = F.min_by("file_id", F.struct(*extracts.LOAD_ORDER)).alias(
            "file_id"
        )
        new_content = splittable_join(
            files.filter("problem is null"), self._loaded(), _CONTENT_KEY, "left_anti"
        )
        files_to_load = (
            new_content.groupBy(*_CONTENT_KEY).agg(first_file_id).select("file_id")
        )
        files_to_load = materialize(
            landed_files.join(files_to_load, "file_id", "left_semi"), "attempts"
        )

        def append_to_table(name: str, schema: StructType) -> DataFrame:
            table_files = open_files(files_to_load.filter(F.col("table_name") == name))
            self._table(name).write(
                batch, extracts.read_extract_rows(table_files, schema)
            )
            return self._read(name, [batch]).select(
                F.col("_file_id").alias("file_id"), F.lit(1).alias("written")
            )

        append_tasks = {
            schema_row.table_name: partial(
                append_to_table,
                schema_row.table_name,
                schemas.get(schema_row.table_name)
                or extracts.parse_table_schema(schema_row),
            )
            for schema_row in extracts.first_schemas(new_content).collect()
        }
        written = [
            files_to_load.select("file_id", F.lit(0).alias("written")),
            *run_concurrently(self.spark, append_tasks).values(),
        ]
        row_counts = (
            union_all(written).groupBy("file_id").agg(F.sum("written").alias("written"))
        )
        return PendingLoad(
            batch, _build_ledger_rows(files.join(row_counts, "file_id", "left"))
        )

    def record(
        self,
        pending: PendingLoad,
        strict: bool = True,
        snapshot: datetime | None = None,
    ) -> None:
        """Commit a pending load to the ledger, making its rows visible, and report failures."""
        outcomes = pending.outcomes.to(StructType.fromDDL(_LEDGER_SCHEMA))
        self._ledger.write(
            pending.batch,
            outcomes.withColumn(
                "snapshot_ts", timestamp_ntz_literal(snapshot or _utc_now())
            ),
        )
        failed_files = self._ledger.read_batches([pending.batch]).filter(
            F.col("status") == "FAILED"
        )
        report_rejected(
            failed_files, "extracts", f"{self.root}/rejected/{pending.batch}", strict
        )

    def load_datasets(self, raw_dir: str) -> DataFrame:
        """Load each ingested `<name>.parquet` dataset as one snapshot, and return the ledger.

        Spark reads a dataset of any size in parallel, and the table schema evolves to include new quarter columns.
        A dataset with the same rows as its table's latest load is skipped. A failed dataset does not stop the
        others, is reported in a RejectedInputError at the end, and is retried by the next run.
        """
        if not path_exists(self.spark, raw_dir):
            raise FileNotFoundError(f"No raw folder at {raw_dir}")
        paths = matching_paths(self.spark, f"{raw_dir}/*.parquet")
        if not paths:
            log.warning("No Parquet datasets in %s", raw_dir)
            return self.ledger()
        batch = self._ledger.next_batch()
        schemas = self._schemas()
        now = _utc_now()
        latest_digests = dict(
            self._loaded()
            .groupBy("table_name")
            .agg(F.max_by("digest", "load_batch"))
            .collect()
        )

        def append_dataset(path: str) -> tuple:
            file_name = path.rpartition("/")[2]
            file_id, name = _identify_dataset(self.spark, file_name, batch)
            lineage = {
                "_file_id": F.lit(file_id).cast("bigint"),
                "_landed_at": timestamp_ntz_literal(now),
            }
            try:
                df = self.spark.read.parquet(path)
                df = df.toDF(*map(extracts.stored_name, df.columns))
                row_count, digest = _fingerprint_dataset(df)
                if latest_digests.get(name) == digest:
                    return file_id, file_name, name, "SKIPPED", 0, now, digest, None
                conformed_df = (
                    conform_to_schema(
                        df, _schema_with_dataset_quarters(df, schemas[name])
                    )
                    if name in schemas
                    else df
                )
                self._table(name).write(batch, conformed_df.withColumns(lineage))
            except (PySparkException, Py4JJavaError) as error:
                log.debug("Could not load %s", path, exc_info=True)
                reason = (
                    error.java_exception.getMessage()
                    if isinstance(error, Py4JJavaError)
                    else error
                )
                return (
                    file_id,
                    file_name,
                    name,
                    "FAILED",
                    0,
                    now,
                    None,
                    str(reason).partition("\n")[0],
                )
            return file_id, file_name, name, "LOADED", row_count, now, digest, None

        outcomes = run_concurrently(
            self.spark, {path: partial(append_dataset, path) for path in paths}
        )
        self.record(
            PendingLoad(
                batch,
                self.spark.createDataFrame(
                    list(outcomes.values()), _LEDGER_SCHEMA
                ).coalesce(1),
            )
        )
        return self.ledger()

    def _table(self, name: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/tables/{name}")

    def _read(self, name: str, batches: list[int]) -> DataFrame:
        return self._table(name).read_batches(batches, merge_columns=len(batches) > 1)

    def _loaded(self) -> DataFrame:
        return self.ledger().filter(F.col("status") == "LOADED")

    def _batches(self) -> dict[str, list[int]]:
        batches_by_table = (
            self._loaded()
            .groupBy("table_name")
            .agg(F.sort_array(F.collect_set("load_batch")))
        )
        return dict(batches_by_table.collect())

    def _schemas(self) -> dict[str, StructType]:
        return {
            name: df.drop(*extracts.RESERVED_COLUMNS).schema
            for name, df in self.tables().items()
        }


def _resolve_snapshot_files(ledger: DataFrame, table: str) -> DataFrame:
    """Map each snapshot of a table to the files that hold its rows, as (snapshot_ts, load_batch, _file_id).

    A file skipped as unchanged resolves to its previously loaded copy. A run containing only
    skipped files does not create a snapshot.
    """
    table_files = ledger.filter(
        (F.col("table_name") == table) & (F.col("status") != "FAILED")
    )
    is_loaded = "status = 'LOADED'"
    latest_copy = F.max(
        F.struct("load_batch", F.col("file_id").alias("_file_id"))
    ).alias("copy")
    snapshot_files = table_files.join(
        table_files.filter(is_loaded).select("snapshot_ts").distinct(),
        "snapshot_ts",
        "left_semi",
    )
    content_keys = snapshot_files.select("snapshot_ts", *_CONTENT_KEY).distinct()
    return content_keys.join(
        table_files.filter(is_loaded).groupBy(*_CONTENT_KEY).agg(latest_copy),
        _CONTENT_KEY,
    ).select("snapshot_ts", "copy.*")


def _build_ledger_rows(files: DataFrame) -> DataFrame:
    """Build ledger rows for inspected files. `written` counts the rows written, or is null if no load was attempted.

    A row count mismatch means a value failed type conversion, so the file and its duplicates are marked as failed.
    """
    files = materialize(files, "outcomes")
    conversion_failures = files.filter(F.col("written") != F.col("row_count"))
    conversion_failures = conversion_failures.select(
        *_CONTENT_KEY, F.lit("a value does not convert").alias("conversion")
    )
    problem = F.coalesce("problem", "conversion")
    status = (
        F.when(problem.isNotNull(), "FAILED")
        .when(F.col("written").isNull(), "SKIPPED")
        .otherwise("LOADED")
    )
    return files.join(conversion_failures, _CONTENT_KEY, "left").withColumns(
        {
            "status": status,
            "problem": problem,
            "rows_loaded": F.coalesce("written", F.lit(0)),
        }
    )


def _schema_with_dataset_quarters(
    dataset: DataFrame, table_schema: StructType
) -> StructType:
    """Combine the table's non-quarter fields with the dataset's quarter fields, preferring the table's names and types."""
    table_fields = {field.name.upper(): field for field in table_schema}
    quarter_fields = [
        table_fields.get(field.name.upper(), field)
        for field in dataset.schema
        if parse_quarter_columns([field.name])
    ]
    return StructType(
        [field for field in table_schema if not parse_quarter_columns([field.name])]
        + quarter_fields
    )


def _identify_dataset(
    spark: SparkSession, file_name: str, batch: int
) -> tuple[int, str]:
    """Return the file_id and table_name of a dataset in the given batch."""
    file_name_col = F.lit(file_name)
    return tuple(
        spark.sql("VALUES (0)")
        .select(F.xxhash64(file_name_col, F.lit(batch)), table_name(file_name_col))
        .first()
    )


def _fingerprint_dataset(df: DataFrame) -> tuple[int, str]:
    """Return the row count and a digest of column names and rows that ignores row order and file layout."""
    row_hash_sum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))
    digest_input = F.concat_ws(
        ":", F.lit(",".join(df.columns)), F.count("*"), row_hash_sum
    )
    return tuple(df.agg(F.count("*"), F.sha2(digest_input, 256)).first())


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
