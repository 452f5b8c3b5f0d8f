"""Parquet tables written in idempotent batches.

Each batch is a regular Spark write to `<table>/load_batch=<n>`. It is committed once Spark writes its
`_SUCCESS` marker, so readers never see a partial batch and a restarted job can safely overwrite it.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlens.operators.columns import require_same_columns
from rentlens.sources.storage import matching_paths, read_text, write_text


class BatchTable:
    """An append-only table whose batches can be further partitioned by one column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        markers = matching_paths(self.spark, f"{self.path}/load_batch=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("load_batch=")) for marker in markers
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write one batch, overwriting any output from a previous attempt."""
        if self.partition_by:
            # Save the schema: partitioned files omit the partition column, and an empty batch has no data files.
            write_text(
                self.spark, f"{self.path}/columns/{batch_id}.json", df.schema.json()
            )
            df = df.hint("rebalance", self.partition_by)
        df.write.parquet(
            f"{self.path}/load_batch={batch_id}",
            mode="overwrite",
            partitionBy=self.partition_by,
        )

    def read_batches(
        self, batch_ids: Sequence[int], merge_columns: bool = False
    ) -> DataFrame:
        """Read the given batches with a `load_batch` column. Set `merge_columns` if their schemas may differ."""
        if not batch_ids:
            raise FileNotFoundError(f"Nothing is stored at {self.path}")
        batch_paths = [f"{self.path}/load_batch={batch_id}" for batch_id in batch_ids]
        reader = self.spark.read.option("basePath", self.path)
        if not self.partition_by:
            return reader.parquet(*batch_paths, mergeSchema=merge_columns)
        schema_json = json.loads(
            read_text(self.spark, f"{self.path}/columns/{batch_ids[0]}.json")
        )
        schema = StructType.fromJson(schema_json).add("load_batch", "integer")
        return reader.schema(schema).parquet(*batch_paths).select(*schema.names)

    def partitions(self, batch_id: int) -> list[str]:
        """List a batch's partition values from its folder names, without reading any data."""
        partition_paths = matching_paths(
            self.spark, f"{self.path}/load_batch={batch_id}/{self.partition_by}=*"
        )
        return [path.rpartition("=")[2] for path in partition_paths]

    def read(self) -> DataFrame:
        return self.read_batches(self.batches()).drop("load_batch")


class RefreshableTable:
    """A table stored as a full version plus the batches appended since. A new version supersedes both."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.versions = BatchTable(spark, f"{path}/versions", partition_by)
        self.additions = BatchTable(spark, f"{path}/additions", partition_by)

    def next_batch(self) -> int:
        return max(self.versions.next_batch(), self.additions.next_batch())

    def exists(self) -> bool:
        return self.next_batch() > 0

    def live_parts(self) -> list[tuple[BatchTable, list[int]]]:
        """Return the (table, batch IDs) pairs that hold the current rows, oldest first."""
        version_ids = self.versions.batches()[-1:]
        appended_ids = [
            batch_id
            for batch_id in self.additions.batches()
            if batch_id > max(version_ids, default=-1)
        ]
        return [
            (table, ids)
            for table, ids in (
                (self.versions, version_ids),
                (self.additions, appended_ids),
            )
            if ids
        ]

    def read_live(self) -> DataFrame:
        """Read the latest version and subsequent batches, including each row's `load_batch`."""
        dfs = [table.read_batches(batch_ids) for table, batch_ids in self.live_parts()]
        if not dfs:
            raise FileNotFoundError(f"Nothing is stored at {self.additions.path}")
        return dfs[0].unionByName(dfs[1]) if len(dfs) > 1 else dfs[0]

    def read(self) -> DataFrame:
        return self.read_live().drop("load_batch")

    def require_columns_of(self, df: DataFrame) -> None:
        """Raise SchemaError if the columns of `df` differ from those of the existing table."""
        if self.exists():
            require_same_columns(self.read_live().drop("load_batch").schema, df.schema)

    def append(self, df: DataFrame) -> None:
        self.additions.write(self.next_batch(), df)

    def replace(self, df: DataFrame) -> None:
        self.versions.write(self.next_batch(), df)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new table version at `path` and read it back. A failed write leaves the old version current."""
    table = RefreshableTable(df.sparkSession, path)
    batch_id = table.next_batch()
    table.versions.write(batch_id, df)
    return df.sparkSession.read.schema(df.schema).parquet(
        f"{table.versions.path}/load_batch={batch_id}"
    )


class KeyedTable(RefreshableTable):
    """A merge-on-read table with one row per key, where each batch contains only changed rows.

    Reads keep the row with the highest `precedence` values, by default the most recently written. Rows that
    tie on precedence must be identical. Upsert cost therefore depends only on the batch size, and the table
    is compacted into a new version every `compact_every` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str] = ("load_batch",),
        compact_every: int = 16,
    ):
        super().__init__(spark, path)
        self.keys = keys
        self.precedence = precedence
        self.compact_every = compact_every

    def read(self) -> DataFrame:
        df = self.read_live()
        columns = [name for name in df.columns if name != "load_batch"]
        sort_key = (
            F.struct(*self.precedence)
            if len(self.precedence) > 1
            else F.col(*self.precedence)
        )
        latest_values = (
            F.max_by(name, sort_key).alias(name)
            for name in columns
            if name not in self.keys
        )
        return df.groupBy(*self.keys).agg(*latest_values).select(*columns)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the changed rows. Idempotent per batch, and can be passed directly to `foreachBatch`."""
        self.additions.write(batch_id, df)
        if (
            batch_id + 1
        ) % self.compact_every == 0 and batch_id not in self.versions.batches():
            self.versions.write(batch_id, self.read())
