"""Streaming ingestion of workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentlens.operators.joins import splittable_join
from rentlens.operators.snapshots import with_download_metadata
from rentlens.sources.batches import BatchTable, KeyedTable
from rentlens.sources.landing import list_landing, stream_landing
from rentlens.sources.sheets import BOND_LAYOUT, SheetLayout, long_figures
from rentlens.sources.xlsx import decode_workbooks
from rentlens.streaming.sinks import start_stream

_FIGURE_KEYS = ["dataset", "suburb", "dwelling", "quarter"]


class WorkbookIngest:
    """Upserts the latest published value of each figure into `table` and records invalid files in `quarantine`.

    The timestamp in the file name determines precedence, so a late-arriving file never overwrites newer values
    and the query itself is stateless.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: SheetLayout = BOND_LAYOUT
    ):
        self.spark = spark
        self.folder = folder
        self.layout = layout
        self.table = KeyedTable(
            spark,
            f"{folder}/figures",
            ["prefix", *_FIGURE_KEYS],
            ("snapshot_ts", "figure"),
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def start(
        self, files_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of (file_name, file_bytes)."""
        return start_stream(files_df, self._write_batch, self.folder, trigger_interval)

    def watch(
        self, landing_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Consume a landing folder. The file source skips empty files, so each micro-batch checks for new ones."""

        def write_batch(files_df: DataFrame, batch_id: int) -> None:
            empty_files_df = list_landing(self.spark, landing_dir).filter("size = 0")
            if prior_batch_ids := [
                stored_id
                for stored_id in self.quarantine.batches()
                if stored_id < batch_id
            ]:
                empty_files_df = empty_files_df.join(
                    self.quarantine.read_batches(prior_batch_ids),
                    "file_name",
                    "left_anti",
                )
            self._write_batch(
                files_df.select("file_name", "file_bytes").union(
                    empty_files_df.select("file_name", F.lit(b""))
                ),
                batch_id,
            )

        return start_stream(
            stream_landing(self.spark, landing_dir),
            write_batch,
            self.folder,
            trigger_interval,
        )

    def _write_batch(self, files_df: DataFrame, batch_id: int) -> None:
        workbooks = decode_workbooks(
            files_df, self.layout.datasets, f"{self.folder}/decoded"
        )
        problem = F.coalesce(
            "problem", F.when(F.col("snapshot_ts").isNull(), "name does not parse")
        )
        file_status_df = with_download_metadata(workbooks.files).withColumn(
            "problem", problem
        )
        is_valid = F.col("problem").isNull()
        self.quarantine.write(
            batch_id, file_status_df.filter(~is_valid).select("file_name", "problem")
        )
        figures_df = long_figures(workbooks.cells, self.layout).dropna(
            subset=["suburb", "dwelling"]
        )
        updates_df = splittable_join(
            figures_df, file_status_df.filter(is_valid), ["file_name"]
        )
        self.table.upsert(
            updates_df.select("prefix", *_FIGURE_KEYS, "figure", "snapshot_ts"),
            batch_id,
        )
