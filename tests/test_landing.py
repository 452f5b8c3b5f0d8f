"""Tests for partitioning landing files across tasks. File contents are synthetic."""

from pyspark.sql import functions as F

from rentlens.sources import landing
from tests.samples import write_landing_file


def test_partition_size_stays_bounded_for_large_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "_BYTES_PER_TASK", 4_000)
    file_count = 120 * spark.sparkContext.defaultParallelism
    for file_id in range(file_count):
        write_landing_file(tmp_path, file_id, "book.xlsx", "x" * 100)
    files_df = landing.open_files(landing.list_landing(spark, str(tmp_path)))
    partition_bytes = [
        size
        for _, size in files_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("file_bytes")))
        .collect()
    ]
    assert sum(partition_bytes) == 100 * file_count and max(partition_bytes) < 9_000
