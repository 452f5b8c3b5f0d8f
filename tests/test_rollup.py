"""Test partitioning of the workforce rollup."""

from pyspark.sql import functions as F

from rentlens.operators import partitioning
from rentlens.plans import workforce
from tests.compare import assert_same_rows


def test_partition_size_stays_bounded_with_many_areas(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1_000)
    cleaned_df = spark.range(20_000).selectExpr(
        "string(nullif(id div 2000, 0)) as sa4_area",
        "string(nullif(id div 10, 0)) as sa2_area",
        "string(nullif(id % 2, 0)) as occupation_group_code",
        "string(nullif(id % 10, 0)) as occupation_detail_code",
        "nullif(id % 4, 0) as sc2_2026",
    )
    rollup_df = (
        workforce.rollup(cleaned_df)
        .withColumn("task", F.spark_partition_id())
        .localCheckpoint()
    )
    level_totals_df = rollup_df.groupBy("place_level", "occupation_level").sum(
        "workers", "missing_counts"
    )
    assert_same_rows(
        level_totals_df.drop("place_level", "occupation_level"), [(30_000, 5_000)] * 9
    )
    finest_grain_df = rollup_df.filter(
        "place_level = 'area' AND occupation_level = 'detail'"
    )
    rows_per_task = [
        row["count"] for row in finest_grain_df.groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) < 1_500
