"""Output location and publishing of result tables for the built-in queries."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from rentlens.sources.batches import publish

RESULTS_SETTING = "spark.rentlens.results.dir"


def results_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the folder configured by RESULTS_SETTING, defaulting to one per `data_dir` in the Spark warehouse."""
    data_dir_hash = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return (
        spark.conf.get(RESULTS_SETTING, None)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/rentlens-{data_dir_hash}"
    )


def publish_result(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Replace the table `name` in the results folder, and read it back."""
    return publish(df, f"{results_folder(df.sparkSession, data_dir)}/{name}")
