"""SparkSession setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from rentlens.errors import StepsFailedError

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even when an aggregation could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Names are title-cased on every row, and the JVM's case mappings are much faster than ICU's.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Reduce per-query overhead from plan construction, explain output and codegen compilation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("rentlens").config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run independent actions concurrently and return their results keyed by step name.

    Waits for every step to finish, then raises StepsFailedError listing the failed steps, if any.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise StepsFailedError(failures) from next(iter(failures.values()))
    return {name: future.result() for name, future in futures.items()}
