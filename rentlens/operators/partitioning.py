"""Shuffle partition sizing by row count, for steps whose tasks hold about one group per input row."""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def compute_num_partitions(rows: DataFrame) -> int:
    """Return a partition count giving at most ROWS_PER_TASK rows per task and no idle cores. Triggers a count."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / ROWS_PER_TASK),
    )
