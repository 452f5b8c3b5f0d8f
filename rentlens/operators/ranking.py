"""Order statistics that remain efficient on skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.joins import null_safe_join


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in each task before the shuffle, so a skewed group shuffles only `n` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with the row count `below` each, the group `total` and the exact `median`.

    Rows are counted by value first, so the window runs over a group's histogram instead of its rows.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    below = F.col("below")
    ties = F.col("ties")
    total = F.col("total")
    # Matches the value at the median position, or the two values on either side of it.
    spans_median = (2 * below <= total) & (2 * (below + ties) >= total)
    return (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("ties"))
        .withColumns(
            {
                "below": F.sum(ties).over(ordered_window) - ties,
                "total": F.sum(ties).over(group_window),
            }
        )
        .withColumn(
            "median", F.avg(F.when(spans_median, F.col(value_col))).over(group_window)
        )
        .drop("ties")
    )


def with_share_and_rank(
    totals: DataFrame, keys: Sequence[str], measure_col: str, rank_col: str
) -> DataFrame:
    """Add each category's `share` and rank within its group. `totals` must have one row per group and category."""
    ordered_window = Window.partitionBy(*keys).orderBy(F.desc(measure_col))
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.try_divide(measure_col, F.sum(measure_col).over(group_window))
    return totals.withColumns({"share": share, rank_col: F.rank().over(ordered_window)})


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's row count (`total`) and the exact `median` of a positive, high-cardinality column.

    Rows are counted in logarithmic buckets about 0.1% wide, and only the values in the median bucket are sorted.
    """
    below = F.col("below")
    ties = F.col("ties")
    total = F.col("total")
    spans_median = (2 * below <= total) & (2 * (below + ties) >= total)
    bucketed = df.withColumn("band", F.floor(1000 * F.log(value_col)))
    bucket_window = Window.partitionBy(*keys).orderBy("band")
    value_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    count_cols = {
        "below": F.sum(ties).over(bucket_window) - ties,
        "total": F.sum(ties).over(Window.partitionBy(*keys)),
    }
    median_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(F.count("*").alias("ties"))
        .withColumns(count_cols)
        .filter(spans_median)
    )
    candidates = null_safe_join(bucketed, median_buckets.drop("ties"), [*keys, "band"])
    value_counts = candidates.groupBy(*keys, "band", "below", "total", value_col).agg(
        F.count("*").alias("ties")
    )
    cumulative_counts = value_counts.withColumn(
        "below", below + F.sum(ties).over(value_window) - ties
    )
    return (
        cumulative_counts.filter(spans_median)
        .groupBy(*keys, "total")
        .agg(F.avg(value_col).alias("median"))
    )
