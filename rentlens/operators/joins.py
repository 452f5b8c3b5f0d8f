"""Skew-tolerant equi-joins.

Adaptive query execution (AQE) splits a skewed partition across tasks, but only if both sides come directly
from shuffles that no other operator depends on. That rules out joins to a lookup grouped by the join keys,
and joins followed by another operation on those keys. These joins add a hash of the keys to the condition to
force dedicated shuffles. A side that turns out to be small is still broadcast. Inner joins can split skewed
partitions on both sides; left outer, semi and anti joins can only split the left.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.operators.columns import union_all


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left (outer, semi, anti) join in which null keys match each other."""
    right_keys = {key: f"right_{key}" for key in keys}
    # Seed the hash with the right side's column names so that successive joins on the same keys also shuffle separately.
    seed = F.lit(",".join(right.columns))

    def hash_keys(columns: Iterable[str]) -> Column:
        return F.xxhash64(seed, *columns)

    condition = [
        hash_keys(keys) == hash_keys(right_keys.values()),
        *(F.expr(f"{a} <=> {b}") for a, b in right_keys.items()),
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left (outer, semi, anti) join in which null keys never match, as in standard SQL."""
    return null_safe_join(left, right.dropna(subset=list(keys)), keys, how)


def pad_unmatched(
    left: DataFrame, right_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> list[DataFrame]:
    """Pad each of `right_dfs` with one row of nulls for every key of `left` that it lacks.

    An inner `null_safe_join` to a padded DataFrame is equivalent to a left join, but also lets AQE split
    skewed partitions on the right. A single pre-aggregated pass over the keys covers all inputs.
    """
    flagged = (
        df.select(*keys, F.lit(1 << bit).alias("sides"))
        for bit, df in enumerate([left, *right_dfs])
    )
    key_bitmasks = (
        union_all(flagged).groupBy(*keys).agg(F.bit_or("sides").alias("sides"))
    )
    return [
        union_all(
            [
                right,
                key_bitmasks.filter(f"getbit(sides, 0) > getbit(sides, {bit})").select(
                    *keys
                ),
            ]
        )
        for bit, right in enumerate(right_dfs, 1)
    ]
