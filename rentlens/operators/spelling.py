"""Fuzzy matching of names at an edit distance of one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return pairs from two single-column DataFrames with a case-insensitive Levenshtein distance of one.

    Each name gets a join key for every wildcard position on or between its characters. Two different names
    share a key exactly when they are one edit apart, so the equi-join produces no unrelated pairs.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    pairs = (
        _build_wildcard_keys(left, right)
        .join(_build_wildcard_keys(right, left), "gap")
        .select(left_col, right_col)
        .distinct()
    )
    return pairs.filter(F.levenshtein(F.lower(left_col), F.lower(right_col), 1) == 1)


def _build_wildcard_keys(names: DataFrame, other_names: DataFrame) -> DataFrame:
    """Build wildcard join keys, skipping names too long to match `other_names`, such as footnotes read as labels."""
    (name_col,), (other_col,) = names.columns, other_names.columns
    return (
        names.withColumn("folded", F.lower(name_col))
        .filter(
            F.length("folded")
            <= other_names.select(F.max(F.length(F.lower(other_col))) + 1).scalar()
        )
        .withColumn("before", F.explode(F.sequence(F.lit(0), F.length("folded"))))
        .withColumn("width", F.explode(F.lit([0, 1])))
        .filter(F.col("before") + F.col("width") <= F.length("folded"))
        .select(
            name_col,
            F.expr(
                "xxhash64(before, left(folded, before), substr(folded, before + width + 1)) as gap"
            ),
        )
    )
