"""Exact row counts and distinct row counts. Nulls compare equal, and strings are compared without normalization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.operators.columns import union_all
from rentlens.sources.storage import materialize

# Maximum number of 64-slot blocks in the Bloom filter, which caps its size at 16 MB.
SIEVE_BLOCKS = 1 << 18


def count_rows(rows: DataFrame) -> DataFrame:
    """Return the table's row_count and distinct_rows. Shuffles every distinct row."""
    row_counts = rows.groupBy(*rows.columns).count()
    return row_counts.agg(
        _sum_or_zero("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )


def count_series_rows(
    rows: DataFrame, series: Sequence[str], period: Column, measure: str
) -> DataFrame:
    """Return row_count, distinct_rows and measure_total for a table with typically one row per series and period.

    Duplicate rows share the same `series` columns and numeric `period`. The first pass shuffles only a hash, a count
    and a period bitmap per series: a series with as many periods as rows has no duplicates. Rows of the remaining
    series are then compared in full, so hash collisions cost extra comparisons but never affect the counts.
    """
    hashed = rows.withColumn("series_hash", F.xxhash64(*series))
    with_period = hashed.withColumn(
        "period_no", F.coalesce(period.try_cast("int"), F.lit(0))
    )
    series_stats = with_period.groupBy("series_hash", F.shiftright("period_no", 6)).agg(
        F.count("*").alias("held"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, period_no)"))).alias("periods"),
        F.sum(F.col(measure).cast("double")).alias("total"),
    )
    candidate_hash = F.when(
        F.col("held") > F.col("periods"), F.col("series_hash")
    ).alias("series_hash")
    totals = series_stats.groupBy(candidate_hash).agg(
        F.sum("held").alias("held"), F.sum("total").alias("total")
    )
    totals = materialize(totals, "census")

    duplicate_candidates = hashed.filter(
        _might_contain(totals.select("series_hash").dropna(), "series_hash")
    )
    row_counts = duplicate_candidates.groupBy(*rows.columns).count()
    return union_all(
        [totals, row_counts.select((F.col("count") - 1).alias("repeats"))]
    ).agg(
        _sum_or_zero("held").alias("row_count"),
        (_sum_or_zero("held") - _sum_or_zero("repeats")).alias("distinct_rows"),
        F.sum("total").alias("measure_total"),
    )


def _might_contain(hashes: DataFrame, column: str) -> Column:
    """Build a single-hash Bloom filter predicate that is true for every value in `hashes`.

    The false positive rate is about 1 in 16, and rises once the filter reaches its maximum size. Unlike a semi-join,
    Spark pushes this predicate down below the joins and cleaning steps that produce a view's rows.
    """
    num_blocks = min(hashes.count() // 4 + 1, SIEVE_BLOCKS)
    slot = F.pmod(column, F.lit(64 * num_blocks)).cast("int")
    set_bits = hashes.select(slot.alias("slot")).selectExpr(
        "slot div 64 as block", "shiftleft(1L, slot) as bits"
    )
    empty_blocks = hashes.sparkSession.range(0, num_blocks, numPartitions=1).selectExpr(
        "id as block", "0L as bits"
    )
    bitmap = (
        set_bits.union(empty_blocks)
        .groupBy("block")
        .agg(F.bit_or("bits").alias("bits"))
    )
    words_expr = "sort_array(collect_list(struct(block, bits))).bits"
    flags_expr = f"flatten(transform({words_expr}, word -> transform(sequence(0, 63), bit -> getbit(word, bit) = 1)))"
    return F.get(bitmap.selectExpr(flags_expr).scalar(), slot)


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
