import math
import random
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from rentlens.llm import quality, queries, sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import make_documents, random_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(n: int) -> int:
        log_coeffs = (
            math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
            for k in range(n // 10 + 1)
        )
        pmf = (
            math.exp(log_coeff + k * math.log(0.05) + (n - k) * math.log(0.95))
            for k, log_coeff in enumerate(log_coeffs)
        )
        return sum(cdf <= 0.01 for cdf in accumulate(pmf)) - 1

    sample_sizes = [0, 1, 89, 90, 1000, 300_000]
    trials_df = spark.createDataFrame([(n,) for n in sample_sizes], "n long")
    result_df = trials_df.select(
        "n", quality.max_allowed_rejections(F.col("n"), 0.05, F.lit(0.01))
    )
    assert (compute_exact_bound(89), compute_exact_bound(90)) == (-1, 0)
    assert_same_rows(result_df, [(n, compute_exact_bound(n)) for n in sample_sizes])


def test_calibration_bounds_false_rejection_rate_in_every_stratum(spark):
    """Each level adds one percentage point to the true false rejection rate, and stricter is always preferred."""
    rng = np.random.default_rng(7)
    num_strata = 60
    stratum_size = 1500
    is_good = np.tile(np.arange(stratum_size) < 1000, num_strata)
    first_failed = np.where(
        is_good,
        np.minimum(rng.integers(1, 101, len(is_good)), 25),
        rng.integers(1, 11, len(is_good)),
    )
    held_out_pdf = pd.DataFrame(
        {
            "stratum": np.repeat(np.arange(num_strata), stratum_size),
            "first_failed": first_failed,
            "good": is_good,
        }
    )
    levels = [
        row.level
        for row in quality.calibrate_levels(
            spark.createDataFrame(held_out_pdf), 0.045, 0.95
        ).collect()
    ]
    assert len(levels) == num_strata and max(levels) <= 4 and np.mean(levels) > 1.5


def test_handles_edge_case_rows(spark):
    rng = random.Random(8)
    noisy_text = " | ".join(random_text(rng, 30).split())
    rows = [(doc_id, random_text(rng, 30)) for doc_id in range(100)] + [
        (100, noisy_text),
        (101, noisy_text),
        (102, noisy_text, "rare"),
    ]
    rows += [
        (103, None),
        (104, ""),
        (None, "é😀 <b>"),
        (105, "a b c d e x\n \n \na b c d e x\na b c d e x\ny"),
    ]
    rows += [
        (106, "w " * 200_000),
        (106, "w " * 200_000),
        (107, "a b c d e 1 2 3 a b c d e"),
    ]
    labels = [(doc_id, 1) for doc_id in range(100)] + [
        (100, 0),
        (0, 0),
        (101, None),
        (None, 0),
    ]
    result_df = quality.evaluate_quality(
        make_documents(spark, rows),
        with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA)),
    )
    assert result_df.where("doc_id < 100 AND kept").count() == 100
    verdicts_df = result_df.where("doc_id BETWEEN 100 AND 102").select(
        "doc_id", "base_failed", "kept", "failed_rules"
    )
    assert_same_rows(
        verdicts_df,
        [
            (100, False, False, ["symbols"]),
            (101, False, False, ["symbols"]),
            (102, False, True, []),
        ],
    )
    expected = [
        (103, 0, 0, 0, 0, 0),
        (104, 0, 0, 0, 0, 0),
        (None, 2, 5, 2, 0, 0),
        (105, 19, 19, 0, 2, 18),
    ]
    expected += [(106, 200_000, 200_000, 0, 0, 200_000)] * 2 + [(107, 13, 13, 0, 0, 10)]
    assert_same_rows(
        result_df.where("base_failed AND NOT kept").select("doc_id", *COUNT_COLUMNS),
        expected,
    )


def test_handles_empty_tables(spark):
    labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    assert quality.evaluate_quality(make_documents(spark, []), labels_df).isEmpty()
    assert_same_rows(
        quality.evaluate_quality(
            make_documents(spark, [random_text(random.Random(), 20)]), labels_df
        ).select("kept"),
        [(True,)],
    )


def test_query_matches_sql_and_labels(spark, data_dir):
    result_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        sql.TEXT_STATISTICS_SQL,
        data_dir,
    )
    labelled_df = result_df.where("level > 0 AND NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    retention_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] >= 0.95 and retention_by_label[0] < 0.5
