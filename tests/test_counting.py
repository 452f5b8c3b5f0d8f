"""Tests for row count accuracy against brute-force results, and for shuffle size."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rentlens.operators import counting
from rentlens.plans.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.samples import suburb_row, raw_tables, series


@pytest.mark.parametrize("blocks", [1, counting.SIEVE_BLOCKS])
def test_counts_are_exact_with_duplicates_conflicts_nulls_and_saturated_filter(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(counting, "SIEVE_BLOCKS", blocks)
    choice = random.Random(1).choice
    names = [None, "", "a", "A", *map(str, range(200))]
    periods = [None, 0, 1, 63, 64, 65, -1, 2**40]
    rows = [(choice(names), choice(periods), choice([None, 1, 2])) for _ in range(900)]
    df = spark.createDataFrame(rows, "name string, period bigint, figure bigint")
    expected = (len(rows), len(set(rows)), float(sum(value or 0 for *_, value in rows)))
    assert_same_rows(
        counting.count_series_rows(df, ["name"], F.col("period"), "figure"), [expected]
    )
    assert_same_rows(
        counting.count_series_rows(df.limit(0), ["name"], F.col("period"), "figure"),
        [(0, 0, None)],
    )


def test_summary_shuffles_only_candidate_duplicates(spark, tmp_path, capsys):
    rents = [
        series("Elda", f"Flat {bedrooms}", every=400) for bedrooms in (0, *range(500))
    ]
    warehouse = Warehouse(spark, str(tmp_path / "marts"))
    warehouse.build(
        raw_tables(spark, tmp_path, raw_suburbs=[suburb_row("ELDA")], sub_rents=rents)
    )
    summary_df = warehouse.summary()
    counts = {relation: metrics for relation, _, *metrics in summary_df.collect()}
    assert (
        counts["stg_rents"]
        == counts["fct_housing"]
        == [501 * 21, 500 * 21, 501 * 21 * 400.0]
    )
    summary_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < 50 * 21
