"""Tests for when the housing fact repartitions duplicated rows across tasks."""

from rentlens.plans import marts
from tests.samples import suburb_row, raw_tables, series


def test_duplicate_suburbs_without_rents_do_not_trigger_repartition(
    spark, tmp_path, capsys
):
    suburb_rows = [suburb_row("ELDA")] * 2 + [
        suburb_row(name) for name in (None, "", "KELVA")
    ] * 100
    fact_df = marts.housing_fact(
        raw_tables(
            spark,
            tmp_path,
            raw_suburbs=suburb_rows,
            sub_rents=[series("Elda", "Flat 1")],
        )
    )
    fact_df.explain()
    assert "RoundRobinPartitioning" not in capsys.readouterr().out
    assert fact_df.count() == 21 * 2**2
