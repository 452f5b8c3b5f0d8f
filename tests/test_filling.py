"""Tests for which data is broadcast during neighbour-based rent imputation."""

import re

from rentlens.functions.periods import Quarter
from rentlens.operators import graph
from rentlens.plans import nearby
from rentlens.plans.panel import Panel
from rentlens.sources.storage import replace_table
from tests.compare import assert_same_rows


def test_imputation_does_not_broadcast_missing_or_known_rents(
    spark, capsys, monkeypatch
):
    """Use four suburbs in a line, 2 km apart, plus one isolated suburb. Only the first has a rent."""
    suburbs_df = spark.range(5).selectExpr(
        "string(id) as suburb",
        "'Flat' as dwelling_type",
        "bigint(null) as bedrooms",
        "array(if(id = 0, 400L, null)) as median_rent_series",
        "153.0D + if(id < 4, id * 0.02D, 1D) as longitude",
        "-27.0D as latitude",
    )
    panel = Panel(suburbs_df.drop("longitude", "latitude"), (Quarter(2026, 1),))
    locations = nearby.locate_suburbs(suburbs_df)
    monkeypatch.setattr(
        graph,
        "replace_table",
        lambda df, target: df.explain("formatted") or replace_table(df, target),
    )
    imputed_df = nearby.fill_from_neighbours(panel, locations)
    imputed_df.explain("formatted")
    broadcast_exchanges = re.findall(
        r"\) BroadcastExchange\nInput .*", capsys.readouterr().out
    )
    assert not re.search("node#|total#|mean#", "".join(broadcast_exchanges))
    expected = [*((str(hops), 400.0, hops) for hops in range(4)), ("4", None, None)]
    assert_same_rows(
        imputed_df.select("suburb", "estimated_rent", "fill_round"), expected
    )
