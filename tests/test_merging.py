"""Tests for incrementally merging a release into the stored housing table."""

import re

from rentlens.plans import incremental
from rentlens.sources.batches import KeyedTable
from tests.compare import assert_same_rows
from tests.samples import JANUARY, OCTOBER, suburb_row, raw_tables, series


def test_merge_shuffles_stored_series_once_and_treats_null_bedrooms_as_distinct_key(
    spark, tmp_path, capsys, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rents_by_snapshot = {
        OCTOBER: {"Flat": 300, "Flat -1": 400},
        JANUARY: {"Flat": 300, "Flat -1": None, "Flat 2": None},
    }
    rents = [
        series("Elda", dwelling, snapshot_ts, rent)
        for snapshot_ts, sheet in rents_by_snapshot.items()
        for dwelling, rent in sheet.items()
    ]
    sheets = {
        "sub_rents": rents,
        "sub_all_bonds": rents[:1],
        "sub_new_bonds": rents[:1],
    }
    raw = raw_tables(
        session, tmp_path, raw_suburbs=[suburb_row("ELDA", at=OCTOBER)], **sheets
    )
    table = KeyedTable(session, str(tmp_path / "housing"), incremental.HOUSING_KEY)
    incremental.merge_release(raw, table, OCTOBER)
    original_upsert = table.upsert
    monkeypatch.setattr(
        table,
        "upsert",
        lambda df, batch: df.explain("formatted") or original_upsert(df, batch),
    )
    incremental.merge_release(raw, table, JANUARY)

    shuffle_exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_exchanges and not re.search(
        "versions#|_series#", "".join(shuffle_exchanges)
    )
    expected = [
        (None, 300, 0, 20),
        (-1, None, 1, 19),
        (-1, None, 0, 1),
        (2, None, 0, 20),
    ]
    assert_same_rows(
        table.read().groupBy("bedrooms", "median_rent", "revisions").count(), expected
    )
