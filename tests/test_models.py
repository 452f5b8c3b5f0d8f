from datetime import date

import pytest
from pyspark.sql import functions as F

from rentlens.errors import SchemaError, StepsFailedError
from rentlens.operators import checks
from rentlens.plans import (
    dashboard,
    demand,
    incremental,
    marts,
    nearby,
    quality,
    rents,
    workforce,
)
from rentlens.plans.panel import Panel
from rentlens.plans.warehouse import Project, Warehouse
from rentlens.queries import models
from rentlens.queries.results import results_folder
from rentlens.sources.batches import KeyedTable, RefreshableTable
from rentlens.sources.tables import REQUIRED_COLUMNS, RawTables
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    APRIL,
    JANUARY,
    OCTOBER,
    suburb_row,
    occupation_row,
    raw_tables,
    series,
    write_rows,
    write_tables,
)

SUBURB_ROWS = [
    suburb_row("ELDA", 153.0, -27.0),
    suburb_row("WIRRABEL CITY", 153.1, -27.1),
    suburb_row("MCTARLO", 153.2, -27.2),
]
TABLES = {
    "sub_rents": [
        series("Elda (4010)", "Flat 2", mar_2021=450, jun_2021=460),
        series("Elda (4010)", "All dwellings", mar_2021=600),
        series("Elda (4822)", "House 3", mar_2021=300),
        series("Wirrabel", "All dwellings", mar_2021=400),
        series("WIRRABEL", "Flat 1", mar_2021=500),
        series("McTarlo", "House 4", mar_2021=700),
        series("Unlisted", "House 3", mar_2021=400),
        series(None, "Flat 1", mar_2021=1),
        series("Elda", "House 2", at=JANUARY, mar_2021=1),
    ],
    "sub_all_bonds": [
        series("Elda (4010)", "Flat 2", mar_2021=200),
        series("Elda (4010)", "All dwellings", mar_2021=500),
        series("Elda (4010)", "Other", mar_2021=5),
    ],
    "sub_new_bonds": [
        series("Elda (4010)", "Flat 2", mar_2021=20),
        series("Elda", "All dwellings", mar_2021=60),
    ],
    "raw_occupations": [
        occupation_row("NORTH", "Elda (Qld)", "011", "10", "12.5", None, "x"),
        occupation_row("North", "Elda", "021", "30", "1", "1", "1"),
    ],
}


@pytest.fixture
def raw(spark, tmp_path) -> RawTables:
    return raw_tables(spark, tmp_path / "tables", raw_suburbs=SUBURB_ROWS, **TABLES)


@pytest.fixture
def releases(spark, tmp_path) -> RawTables:
    """Return two releases, where January revises every value of the October series and adds a second suburb."""
    return raw_tables(
        spark,
        tmp_path / "releases",
        raw_suburbs=[suburb_row("ELDA", at=OCTOBER), suburb_row("KELVA", at=OCTOBER)],
        sub_rents=[
            series("Elda", "Flat 1", OCTOBER, every=400),
            series("Elda", "Flat 1", JANUARY, every=410),
            series("Kelva", "Flat", JANUARY, every=300),
        ],
    )


def with_transformed_table(raw: RawTables, table: str, transform) -> RawTables:
    return RawTables(
        lambda name: (
            transform(raw.history(name)) if name == table else raw.history(name)
        )
    )


def test_housing_fact(raw):
    fact = marts.housing_fact(raw)
    first_quarter = ("2021-Q1", date(2021, 1, 1), 2021)
    assert fact.count() == 4 * 21
    assert_same_rows(
        fact.filter("quarter = '2021-Q1'"),
        [
            ("Elda", "Flat", 2, "Detailed", *first_quarter, 450, 200, 20),
            ("Elda", "All Dwellings", None, "All", *first_quarter, 600, 500, 60),
            (
                "Wirrabel City",
                "All Dwellings",
                None,
                "All",
                *first_quarter,
                400,
                None,
                None,
            ),
            ("McTarlo", "House", 4, "Detailed", *first_quarter, 700, None, None),
        ],
    )


def test_coordinate_lookup_requires_exact_name_match(raw):
    expected = [
        ("Elda", 153.0, -27.0),
        ("Wirrabel City", 153.1, -27.1),
        ("McTarlo", None, None),
    ]
    assert_same_rows(marts.suburb_dimension(raw), expected)


def test_duplicate_suburb_fans_out_fact_but_not_panel(spark, tmp_path):
    raw = raw_tables(
        spark, tmp_path, raw_suburbs=[*SUBURB_ROWS, suburb_row("Elda")], **TABLES
    )
    assert marts.housing_fact(raw).count() == 42 * 16 + 42
    assert Panel.from_raw(raw).rows().count() == 84


def test_projection_counts(raw):
    fact = (
        marts.occupation_fact(raw)
        .filter("occupation_detail_code = '011'")
        .drop("occupation_detail_code")
    )
    assert_same_rows(
        fact,
        [
            ("Elda", 2021, 10),
            ("Elda", 2026, 13),
            ("Elda", 2031, None),
            ("Elda", 2036, None),
        ],
    )


def test_panel_from_fact_matches_panel_from_raw(spark, data_dir):
    raw = RawTables.in_folder(spark, data_dir)
    assert_same_rows(
        Panel.from_fact(marts.housing_fact(raw)).rows(),
        collect_rows(Panel.from_raw(raw).rows()),
    )


def test_filters_do_not_affect_market_aggregates(raw):
    panel = Panel.from_raw(raw)
    assert_same_rows(
        rents.rent_vs_market(panel, "2021-Q1", ["Elda"]),
        [("Elda", "2021-Q1", 600, 500.0, 100.0, 20.0)],
    )
    assert_same_rows(
        demand.dwelling_mix(panel, "2021-Q1", ["Elda"]), [("Elda", "Flat", 200, 1.0, 1)]
    )
    assert_same_rows(
        rents.rent_by_dwelling(panel, "2021-Q2", ["Elda"]),
        [("Elda", "Flat", None, 460, None, None)],
    )
    demand_df = demand.rental_demand(panel, ["Wirrabel City"]).filter(
        "quarter = '2021-Q1'"
    )
    assert_same_rows(demand_df, [("Wirrabel City", "2021-Q1", None, None, None, 0.12)])
    with pytest.raises(ValueError, match="outside"):
        panel.at("2030-Q1")


def test_filters_by_suburb_pair_and_year(raw):
    comparison_df = nearby.compare_suburbs(
        Panel.from_raw(raw), [("Elda", "Wirrabel City")]
    )
    assert_same_rows(
        comparison_df,
        [
            (
                "Elda",
                "Wirrabel City",
                "All Dwellings",
                None,
                "2021-Q1",
                600,
                400,
                200,
                50.0,
            )
        ],
    )
    top_groups_df = workforce.top_groups(
        marts.occupation_fact(raw), marts.occupation_dimension(raw), 2021, 1, ["Elda"]
    )
    assert_same_rows(top_groups_df, [("Elda", "Group 02", 30, 0.75, 1)])


def test_dashboard_extracts_are_filtered_by_selection(spark, raw, tmp_path):
    selection = dashboard.Selection(
        suburbs=["Elda"], areas=["Elda"], quarters=["2021-Q1"], years=[2021]
    )
    summary_df = dashboard.refresh_extracts(raw, str(tmp_path / "out"), selection)
    assert {row.extract: row.row_count for row in summary_df.collect()}[
        "area_groups"
    ] == 2
    market_df = spark.read.parquet(str(tmp_path / "out/housing/rent_vs_market"))
    assert_same_rows(
        market_df.select("suburb", "quarter", "market_rent"),
        [("Elda", "2021-Q1", 500.0)],
    )


def test_housing_extracts_include_all_selected_quarters(spark, tmp_path):
    def build_sheet(flat: tuple, overall: tuple) -> list[dict]:
        rows = {"Flat 2": flat, "All dwellings": overall}
        return [
            series("Elda", dwelling, mar_2021=first, mar_2022=second)
            for dwelling, (first, second) in rows.items()
        ]

    sheets = {
        "sub_rents": [
            *build_sheet((400, 440), (600, 900)),
            series("Wirrabel", "All dwellings", every=300),
        ]
    }
    sheets |= {
        "sub_all_bonds": build_sheet((10, 20), (100, 200)),
        "sub_new_bonds": build_sheet((1, 2), (25, 100)),
    }
    selection = dashboard.Selection(suburbs=["Elda"], quarters=["2021-Q1", "2022-Q1"])
    dashboard.refresh_extracts(
        raw_tables(spark, tmp_path, raw_suburbs=SUBURB_ROWS, **sheets),
        str(tmp_path / "out"),
        selection,
    )
    expected = {
        "suburb_map": ("gap_pct", 100 / 3, 50.0),
        "rent_vs_market": ("market_rent", 450.0, 600.0),
        "rent_trend": ("year_change_pct", None, 50.0),
        "rent_by_dwelling": ("rent_2_bed", 400, 440),
        "dwelling_mix": ("bonds_held", 10, 20),
        "rental_demand": ("turnover", 0.25, 0.5),
        "market_growth": ("growth", None, 100),
    }
    for name, (column, *values) in expected.items():
        extract_df = spark.read.parquet(str(tmp_path / "out/housing" / name))
        assert "site" not in extract_df.columns
        assert_same_rows(
            extract_df.groupBy("quarter").max(column),
            list(zip(selection.quarters, values)),
        )


@pytest.mark.parametrize(
    "rule, failures",
    [
        (checks.NotNull("t", "n"), 2),
        (checks.Unique("t", "n"), 1),
        (checks.AcceptedValues("t", "n", (1,)), 2),
        (checks.AcceptedValues("t", "n", (1,), where="n < 5"), 1),
        (checks.ExactRowCount("t", 1), 1),
    ],
)
def test_rule_fails_on_invalid_data_and_passes_on_valid_data(spark, rule, failures):
    dirty_df = spark.range(1).select(
        F.explode(F.lit([1, 2, 2, 5, None, None])).alias("n")
    )
    for df, expected in ((dirty_df, failures), (dirty_df.filter("n = 1"), 0)):
        report = checks.build_check_report({"t": df}, [rule])
        assert rule.violations(df).count() == report.first().failures == expected
        assert bool(quality.failed_rules(report)) == bool(expected)


def test_warning_does_not_fail_run(spark, raw, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "marts"))
    warehouse.build(raw)
    report = warehouse.test()
    assert_same_rows(report.groupBy("status").count(), [("pass", 16), ("warn", 1)])
    assert quality.failed_rules(report) == []
    assert (
        spark.sql(
            "SELECT max(median_rent) FROM fct_housing JOIN stg_suburbs USING (suburb)"
        ).first()[0]
        == 600
    )


def test_models_downstream_of_failure_are_skipped(spark, raw, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "marts"))
    with pytest.raises(StepsFailedError, match="dwelling") as exc_info:
        warehouse.build(
            with_transformed_table(raw, "sub_all_bonds", lambda df: df.drop("dwelling"))
        )
    assert (list(exc_info.value.failures), exc_info.value.skipped) == (
        ["stg_all_bonds"],
        ("fct_housing",),
    )
    assert warehouse.mart("dim_suburbs").count() == 3


def test_views_update_on_load_and_marts_only_on_successful_rebuild(spark, tmp_path):
    project = Project(spark, str(tmp_path / "project"))

    def load_snapshot(snapshot_ts, rent: int) -> None:
        tables = {
            "sub_rents": [series("Elda", "Flat 1", snapshot_ts, mar_2021=rent)],
            "raw_suburbs": [suburb_row("ELDA", rent, 1, snapshot_ts)],
        }
        for name in REQUIRED_COLUMNS:
            write_rows(tmp_path / f"raw/{name}.parquet", name, tables.get(name, []))
        project.store.load_datasets(str(tmp_path / "raw"))

    def query_in_new_session() -> tuple:
        session = spark.newSession()
        Project(session, str(tmp_path / "project")).attach()
        assert len(session.catalog.listTables()) == 10
        subqueries = (
            "max(median_rent) FROM stg_rents",
            "max(median_rent) FROM fct_housing",
            "max(longitude) FROM dim_suburbs",
        )
        return tuple(
            session.sql(
                "SELECT " + ", ".join(f"(SELECT {subquery})" for subquery in subqueries)
            ).first()
        )

    load_snapshot(JANUARY, 100)
    project.build()
    load_snapshot(APRIL, 110)
    failing_raw = with_transformed_table(
        project.store.raw_tables(),
        "sub_rents",
        lambda df: df.withColumn("suburb", F.expr("string(int(suburb))")),
    )
    with pytest.raises(
        StepsFailedError, match="fct_housing failed(?s:.*)dim_suburbs failed"
    ):
        project.warehouse.build(failing_raw, full_refresh=True)
    assert query_in_new_session() == (110, 100, 100)
    project.build(full_refresh=True)
    assert query_in_new_session() == (110, 110, 110)


def test_query_overwrites_its_result_table(spark, tmp_path):
    for suburb in ("Elda", "Wirrabel"):
        models.dim_suburbs(
            spark,
            write_tables(
                tmp_path, raw_suburbs=SUBURB_ROWS, sub_rents=[series(suburb, "Flat 1")]
            ),
        )
    result_table = RefreshableTable(
        spark, f"{results_folder(spark, str(tmp_path))}/dim_suburbs"
    )
    assert_same_rows(result_table.read(), [("Wirrabel City", 153.1, -27.1)])


def test_append_ignores_revisions_until_full_refresh(spark, releases, tmp_path):
    path = str(tmp_path / "fact")
    expected = [(400, OCTOBER, 19), (410, JANUARY, 1), (300, JANUARY, 1)]
    for _ in range(2):
        fact = incremental.append_releases(spark, releases, path)
        assert_same_rows(fact.groupBy("median_rent", "snapshot_ts").count(), expected)
    table = incremental.HousingFactTable(spark, path)
    incremental.append_new_quarters(releases, table, release=JANUARY, full_refresh=True)
    assert_same_rows(
        table.read().groupBy("median_rent").count(), [(410, 20), (300, 20)]
    )


def test_append_populates_empty_table_and_adds_new_quarter(spark, raw, tmp_path):
    table = incremental.HousingFactTable(spark, str(tmp_path / "fact"))
    incremental.append_new_quarters(
        with_transformed_table(raw, "sub_rents", lambda df: df.limit(0)), table
    )
    incremental.append_new_quarters(raw, table)
    assert table.read().count() == 84
    raw_with_june = with_transformed_table(
        raw, "sub_rents", lambda df: df.withColumn("jun_2026", F.lit(9))
    )
    incremental.append_new_quarters(raw_with_june, table)
    assert_same_rows(
        table.read().filter("quarter > '2026-Q1'").groupBy("median_rent").count(),
        [(9, 4)],
    )


@pytest.mark.parametrize(
    "replay", [incremental.append_releases, incremental.merge_releases]
)
def test_restart_after_partial_write_matches_uninterrupted_run(
    spark, releases, tmp_path, replay
):
    expected = collect_rows(replay(spark, releases, str(tmp_path / "undisturbed")))
    october_release = with_transformed_table(
        releases, "sub_rents", lambda df: df.filter("month(snapshot_ts) = 10")
    )
    replay(spark, october_release, str(tmp_path / "stopped"))
    # Simulate a truncated file left by an interrupted write.
    partial_dir = tmp_path / "stopped/additions/load_batch=1/quarter=2025-Q4"
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-0.parquet").write_bytes(b"PAR1 cut off")
    assert RefreshableTable(spark, str(tmp_path / "stopped")).read().count() == 19
    assert_same_rows(replay(spark, releases, str(tmp_path / "stopped")), expected)


@pytest.mark.parametrize(
    "change, message",
    [
        (lambda df: df.drop("year"), "year added"),
        (lambda df: df.withColumn("note", F.lit("")), "note removed"),
        (
            lambda df: df.withColumn("year", F.col("year").cast("string")),
            "year retyped",
        ),
    ],
)
def test_schema_change_fails_before_write(spark, raw, tmp_path, change, message):
    table = incremental.HousingFactTable(spark, str(tmp_path / "fact"))
    table.replace(change(marts.housing_fact(raw).filter("year < 2026")))
    with pytest.raises(SchemaError, match=message):
        incremental.append_new_quarters(raw, table)
    assert table.next_batch() == 1


def test_merge_applies_revisions_idempotently(spark, releases, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "housing"), incremental.HOUSING_KEY, compact_every=2
    )
    for release in (OCTOBER, JANUARY, JANUARY):
        incremental.merge_release(releases, table, release)
    assert_same_rows(
        table.read()
        .groupBy("median_rent", "first_seen_ts", "last_changed_ts", "revisions")
        .count(),
        [
            (410, OCTOBER, JANUARY, 1, 19),
            (410, JANUARY, JANUARY, 0, 1),
            (300, JANUARY, JANUARY, 0, 20),
        ],
    )
    mismatched_table = KeyedTable(
        spark, str(tmp_path / "other"), incremental.HOUSING_KEY
    )
    mismatched_table.upsert(table.read().drop("revisions"), 0)
    with pytest.raises(SchemaError, match="revisions added"):
        incremental.merge_release(releases, mismatched_table, APRIL)
