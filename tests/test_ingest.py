"""Tests for ingesting and loading generated landing files. The corrupt files and pages are synthetic."""

import itertools
from datetime import datetime, time

import pyarrow as pa
import pytest

from rentlens import cli
from rentlens.errors import RejectedInputError, SchemaError, StepsFailedError
from rentlens.plans import ingest, monitoring, questions, warehouse
from rentlens.plans.load import RawStore
from rentlens.sources.feeds import OCCUPATION_FEED, OCCUPATION_FIELDS, SUBURB_FEED
from rentlens.sources.landing import list_landing, open_files
from rentlens.sources.sheets import OPEN_LAYOUT
from rentlens.sources.xlsx import decode_workbooks
from tests.compare import assert_same_rows
from tests.samples import (
    bond_workbook,
    write_landing_file,
    page_json,
    parquet_bytes,
    xlsx_bytes,
)

ELDA = {"suburb_name": "ELDA", "geo_point_2d": {"lon": 153.0, "lat": -27}}
OCCUPATION_RECORD = dict.fromkeys(OCCUPATION_FIELDS, "01")


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    workbook = bond_workbook(("Elda (4010)", "Flat 2", "$1,050", "460.5"))
    write_landing_file(
        landing_dir / "workbooks", 1, "bond_a_20260501_060000.xlsx", workbook
    )
    write_landing_file(
        landing_dir / "suburbs", 1, "suburbs_a_20260501_060000.json", page_json(ELDA)
    )
    write_landing_file(
        landing_dir / "occupations",
        1,
        "jobs_a_20260501_060000.json",
        page_json(OCCUPATION_RECORD),
    )
    return landing_dir


@pytest.fixture
def inbox(tmp_path):
    valid_content = parquet_bytes(NAME=["a", "a"], RENT=[1, 1])
    uncastable_content = parquet_bytes(RENT=["5", "n.a."])
    files = [
        ("sub_rents.parquet", b"PAR1 cut off"),
        ("sub_rents.parquet", valid_content),
        ("sub_rents.parquet", valid_content),
        ("Sub - Rents_.parquet", valid_content),
        ("sub_rents.parquet", parquet_bytes(extra=[0], rent=["7"])),
        ("sub_rents.parquet", uncastable_content),
        ("sub_rents.parquet", uncastable_content),
        ("sub_rents.parquet.tmp", valid_content),
        ("__.parquet", valid_content),
        ("rowless.parquet", parquet_bytes(**{"a b.c": pa.array([], pa.float64())})),
        ("bare.parquet", parquet_bytes()),
        ("nothing.parquet", b""),
    ]
    for file_id, (name, content) in enumerate(files, 1):
        write_landing_file(tmp_path / "inbox", file_id, name, content, day=file_id)
    return tmp_path / "inbox"


EXPECTED_LOAD_RESULTS = [
    (1, "FAILED", 0),
    (2, "LOADED", 2),
    (3, "SKIPPED", 0),
    (4, "LOADED", 2),
    (5, "LOADED", 1),
    (6, "FAILED", 0),
]
EXPECTED_LOAD_RESULTS += [
    (7, "FAILED", 0),
    (9, "FAILED", 0),
    (10, "LOADED", 0),
    (11, "FAILED", 0),
    (12, "FAILED", 0),
]
RENT_ROWS = [("a", 1, 2), ("a", 1, 2), ("a", 1, 4), ("a", 1, 4), (None, 7, 5)]


def test_landing_preserves_file_names_with_special_characters(spark, tmp_path):
    names = ["_a b+c%20:é/d (copy).json", ".hidden", "x@y"]
    for file_id, name in enumerate(names):
        write_landing_file(tmp_path / ("day/" * file_id), file_id, name, "x" * file_id)
    (tmp_path / "plain +1%.json").write_text("abc")
    files_df = open_files(list_landing(spark, str(tmp_path)))
    expected = [*zip(names, [b"", b"x", b"xx"]), ("plain +1%.json", b"abc")]
    assert_same_rows(files_df.select("file_name", "file_bytes"), expected)
    assert files_df.filter("file_id = 1").first().landed_at == datetime(2026, 5, 1)


def test_decodes_all_cell_types(spark):
    shared_strings = "<si><t>a &amp; b</t></si><si><r><t>$4</t></r><r><t>1 </t></r><rPh><t>guide</t></rPh></si><si><t/></si>"
    rows_xml = """
        <row r="9"><c r="A9" t="s"><v>0</v></c><c r="B9" t="s"><v>1</v></c><c r="C9"/><c t="s"><v>2</v></c>
        <c r="AM9"><f>2000+21</f><v>2021</v></c><c t="e"><v>#N/A</v></c><c><f>1+1</f></c></row>
        <row><c t="inlineStr"><is><t>x_x000A_y_x005F_x0041_</t></is></c><c t="b"><v>1</v></c></row>"""
    workbook = xlsx_bytes(
        {"other": '<row r="1"><c r="A1"><v>1</v></c></row>', "data": rows_xml},
        shared_strings,
    )
    files = [
        ("good", workbook),
        ("cut", workbook[:200]),
        ("bad xml", xlsx_bytes({"data": rows_xml + "<row>"}, shared_strings)),
    ]
    files.append(
        ("huge row", xlsx_bytes({"data": f'<row r="{"9" * 24}"><c><v>1</v></c></row>'}))
    )
    decoded = decode_workbooks(
        spark.createDataFrame(files, "file_name string, file_bytes binary"),
        ["data", "absent"],
    )
    expected_cells = [
        (9, 1, "a & b"),
        (9, 2, "$41 "),
        (9, 4, ""),
        (9, 39, "2021"),
        (9, 40, "#N/A"),
    ]
    expected_cells += [(10, 1, "x\ny_x0041_"), (10, 2, "1")]
    assert_same_rows(
        decoded.cells, [("good", "data", *cell) for cell in expected_cells]
    )
    errors = {name: error.split(":")[0] for name, error in decoded.files.collect()}
    assert errors == {
        "good": "missing sheets",
        **dict.fromkeys(("cut", "bad xml", "huge row"), "unreadable"),
    }


def test_invalid_workbook_falls_back_to_latest_valid_workbook(spark, landing, tmp_path):
    other_row = ("Kelva", "Flat 1", "1", "1")
    write_landing_file(
        landing / "workbooks",
        2,
        "bond_a_20260401_060000.xlsx",
        bond_workbook(other_row),
    )
    write_landing_file(
        landing / "workbooks",
        3,
        "bond_a_20260601_060000.xlsx",
        "<html>Back shortly</html>",
    )
    write_landing_file(
        landing / "workbooks",
        4,
        "bond_a_20260602_060000.xlsx",
        bond_workbook(other_row, sheets=["4 sub-rents"]),
    )
    write_landing_file(
        landing / "workbooks",
        5,
        "bond_a_20260603_060000 (copy).xlsx",
        bond_workbook(other_row),
    )
    datasets = ingest.ingest_workbooks(spark, str(landing), str(tmp_path / "raw"))
    rents_df = datasets["sub_rents"].select(
        "ROW_NO", "SUBURB", "MAR_2021", "JUN_2021", "SEP_2021"
    )
    assert_same_rows(rents_df, [(9, "Elda (4010)", 1050, 460, None)])
    assert spark.read.parquet(str(tmp_path / "raw/rejected/workbooks")).count() == 2
    with pytest.raises(
        RejectedInputError,
        match="bond_a_20260601_060000.xlsx.*bond_a_20260602_060000.xlsx",
    ):
        ingest.ingest_workbooks(spark, str(landing), str(tmp_path / "raw"), strict=True)


def test_fetch_with_empty_page_falls_back_to_previous_fetch(spark, landing, tmp_path):
    malformed_records = [
        {"suburb_name": " kelva\t", "geo_point_2d": {"lon": "east", "lat": 1.5}},
        {"geo_point_2d": 3, "x": 1},
    ]
    write_landing_file(
        landing / "suburbs",
        2,
        "suburbs_a_20260501_060000.json",
        page_json(ELDA, *malformed_records),
    )
    write_landing_file(
        landing / "suburbs", 3, "suburbs_a_20260501_060000.json", '{"message": "busy"}'
    )
    write_landing_file(
        landing / "suburbs", 4, "suburbs_a_20260601_060000.json", page_json(ELDA)
    )
    write_landing_file(landing / "suburbs", 5, "suburbs_a_20260601_060000.json", "")
    suburbs_df = ingest.ingest_feed(
        spark, str(landing), str(tmp_path / "raw"), SUBURB_FEED
    )["raw_suburbs"]
    expected = [
        ("ELDA", 153.0, -27.0),
        ("ELDA", 153.0, -27.0),
        ("kelva", None, 1.5),
        (None, None, None),
    ]
    assert_same_rows(suburbs_df.drop("FILE_NAME"), expected)
    with pytest.raises(RejectedInputError, match="suburbs_a_20260601_060000.json"):
        ingest.ingest_feed(
            spark, str(landing), str(tmp_path / "raw"), SUBURB_FEED, strict=True
        )


def test_numeric_text_is_preserved_and_null_fields_count_as_present(spark, tmp_path):
    null_fields = "".join(f'"{name}": null, ' for name in OCCUPATION_FIELDS[:7])
    body = (
        '{"results": [{'
        + null_fields
        + '"sc2_2021": 12.50, "sc2_2026" : 1e3 , "sc2_2031": -0, "sc2_2036": " 07"}]}'
    )
    write_landing_file(tmp_path / "occupations", 1, "jobs_20260501_060000.json", body)
    occupations_df = ingest.ingest_feed(
        spark, str(tmp_path), str(tmp_path / "raw"), OCCUPATION_FEED
    )["raw_occupations"]
    assert tuple(occupations_df.first())[1:] == (
        *[None] * 7,
        "12.50",
        "1e3",
        "-0",
        "07",
    )


def test_field_missing_from_all_records_fails_ingest_and_reports_source(
    spark, landing, tmp_path
):
    write_landing_file(
        landing / "suburbs",
        2,
        "suburbs_a_20260601_060000.json",
        page_json({"suburb_name": "ELDA"}),
    )
    with pytest.raises(
        StepsFailedError, match="suburbs failed.*geo_point_2d"
    ) as exc_info:
        ingest.ingest_all(spark, str(landing), str(tmp_path / "raw"))
    assert isinstance(exc_info.value.failures["suburbs"], SchemaError)


def test_renamed_coordinates_fail_the_suburb_ingest(spark, tmp_path):
    renamed_record = {"suburb_name": "ELDA", "geo_point_2d": {"x": 153.0, "lat": None}}
    write_landing_file(
        tmp_path / "suburbs",
        1,
        "suburbs_a_20260601_060000.json",
        page_json(renamed_record),
    )
    with pytest.raises(SchemaError, match="has: geo_point_2d.lon$"):
        ingest.ingest_feed(spark, str(tmp_path), str(tmp_path / "raw"), SUBURB_FEED)


def test_rerun_reports_all_rejected_files_without_rereading_them(
    spark, landing, tmp_path, caplog, monkeypatch
):
    corrupt_names = [f"bond_{index}_20260501_060000.xlsx" for index in range(160)]
    for name in corrupt_names:
        write_landing_file(landing / "workbooks", 2, name, "cut off")
    write_landing_file(
        landing / "workbooks", 3, "bond_a_20260401_060000.xlsx", bond_workbook()
    )
    ingest.ingest_workbooks(spark, str(landing), str(tmp_path / "raw"))
    assert all(name in caplog.text for name in corrupt_names)

    opened_files = []
    monkeypatch.setattr(
        ingest,
        "open_files",
        lambda df: opened_files.extend(df.collect()) or open_files(df),
    )
    write_landing_file(
        landing / "workbooks", 4, "bond_b_20260401_060000.xlsx", bond_workbook()
    )
    with pytest.raises(RejectedInputError) as exc_info:
        ingest.ingest_workbooks(spark, str(landing), str(tmp_path / "raw"), strict=True)
    assert sorted(row.file_name for row in opened_files) == [
        "bond_a_20260501_060000.xlsx",
        "bond_b_20260401_060000.xlsx",
    ]
    assert_same_rows(
        exc_info.value.rejected.select("file_name"), [(name,) for name in corrupt_names]
    )


def test_empty_landing_folders_produce_empty_datasets(spark, tmp_path):
    for source in ("workbooks", "suburbs", "occupations"):
        (tmp_path / source).mkdir()
    profile_df = ingest.ingest_all(
        spark, str(tmp_path), str(tmp_path / "raw")
    ).profile()
    assert_same_rows(
        profile_df.groupBy("row_count", "null_count").count(), [(0, 0, 83)]
    )


def test_load_is_idempotent_and_reports_failures_on_completion(spark, inbox, tmp_path):
    store = RawStore(spark, str(tmp_path / "store"))
    with pytest.raises(
        RejectedInputError,
        match="bare.parquet .no columns.*nothing.parquet .unreadable",
    ):
        store.load_folder(str(inbox))
    assert_same_rows(
        store.load_folder(str(inbox)).select("file_id", "status", "rows_loaded"),
        EXPECTED_LOAD_RESULTS,
    )
    tables = store.tables()
    columns = {name: df.columns[:-2] for name, df in tables.items()}
    assert columns == {"SUB_RENTS": ["NAME", "RENT"], "ROWLESS": ["a b.c"]}
    assert_same_rows(tables["SUB_RENTS"].drop("_landed_at"), RENT_ROWS)

    write_landing_file(
        inbox,
        20,
        "sub_rents.parquet",
        parquet_bytes(NAME=["a", "a"], RENT=[1, 1]),
        day=20,
    )
    write_landing_file(
        inbox, 21, "sub_rents.parquet", parquet_bytes(rent=[8.0]), day=21
    )
    new_entries_df = (
        store.load_folder(str(inbox))
        .filter("file_id >= 20")
        .select("file_id", "status")
    )
    assert_same_rows(new_entries_df, [(20, "SKIPPED"), (21, "LOADED")])
    assert_same_rows(
        store.tables()["SUB_RENTS"].drop("_landed_at"), [*RENT_ROWS, (None, 8, 21)]
    )


def test_load_interrupted_before_ledger_commit_restarts_cleanly(spark, inbox, tmp_path):
    RawStore(spark, str(tmp_path / "store")).write_rows(str(inbox))
    store = RawStore(spark, str(tmp_path / "store"))
    assert store.tables() == {}
    assert_same_rows(
        store.load_folder(str(inbox), strict=False).select(
            "file_id", "status", "rows_loaded"
        ),
        EXPECTED_LOAD_RESULTS,
    )
    assert_same_rows(store.tables()["SUB_RENTS"].drop("_landed_at"), RENT_ROWS)


def test_unusual_column_names_and_types_do_not_abort_load(spark, tmp_path):
    files = {
        "lineage": parquet_bytes(_FILE_ID=["own"], load_batch=[7]),
        "clock": parquet_bytes(at=[time(9, 30)]),
        "nested": parquet_bytes(point=[{"a b": 1}]),
        "twins": parquet_bytes(point=[{"a": 1, "A": 2}]),
    }
    for file_id, (name, content) in enumerate(files.items()):
        write_landing_file(tmp_path / "inbox", file_id, f"{name}.parquet", content)
    store = RawStore(spark, str(tmp_path / "store"))
    ledger_df = store.load_folder(str(tmp_path / "inbox"), strict=False)
    assert_same_rows(
        ledger_df.filter("status != 'LOADED'").select("table_name", "status"),
        [("TWINS", "FAILED")],
    )
    loaded_rows = {
        name: df.drop("_landed_at").first().asDict(True)
        for name, df in store.tables().items()
    }
    assert loaded_rows == {
        "LINEAGE": {"_FILE_ID_": "own", "load_batch_": 7, "_file_id": 0},
        "CLOCK": {"at": "09:30:00.000000", "_file_id": 1},
        "NESTED": {"point": {"a b": 1}, "_file_id": 2},
    }


def test_snapshot_can_span_multiple_files_or_be_empty(spark, tmp_path):
    store = RawStore(spark, str(tmp_path / "store"))
    file_ids = itertools.count(1)

    def load_and_get_suburbs(
        *files: list[str], snapshot: datetime | None = None
    ) -> str:
        for names in files:
            null_coords = pa.nulls(len(names), pa.float64())
            content = parquet_bytes(
                SUBURB_NAME=pa.array(names, pa.string()),
                LONGITUDE=null_coords,
                LATITUDE=null_coords,
            )
            write_landing_file(
                tmp_path / "inbox",
                file_id := next(file_ids),
                "raw_suburbs.parquet",
                content,
                day=file_id,
            )
        store.load_folder(str(tmp_path / "inbox"), snapshot=snapshot)
        return "".join(
            sorted(
                row.suburb_name
                for row in store.raw_tables().current("raw_suburbs").collect()
            )
        )

    assert (
        load_and_get_suburbs(["a"], ["b", "c"], snapshot=datetime(2020, 1, 1)) == "abc"
    )
    assert load_and_get_suburbs(["d"], snapshot=datetime(2020, 1, 1)) == "abcd"
    assert load_and_get_suburbs(["a"], ["e"]) == "ae"
    assert load_and_get_suburbs([]) == ""


def test_missing_inbox_raises_and_empty_inbox_warns(spark, tmp_path, caplog):
    store = RawStore(spark, str(tmp_path / "store"))
    with pytest.raises(FileNotFoundError):
        store.load_folder(str(tmp_path / "absent"))
    assert store.load_folder(str(tmp_path)).isEmpty()
    assert "No new Parquet files" in caplog.text


def test_failed_dataset_does_not_block_other_datasets(spark, tmp_path):
    store = RawStore(spark, str(tmp_path / "store"))
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "a.parquet").write_bytes(parquet_bytes(N=[1]))
    store.load_datasets(str(raw_dir))
    for name, content in {
        "a": parquet_bytes(n=["2", "n.a."]),
        "b": b"PAR1 cut off",
        "c": parquet_bytes(N=[3]),
    }.items():
        (raw_dir / f"{name}.parquet").write_bytes(content)
    with pytest.raises(RejectedInputError, match="a.parquet.*b.parquet"):
        store.load_datasets(str(raw_dir))
    assert {
        name: [row.N for row in df.collect()] for name, df in store.tables().items()
    } == {"A": [1], "C": [3]}


def test_schema_drift(spark, inbox):
    files_df = open_files(list_landing(spark, str(inbox)))
    assert_same_rows(
        monitoring.schema_drift(files_df).drop("table_name").filter("file_id < 7"),
        [
            (5, "EXTRA", "added", None, "bigint"),
            (5, "NAME", "removed", "string", None),
            (5, "RENT", "retyped", "bigint", "string"),
            (6, "NAME", "removed", "string", None),
            (6, "RENT", "retyped", "bigint", "string"),
        ],
    )


def test_refresh_loads_only_changed_datasets(spark, landing, tmp_path):
    root = str(tmp_path / "project")
    warehouse.refresh(spark, str(landing), root)
    updated_record = {**ELDA, "geo_point_2d": {"lon": 1, "lat": 2}}
    write_landing_file(
        landing / "suburbs",
        2,
        "suburbs_a_20260601_060000.json",
        page_json(updated_record),
    )
    refreshed_warehouse, report_df = warehouse.refresh(spark, str(landing), root)
    grouped_ledger = (
        RawStore(spark, f"{root}/store").ledger().groupBy("load_batch", "status")
    )
    assert_same_rows(
        grouped_ledger.count(), [(0, "LOADED", 5), (1, "LOADED", 1), (1, "SKIPPED", 4)]
    )
    assert_same_rows(refreshed_warehouse.mart("dim_suburbs"), [("Elda", 1.0, 2.0)])
    assert (refreshed_warehouse.mart("fct_housing").count(), report_df.count()) == (
        21,
        17,
    )


def test_new_quarter_propagates_to_fact_table_and_query_results(
    spark, landing, tmp_path, caplog
):
    root = str(tmp_path / "project")
    header = ("Mar 2026", "Jun 2026")
    warehouse.refresh(spark, str(landing), root, layout=OPEN_LAYOUT)
    july_workbook = bond_workbook(("Elda", "Flat 2", "500", "550"), quarters=header)
    write_landing_file(
        landing / "workbooks", 2, "bond_a_20260701_060000.xlsx", july_workbook
    )
    ingest.ingest_workbooks(spark, str(landing), str(tmp_path / "fixed"))
    assert "also hold 2026-Q2" in caplog.text
    refreshed_warehouse, _ = warehouse.refresh(
        spark, str(landing), root, layout=OPEN_LAYOUT
    )
    expected = [
        ("2021-Q1", 1050, 0),
        ("2021-Q2", 460, 0),
        ("2026-Q1", 500, 1),
        ("2026-Q2", 550, 1),
    ]
    assert_same_rows(
        refreshed_warehouse.housing.read_live().select(
            "quarter", "median_rent", "load_batch"
        ),
        expected,
    )
    trend_df = questions.answer_question(spark.newSession(), root, "rent_trend").select(
        "quarter", "quarter_change_pct"
    )
    assert_same_rows(trend_df, [("2026-Q2", 10.0)])
    assert questions.answer_question(spark, root, "rent_trend", "2021-Q3").isEmpty()


def test_command_line(spark, landing, tmp_path, data_dir, capsys, caplog):
    caplog.set_level("INFO", "rentlens")

    def run_cli(*argv) -> int:
        return cli.run(spark, cli.build_parser().parse_args(list(map(str, argv))))

    project_dir = tmp_path / "project"
    city_config = tmp_path / "city.json"
    city_config.write_text('{"expected_suburbs": 1}')
    assert run_cli("build", project_dir) == 1
    assert [
        run_cli("ingest", landing, project_dir),
        run_cli("load", project_dir),
        run_cli("build", project_dir),
    ] == [0, 0, 0]
    assert "Elda (4010)" in caplog.text
    assert run_cli("test", project_dir, "--city", city_config) == 0
    assert capsys.readouterr().out.count("|pass") == 17
    assert (
        run_cli("dashboard", project_dir, "--suburbs", "Elda", "--quarters", "2021-Q1")
        == 0
    )
    assert (
        spark.read.parquet(str(project_dir / "dashboards/housing/rent_by_dwelling"))
        .first()
        .rent_2_bed
        == 1050
    )
    question_args = "dwelling_mix", "--quarter", "2021-Q2", "--suburbs", "Elda"
    assert (
        run_cli("ask", project_dir, *question_args, "--output", tmp_path / "mix") == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "mix")), [("Elda", "Flat", 460, 1.0, 1)]
    )
    assert (
        run_cli(
            "sql",
            project_dir,
            "SELECT sum(median_rent) FROM fct_housing JOIN stg_suburbs USING (suburb)",
        )
        == 0
    )
    assert "1510" in capsys.readouterr().out
    assert (
        run_cli("query", data_dir, "stg_suburbs", "--output", tmp_path / "result") == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "suburb",
        "longitude",
        "latitude",
    ]
