"""Test that each streaming job recovers from a missing checkpoint commit. The malformed inputs are synthetic."""

from datetime import date, datetime
from pathlib import Path

from rentlens.plans.staging import list_entries
from rentlens.sources.landing import stream_landing
from rentlens.sources.tables import SHEET_MEASURES
from rentlens.streaming.feeds import FeedIngest, FeedMonitor
from rentlens.streaming.housing import HeadlineFact, LatestRents
from rentlens.streaming.workbooks import WorkbookIngest
from tests.compare import assert_same_rows
from tests.samples import (
    APRIL,
    JANUARY,
    bond_workbook,
    write_landing_file,
    suburb_row,
    page_json,
    raw_tables,
    series,
    write_rows,
)


def append_to_stream(spark, folder: Path, table: str, *rows: dict):
    """Write rows to a new file in the table's input directory and return a stream that reads the directory."""
    input_dir = folder / "arrivals" / table
    write_rows(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table, list(rows)
    )
    return spark.readStream.schema(spark.read.parquet(str(input_dir)).schema).parquet(
        str(input_dir)
    )


def delete_first_commit(job) -> None:
    """Delete the checkpoint's commit files to simulate a crash between writing and committing the first batch."""
    for commit_file in Path(job.folder, "checkpoint/commits").iterdir():
        commit_file.unlink()


def feed_page_row(
    offset: int, body: str | None, landed_at: datetime = datetime(2026, 5, 1, 6)
) -> dict:
    file_name = "jobs_20260501_060000.json"
    return {
        "file_name": file_name,
        "feed": "occupations",
        "page_offset": offset,
        "landed_at": landed_at,
        "body": body,
    }


def test_workbook_ingest_keeps_latest_values_and_quarantines_invalid_files(
    spark, tmp_path
):
    landing_dir = tmp_path / "inbox"
    job = WorkbookIngest(spark, str(tmp_path / "job"))
    latest_workbook = bond_workbook(
        ("Elda", "Flat 1", "400", "n.a."), ("", "Flat 1", "1", "")
    )
    write_landing_file(landing_dir, 1, "a_20260601_000000.xlsx", latest_workbook)
    write_landing_file(landing_dir, 2, "a_20260701_000000.xlsx", "not a workbook")
    job.start(stream_landing(spark, str(landing_dir))).awaitTermination()
    delete_first_commit(job)
    write_landing_file(
        landing_dir,
        3,
        "a_20260501_000000.xlsx",
        bond_workbook(("Elda", "Flat 1", "900", "410")),
    )
    write_landing_file(
        landing_dir, 4, "misnamed.xlsx", bond_workbook(("Elda", "Flat 1", "1", "1"))
    )
    job.watch(str(landing_dir)).awaitTermination()
    write_landing_file(landing_dir, 5, "a_20260801_000000.xlsx", "")
    job.watch(str(landing_dir)).awaitTermination()
    assert_same_rows(
        job.table.read()
        .filter("dataset = 'sub_rents'")
        .select("quarter", "figure", "snapshot_ts"),
        [
            ("2021-Q1", 400, datetime(2026, 6, 1)),
            ("2021-Q2", 410, datetime(2026, 5, 1)),
        ],
    )
    invalid_files = [
        ("a_20260701_000000.xlsx",),
        ("misnamed.xlsx",),
        ("a_20260801_000000.xlsx",),
    ]
    assert_same_rows(job.quarantine.read().select("file_name"), invalid_files)


def test_feed_ingest_deduplicates_pages(spark, tmp_path):
    job = FeedIngest(spark, str(tmp_path / "job"))
    page = feed_page_row(0, page_json({"code_1": "01"}, {"code_1": "01"}))
    job.start(
        append_to_stream(
            spark, tmp_path, "feed_pages", page, page, feed_page_row(100, None)
        )
    ).awaitTermination()
    delete_first_commit(job)
    job.start(
        append_to_stream(
            spark,
            tmp_path,
            "feed_pages",
            page,
            feed_page_row(0, page_json({"code_1": " 02"})),
        )
    ).awaitTermination()
    assert_same_rows(
        job.table.read().select("record_no", "code_1"),
        [(1, "01"), (2, "01"), (1, "02")],
    )
    assert_same_rows(job.quarantine.read().select("page_offset"), [(100,)])


def test_feed_monitor(spark, tmp_path):
    job = FeedMonitor(spark, str(tmp_path / "job"))
    on_time = feed_page_row(0, page_json({}), datetime(2026, 5, 1, 7, 0, 0, 999_999))
    job.start(
        append_to_stream(spark, tmp_path, "feed_pages", on_time)
    ).awaitTermination()
    assert job.table.read().first().late_pages == 0
    delete_first_commit(job)
    late = feed_page_row(0, "", datetime(2026, 5, 1, 7, 0, 1))
    early = feed_page_row(0, "{}", datetime(2026, 4, 30, 6, 0, 0, 1))
    job.start(
        append_to_stream(spark, tmp_path, "feed_pages", late, early)
    ).awaitTermination()
    expected = [
        (date(2026, 5, 1), 2, 1, 1, 1, 3601),
        (date(2026, 4, 30), 1, 0, 0, 0, -86400),
    ]
    assert_same_rows(job.table.read().drop("feed"), expected)


def test_late_rents_backfill_without_overwriting_newer_values(spark, tmp_path):
    suburb_counts_df = list_entries(
        raw_tables(
            spark, tmp_path, raw_suburbs=[suburb_row("ELDA"), suburb_row("ELDA")]
        )
    )
    job = LatestRents(spark, str(tmp_path / "job"), suburb_counts_df)
    first_batch = [
        series("Elda", "Flat", mar_2026=441),
        series("Elda", "House 2", every=0),
        series("Kelva", "Flat", every=1),
    ]
    job.start(
        append_to_stream(spark, tmp_path, "sub_rents", *first_batch)
    ).awaitTermination()
    assert_same_rows(
        job.table.read(), [("Elda", "Flat", None, "2026-Q1", 441, APRIL, None, False)]
    )
    delete_first_commit(job)
    late_row = series("Elda", "Flat", JANUARY, mar_2025=400, mar_2026=900)
    job.start(
        append_to_stream(spark, tmp_path, "sub_rents", late_row)
    ).awaitTermination()
    assert_same_rows(
        job.table.read(), [("Elda", "Flat", None, "2026-Q1", 441, APRIL, 400, True)]
    )


def test_sheets_join_within_release_regardless_of_arrival_order(spark, tmp_path):
    suburb_counts_df = list_entries(
        raw_tables(spark, tmp_path, raw_suburbs=[suburb_row("ELDA")])
    )
    job = HeadlineFact(spark, str(tmp_path / "job"), suburb_counts_df)

    def run_job(**sheets: list[dict]) -> None:
        streams = {
            table: append_to_stream(spark, tmp_path, table, *sheets.get(table, []))
            for table in SHEET_MEASURES
        }
        job.start(streams).awaitTermination()

    run_job(
        sub_all_bonds=[
            series("Elda", "Flat", every=50),
            series("Elda", "House 2", every=9),
        ]
    )
    assert job.table.read().isEmpty()
    delete_first_commit(job)
    run_job(
        sub_rents=[
            series("Elda", "Flat", mar_2026=400),
            series("Elda", "Flat -1", mar_2026=0),
            series("Elda", "Flat", JANUARY, dec_2025=390),
            series("Elda", "Flat", datetime(2026, 7, 1), every=1),
        ],
        sub_new_bonds=[series("Elda", "Flat", JANUARY, every=0)],
    )
    assert_same_rows(
        job.table.read().drop("suburb", "dwelling_type"),
        [
            (APRIL, None, "2026-Q1", 400, 50, None),
            (APRIL, -1, "2026-Q1", None, 50, None),
            (JANUARY, None, "2025-Q4", 390, None, 0),
        ],
    )
