"""Compare queries with their SQL equivalents on sample and malformed data, and check row counts on empty input."""

import random
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime

import pytest

from rentlens.cli import named_queries
from rentlens.queries.equivalents import SQL_FOLDER, load_equivalent_sql
from rentlens.sources.sheets import BOND_SHEETS
from tests.compare import assert_matches_sql
from tests.samples import (
    APRIL,
    JANUARY,
    OCTOBER,
    QUARTERS,
    suburb_row,
    occupation_row,
    series,
    write_tables,
)

QUERIES = named_queries()
STATEMENTS = load_equivalent_sql(SQL_FOLDER)
QUERIES_WITH_SQL = sorted(QUERIES.keys() & STATEMENTS.keys())

# Synthetic values, combined at random, that cover every data quality issue mentioned in the rules.
SUBURBS = [
    "Elda",
    "ELDA",
    "Elda (4010)",
    "Elda (4999)",
    "McTarlo",
    "Mctarlo",
    "Wirrabel",
    "Ébor-on-sea",
    "Ebor-On-Sea",
]
SUBURBS += [
    "Kelva",
    "Kelv",
    "Kelvá",
    "Norl",
    "Sorl",
    "Port Ulm",
    "7 Hills (4170)",
    "",
    " ",
    None,
]
NAMES = [
    "ELDA",
    "elda ",
    "MCTARLO",
    "WIRRABEL CITY",
    "ÉBOR-ON-SEA",
    "KELVA",
    "NORL",
    "SORL",
    "PORT ULM",
    "",
    None,
]
DWELLINGS = [
    "Flat 1",
    "Flat 0.5",
    "Flat -1",
    "Flat",
    "flat 2",
    "House 3",
    "House  3",
    "House 5",
    "Other",
    "other 2",
]
DWELLINGS += ["All dwellings", "ALL DWELLINGS ", "All dwellings", "", None]
AREAS = [
    "Elda",
    "ELDA (Qld)",
    "Elda (QLD)",
    "Kelva - Norl",
    "Norl - Norl",
    "Port Ulm - East",
    "",
    None,
]
COUNTS = ["10", "12.5", "40", "7", " 3 ", "-4", "0", "1e2", "n.p.", "1,204", "", None]
CELLS = [
    "450",
    "$1,050",
    "460.5",
    "461.5",
    "-",
    " ",
    "5d",
    "9" * 24,
    " 7\t",
    "Elda",
    "",
    None,
]
HEADERS = [
    "Suburb",
    "Dwelling",
    "Mar 2021",
    " mar 2021 ",
    "Jun 2021",
    "Dec 2019",
    "Apr 2021",
    "Jun",
    "",
    None,
]
BODIES = [
    '{"total_count": 2, "results": [{}, {"a": [1]}]}',
    '{"results": null, "total_count": 0}',
    "{}",
    "[]",
    "null",
]
BODIES += [
    '{"results": [{}]} junk',
    '{"results": [{}]}{}',
    "{},{}",
    '{"results": [1]}',
    '{"results": [null]}',
]
BODIES += [
    '{"results": {}}',
    '{"results": ""}',
    '{"results": [[]]}',
    "{'results': []}",
    '{"results": [{',
    "3",
]
BODIES += [
    '{"results": [""]}',
    '{"total_count": 1.5}',
    '[{"results": []}]',
    ' {"results":\n[{}]}\n',
    "",
    None,
]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    choice = random.Random(7).choice
    timestamps = [datetime(2021, 3, 31), OCTOBER, JANUARY, APRIL, APRIL]

    def build_sheet(timestamps: list[datetime]) -> list[dict]:
        values = [None, 0, -5, 400, 405, 410, 410, 420, 430, 500, 4100]
        return [
            series(
                choice(SUBURBS),
                choice(DWELLINGS),
                choice(timestamps),
                **{quarter: choice(values) for quarter in QUARTERS},
            )
            for _ in range(400)
        ]

    def build_sale(sale_id: int) -> dict:
        sold_on = choice(
            [
                date(2025, 3, 31),
                date(2025, 4, 1),
                date(2026, 3, 31),
                date(2026, 4, 1),
                None,
            ]
        )
        fields = {"suburb": choice(SUBURBS), "dwelling": choice(DWELLINGS)}
        return {
            "sale_id": sale_id,
            **fields,
            "sold_on": sold_on,
            "price": choice([None, 0, 500_000, 500_001, 900_000]),
        }

    def build_feed_page(page_id: int, body: str | None) -> dict:
        file_name = choice(
            [
                f"own_{page_id}",
                f"own_{page_id}",
                "a_20260101_000000.json",
                "a_20260101_000000.txt",
            ]
        )
        fields = {
            "feed": "suburbs",
            "page_offset": choice([0, 0, 100, 150, 400, -100]),
            "landed_at": APRIL,
        }
        return {"page_id": page_id, "file_name": file_name, "body": body, **fields}

    sales = [build_sale(sale_id) for sale_id in range(1500)]
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        sub_rents=build_sheet(timestamps),
        sub_all_bonds=build_sheet(timestamps[2:]),
        sub_new_bonds=build_sheet([OCTOBER, datetime(2026, 5, 1)]),
        raw_suburbs=[
            suburb_row(
                name,
                choice([179.99, -179.995, 179.98, 179.99, 200.0, None]),
                choice([-27.0, -27.01]),
                snapshot_ts,
            )
            for snapshot_ts in (OCTOBER, JANUARY, APRIL)
            for name in NAMES
            if snapshot_ts == APRIL or choice([True, True, False])
        ],
        raw_occupations=[
            occupation_row(
                choice(["North", "NORTH", "South", None]),
                choice(AREAS),
                choice(["011", "012", " 012", "021", "031", "041", None]),
                *(choice(COUNTS) for _ in range(4)),
                at=choice(timestamps),
                **choice([{}, {}, {}, {"name_1": None}, {"name_2": "JOB 011"}]),
            )
            for _ in range(600)
        ],
        sale_prices=sales + sales[:200],
        sheet_cells=[
            {
                "file_name": file_name,
                "sheet_name": sheet_name,
                "row_no": row,
                "col_no": col,
                "cell_text": choice(texts),
            }
            for file_name in "abcdef"
            for sheet_name in (*BOND_SHEETS, "1 contents")
            for row, texts in (
                (4, HEADERS),
                (6, HEADERS),
                (7, ["2021", None, None, ""]),
                (8, CELLS),
                (9, CELLS),
            )
            for col in (2, 3, 4, 5, 19, 20, 21, 39, 40)
            if choice([True, True, True, False])
        ],
        feed_pages=[
            build_feed_page(page_id, body) for page_id, body in enumerate(BODIES * 3)
        ],
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


def run_checks_concurrently(
    check: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run checks in a thread pool, since single-threaded planning dominates the runtime of small queries."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check, name) for name in names}


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def comparisons(request, spark) -> dict[str, Future]:
    folder = request.getfixturevalue(request.param)

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, folder), STATEMENTS[name], folder)

    return run_checks_concurrently(compare, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def sizes_without_input(spark, empty_dir) -> dict[str, Future]:
    return run_checks_concurrently(
        lambda name: len(QUERIES[name](spark, empty_dir).collect()), QUERIES
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_row_count_on_empty_input(sizes_without_input, name):
    fixed_row_counts = {
        "mart_test_report": 17,
        "build_warehouse": 10,
        "dashboard_refresh": 10,
    }
    assert sizes_without_input[name].result() == fixed_row_counts.get(name, 0)
