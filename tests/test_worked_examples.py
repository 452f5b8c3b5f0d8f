"""Test queries against hand-calculated results for a small synthetic dataset."""

from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.samples import (
    APRIL,
    JANUARY,
    suburb_row,
    occupation_row,
    series,
    write_tables,
)
from tests.test_queries import QUERIES, run_checks_concurrently

ALL_DWELLINGS = "All dwellings"
SALES = [
    (1, 500_000, 2025),
    (1, 500_000, 2025),
    (2, 540_000, 2025),
    (3, 0, 2025),
    (4, 900_000, 2024),
]
SAMPLE_TABLES = {
    "raw_suburbs": [
        *(
            suburb_row("ELDA", 153.0, -27.0),
            suburb_row("KELVA", 153.1, -27.0),
            suburb_row("NORL"),
        ),
        *(
            suburb_row("ELDA", 153.0, -27.5, JANUARY),
            suburb_row("KELVA", 153.1, -27.0, JANUARY),
            suburb_row("SORL", at=JANUARY),
        ),
    ],
    "sub_rents": [
        series("Elda", ALL_DWELLINGS, mar_2021=400, jun_2021=440, mar_2022=500),
        series("Kelva", ALL_DWELLINGS, mar_2021=200, jun_2021=300, mar_2026=350),
        series("Elda", "Flat 2", every=500, sep_2023=5000),
        series("Kelva", "Flat 2", mar_2021=300),
        series("Kelvo", "Flat 1"),
        series("Elda (4999)", "Flat 1"),
        series("Elda", ALL_DWELLINGS, JANUARY, mar_2021=390, jun_2021=440),
    ],
    "sub_all_bonds": [
        series("Elda", ALL_DWELLINGS, mar_2021=100, mar_2022=125),
        series("Kelva", ALL_DWELLINGS, mar_2021=50),
        series("Elda", "Flat 2", mar_2021=30, mar_2022=125),
        series("Kelva", "Flat 2", mar_2021=50),
        series("Kelva", "House 3", dec_2025=6, mar_2026=7),
    ],
    "sub_new_bonds": [
        series(
            "Elda",
            ALL_DWELLINGS,
            mar_2021=10,
            jun_2021=30,
            sep_2021=30,
            dec_2021=10,
            mar_2022=99,
        )
    ],
    "sale_prices": [
        {
            "sale_id": sale_id,
            "suburb": "ELDA",
            "dwelling": "Flat 2",
            "price": price,
            "sold_on": date(year, 6, 1),
        }
        for sale_id, price, year in SALES
    ],
    "raw_occupations": [
        occupation_row("North", "Elda", "011", "10", "30", None, "20"),
        occupation_row("North", "Elda", "021", "10", "10", None, "5"),
        occupation_row("North", "Elda - East", "011", None, "10", None, "99"),
        occupation_row("South", "Far", "021", None, "50"),
        occupation_row("North", "Elda", "011", "10", "25", None, "20", at=JANUARY),
    ],
}
ELDA_OVERALL_FILTER = "suburb = 'Elda' AND dwelling_type = 'All Dwellings'"
ELDA = ("Elda", "All Dwellings", None)

# Maps each query name to a (SQL filter, expected rows) pair.
WORKED_EXAMPLES = {
    "rent_trend": (
        f"{ELDA_OVERALL_FILTER} AND quarter IN ('2021-Q2', '2022-Q1')",
        [
            (*ELDA, "2021-Q2", 440, 40, 10.0, None, None),
            (*ELDA, "2022-Q1", 500, None, None, 100, 25.0),
        ],
    ),
    "market_growth": (
        "quarter = '2022-Q1'",
        [
            ("Elda", "2022-Q1", 125, 100, 25, 25.0),
            ("Kelva", "2022-Q1", None, 50, None, None),
        ],
    ),
    "rental_yield": ("true", [("Elda", "Flat", 2, 500, 2, 520_000.0, 5.0)]),
    "rent_gap_fill": (
        f"{ELDA_OVERALL_FILTER} AND quarter IN ('2021-Q4', '2023-Q1')",
        [
            (*ELDA, "2021-Q4", 480.0, "interpolated", 2),
            (*ELDA, "2023-Q1", 500.0, "carried", 4),
        ],
    ),
    "rent_outliers": (
        "true",
        [("Elda", "Flat", 2, "2023-Q3", 5000, 500.0, 0.0, "high")],
    ),
    "chained_rent_index": (
        "dwelling_type = 'All Dwellings' AND link > 0",
        [("All Dwellings", "2021-Q2", 2, 1.18, 118.0)],
    ),
    "demand_seasonality": (
        "quarter_of_year < 4",
        [
            ("Elda", 1, 1, 10, 0.5, False),
            ("Elda", 2, 1, 30, 1.5, True),
            ("Elda", 3, 1, 30, 1.5, False),
        ],
    ),
    "market_rollup": (
        "quarter = '2021-Q1' AND level = 'market'",
        [("2021-Q1", "market", None, None, 2, 80, None, 400.0, 375.0)],
    ),
    "annual_housing_summary": (
        f"{ELDA_OVERALL_FILTER} AND year = 2021",
        [(*ELDA, 2021, 2, 420.0, 400, 440, 80, 100)],
    ),
    "workforce_rollup": (
        "year = 2021 AND place_level = 'region' AND occupation_level = 'all'",
        [
            (2021, "region", "all", "North", None, None, None, 20, 1),
            (2021, "region", "all", "South", *[None] * 4, 1),
        ],
    ),
    "occupation_growth": (
        "true",
        [
            ("North", "011", 1, 10, 20, 10, 4.72941228206, 1),
            ("North", "021", 1, 10, 5, -5, -4.51583960896, 2),
        ],
    ),
    "occupation_specialisation": (
        "sa2_area = 'Elda'",
        [
            ("North", "Elda", "01", 30, 0.75, 0.9375, 1.875),
            ("North", "Elda", "02", 10, 0.25, 1.25, 0.25 / 0.6),
        ],
    ),
    "rent_revision_history": (
        "suburb = 'Elda' AND dwelling = 'All dwellings' AND quarter < '2022'",
        [
            ("Elda", ALL_DWELLINGS, "2021-Q1", 1, 390, JANUARY, APRIL),
            ("Elda", ALL_DWELLINGS, "2021-Q1", 2, 400, APRIL, None),
            ("Elda", ALL_DWELLINGS, "2021-Q2", 1, 440, JANUARY, None),
        ],
    ),
    "suburb_list_changes": (
        "true",
        [
            (APRIL, "Elda", "moved", 153.0, -27.5, 153.0, -27.0),
            (APRIL, "Norl", "added", None, None, None, None),
            (APRIL, "Sorl", "removed", None, None, None, None),
        ],
    ),
    "projection_revisions": (
        "sa2_area = 'Elda' AND year = 2026",
        [
            ("Elda", "01", 2026, 25, 30, 5, "restated"),
            ("Elda", "02", 2026, None, 10, 10, "added"),
        ],
    ),
    "suburb_label_audit": (
        "dataset = 'sub_rents' AND label != 'Kelva'",
        [
            ("sub_rents", "Elda", 2, None, "Elda", 1, "kept"),
            ("sub_rents", "Elda (4999)", 1, "4999", "Elda", 1, "out_of_range"),
            ("sub_rents", "Kelvo", 1, None, "Kelvo", 0, "unlisted"),
        ],
    ),
    "suburb_name_suggestions": ("true", [("Kelvo", "Kelva", 1)]),
    "orphan_bond_series": ("true", [("total_bonds", "Kelva", "House", 3, 21, 2, 7)]),
    "suburb_rent_coverage": (
        "suburb != 'Elda'",
        [
            ("Kelva", 3, "2021-Q1", "2026-Q1", "current"),
            ("Norl", 0, None, None, "absent"),
        ],
    ),
    "bond_subtotal_mismatches": (
        "measure = 'total_bonds'",
        [("total_bonds", "Elda", "2021-Q1", 100, 30, 70)],
    ),
    "suburb_area_links": (
        "true",
        [
            ("Elda", "North", "Elda", "whole"),
            ("Elda", "North", "Elda - East", "piece"),
            ("Kelva", None, None, "none"),
        ],
    ),
    "region_rent_rollup": (
        "quarter = '2021-Q1'",
        [
            ("North", "2021-Q1", 1, 100, 10, 400.0),
            (None, "2021-Q1", 1, 50, None, 200.0),
        ],
    ),
    "suburb_neighbour_careers": (
        "true",
        [("Elda", 2, 50, "Group 01", 0.8, None), ("Kelva", 0, None, None, None, 350)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("town"), **SAMPLE_TABLES)
    return run_checks_concurrently(
        lambda name: QUERIES[name](spark, data_dir)
        .filter(WORKED_EXAMPLES[name][0])
        .collect(),
        WORKED_EXAMPLES,
    )


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), WORKED_EXAMPLES[name][1])
