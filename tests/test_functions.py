from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentlens.functions import labels, numbers, periods, text
from rentlens.functions.periods import Quarter
from rentlens.settings import DEFAULT_CITY, City


def evaluate(spark, function, inputs: list) -> list:
    df = spark.range(1).select(
        F.explode(F.lit(inputs).cast("array<string>")).alias("text")
    )
    return [row[0] for row in df.select(function(F.col("text"))).collect()]


INVALID_NUMBERS = dict.fromkeys(
    [
        "5d",
        "7f",
        "",
        "1,204",
        "NaN",
        "Infinity",
        "0x10",
        "٣",
        "1\n",
        "1e",
        "1e400",
        "9" * 24,
        None,
    ]
)
BOUNDARY_NUMBERS = {
    "1e-999999999": 0,
    "0e99": 0,
    str(2**63 - 1): 2**63 - 1,
    str(2**63): None,
    str(-(2**63)): -(2**63),
}
BOUNDARY_NUMBERS |= {"1e2147483647": None, "-1e99999999999": None}
CASES = {
    text.title_case: {
        "PORT ELDA-ON-SEA": "Port Elda-On-Sea",
        "O'KELVA": "O'kelva",
        " McTarlo  east ": "Mctarlo  East",
        "ÉLDA (qld)": "Élda (Qld)",
        "a=b`c_d 7th": "A=b`c_D 7th",
        "\ta b": "\tA b",
        "": "",
        None: None,
    },
    text.strip_white_space: {" \t a b \n ": "a b", " ": "", None: None},
    text.scrub_cell: {
        "$1,050": "1050",
        " - ": None,
        "$": None,
        "-5": "-5",
        "--": "--",
        "a\nb": "a\nb",
        None: None,
    },
    numbers.whole_number: {
        "12.5": 13,
        "-2.5": -3,
        "+1.25e1": 13,
        ".5": 1,
        "007": 7,
        **INVALID_NUMBERS,
        **BOUNDARY_NUMBERS,
    },
    numbers.whole_number_half_even: {
        "12.5": 12,
        "13.5": 14,
        "-2.5": -2,
        "1.25e1": 12,
        "0.5": 0,
        "12.5" + "0" * 30: 12,
        "12.5" + "0" * 30 + "1": 13,
        "13.4" + "9" * 30: 13,
        **INVALID_NUMBERS,
        **BOUNDARY_NUMBERS,
    },
    labels.dwelling_type: {
        "Townhouse 3": "Townhouse",
        " ALL DWELLINGS": "All Dwellings",
        "other": "Other",
        "flat 2": "flat",
        "": "",
        None: None,
    },
    labels.bedrooms: {
        "Flat 2": 2,
        "Flat 0.5": 1,
        "House 4+": None,
        "House  3": None,
        "House": None,
        "Other": None,
    },
    labels.dwelling_scope: {
        "All Dwellings": "All",
        "Flat": "Detailed",
        None: "Detailed",
    },
    periods.quarter_label: {
        "MAR_2021": "2021-Q1",
        "DEC_2019": "2019-Q4",
        "APR_2021": None,
        "JUN": None,
    },
    labels.download_time: {
        "a_b_20260229_000000.x": None,
        "a_b_20240229_235959.xlsx": datetime(2024, 2, 29, 23, 59, 59),
        "a_20261301_000000.x": None,
        "a_20260101_240000.x": None,
        "a_20260101_000060.x": None,
        "a_20260101_000000 (copy).x": None,
        "_20260101_000000.x": None,
    },
    labels.download_prefix: {
        "A_b_20260101_000000.json": "A_b",
        "a_20260132_000000.json": None,
    },
    labels.table_name: {
        "Sub - Rents_.parquet": "SUB_RENTS",
        "a.v2.parquet": "A_V2",
        "é.parquet": "",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_hand_computed_cases(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_title_case_is_unchanged_with_icu_case_mappings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.icu.caseMappings.enabled", "true")
    test_hand_computed_cases(session, text.title_case)


def test_postcode_filter_uses_first_digit_sequence(spark):
    included_labels = ["A (4000)", "A (4179)", "A", None, "A (" + "0" * 30 + "4100)"]
    excluded_labels = ["A (3999)", "A (4180)", "7 Hills (4170)", "A (" + "9" * 30 + ")"]
    results = evaluate(
        spark,
        lambda label: labels.in_postcode_range(label, DEFAULT_CITY),
        included_labels + excluded_labels,
    )
    assert results == [True] * len(included_labels) + [False] * len(excluded_labels)


def test_suburb_aliases_match_exactly_after_postcode_removal(spark):
    city = City(aliases={"Elda": "Elda City"})
    names = evaluate(
        spark,
        lambda label: labels.suburb_name(label, city),
        ["Elda (4000)", "ELDA", "A(1) B (2) "],
    )
    assert names == ["Elda City", "ELDA", "A B"]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(r"-?[0-9]{1,20}(\.[0459]{1,25})?(e-?[0-9])?", fullmatch=True),
        min_size=10,
        max_size=60,
    )
)
def test_rounding_matches_python_decimal(spark, texts):
    for function, rounding_mode in (
        (numbers.whole_number, ROUND_HALF_UP),
        (numbers.whole_number_half_even, ROUND_HALF_EVEN),
    ):
        expected = [
            int(Decimal(number).to_integral_value(rounding_mode)) for number in texts
        ]
        assert evaluate(spark, function, texts) == [
            n if -(2**63) <= n < 2**63 else None for n in expected
        ]


def test_quarter_parsing_and_arithmetic():
    assert periods.parse_quarter_columns(
        ["suburb", "MAR_2022", "dec_2021", "apr_2021"]
    ) == (Quarter(2021, 4), Quarter(2022, 1))
    assert Quarter.from_label("2025-Q4").first_day == date(2025, 10, 1)
    assert Quarter.containing(date(2026, 3, 31)).plus(-5).column == "dec_2024"
    with pytest.raises(ValueError):
        Quarter.from_label("2025-Q5")
