"""Convert cell grids (file_name, sheet_name, row_no, col_no, cell_text) into typed tables.

Cells are grouped by sheet row, never by sheet or file, so a very large workbook is distributed across all tasks.
Only a row's cells and a sheet's header are aggregated into collections, and both are bounded by the sheet's width.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.numbers import is_decimal, whole_number_half_even
from rentlens.functions.periods import Quarter, quarter_label
from rentlens.functions.text import normalize_header, scrub_cell, strip_white_space
from rentlens.operators.joins import splittable_join

# Maps each sheet of the bond workbook to its raw dataset name.
BOND_SHEETS = {
    "4 sub-rents": "sub_rents",
    "5 sub-new-bonds": "sub_new_bonds",
    "6 sub-all-bonds": "sub_all_bonds",
}

_SHEET_KEYS = ["file_name", "sheet_name"]


@dataclass(frozen=True)
class SheetLayout:
    """Positions of the headers and data on a sheet. Rows and columns are 1-based, so C is 3 and S is 19.

    An `open_ended` layout includes every quarter from its first one onward, matched by header rather than position.
    """

    datasets: Mapping[str, str] = field(default_factory=BOND_SHEETS.copy)
    header_rows: tuple[int, ...] = (5, 6, 7)
    first_data_row: int = 9
    suburb_column: int = 3
    dwelling_column: int = 4
    first_quarter_column: int = 19
    quarters: tuple[Quarter, ...] = Quarter(2021, 1).through(Quarter(2026, 1))
    open_ended: bool = False

    @property
    def quarter_names(self) -> dict[int, str]:
        return {
            col_no: quarter.column.upper()
            for col_no, quarter in enumerate(self.quarters, self.first_quarter_column)
        }

    @property
    def expected_names(self) -> dict[int, str]:
        return {
            self.suburb_column: "SUBURB",
            self.dwelling_column: "DWELLING",
            **self.quarter_names,
        }

    @property
    def in_table(self) -> Column:
        """Whether a cell is in one of the expected columns."""
        return F.expr(f"col_no in ({', '.join(map(str, self.expected_names))})")

    @property
    def after_labels(self) -> Column:
        return F.col("col_no") > max(self.suburb_column, self.dwelling_column)

    @property
    def dataset(self) -> Column:
        dataset_by_sheet = F.create_map(
            *(F.lit(name) for pair in self.datasets.items() for name in pair)
        )
        return dataset_by_sheet[F.col("sheet_name")].alias("dataset")


BOND_LAYOUT = SheetLayout()
OPEN_LAYOUT = SheetLayout(open_ended=True)


def sheet_region(
    cells_df: DataFrame,
    layout: SheetLayout = BOND_LAYOUT,
    column_filter: Column | None = None,
) -> DataFrame:
    """Filter cells to the layout's sheets and to `column_filter`, which defaults to the expected columns."""
    predicate = layout.in_table if column_filter is None else column_filter
    return cells_df.filter(F.col("sheet_name").isin(*layout.datasets) & predicate)


def flatten_header(cells_df: DataFrame, layout: SheetLayout = BOND_LAYOUT) -> DataFrame:
    """Flatten a multi-row header into one column_name per sheet and column: 'Mar' above '2021' becomes 'MAR_2021'."""
    text = F.nullif(strip_white_space(F.col("cell_text")), F.lit(""))
    header_parts = F.sort_array(F.collect_list(F.struct("row_no", text.alias("text"))))[
        "text"
    ]
    return (
        cells_df.filter(F.col("row_no").isin(*layout.header_rows))
        .groupBy(*_SHEET_KEYS, "col_no")
        .agg(normalize_header(F.array_join(header_parts, "_")).alias("column_name"))
    )


def check_headers(cells_df: DataFrame, layout: SheetLayout = BOND_LAYOUT) -> DataFrame:
    """Return the actual header, the expected header and a match flag for every expected column of every sheet."""
    expected_names = F.create_map(
        *(F.lit(item) for pair in layout.expected_names.items() for item in pair)
    )
    sheets_df = (
        sheet_region(cells_df, layout, F.lit(True)).select(*_SHEET_KEYS).distinct()
    )
    return (
        sheets_df.select(
            *_SHEET_KEYS, F.explode(expected_names).alias("col_no", "expected_name")
        )
        .join(
            flatten_header(sheet_region(cells_df, layout), layout),
            [*_SHEET_KEYS, "col_no"],
            "left",
        )
        .select(
            *_SHEET_KEYS,
            "col_no",
            F.coalesce("column_name", F.lit("")).alias("column_name"),
            "expected_name",
        )
        .withColumn("as_expected", F.col("column_name") == F.col("expected_name"))
    )


def quarters_by_header(
    cells_df: DataFrame, layout: SheetLayout = BOND_LAYOUT
) -> tuple[Quarter, ...]:
    """Return the quarters in the first sheet's headers across all files, from the layout's first quarter onward."""
    first_sheet_df = cells_df.filter(
        (F.col("sheet_name") == next(iter(layout.datasets))) & layout.after_labels
    )
    labels_df = flatten_header(first_sheet_df, layout).select(
        quarter_label(F.col("column_name")).alias("quarter")
    )
    quarter_rows = (
        labels_df.filter(F.col("quarter") >= layout.quarters[0].label)
        .distinct()
        .collect()
    )
    return tuple(sorted(Quarter.from_label(row.quarter) for row in quarter_rows))


def wide_tables(cells_df: DataFrame, layout: SheetLayout = BOND_LAYOUT) -> DataFrame:
    """Return one row per sheet row, with cleaned labels and an integer column for each quarter."""
    quarters = (
        quarters_by_header(cells_df, layout) if layout.open_ended else layout.quarters
    )
    quarter_cols = [
        F.expr(f"cells[positions['{q.column.upper()}']].figure as {q.column}")
        for q in quarters
    ]
    return _rows_with_header_positions(cells_df, layout, layout.open_ended).select(
        *_row_labels(layout), *quarter_cols
    )


def long_figures(cells_df: DataFrame, layout: SheetLayout = BOND_LAYOUT) -> DataFrame:
    """Unpivot all quarter columns, regardless of their position on the sheet, into one row per non-null value."""
    return (
        _rows_with_header_positions(cells_df, layout, whole_width=True)
        .select(
            *_row_labels(layout),
            "cells",
            F.explode("positions").alias("column_name", "col_no"),
        )
        .withColumns(
            {
                "quarter": quarter_label(F.col("column_name")),
                "figure": F.expr("cells[col_no].figure"),
            }
        )
        .dropna(subset=["quarter", "figure"])
        .drop("cells", "column_name", "col_no")
    )


def rejected_cells(cells_df: DataFrame, layout: SheetLayout = BOND_LAYOUT) -> DataFrame:
    """Return the non-blank cells in quarter positions that `wide_tables` drops, each with its rejection reason."""
    region_df = sheet_region(cells_df, layout)
    first_col_no = F.min("col_no").over(Window.partitionBy(*_SHEET_KEYS, "column_name"))
    known_columns_df = (
        flatten_header(region_df, layout)
        .filter(F.col("column_name").isin(*layout.quarter_names.values()))
        .select(
            *_SHEET_KEYS, "col_no", (F.col("col_no") > first_col_no).alias("repeated")
        )
    )
    text = F.col("text")
    reason = (
        F.when(F.col("repeated").isNull(), "unknown_column")
        .when(F.col("repeated"), "repeated_column")
        .when(~is_decimal(text), "not_a_number")
        .when(whole_number_half_even(text).isNull(), "too_large")
    )
    non_blank_df = _data_cells(region_df, layout).filter(
        F.col("col_no").isin(*layout.quarter_names) & text.isNotNull()
    )
    return (
        splittable_join(
            non_blank_df, known_columns_df, [*_SHEET_KEYS, "col_no"], "left"
        )
        .select(*_SHEET_KEYS, "row_no", "col_no", "cell_text", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def _data_cells(region_df: DataFrame, layout: SheetLayout) -> DataFrame:
    is_data_cell = (F.col("row_no") >= layout.first_data_row) & F.col(
        "cell_text"
    ).isNotNull()
    return region_df.filter(is_data_cell).withColumn(
        "text", scrub_cell(F.col("cell_text"))
    )


def _sheet_rows(region_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return the data rows that have a cell in an expected column; `cells` maps col_no to (text, figure)."""
    return (
        _data_cells(region_df, layout)
        .withColumn(
            "cell",
            F.struct("text", whole_number_half_even(F.col("text")).alias("figure")),
        )
        .groupBy(*_SHEET_KEYS, "row_no")
        .agg(
            _as_map("col_no", "cell").alias("cells"),
            F.bool_or(layout.in_table).alias("in_table"),
        )
        .filter("in_table")
    )


def _rows_with_header_positions(
    cells_df: DataFrame, layout: SheetLayout, whole_width: bool
) -> DataFrame:
    """Return `_sheet_rows` with `positions`, a map from each header name to its leftmost column.

    Outside the expected columns, only quarter headers are included.
    """
    region_df = sheet_region(
        cells_df, layout, layout.in_table | layout.after_labels if whole_width else None
    )
    header_df = flatten_header(region_df, layout)
    if whole_width:
        is_quarter = quarter_label(F.col("column_name")).isNotNull()
        header_df = header_df.filter(
            F.when(is_quarter, layout.after_labels).otherwise(layout.in_table)
        )
    deduped_header_df = header_df.groupBy(*_SHEET_KEYS, "column_name").agg(
        F.min("col_no").alias("col_no")
    )
    positions_df = deduped_header_df.groupBy(*_SHEET_KEYS).agg(
        _as_map("column_name", "col_no").alias("positions")
    )
    return splittable_join(
        _sheet_rows(region_df, layout), positions_df, _SHEET_KEYS, "left"
    )


def _as_map(key_col: str, value_col: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(key_col, value_col)))


def _row_labels(layout: SheetLayout) -> list[Column | str]:
    label_cols = [
        F.expr(f"cells[positions['{name.upper()}']].text as {name}")
        for name in ("suburb", "dwelling")
    ]
    return ["file_name", layout.dataset, "row_no", *label_cols]
