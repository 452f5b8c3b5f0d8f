"""The housing panel: the housing fact deduplicated to its intended grain, used by all housing analyses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.labels import ALL_DWELLINGS
from rentlens.functions.periods import Quarter
from rentlens.operators.reshape import (
    array_from_exprs,
    quarter_value_exprs,
    unpivot_quarters,
)
from rentlens.plans import staging
from rentlens.plans.marts import (
    BOND_TABLES,
    HOUSING_COLUMNS,
    JOIN_KEY,
    MEASURES,
    with_join_key,
)
from rentlens.plans.staging import SERIES_KEYS
from rentlens.settings import DEFAULT_CITY, City
from rentlens.sources.storage import materialize
from rentlens.sources.tables import SHEET_MEASURES, RawTables

# Minimum valid value per measure: a rent of zero is a placeholder, but a bond count of zero is valid.
MIN_VALID_VALUES = {"median_rent": 1, "total_bonds": 0, "new_bonds": 0}


def max_valid_sql(measure: str, value_expr: str) -> str:
    """Return a SQL aggregate that resolves duplicates to their maximum, or null if that is below the valid minimum."""
    return (
        f"if(max({value_expr}) >= {MIN_VALID_VALUES[measure]}, max({value_expr}), null)"
    )


@dataclass(frozen=True)
class Panel:
    """One row per series (suburb, dwelling_type, bedrooms), with an array per measure over `quarters`.

    Each array has one element per quarter, regardless of duplicate rows in the sheets. Comparing quarters is
    therefore an array lookup, and needs no window, sort or further shuffle.
    """

    series: DataFrame
    quarters: tuple[Quarter, ...]

    @classmethod
    def from_raw(
        cls,
        raw: RawTables,
        city: City = DEFAULT_CITY,
        quarters: Sequence[Quarter] | None = None,
        bonds: Sequence[str] = ("total_bonds", "new_bonds"),
        keyed: bool = False,
    ) -> Panel:
        """Build the panel directly from the raw sheets, with the rents and the measures named in `bonds`.

        Each sheet is aggregated to its grain before any join, so duplicates never fan out. The arrays are built
        last, which lets Spark prune unused quarters from scans and shuffles. A `keyed` panel keeps
        all JOIN_KEY columns, so it can be joined on them without another shuffle.
        """
        tables = [
            "sub_rents",
            *(table for table in BOND_TABLES if SHEET_MEASURES[table] in bonds),
        ]
        raw.pin(*tables, "raw_suburbs")
        quarters = tuple(staging.sheet_quarters(raw) if quarters is None else quarters)
        # Lagging by array index requires consecutive quarters.
        quarters = quarters and quarters[0].through(quarters[-1])
        value_columns = {
            table: [f"{table}_{quarter.column}" for quarter in quarters]
            for table in tables
        }

        def aggregate_sheet(table: str, keys: list[str]) -> DataFrame:
            sheet = raw.current(table).filter(F.col("dwelling").isNotNull())
            named_exprs = zip(
                quarter_value_exprs(sheet, quarters), value_columns[table]
            )
            max_exprs = (
                F.expr(f"{max_valid_sql(SHEET_MEASURES[table], value_expr)} as {name}")
                for value_expr, name in named_exprs
            )
            grouped = with_join_key(staging.clean_sheet(sheet, city)).groupBy(*keys)
            return grouped.agg(*max_exprs) if quarters else grouped.agg({})

        series = with_join_key(
            staging.join_suburb_entries(
                aggregate_sheet("sub_rents", SERIES_KEYS), staging.list_entries(raw)
            )
        )
        for table in tables[1:]:
            series = series.join(aggregate_sheet(table, JOIN_KEY), JOIN_KEY, "left")
        arrays = (
            array_from_exprs(names).alias(f"{SHEET_MEASURES[table]}_series")
            for table, names in value_columns.items()
        )
        return cls(
            series.select(*SERIES_KEYS, *(["bedroom_key"] if keyed else []), *arrays),
            quarters,
        )

    @classmethod
    def from_fact(
        cls, fact: DataFrame, quarters: tuple[Quarter, ...] | None = None
    ) -> Panel:
        """Build the panel from a stored housing fact.

        Given consecutive `quarters`, read only those and keep the series that have a row in the last one.
        Otherwise read the whole fact, which must not be empty.
        """
        required_quarter = quarters[-1].label if quarters else ""
        if not quarters:
            first, last = fact.agg(F.min("quarter"), F.max("quarter")).first()
            if first is None:
                raise ValueError("The housing fact is empty")
            quarters = Quarter.from_label(first).through(Quarter.from_label(last))

        def build_measure_array(measure: str) -> Column:
            quarter_exprs = (
                max_valid_sql(measure, f"if(quarter = '{q.label}', {measure}, null)")
                for q in quarters
            )
            return F.expr(f"array({', '.join(quarter_exprs)}) as {measure}_series")

        in_period = F.col("quarter").between(quarters[0].label, quarters[-1].label)
        period_df = fact.filter(in_period).dropna(subset="dwelling_type")
        series = period_df.groupBy(*SERIES_KEYS).agg(
            *map(build_measure_array, MEASURES),
            F.bool_or(F.col("quarter") >= required_quarter).alias("wanted"),
        )
        return cls(series.filter("wanted").drop("wanted"), quarters)

    def overall(self) -> Panel:
        """Keep only the published all-dwellings subtotals: one series per suburb."""
        return replace(
            self, series=self.series.filter(F.col("dwelling_type") == ALL_DWELLINGS)
        )

    def detailed(self) -> Panel:
        """Exclude the all-dwellings subtotals."""
        return replace(
            self, series=self.series.filter(F.col("dwelling_type") != ALL_DWELLINGS)
        )

    def stored(self, *measures: str) -> Panel:
        """Materialize the panel for reuse, with the given measures (all by default)."""
        array_columns = (f"{measure}_series" for measure in measures or MEASURES)
        return replace(
            self,
            series=materialize(
                self.series.select(*SERIES_KEYS, *array_columns), "panel"
            ),
        )

    def long(self) -> DataFrame:
        """Unpivot to one row per series and quarter, keeping the measure arrays for use with `lag_measure`."""
        return unpivot_quarters(self.series, self.quarters, self._measures())

    def at(self, quarter: str | None = None) -> DataFrame:
        """Return the rows of `long` for one quarter, by default the latest."""
        target_quarter = Quarter.from_label(quarter) if quarter else self.quarters[-1]
        if target_quarter not in self.quarters:
            raise ValueError(
                f"{target_quarter.label} is outside {self.quarters[0].label} to {self.quarters[-1].label}"
            )
        position = self.quarters.index(target_quarter)
        values = {
            measure: F.get(f"{measure}_series", position)
            for measure in self._measures()
        }
        return self.series.withColumns(
            {
                "position": F.lit(position),
                "quarter": F.lit(target_quarter.label),
                **values,
            }
        )

    def rows(self) -> DataFrame:
        """Return the panel in long format with the columns of the housing fact."""
        return staging.with_dwelling_scope(self.long()).select(*HOUSING_COLUMNS)

    def _measures(self) -> list[str]:
        columns = self.series.columns
        return [measure for measure in MEASURES if f"{measure}_series" in columns]


def lag_measure(measure: str, offset: int) -> Column:
    """Return the measure lagged by `offset` quarters, or null. Use on rows from `Panel.long` or `Panel.at`."""
    return F.get(f"{measure}_series", F.col("position") - offset)
