"""Calendar quarters, as column names ('mar_2021'), labels ('2021-Q1') and dates."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source sheets identify each quarter by its last month.
QUARTER_END_MONTHS = ("MAR", "JUN", "SEP", "DEC")
_PERIOD_NAME_PATTERN = rf"({'|'.join(QUARTER_END_MONTHS)})_([0-9]{{4}})"


@dataclass(frozen=True, order=True)
class Quarter:
    """A calendar quarter; `number` ranges from 1 to 4."""

    year: int
    number: int

    @classmethod
    def from_label(cls, label: str) -> Quarter:
        match = re.fullmatch(r"([0-9]{4})-Q([1-4])", label)
        if not match:
            raise ValueError(f"{label!r} is not a quarter label such as '2026-Q1'")
        return cls(int(match[1]), int(match[2]))

    @classmethod
    def containing(cls, day: date) -> Quarter:
        return cls(day.year, (day.month + 2) // 3)

    @property
    def label(self) -> str:
        return f"{self.year:04d}-Q{self.number}"

    @property
    def column(self) -> str:
        return f"{QUARTER_END_MONTHS[self.number - 1].lower()}_{self.year:04d}"

    @property
    def first_day(self) -> date:
        return date(self.year, 3 * self.number - 2, 1)

    def plus(self, quarters: int) -> Quarter:
        years, index = divmod(self.number - 1 + quarters, 4)
        return Quarter(self.year + years, index + 1)

    def through(self, end: Quarter) -> tuple[Quarter, ...]:
        """Return all quarters from this one to `end`, inclusive."""
        span = 4 * (end.year - self.year) + end.number - self.number
        return tuple(self.plus(offset) for offset in range(span + 1))


def parse_quarter_columns(columns: Iterable[str]) -> tuple[Quarter, ...]:
    """Infer the quarters from a wide table's column names, oldest first, so new quarters need no code change."""
    matches = (re.fullmatch(_PERIOD_NAME_PATTERN, name.upper()) for name in columns)
    return tuple(
        sorted(
            Quarter(int(m[2]), QUARTER_END_MONTHS.index(m[1]) + 1) for m in matches if m
        )
    )


def quarter_label(name: Column) -> Column:
    """Convert a period name to a label, e.g. 'MAR_2021' -> '2021-Q1'; null for invalid names such as 'APR_2021'."""
    quarter_number = F.array_position(
        F.lit(list(QUARTER_END_MONTHS)), F.substring(name, 1, 3)
    )
    label = F.concat(
        F.substring(name, 5, 4), F.lit("-Q"), quarter_number.cast("string")
    )
    return F.when(name.rlike(rf"\A{_PERIOD_NAME_PATTERN}\z"), label)


def quarter_ordinal(label: Column) -> Column:
    """Convert a label such as '2021-Q1' to an ordinal that increases by one each quarter."""
    return 4 * F.substring(label, 1, 4).try_cast("int") + F.substring(
        label, 7, 1
    ).try_cast("int")


def quarter_label_at(quarters: Sequence[Quarter], position: Column) -> Column:
    """Return the label at a zero-based position in `quarters`, or null if out of range."""
    labels = ", ".join(f"'{quarter.label}'" for quarter in quarters)
    return F.get(F.expr(f"cast(array({labels}) as array<string>)"), position)


def calendar_columns_at(
    quarters: Sequence[Quarter], position: Column
) -> dict[str, Column]:
    """Return the quarter, quarter_date and year columns for a zero-based position in `quarters`."""
    date_literals = ", ".join(f"date'{quarter.first_day}'" for quarter in quarters)
    first_day = F.get(F.expr(f"cast(array({date_literals}) as array<date>)"), position)
    return {
        "quarter": quarter_label_at(quarters, position),
        "quarter_date": first_day,
        "year": F.year(first_day).cast("bigint"),
    }
