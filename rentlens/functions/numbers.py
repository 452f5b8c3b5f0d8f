"""Lenient number parsing and null-safe arithmetic."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_decimal(text: Column) -> Column:
    """Check whether the text is a decimal number. A plain cast would also accept '5d', 'NaN' and padding."""
    return text.rlike(_DECIMAL_PATTERN)


def whole_number(text: Column) -> Column:
    """Parse as a bigint, rounding half away from zero; null on invalid input or overflow."""
    return _parse_rounded(text, lambda value: F.floor(value + 0.5), _round_half_up)


def whole_number_half_even(text: Column) -> Column:
    """Parse as a bigint, rounding half to even; null on invalid input or overflow."""
    return _parse_rounded(
        text, lambda value: F.rint(value).try_cast("bigint"), _round_half_even
    )


def _parse_rounded(
    text: Column,
    round_double: Callable[[Column], Column],
    round_text: Callable[[Column], Column],
) -> Column:
    # Fast path: a double rounds up to 15 digits exactly, so nearly all values skip the slower decimal cast.
    # It also handles extreme exponents, on which a decimal cast would fail or hang.
    double_value = text.try_cast("double")
    return (
        F.when(text.rlike(r"\A\d{1,9}(?:\.\d{1,6})?\z"), round_double(double_value))
        .when(~is_decimal(text) | (F.abs(double_value) > 1e19), None)
        .when(F.abs(double_value) < 0.25, 0)
        .otherwise(round_text(text))
    )


def _round_half_up(text: Column) -> Column:
    return text.try_cast("decimal(38,0)").try_cast("bigint")


def _round_half_even(text: Column) -> Column:
    # A value that loses precision in the cast cannot be an exact tie, so half-up and half-even agree on it.
    value = text.try_cast("decimal(38,18)")
    is_lossless = _significant_digits(text) == _significant_digits(value.cast("string"))
    return F.when(is_lossless, F.bround(value).try_cast("bigint")).otherwise(
        _round_half_up(text)
    )


def _significant_digits(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))


def percent_of(part: Column, total: Column) -> Column:
    """Return 100 * part / total, or null when the total is zero."""
    return F.try_divide(part * 100.0, total)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return an aggregate expression for the weighted mean of rows with a non-null value and a positive weight."""
    valid_weight = F.when(value.isNotNull() & (weight > 0), weight.cast("double"))
    return F.try_divide(F.sum(value * valid_weight), F.sum(valid_weight))


def sorted_median(values: Column) -> Column:
    """Return the exact median of a sorted array without nulls, or null if it is empty."""
    size = F.size(values)
    lower = F.get(values, F.shiftright(size - 1, 1))
    upper = F.get(values, F.shiftright(size, 1))
    return (lower.cast("double") + upper) / 2
