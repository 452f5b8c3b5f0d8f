"""Parsing of suburb, area, dwelling and file labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlens.functions.numbers import whole_number
from rentlens.settings import City

ALL_DWELLINGS = "All Dwellings"
OTHER_DWELLINGS = "Other"

# <prefix>_<yyyyMMdd>_<HHmmss>.<extension>
_DOWNLOAD_NAME_PATTERN = r"(?s)\A(.+)_(?!0000)(\d{4})(\d\d)(\d\d)_([01]\d|2[0-3])([0-5]\d)([0-5]\d)\.[A-Za-z0-9]+\z"


def extract_first_digits(label: Column) -> Column:
    """Extract the first sequence of ASCII digits, or null if there is none."""
    return F.regexp_substr(label, F.lit(r"\d+"))


def in_postcode_range(label: Column, city: City) -> Column:
    """Return true if a raw label has no digits or its first number is in the city's postcode range."""
    digits = extract_first_digits(label)
    return digits.isNull() | F.coalesce(
        digits.try_cast("bigint").between(*city.postcodes), F.lit(False)
    )


def strip_postcode(label: Column) -> Column:
    """Remove a parenthesised postcode, e.g. 'Name (4012)' -> 'Name'."""
    return F.trim(F.regexp_replace(label, r"\s*\(\d+\)", ""))


def apply_aliases(name: Column, aliases: Mapping[str, str]) -> Column:
    """Replace names that exactly match a key of `aliases` with their canonical form."""
    result = name
    for alias, canonical_name in aliases.items():
        result = F.when(name == alias, canonical_name).otherwise(result)
    return result


def suburb_name(label: Column, city: City) -> Column:
    """Extract the suburb name from a raw sheet label, keeping the sheet's spelling unless an alias applies."""
    return apply_aliases(strip_postcode(label), city.aliases)


def strip_qualifier(name: Column, qualifier: str) -> Column:
    """Remove a state qualifier (case-sensitive) and any preceding whitespace."""
    return F.regexp_replace(name, rf"\s*\Q{qualifier}\E", "")


def dwelling_type(label: Column) -> Column:
    """Extract the dwelling type, e.g. 'Flat 2' -> 'Flat'. 'All Dwellings' and 'Other' match case-insensitively."""
    normalized = F.lower(F.trim(label))
    return (
        F.when(normalized == ALL_DWELLINGS.lower(), ALL_DWELLINGS)
        .when(normalized == OTHER_DWELLINGS.lower(), OTHER_DWELLINGS)
        .otherwise(F.substring_index(F.trim(label), " ", 1))
    )


def bedrooms(label: Column) -> Column:
    """Parse the second word as a bedroom count ('Flat 2' -> 2); null if non-numeric ('House 4+', 'All Dwellings')."""
    return whole_number(F.split_part(F.trim(label), F.lit(" "), F.lit(2)))


def dwelling_scope(kind: Column) -> Column:
    """Return 'All' for the subtotal dwelling type, otherwise 'Detailed'. Summing across both double-counts."""
    return F.when(kind == ALL_DWELLINGS, "All").otherwise("Detailed")


def bedroom_key(bedroom_count: Column) -> Column:
    """Return the bedroom count as a null-safe join key between sheets, using -1 for an unknown count."""
    return F.coalesce(bedroom_count, F.lit(-1))


def download_time(file_name: Column) -> Column:
    """Parse the timestamp in a download's file name; null if the name is malformed or the date is invalid."""
    iso_timestamp = F.regexp_replace(
        file_name, _DOWNLOAD_NAME_PATTERN, "$2-$3-$4 $5:$6:$7"
    )
    return F.when(
        file_name.rlike(_DOWNLOAD_NAME_PATTERN), iso_timestamp.try_cast("timestamp_ntz")
    )


def download_prefix(file_name: Column) -> Column:
    """Extract the source prefix from a download's file name; null if the name does not parse."""
    return F.when(
        download_time(file_name).isNotNull(),
        F.regexp_extract(file_name, _DOWNLOAD_NAME_PATTERN, 1),
    )


def table_name(file_name: Column) -> Column:
    """The raw table that an extract loads into: 'Sub - Rents_.parquet' gives 'SUB_RENTS'."""
    stem = F.regexp_replace(file_name, r"\.parquet\z", "")
    return F.upper(
        F.array_join(F.regexp_extract_all(stem, F.lit("[A-Za-z0-9]+"), 0), "_")
    )
