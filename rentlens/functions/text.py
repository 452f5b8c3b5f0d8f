"""Text cleaning and normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace or punctuation, except apostrophe, backtick and '='.
_WORD_DELIMITER_PATTERN = r"[\s\p{Punct}&&[^'`=]]"


def title_case(text: Column) -> Column:
    """Trim spaces and capitalise each word. Unlike `initcap`, this converts 'ELDA-ON-SEA' to 'Elda-On-Sea'."""
    trimmed = F.trim(text)
    words = F.split(F.lower(trimmed), f"(?<={_WORD_DELIMITER_PATTERN})")
    title_cased = F.array_join(
        F.transform(
            words, lambda word: F.overlay(word, F.upper(F.substring(word, 1, 1)), 1, 1)
        ),
        "",
    )
    # `initcap` is faster and gives the same result for space-delimited ASCII text.
    return F.when(
        text.rlike(rf"\P{{ASCII}}|[{_WORD_DELIMITER_PATTERN}&&[^ ]][A-Za-z]"),
        title_cased,
    ).otherwise(F.initcap(trimmed))


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def scrub_cell(text: Column) -> Column:
    """Remove dollar signs, thousands separators and padding; return null if the result is empty or a single dash."""
    stripped = strip_white_space(F.translate(text, "$,", ""))
    return F.regexp_substr(stripped, F.lit(r"(?s)\A(?!-\z).+"))


def normalize_header(text: Column) -> Column:
    """Convert header text to an uppercase column name, replacing spaces with underscores."""
    return F.translate(F.upper(text), " ", "_")


def quote_identifier(name: str) -> str:
    """Quote a column name so that its dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
