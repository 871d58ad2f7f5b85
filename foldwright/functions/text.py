"""Column functions for parsing tokens and numbers from free text and formatting numbers as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    substring,
    substring_index,
    translate,
    trim,
    when,
)


def dotted_word(text: Column) -> Column:
    """Extract the first sequence of ASCII letters followed by a dot, or null if there is none."""
    return nullif(regexp_extract(text, r"(?<![A-Za-z])([A-Za-z]++)\.", 1), lit(""))


def spaced_dotted_word(text: Column) -> Column:
    """Extract the first sequence of ASCII letters between a space and a dot, or an empty string if there is none."""
    return regexp_extract(text, r" ([A-Za-z]++)\.", 1)


def phrase_after_comma(text: Column) -> Column:
    """Extract the trimmed text after the first comma, up to the next comma or dot; null if there is no comma."""
    return when(text.contains(","), trim(regexp_extract(text, r",([^,.]*+)", 1)))


def code_prefix(code: Column, numeric: str = "X") -> Column:
    """Return the first word of a code with dots and slashes removed, or ``numeric`` for an all-digit code."""
    first_word = substring_index(trim(translate(code, "./", "")), " ", 1)
    return when(code.rlike(r"\A[0-9]++\z"), numeric).otherwise(first_word)


def first_character(text: Column, default: str = "X") -> Column:
    """Return the first code point, or ``default`` for null or empty strings."""
    return when(text != "", substring(text, 1, 1)).otherwise(default)


def yes_no_number(text: Column, yes: Column | float = 1.0) -> Column:
    """Parse unsigned decimal numbers, mapping 'yes' to ``yes``, 'no' to 0 and any other text to null."""
    is_number = text.rlike(r"\A[0-9]++(\.[0-9]++)?\z")
    return (
        when(text == "no", 0.0)
        .when(text == "yes", yes)
        .when(is_number, text.try_cast("double"))
    )


def format_decimal(number: Column, places: int) -> Column:
    """Format a number with exactly ``places`` decimals, rounding its shortest decimal form half away from zero."""
    if not 0 <= places <= 6:
        raise ValueError(
            "places must be 0 to 6; beyond that Spark may print an exponent"
        )
    return number.cast(f"decimal(38, {places})").cast("string")


def cross_categories(*columns: Column, missing: str = "nan") -> Column:
    """Build a feature cross by joining categories with underscores, replacing nulls with ``missing``."""
    return concat_ws(
        "_", *[coalesce(column.cast("string"), lit(missing)) for column in columns]
    )
