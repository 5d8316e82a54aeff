"""Strict parsing of dates and numbers from strings. Unparseable values become null.

Spark's casts are too lenient on their own: they accept ``2024-1-5 noon`` as a date and ``12d`` or
``NaN`` as a number. Values are therefore validated against a regex before casting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    substring_index,
    try_to_date,
    when,
)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE = r"[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}"
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_WHOLE_NUMBER = r"[+-]?[0-9]+(?:\.0*)?"


def padded(pattern: str) -> str:
    """Build an anchored regex for ``pattern`` (group 1), allowing Unicode whitespace around it."""
    return rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"


def is_finite_positive(number: Column) -> Column:
    """Check that a double is positive and finite. Excludes NaN, which Spark sorts last."""
    return (number > 0) & (number < math.inf)


def parse_date(value: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring surrounding whitespace."""
    return _extract_if_matches(value, _DATE, usual=r"[12]\d\d\d-\d\d-\d\d").try_cast(
        "date"
    )


def parse_day_first_date(value: Column) -> Column:
    """Parse a valid ``dd-MM-yyyy`` date, ignoring surrounding whitespace."""
    date_str = _extract_if_matches(
        value, _DAY_FIRST_DATE, usual=r"\d\d-\d\d-[12]\d\d\d"
    )
    return try_to_date(date_str, "dd-MM-yyyy")


def parse_number(value: Column) -> Column:
    """Parse a finite decimal with optional sign and exponent, ignoring surrounding whitespace."""
    number = _extract_if_matches(value, _NUMBER, usual=r"[\d.]++").try_cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def parse_whole_number(value: Column, data_type: str = "bigint") -> Column:
    """Parse an integer, also accepting the ``101.0`` form found in spreadsheet-exported codes."""
    digits = _extract_if_matches(value, _WHOLE_NUMBER, usual=r"\d++")
    return substring_index(digits, ".", 1).try_cast(data_type)


def _extract_if_matches(value: Column, pattern: str, usual: str) -> Column:
    """Return the trimmed value if it matches ``pattern``, otherwise an empty string.

    ``usual`` is a fast-path regex that covers nearly all values. It is cheaper to evaluate and
    avoids a string copy.
    """
    text = value.cast("string")
    return when(text.rlike(rf"\A{usual}\z"), text).otherwise(
        regexp_extract(text, padded(pattern), 1)
    )
