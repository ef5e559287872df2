"""Strict parsers for dirty text. Invalid values become null instead of raising an error."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    nullif,
    regexp_extract,
    try_to_date,
    when,
)

# Formats are tried in order, so ambiguous dates are parsed month first.
DATE_FORMATS = ("yyyy-MM-dd", "MM-dd-yyyy", "dd-MM-yyyy")

_INTEGER = r"\A *([+-]?[0-9]+)(?:\.0)? *\z"
_NUMBER = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_DATE_PARTS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
}


def safe_int(value: Column) -> Column:
    """Parse ASCII digits as a long, allowing a sign, surrounding spaces and a trailing ``.0``."""
    return nullif(regexp_extract(value.cast("string"), _INTEGER, 1), lit("")).try_cast(
        "long"
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def safe_double(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    return when(text.rlike(_NUMBER), finite_or_null(text.try_cast("double")))


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first matching format. The text is not trimmed."""
    return coalesce(*(_parse_date_format(text, date_format) for date_format in formats))


def _parse_date_format(text: Column, date_format: str) -> Column:
    """Parse one format, with a regex pre-check if possible: a failed parse costs a JVM exception."""
    parsed = try_to_date(text, date_format)
    tokens = re.findall(r"[A-Za-z]+|.", date_format)
    if not all(token in _DATE_PARTS or token in "-/. " for token in tokens):
        return parsed
    pattern = "".join(_DATE_PARTS.get(token, f"[{token}]") for token in tokens)
    return when(text.rlike(rf"\A{pattern}\z"), parsed)


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row. Use at most once per ``select``.

    Catalyst inlines an ordinary projection into every filter and join condition that references
    it, but does not inline generator output.
    """
    return explode(array(expression))
