"""Column expressions for film catalog fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    regexp_replace,
    when,
    year,
)

# Validates a genre list such as [{'id': 204, 'name': 'Farce'}]. The JSON parser alone would
# also accept a bare object, an unquoted name and trailing text after the closing bracket.
_QUOTED = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_FIELD = rf"{_QUOTED}\s*:\s*(?:{_QUOTED}|-?[0-9][0-9.]*+)"
_NAME = rf"""(?:'name'|"name")\s*:\s*{_QUOTED}"""
_ENTRY = rf"\{{\s*(?:{_FIELD}\s*,\s*)*?{_NAME}(?:\s*,\s*{_FIELD})*+\s*\}}"
_GENRE_LIST = rf"\A\s*\[\s*{_ENTRY}(?:\s*,\s*{_ENTRY})*+\s*\]\s*\z"
_LENIENT_JSON = {
    "allowUnquotedControlChars": "true",
    "allowNumericLeadingZeros": "true",
}

_RELEASE_DATE = r"\A *(?!0000)[0-9]{4}(?:-[0-9]{1,2}){0,2} *\z"


def genre_names(text: Column) -> Column:
    """Extract the names from a serialized genre list in order, or an empty array if malformed."""
    # Convert \xNN escapes to their JSON equivalent, \u00NN.
    json_text = regexp_replace(text, r"(?<!\\)((?:\\\\)*+)\\x", r"$1\\u00")
    names = from_json(json_text, "array<struct<name: string>>", _LENIENT_JSON)["name"]
    return coalesce(when(text.rlike(_GENRE_LIST), names), array().cast("array<string>"))


def release_year(text: Column) -> Column:
    """Extract the year from a valid date in ``yyyy``, ``yyyy-M`` or ``yyyy-M-d`` format."""
    return when(text.rlike(_RELEASE_DATE), year(text.try_cast("date")))


def description(overview: Column, tagline: Column, separator: str = "") -> Column:
    """Concatenate the overview and tagline. Return an empty string if the overview is null."""
    combined = concat(overview, lit(separator), coalesce(tagline, lit("")))
    return coalesce(combined, lit(""))
