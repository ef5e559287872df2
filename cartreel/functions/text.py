"""Tokenization and n-gram expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    zip_with,
)

# Two or more Unicode letters, numbers or underscores. Java's \w would match ASCII only.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(text: Column) -> Column:
    """Split text into lowercase tokens, preserving order."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def ngrams(words: Column, n: int) -> Column:
    """Return all n-grams of ``words`` as space-separated strings."""
    if n == 1:
        return words
    count = greatest(size(words) - n + 1, lit(0))
    grams = F.slice(words, 1, count)
    for start in range(2, n + 1):
        grams = zip_with(
            grams, F.slice(words, start, count), lambda a, b: concat_ws(" ", a, b)
        )
    return grams


def to_sql_literals(values: Iterable[str]) -> str:
    """Format values as a SQL literal list. A single string avoids several JVM calls per value."""
    return ", ".join(
        "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'" for value in values
    )
