"""Vector and set operations on array columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    expr,
    getbit,
    lit,
    size,
    zip_with,
)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two equal-length arrays, or null if either is null."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def zeros(length: int) -> Column:
    """Return a zero vector of the given length."""
    return array_repeat(lit(0.0), length)


def full_mask(items: Column) -> Column:
    """Return the bitmask that selects every element. Counting up to it enumerates all subsets."""
    return F.pow(lit(2), size(items)).cast("long") - 1


def subset_by_mask(items: Column, mask: Column) -> Column:
    """Return the elements whose bit is set in ``mask``, preserving order."""
    return F.filter(items, lambda _, position: getbit(mask, position) == 1)


def literal_at(values: Iterable[int], index: Column) -> Column:
    """Look up a zero-based index in a list of integers known at planning time."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})")[
        index.cast("int")
    ]
