"""Comparisons and sort orders that are robust to floating-point error."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, rint

# Scores equal to this many decimal places are tied, so summation order does not affect ranking.
SCORE_DECIMALS = 9


def score_desc(score_col: str) -> Column:
    """Sort by score descending, treating scores equal to ``SCORE_DECIMALS`` places as ties."""
    return rint(col(score_col) * 10.0**SCORE_DECIMALS).desc()


def as_fraction(value: float) -> Fraction:
    """Convert ``value`` to a fraction via its decimal representation, so 0.05 is exactly 1/20."""
    return Fraction(str(value))


def decimal_product(*counts: Column) -> Column:
    """Multiply integer columns as decimals, since the product may overflow 64 bits."""
    return reduce(mul, (count.cast("decimal(38, 0)") for count in counts))


def ratio_at_least(
    numerators: Sequence[Column], denominators: Sequence[Column], threshold: float
) -> Column:
    """Check ``prod(numerators) / prod(denominators) >= threshold`` using exact arithmetic."""
    fraction = as_fraction(threshold)
    return decimal_product(*numerators, lit(fraction.denominator)) >= decimal_product(
        *denominators, lit(fraction.numerator)
    )


def truncate_to_whole(number: Column) -> Column:
    """Truncate toward zero. The result stays a double, so large values cannot overflow."""
    return number - number % 1
