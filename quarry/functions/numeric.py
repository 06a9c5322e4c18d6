"""Row-wise arithmetic and math expressions with null- and zero-safe semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; null when ``den`` is 0 or either side is null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def square(c: Column) -> Column:
    """The value times itself, as a 64-bit integer."""
    return c.cast("long") * c.cast("long")


def power(c: Column, p: float) -> Column:
    """The value to the power ``p``, as double."""
    return F.pow(c.cast("double"), F.lit(p))


def round_half_even(c: Column, scale: int) -> Column:
    """Rounded to ``scale`` decimals, ties to the even digit."""
    return F.bround(c, scale)


def ln_positive(c: Column) -> Column:
    """Natural logarithm; null when the value is not positive."""
    return F.when(c > 0, F.ln(c.cast("double")))


def celsius_to_fahrenheit(c: Column) -> Column:
    """``c * 9 / 5 + 32`` evaluated in that order."""
    return c.cast("double") * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)
