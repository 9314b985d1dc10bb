"""Numeric parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value reads as a number when, after trimming blanks, it is a plain
# decimal or exponent numeral: 6, -2.5, .5, 1e2, 3.0E-1.
NUMERAL_PATTERN = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?$"


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; Spark otherwise treats NaN as larger than any number."""
    return F.when(~F.isnan(col), col)


def is_numeral(col: Column) -> Column:
    """Whether :func:`read_number` takes a text for a number."""
    return F.trim(col).rlike(NUMERAL_PATTERN)


def read_number(col: Column) -> Column:
    """Read a value as a double.

    Text is trimmed and accepted only when it is a decimal or exponent numeral,
    so junk such as ``'12 pcs'``, ``'1,25'``, ``'£2.50'`` or ``'NaN'`` gives
    NULL. Numeric input is cast to double. NaN is no numeral, so it becomes NULL.
    The value appears once in the expression, so each text is parsed once.
    """
    text = F.trim(col.cast("string"))
    return F.when(text.rlike(NUMERAL_PATTERN), text.try_cast("double"))


def truncate_to_long(col: Column) -> Column:
    """Truncate a double toward zero to a bigint (``'13085.0'`` gives 13085)."""
    return col.cast("long")


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals NumPy-style: scale, round half to even.

    ``round`` and ``bround`` round the decimal text of the double, so
    0.125 becomes 0.13 and 1.015 becomes 1.02; NumPy's rounding, which the
    reports follow, scales the double and rounds to the nearest even
    integer (0.12 and 1.01).
    """
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


# Amounts are added up as decimals: independent of the order in which tasks
# add their parts, exact to twelve decimals, and good to 1e16 pounds a line.
MONEY_TYPE = "decimal(28,12)"


def money_sum(col: Column | str) -> Column:
    """Exact sum of amounts, as a double: the same on every run and partitioning."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY_TYPE)).cast("double")


def money_mean(col: Column | str) -> Column:
    """Mean of amounts from their exact sum (NULLs ignored)."""
    c = F.col(col) if isinstance(col, str) else col
    return money_sum(c) / F.count(c)
