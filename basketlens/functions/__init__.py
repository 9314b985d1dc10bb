"""Expressions shared by the operators.

All but ``poisson_draws``, which works on NumPy arrays inside tasks, return a
``pyspark.sql.Column`` built from built-in functions, so they stay inside
whole-stage code generation.
"""

from basketlens.functions.numbers import (
    is_numeral,
    money_mean,
    money_sum,
    nan_to_null,
    read_number,
    round_half_even,
    truncate_to_long,
)
from basketlens.functions.dates import (
    calendar_month_diff,
    completed_days,
    month_start,
    parse_invoice_ts,
)
from basketlens.functions.random import poisson_draws, uniform_hash

__all__ = [
    "calendar_month_diff",
    "completed_days",
    "is_numeral",
    "money_mean",
    "money_sum",
    "month_start",
    "nan_to_null",
    "parse_invoice_ts",
    "poisson_draws",
    "read_number",
    "round_half_even",
    "truncate_to_long",
    "uniform_hash",
]
