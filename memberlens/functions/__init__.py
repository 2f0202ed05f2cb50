"""Column expressions shared by the operators; all are built from Spark's own functions."""

from memberlens.functions.columns import (
    INFINITE_MONTH,
    contains_ci,
    in_exact,
    month_end,
    month_end_of_index,
    month_index,
    rounded_months,
)

__all__ = [
    "INFINITE_MONTH",
    "contains_ci",
    "in_exact",
    "month_end",
    "month_end_of_index",
    "month_index",
    "rounded_months",
]
