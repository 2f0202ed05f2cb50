"""Date, text and rounding expressions used across the report.

A month is labelled by its last day (`month_end`). Interval arithmetic over
months uses a dense month index, `12 * year + month - 1`, so that "the month
after" is `index + 1` and ranges of months are ranges of integers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month index standing for "never" (an open-ended interval); far beyond any real date.
INFINITE_MONTH = 10**7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_end(date_col: Column | str) -> Column:
    """Last day of the calendar month containing the date; NULL stays NULL."""
    return F.last_day(_col(date_col))


def month_index(date_col: Column | str) -> Column:
    """Dense month number of a date: 12 * year + month - 1."""
    d = _col(date_col)
    return F.year(d) * 12 + F.month(d) - 1


def month_end_of_index(idx: Column | str) -> Column:
    """Inverse of month_index, as the month's last day."""
    i = _col(idx)
    first = F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))
    return F.last_day(first)


def contains_ci(text: Column | str, substring: str) -> Column:
    """True when `text` contains `substring` in any letter case; NULL when text is NULL."""
    return F.lower(_col(text)).contains(substring.lower())


def in_exact(c: Column | str, values: Iterable[str]) -> Column:
    """Exact, case-sensitive membership test; NULL for a NULL value."""
    return _col(c).isin(list(values))


def rounded_months(day_sum: Column | str, day_count: Column | str,
                   numerator: int = 761, denominator: int = 25) -> Column:
    """Mean of day counts converted to months, rounded to 2 decimals, ties away from zero.

    The mean of d / (numerator / denominator) over n rows equals
    denominator * S / (numerator * n) for the day sum S. It is evaluated in exact
    integer arithmetic, so 761 days over 8 rows gives exactly 3.125 and reports
    3.13. NULL when there are no rows.
    """
    s = _col(day_sum).cast("long")
    n = _col(day_count).cast("long")
    top = F.abs(s) * (200 * denominator) + n * numerator
    bottom = n * (2 * numerator)
    # Floor division without floating point: (top - top mod bottom) is an exact multiple.
    hundredths = ((top - top % bottom) / bottom).cast("long")
    value = F.signum(s) * hundredths / 100.0
    return F.when(n > 0, value.cast("double"))
