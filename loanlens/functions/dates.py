"""Date arithmetic for card expiry.

A card is valid for a number of calendar years after issue; adding years
keeps the day of month, except that 29 February becomes 28 February.
``add_months`` does exactly that for whole years.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | datetime.date) -> datetime.date:
    return value if isinstance(value, datetime.date) else datetime.date.fromisoformat(value)


def add_years(col: Column | str, years: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.add_months(c, 12 * years)


def issue_range_for_expiry(lo: datetime.date, hi: datetime.date, years: int) -> tuple[Column, Column]:
    """Bounds on the issue date of cards whose expiry lies in ``[lo, hi]``.

    Adding years is monotone but not invertible at month ends (28 and 29
    February both expire on 28 February), so the upper bound gets one extra
    day.  The bounds are constants, so the test reaches the Parquet scan as a
    pushed filter; the exact expiry test is still applied afterwards.
    """
    first = F.add_months(F.lit(lo), -12 * years)
    last = F.date_add(F.add_months(F.lit(hi), -12 * years), 1)
    return first, last
