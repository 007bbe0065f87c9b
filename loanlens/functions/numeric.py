"""Exact decimal means and ratios, rounded half up to a fixed scale.

Spark's ``avg`` of a decimal divides at a limited scale and then rounds a
second time, which can move a value that lies just below a half; over groups
of millions of rows that happens.  These helpers divide with integer
arithmetic instead, so the result is the exact quotient rounded half up
(away from zero) at the requested scale.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_half_up(num: Column, den: Column, scale: int = 4, precision: int = 38) -> Column:
    """``num / den`` for integral columns, rounded half up; NULL when ``den`` is 0 or NULL."""
    factor = 10**scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    # floor((2 * factor * |n| + |d|) / (2 * |d|)) is |n/d| rounded half up.  The
    # remainder is taken off first, so the division is exact and never rounds.
    top = F.abs(n) * F.lit(2 * factor) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    magnitude = (top - F.pmod(top, bottom)) / bottom
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-scale))
    value = (signed.cast("decimal(38,0)") * unit).cast(f"decimal({precision},{scale})")
    return F.when((d != 0) & n.isNotNull(), value)


def mean_half_up(col: Column | str, scale: int = 4, precision: int = 22) -> Column:
    """Aggregate: mean of the non-NULL values of an integral column, exact and rounded half up."""
    c = F.col(col) if isinstance(col, str) else col
    return div_half_up(F.sum(c.cast("decimal(38,0)")), F.count(c), scale, precision)


def mean_from_parts(total: Column, count: Column, scale: int = 4, precision: int = 22) -> Column:
    """Mean from a pre-aggregated sum and count of non-NULL values."""
    return div_half_up(total, count, scale, precision)


def ratio_half_up(num: Column | str, den: Column | str, scale: int = 4) -> Column:
    """``num / den`` as a DECIMAL(38, scale) fraction rounded half up; NULL for a zero total."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return div_half_up(n, d, scale, 38)


def half_up_sql(num: str, den: str, scale: int = 4, precision: int = 22) -> str:
    """The same rounding as :func:`div_half_up`, written as a SQL expression.

    Used by the reference SQL that the tests run on DuckDB: integer floor
    division on absolute values, the sign put back, scaled by an exact
    decimal factor.
    """
    factor = 10**scale
    unit = f"0.{'0' * (scale - 1)}1"
    return (
        f"CAST(CASE WHEN ({den}) <> 0 AND ({num}) IS NOT NULL THEN "
        f"CAST(sign({num}) * sign({den}) * ((2 * {factor} * abs(CAST({num} AS HUGEINT)) + abs({den})) "
        f"// (2 * abs({den}))) AS DECIMAL(38,0)) * {unit} END AS DECIMAL({precision},{scale}))"
    )
