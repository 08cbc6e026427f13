"""Exact decimal arithmetic for money, averages and percentages.

Money is never summed or divided as binary floating point. Quotients are
rounded half away from zero from the exact rational value, using integer
division on decimals: for n, d > 0, round(n / d) = (2n + d) div 2d. Spark's
own decimal division keeps only six fractional digits, which can turn a
value just below a rounding boundary into one on it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div_half_up(num: ColumnOrName, den: ColumnOrName, scale: int = 2,
                num_scale: int = 2, den_scale: int = 0) -> Column:
    """num / den rounded half away from zero to `scale` places, as decimal(38, scale).

    `num_scale` and `den_scale` are the fraction digits the inputs may carry
    (2 for money, 0 for counts). NULL when an input is NULL or den is 0.
    """
    n, d = _col(num), _col(den)
    # num/den = (num * 10^(den_scale + scale)) / (den * 10^den_scale) / 10^scale,
    # where both scaled operands are whole numbers.
    n_int = n.cast(DecimalType(38, num_scale)) * F.lit(Decimal(10) ** (den_scale + scale))
    d_int = d.cast(DecimalType(38, den_scale)) * F.lit(Decimal(10) ** den_scale)
    n_abs, d_abs = F.abs(n_int), F.abs(d_int)
    quotient = F.call_function("div", n_abs * 2 + d_abs, d_abs * 2)
    signed = F.when((n_int < 0) != (d_int < 0), -quotient).otherwise(quotient)
    value = signed.cast(DecimalType(38, 0)) * F.lit(Decimal(1).scaleb(-scale))
    return F.when(d_int != 0, value.cast(DecimalType(38, scale)))


def money_avg(total: ColumnOrName, count: ColumnOrName, scale: int = 2) -> Column:
    """A money total divided by a count, half-up, as decimal(38, scale)."""
    return div_half_up(total, count, scale=scale, num_scale=2, den_scale=0)


def pct_half_up(part: ColumnOrName, whole: ColumnOrName, scale: int = 2,
                part_scale: int = 0, whole_scale: int = 0) -> Column:
    """part / whole x 100 rounded half-up to `scale` places, as a double."""
    hundred_part = _col(part).cast(DecimalType(38, part_scale)) * F.lit(Decimal(100))
    return div_half_up(hundred_part, whole, scale=scale, num_scale=part_scale,
                       den_scale=whole_scale).cast(DoubleType())


def growth_pct(current: ColumnOrName, previous: ColumnOrName, scale: int = 2) -> Column:
    """(current - previous) / previous x 100 for money, half-up; NULL when previous is 0 or NULL."""
    cur, prev = _col(current), _col(previous)
    return pct_half_up(cur - prev, prev, scale=scale, part_scale=2, whole_scale=2)


def ratio_below(num: ColumnOrName, den: ColumnOrName, bound: int) -> Column:
    """Whether num / den < bound, decided exactly (no division); NULL when den is 0 or NULL."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, n < d * bound).when(d < 0, n > d * bound)


def ratio_at_most(num: ColumnOrName, den: ColumnOrName, bound: int) -> Column:
    """Whether num / den <= bound, decided exactly; NULL when den is 0 or NULL."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, n <= d * bound).when(d < 0, n >= d * bound)
