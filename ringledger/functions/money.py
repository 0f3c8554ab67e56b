"""Exact money and minute arithmetic.

A contact's cost is ``duration_ms * rate_nanos`` nano-dollar-milliseconds
("units"); dividing by ``6e13`` (60,000 ms per minute times 10^9 nanos per
dollar) gives dollars.  Aggregates sum the integer units exactly (see
:func:`exact_sum`) and divide once, so totals do not depend on row order or
partitioning, and no group can overflow.  Minutes are summed as integer milliseconds
and divided by ``6e4`` once.  Averages divide the double sum by the non-NULL
count and then by the scale.  Rounding is done on integers, half away from
zero, on the exact rational value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringledger.functions.time import col

UNITS_PER_DOLLAR = 6e13  # 60,000 ms per minute x 1,000,000,000 nano-dollars per dollar
MS_PER_MINUTE = 6e4

_EXACT = "decimal(38,0)"


def minutes(ms: str | Column) -> Column:
    """Milliseconds to fractional minutes (double); NULL stays NULL."""
    return col(ms) / F.lit(MS_PER_MINUTE)


def cost(ms: str | Column, rate_nanos: str | Column) -> Column:
    """Per-contact cost in dollars: ``ms * rate / 6e13``; NULL if ms is NULL."""
    return col(ms).cast("double") * col(rate_nanos) / F.lit(UNITS_PER_DOLLAR)


def cost_units(ms: str | Column, rate_nanos: str | Column) -> Column:
    """Exact per-contact cost in units (a 64-bit integer; an impossible
    overflow raises rather than wraps)."""
    return col(ms).cast("long") * col(rate_nanos).cast("long")


_PART_BITS = 21
_PART_MASK = (1 << _PART_BITS) - 1


def exact_sum(x: str | Column) -> Column:
    """Exact, overflow-free sum of a 64-bit integer column, as ``decimal(38,0)``.

    Each value is split into three 21-bit parts that are summed as 64-bit
    integers (a group would need over 4 * 10^12 rows to overflow one), and the
    parts are recombined once per group.  This keeps the per-row work in
    native 64-bit arithmetic, several times faster than summing wide decimals.
    NULL if every value is NULL.
    """
    v = col(x).cast("long")
    low = F.sum(v.bitwiseAND(F.lit(_PART_MASK)))
    mid = F.sum(F.shiftright(v, _PART_BITS).bitwiseAND(F.lit(_PART_MASK)))
    high = F.sum(F.shiftright(v, 2 * _PART_BITS))
    return (high.cast(_EXACT) * F.lit(1 << (2 * _PART_BITS)).cast(_EXACT)
            + mid.cast(_EXACT) * F.lit(1 << _PART_BITS).cast(_EXACT)
            + low.cast(_EXACT)).cast(_EXACT)


def sum_units(ms: str | Column, rate_nanos: str | Column) -> Column:
    """Exact sum of cost units in a group; NULL if every row is NULL."""
    return exact_sum(cost_units(ms, rate_nanos))


def sum_cost(ms: str | Column, rate_nanos: str | Column) -> Column:
    """Total cost in dollars of a group, from the exact unit sum."""
    return sum_units(ms, rate_nanos).cast("double") / F.lit(UNITS_PER_DOLLAR)


def avg_cost(ms: str | Column, rate_nanos: str | Column) -> Column:
    """Average cost of the group's priced rows; NULL if none is priced."""
    return F.try_divide(sum_units(ms, rate_nanos).cast("double"),
                        F.count(cost_units(ms, rate_nanos))) / F.lit(UNITS_PER_DOLLAR)


def sum_minutes(ms: str | Column) -> Column:
    """Total minutes of a group from the exact millisecond sum."""
    return exact_sum(ms).cast("double") / F.lit(MS_PER_MINUTE)


def avg_minutes(ms: str | Column) -> Column:
    """Average minutes over the group's non-NULL durations."""
    return F.try_divide(exact_sum(ms).cast("double"), F.count(col(ms))) / F.lit(MS_PER_MINUTE)


def sum_exact(x: str | Column) -> Column:
    """Sum of an integer column, exact and overflow-free, as a decimal."""
    return exact_sum(x)


def avg_long(x: str | Column) -> Column:
    """Average of an integer column over its non-NULL values, as a double."""
    return F.try_divide(exact_sum(x).cast("double"), F.count(col(x)))


def floor_div(x: Column, y: Column) -> Column:
    """Integer quotient ``floor(x / y)`` of non-negative exact integers.

    ``x - pmod(x, y)`` is an exact multiple of ``y``, so the division that
    follows is exact whatever the width of the operands.
    """
    return ((x - F.pmod(x, y)) / y).cast(_EXACT)


def round_half_away(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to an integer.

    Both are exact integers (decimal or bigint) and the denominator is
    positive.  NULL if either is NULL or the denominator is zero.
    """
    num = numerator.cast(_EXACT)
    den = denominator.cast(_EXACT)
    magnitude = floor_div(F.abs(num) * 2 + den, den * 2)
    return F.when(den > 0, (F.signum(num).cast("long") * magnitude).cast(_EXACT))


def percent_2dp(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half up to 2 decimals (for part >= 0).

    Computed on integers as ``((part * 20000 + whole) div (2 * whole)) / 100``
    so that a share like 1.005 % rounds the same everywhere.  NULL when
    ``whole`` is 0.
    """
    p = col(part).cast("long")
    w = col(whole).cast("long")
    return F.when(w > 0, floor_div(p * 20000 + w, w * 2).cast("double") / F.lit(100.0))


_SCORE = "decimal(28,12)"


def avg_fixed_point(x: str | Column) -> Column:
    """Average of a fractional column summed in fixed point (12 decimals).

    Scores carry few decimals, so the fixed-point sum is exact and the
    average does not depend on the order in which partitions are combined.
    """
    fixed = col(x).cast(_SCORE)
    return F.try_divide(F.sum(fixed).cast("double"), F.count(fixed))
