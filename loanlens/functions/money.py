"""Monetary totals and the reporting metrics derived from them. All rounding is half away from zero.

Amounts are doubles, so summing them directly would make totals depend on partitioning. Each amount is instead split
into whole cents, summed exactly, and a remainder, summed as a double. The remainder is normally zero: it holds
fractional cents, or the entire amount if it is too large for cent precision. A total is a struct of the two sums,
``cents`` and ``rest``. Every finite amount is counted in full, and extreme outliers do not cost the others precision.
"""

from decimal import Decimal
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    rint,
    shiftright,
    struct,
    try_divide,
    when,
)

from loanlens.functions.columns import ColumnOrName, column
from loanlens.functions.ratios import (
    WIDE_INTEGER,
    ratio_sort_key,
    percent,
    ratio_of_ratios,
)

_MAX_CENTS_CONVERTIBLE_AMOUNT = 4e16
_LOW_BITS = 21


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents. Returns zero for null or out-of-range amounts."""
    value = column(amount)
    return (
        when(F.abs(value) < _MAX_CENTS_CONVERTIBLE_AMOUNT, rint(value * 100))
        .otherwise(0.0)
        .cast("long")
    )


def cents_remainder(amount: ColumnOrName) -> Column:
    """Return the part of an amount not captured by ``to_cents``, or zero for null."""
    value, cents = column(amount), to_cents(amount)
    fraction = value.try_cast("decimal(37,20)") - (cents * lit(Decimal("0.01"))).cast(
        "decimal(19,2)"
    )
    return when(
        value != cents / 100, when(cents == 0, value).otherwise(fraction.cast("double"))
    ).otherwise(0.0)


def from_cents(whole_cents: ColumnOrName) -> Column:
    """Convert cents to an amount in currency units."""
    return column(whole_cents).cast("double") / 100


def _sum(values: Column, where: Column | None, over: WindowSpec | None) -> Column:
    sum_expr = F.sum(values if where is None else when(where, values))
    return coalesce(sum_expr if over is None else sum_expr.over(over), lit(0))


def exact_sum(
    integers: ColumnOrName, where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum 64-bit integers into a wide decimal, returning zero if there are no values.

    A large portfolio's total in cents can overflow 64 bits, and summing decimals row by row is several times slower
    than summing longs. The high, middle and low bits are therefore summed separately and recombined once per group.
    """
    value, mask = column(integers), 2**_LOW_BITS - 1
    limbs = (
        shiftright(value, 2 * _LOW_BITS),
        shiftright(value, _LOW_BITS).bitwiseAND(mask),
        value.bitwiseAND(mask),
    )
    high, middle, low = (_sum(limb, where, over) for limb in limbs)
    return (high.cast(WIDE_INTEGER) * 2**_LOW_BITS + middle) * 2**_LOW_BITS + low


def total_from_parts(whole_cents: Column, remainder: Column) -> Column:
    """Build a total struct from whole cents and a remainder."""
    return struct(
        whole_cents.cast(WIDE_INTEGER).alias("cents"), remainder.alias("rest")
    )


def sum_money(
    amount: ColumnOrName, where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum the amounts matching ``where`` into a total, per group or over a window. The total is zero if none match."""
    return total_from_parts(
        exact_sum(to_cents(amount), where, over),
        _sum(cents_remainder(amount), where, over),
    )


def pooled(
    totals: ColumnOrName, where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum the pre-aggregated totals matching ``where``, per group or over a window."""
    return total_from_parts(
        *(_sum(column(totals)[field], where, over) for field in ("cents", "rest"))
    )


def subtract_totals(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Subtract the ``right`` total from the ``left`` total."""
    return total_from_parts(
        *(column(left)[field] - column(right)[field] for field in ("cents", "rest"))
    )


def amount_of(money: ColumnOrName) -> Column:
    """Convert a total struct to an amount in currency units."""
    return from_cents(column(money)["cents"]) + column(money)["rest"]


def _have_no_remainder(*totals: ColumnOrName) -> Column:
    return reduce(and_, (column(money)["rest"] == 0 for money in totals))


def round_weighted_sum(*terms: tuple[ColumnOrName, float | Decimal]) -> Column:
    """Compute the weighted sum of (total, weight) pairs, rounded once to whole currency units."""
    decimal_terms = (
        column(money)["cents"].try_cast("decimal(26,0)")
        * lit(Decimal(str(weight)) / 100)
        for money, weight in terms
    )
    exact = when(
        _have_no_remainder(*(money for money, _ in terms)),
        F.round(reduce(add, decimal_terms)).cast("double"),
    )
    return coalesce(
        exact,
        F.round(
            reduce(add, (amount_of(money) * float(weight) for money, weight in terms))
        ),
    )


def round_total(money: ColumnOrName, multiplier: float = 1) -> Column:
    """Scale a total by an optional multiplier, such as loss given default, and round once to whole currency units."""
    return round_weighted_sum((money, multiplier))


def divide_totals(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Divide one total by another without rounding. Returns null if ``whole`` is zero."""
    cents_ratio = try_divide(
        *(column(money)["cents"].cast("double") for money in (part, whole))
    )
    return when(_have_no_remainder(part, whole), cents_ratio).otherwise(
        try_divide(amount_of(part), amount_of(whole))
    )


def share(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    """Return one total as a rounded percentage of another, or null if ``whole`` is zero."""
    exact = percent(column(part)["cents"], column(whole)["cents"], places)
    return when(_have_no_remainder(part, whole), exact).otherwise(
        F.round(divide_totals(part, whole) * 100, places)
    )


def share_sort_key(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return a sort key for the unrounded ratio of two totals, or null if ``whole`` is zero."""
    value = divide_totals(part, whole)
    approx = when(
        value.isNotNull(), struct(value.alias("ratio"), lit(None).alias("digits"))
    )
    exact = ratio_sort_key(column(part)["cents"], column(whole)["cents"])
    return when(_have_no_remainder(part, whole), exact).otherwise(approx)


def ratio_of_shares(
    dividend: tuple[ColumnOrName, ColumnOrName],
    divisor: tuple[ColumnOrName, ColumnOrName],
    places: int,
) -> Column:
    """Return the rounded ratio of two shares, each a (part, whole) pair of totals, or null if any divisor is zero."""
    exact = ratio_of_ratios(
        *(
            tuple(column(money)["cents"] for money in pair)
            for pair in (dividend, divisor)
        ),
        places
    )
    approx = F.round(
        try_divide(divide_totals(*dividend), divide_totals(*divisor)), places
    )
    return when(_have_no_remainder(*dividend, *divisor), exact).otherwise(approx)
