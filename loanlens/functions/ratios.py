"""Exactly rounded ratios of integers with up to 38 digits. All rounding is half away from zero."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    greatest,
    least,
    lit,
    lpad,
    regexp_extract_all,
    reverse,
    rint,
    signum,
    struct,
    transform,
    try_divide,
    try_mod,
    try_multiply,
    when,
    zip_with,
)

from loanlens.functions.columns import ColumnOrName, column, let_bind

WIDE_INTEGER = "decimal(38,0)"
_LIMB_DIGITS, _LIMBS = 9, 5
_SORT_KEY_SCALE = 10**12


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int, times: int = 1
) -> Column:
    """Return ``times * numerator / denominator`` for integers, rounded exactly, or null for a zero denominator."""
    # Rounding needs only one extra digit, so the quotient can be truncated there.
    scale = 10 ** (places + 1)
    dividend = column(numerator).cast(WIDE_INTEGER) * (times * scale)
    divisor = column(denominator)
    return (
        F.round(try_divide(dividend - try_mod(dividend, divisor), divisor), -1).cast(
            "double"
        )
        / scale
    )


def percent(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    """Return one integer as a rounded percentage of another, or null if ``whole`` is zero."""
    return ratio(part, whole, places, times=100)


def ratio_sort_key(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a sort key for the unrounded ratio of two integers, to 18 decimal places. Equal ratios give equal keys.

    The key is a struct of the ratio as a double and a higher-precision decimal that breaks ties between equal doubles.
    """
    scaled = try_multiply(column(numerator).cast(WIDE_INTEGER), lit(_SORT_KEY_SCALE))
    scaled_ratio = try_divide(scaled, column(denominator).cast(WIDE_INTEGER))
    key = struct(
        (scaled_ratio.cast("double") / _SORT_KEY_SCALE).alias("ratio"),
        scaled_ratio.alias("digits"),
    )
    return when(scaled_ratio.isNotNull(), key)


def _to_limbs(number: Column) -> Column:
    digits = lpad(
        F.abs(number.cast(WIDE_INTEGER)).cast("string"), _LIMBS * _LIMB_DIGITS, "0"
    )
    return regexp_extract_all(digits, lit("." * _LIMB_DIGITS), 0).cast(
        f"array<{WIDE_INTEGER}>"
    )


def _multiply_limbs(left: Column, right: Column) -> Column:
    """Perform long multiplication of two limb arrays, most significant limb first, without carry propagation."""
    zero = lit(0).cast(WIDE_INTEGER)

    def add_partial_product(acc: Column, limb: Column) -> Column:
        shifted = array_prepend(acc, zero)
        partial_product = transform(reverse(left), lambda x: x * limb)
        return zip_with(
            shifted, partial_product, lambda a, b: coalesce(a, zero) + coalesce(b, zero)
        )

    return reverse(
        aggregate(right, array().cast(f"array<{WIDE_INTEGER}>"), add_partial_product)
    )


def _product_at_least(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Check whether ``abs(prod(left)) >= abs(prod(right))`` for three integers per side, without overflow."""
    differences = zip_with(
        *(
            reduce(_multiply_limbs, map(_to_limbs, factors))
            for factors in (left, right)
        ),
        lambda a, b: a - b,
    )
    # Once the difference reaches this magnitude, less significant limbs cannot change its sign.
    saturation_limit = lit(str(10**22)).cast(WIDE_INTEGER)

    def accumulate_difference(acc: Column, limb: Column) -> Column:
        return greatest(
            least(acc * 10**_LIMB_DIGITS + limb, saturation_limit), -saturation_limit
        )

    return aggregate(differences, lit(0).cast(WIDE_INTEGER), accumulate_difference) >= 0


def ratio_of_ratios(
    dividend: tuple[ColumnOrName, ColumnOrName],
    divisor: tuple[ColumnOrName, ColumnOrName],
    places: int,
) -> Column:
    """Return the rounded quotient of two (numerator, denominator) integer pairs, or null if any divisor is zero.

    A floating-point estimate gives the two rounding candidates, and exact cross-multiplication selects between them.
    """
    scale = 10**places

    def round_quotient(terms: Column) -> Column:
        a, b, c, d = (terms[index] for index in range(4))
        approx = (
            try_divide(try_divide(a.cast("double"), b), try_divide(c.cast("double"), d))
            * scale
        )
        abs_floor = F.abs(approx) - F.abs(approx) % 1
        doubled_midpoint = (2 * abs_floor + 1).try_cast(WIDE_INTEGER)
        rounds_up = _product_at_least([a, d, lit(2 * scale)], [b, c, doubled_midpoint])
        return signum(approx) * (abs_floor + rounds_up.cast("int")) / scale + 0.0

    return let_bind(
        array(*(column(term).cast(WIDE_INTEGER) for term in (*dividend, *divisor))),
        round_quotient,
    )


def rate_change(current_pct: ColumnOrName, prior_pct: ColumnOrName) -> Column:
    """Return the exact percentage-point change between two percentages with two decimal places."""
    return (rint(column(current_pct) * 100) - rint(column(prior_pct) * 100)) / 100
