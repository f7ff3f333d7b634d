"""Equated monthly instalment (EMI) calculations for reducing-balance loans.

Amounts are in whole cents and annual rates in parts per million (ppm), so monthly interest is an exact fraction.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    expm1,
    getbit,
    greatest,
    least,
    lit,
    log1p,
    rint,
    sequence,
    shiftright,
    signum,
    sort_array,
    when,
    zip_with,
)

from loanlens.functions.columns import int_div, let_bind, record

# Divisor that converts an annual rate in ppm to a monthly rate.
MONTHLY_BASIS = 12 * 1_000_000

# Within this relative distance of a half cent, double precision cannot determine an instalment's rounding direction.
_NEAR_TIE_TOLERANCE = 1e-14
# The corresponding limit for double-double precision. Anything closer is treated as an exact tie.
_EXACT_TIE_TOLERANCE = 1e-28
_DEKKER_SPLITTER = 2.0**27 + 1
_TENURE_BITS = 31


def parts_per_million(rate_pct: Column) -> Column:
    """Convert a percentage with up to four decimal places to ppm, as an integer-valued double."""
    return rint(rate_pct * 10_000)


def _discount_complement(monthly_rate: Column, months: Column) -> Column:
    """Compute ``1 - (1 + r) ** -n`` in a form that is numerically stable for very small rates."""
    return -expm1(-log1p(monthly_rate) * months)


def _double_double(high: Column | float, low: Column | float = 0.0) -> Column:
    """Build a double-double: the unevaluated sum of two doubles, with about 32 digits of precision."""
    return record(high=high, low=low)


def _double_double_multiply(left: Column, right: Column) -> Column:
    """Multiply two double-doubles using Dekker's algorithm, which splits doubles so that partial products are exact."""

    def split_double(value: Column) -> tuple[Column, Column]:
        scaled = value * _DEKKER_SPLITTER
        high = scaled - (scaled - value)
        return high, value - high

    def multiply_unnormalised(factors: Column) -> Column:
        x, y = factors[0], factors[1]
        (a, b), (c, d), product = (
            split_double(x["high"]),
            split_double(y["high"]),
            x["high"] * y["high"],
        )
        return _double_double(
            product,
            a * c
            - product
            + a * d
            + b * c
            + b * d
            + (x["high"] * y["low"] + x["low"] * y["high"]),
        )

    def renormalise(value: Column) -> Column:
        high = value["high"] + value["low"]
        return _double_double(high, value["low"] - (high - value["high"]))

    return let_bind(let_bind(array(left, right), multiply_unnormalised), renormalise)


def _discount_factor(rate_ppm: Column, months: Column) -> Column:
    """Compute ``(1 + r) ** -n`` as a double-double by square-and-multiply, with a fixed step count for all tenures."""
    growth = MONTHLY_BASIS + rate_ppm
    quotient = MONTHLY_BASIS / growth
    residual = let_bind(
        _double_double_multiply(_double_double(quotient), _double_double(growth)),
        lambda product: MONTHLY_BASIS - product["high"] - product["low"],
    )

    def square_or_multiply(power: Column, step_index: Column) -> Column:
        is_bit_set = getbit(months, shiftright(step_index, 1)) == 1
        factor = when(step_index % 2 == 1, power).when(
            is_bit_set, _double_double(quotient, residual / growth)
        )
        return _double_double_multiply(power, factor.otherwise(_double_double(1.0)))

    return aggregate(
        sequence(lit(2 * _TENURE_BITS - 1), lit(0)),
        _double_double(1.0),
        square_or_multiply,
    )


def _rounds_up(
    whole_cents: Column, principal: Column, rate_ppm: Column, months: Column
) -> Column:
    """Check whether the exact instalment is at least ``whole_cents + 0.5``.

    This holds if one month's interest plus that payment, discounted over the full term, is at least the payment.
    """
    scaled_payment = _double_double_multiply(
        _double_double(whole_cents + 0.5), _double_double(float(MONTHLY_BASIS))
    )

    def reaches_midpoint(midpoint: Column) -> Column:
        amounts = array(_double_double(principal), midpoint)
        factors = array(_double_double(rate_ppm), _discount_factor(rate_ppm, months))
        products_desc = sort_array(
            zip_with(amounts, factors, lambda a, b: _double_double_multiply(a, b)),
            asc=False,
        )
        # This evaluation order lets the leading digits cancel without rounding error.
        difference = let_bind(
            products_desc,
            lambda p: p[0]["high"]
            - midpoint["high"]
            + p[1]["high"]
            + (p[0]["low"] - midpoint["low"] + p[1]["low"]),
        )
        return difference >= -_EXACT_TIE_TOLERANCE * midpoint["high"]

    return let_bind(scaled_payment, reaches_midpoint)


def instalment_cents(principal: Column, rate_ppm: Column, months: Column) -> Column:
    """Compute the instalment to the nearest cent, or null without a valid term. Rates <= 0 split the principal evenly.

    Cents are stored as doubles here to avoid overflow for large principals or rates.
    """
    abs_principal = F.abs(principal.cast("double"))
    rate = rate_ppm.cast("double")
    annuity = abs_principal * (
        rate / MONTHLY_BASIS / _discount_complement(rate / MONTHLY_BASIS, months)
    )
    whole_cents = rint(annuity - 0.5)
    midpoint_offset = annuity - whole_cents - 0.5
    is_near_tie = F.abs(midpoint_offset) < annuity * _NEAR_TIE_TOLERANCE
    rounds_up = when(
        is_near_tie, _rounds_up(whole_cents, abs_principal, rate, months)
    ).otherwise(midpoint_offset >= 0)
    zero_rate_emi = (abs_principal - abs_principal % months) / months + (
        2 * (abs_principal % months) >= months
    ).cast("int")
    rounded = when(rate > 0, whole_cents + rounds_up.cast("int")).when(
        rate <= 0, zero_rate_emi
    )
    return when(months >= 1, signum(principal) * rounded + 0.0)


def interest_cents(balance: Column, rate_ppm: Column) -> Column:
    """Compute one month's interest to the nearest cent. Both arguments must be non-negative."""
    quotient = int_div(balance, MONTHLY_BASIS)
    remainder = balance % MONTHLY_BASIS
    return quotient * rate_ppm + int_div(
        remainder * rate_ppm + MONTHLY_BASIS // 2, MONTHLY_BASIS
    )


def next_balance(balance: Column, rate_ppm: Column, instalment: Column) -> Column:
    """Return the balance after one month's interest and instalment, floored at zero."""
    return greatest(balance + interest_cents(balance, rate_ppm) - instalment, lit(0))


def monthly_rate_upper_bound(
    markup: Column, instalment_ratio: Column, months: Column
) -> Column:
    """Return an upper bound on the monthly rate that overestimates it by at most about 25%.

    ``markup`` is the total interest as a fraction of the principal. The bound is the lower of the rate at which the
    instalment is interest-only and the simple interest rate on a linearly declining balance.
    """
    return least(instalment_ratio, 2 * markup / (months + 1.0))


def refine_monthly_rate(
    rate: Column, instalment_ratio: Column, months: Column
) -> Column:
    """Apply one Newton step towards the monthly rate that yields the given instalment-to-principal ratio.

    The ratio is a convex function of the rate with a slope between 0.5 and 1, so iterations that start above the root
    converge from above without overshooting.
    """
    discount_complement = _discount_complement(rate, months)
    implied_ratio = rate / discount_complement
    slope = (
        1 - implied_ratio * months * (1 - discount_complement) / (1 + rate)
    ) / discount_complement
    next_rate = rate - (implied_ratio - instalment_ratio) / least(
        greatest(slope, lit(0.5)), lit(1.0)
    )
    return when(next_rate > 0, next_rate).otherwise(rate / 2)
