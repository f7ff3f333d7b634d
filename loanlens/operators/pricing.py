"""Instalments, repayment schedules and implied interest rates."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    col,
    concat,
    count,
    count_if,
    date_add,
    element_at,
    greatest,
    lit,
    log2,
    posexplode,
    rint,
    try_divide,
    when,
)

from loanlens.functions.annuity import (
    refine_monthly_rate,
    monthly_rate_upper_bound,
    instalment_cents,
    interest_cents,
    next_balance,
    parts_per_million,
)
from loanlens.functions.columns import int_div
from loanlens.functions.money import amount_of, from_cents, sum_money
from loanlens.operators.skew import get_shuffle_partitions
from loanlens.policy import DAYS_TO_FIRST_INSTALMENT

MAX_RATE_PCT = 100
MAX_TENURE_MONTHS = 600
NEWTON_STEPS = 4
# An amount of this many bits, converted to cents and with a month's interest added, still fits in a long.
AMOUNT_BITS = 55


def with_emi(loans: DataFrame) -> DataFrame:
    """Set ``emi_amount`` from the principal, annual rate and tenure; null if the loan cannot be priced."""
    rate = parts_per_million(col("interest_rate"))
    instalment = instalment_cents(
        rint(col("loan_amount") * 100), rate, col("tenure_months")
    )
    return loans.withColumn("emi_amount", from_cents(instalment))


def price_loans(new_loans: DataFrame) -> DataFrame:
    """Add ``emi_amount`` and the first ``due_date`` to each loan."""
    return with_emi(new_loans).withColumn(
        "due_date", date_add("disbursement_date", DAYS_TO_FIRST_INSTALMENT)
    )


def pricing_summary(priced_loans: DataFrame) -> DataFrame:
    """Return a single row with the loan count, total principal and number of unpriced loans."""
    return priced_loans.agg(
        count("*").alias("loans"),
        amount_of(sum_money("loan_amount")).alias("total_principal"),
        count_if(col("emi_amount").isNull()).alias("unpriced_loans"),
    )


def _with_opening_balances(terms: DataFrame) -> DataFrame:
    """Explode each loan into one row per ``instalment_no``, with the ``opening`` balance in cents.

    Interest is rounded every month, so the balance has no closed form and must be computed iteratively. A single fold
    over all months would copy its growing array at every step, so the fold produces yearly opening balances and the
    months within each year are computed as regular columns.
    """
    months = col("tenure_months")

    def advance_month(balance, _=None):
        return next_balance(balance, col("rate_ppm"), col("instalment"))

    def append_next_year(balances, _):
        next_year_balance = aggregate(
            array_repeat(lit(0), 12), element_at(balances, -1), advance_month
        )
        return concat(balances, array(next_year_balance))

    remaining_years = array_repeat(lit(0), int_div(months - 1, 12).cast("int"))
    yearly_balances = aggregate(remaining_years, array("principal"), append_next_year)
    month_cols = [f"opening_{month}" for month in range(12)]
    loan_years = terms.select(
        "*", posexplode(yearly_balances).alias("year", month_cols[0])
    )
    for prev_col, next_col in pairwise(month_cols):
        loan_years = loan_years.withColumn(next_col, advance_month(col(prev_col)))
    return (
        loan_years.select(
            *terms.columns,
            "year",
            posexplode(array(*month_cols)).alias("month", "opening"),
        )
        .withColumn("instalment_no", col("year") * 12 + col("month") + 1)
        .filter(col("instalment_no") <= months)
    )


def amortization_schedule(new_loans: DataFrame) -> DataFrame:
    """Return each valid loan's instalments, split into interest and principal. The last one clears the balance.

    A principal that would overflow a long in cents is scaled to units of several cents, which are still over a hundred
    times finer than the precision of the input double.
    """
    months = col("tenure_months")
    rate = col("rate_ppm")
    unit = col("unit")
    terms = (
        new_loans.filter(col("loan_amount") > 0)
        .filter(
            col("interest_rate").between(0, MAX_RATE_PCT)
            & months.between(1, MAX_TENURE_MONTHS)
        )
        .withColumn("rate_ppm", parts_per_million(col("interest_rate")).cast("long"))
        .withColumn(
            "unit", F.pow(2, greatest(ceil(log2("loan_amount")) - AMOUNT_BITS, lit(0)))
        )
        .withColumn("principal", rint(col("loan_amount") / unit * 100).cast("long"))
        .select("loan_id", months, rate, unit, "principal")
        .withColumn(
            "instalment", instalment_cents(col("principal"), rate, months).cast("long")
        )
    )
    # Each loan explodes into dozens of rows, so repartition while the input is still small.
    repartitioned = terms.repartition(get_shuffle_partitions(terms), "loan_id")
    opening = col("opening")
    closing = when(
        col("instalment_no") < months, next_balance(opening, rate, col("instalment"))
    ).otherwise(0)
    interest = interest_cents(opening, rate)
    amounts = {
        "opening_balance": opening,
        "interest": interest,
        "principal": opening - closing,
        "payment": opening - closing + interest,
        "closing_balance": closing,
    }
    amount_cols = (
        (from_cents(cents) * unit).alias(name) for name, cents in amounts.items()
    )
    return _with_opening_balances(repartitioned).select(
        "loan_id", "instalment_no", *amount_cols
    )


def effective_interest_rate(loans: DataFrame) -> DataFrame:
    """Compute the annual rate implied by the billed instalment for each distinct set of loan terms.

    The rate is zero if the instalments sum to the principal, and null if they sum to less or a term is missing.
    """
    terms = loans.select(
        "loan_id", "loan_amount", "tenure_months", "emi_amount", "interest_rate"
    ).distinct()
    principal = col("loan_amount")
    months = col("tenure_months")
    instalment = col("emi_amount")
    is_valid = (principal > 0) & (months > 0) & (instalment > 0)
    principal_cents = rint(principal * 100)
    markup = when(
        is_valid,
        try_divide(rint(instalment * 100) * months - principal_cents, principal_cents),
    )
    estimates = (
        terms.withColumn("markup", markup)
        .withColumn("share", when(col("markup") > 0, instalment / principal))
        .withColumn(
            "rate",
            when(
                col("markup") > 0,
                monthly_rate_upper_bound(col("markup"), col("share"), months),
            ),
        )
    )
    newton_step = refine_monthly_rate(col("rate"), col("share"), months)
    for _ in range(NEWTON_STEPS):
        estimates = estimates.withColumn("rate", newton_step)
    annual_rate_pct = when(col("markup") == 0, 0.0).otherwise(col("rate") * 1200)
    return estimates.select(*terms.columns, annual_rate_pct.alias("effective_rate_pct"))
