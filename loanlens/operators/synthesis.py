"""Synthetic loans for demos and load tests. The generated rows pass every data quality rule.

Each value is derived from a hash of an id, the seed and a per-field salt, so the output is deterministic regardless of
partitioning or task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_sub,
    floor,
    get,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from loanlens import policy
from loanlens.functions.ageing import is_delinquent, is_npa
from loanlens.functions.columns import first_match
from loanlens.operators.joins import lookup_join
from loanlens.operators.pricing import price_loans
from loanlens.schemas import EXTRACT_SCHEMA

# Cities assigned to synthetic customers.
CITIES = (
    "Mumbai",
    "Delhi",
    "Bangalore",
    "Chennai",
    "Hyderabad",
    "Pune",
    "Kolkata",
    "Ahmedabad",
)

MAX_SYNTHETIC_DPD = 180
PRESERVED_ID_COLUMNS = ("loan_id", "customer_id", "agent_id", "product_id", "branch_id")


@dataclass(frozen=True)
class KeyedRandom:
    """Generator of deterministic pseudorandom values, one per salt and value of the ``key`` column."""

    key: str
    seed: int

    def number(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return (
            pmod(xxhash64(self.key, lit(self.seed), lit(salt)), lit(high - low + 1))
            + low
        )

    def choice(self, salt: str, options: Sequence[object]) -> Column:
        """Return a random element of ``options``."""
        return get(
            lit(list(options)), self.number(salt, 0, len(options) - 1).cast("int")
        )

    def chance(self, salt: str, percent: float) -> Column:
        """Return a boolean column that is true for roughly the given percentage of keys."""
        return self.number(salt, 0, 99) < percent


def _random_dpd(rng: KeyedRandom) -> Column:
    def sample_dpd(bucket):
        return rng.number(
            "dpd",
            bucket.first_day,
            MAX_SYNTHETIC_DPD if bucket.last_day is None else bucket.last_day,
        )

    cumulative_pcts = accumulate(bucket.target_pct for bucket in policy.BUCKETS)
    return first_match(
        (rng.chance("bucket", pct), sample_dpd(bucket))
        for bucket, pct in zip(policy.BUCKETS, cumulative_pcts)
    )


def _random_principal(rng: KeyedRandom) -> Column:
    """Return a random principal within the product's range, in multiples of 1,000 where the range allows."""
    thousands = rng.number(
        "amount", floor(col("min_amount") / 1000), floor(col("max_amount") / 1000)
    )
    return greatest(thousands * 1000.0, "min_amount")


def generate_synthetic_extract(
    ids: DataFrame, products: DataFrame, branches: DataFrame, seed: int = 42
) -> DataFrame:
    """Generate an extract with the target bucket distribution, keeping only ``PRESERVED_ID_COLUMNS`` from ``ids``.

    Loans with an unknown product or branch are dropped. Current loans are paid in full and overdue loans are unpaid.
    """
    loan_rng = KeyedRandom("loan_id", seed)
    customer_rng = KeyedRandom("customer_id", seed)
    start_date, end_date = policy.DISBURSEMENT_SPAN
    day_offset = loan_rng.number("day", 0, (end_date - start_date).days).cast("int")
    loan_cols = {
        "customer_name": concat(lit("Customer "), "customer_id"),
        "age": customer_rng.number("age", 22, 65),
        "gender": when(customer_rng.chance("gender", 55), "Male").otherwise("Female"),
        "city": customer_rng.choice("city", CITIES),
        "loan_amount": _random_principal(loan_rng),
        "interest_rate": loan_rng.number("rate", 80, 240) / 10,
        "tenure_months": loan_rng.number("years", 1, 5) * 12,
        "disbursement_date": date_add(lit(start_date), day_offset),
        "dpd": _random_dpd(loan_rng),
        "agent_name": concat(lit("Agent "), "agent_id"),
    }
    status = (
        when(
            is_npa(),
            loan_rng.choice("status", (policy.NON_PERFORMING, policy.WRITTEN_OFF)),
        )
        .when(~is_delinquent() & loan_rng.chance("status", 15), policy.CLOSED)
        .otherwise(policy.ACTIVE)
    )
    repayment_cols = {
        "payment_date": when(
            ~is_delinquent(),
            date_sub("due_date", loan_rng.number("early", 0, 2).cast("int")),
        ),
        "amount_paid": when(is_delinquent(), 0.0).otherwise(col("emi_amount")),
        "loan_status": status,
    }
    matched = lookup_join(
        lookup_join(ids.select(*PRESERVED_ID_COLUMNS), products, "product_id"),
        branches,
        "branch_id",
        origin=ids,
    )
    return (
        price_loans(matched.withColumns(loan_cols))
        .withColumns(repayment_cols)
        .to(EXTRACT_SCHEMA)
    )
