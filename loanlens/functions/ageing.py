"""Delinquency classification by days past due (DPD). A null or negative DPD matches no bucket."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, try_element_at, when

from loanlens.functions.columns import ColumnOrName, column, first_match, holds
from loanlens.policy import (
    BUCKETS,
    CLOSED,
    LOWEST_URGENCY,
    NPA,
    SMA2,
    URGENCY_TIERS,
    WRITTEN_OFF,
    Bucket,
)


def in_bucket(bucket: Bucket, dpd: ColumnOrName = "dpd") -> Column:
    """Check whether the DPD falls in a bucket, using a simple comparison that allows Parquet predicate pushdown."""
    days = column(dpd)
    return (
        days >= bucket.first_day
        if bucket.last_day is None
        else days.between(bucket.first_day, bucket.last_day)
    )


def is_delinquent(dpd: ColumnOrName = "dpd") -> Column:
    """Check whether any payment is overdue."""
    return column(dpd) > 0


def is_npa(dpd: ColumnOrName = "dpd") -> Column:
    """Check whether the loan is non-performing based on DPD, regardless of its status."""
    return in_bucket(NPA, dpd)


def is_collected() -> Column:
    """Check whether the amount paid is positive."""
    return col("amount_paid") > 0


def is_open() -> Column:
    """Check whether the loan is neither closed nor written off. A null status is treated as open."""
    return ~holds(col("loan_status").isin(CLOSED, WRITTEN_OFF))


def is_written_off() -> Column:
    """Check whether the loan has written-off status. Never returns null."""
    return col("loan_status").eqNullSafe(WRITTEN_OFF)


def segments() -> dict[str, Column]:
    """Return the filter condition for each portfolio segment. Segments overlap and are handled by separate teams."""
    return {
        "delinquent": is_delinquent(),
        "sma2": in_bucket(SMA2),
        "npa": is_npa(),
        "collected": is_collected(),
    }


def bucket_rank(dpd: ColumnOrName = "dpd") -> Column:
    """Return the DPD bucket's rank, from 1 for Current to 5 for NPA."""
    return first_match((in_bucket(bucket, dpd), bucket.rank) for bucket in BUCKETS)


def bucket_label(rank: ColumnOrName, attribute: str = "name") -> Column:
    """Look up a bucket's name, or another attribute, by rank. Returns null for a null rank."""
    return try_element_at(
        lit([getattr(bucket, attribute) for bucket in BUCKETS]), column(rank)
    )


def days_to_npa(dpd: ColumnOrName = "dpd") -> Column:
    """Return the days until the end of SMA-2, the last performing bucket (zero on its final day)."""
    return SMA2.last_day - column(dpd)


def is_critical() -> Column:
    """Check whether the loan is in the most urgent early-warning tier."""
    return col("dpd").between(SMA2.last_day - URGENCY_TIERS["CRITICAL"], SMA2.last_day)


def urgency_tier(dpd: ColumnOrName = "dpd") -> Column:
    """Assign an SMA-2 loan an urgency tier based on the days left before it becomes non-performing."""
    days_left = days_to_npa(dpd)
    tier_expr = first_match(
        (days_left <= max_days, tier) for tier, max_days in URGENCY_TIERS.items()
    )
    return tier_expr.when(days_left.isNotNull(), LOWEST_URGENCY)


def movement_type(prior_rank: ColumnOrName, current_rank: ColumnOrName) -> Column:
    """Classify a bucket transition. Any improvement is a cure; a null current rank is treated as no change."""
    prior = column(prior_rank)
    current = column(current_rank)
    return (
        when(prior.isNull(), "New Entry")
        .when(current > prior, when(current == NPA.rank, "New NPA").otherwise("Rolled"))
        .when(current < prior, "Cured")
        .otherwise("Stable")
    )
