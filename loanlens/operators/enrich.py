"""Row-level loan enrichment. Each function works with ``DataFrame.transform`` and requires no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    when,
    year,
)

from loanlens.functions.ageing import (
    bucket_label,
    bucket_rank,
    days_to_npa,
    segments,
    urgency_tier,
)
from loanlens.functions.columns import ColumnOrName
from loanlens.functions.money import (
    to_cents,
    cents_remainder,
    total_from_parts,
    round_total,
)
from loanlens.functions.periods import (
    date_from_id,
    date_id,
    month_label,
    month_number,
    quarter_label,
    quarter_number,
)
from loanlens.policy import BUCKETS, LOSS_RATE


def with_dpd_bucket(loans: DataFrame, unknown_label: str | None = None) -> DataFrame:
    """Add ``dpd_bucket`` and ``bucket_rank``. Unbucketed loans get nulls, or ``unknown_label`` (if set) and rank 6."""
    rank = bucket_rank()
    label = bucket_label(rank)
    if unknown_label is not None:
        label = coalesce(label, lit(unknown_label))
        rank = coalesce(rank, lit(len(BUCKETS) + 1))
    return loans.withColumns({"dpd_bucket": label, "bucket_rank": rank})


def with_risk_tier(loans: DataFrame) -> DataFrame:
    """Add the ``risk_level``, ``risk_tier`` and ``action_required`` of the loan's bucket."""
    rank = bucket_rank()
    return loans.withColumns(
        {
            "risk_level": bucket_label(rank, "risk_level"),
            "risk_tier": bucket_label(rank, "risk_tier"),
            "action_required": bucket_label(rank, "action"),
        }
    )


def with_period(loans: DataFrame, date_col: ColumnOrName) -> DataFrame:
    """Add ``year_month`` and ``year_quarter`` labels and numeric ``month_key`` and ``date_id`` from ``date_col``."""
    month = month_number(date_col)
    return loans.withColumns(
        {
            "year_month": month_label(month),
            "year_quarter": quarter_label(quarter_number(month)),
            "month_key": year(date_col) * 100 + F.month(date_col),
            "date_id": date_id(date_col),
        }
    )


def with_npa_urgency(loans: DataFrame) -> DataFrame:
    """Add ``days_to_npa`` and ``urgency_tier``. Intended for loans in the last performing bucket."""
    return loans.withColumns(
        {"days_to_npa": days_to_npa(), "urgency_tier": urgency_tier()}
    )


def with_potential_loss(loans: DataFrame, loss_rate: float = LOSS_RATE) -> DataFrame:
    """Add ``potential_loss_if_npa``: the principal multiplied by ``loss_rate``, rounded to a whole amount."""
    loss = round_total(
        total_from_parts(to_cents("loan_amount"), cents_remainder("loan_amount")),
        loss_rate,
    )
    return loans.withColumn(
        "potential_loss_if_npa", when(isnotnull("loan_amount"), loss)
    )


def filter_segment(loans: DataFrame, segment: str) -> DataFrame:
    """Filter loans to one segment: ``delinquent``, ``sma2``, ``npa`` or ``collected``."""
    conditions = segments()
    if segment not in conditions:
        raise ValueError(
            f"unknown segment {segment!r}; choose from {', '.join(conditions)}"
        )
    return loans.filter(conditions[segment])


def explode_segments(loans: DataFrame) -> DataFrame:
    """Explode each loan into one row per matching ``segment``, so that a single scan covers all segments."""
    matching_segments = array(
        *(when(condition, name) for name, condition in segments().items())
    )
    return loans.select(explode(matching_segments).alias("segment"), "*").filter(
        col("segment").isNotNull()
    )


def classify_loans(fact: DataFrame) -> DataFrame:
    """Return each loan's bucket, risk tier and action, plus reporting periods if its due date is in the calendar."""
    loans_with_period = with_period(
        fact.withColumn("due_day", date_from_id("due_date_id")), "due_day"
    )
    return with_risk_tier(with_dpd_bucket(loans_with_period)).select(
        "loan_id",
        "dpd_bucket",
        "bucket_rank",
        "risk_level",
        "risk_tier",
        "action_required",
        "year_month",
        "year_quarter",
        "month_key",
    )
