"""Behavioural models that use each loan's repayment history up to the observation month."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from loanlens.functions.ageing import (
    bucket_label,
    bucket_rank,
    is_delinquent,
    is_npa,
    is_open,
)
from loanlens.functions.columns import clamp, round_to_multiple
from loanlens.functions.periods import adjacent_period_value, month_label, month_number
from loanlens.operators.history.observations import (
    loan_timeline_window,
    deduplicate_reports,
)
from loanlens.operators.models.rates import with_predicted_rate
from loanlens.policy import NPA, UNKNOWN_BUCKET
from loanlens.storage import materialize

SCORING_START_DATE = date(2024, 1, 1)
FEATURES = ("bucket", "depth", "paid_now", "paid_so_far", "overdue_so_far")


def _share_of_instalment(amount_paid: Column) -> Column:
    return when(col("emi_amount") > 0, clamp(amount_paid / col("emi_amount"), 0.0, 1.0))


def _with_features(history: DataFrame) -> DataFrame:
    """Deduplicate observations and add point-in-time features that use no data from later months."""
    timeline_window = loan_timeline_window()
    paid_share = _share_of_instalment(col("amount_paid"))

    def smoothed_running_mean(share):
        # Laplace smoothing: a prior of one good and one bad month avoids extreme values for short histories.
        return (coalesce(F.sum(share).over(timeline_window), lit(0)) + 1) / (
            count(share).over(timeline_window) + 2
        )

    return deduplicate_reports(history).withColumns(
        {
            "bucket": coalesce(bucket_label(bucket_rank()), lit(UNKNOWN_BUCKET)),
            "depth": round_to_multiple(
                coalesce(clamp(col("dpd") / NPA.first_day, 0.0, 2.0), lit(0)), 0.05
            ),
            "paid_now": round_to_multiple(coalesce(paid_share, lit(0.5)), 0.5),
            "paid_so_far": round_to_multiple(smoothed_running_mean(paid_share), 0.1),
            "overdue_so_far": round_to_multiple(
                smoothed_running_mean(is_delinquent().cast("int")), 0.1
            ),
        }
    )


def _train_and_score(
    df: DataFrame, label_col: str, output_col: str, scored_from: date, horizon: int
) -> DataFrame:
    """Score rows from the ``scored_from`` month onwards, training only on labels that were final before that month."""
    dataset = materialize(df, "cases")
    cutoff_month = month_number(lit(scored_from))
    training_df = dataset.filter(
        (col("month") + horizon < cutoff_month) & col(label_col).isNotNull()
    )
    scored = with_predicted_rate(
        dataset.filter(col("month") >= cutoff_month),
        training_df,
        label_col,
        FEATURES,
        output_col,
    )
    return (
        scored.withColumn("month", month_label("month"))
        .withColumnRenamed("month", "year_month")
        .drop(*FEATURES)
    )


def predict_npa_roll(
    history: DataFrame, scored_from: date = SCORING_START_DATE, horizon: int = 3
) -> DataFrame:
    """Predict the probability that each overdue but performing observation rolls to NPA within ``horizon`` months."""
    horizon_window = loan_timeline_window().rangeBetween(1, horizon)
    dataset = (
        _with_features(history)
        .withColumn("became_npa", count_if(is_npa()).over(horizon_window) > 0)
        .filter(is_delinquent() & ~is_npa())
        .select("loan_id", "month", "dpd", "became_npa", *FEATURES)
    )
    return _train_and_score(
        dataset, "became_npa", "npa_probability", scored_from, horizon
    )


def forecast_next_payment(
    history: DataFrame, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the share of the instalment paid in the next month for each open, billed observation."""
    next_payment = adjacent_period_value(
        "amount_paid", "month", loan_timeline_window(), 1
    )
    dataset = (
        _with_features(history.withColumn("is_open", is_open()))
        .withColumn("actual_share", _share_of_instalment(next_payment))
        .filter(col("is_open") & (col("emi_amount") > 0))
        .select("loan_id", "month", "emi_amount", "actual_share", *FEATURES)
    )
    return _train_and_score(
        dataset, "actual_share", "predicted_share", scored_from, horizon=1
    )
