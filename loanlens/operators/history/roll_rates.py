"""Roll rates between days-past-due (DPD) buckets, and projections based on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    element_at,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from loanlens.functions.ageing import bucket_label, bucket_rank, is_open, movement_type
from loanlens.functions.markov import (
    project_state_vector,
    limiting_matrix,
    transition_matrix,
)
from loanlens.functions.money import amount_of, pooled, share, sum_money, round_total
from loanlens.functions.periods import adjacent_period_value, month_label
from loanlens.functions.ratios import percent
from loanlens.operators.history.observations import (
    bucketed_observations,
    loan_timeline_window,
    deduplicate_reports,
)
from loanlens.policy import BUCKETS, NPA, SMA0, SMA2

MOVEMENT_KEYS = ("year_month", "prior_bucket", "current_bucket", "movement_type")


def with_movement(history: DataFrame, merged: bool = False) -> DataFrame:
    """Deduplicate the history and add ``month``, ``prior_bucket``, ``current_bucket`` and ``movement_type``.

    The prior bucket comes from the loan's previous observation, regardless of any gap in months. For ``merged``, see
    ``deduplicate_reports``.
    """
    rank_cols = {
        "_rank": bucket_rank(),
        "_prior": lag(bucket_rank()).over(loan_timeline_window()),
    }
    ranked = deduplicate_reports(history, merged).withColumns(rank_cols)
    return ranked.select(
        *history.columns,
        "month",
        bucket_label("_prior").alias("prior_bucket"),
        bucket_label("_rank").alias("current_bucket"),
        movement_type("_prior", "_rank").alias("movement_type"),
    )


def get_movements(history: DataFrame, merged: bool = False) -> DataFrame:
    """Return the bucket movement for each observation with a known prior bucket. The result is unordered."""
    return (
        with_movement(history, merged)
        .filter(col("prior_bucket").isNotNull())
        .select(
            "loan_id",
            month_label("month").alias("year_month"),
            "loan_amount",
            "dpd",
            "prior_bucket",
            "current_bucket",
            "movement_type",
        )
    )


def roll_rate_movements(movements: DataFrame) -> DataFrame:
    """Sort the output of ``get_movements`` by month and loan."""
    return movements.orderBy("year_month", "loan_id")


def movement_totals(
    movements: DataFrame, group_cols: Sequence[str] = MOVEMENT_KEYS
) -> DataFrame:
    """Aggregate raw or pre-aggregated movements by ``group_cols``. The summary and the matrix accept either form."""
    if "loan_count" in movements.columns:
        loan_count = F.sum("loan_count")
        amount_count = F.sum("known_amounts")
        exposure = pooled("exposure")
    else:
        loan_count = count("*")
        amount_count = count("loan_amount")
        exposure = sum_money("loan_amount")
    return movements.groupBy(*group_cols).agg(
        loan_count.alias("loan_count"),
        amount_count.alias("known_amounts"),
        exposure.alias("exposure"),
    )


def roll_rate_summary(movements: DataFrame) -> DataFrame:
    """Return loan count and exposure by month and movement type. Exposure is null if all amounts are null."""
    exposure = when(col("known_amounts") > 0, round_total("exposure"))
    return (
        movement_totals(movements, ["year_month", "movement_type"])
        .select(
            "year_month",
            "movement_type",
            "loan_count",
            exposure.alias("total_exposure"),
        )
        .orderBy("year_month", "movement_type")
    )


def roll_rate_matrix(movements: DataFrame) -> DataFrame:
    """Compute the percentage of each source bucket's transitions that go to each target bucket, across all months."""
    from_bucket_total = F.sum("loan_count").over(Window.partitionBy("from_bucket"))
    return (
        movement_totals(movements, ["prior_bucket", "current_bucket"])
        .select(
            col("prior_bucket").alias("from_bucket"),
            col("current_bucket").alias("to_bucket"),
            "loan_count",
        )
        .withColumn("transition_pct", percent("loan_count", from_bucket_total, 1))
        .orderBy("from_bucket", "to_bucket")
    )


def _with_next_month(history: DataFrame) -> DataFrame:
    """Return bucketed observations with ``rank``, the next calendar month's ``next_rank`` and an ``is_latest`` flag."""
    return (
        bucketed_observations(history)
        .withColumn("rank", bucket_rank())
        .withColumns(
            {
                "next_rank": adjacent_period_value(
                    "rank", "month", loan_timeline_window(), 1
                ),
                "is_latest": lead("month").over(loan_timeline_window()).isNull(),
            }
        )
    )


def _monthly_transitions(history: DataFrame) -> DataFrame:
    return _with_next_month(history).filter(col("next_rank").isNotNull())


def roll_rates_by_product(history: DataFrame, products: DataFrame) -> DataFrame:
    """Compute month-over-month roll rates per product and ending month, by loan count and by prior-month exposure."""
    transition_totals = (
        _monthly_transitions(history)
        .groupBy("product_id", "month", "rank", "next_rank")
        .agg(
            count("*").alias("loan_count"), sum_money("loan_amount").alias("principal")
        )
    )
    from_bucket_window = Window.partitionBy("product_id", "month", "rank")
    return transition_totals.join(products, "product_id").select(
        "product_type",
        month_label(col("month") + 1).alias("year_month"),
        bucket_label("rank").alias("from_bucket"),
        bucket_label("next_rank").alias("to_bucket"),
        "loan_count",
        amount_of("principal").alias("exposure"),
        percent("loan_count", F.sum("loan_count").over(from_bucket_window), 1).alias(
            "count_pct"
        ),
        share("principal", pooled("principal", over=from_bucket_window), 1).alias(
            "exposure_pct"
        ),
    )


def project_bucket_mix(
    history: DataFrame, products: DataFrame, horizon_months: int = 12
) -> DataFrame:
    """Project each product's open loans and exposure by bucket from month 0 onwards, assuming constant roll rates."""
    is_open_position = col("is_latest") & col("is_open")
    transition_totals = (
        _with_next_month(history.withColumn("is_open", is_open()))
        .groupBy("product_id", "rank", "next_rank")
        .agg(
            count("*").alias("moves"),
            count_if(is_open_position).cast("double").alias("loans"),
            amount_of(sum_money("loan_amount", is_open_position)).alias("exposure"),
        )
    )

    def sum_by_bucket(name):
        return array(
            *(
                F.sum(when(col("rank") == bucket.rank, col(name)).otherwise(0))
                for bucket in BUCKETS
            )
        )

    markov_chains = (
        products.join(transition_totals, "product_id", "left")
        .groupBy("product_type")
        .agg(
            transition_matrix("rank", "next_rank", "moves").alias("matrix"),
            sum_by_bucket("loans").alias("loans"),
            sum_by_bucket("exposure").alias("exposure"),
        )
    )
    projected_mix = arrays_zip(
        lit([bucket.name for bucket in BUCKETS]).alias("dpd_bucket"),
        project_state_vector("loans", "matrix", "months_ahead").alias("expected_loans"),
        project_state_vector("exposure", "matrix", "months_ahead").alias(
            "expected_exposure"
        ),
    )
    horizons = markov_chains.withColumn(
        "months_ahead", explode(sequence(lit(0), lit(horizon_months)))
    )
    return horizons.select("product_type", "months_ahead", inline(projected_mix))


def npa_before_cure_probability(history: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute the probability that a loan becomes non-performing before it cures, per branch and overdue bucket.

    Excluding transitions out of Current and NPA makes both absorbing states; the result is NPA's limiting probability.
    """
    transition_counts = (
        _monthly_transitions(history)
        .filter(col("rank").between(SMA0.rank, SMA2.rank))
        .groupBy("branch_id", "rank", "next_rank")
        .agg(count("*").alias("moves"))
        .join(branches, "branch_id", "left_semi")
    )
    from_bucket_totals = array(
        *(F.sum(when(col("rank") == bucket.rank, col("moves"))) for bucket in BUCKETS)
    )
    markov_chains = transition_counts.groupBy("branch_id").agg(
        from_bucket_totals.alias("transitions"),
        limiting_matrix(transition_matrix("rank", "next_rank", "moves")).alias("fate"),
    )
    bucket_names = lit([bucket.name for bucket in BUCKETS]).alias("dpd_bucket")
    return (
        markov_chains.select(
            "branch_id", inline(arrays_zip(bucket_names, "transitions", "fate"))
        )
        .filter(col("transitions").isNotNull())
        .select(
            "branch_id",
            "dpd_bucket",
            "transitions",
            least(element_at("fate", NPA.rank), lit(1.0)).alias("npa_probability"),
        )
    )
