"""Expected losses and actual recoveries for non-performing loans."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    isnotnull,
    last,
    struct,
    when,
)

from loanlens.functions.ageing import bucket_label, bucket_rank, is_npa, is_open
from loanlens.functions.money import amount_of, share, sum_money, round_weighted_sum
from loanlens.functions.periods import quarter_label, quarter_number
from loanlens.operators.history.observations import (
    loan_timeline_window,
    deduplicate_reports,
)
from loanlens.operators.star import Star, roll_up, aggregate_measures
from loanlens.policy import LOSS_RATE, NPA


def npa_probabilities(history: DataFrame, horizon: int = 12) -> DataFrame:
    """Compute the share of open-loan observations that reach NPA within the horizon, per performing ``bucket_rank``.

    The last ``horizon`` months of the history are excluded because their outcome window is incomplete.
    """
    becomes_npa = (
        count_if(is_npa()).over(loan_timeline_window().rangeBetween(1, horizon)) > 0
    )
    is_eligible = col("is_open") & (col("dpd") >= 0) & ~is_npa()
    monthly_counts = (
        deduplicate_reports(history.withColumn("is_open", is_open()))
        .withColumn("turns", becomes_npa)
        .groupBy("month", when(is_eligible, bucket_rank()).alias("bucket_rank"))
        .agg(count("*").alias("cases"), count_if("turns").alias("turned"))
        .withColumn("last_month", F.max("month").over(Window.partitionBy()))
    )
    mature_counts = monthly_counts.filter(
        isnotnull("bucket_rank") & (col("month") + horizon <= col("last_month"))
    )
    return mature_counts.groupBy("bucket_rank").agg(
        (F.sum("turned") / F.sum("cases")).alias("npa_probability")
    )


def expected_loss_by_bucket(
    star: Star, history: DataFrame, loss_rate: float = LOSS_RATE
) -> DataFrame:
    """Compute potential loss on open loans by product, region and bucket, weighted by ``npa_probabilities``."""
    loans = star.fact.filter(is_open() & (col("dpd") >= 0)).withColumn(
        "bucket_rank", bucket_rank()
    )
    exposures = aggregate_measures(
        loans, ["product_id", "branch_id", "bucket_rank"], ["loans", "exposure_total"]
    )
    enriched_exposures = exposures.join(star.products, "product_id").join(
        star.branches, "branch_id"
    )
    npa_probability = when(col("bucket_rank") == NPA.rank, 1.0).otherwise(
        col("npa_probability")
    )
    potential_loss = amount_of("exposure_total") * loss_rate
    return (
        roll_up(enriched_exposures, "product_type", "region", "bucket_rank")
        .join(npa_probabilities(history), "bucket_rank", "left")
        .select(
            "product_type",
            "region",
            bucket_label("bucket_rank").alias("dpd_bucket"),
            col("loans").alias("loan_count"),
            amount_of("exposure_total").alias("total_exposure"),
            potential_loss.alias("potential_loss"),
            npa_probability.alias("npa_probability"),
            (potential_loss * npa_probability).alias("expected_loss"),
        )
    )


def recovery_after_npa(
    history: DataFrame, products: DataFrame, loss_rate: float = LOSS_RATE
) -> DataFrame:
    """Sum the amounts recovered after loans first became NPA, by product, default quarter and latest status.

    ``shortfall`` is the recovery implied by ``loss_rate`` minus the actual recovery.
    """
    window = loan_timeline_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    outcomes = history.withColumn(
        "outcome", when(is_open(), "Open").otherwise(col("loan_status"))
    )
    default = first(
        when(is_npa(), struct("month", "product_id")), ignorenulls=True
    ).over(window)
    reports = deduplicate_reports(outcomes).withColumns(
        {"default": default, "outcome": last("outcome").over(window)}
    )
    is_default_month = col("month") == col("default.month")
    recoveries = (
        reports.filter(col("month") >= col("default.month"))
        .groupBy(
            "default.product_id",
            quarter_number("default.month").alias("quarter"),
            "outcome",
        )
        .agg(
            count_if(is_default_month).alias("loan_count"),
            sum_money("loan_amount", is_default_month).alias("exposure"),
            sum_money("amount_paid", ~is_default_month).alias("recovered"),
        )
    )
    return recoveries.join(products, "product_id").select(
        "product_type",
        quarter_label("quarter").alias("year_quarter"),
        "outcome",
        "loan_count",
        amount_of("exposure").alias("npa_exposure"),
        amount_of("recovered").alias("recovered_amount"),
        share("recovered", "exposure").alias("recovered_pct"),
        round_weighted_sum(
            ("exposure", 1 - Decimal(str(loss_rate))), ("recovered", -1)
        ).alias("shortfall"),
    )
