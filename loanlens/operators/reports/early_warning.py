"""Early-warning reports on loans about to become non-performing (bucket SMA-2) and their potential losses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, when

from loanlens.functions.ageing import days_to_npa, in_bucket, is_delinquent, is_npa
from loanlens.functions.money import amount_of, pooled, round_total
from loanlens.functions.ratios import percent, ratio
from loanlens.operators.enrich import with_npa_urgency, with_potential_loss
from loanlens.operators.star import Star, roll_up
from loanlens.policy import LOSS_RATE, SMA2

STRESS_DAYS = (0, 30, 60, 90)


def npa_early_warning(star: Star, loss_rate: float = LOSS_RATE) -> DataFrame:
    """Return the SMA-2 loans with a matching customer, product and branch, most urgent first."""
    loans = star.with_dimensions(star.fact.filter(in_bucket(SMA2)))
    return (
        with_potential_loss(with_npa_urgency(loans), loss_rate)
        .select(
            "loan_id",
            "customer_name",
            "city",
            "product_type",
            "risk_category",
            "branch_name",
            "region",
            "agent_name",
            F.round("loan_amount").alias("loan_amount"),
            F.round("emi_amount").alias("emi_amount"),
            "dpd",
            "days_to_npa",
            "urgency_tier",
            "potential_loss_if_npa",
            "loan_status",
        )
        .orderBy("days_to_npa", "loan_id")
    )


def _sma2_totals(
    star: Star, join_key: str, dimension: DataFrame, by: Sequence[str], loss_rate: float
) -> DataFrame:
    key_totals = star.totals(
        [join_key],
        ["loans", "critical_loans", "exposure_total", "dpd_sum", "min_dpd", "max_dpd"],
        SMA2,
    )
    totals = roll_up(key_totals.join(dimension, join_key), *by).withColumns(
        {
            "sma2_loan_count": col("loans"),
            "sma2_exposure": round_total("exposure_total"),
            "avg_dpd": ratio("dpd_sum", "loans", 1),
            "critical_count": col("critical_loans"),
            "potential_loss_exposure": round_total("exposure_total", loss_rate),
        }
    )
    return totals.orderBy(desc("sma2_exposure"), *by)


def sma2_by_branch(star: Star, loss_rate: float = LOSS_RATE) -> DataFrame:
    """Return SMA-2 exposure and potential loss per branch name, largest exposure first."""
    by = ["branch_name", "region"]
    return _sma2_totals(star, "branch_id", star.branches, by, loss_rate).select(
        *by,
        "sma2_loan_count",
        "sma2_exposure",
        "avg_dpd",
        days_to_npa("max_dpd").alias("min_days_to_npa"),
        days_to_npa("min_dpd").alias("max_days_to_npa"),
        "critical_count",
        "potential_loss_exposure",
    )


def sma2_by_product(star: Star, loss_rate: float = LOSS_RATE) -> DataFrame:
    """Return SMA-2 exposure and potential loss per product, largest exposure first."""
    by = ["product_type", "risk_category"]
    days_to_npa_sum = col("loans") * SMA2.last_day - col("dpd_sum")
    return _sma2_totals(star, "product_id", star.products, by, loss_rate).select(
        *by,
        "sma2_loan_count",
        "sma2_exposure",
        "avg_dpd",
        ratio(days_to_npa_sum, "loans", 1).alias("avg_days_to_npa"),
        "critical_count",
        "potential_loss_exposure",
    )


def dpd_stress_scenarios(
    star: Star, extra_days: Sequence[int] = STRESS_DAYS, loss_rate: float = LOSS_RATE
) -> DataFrame:
    """Project non-performing loans per region if overdue loans stay unpaid for each value of ``extra_days``.

    Scenarios are applied after aggregating by dpd, so adding scenarios does not increase the work per loan.
    """
    scenarios = (
        star.totals(["branch_id", "dpd"], ["loans", "exposure_total"])
        .join(star.branches, "branch_id")
        .withColumn("extra_days", explode(lit(list(extra_days))))
    )
    stressed_dpd = col("dpd").cast("long") + when(
        is_delinquent(), col("extra_days")
    ).otherwise(0)
    npa_loans = F.sum(when(is_npa(stressed_dpd), col("loans")).otherwise(0))
    return (
        scenarios.groupBy("region", "extra_days")
        .agg(
            npa_loans.alias("npa_loans"),
            percent(npa_loans, F.sum("loans")).alias("npa_rate_pct"),
            amount_of(pooled("exposure_total", is_npa(stressed_dpd))).alias(
                "npa_value"
            ),
            amount_of(pooled("exposure_total", in_bucket(SMA2, stressed_dpd))).alias(
                "sma2_exposure"
            ),
            round_total(
                pooled("exposure_total", is_npa(stressed_dpd) & ~is_npa()), loss_rate
            ).alias("added_loss"),
        )
        .orderBy("region", "extra_days")
    )
