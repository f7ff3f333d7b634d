"""Loan default analyses: vintage curves, survival by product, monthly NPA flows and early-warning backtests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    min_by,
    product,
    struct,
    when,
)

from loanlens.functions.ageing import (
    in_bucket,
    is_delinquent,
    is_npa,
    is_written_off,
    urgency_tier,
)
from loanlens.functions.money import (
    amount_of,
    to_cents,
    exact_sum,
    pooled,
    cents_remainder,
)
from loanlens.functions.periods import adjacent_period_value, month_label, month_number
from loanlens.functions.ratios import percent
from loanlens.operators.frames import fill_gaps
from loanlens.operators.history.observations import (
    bucketed_observations,
    loan_timeline_window,
    deduplicate_reports,
)
from loanlens.policy import CURRENT, SMA2


def vintage_curves(history: DataFrame) -> DataFrame:
    """Compute the cumulative share of loans ever non-performing, by disbursement month and months on book."""
    loan_window = loan_timeline_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    loan_age = col("months_on_book")
    reports = (
        deduplicate_reports(history)
        .withColumn(
            "cohort", month_number(F.min("disbursement_date").over(loan_window))
        )
        .filter(col("cohort").isNotNull())
        .withColumn("months_on_book", col("month") - col("cohort"))
        .withColumns(
            {
                "first_report": loan_age == F.min(loan_age).over(loan_window),
                "first_npa": loan_age
                == F.min(when(is_npa() & (loan_age >= 0), loan_age)).over(loan_window),
            }
        )
    )
    cohort_counts = reports.groupBy("cohort", loan_age).agg(
        count("*").alias("observed_loans"),
        count_if(is_delinquent()).alias("delinquent_loans"),
        count_if("first_report").alias("new_loans"),
        count_if("first_npa").alias("new_npa_loans"),
    )
    cohort_window = Window.partitionBy("cohort")
    curves = cohort_counts.select(
        month_label("cohort").alias("cohort"),
        loan_age,
        F.sum("new_loans").over(cohort_window).alias("cohort_loans"),
        "observed_loans",
        "delinquent_loans",
        F.sum("new_npa_loans")
        .over(cohort_window.orderBy(loan_age))
        .alias("ever_npa_loans"),
    )
    return curves.filter(loan_age >= 0).withColumn(
        "ever_npa_pct", percent("ever_npa_loans", "cohort_loans")
    )


def time_to_npa_survival(history: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate each product's Kaplan-Meier survival curve for months from a loan's first observation to first NPA."""
    loans = (
        bucketed_observations(history)
        .groupBy("loan_id")
        .agg(
            min_by("product_id", "month").alias("product_id"),
            (
                coalesce(F.min(when(is_npa(), col("month"))), F.max("month"))
                - F.min("month")
            ).alias("month_no"),
            bool_or(is_npa()).alias("defaulted"),
        )
    )
    event_counts = loans.groupBy("product_id", "month_no").agg(
        count_if("defaulted").alias("npa_events"),
        count_if(~col("defaulted")).alias("censored"),
    )
    product_window = Window.partitionBy("product_id").orderBy("month_no")
    at_risk_window = product_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        fill_gaps(event_counts, "month_no", within=["product_id"], start=0)
        .withColumn(
            "at_risk", F.sum(col("npa_events") + col("censored")).over(at_risk_window)
        )
        .withColumn(
            "survival",
            product(1 - col("npa_events") / col("at_risk")).over(product_window),
        )
        .join(products, "product_id")
        .select(
            "product_type", "month_no", "at_risk", "npa_events", "censored", "survival"
        )
    )


def npa_flow_statement(history: DataFrame) -> DataFrame:
    """Compute the monthly NPA roll-forward: opening stock, additions, upgrades, write-offs and closing stock.

    A loan stays in the NPA stock until a later report removes it. Each report is converted to a delta and the stock is
    the running sum of the monthly deltas, which avoids forward-filling loans over months with no report.
    """
    loan_window = loan_timeline_window()
    is_active_npa = is_npa() & ~col("written_off")
    npa_exposure = when(is_active_npa, col("loan_amount"))
    reports = bucketed_observations(
        history.withColumn("written_off", is_written_off())
    ).select(
        "month",
        "written_off",
        (
            is_active_npa.cast("int")
            - lag(is_active_npa.cast("int"), default=0).over(loan_window)
        ).alias("change"),
        npa_exposure.alias("held"),
        lag(npa_exposure).over(loan_window).alias("held_before"),
    )
    exited_npa = col("change") < 0
    flows = reports.groupBy("month").agg(
        count_if(col("change") > 0).alias("added_loans"),
        count_if(exited_npa & ~col("written_off")).alias("upgraded_loans"),
        count_if(exited_npa & col("written_off")).alias("written_off_loans"),
        F.sum("change").alias("change"),
        exact_sum(to_cents("held") - to_cents("held_before")).alias("cents"),
        F.sum(cents_remainder("held") - cents_remainder("held_before")).alias("rest"),
    )
    cumulative_window = Window.orderBy("month")
    closing_loans = F.sum("change").over(cumulative_window)
    return fill_gaps(flows, "month").select(
        month_label("month").alias("year_month"),
        (closing_loans - col("change")).alias("opening_loans"),
        "added_loans",
        "upgraded_loans",
        "written_off_loans",
        closing_loans.alias("closing_loans"),
        amount_of(pooled(struct("cents", "rest"), over=cumulative_window)).alias(
            "closing_exposure"
        ),
    )


def early_warning_backtest(history: DataFrame) -> DataFrame:
    """Backtest SMA-2 early warnings against the next month's outcomes, by month and urgency tier."""
    warnings = (
        deduplicate_reports(history)
        .withColumn(
            "next_dpd", adjacent_period_value("dpd", "month", loan_timeline_window(), 1)
        )
        .filter(in_bucket(SMA2))
    )
    outcome_count = count_if(col("next_dpd") >= 0)
    npa_count = count_if(is_npa("next_dpd"))
    return warnings.groupBy(
        month_label("month").alias("year_month"), urgency_tier().alias("urgency_tier")
    ).agg(
        count("*").alias("warnings"),
        npa_count.alias("became_npa"),
        count_if(is_delinquent("next_dpd") & ~is_npa("next_dpd")).alias(
            "still_overdue"
        ),
        count_if(in_bucket(CURRENT, "next_dpd")).alias("became_current"),
        (count("*") - outcome_count).alias("no_outcome"),
        percent(npa_count, outcome_count).alias("npa_hit_pct"),
    )
