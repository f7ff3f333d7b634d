"""Loan-level monthly timelines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    try_element_at,
    when,
)

from loanlens.functions.ageing import (
    bucket_label,
    bucket_rank,
    is_delinquent,
    is_npa,
    is_written_off,
)
from loanlens.functions.columns import holds, record
from loanlens.functions.money import amount_of, subtract_totals, sum_money
from loanlens.functions.periods import month_label
from loanlens.operators.history.observations import (
    bucketed_observations,
    deduplicate_hot_loans,
    loan_timeline_window,
    deduplicate_reports,
    with_month,
)
from loanlens.operators.joins import lookup_join
from loanlens.operators.skew import sample_rows
from loanlens.policy import CURRENT, SMA2, WRITTEN_OFF
from loanlens.storage import materialize


def month_end_positions(history: DataFrame) -> DataFrame:
    """Return each loan's position for every month from its first report to its last, forward-filling gaps."""
    months_covered = coalesce(
        lead("month").over(loan_timeline_window()) - col("month"), lit(1)
    )
    return (
        bucketed_observations(history)
        .withColumn("months_covered", months_covered)
        .withColumn(
            "months_stale", explode(sequence(lit(0), col("months_covered") - 1))
        )
        .select(
            "loan_id",
            month_label(col("month") + col("months_stale")).alias("year_month"),
            "dpd",
            bucket_label(bucket_rank()).alias("dpd_bucket"),
            "loan_amount",
            "loan_status",
            "branch_id",
            "months_stale",
        )
    )


def loan_arrears_ledger(history: DataFrame) -> DataFrame:
    """Compute each loan's running balances, rolling 6-month underpayment count and rolling 12-month maximum DPD."""
    loan_window = loan_timeline_window()
    cumulative_window = loan_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    billed, paid = (coalesce(name, lit(0.0)) for name in ("emi_amount", "amount_paid"))
    ledger = deduplicate_reports(history).withColumns(
        {
            "billed": sum_money("emi_amount", over=cumulative_window),
            "paid": sum_money("amount_paid", over=cumulative_window),
            "short_months_6": count_if(paid < billed)
            .over(loan_window.rangeBetween(-5, 0))
            .cast("int"),
            "max_dpd_12": F.max("dpd").over(loan_window.rangeBetween(-11, 0)),
        }
    )
    return ledger.select(
        "loan_id",
        month_label("month").alias("year_month"),
        amount_of("billed").alias("billed_to_date"),
        amount_of("paid").alias("paid_to_date"),
        amount_of(subtract_totals("billed", "paid")).alias("arrears"),
        "short_months_6",
        "max_dpd_12",
    )


def delinquency_spells(history: DataFrame) -> DataFrame:
    """Group each loan's consecutive delinquent reports into spells. Zero DPD ends a spell; a missing month does not."""
    loan_window = loan_timeline_window()
    flagged = bucketed_observations(
        history.withColumn("written_off", is_written_off())
    ).withColumns(
        {
            "starts_spell": ~holds(is_delinquent(lag("dpd").over(loan_window))),
            "cured_next": lead("dpd").over(loan_window) == 0,
        }
    )
    outcome = when(bool_or("cured_next"), "Cured").when(
        max_by("written_off", "month"), WRITTEN_OFF
    )
    return (
        flagged.filter(is_delinquent())
        .withColumn("spell_no", count_if("starts_spell").over(loan_window).cast("int"))
        .groupBy("loan_id", "spell_no")
        .agg(
            month_label(F.min("month")).alias("start_month"),
            month_label(F.max("month")).alias("end_month"),
            count("*").alias("months_observed"),
            F.max("dpd").alias("peak_dpd"),
            amount_of(sum_money("amount_paid")).alias("paid_in_spell"),
            outcome.otherwise("Open").alias("outcome"),
        )
    )


def _defaults_by_borrower(observations: DataFrame) -> DataFrame:
    """Aggregate non-performing loans to one row per borrower, with a ``defaults`` map from month to NPA totals."""
    aggregations = {
        "customer_npa_loans": count("*"),
        "customer_npa_exposure": amount_of(sum_money("loan_amount")),
        "worst_loan_id": F.min(struct(-col("dpd"), "loan_id"))["loan_id"],
    }
    return (
        observations.filter(is_npa())
        .groupBy("customer_id", "month")
        .agg(record(**aggregations).alias("totals"))
        .groupBy("customer_id")
        .agg(
            map_from_entries(collect_list(struct("month", "totals"))).alias("defaults")
        )
    )


def cross_default_watch(history: DataFrame) -> DataFrame:
    """Return performing loans whose borrower has a non-performing loan in the same month.

    Non-performing loans are pre-aggregated per borrower to avoid a many-to-many join. Using the borrower as the only
    join key keeps a loan's monthly rows adjacent in the shuffle, so their repeated ids and amounts compress well.
    """
    sample = materialize(
        sample_rows(history.select("loan_id", "customer_id")), "sample"
    )
    deduplicated = deduplicate_reports(
        deduplicate_hot_loans(with_month(history), sample), merged=True
    )
    valid_reports = deduplicated.filter(col("dpd") >= CURRENT.first_day).dropna(
        subset=["customer_id", "month"]
    )
    # Materialize so that the two sides of the join do not each fetch and sort the full history.
    observations = materialize(
        valid_reports.select("loan_id", "month", "customer_id", "dpd", "loan_amount"),
        "observed",
    )
    performing = observations.filter(col("dpd") <= SMA2.last_day)
    # Match the parallelism of the history sort. Spark would size partitions by compressed bytes, giving each more rows.
    num_tasks = len(observations.inputFiles())
    return (
        lookup_join(
            performing,
            _defaults_by_borrower(observations),
            "customer_id",
            origin=history,
            sample=sample,
            tasks=num_tasks,
        )
        .withColumn("totals", try_element_at("defaults", "month"))
        .filter(isnotnull("totals"))
        .select(
            "loan_id",
            month_label("month").alias("year_month"),
            "customer_id",
            "dpd",
            "loan_amount",
            "totals.*",
        )
    )
