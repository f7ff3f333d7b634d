"""Analyses of ``loan_history``, deduplicated to the latest record per loan and month."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.history import (
    defaults,
    losses,
    performance,
    reconciliation,
    roll_rates,
    timelines,
)
from loanlens.sources.tables import read_star, read_table


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_history")


def roll_rate_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's DPD bucket transition since its previous observation."""
    return roll_rates.roll_rate_movements(
        roll_rates.get_movements(_read_history(spark, data_dir))
    )


def roll_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise by month the loans and exposure that cured, rolled, were unchanged or became non-performing."""
    return roll_rates.roll_rate_summary(
        roll_rates.get_movements(_read_history(spark, data_dir))
    )


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DPD bucket transition matrix as percentages, pooled across all months."""
    return roll_rates.roll_rate_matrix(
        roll_rates.get_movements(_read_history(spark, data_dir))
    )


def roll_rates_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's month-on-month roll rates, by loan count and by exposure."""
    return roll_rates.roll_rates_by_product(
        _read_history(spark, data_dir), read_table(spark, data_dir, "loan_products")
    )


def project_bucket_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the bucket distribution of each product's open loans over twelve months at its observed roll rates."""
    return roll_rates.project_bucket_mix(
        _read_history(spark, data_dir), read_table(spark, data_dir, "loan_products")
    )


def npa_before_cure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a loan becomes non-performing before it cures, by branch and overdue bucket."""
    return roll_rates.npa_before_cure_probability(
        _read_history(spark, data_dir), read_table(spark, data_dir, "branches")
    )


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the NPA rates of disbursement cohorts by loan age."""
    return defaults.vintage_curves(_read_history(spark, data_dir))


def time_to_npa_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly time-to-NPA survival curve, treating loans that exit early as censored."""
    return defaults.time_to_npa_survival(
        _read_history(spark, data_dir), read_table(spark, data_dir, "loan_products")
    )


def npa_flow_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly change in NPA stock into additions, upgrades and write-offs."""
    return defaults.npa_flow_statement(_read_history(spark, data_dir))


def early_warning_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the early-warning tiers against the flagged loans' outcomes one month later."""
    return defaults.early_warning_backtest(_read_history(spark, data_dir))


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's contiguous periods of delinquency, with their peak severity and outcome."""
    return timelines.delinquency_spells(_read_history(spark, data_dir))


def month_end_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's month-end positions, forward-filling missing months."""
    return timelines.month_end_positions(_read_history(spark, data_dir))


def loan_arrears_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's running totals of instalments billed and paid, with its recent payment history."""
    return timelines.loan_arrears_ledger(_read_history(spark, data_dir))


def cross_default_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performing loans whose borrower has another loan that is non-performing in the same month."""
    return timelines.cross_default_watch(_read_history(spark, data_dir))


def branch_rank_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's collection efficiency and rank by month."""
    return performance.branch_rank_trend(
        _read_history(spark, data_dir), read_table(spark, data_dir, "branches")
    )


def agent_quartile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track agents' recovery quartiles by quarter to distinguish persistent from one-off underperformance."""
    return performance.agent_quartile_migration(_read_history(spark, data_dir))


def delinquency_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's first reported delinquency rate with the rate after late-arriving and corrected records."""
    return performance.delinquency_restatement(_read_history(spark, data_dir))


def expected_loss_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the potential loss on open loans, weighted by each bucket's one-year NPA probability."""
    return losses.expected_loss_by_bucket(
        read_star(spark, data_dir), _read_history(spark, data_dir)
    )


def recovery_after_npa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual post-NPA recoveries with the recovery assumed in potential loss estimates."""
    return losses.recovery_after_npa(
        _read_history(spark, data_dir), read_table(spark, data_dir, "loan_products")
    )


def reconcile_book_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans whose state in the loan book differs from their latest feed record, with the values from both."""
    return reconciliation.reconcile_book_with_feed(
        read_table(spark, data_dir, "loan_book"), _read_history(spark, data_dir)
    )
