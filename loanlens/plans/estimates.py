"""Approximate aggregation jobs that accept a small, bounded error to greatly reduce shuffling."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import estimates
from loanlens.sources.tables import read_star, read_table


def approx_overdue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of DPD and loan amount for delinquent loans, by region and product."""
    return estimates.approx_overdue_percentiles(read_star(spark, data_dir))


def approx_delinquent_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of delinquent borrowers by region and month, with totals across both."""
    history = read_table(spark, data_dir, "loan_history")
    return estimates.approx_delinquent_borrowers(
        history, read_table(spark, data_dir, "branches")
    )


def approx_heavy_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: borrowers that account for a large share of all overdue records."""
    return estimates.approx_heavy_borrowers(read_table(spark, data_dir, "loan_history"))
