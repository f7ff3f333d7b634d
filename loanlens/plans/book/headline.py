"""Headline KPI jobs. Single-KPI jobs cover every loan and can be grouped ``by`` any loan book columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.reports import kpis
from loanlens.sources.tables import read_star, read_table
from loanlens.storage import new_scratch_path, write_table


def refresh_dashboard_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``measures`` table with all eight KPIs, overall and for every branch and product slice."""
    path = f"{out_dir or new_scratch_path(spark, 'dashboard')}/measures"
    return write_table(kpis.dashboard_kpis(read_star(spark, data_dir)), path)


def kpis_by_borrower_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk KPIs by borrower city, gender and age band."""
    return kpis.kpis_by_borrower_segment(read_star(spark, data_dir))


def portfolio_at_risk(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the percentage of the loan book's exposure that is delinquent."""
    return kpis.portfolio_at_risk(read_table(spark, data_dir, "loan_book"), by)


def npa_rate(spark: SparkSession, data_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the percentage of loans in the book that are non-performing."""
    return kpis.npa_rate(read_table(spark, data_dir, "loan_book"), by)


def npa_value(spark: SparkSession, data_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the loan book's exposure on non-performing loans."""
    return kpis.npa_value(read_table(spark, data_dir, "loan_book"), by)


def collection_rate(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the loan book's payments as a percentage of the instalments billed."""
    return kpis.collection_rate(read_table(spark, data_dir, "loan_book"), by)


def recovery_rate(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the loan book's payments as a percentage of its delinquent exposure."""
    return kpis.recovery_rate(read_table(spark, data_dir, "loan_book"), by)


def delinquency_rate(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the percentage of loans in the book that have an overdue payment."""
    return kpis.delinquency_rate(read_table(spark, data_dir, "loan_book"), by)


def sma2_exposure(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the loan book's exposure in SMA-2, the last bucket before non-performing."""
    return kpis.sma2_exposure(read_table(spark, data_dir, "loan_book"), by)


def avg_delinquent_dpd(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the mean days past due of delinquent loans in the book."""
    return kpis.avg_delinquent_dpd(read_table(spark, data_dir, "loan_book"), by)
