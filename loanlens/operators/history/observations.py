"""Deduplicate the raw servicing feed to one valid report per loan and month."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, equal_null, lead, xxhash64

from loanlens.functions.periods import month_number
from loanlens.operators.frames import latest_per_key
from loanlens.operators.skew import find_hot_keys

OBSERVATION_KEY = ("loan_id", "month")


def with_month(history: DataFrame) -> DataFrame:
    """Add ``month``, the sequential month index of the due date."""
    return history.withColumn("month", month_number("due_date"))


def loan_timeline_window() -> WindowSpec:
    """Return a per-loan window ordered by month. The id's hash comes first because it sorts much faster than the id."""
    return Window.partitionBy("loan_hash", "loan_id").orderBy("month")


def repartition_by_loan(
    reports: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by loan for ``loan_timeline_window``. Later per-loan windows and aggregations reuse this shuffle."""
    repartitioned = (
        reports.repartition(num_partitions, "loan_id")
        if num_partitions
        else reports.repartition("loan_id")
    )
    return repartitioned.withColumn("loan_hash", xxhash64("loan_id"))


def deduplicate_hot_loans(
    reports: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Deduplicate hot loan ids to one report per month using map-side aggregation. Other loans are unchanged."""
    loan_hash = xxhash64("loan_id")
    hot_keys = find_hot_keys(reports, loan_hash, sample)
    if hot_keys is None:
        return reports
    hot, non_hot = (
        reports.join(hot_keys, loan_hash == col("_hot_hash"), how)
        for how in ("left_semi", "left_anti")
    )
    return non_hot.unionByName(latest_per_key(hot, OBSERVATION_KEY, "record_id"))


def deduplicate_reports(history: DataFrame, merged: bool = False) -> DataFrame:
    """Keep the report with the highest ``record_id`` per loan and ``month``, which supersedes all others.

    This step and subsequent loan timeline windows share one shuffle and one sort. A ``merged`` history has at most a
    few reports per loan and month, so hot key detection is skipped.
    """
    next_month = lead("month").over(
        loan_timeline_window().orderBy("month", "record_id")
    )
    df = with_month(history)
    reports = repartition_by_loan(
        df if merged else deduplicate_hot_loans(df)
    ).withColumn("_next_month", next_month)
    return reports.filter(~equal_null("_next_month", "month")).drop("_next_month")


def bucketed_observations(history: DataFrame) -> DataFrame:
    """Return the deduplicated reports that fall in a DPD bucket (``dpd >= 0``)."""
    return deduplicate_reports(history).filter(col("dpd") >= 0)
