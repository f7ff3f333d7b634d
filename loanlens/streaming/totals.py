"""Incremental aggregates over the servicing feed. Each micro-batch applies deltas to the stored totals.

Sums are stored in integer cents. Any remainder is part of the grouping key and is counted rather than summed, so that
a correction can retract the original amount exactly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, sequence, when

from loanlens.functions.ageing import is_delinquent, is_npa
from loanlens.functions.money import (
    amount_of,
    to_cents,
    exact_sum,
    pooled,
    cents_remainder,
    share,
    sum_money,
    total_from_parts,
)
from loanlens.functions.periods import month_label, utc_day
from loanlens.functions.ratios import percent
from loanlens.operators.history.observations import with_month
from loanlens.sources.tables import read_table
from loanlens.streaming.job import StreamJob, read_feed
from loanlens.streaming.state import ObservationLog, RunningTotals

PERIOD_DAYS = 7


def _weighted_sum(int_col: Column) -> Column:
    return exact_sum(int_col.cast("long") * col("weight"))


def _sum_amounts(cents_col: str, remainder_col: str, reports: str) -> Column:
    """Aggregate stored rows into a total, adding each row's cents and its remainder times its report count."""
    return pooled(total_from_parts(col(cents_col), col(remainder_col) * col(reports)))


class MonthlyDelinquency(StreamJob):
    """Delinquency and portfolio at risk per due month."""

    NAME = "monthly_delinquency"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.sums = {
            "total_loans": F.sum("weight"),
            "delinquent_loans": _weighted_sum(is_delinquent()),
            "npa_loans": _weighted_sum(is_npa()),
            "exposure_cents": _weighted_sum(to_cents("loan_amount")),
            "delinquent_cents": _weighted_sum(
                when(is_delinquent(), to_cents("loan_amount"))
            ),
        }
        self.log = ObservationLog(
            spark, f"{self.folder}/observations", "loan_amount double, dpd int"
        )
        self.totals = RunningTotals(
            spark, f"{self.folder}/months", "month int, rest double", list(self.sums)
        )

    def select(self, feed: DataFrame) -> DataFrame:
        return with_month(feed).select(
            "loan_id", "month", "record_id", "loan_amount", "dpd"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        grouped_changes = self.log.record(batch, batch_id).groupBy(
            "month", cents_remainder("loan_amount").alias("rest")
        )
        self.totals.add(
            grouped_changes.agg(
                *(expr.alias(name) for name, expr in self.sums.items())
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        count_cols = ("total_loans", "delinquent_loans", "npa_loans")
        monthly_totals = (
            self.totals.rows()
            .groupBy("month")
            .agg(
                *(F.sum(name).cast("long").alias(name) for name in count_cols),
                _sum_amounts("exposure_cents", "rest", "total_loans").alias("exposure"),
                _sum_amounts("delinquent_cents", "rest", "delinquent_loans").alias(
                    "at_risk"
                ),
            )
        )
        return monthly_totals.select(
            month_label("month").alias("year_month"),
            *count_cols,
            amount_of("exposure").alias("total_exposure"),
            percent("delinquent_loans", "total_loans").alias("delinquency_rate_pct"),
            share("at_risk", "exposure").alias("par_pct"),
        )


class BranchCollections(StreamJob):
    """Rolling seven-day collections per branch, by UTC report date."""

    NAME = "branch_collections"

    def __init__(self, spark: SparkSession, data_dir: str, folder: str | None = None):
        super().__init__(spark, folder)
        self.data_dir = data_dir
        self.sums = {
            "reports": F.sum("weight"),
            "billed_cents": _weighted_sum(to_cents("emi_amount")),
            "paid_cents": _weighted_sum(to_cents("amount_paid")),
        }
        value_schema = (
            "branch_id string, day date, emi_amount double, amount_paid double"
        )
        self.log = ObservationLog(spark, f"{self.folder}/observations", value_schema)
        key_schema = (
            "branch_id string, last_day date, billed_rest double, paid_rest double"
        )
        self.totals = RunningTotals(
            spark, f"{self.folder}/periods", key_schema, list(self.sums)
        )

    def select(self, feed: DataFrame) -> DataFrame:
        day = utc_day("recorded_at").alias("day")
        return with_month(feed).select(
            "loan_id",
            "month",
            "record_id",
            "branch_id",
            day,
            "emi_amount",
            "amount_paid",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        remainders = cents_remainder("emi_amount").alias(
            "billed_rest"
        ), cents_remainder("amount_paid").alias("paid_rest")
        grouped_changes = self.log.record(batch, batch_id).groupBy(
            "branch_id", "day", *remainders
        )
        daily_deltas = grouped_changes.agg(
            *(expr.alias(name) for name, expr in self.sums.items())
        )
        # Aggregate by day before exploding into rolling windows to avoid duplicating each report seven times.
        window_end_dates = sequence("day", date_add("day", PERIOD_DAYS - 1))
        self.totals.add(
            daily_deltas.withColumn("last_day", explode(window_end_dates)), batch_id
        )

    def result(self) -> DataFrame:
        # State includes branches missing from the branches table, so totals stay correct when that table changes.
        branches = read_table(self.spark, self.data_dir, "branches")
        matched_totals = self.totals.rows().join(branches, "branch_id", "left_semi")
        window_totals = matched_totals.groupBy("branch_id", "last_day").agg(
            F.sum("reports").cast("long").alias("reports"),
            _sum_amounts("billed_cents", "billed_rest", "reports").alias("billed"),
            _sum_amounts("paid_cents", "paid_rest", "reports").alias("paid"),
        )
        return window_totals.select(
            "branch_id",
            "last_day",
            "reports",
            amount_of("billed").alias("emi_due"),
            amount_of("paid").alias("collected"),
            share("paid", "billed").alias("collection_rate_pct"),
        )


def stream_monthly_delinquency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update monthly delinquency and portfolio at risk from the feed, retracting superseded reports."""
    return MonthlyDelinquency(spark, out_dir).catch_up(
        read_feed(spark, data_dir, "loan_history")
    )


def stream_branch_collections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each branch's rolling seven-day collections from the feed, retracting superseded reports."""
    return BranchCollections(spark, data_dir, out_dir).catch_up(
        read_feed(spark, data_dir, "loan_history")
    )
