"""Record-level monitoring jobs for the servicing feed. Redelivered records are deduplicated by ``record_id``.

The customer and branch tables are reloaded for every batch, so a running job picks up changes to them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnotnull, isnull, lit

from loanlens.functions.ageing import in_bucket
from loanlens.functions.columns import any_of
from loanlens.functions.periods import utc_day
from loanlens.operators.enrich import with_npa_urgency, with_potential_loss
from loanlens.operators.history.observations import with_month
from loanlens.operators.intake.rules import violates_any, dpd_rules, status_rules
from loanlens.operators.joins import lookup_join
from loanlens.policy import DAYS_TO_REPORT, SMA2
from loanlens.sources.tables import read_table
from loanlens.streaming.job import StreamJob, read_feed
from loanlens.streaming.state import BatchLog, RunningTotals

# Duplicates also share a due month, so including it in the key lets lookups scan less of the log.
RECORD_KEY = ["record_id", "month"]


class NpaAlerts(StreamJob):
    """Emits one alert per record that reports a loan in SMA-2, the last performing bucket."""

    NAME = "npa_alerts"

    def __init__(self, spark: SparkSession, data_dir: str, folder: str | None = None):
        super().__init__(spark, folder)
        self.data_dir = data_dir
        schema = (
            "record_id bigint, loan_id string, recorded_at timestamp, customer_name string, branch_name string, "
            "agent_id string, dpd int, days_to_npa int, urgency_tier string, potential_loss_if_npa double, month int"
        )
        self.log = BatchLog(spark, f"{self.folder}/alerts", schema)

    def select(self, stream_df: DataFrame) -> DataFrame:
        return with_month(stream_df.filter(in_bucket(SMA2))).select(
            "record_id",
            "loan_id",
            "recorded_at",
            "customer_id",
            "branch_id",
            "agent_id",
            "dpd",
            "loan_amount",
            "month",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = batch_df.distinct()
        existing_df = self.log.earlier_matches(batch_df, batch_id, RECORD_KEY)
        if existing_df is not None:
            records_df = records_df.join(existing_df, RECORD_KEY, "left_anti")
        customers_df = read_table(self.spark, self.data_dir, "borrowers").select(
            "customer_id", "customer_name"
        )
        enriched_df = lookup_join(
            records_df, customers_df, "customer_id", "left", origin=batch_df
        )
        enriched_df = lookup_join(
            enriched_df,
            read_table(self.spark, self.data_dir, "branches"),
            "branch_id",
            "left",
            origin=batch_df,
        )
        self.log.append(with_potential_loss(with_npa_urgency(enriched_df)), batch_id)

    def result(self) -> DataFrame:
        return self.log.rows().drop("month")


class FeedMonitor(StreamJob):
    """Counts delivered rows, distinct records, and late or invalid records per UTC delivery date."""

    NAME = "feed_monitor"
    FINDINGS = (
        "late_records",
        "missing_values",
        "bad_dpd",
        "bad_status",
        "unknown_branch",
    )
    COUNTS = ("delivered_rows", "distinct_records", *FINDINGS)

    def __init__(self, spark: SparkSession, data_dir: str, folder: str | None = None):
        super().__init__(spark, folder)
        self.data_dir = data_dir
        flags_ddl = ", ".join(f"{name} boolean" for name in self.FINDINGS)
        schema = f"record_id bigint, month int, recorded_day date, deliveries bigint, is_new boolean, {flags_ddl}"
        self.log = BatchLog(spark, f"{self.folder}/records", schema)
        self.totals = RunningTotals(
            spark, f"{self.folder}/days", "recorded_day date", self.COUNTS
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        day = utc_day("recorded_at")
        return with_month(stream_df).select(
            "record_id",
            "month",
            "branch_id",
            day.alias("recorded_day"),
            (datediff(day, "due_date") > DAYS_TO_REPORT).alias("late_records"),
            any_of(
                map(isnull, ("loan_amount", "emi_amount", "amount_paid", "dpd"))
            ).alias("missing_values"),
            violates_any(dpd_rules()).alias("bad_dpd"),
            violates_any(status_rules()).alias("bad_status"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = (
            lookup_join(
                batch_df,
                read_table(self.spark, self.data_dir, "branches"),
                "branch_id",
                "left",
            )
            .withColumn("unknown_branch", isnotnull("branch_id") & isnull("region"))
            .select(*RECORD_KEY, "recorded_day", *self.FINDINGS)
        )
        records_df = flagged_df.groupBy(*flagged_df.columns).agg(
            count("*").alias("deliveries"), lit(True).alias("is_new")
        )
        existing_df = self.log.earlier_matches(batch_df, batch_id, RECORD_KEY)
        if existing_df is not None:
            seen_df = existing_df.filter("is_new").select(
                *RECORD_KEY, lit(True).alias("seen")
            )
            records_df = records_df.join(seen_df, RECORD_KEY, "left").withColumn(
                "is_new", isnull("seen")
            )
        daily_counts_df = (
            self.log.append(records_df, batch_id)
            .groupBy("recorded_day")
            .agg(
                F.sum("deliveries").alias("delivered_rows"),
                count_if("is_new").alias("distinct_records"),
                *(
                    count_if(col("is_new") & col(name)).alias(name)
                    for name in self.FINDINGS
                ),
            )
        )
        self.totals.add(daily_counts_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.rows().select(
            "recorded_day", *(col(name).cast("long") for name in self.COUNTS)
        )


def stream_npa_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert with customer and branch details for each new report of a loan one bucket from non-performing."""
    return NpaAlerts(spark, data_dir, out_dir).catch_up(
        read_feed(spark, data_dir, "loan_history")
    )


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the daily counts of duplicate, late and invalid records from the feed."""
    return FeedMonitor(spark, data_dir, out_dir).catch_up(
        read_feed(spark, data_dir, "loan_history")
    )
