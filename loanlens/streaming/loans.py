"""Streaming tables keyed by loan, or by loan and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from loanlens.functions.ageing import bucket_label, bucket_rank, movement_type
from loanlens.functions.periods import month_label
from loanlens.operators.frames import aggregate_by_id, latest_per_key
from loanlens.operators.history.observations import (
    OBSERVATION_KEY,
    repartition_by_loan,
    deduplicate_hot_loans,
    loan_timeline_window,
    with_month,
)
from loanlens.operators.joins import estimate_size_bytes
from loanlens.operators.skew import compute_task_count
from loanlens.sources.versions import VersionStore, find_first_missing_index
from loanlens.storage import is_complete
from loanlens.streaming.job import StreamJob, read_feed
from loanlens.streaming.state import BatchLog


class LoanState(StreamJob):
    """Maintains the latest state of each loan as a merge-on-read table.

    Each batch writes only its own updates, and readers select the latest row per loan. Every ``batches_per_snapshot``
    batches the updates are compacted into a full snapshot, which bounds how much a reader has to merge. That setting
    must not change for an existing folder.
    """

    NAME = "loan_state"
    SCHEMA = (
        "loan_id string, month int, record_id bigint, branch_id string, agent_id string, loan_amount double, dpd int, "
        "loan_status string"
    )
    STANDING = (
        "month",
        "record_id",
        "branch_id",
        "agent_id",
        "loan_amount",
        "dpd",
        "loan_status",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        batches_per_snapshot: int = 16,
    ):
        super().__init__(spark, folder)
        self.batches_per_snapshot = batches_per_snapshot
        self.snapshots = VersionStore(spark, f"{self.folder}/snapshots")
        self.updates = VersionStore(spark, f"{self.folder}/updates")

    def _latest(self, state_df: DataFrame) -> DataFrame:
        latest_df = aggregate_by_id(
            state_df, ["loan_id"], F.max(struct(*self.STANDING)).alias("standing")
        )
        return latest_df.select("loan_id", "standing.*")

    def _is_applied(self, batch_id: int) -> bool:
        store = self.updates if batch_id % self.batches_per_snapshot else self.snapshots
        return is_complete(self.spark, store.folder(batch_id))

    def _stored(self, num_batches: int) -> tuple[DataFrame, bool]:
        """Return the last snapshot plus later updates as of ``num_batches`` batches, and whether such updates exist."""
        snapshot_ids = range(0, num_batches, self.batches_per_snapshot)[-1:]
        update_ids = range(max(snapshot_ids, default=0) + 1, num_batches)
        df = self.snapshots.read(snapshot_ids, self.SCHEMA).unionByName(
            self.updates.read(update_ids, self.SCHEMA)
        )
        return df, bool(update_ids)

    def select(self, stream_df: DataFrame) -> DataFrame:
        return with_month(stream_df).select("loan_id", *self.STANDING)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id % self.batches_per_snapshot:
            self.updates.write(self._latest(batch_df), batch_id)
        else:
            state_df, _ = self._stored(batch_id)
            self.snapshots.write(self._latest(state_df.unionByName(batch_df)), batch_id)

    def result(self) -> DataFrame:
        state_df, has_updates = self._stored(find_first_missing_index(self._is_applied))
        return (self._latest(state_df) if has_updates else state_df).select(
            "loan_id",
            month_label("month").alias("year_month"),
            "record_id",
            "branch_id",
            "agent_id",
            "loan_amount",
            "dpd",
            bucket_label(bucket_rank()).alias("dpd_bucket"),
            "loan_status",
        )


class MovementLog(BatchLog):
    """Log of bucket movement revisions, sorted by a hash of ``loan_id`` because a batch reads all months of a loan."""

    SLOTS = 1 << 16
    STORED_BYTES_PER_ROW = 8

    def __init__(self, spark: SparkSession, folder: str):
        schema = "loan_id string, month int, record_id bigint, rank int, prior_rank int, revision bigint, slot int"
        super().__init__(spark, folder, schema, sorted_by="slot")

    def with_slot(self, rows: DataFrame) -> DataFrame:
        """Add the hash slot of ``loan_id``, which is the log's sort key."""
        return rows.withColumn(
            "slot", pmod(xxhash64("loan_id"), lit(self.SLOTS)).cast("int")
        )

    def current(self, rows: DataFrame) -> DataFrame:
        # Keys are unique within a batch, so partial aggregation before the shuffle would not help.
        num_partitions = compute_task_count(
            rows.sparkSession, estimate_size_bytes(rows) / self.STORED_BYTES_PER_ROW
        )
        return latest_per_key(
            rows.repartition(num_partitions, *OBSERVATION_KEY),
            OBSERVATION_KEY,
            "revision",
        )


class BucketMovements(StreamJob):
    """Tracks each observation's movement from the loan's previous DPD bucket.

    Each batch recomputes the timelines of its loans and writes only new or changed rows. A late or corrected report
    therefore revises both its own month and the next. Readers select the latest revision of each row.
    """

    NAME = "bucket_movements"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.log = MovementLog(spark, f"{self.folder}/movements")

    def select(self, stream_df: DataFrame) -> DataFrame:
        return with_month(stream_df).select(
            "loan_id", "month", "record_id", bucket_rank().alias("rank")
        )

    def _timelines(self, reports: DataFrame) -> DataFrame:
        """Return the latest report per loan and month with its logged values, using one sort over balanced partitions.

        Revisions never lower a month's ``record_id``, so its last row is either a new report or the latest revision.
        """
        next_month = lead(struct("month")).over(
            loan_timeline_window().orderBy("month", "record_id", "revision")
        )
        partitioned_df = repartition_by_loan(
            reports.drop("slot"), compute_task_count(self.spark, reports.count())
        )
        flagged_df = partitioned_df.withColumn(
            "superseded", equal_null(next_month, struct("month"))
        )
        return flagged_df.filter(~col("superseded")).select(
            "loan_hash",
            *OBSERVATION_KEY,
            "record_id",
            when(isnotnull("record_id"), col("rank")).alias("rank"),
            when(isnotnull("revision"), col("record_id")).alias("stored_record_id"),
            col("prior_rank").alias("stored_prior_rank"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        reports_df = deduplicate_hot_loans(batch_df).to(self.log.schema)
        existing_df = self.log.earlier_matches(
            self.log.with_slot(batch_df), batch_id, ["loan_id"]
        )
        if existing_df is not None:
            reports_df = reports_df.unionByName(existing_df)
        timelines_df = self._timelines(reports_df)
        unchanged = equal_null("record_id", "stored_record_id") & equal_null(
            "prior_rank", "stored_prior_rank"
        )
        revised_df = timelines_df.withColumn(
            "prior_rank", lag("rank").over(loan_timeline_window())
        ).filter(~unchanged)
        self.log.append(
            self.log.with_slot(revised_df).withColumn("revision", lit(batch_id)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.log.current(self.log.rows()).select(
            "loan_id",
            month_label("month").alias("year_month"),
            "record_id",
            bucket_label("prior_rank").alias("prior_bucket"),
            bucket_label("rank").alias("current_bucket"),
            movement_type("prior_rank", "rank").alias("movement_type"),
        )


def stream_loan_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each loan's latest state from the feed. A late report never overwrites a newer month."""
    return LoanState(spark, out_dir).catch_up(
        read_feed(spark, data_dir, "loan_history")
    )


def stream_bucket_movements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify the feed's bucket movements, revising those affected by late or corrected reports."""
    return BucketMovements(spark, out_dir).catch_up(
        read_feed(spark, data_dir, "loan_history")
    )
