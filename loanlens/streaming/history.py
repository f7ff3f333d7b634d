"""Stream the servicing feed into the monthly loan history table."""

import hashlib
from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loanlens.operators.frames import observe_counts
from loanlens.operators.skew import sample_rows
from loanlens.schemas import HISTORY_SCHEMA
from loanlens.sources.monthly_history import (
    SAMPLED_COLUMNS,
    count_reports,
    merge_delivery,
    read_months,
)
from loanlens.sources.versions import VersionStore
from loanlens.storage import materialize
from loanlens.streaming.job import StreamJob


class HistoryMerge(StreamJob):
    """Splits each micro-batch into periods at the ``cutoffs`` and merges each period as one delivery.

    Merging a report is idempotent, so each data folder has its own checkpoint and the table outlives the checkpoints.
    """

    NAME = "loan_history"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str | None = None,
        cutoffs: Sequence[datetime] = (),
    ):
        super().__init__(spark, folder)
        self.data_dir = data_dir
        self.cutoffs = sorted(cutoffs)
        self.table = VersionStore(spark, self.folder)
        self._rows_written: dict[str, int] = {}

    def checkpoint(self) -> str:
        self.table.declare(self.NAME)
        return f"{self.folder}/checkpoints/{hashlib.sha256(self.data_dir.encode()).hexdigest()[:32]}"

    def select(self, feed: DataFrame) -> DataFrame:
        return feed.select(*HISTORY_SCHEMA.names)

    def _periods(self) -> dict[str, Column]:
        predicates = {}
        for start, end in pairwise([None, *self.cutoffs, None]):
            in_period = col("recorded_at") >= start if start else lit(True)
            predicates[f"from {start} until {end}"] = (
                in_period & (col("recorded_at") < end) if end else in_period
            )
        return predicates

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        predicates = self._periods()
        # Every scan of a micro-batch reads all its rows and columns, so count and sample all deliveries in one pass.
        observed_df, counts = observe_counts(batch, **predicates)
        sample = materialize(
            sample_rows(observed_df).select(*SAMPLED_COLUMNS, "recorded_at"), "sample"
        )
        for period, in_period in predicates.items():
            delivery_id = f"batch {batch_id} of {query_id} {period}"
            self._rows_written |= merge_delivery(
                self.table,
                batch.filter(in_period),
                delivery_id,
                sample.filter(in_period),
                counts.get[period],
            )

    def count_reports(self) -> int:
        """Count the stored reports, including those from previous runs."""
        return count_reports(self.table, self._rows_written)

    def result(self) -> DataFrame:
        other_columns = (name for name in HISTORY_SCHEMA.names if name != "loan_id")
        return read_months(self.table).select("loan_id", "year_month", *other_columns)
