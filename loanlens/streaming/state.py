"""State that streaming jobs persist between micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from loanlens.functions.columns import any_of
from loanlens.operators.frames import latest_per_key
from loanlens.operators.history.observations import OBSERVATION_KEY
from loanlens.operators.joins import split_by_bloom_filter
from loanlens.sources.versions import VersionStore
from loanlens.storage import is_complete

MAX_SCAN_RANGES = 256


def _range_predicate(column: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a range predicate for Parquet page skipping, as a balanced OR tree to limit expression depth."""
    if len(ranges) < 2:
        return (
            f"{column} BETWEEN {ranges[0][0]} AND {ranges[0][1]}" if ranges else "false"
        )
    mid = len(ranges) // 2
    return f"({_range_predicate(column, ranges[:mid])}) OR ({_range_predicate(column, ranges[mid:])})"


def _covering_ranges(values: list[int]) -> list[tuple[int, int]]:
    """Cover the sorted values with at most ``MAX_SCAN_RANGES`` ranges, splitting at the widest gaps."""
    gap_indices = sorted(
        range(1, len(values)), key=lambda index: values[index - 1] - values[index]
    )
    splits = sorted(gap_indices[: MAX_SCAN_RANGES - 1])
    return [
        (values[start], values[stop - 1])
        for start, stop in zip([0, *splits], [*splits, len(values)])
        if values
    ]


class BatchLog:
    """Append-only log of micro-batches, stored in small Parquet pages sorted by one column for data skipping.

    Each full group of batches is compacted into a segment. Segments merge like carries in a binary counter: every
    second segment includes the previous one, every fourth the previous three, and so on. Readers therefore need only
    a few segments plus the uncompacted batches, and can identify them from the batch count alone.
    """

    BATCHES_PER_SEGMENT = 16
    ROWS_PER_PAGE = 512

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, sorted_by: str = "month"
    ):
        self.batches = VersionStore(spark, f"{folder}/batches")
        self.segments = VersionStore(spark, f"{folder}/segments")
        self.schema = StructType.fromDDL(schema)
        self.sorted_by = sorted_by

    def current(self, rows: DataFrame) -> DataFrame:
        """Return the rows not superseded by a later input row. Compaction retains only these."""
        return rows

    def _write(self, store: VersionStore, df: DataFrame, version: int) -> DataFrame:
        sorted_df = df.to(self.schema).sortWithinPartitions(self.sorted_by)
        return store.write(
            sorted_df, version, **{"parquet.page.row.count.limit": self.ROWS_PER_PAGE}
        )

    def _read(self, group_ids: range, num_batches: int) -> DataFrame:
        """Read the segments covering the given batch groups, plus the uncompacted batches after them."""
        segment_ids, end = [], group_ids.stop
        while end > group_ids.start:
            segment_ids.append(end - 1)
            end &= end - 1
        uncompacted_df = self.batches.read(
            range(group_ids.stop * self.BATCHES_PER_SEGMENT, num_batches), self.schema
        )
        return self.segments.read(segment_ids, self.schema).unionByName(uncompacted_df)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch idempotently and return the stored rows."""
        stored_df = self._write(self.batches, df, batch_id)
        group_id, offset = divmod(batch_id, self.BATCHES_PER_SEGMENT)
        if offset == self.BATCHES_PER_SEGMENT - 1:
            compacted_df = self.current(
                self._read(range(group_id & (group_id + 1), group_id), batch_id + 1)
            )
            self._write(
                self.segments,
                compacted_df.repartitionByRange(
                    self.sorted_by, xxhash64(*compacted_df.columns)
                ),
                group_id,
            )
        return stored_df

    def _first_batches(self, num_batches: int) -> DataFrame:
        num_groups = num_batches // self.BATCHES_PER_SEGMENT
        compaction_pending = num_groups > 0 and not is_complete(
            self.segments.spark, self.segments.folder(num_groups - 1)
        )
        return self._read(range(num_groups - compaction_pending), num_batches)

    def rows(self) -> DataFrame:
        """Return the rows from all committed batches."""
        return self._first_batches(self.batches.count())

    def earlier_matches(
        self, batch_df: DataFrame, batch_id: int, join_keys: Sequence[str]
    ) -> DataFrame | None:
        """Return rows from earlier batches that match this batch on the join keys, or None for the first batch.

        The sort column must be numeric, have low cardinality, and be equal across matching rows.
        """
        if batch_id == 0:
            return None
        sort_values = sorted(
            value for (value,) in batch_df.select(self.sorted_by).distinct().collect()
        )
        pruned_df = self._first_batches(batch_id).filter(
            _range_predicate(self.sorted_by, _covering_ranges(sort_values))
        )
        candidates_df, _ = split_by_bloom_filter(pruned_df, batch_df, join_keys)
        return candidates_df.join(
            batch_df.select(*join_keys).distinct(), list(join_keys), "left_semi"
        )


class ObservationLog(BatchLog):
    """Changelog of observations: inserts (``weight`` 1) and retractions of superseded rows (``weight`` -1)."""

    def __init__(self, spark: SparkSession, folder: str, values_ddl: str):
        super().__init__(
            spark,
            folder,
            f"loan_id string, month int, record_id bigint, {values_ddl}, weight int",
        )

    def current(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(
            rows.filter(col("weight") == 1), OBSERVATION_KEY, "record_id"
        )

    def record(self, reports: DataFrame, batch_id: int) -> DataFrame:
        """Append and return a batch's inserts and retractions. Duplicate and stale reports are ignored."""
        key_columns = list(OBSERVATION_KEY)
        incoming_df = latest_per_key(reports, key_columns, "record_id")
        existing_df = self.earlier_matches(reports, batch_id, key_columns)
        if existing_df is None:
            return self.append(incoming_df.withColumn("weight", lit(1)), batch_id)

        def to_weighted_struct(df, alias, weight):
            value_columns = (
                column for column in incoming_df.columns if column not in key_columns
            )
            return df.select(
                *key_columns,
                struct(*value_columns, lit(weight).alias("weight")).alias(alias),
            )

        current_df = latest_per_key(existing_df, key_columns, "record_id")
        changes_df = (
            to_weighted_struct(incoming_df, "new", 1)
            .join(to_weighted_struct(current_df, "old", -1), key_columns, "left")
            .filter(isnull("old") | (col("new.record_id") > col("old.record_id")))
            .select(*key_columns, inline(array("new", "old")))
            .filter(isnotnull("weight"))
        )
        return self.append(changes_df, batch_id)


class RunningTotals:
    """Sums per key, fully snapshotted after every batch. Intended for low-cardinality keys such as day or branch."""

    def __init__(
        self, spark: SparkSession, folder: str, keys: str, sum_columns: Sequence[str]
    ):
        self.snapshots = VersionStore(spark, folder)
        self.keys = StructType.fromDDL(keys).names
        self.sums = sum_columns
        self.schema = StructType.fromDDL(
            ", ".join([keys, *(f"{name} decimal(38,0)" for name in sum_columns)])
        )

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a snapshot of the previous totals plus this batch's changes, dropping keys whose sums are all zero."""
        combined_df = self._after(batch_id).unionByName(changes_df.to(self.schema))
        totals_df = combined_df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self.sums)
        )
        self.snapshots.write(
            totals_df.filter(any_of(col(name) != 0 for name in self.sums)), batch_id
        )

    def _after(self, num_batches: int) -> DataFrame:
        return self.snapshots.read(range(num_batches)[-1:], self.schema)

    def rows(self) -> DataFrame:
        """Return the latest totals."""
        return self._after(self.snapshots.count())
