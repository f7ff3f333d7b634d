"""A merge-on-read table with one row per key, where the cost of an upsert scales with the incoming data.

A version holds either a full ``snapshot``, or the rows that one merge inserted or updated (``delta``) and its change
log (``changes``). Readers apply the deltas to the latest snapshot. When the deltas grow too numerous or too large, the
next merge first compacts them into a new snapshot. With ``read_often`` set, a merge that changes a large fraction of
the rows writes a snapshot instead of a delta, so readers avoid the join.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from loanlens.operators.frames import observe_counts, latest_per_key, union_all
from loanlens.operators.warehouse.merging import (
    KEPT,
    UNCHANGED,
    UPDATED,
    detect_changes,
    upsert_rows,
)
from loanlens.schemas import INPUT_SCHEMAS
from loanlens.sources.versions import VersionStore
from loanlens.storage import exists, size_in_bytes, write_table, write_tables

MAX_DELTAS = 16
MAX_DELTA_SHARE = 0.25
MIN_BULK_ROWS = 100_000


class MergedTable:
    """The merged state of input table ``name``, versioned under ``root``. Its first column is the primary key."""

    def __init__(
        self, spark: SparkSession, root: str, name: str, read_often: bool = False
    ):
        self.spark = spark
        self.name = name
        self.schema = INPUT_SCHEMAS[name]
        self.key = self.schema.names[0]
        self.versions = VersionStore(spark, root)
        self.read_often = read_often
        self._rows_written: dict[str, int] = {}

    def _parts(self, before: int | None = None) -> list[str]:
        """Return the paths of the latest snapshot and all subsequent deltas."""
        committed = self.versions.complete(before)
        snapshot_version = max(
            version
            for version, _ in self.versions.holding("snapshot")
            if version in committed
        )
        delta_paths = (
            f"{self.versions.folder(version)}/delta"
            for version in committed
            if version > snapshot_version
        )
        return [f"{self.versions.folder(snapshot_version)}/snapshot", *delta_paths]

    def rows(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        snapshot, *deltas = (
            self.spark.read.schema(self.schema).parquet(path)
            for path in self._parts(before)
        )
        if len(deltas) < 2:
            return upsert_rows(snapshot, deltas[0], self.key) if deltas else snapshot
        deltas_df = union_all(
            delta.withColumn("merge", lit(index)) for index, delta in enumerate(deltas)
        )
        return upsert_rows(
            snapshot,
            latest_per_key(deltas_df, [self.key], "merge").drop("merge"),
            self.key,
            deltas_df,
        )

    def changes(self, version: int) -> DataFrame:
        """Read a merge's incoming rows with their ``change_type`` and, for updates, their ``previous`` values."""
        schema = (
            StructType([*self.schema])
            .add("change_type", "string")
            .add("previous", self.schema[1:])
        )
        return self.spark.read.schema(schema).parquet(
            f"{self.versions.folder(version)}/changes"
        )

    def _row_count(self, path: str) -> int:
        if path in self._rows_written:
            return self._rows_written[path]
        return self.spark.read.schema(self.schema).parquet(path).count()

    def count_changes(self, version: int) -> int:
        """Count the rows in a merge's ``changes``, scanning them only if another run wrote them."""
        return self._row_count(f"{self.versions.folder(version)}/changes")

    def with_change_type(self, version: int) -> DataFrame:
        """Return the table as of a merge version, with each row's ``change_type`` for that merge."""
        previous_df = self.rows(before=version).withColumn("change_type", lit(KEPT))
        return upsert_rows(
            previous_df, self.changes(version).drop("previous"), self.key
        )

    def _write_snapshot(self, rows: DataFrame) -> None:
        folder = self.versions.draft()
        rows, counts = observe_counts(rows)
        write_table(rows, f"{folder}/snapshot")
        self._rows_written[f"{folder}/snapshot"] = counts.get["rows"]
        self.versions.publish(folder)

    def _is_due_for_snapshot(self) -> bool:
        snapshot_size, *sizes = (
            size_in_bytes(self.spark, path) for path in self._parts()
        )
        return len(sizes) >= MAX_DELTAS or (
            len(sizes) > 1 and sum(sizes) > MAX_DELTA_SHARE * snapshot_size
        )

    def _is_bulk(self, changed_count: int) -> bool:
        return (
            changed_count >= MIN_BULK_ROWS
            and changed_count > MAX_DELTA_SHARE * self._row_count(self._parts()[0])
        )

    def start_from(self, rows: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot from ``rows()``, unless the table is already initialized."""
        if not self.versions.complete():
            initial_df = rows()
            self.versions.declare(self.name)
            self._write_snapshot(initial_df)

    def merge(
        self,
        source_df: DataFrame,
        merge_id: str | None = None,
        **extra_tables: DataFrame,
    ) -> int:
        """Upsert the source rows, publish them together with ``extra_tables``, and return the new version.

        ``source_df`` is scanned twice, the first time for its keys. Materialize it first if it is expensive to compute.
        """
        self.versions.declare(self.name)
        if self._is_due_for_snapshot():
            self._write_snapshot(self.rows())
        target_df = self.rows()
        folder = self.versions.draft(merge_id)
        is_changed = col("change_type") != UNCHANGED
        changes, counts = observe_counts(
            detect_changes(target_df, source_df, self.key), changed=is_changed
        )
        change_log = write_tables({"changes": changes, **extra_tables}, folder)[
            "changes"
        ]
        self._rows_written[f"{folder}/changes"] = counts.get["rows"]
        delta_df = change_log.filter(is_changed).select(*self.schema.names)
        # Overwrite any snapshot left in this folder by an interrupted merge, so it is not published as is.
        if exists(self.spark, f"{folder}/snapshot") or (
            self.read_often and self._is_bulk(counts.get["changed"])
        ):
            updated_df = change_log.filter(col("change_type") == UPDATED)
            write_table(
                upsert_rows(target_df, delta_df, self.key, updated_df),
                f"{folder}/snapshot",
            )
        else:
            write_table(delta_df, f"{folder}/delta")
        self.versions.publish(folder)
        return self.versions.complete()[-1]
