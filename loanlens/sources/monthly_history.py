"""Storage for the monthly loan history table.

The table is partitioned by due month. Each delivery appends a part to every month it affects. Parts are written to a
new version, so an interrupted merge leaves the table unchanged. Readers deduplicate a month's parts, keeping each
loan's highest ``record_id``. A month with too many parts is compacted into one by the next delivery that affects it.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    floor,
    isnull,
    lag,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from loanlens.functions.periods import month_label, month_number
from loanlens.operators.frames import observe_counts
from loanlens.operators.history.observations import deduplicate_hot_loans, with_month
from loanlens.operators.skew import sample_rows, compute_task_count
from loanlens.schemas import HISTORY_SCHEMA
from loanlens.sources.versions import VersionStore
from loanlens.storage import touch, write_table

MAX_PARTS = 8
SAMPLED_COLUMNS = ("loan_id", "due_date")
_LOAN_HASH_BITS = 32
_REWRITTEN = "_rewritten"


def _with_year_month(reports: DataFrame) -> DataFrame:
    return reports.select(
        *HISTORY_SCHEMA.names, month_label(month_number("due_date")).alias("year_month")
    )


def _parts(table: VersionStore) -> dict[str, list[str]]:
    """Map each month to the paths of its active parts."""
    committed = set(table.complete())
    paths_by_month = {}
    compacted = {
        (version, entry.rpartition("=")[2])
        for version, entry in table.holding(f"{_REWRITTEN}=*")
    }
    for version, entry in table.holding("reports/year_month=*"):
        if version in committed:
            month = entry.rpartition("=")[2]
            previous_paths = (
                [] if (version, month) in compacted else paths_by_month.get(month, [])
            )
            paths_by_month[month] = [
                *previous_paths,
                f"{table.folder(version)}/{entry}",
            ]
    return paths_by_month


def _read(table: VersionStore, month_paths: Iterable[list[str]]) -> DataFrame:
    return table.spark.read.schema(HISTORY_SCHEMA).parquet(
        *(path for paths in month_paths for path in paths)
    )


def _loan_hash() -> Column:
    return shiftrightunsigned(xxhash64("loan_id"), 64 - _LOAN_HASH_BITS)


def _deduplicate_reports(reports: DataFrame, *partition_cols: str) -> DataFrame:
    """Keep the report with the highest ``record_id`` per loan and ``month``, and add its ``year_month``.

    Sorting is only fast when the leading key has high cardinality, so the month and loan hash are packed into a single
    sort key, with the month in the high bits.
    """
    sort_key = shiftleft(col("month").cast("long"), _LOAN_HASH_BITS) + _loan_hash()
    newest_first = Window.partitionBy("place", "loan_id", *partition_cols).orderBy(
        desc("record_id")
    )
    ranked = reports.withColumn("place", sort_key).withColumn(
        "newer", lag("record_id").over(newest_first)
    )
    return ranked.filter(isnull("newer")).select(
        *HISTORY_SCHEMA.names, month_label("month").alias("year_month")
    )


def _partition_by_month_range(
    reports: DataFrame, sample: DataFrame, rows: int
) -> DataFrame:
    """Repartition the reports evenly, so that each ``task`` covers a range of loans from one or a few months.

    Range bounds come from the sample's row counts per month, avoiding the extra scan ``repartitionByRange`` would need.
    """
    num_tasks = compute_task_count(reports.sparkSession, rows)
    month_counts = (
        sample.groupBy(col("month").alias("sampled_month"))
        .agg(count("*").alias("size"))
        .coalesce(1)
    )
    start = F.sum("size").over(Window.orderBy("sampled_month")) - col("size")
    month_offsets = month_counts.withColumns(
        {"start": start, "sampled": F.sum("size").over(Window.partitionBy())}
    )
    position = (
        col("start") + col("size") * (_loan_hash() / 2**_LOAN_HASH_BITS)
    ) / col("sampled")
    # A month missing from the sample is small enough to be hashed to any partition.
    partition_id = pmod(
        coalesce(floor(position * num_tasks), F.hash("month")), lit(num_tasks)
    ).cast("int")
    joined_df = reports.join(
        broadcast(month_offsets), equal_null("month", "sampled_month"), "left"
    )
    return joined_df.select(
        *reports.columns, partition_id.alias("task")
    ).repartitionById(num_tasks, "task")


def read_reports(table: VersionStore) -> DataFrame:
    """Read the stored reports with the feed's schema. As in the feed, a higher ``record_id`` supersedes a lower one."""
    return _read(table, _parts(table).values())


def count_reports(table: VersionStore, written: Mapping[str, int]) -> int:
    """Count the stored reports, using the row counts per folder in ``written`` to skip scanning the latest versions."""
    # Compaction may have superseded some of the rows that were already counted.
    if any(
        table.folder(version) in written
        for version, _ in table.holding(f"{_REWRITTEN}=*")
    ):
        written = {}
    counted_prefixes = tuple(f"{folder}/" for folder in written)
    paths_to_scan = [
        path
        for paths in _parts(table).values()
        for path in paths
        if not path.startswith(counted_prefixes)
    ]
    return sum(written.values()) + (
        _read(table, [paths_to_scan]).count() if paths_to_scan else 0
    )


def read_months(
    table: VersionStore, months: Collection[str] | None = None
) -> DataFrame:
    """Read one row per loan and ``year_month`` for ``months`` (default: all). Single-part months avoid a shuffle."""
    selected = [
        paths
        for month, paths in _parts(table).items()
        if months is None or month in months
    ]
    unique_df = _with_year_month(
        _read(table, (paths for paths in selected if len(paths) == 1))
    )
    return unique_df.unionByName(
        _deduplicate_reports(
            with_month(_read(table, (paths for paths in selected if len(paths) > 1)))
        )
    )


def merge_delivery(
    table: VersionStore,
    delivery: DataFrame,
    delivery_id: str,
    sample: DataFrame | None = None,
    rows: int | None = None,
) -> dict[str, int]:
    """Merge reports into the table, however late they arrive. Do nothing if ``delivery_id`` was already merged.

    If the delivery is expensive to scan, pass its row count as ``rows`` and a materialized ``sample_rows`` result with
    its ``SAMPLED_COLUMNS`` as ``sample``. The sample only affects how work is distributed. Returns a dict mapping the
    new version's folder to its row count, or an empty dict if no version was written.
    """
    table.declare("loan_history")
    if table.finished(delivery_id) is not None:
        return {}
    rows = delivery.count() if rows is None else rows
    if not rows:
        return {}
    to_compact = {
        month: paths
        for month, paths in _parts(table).items()
        if len(paths) >= MAX_PARTS
    }
    if to_compact:
        affected_months = (
            _with_year_month(delivery)
            .select("year_month")
            .filter(col("year_month").isin(*to_compact))
        )
        to_compact = {
            month: to_compact[month]
            for (month,) in affected_months.distinct().collect()
        }
    reports = delivery
    sample = (sample_rows(delivery) if sample is None else sample).select(
        *SAMPLED_COLUMNS
    )
    if to_compact:
        stored = _read(table, to_compact.values())
        reports = reports.unionByName(stored)
        sample = sample.unionByName(sample_rows(stored).select(*SAMPLED_COLUMNS))
        rows += stored.count()
    # A single shuffle serves both deduplication and output partitioning.
    partitioned = _partition_by_month_range(
        deduplicate_hot_loans(with_month(reports), sample), with_month(sample), rows
    )
    folder = table.draft(delivery_id)
    deduplicated, counts = observe_counts(_deduplicate_reports(partitioned, "task"))
    write_table(deduplicated, f"{folder}/reports", partition_by="year_month")
    for month in to_compact:
        touch(table.spark, f"{folder}/{_REWRITTEN}={month}")
    table.publish(folder)
    return {folder: counts.get["rows"]}
