"""End-to-end pipelines from ingestion to published reports, run in resumable stages."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.reports.ageing import bucket_headline, sort_by_bucket
from loanlens.operators.reports.kpis import dashboard_kpis
from loanlens.operators.star import Star
from loanlens.operators.warehouse.merging import bucket_changes
from loanlens.plans.book.pack import (
    with_shared_totals,
    write_book_reports,
    write_movement_reports,
)
from loanlens.plans.intake.extract import write_quality_report
from loanlens.plans.warehouse import loads
from loanlens.plans.warehouse.stages import Stage, is_stage_complete, run_stages
from loanlens.schemas import EXTRACT_SCHEMA
from loanlens.sources.merged_table import MergedTable
from loanlens.sources.staging import read_staging, stage_lines
from loanlens.sources.tables import (
    MERGED_TABLES,
    delivery_path,
    fingerprint_paths,
    read_delivery,
    read_star,
    read_table,
    table_path,
)
from loanlens.sources.versions import VersionStore
from loanlens.sources.warehouse import load_warehouse
from loanlens.storage import new_scratch_path, run_concurrently, scratch, write_table
from loanlens.streaming.history import HistoryMerge
from loanlens.streaming.job import read_feed


def _read_staged_extract(spark: SparkSession, run: str) -> DataFrame:
    return read_staging(spark, f"{run}/staging").select(*EXTRACT_SCHEMA.names)


def _stage(spark: SparkSession, data_dir: str, run: str) -> dict[str, DataFrame]:
    return stage_lines(read_delivery(spark, data_dir), f"{run}/staging")


def _validate(spark: SparkSession, data_dir: str, run: str) -> dict[str, DataFrame]:
    products = read_table(spark, data_dir, "loan_products")
    return write_quality_report(
        _read_staged_extract(spark, run), products, f"{run}/quality"
    )


def _load(spark: SparkSession, data_dir: str, run: str) -> dict[str, DataFrame]:
    products = read_table(spark, data_dir, "loan_products")
    branches = read_table(spark, data_dir, "branches")
    return load_warehouse(
        _read_staged_extract(spark, run), products, branches, f"{run}/warehouse"
    )


def _report(spark: SparkSession, data_dir: str, run: str) -> dict[str, DataFrame]:
    return write_book_reports(read_star(spark, f"{run}/warehouse"), f"{run}/reports")


# Each stage reads only the inputs and the outputs of upstream stages, and overwrites its own output.
STAGES = {
    "staging": _stage,
    "quality": _validate,
    "warehouse": _load,
    "reports": _report,
}


def refresh_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage, validate, load and report on the input files, and return a summary of the new loan book by bucket.

    Each completed stage records its row counts under ``stages``. An interrupted run resumes after the last completed
    stage if the inputs are unchanged, and restarts otherwise. Failed quality rules are reported but do not block the load.
    """
    store = VersionStore(spark, out_dir or new_scratch_path(spark, "refresh"))
    lookup_paths = (
        table_path(spark, data_dir, name) for name in ("loan_products", "branches")
    )
    run = store.draft(
        fingerprint_paths(spark, [delivery_path(spark, data_dir), *lookup_paths])
    )
    run_stages(
        spark,
        run,
        {name: partial(stage, spark, data_dir, run) for name, stage in STAGES.items()},
    )
    bucket_summary = write_table(
        bucket_headline(read_star(spark, f"{run}/warehouse")), f"{run}/headline"
    )
    store.publish(run)
    return sort_by_bucket(bucket_summary)


def _build_merge_stages(
    spark: SparkSession, data_dir: str, folder: str, run_id: str
) -> dict[str, Stage]:
    """Build the stages that update the stored tables. Each is idempotent per run, even if its completion record is lost."""

    def upsert(
        name: str, merge: Callable[[MergedTable, str, str], int], read_heavy: bool
    ) -> dict[str, int]:
        table = MergedTable(spark, f"{folder}/{name}", name, read_heavy)
        return {
            "changes": table.count_changes(
                table.versions.finished(run_id) or merge(table, data_dir, run_id)
            )
        }

    def merge_history() -> dict[str, int]:
        job = HistoryMerge(
            spark, data_dir, f"{folder}/loan_history", loads.DELIVERY_CUTOFFS
        )
        job.start(read_feed(spark, data_dir, "loan_history")).awaitTermination()
        return {"reports": job.count_reports()}

    return {
        "loan_book": partial(upsert, "loan_book", loads.merge_loans, read_heavy=True),
        "borrowers": partial(
            upsert, "borrowers", loads.merge_customers, read_heavy=False
        ),
        "loan_history": merge_history,
    }


def _write_merged_reports(
    spark: SparkSession, star: Star, history: DataFrame, run: str
) -> dict[str, DataFrame | int]:
    tasks = [
        partial(
            write_book_reports, star, f"{run}/reports", {"measures": dashboard_kpis}
        ),
        partial(write_movement_reports, history, f"{run}/reports", merged=True),
    ]
    book_results, movement_results = run_concurrently(spark, tasks)
    return book_results | movement_results


def _summarise_merge(
    spark: SparkSession, star: Star, folder: str, run_id: str
) -> DataFrame:
    """Summarise this run's changes by bucket. ``star`` is the latest snapshot and may have precomputed aggregates."""
    book = MergedTable(spark, f"{folder}/loan_book", "loan_book")
    version = book.versions.finished(run_id)

    def read_snapshot(before: int) -> Star:
        return Star(book.rows(before), star.customers, star.products, star.branches)

    post_merge = (
        star
        if version == book.versions.complete()[-1]
        else read_snapshot(before=version + 1)
    )
    return bucket_changes(
        read_snapshot(before=version), post_merge, book.changes(version)
    )


def refresh_from_merges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the extract and the feed into the warehouse, republish the reports, and return the changes by bucket.

    The merged tables are stored by name under ``out_dir`` and reused by later runs; the first run seeds them from
    the tables in ``data_dir``. The reports and measures are published together under ``runs``. An interrupted run
    resumes after its completed stages if the inputs are unchanged.
    """
    folder = out_dir or new_scratch_path(spark, "merges")
    store = VersionStore(spark, f"{folder}/runs")
    input_paths = [
        table_path(spark, data_dir, name)
        for name in ("loan_staging", "loan_products", "branches")
    ]
    run = store.draft(
        fingerprint_paths(spark, [*input_paths, f"{data_dir}/loan_history.parquet"])
    )
    run_id = run.rpartition("/")[2]
    merge_stages = _build_merge_stages(spark, data_dir, folder, run_id)
    run_concurrently(
        spark,
        (
            partial(run_stages, spark, run, {name: stage})
            for name, stage in merge_stages.items()
        ),
    )

    fact, customers, history = (
        read_table(spark, folder, name) for name in MERGED_TABLES
    )
    star = Star(
        fact,
        customers,
        *(read_table(spark, data_dir, name) for name in ("loan_products", "branches")),
    )
    with scratch(spark):
        if not is_stage_complete(spark, run, "reports"):
            star = with_shared_totals(star)
        run_stages(
            spark,
            run,
            {"reports": partial(_write_merged_reports, spark, star, history, run)},
        )
        change_summary = write_table(
            _summarise_merge(spark, star, folder, run_id), f"{run}/bucket_changes"
        )
    store.publish(run)
    return sort_by_bucket(change_summary)
