"""Write all twenty risk and collections reports and publish them as one consistent version."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlens.operators.frames import observe_counts, row_counts
from loanlens.operators.history import roll_rates
from loanlens.operators.reports import ageing, agents, branches, early_warning, trends
from loanlens.operators.star import MEASURES, Star
from loanlens.sources.tables import fingerprint_paths, read_star, read_table, table_path
from loanlens.sources.versions import VersionStore
from loanlens.storage import (
    is_complete,
    materialize,
    new_scratch_path,
    run_concurrently,
    scratch,
    write_table,
)

Source = TypeVar("Source")

INPUT_TABLE_NAMES = (
    "loan_book",
    "borrowers",
    "loan_products",
    "branches",
    "loan_history",
)

# Submit the reports with the most steps first, so that shorter ones use the idle capacity while those run.
BOOK_REPORTS = {
    "agent_scorecard": agents.agent_scorecard,
    "agents_within_branch": agents.agents_within_branch,
    "npa_early_warning": early_warning.npa_early_warning,
    "dpd_bucket_summary": ageing.dpd_bucket_summary,
    "dpd_by_product": ageing.dpd_by_product,
    "npa_by_branch_product": ageing.npa_by_branch_product,
    "portfolio_risk_summary": ageing.portfolio_risk_summary,
    "monthly_delinquency_trend": trends.monthly_delinquency_trend,
    "quarterly_delinquency": trends.quarterly_delinquency,
    "worst_months": trends.worst_months,
    "branch_efficiency": branches.branch_efficiency,
    "branch_product_performance": branches.branch_product_performance,
    "region_performance": branches.region_performance,
    "top_agents": agents.top_agents,
    "bottom_agents": agents.bottom_agents,
    "sma2_by_branch": early_warning.sma2_by_branch,
    "sma2_by_product": early_warning.sma2_by_product,
}
MOVEMENT_REPORTS = {
    "roll_rate_movements": lambda movements: roll_rates.roll_rate_movements(
        movements.rows
    ),
    "roll_rate_summary": lambda movements: roll_rates.roll_rate_summary(
        movements.totals
    ),
    "roll_rate_matrix": lambda movements: roll_rates.roll_rate_matrix(movements.totals),
}

# Grouping keys and measures of the three fact table scans that serve every book report except the worklist.
SHARED_TOTALS = (
    (("branch_id", "product_id", "bucket_rank"), tuple(MEASURES)),
    (("due_date_id",), trends.DAILY_MEASURES),
    (agents.AGENT_KEYS, agents.SCORECARD_MEASURES),
)


class _Movements(NamedTuple):
    rows: DataFrame
    totals: DataFrame


def _materialize_movements(history: DataFrame, merged: bool) -> _Movements:
    movements = materialize(roll_rates.get_movements(history, merged), "movements")
    return _Movements(
        movements, materialize(roll_rates.movement_totals(movements), "totals")
    )


def with_shared_totals(star: Star) -> Star:
    """Return ``star`` with the shared report aggregates materialized, or unchanged if it already has summaries."""
    if star.summaries:
        return star
    tasks = (
        partial(materialize, star.totals(keys, measures), "totals")
        for keys, measures in SHARED_TOTALS
    )
    return star.with_summaries(run_concurrently(star.fact.sparkSession, tasks))


def _write_reports(
    spark: SparkSession,
    reports: Mapping[str, Callable[[Source], DataFrame]],
    prepare: Callable[[], Source],
    folder: str,
) -> dict[str, DataFrame | int]:
    """Write the missing reports. Return a row count for each new report and a DataFrame to count for each other one."""

    def write_report(name: str, source: Source) -> int:
        report, observation = observe_counts(reports[name](source))
        write_table(report, f"{folder}/{name}")
        return observation.get["rows"]

    missing = [name for name in reports if not is_complete(spark, f"{folder}/{name}")]
    results = {
        name: spark.read.schema(StructType()).parquet(f"{folder}/{name}")
        for name in reports.keys() - missing
    }
    if missing:
        with scratch(spark):
            source = prepare()
            results.update(
                zip(
                    missing,
                    run_concurrently(
                        spark, (partial(write_report, name, source) for name in missing)
                    ),
                )
            )
    return {name: results[name] for name in reports}


def write_book_reports(
    star: Star,
    folder: str,
    more: Mapping[str, Callable[[Star], DataFrame]] | None = None,
) -> dict[str, DataFrame | int]:
    """Write the seventeen book reports and any in ``more``, one subfolder each, skipping completed reports."""
    reports = {**BOOK_REPORTS, **(more or {})}
    return _write_reports(
        star.fact.sparkSession, reports, partial(with_shared_totals, star), folder
    )


def write_movement_reports(
    history: DataFrame, folder: str, merged: bool = False
) -> dict[str, DataFrame | int]:
    """Write the three roll-rate reports from one scan of the feed or ``merged`` history, skipping completed reports."""
    return _write_reports(
        history.sparkSession,
        MOVEMENT_REPORTS,
        partial(_materialize_movements, history, merged),
        folder,
    )


def publish_report_pack(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all twenty reports, publish them together with a manifest of row counts, and return the manifest.

    A restarted run reuses completed reports if the inputs are unchanged.
    """
    store = VersionStore(spark, out_dir or new_scratch_path(spark, "report_pack"))
    draft_dir = store.draft(
        fingerprint_paths(
            spark, [table_path(spark, data_dir, name) for name in INPUT_TABLE_NAMES]
        )
    )
    book_results, movement_results = run_concurrently(
        spark,
        [
            partial(write_book_reports, read_star(spark, data_dir), draft_dir),
            partial(
                write_movement_reports,
                read_table(spark, data_dir, "loan_history"),
                draft_dir,
            ),
        ],
    )
    manifest = write_table(
        row_counts(book_results | movement_results, "report_name", spark),
        f"{draft_dir}/manifest",
    )
    store.publish(draft_dir)
    return manifest
