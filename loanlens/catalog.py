"""Job registry used by the CLI and schedulers to look up jobs by name."""

import inspect
from collections.abc import Callable, Iterable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from loanlens.plans import estimates, models
from loanlens.plans.book import headline, pack, reports
from loanlens.plans.history import analyses
from loanlens.plans.intake import deliveries, extract
from loanlens.plans.pricing import instalments
from loanlens.plans.warehouse import dry_run, loads, refresh
from loanlens.streaming import ingest, loans, monitoring, totals

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    deliveries,
    extract,
    dry_run,
    loads,
    refresh,
    reports,
    headline,
    pack,
    analyses,
    instalments,
    estimates,
    models,
    ingest,
    loans,
    totals,
    monitoring,
)


def discover_jobs(modules: Iterable[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark, data_dir``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def read_job_sql(job: Job) -> str | None:
    """Read the job's equivalent DuckDB query from the SQL file next to its module, or return None if there is none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
