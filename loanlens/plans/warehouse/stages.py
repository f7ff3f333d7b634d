"""Run a job in resumable stages, skipping completed stages on restart."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.frames import row_counts
from loanlens.storage import is_complete, scratch, write_table

Stage = Callable[[], Mapping[str, DataFrame | int]]

log = logging.getLogger(__name__)


def _stage_record_path(run: str, name: str) -> str:
    return f"{run}/stages/{name}"


def is_stage_complete(spark: SparkSession, run: str, name: str) -> bool:
    """Return whether the stage has a completion record under ``run``."""
    return is_complete(spark, _stage_record_path(run, name))


def run_stages(spark: SparkSession, run: str, stages: Mapping[str, Stage]) -> None:
    """Run the stages with no completion record under ``run`` in order, recording each stage's output row counts."""
    for name, stage in stages.items():
        if is_stage_complete(spark, run, name):
            log.info("Keeping the finished stage %s of %s", name, run)
        else:
            log.info("Starting the stage %s of %s", name, run)
            with scratch(spark):
                write_table(
                    row_counts(stage(), spark=spark), _stage_record_path(run, name)
                )
