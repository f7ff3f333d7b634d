"""Helpers for injecting job failures and inspecting output files and I/O metrics."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter


class SimulatedCrash(Exception):
    """Raised to simulate a Spark application crash."""


@contextmanager
def stopping_at(path_ending):
    """Inject and expect a crash when writing to a path ending in ``path_ending``, leaving a partial file there."""
    original_write = DataFrameWriter.parquet

    def write_or_crash(writer, path):
        if path.endswith(path_ending):
            Path(path).mkdir(parents=True, exist_ok=True)
            Path(path, "part-unfinished.parquet").write_bytes(b"PAR1")
            raise SimulatedCrash("stopped on purpose")
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="on purpose"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_or_crash)
        yield


def list_data_files(directory):
    """Return the set of part files under a directory.

    Spark generates new file names on every write, so equal sets mean that nothing was rewritten.
    """
    return set(Path(directory).rglob("part-*"))


def count_stored_rows(directory):
    """Return the total row count of all part files under a directory."""
    return sum(pq.read_metadata(path).num_rows for path in list_data_files(directory))


@contextmanager
def work_done(spark):
    """Yield a dictionary that is populated on exit with metrics for the Spark stages run inside the block.

    ``read``, ``shuffled`` and ``written`` are row counts; ``sent`` and ``fetched`` are shuffle write and read bytes.
    """
    spark_context, jvm = spark._jsc.sc(), spark._jvm

    def list_stages():
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().stageList(
            None, False, False, spark._sc._gateway.new_array(jvm.double, 0), None
        )

    prior_stages = list_stages()
    metrics = {"read": 0, "shuffled": 0, "written": 0, "sent": 0, "fetched": 0}
    last_stage_id = prior_stages.head().stageId() if prior_stages.nonEmpty() else -1
    yield metrics
    stages_newest_first = list_stages().iterator()
    while (
        stages_newest_first.hasNext()
        and (stage := stages_newest_first.next()).stageId() > last_stage_id
    ):
        metrics["read"] += stage.inputRecords()
        metrics["shuffled"] += stage.shuffleWriteRecords()
        metrics["written"] += stage.outputRecords()
        metrics["sent"] += stage.shuffleWriteBytes()
        metrics["fetched"] += stage.shuffleReadBytes()
