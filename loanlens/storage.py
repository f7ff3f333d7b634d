"""Utilities for folders and Parquet tables on the cluster's shared file system."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

COMPLETE_MARKER = "_SUCCESS"
MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")

log = logging.getLogger(__name__)

_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="loanlens-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_dir(spark)}/loanlens/{name}-{uuid.uuid4().hex}"


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: object
) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and return a DataFrame backed by the written files."""
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    touch(rows.sparkSession, f"{path}/{COMPLETE_MARKER}")
    log.info("Wrote %s", path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_partitioned(
    rows: DataFrame, path: str, partition_col: str, required_values: Iterable[str]
) -> DataFrame:
    """Write a partitioned table in one pass, adding empty partitions for any ``required_values`` without rows."""
    spark = rows.sparkSession
    written = write_table(rows, path, partition_by=partition_col)
    for partition_path in (
        f"{path}/{partition_col}={value}" for value in required_values
    ):
        if not exists(spark, partition_path):
            write_table(written.drop(partition_col).limit(0), partition_path)
    return written


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``folder/<name>`` and return DataFrames backed by the written files."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, writes)))


def materialize(
    rows: DataFrame, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write the rows to the checkpoint folder and read them back, so they are computed once and survive executor loss.

    Each table gets a unique folder, which is deleted when the enclosing ``scratch`` block or the application exits.
    """
    folder = new_scratch_path(rows.sparkSession, name)
    file_system, hadoop_path = _get_fs_and_path(rows.sparkSession, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if (temp_folders := _scratch_folders.get()) is not None:
        temp_folders.append(folder)
    return write_table(rows, folder, partition_by)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, delete the tables that ``materialize`` created inside the block.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    temp_folders = []
    token = _scratch_folders.set(temp_folders)
    try:
        yield materialize_in_outer_scope
    finally:
        _scratch_folders.reset(token)
        for folder in temp_folders:
            file_system, hadoop_path = _get_fs_and_path(spark, folder)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under a path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")


def find(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.createNewFile(hadoop_path)
