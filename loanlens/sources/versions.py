"""Versioned outputs with atomic commits.

Every write goes to a new folder ``v000000``, ``v000001``, ... and is committed once that folder contains Spark's
``_SUCCESS`` marker. Readers only see committed versions, so an interrupted job leaves the previous output intact.
Superseded versions are retained for active readers; expiring them is left to the storage retention policy.
"""

import hashlib
import logging
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlens.storage import (
    COMPLETE_MARKER,
    exists,
    find,
    is_complete,
    touch,
    write_table,
)

log = logging.getLogger(__name__)


def _marker_name(input_id: str) -> str:
    """Hash an arbitrary input identifier into a marker file name."""
    return f"_inputs-{hashlib.sha256(input_id.encode()).hexdigest()[:32]}"


def find_first_missing_index(index_exists: Callable[[int], bool]) -> int:
    """Find the first missing index by exponential search. Existing indexes must be contiguous from 0."""
    upper_bound = 1
    while index_exists(upper_bound):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound),
        True,
        lo=upper_bound // 2,
        key=lambda index: not index_exists(index),
    )


@dataclass(frozen=True)
class VersionStore:
    """Manages the numbered version folders under ``root``. Concurrent writers are not supported."""

    spark: SparkSession
    root: str

    def folder(self, version: int) -> str:
        """Return the path of a version."""
        return f"{self.root}/v{version:06d}"

    def holding(self, pattern: str) -> list[tuple[int, str]]:
        """List the version and relative path of every entry matching a glob pattern, oldest version first."""
        depth = pattern.count("/") + 2
        path_suffixes = (
            path.split("/")[-depth:]
            for path in find(self.spark, f"{self.root}/v[0-9]*/{pattern}")
        )
        return sorted(
            (int(folder.removeprefix("v")), "/".join(segments))
            for folder, *segments in path_suffixes
        )

    def complete(self, before: int | None = None) -> list[int]:
        """List the committed versions, oldest first."""
        return [
            version
            for version, _ in self.holding(COMPLETE_MARKER)
            if before is None or version < before
        ]

    def count(self) -> int:
        """Count committed versions with a few existence checks instead of a listing. Assumes in-order commits."""
        return find_first_missing_index(
            lambda version: is_complete(self.spark, self.folder(version))
        )

    def made_from(self, input_id: str) -> list[int]:
        """List the versions drafted for ``input_id``, whether committed or not."""
        return [version for version, _ in self.holding(_marker_name(input_id))]

    def finished(self, input_id: str) -> int | None:
        """Return the latest committed version for ``input_id``, or None if there is none."""
        drafts = self.made_from(input_id)
        return max(
            (
                version
                for version in drafts
                if is_complete(self.spark, self.folder(version))
            ),
            default=None,
        )

    def declare(self, table_name: str) -> None:
        """Register this store as an input table, so that jobs can read it in place of that table."""
        if not self.is_declared(table_name):
            if find(self.spark, f"{self.root}/_merged-*") or self.holding("_*"):
                raise FileExistsError(
                    f"{self.root} holds the versions of something other than {table_name}"
                )
            touch(self.spark, f"{self.root}/_merged-{table_name}")

    def is_declared(self, table_name: str) -> bool:
        """Return whether this store is registered as the given input table."""
        return exists(self.spark, f"{self.root}/_merged-{table_name}")

    def latest(self) -> str:
        """Return the folder of the latest committed version."""
        versions = self.complete()
        if not versions:
            raise FileNotFoundError(f"nothing has been published under {self.root}")
        return self.folder(versions[-1])

    def draft(self, input_id: str | None = None) -> str:
        """Return the folder to write the next version to.

        ``input_id`` identifies the version's inputs. If the last run was interrupted while processing the same inputs,
        its folder is returned so that its completed outputs can be reused.
        """
        last_version = max((version for version, _ in self.holding("_*")), default=-1)
        if input_id is None:
            return self.folder(last_version + 1)
        resumable = (
            last_version in self.made_from(input_id)
            and last_version not in self.complete()
        )
        folder = self.folder(last_version if resumable else last_version + 1)
        touch(self.spark, f"{folder}/{_marker_name(input_id)}")
        return folder

    def publish(self, folder: str) -> None:
        """Commit a draft folder, making it visible to readers."""
        touch(self.spark, f"{folder}/{COMPLETE_MARKER}")
        log.info("Published %s", folder)

    def write(self, rows: DataFrame, version: int, **options: object) -> DataFrame:
        """Write the rows as the given version, unless it is already committed, and return its stored rows."""
        if is_complete(self.spark, self.folder(version)):
            return self.read([version], rows.schema)
        return write_table(rows, self.folder(version), **options)

    def read(self, versions: Iterable[int], schema: StructType | str) -> DataFrame:
        """Read the union of the given versions, or an empty DataFrame if none are given."""
        return self.spark.read.schema(schema).parquet(*map(self.folder, versions))
