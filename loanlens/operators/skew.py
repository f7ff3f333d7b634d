"""Task sizing and hot key detection for handling data skew."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, ceil, col, count, desc

SAMPLE_FRACTION = 0.01
HOT_KEY_ROWS = 2000
HOT_KEYS_PER_PARTITION = 8
SALTS_PER_PARTITION = 4
MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 500_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, rows: float) -> int:
    """Return a task count that keeps each task within ``MAX_TASK_ROWS`` and uses every core given enough rows."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, int(rows // MIN_TASK_ROWS)
    )
    return max(math.ceil(rows / MAX_TASK_ROWS), usable_cores, 1)


def sample_rows(rows: DataFrame) -> DataFrame:
    """Sample ``SAMPLE_FRACTION`` of the rows with a fixed seed."""
    return rows.sample(fraction=SAMPLE_FRACTION, seed=0)


def find_hot_keys(
    rows: DataFrame, key_hash: Column, sample: DataFrame | None = None
) -> DataFrame | None:
    """Return a broadcast table of each hot key's ``_hot_hash`` and salt count ``_salts``, or None if no key is hot.

    The result is limited to the top ``HOT_KEYS_PER_PARTITION`` keys per shuffle partition. This bounds its size while
    covering every key with more than an eighth of an average partition's rows. Detection uses a sample, so callers must
    only use the result to choose between equivalent strategies. Pass a ``sample`` from ``sample_rows`` to avoid a scan.
    """
    num_partitions = get_shuffle_partitions(rows)
    sampled = (sample_rows(rows) if sample is None else sample).select(
        key_hash.alias("hash")
    )
    estimated_counts = sampled.groupBy("hash").agg(
        ceil(count("*") / SAMPLE_FRACTION).alias("rows")
    )
    hot_keys = (
        estimated_counts.filter(col("rows") >= HOT_KEY_ROWS)
        .orderBy(desc("rows"))
        .take(HOT_KEYS_PER_PARTITION * num_partitions)
    )
    if not hot_keys:
        return None
    values = ", ".join(
        f"({key}L, {min(row_count // HOT_KEY_ROWS, SALTS_PER_PARTITION * num_partitions)})"
        for key, row_count in hot_keys
    )
    return broadcast(
        rows.sparkSession.sql(f"VALUES {values} AS hot(_hot_hash, _salts)")
    )
