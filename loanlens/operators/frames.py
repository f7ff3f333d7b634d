"""General DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    grouping,
    inline,
    lag,
    lit,
    max_by,
    sequence,
    when,
)

from loanlens.functions.columns import record


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda rows, df: rows.unionByName(df), dfs)


def literal_rows(spark: SparkSession, records: Iterable[Column]) -> DataFrame:
    """Create a small DataFrame with one row per literal struct, without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(inline(array(*records)))


def aggregate_by_id(
    rows: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate like ``groupBy().agg()``, but faster when string or struct values force sort-based aggregation.

    Sorting is fast only when the first eight bytes of the leading sort key differ, which is rare for ids with a common
    prefix, so the key's hash is grouped on first. The trade-off is that a later join on the key needs another shuffle.
    """
    return (
        rows.groupBy(F.hash(*key_cols).alias("_hash"), *key_cols)
        .agg(*aggregates)
        .drop("_hash")
    )


def latest_per_key(
    rows: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest version for each key, preserving nulls.

    Rows with the same key and version must be identical. Map-side aggregation deduplicates rows before the shuffle.
    """
    values = (
        max_by(name, version_col).alias(name)
        for name in rows.columns
        if name not in (*key_cols, version_col)
    )
    return aggregate_by_id(
        rows, key_cols, F.max(version_col).alias(version_col), *values
    )


def observe_counts(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an ``Observation`` that counts all ``rows`` and each condition's matches on write."""
    observation = Observation()
    conditional_counts = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return (
        rows.observe(observation, count("*").alias("rows"), *conditional_counts),
        observation,
    )


def row_counts(
    tables: Mapping[str, DataFrame | int],
    name_col: str = "table_name",
    spark: SparkSession | None = None,
) -> DataFrame:
    """Return the name and ``row_count`` of each table, including empty tables, computed in a single job.

    A precomputed count can be passed in place of a DataFrame. ``spark`` is required if all counts are precomputed.
    """
    dfs = {
        name: table for name, table in tables.items() if isinstance(table, DataFrame)
    }
    spark = spark or next(iter(dfs.values())).sparkSession
    counts = literal_rows(
        spark,
        (record(name=name, rows=0 if name in dfs else tables[name]) for name in tables),
    )
    increments = (
        table.select(lit(name).alias("name"), lit(1).alias("rows"))
        for name, table in dfs.items()
    )
    return (
        union_all([counts, *increments])
        .groupBy(col("name").alias(name_col))
        .agg(F.sum("rows").alias("row_count"))
    )


def aggregate_cube(
    df: DataFrame, dimensions: Mapping[str, str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by every subset of the string columns in ``dimensions``.

    ``slice_level`` concatenates the grouped columns' mapping keys, or is ``total``. Rolled-up columns are ``ALL``.
    """
    slice_level = concat_ws(
        "_", *(when(grouping(name) == 0, label) for label, name in dimensions.items())
    )
    cube = df.cube(*dimensions.values()).agg(
        slice_level.alias("slice_level"), *aggregates
    )
    return cube.replace("", "total", "slice_level").fillna(
        "ALL", list(dimensions.values())
    )


def fill_gaps(
    counts: DataFrame,
    period_col: str,
    within: Sequence[str] = (),
    start: int | None = None,
) -> DataFrame:
    """Add zero-filled rows for missing periods, up to each group's last period.

    Groups begin at ``start`` if given, else at their first period. ``counts`` must be unique by group and period.
    """
    prev_period = lag(period_col).over(Window.partitionBy(*within).orderBy(period_col))
    period_ranges = counts.withColumn(
        "_from", coalesce(prev_period + 1, lit(start), period_col)
    )
    has_row = col("_period") == col(period_col)
    value_cols = [name for name in counts.columns if name not in (period_col, *within)]
    return period_ranges.withColumn(
        "_period", explode(sequence("_from", period_col))
    ).select(
        *within,
        col("_period").alias(period_col),
        *(when(has_row, col(name)).otherwise(0).alias(name) for name in value_cols),
    )
