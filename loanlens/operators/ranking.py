"""Distributed ranks, ntiles and running totals for data too large to sort in a single task.

A window function processes all rows of a group in one task. These operators instead split the rows into range
partitions of similar size, compute results within each partition, and offset them by the preceding partitions' totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from loanlens.functions.columns import ColumnOrName, column, int_div
from loanlens.storage import materialize


def _with_range_partition(
    df: DataFrame, order_by: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Range-partition the rows and add ``_slice``, a struct of the ``within`` columns and the ordered partition ID."""
    # Range boundaries are sampled, so materialize the result to give every consumer the same partition IDs.
    partitioned = df.repartitionByRange(*within, *order_by)
    return materialize(
        partitioned.withColumn(
            "_slice", struct(*within, spark_partition_id().alias("_n"))
        ),
        "slices",
    )


def _partition_offset(name: str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(name).over(
            window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        ),
        lit(0),
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``position``, plus ``running_<col>`` and ``total_<col>`` per value column. ``order_by`` must have no ties."""
    partitioned = _with_range_partition(df, order_by)
    global_window = Window.partitionBy()
    subtotals = partitioned.groupBy("_slice").agg(
        count("*").alias("_rows"), *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = subtotals.select(
        "_slice",
        *(
            _partition_offset(name, global_window).alias(f"{name}_before")
            for name in ("_rows", *value_cols)
        ),
        *(
            F.sum(name).over(global_window).alias(f"total_{name}")
            for name in value_cols
        ),
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(offsets, "_slice").select(
        *df.columns,
        (col("_rows_before") + row_number().over(running_window)).alias("position"),
        *(
            (col(f"{name}_before") + F.sum(name).over(running_window)).alias(
                f"running_{name}"
            )
            for name in value_cols
        ),
        *(f"total_{name}" for name in value_cols),
    )


def ntile_from_position(
    position: ColumnOrName, row_count: ColumnOrName, tiles: int
) -> Column:
    """Return the ntile for a 1-based position. Tile sizes differ by at most one row, with larger tiles first."""
    index = column(position) - 1
    total = column(row_count)
    base_size = int_div(total, tiles)
    num_large_tiles = total % tiles
    large_tile_index = int_div(index, base_size + 1)
    small_tile_index = int_div(index - num_large_tiles, greatest(base_size, lit(1)))
    return (greatest(large_tile_index, small_tile_index) + 1).cast("int")


def with_rank_and_tile(
    df: DataFrame,
    score_col: str,
    tie_breakers: Sequence[str],
    tiles: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``position``, ``tile`` and ``rank`` in its group, by descending score with null scores last.

    Rows with equal scores share a rank, leaving gaps; ``tie_breakers`` determines their positions and tiles.
    """
    score_desc = desc_nulls_last(score_col)
    partitioned = _with_range_partition(df, [score_desc, *tie_breakers], within)
    group_keys = [col("_slice")[name] for name in within]
    group_window = Window.partitionBy(*group_keys)
    tie_window = Window.partitionBy(*group_keys, score_col)
    # Only a partition's highest score can also occur in earlier partitions.
    offsets = (
        partitioned.groupBy("_slice", score_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_tied_before", _partition_offset("_rows", tie_window))
        .groupBy("_slice")
        .agg(F.sum("_rows").alias("_rows"), F.max("_tied_before").alias("_tied_before"))
        .withColumns(
            {
                "_before": _partition_offset("_rows", group_window),
                "_all": F.sum("_rows").over(group_window),
            }
        )
    )
    local_window = Window.partitionBy("_slice")
    position = col("_before") + row_number().over(
        local_window.orderBy(score_desc, *tie_breakers)
    )
    local_rank = F.rank().over(local_window.orderBy(score_desc))
    rank = (
        col("_before")
        + local_rank
        - when(local_rank == 1, col("_tied_before")).otherwise(0)
    )
    return partitioned.join(offsets, "_slice").select(
        *df.columns,
        position.alias("position"),
        ntile_from_position(position, "_all", tiles).alias("tile"),
        rank.cast("int").alias("rank"),
    )
