"""Borrower segmentation by repayment behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    when,
)

from loanlens.functions.ageing import is_delinquent
from loanlens.functions.columns import any_of, clamp, round_to_multiple
from loanlens.functions.money import amount_of, divide_totals, sum_money
from loanlens.operators.history.observations import bucketed_observations
from loanlens.policy import MAX_PLAUSIBLE_DPD
from loanlens.storage import materialize

FEATURES = ("overdue_share", "peak_depth", "paid_share")
INITIAL_CELL_WIDTH = 1 / 32
GRID_REFINEMENT_FACTOR = 8
CELLS_PER_SEGMENT = 20


def build_borrower_features(history: DataFrame) -> DataFrame:
    """Compute each borrower's delinquency frequency, peak DPD and paid-to-billed ratio, all scaled to [0, 1]."""
    paid_share = when(
        amount_of("billed") > 0, clamp(divide_totals("paid", "billed"), 0.0, 1.0)
    ).otherwise(1.0)
    return (
        bucketed_observations(history)
        .filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            (count_if(is_delinquent()) / count("*")).alias("overdue_share"),
            clamp(F.max("dpd") / MAX_PLAUSIBLE_DPD, 0.0, 1.0).alias("peak_depth"),
            sum_money("emi_amount").alias("billed"),
            sum_money("amount_paid").alias("paid"),
        )
        .withColumn("paid_share", paid_share)
        .drop("billed", "paid")
    )


def _build_weighted_grid(
    borrowers: DataFrame, min_cells: int, width: float = INITIAL_CELL_WIDTH
) -> tuple[DataFrame, int]:
    """Bin borrowers into a grid over the features and return the non-empty cells and their count.

    The grid is refined only while it has fewer than ``min_cells`` cells, which bounds it at tens of thousands of cells.
    """
    binned = borrowers.groupBy(
        array(*(round_to_multiple(name, width) for name in FEATURES)).alias("cell")
    ).agg(
        count("*").alias("borrowers"),
        array(*map(avg, FEATURES)).alias("mean"),
        any_of(F.min(name) != F.max(name) for name in FEATURES).alias("mixed"),
    )
    # A fixed row order makes k-means initialization deterministic for a given seed.
    cells = materialize(binned.repartition(1).sortWithinPartitions("cell"), "cells")
    num_cells, can_refine = cells.agg(count("*"), bool_or("mixed")).first()
    return (
        _build_weighted_grid(borrowers, min_cells, width / GRID_REFINEMENT_FACTOR)
        if can_refine and num_cells < min_cells
        else (cells, num_cells)
    )


def segment_borrowers(
    history: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each borrower's repayment features and k-means ``segment``, numbered from lowest to highest risk."""
    borrowers = materialize(build_borrower_features(history), "borrowers")
    cells, num_cells = _build_weighted_grid(borrowers, num_segments * CELLS_PER_SEGMENT)
    if num_cells < 2:
        return borrowers.withColumn("segment", lit(1))

    # Only the row solver handles having fewer distinct centroids than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="borrowers",
        maxIter=100,
        tol=1e-3,
        solver="row",
    )
    model = kmeans.fit(cells.withColumn("features", array_to_vector("mean")))
    risk_scores = [
        overdue + depth - paid for overdue, depth, paid in model.clusterCenters()
    ]
    clusters_by_risk = sorted(range(len(risk_scores)), key=risk_scores.__getitem__)
    predictions = model.transform(
        borrowers.withColumn("features", array_to_vector(array(*FEATURES)))
    )
    segment = array_position(lit(clusters_by_risk), col("prediction")).cast("int")
    return predictions.select(*borrowers.columns, segment.alias("segment"))
