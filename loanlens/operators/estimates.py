"""Approximate aggregations that use fixed-size sketches to avoid shuffling every loan or borrower."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from loanlens.functions.ageing import is_delinquent
from loanlens.functions.periods import month_label, month_number
from loanlens.operators.frames import aggregate_cube
from loanlens.operators.joins import lookup_join
from loanlens.operators.star import Star

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MERGE_LANES = 256


def approx_overdue_percentiles(star: Star, sketch_size: int = 4096) -> DataFrame:
    """Estimate p50, p90 and p99 of DPD and loan amount for delinquent loans, by region and product.

    Each estimate comes from a KLL sketch and is an actual value in the group. At the default sketch size, the
    normalised rank error is below 0.07% with 99% confidence.
    """
    measures = ["dpd", "loan_amount"]
    overdue = star.fact.filter(is_delinquent())
    loans = lookup_join(
        lookup_join(overdue, star.branches, "branch_id"),
        star.products,
        "product_id",
        origin=overdue,
    )
    sketches = (
        kll_sketch_agg_double(col(name).cast("double"), sketch_size).alias(name)
        for name in measures
    )
    ranks = lit(list(QUANTILES.values()))
    estimates = (
        kll_sketch_get_quantile_double(kll_merge_agg_double(name), ranks).alias(name)
        for name in measures
    )
    # Each scan task builds a sketch per group. Merge in two stages so that no single task merges all of a group's.
    return (
        loans.withColumn("lane", spark_partition_id() % MERGE_LANES)
        .groupBy("region", "product_type", "lane")
        .agg(count("*").alias("loan_count"), *sketches)
        .groupBy("region", "product_type")
        .agg(F.sum("loan_count").alias("loan_count"), *estimates)
        .unpivot(
            ["region", "product_type", "loan_count"], measures, "measure", "estimates"
        )
        .select(
            "region",
            "product_type",
            "measure",
            "loan_count",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def _overdue_reports(history: DataFrame) -> DataFrame:
    return history.filter(is_delinquent() & col("customer_id").isNotNull())


def approx_delinquent_borrowers(
    history: DataFrame, branches: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the distinct count of borrowers ever reported overdue, as a cube over region and month.

    Builds one HyperLogLog sketch per region and month, then unions them for the coarser levels. With 14 bits, the
    standard error is 0.8%.
    """
    sketches = (
        lookup_join(_overdue_reports(history), branches, "branch_id")
        .groupBy("region", month_number("due_date").alias("month"))
        .agg(hll_sketch_agg(xxhash64("customer_id"), sketch_bits).alias("sketch"))
        .withColumn("year_month", month_label("month"))
    )
    borrower_count = hll_sketch_estimate(hll_union_agg("sketch")).alias(
        "delinquent_borrowers"
    )
    cube = aggregate_cube(
        sketches, {"region": "region", "month": "year_month"}, [borrower_count]
    )
    return cube.select("slice_level", "region", "year_month", "delinquent_borrowers")


def approx_heavy_borrowers(history: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find borrowers that account for more than ``min_share`` of all overdue reports, including duplicates.

    A frequent-items sketch yields at most ``1 / min_share`` candidates with no false negatives. A second pass counts
    each candidate exactly and combines all other borrowers into a single group.
    """
    reports = _overdue_reports(history)
    candidate_ids = reports.freqItems(["customer_id"], support=min_share).first()[0]
    group_key = when(col("customer_id").isin(candidate_ids), col("customer_id"))
    return (
        reports.groupBy(group_key.alias("customer_id"))
        .agg(count("*").alias("overdue_reports"))
        .withColumn(
            "total_reports", F.sum("overdue_reports").over(Window.partitionBy())
        )
        .filter(
            col("customer_id").isNotNull()
            & (col("overdue_reports") >= min_share * col("total_reports"))
        )
        .orderBy(desc("overdue_reports"), "customer_id")
    )
