"""Collection performance of branches and regions.

Collection efficiency is the share of loans with any payment. In these reports ``par_pct`` is the delinquent share by
loan count; the share by amount is ``exposure_at_risk_pct``. Window functions here process at most one row per branch in
the branch dimension.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, first, ntile, when

from loanlens.functions.money import ratio_of_shares, share, round_total
from loanlens.functions.ratios import ratio_sort_key, percent, ratio
from loanlens.operators.star import Star, combined, roll_up


def _branch_totals(star: Star, *measures: str) -> DataFrame:
    return star.totals(["branch_id"], ["loans", "collected_loans", *measures]).join(
        star.branches, "branch_id"
    )


def branch_efficiency(star: Star, top: int = 3, attention_from: int = 8) -> DataFrame:
    """Return a scorecard for each branch, ranked by collection efficiency.

    Ranks up to ``top`` are labelled "Top Performer", and ranks from ``attention_from`` onwards "Needs Attention".
    """
    totals = _branch_totals(
        star,
        "delinquent_loans",
        "npa_loans",
        "exposure_total",
        "delinquent_total",
        "billed_total",
        "paid_total",
        "delinquent_dpd_sum",
    )
    metrics = totals.select(
        "branch_id",
        "branch_name",
        "region",
        col("loans").alias("total_loans"),
        "collected_loans",
        "delinquent_loans",
        "npa_loans",
        round_total("exposure_total").alias("total_exposure"),
        round_total("paid_total").alias("total_collected"),
        percent("collected_loans", "loans").alias("collection_efficiency_pct"),
        share("paid_total", "billed_total").alias("emi_collection_rate_pct"),
        percent("delinquent_loans", "loans").alias("par_pct"),
        percent("npa_loans", "loans").alias("npa_rate_pct"),
        share("delinquent_total", "exposure_total").alias("exposure_at_risk_pct"),
        ratio("delinquent_dpd_sum", "delinquent_loans", 1).alias("avg_dpd_delinquent"),
    )
    ranked = metrics.withColumns(
        {
            "efficiency_rank": F.rank().over(
                Window.orderBy(desc("collection_efficiency_pct"))
            ),
            "par_rank": F.rank().over(Window.orderBy("par_pct")),
        }
    )
    rank = col("efficiency_rank")
    label = (
        when(rank <= top, "Top Performer")
        .when(rank >= attention_from, "Needs Attention")
        .otherwise("Average")
    )
    return ranked.withColumn("performance_label", label).orderBy(rank, "branch_id")


def branch_product_performance(star: Star) -> DataFrame:
    """Return collection and delinquency metrics per product within each branch name, highest efficiency first."""
    totals = star.totals(
        ["branch_id", "product_id"],
        ["loans", "collected_loans", "delinquent_loans", "npa_loans"],
    )
    enriched = totals.join(star.branches, "branch_id").join(star.products, "product_id")
    return (
        roll_up(enriched, "branch_name", "region", "product_type")
        .select(
            "branch_name",
            "region",
            "product_type",
            col("loans").alias("total_loans"),
            "collected_loans",
            percent("collected_loans", "loans").alias("collection_efficiency_pct"),
            percent("delinquent_loans", "loans").alias("par_pct"),
            col("npa_loans").alias("npa_count"),
        )
        .orderBy(
            "branch_name", desc("collection_efficiency_pct"), "region", "product_type"
        )
    )


def region_performance(star: Star) -> DataFrame:
    """Aggregate branch metrics by region and rank by unrounded efficiency. Branches are counted by distinct name."""
    branches = _branch_totals(star, "delinquent_loans", "exposure_total", "paid_total")
    efficiency_window = Window.orderBy(
        ratio_sort_key("collected_loans", "loans").desc()
    )
    return (
        branches.groupBy("region")
        .agg(count_distinct("branch_name").alias("branch_count"), *combined(branches))
        .select(
            "region",
            "branch_count",
            col("loans").alias("total_loans"),
            "collected_loans",
            "delinquent_loans",
            round_total("exposure_total").alias("total_exposure"),
            round_total("paid_total").alias("total_collected"),
            percent("collected_loans", "loans").alias(
                "region_collection_efficiency_pct"
            ),
            percent("delinquent_loans", "loans").alias("region_par_pct"),
            F.rank().over(efficiency_window).alias("region_rank"),
        )
        .orderBy("region_rank", "region")
    )


def branch_quartile_gap(star: Star, tiles: int = 4) -> DataFrame:
    """Aggregate branches by efficiency quartile, with each at-risk share as a multiple of the top quartile's."""
    efficiency_window = Window.orderBy(
        ratio_sort_key("collected_loans", "loans").desc(), "branch_id"
    )
    branches = _branch_totals(star, "exposure_total", "delinquent_total")
    quartiles = (
        branches.withColumn("quartile", ntile(tiles).over(efficiency_window))
        .groupBy("quartile")
        .agg(count("*").alias("branch_count"), *combined(branches))
    )
    at_risk_cols = ("delinquent_total", "exposure_total")
    top_quartile_totals = tuple(
        first(name).over(Window.orderBy("quartile")) for name in at_risk_cols
    )
    return quartiles.select(
        "quartile",
        "branch_count",
        col("loans").alias("total_loans"),
        percent("collected_loans", "loans").alias("collection_efficiency_pct"),
        share(*at_risk_cols).alias("exposure_at_risk_pct"),
        ratio_of_shares(at_risk_cols, top_quartile_totals, 2).alias("risk_vs_best"),
    ).orderBy("quartile")
