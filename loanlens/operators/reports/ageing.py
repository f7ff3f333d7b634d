"""Portfolio distribution across days-past-due (DPD) buckets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
)

from loanlens.functions.ageing import bucket_label, bucket_rank
from loanlens.functions.money import amount_of, pooled, share, round_total
from loanlens.functions.ratios import percent, ratio
from loanlens.operators.star import Star, roll_up
from loanlens.policy import BUCKETS, NPA, UNKNOWN_BUCKET

_SHARE_COLUMNS = ("portfolio_share_pct", "exposure_share_pct")


def _bucket_shares(star: Star) -> DataFrame:
    buckets = star.totals(
        ["bucket_rank"], ["loans", "exposure_total", "dpd_sum", "min_dpd", "max_dpd"]
    )
    global_window = Window.partitionBy()
    return buckets.withColumns(
        {
            "dpd_bucket": coalesce(bucket_label("bucket_rank"), lit(UNKNOWN_BUCKET)),
            "loan_count": col("loans"),
            "total_exposure": amount_of("exposure_total"),
            "avg_dpd": ratio("dpd_sum", "loans", 1),
            "portfolio_share_pct": percent(
                "loans", F.sum("loans").over(global_window), 1
            ),
            "exposure_share_pct": share(
                "exposure_total", pooled("exposure_total", over=global_window), 1
            ),
        }
    )


def sort_by_bucket(report: DataFrame) -> DataFrame:
    """Sort by ``dpd_bucket`` from least to most overdue, with Unknown last."""
    bucket_order = lit([*(bucket.name for bucket in BUCKETS), UNKNOWN_BUCKET])
    return report.orderBy(array_position(bucket_order, col("dpd_bucket")))


def dpd_bucket_summary(star: Star) -> DataFrame:
    """Return loan count, exposure and share per bucket, least overdue first. Negative DPD comes last, as Unknown."""
    return sort_by_bucket(_bucket_shares(star)).select(
        "dpd_bucket",
        "loan_count",
        "total_exposure",
        "avg_dpd",
        *_SHARE_COLUMNS,
        "min_dpd",
        "max_dpd",
    )


def bucket_headline(star: Star) -> DataFrame:
    """Return the bucket summary, unordered, with a distinct customer count instead of the min and max DPD."""
    customers = star.fact.groupBy(bucket_rank().alias("rank")).agg(
        count_distinct("customer_id").alias("customers")
    )
    return (
        _bucket_shares(star)
        .join(customers, col("bucket_rank").eqNullSafe(col("rank")))
        .select(
            "dpd_bucket",
            "loan_count",
            "customers",
            "total_exposure",
            "avg_dpd",
            *_SHARE_COLUMNS,
        )
    )


def portfolio_risk_summary(star: Star) -> DataFrame:
    """Return the size, share and required action for each risk tier. Loans with a negative DPD have a null tier."""
    return (
        _bucket_shares(star)
        .orderBy("bucket_rank")
        .select(
            bucket_label("bucket_rank", "risk_tier").alias("risk_tier"),
            "loan_count",
            round_total("exposure_total").alias("total_exposure"),
            "avg_dpd",
            *_SHARE_COLUMNS,
            bucket_label("bucket_rank", "action").alias("action_required"),
        )
    )


def dpd_by_product(star: Star) -> DataFrame:
    """Return loan count and exposure by product and bucket."""
    return (
        star.totals(["product_id", "bucket_rank"], ["loans", "exposure_total"])
        .join(star.products, "product_id")
        .orderBy("product_type", "bucket_rank")
        .select(
            "product_type",
            bucket_label("bucket_rank").alias("dpd_bucket"),
            col("loans").alias("loan_count"),
            round_total("exposure_total").alias("total_exposure"),
        )
    )


def npa_by_branch_product(star: Star) -> DataFrame:
    """Aggregate non-performing loans by branch name and product, largest exposure first."""
    totals = star.totals(
        ["branch_id", "product_id"], ["loans", "exposure_total", "dpd_sum"], NPA
    )
    enriched = totals.join(star.branches, "branch_id").join(star.products, "product_id")
    return (
        roll_up(enriched, "branch_name", "region", "product_type")
        .select(
            "branch_name",
            "region",
            "product_type",
            col("loans").alias("npa_loan_count"),
            round_total("exposure_total").alias("npa_exposure"),
            ratio("dpd_sum", "loans", 0).alias("avg_dpd_in_npa"),
        )
        .orderBy(desc("npa_exposure"), "branch_name", "region", "product_type")
    )
