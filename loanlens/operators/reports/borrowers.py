"""Borrower-level and loan-level portfolio reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
    year,
)

from loanlens.functions.ageing import bucket_label, bucket_rank, is_delinquent
from loanlens.functions.money import (
    amount_of,
    divide_totals,
    sum_money,
    total_from_parts,
)
from loanlens.functions.periods import date_from_id, month_name
from loanlens.operators.enrich import with_dpd_bucket
from loanlens.operators.ranking import with_running_totals
from loanlens.operators.star import Star
from loanlens.policy import UNKNOWN_BUCKET


def loan_details(star: Star, limit: int | None = None) -> DataFrame:
    """Denormalize each loan with a known customer, product, branch and due date. Set ``limit`` for a preview."""
    dated_loans = star.fact.withColumn("due_day", date_from_id("due_date_id")).filter(
        col("due_day").isNotNull()
    )
    details = star.with_dimensions(dated_loans).select(
        "loan_id",
        "customer_name",
        "city",
        "product_type",
        "risk_category",
        "branch_name",
        "region",
        month_name("due_day").alias("month_name"),
        year("due_day").alias("year"),
        "loan_amount",
        "dpd",
        "loan_status",
    )
    return details if limit is None else details.orderBy("loan_id").limit(limit)


def borrower_exposure(star: Star) -> DataFrame:
    """Return each borrower's totals and worst loan: highest DPD, with ties broken by largest amount, then lowest ID."""
    severity_sort_key = struct(-col("dpd").cast("long"), -col("loan_amount"), "loan_id")
    borrowers = star.fact.groupBy("customer_id").agg(
        count("*").alias("loan_count"),
        count_distinct("product_id").alias("product_count"),
        amount_of(sum_money("loan_amount")).alias("total_exposure"),
        amount_of(sum_money("loan_amount", is_delinquent())).alias("overdue_exposure"),
        F.max("dpd").alias("worst_dpd"),
        F.min(severity_sort_key)["loan_id"].alias("worst_loan_id"),
    )
    return borrowers.join(star.customers, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "city",
        *borrowers.columns[1:],
        coalesce(bucket_label(bucket_rank("worst_dpd")), lit(UNKNOWN_BUCKET)).alias(
            "worst_bucket"
        ),
    )


def exposure_concentration(fact: DataFrame) -> DataFrame:
    """Rank overdue borrowers by descending overdue exposure, with individual and cumulative shares of the total."""
    overdue_loans = fact.filter(is_delinquent() & (col("loan_amount") > 0))
    borrowers = overdue_loans.groupBy("customer_id").agg(
        sum_money("loan_amount").alias("overdue")
    )
    amounts = borrowers.select(
        "customer_id", amount_of("overdue").alias("overdue_exposure"), "overdue.*"
    )
    exposure_order = [desc("overdue_exposure"), desc("cents"), "customer_id"]

    def percent_of_total(prefix: str) -> Column:
        amount, total = (
            total_from_parts(col(f"{p}cents"), col(f"{p}rest"))
            for p in (prefix, "total_")
        )
        return divide_totals(amount, total) * 100

    return with_running_totals(amounts, exposure_order, ["cents", "rest"]).select(
        "customer_id",
        "overdue_exposure",
        col("position").alias("borrower_rank"),
        percent_of_total("").alias("share_pct"),
        percent_of_total("running_").alias("cumulative_share_pct"),
    )


def audit_sample(fact: DataFrame, per_stratum: int = 20, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of ``per_stratum`` loans per branch and bucket, weighted to represent the portfolio.

    Loans are selected by a seeded hash of the loan ID, so the sample is deterministic and independent of row order.
    """
    stratum_cols = ["branch_id", "dpd_bucket"]
    loans = with_dpd_bucket(fact, UNKNOWN_BUCKET)
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        xxhash64(lit(seed), "loan_id"), "loan_id"
    )
    # Spark also applies the window limit map-side, so few rows are shuffled even for a large stratum.
    sampled = loans.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= per_stratum
    )
    stratum_sizes = loans.groupBy(*stratum_cols).agg(count("*").alias("stratum_loans"))
    weight = col("stratum_loans") / least("stratum_loans", lit(per_stratum))
    return sampled.join(stratum_sizes, stratum_cols).select(
        "loan_id",
        *stratum_cols,
        "loan_amount",
        "stratum_loans",
        weight.alias("sample_weight"),
    )
