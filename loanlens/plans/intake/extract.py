"""Data quality checks and profiling for the staged extract, ``loan_staging``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlens.operators.intake import profiling, quality
from loanlens.sources.tables import read_table
from loanlens.storage import (
    materialize,
    new_scratch_path,
    scratch,
    write_partitioned,
    write_table,
    write_tables,
)


def write_quality_report(
    extract: DataFrame, products: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Run all eight checks; write and return ``rules``, ``bucket_mix``, ``disbursement_dates`` and ``summary``."""
    with scratch(extract.sparkSession):
        metrics = materialize(
            quality.compute_quality_metrics(extract, products), "tallies"
        )
        outputs = {
            "rules": quality.build_rule_report(extract, products, metrics),
            "bucket_mix": quality.bucket_mix(metrics),
            "disbursement_dates": quality.disbursement_dates(metrics),
        }
        written_tables = write_tables(outputs, folder)
    return {
        **written_tables,
        "summary": write_table(
            quality.quality_summary(written_tables["rules"]), f"{folder}/summary"
        ),
    }


def validate_loan_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the extract's quality report and return the result of every rule. Failed rules do not fail the job."""
    extract = read_table(spark, data_dir, "loan_staging")
    products = read_table(spark, data_dir, "loan_products")
    return write_quality_report(
        extract, products, out_dir or new_scratch_path(spark, "quality")
    )["rules"]


def flag_invalid_loans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the extract as ``loans/verdict=flagged`` and ``loans/verdict=clean``, and list the flagged rows."""
    extract = read_table(spark, data_dir, "loan_staging")
    products = read_table(spark, data_dir, "loan_products")
    path = f"{out_dir or new_scratch_path(spark, 'review')}/loans"
    with scratch(spark):
        loans = write_partitioned(
            quality.with_quality_flags(extract, products),
            path,
            "verdict",
            ["flagged", "clean"],
        )
    return loans.filter(col("verdict") == "flagged").select(
        "loan_id", "customer_id", *quality.QUALITY_FLAGS
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row data quality summary of the extract, without writing a report."""
    extract = read_table(spark, data_dir, "loan_staging")
    products = read_table(spark, data_dir, "loan_products")
    return quality.quality_summary(quality.build_rule_report(extract, products))


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each required column."""
    return quality.check_nulls(read_table(spark, data_dir, "loan_staging"))


def check_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loan IDs, distinguishing exact duplicates from conflicting records."""
    return quality.check_duplicate_ids(read_table(spark, data_dir, "loan_staging"))


def check_status_dpd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans whose status is inconsistent with their days past due."""
    return quality.check_status_dpd(read_table(spark, data_dir, "loan_staging"))


def check_payment_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments without a date and payment dates without a payment."""
    return quality.check_payment_consistency(
        read_table(spark, data_dir, "loan_staging")
    )


def check_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disbursements outside the lending period and report the earliest and latest dates."""
    return quality.check_date_range(read_table(spark, data_dir, "loan_staging"))


def check_dpd_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans with negative or implausibly high days past due."""
    return quality.check_dpd_range(read_table(spark, data_dir, "loan_staging"))


def bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the extract's DPD bucket distribution with the expected distribution."""
    return quality.bucket_distribution(read_table(spark, data_dir, "loan_staging"))


def check_amount_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check loan amounts against each product's allowed range."""
    extract = read_table(spark, data_dir, "loan_staging")
    products = read_table(spark, data_dir, "loan_products")
    return quality.check_amount_ranges(extract, products)


def profile_loan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, minimum and maximum of each column."""
    return profiling.profile_columns(read_table(spark, data_dir, "loan_staging"))


def customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting attributes across loans, which the deduplicated customer dimension would hide."""
    return profiling.find_customer_conflicts(
        read_table(spark, data_dir, "loan_staging")
    )


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the extract in one row: loan count, principal, mean days past due and bucket sizes."""
    return profiling.portfolio_overview(read_table(spark, data_dir, "loan_staging"))
