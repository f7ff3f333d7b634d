"""Pricing and amortization of new loans, and effective interest rates implied by billed instalments."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import pricing
from loanlens.sources.csv_files import write_loans_csv
from loanlens.sources.tables import read_table
from loanlens.storage import new_scratch_path, write_table


def price_new_loans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Calculate each new loan's instalment and first due date, and write ``priced_csv`` and ``summary``."""
    folder = out_dir or new_scratch_path(spark, "pricing")
    priced_loans = pricing.price_loans(read_table(spark, data_dir, "new_loans"))
    write_loans_csv(priced_loans, f"{folder}/priced_csv", mode="overwrite")
    write_table(pricing.pricing_summary(priced_loans), f"{folder}/summary")
    return priced_loans.select(
        "loan_id",
        "loan_amount",
        "interest_rate",
        "tenure_months",
        "emi_amount",
        "due_date",
    )


def amortization_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new loan's instalments, split into interest and principal, until the balance reaches zero."""
    return pricing.amortization_schedule(read_table(spark, data_dir, "new_loans"))


def effective_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the annual rate implied by each billed instalment, including charges, with the stated rate."""
    return pricing.effective_interest_rate(read_table(spark, data_dir, "loan_staging"))
