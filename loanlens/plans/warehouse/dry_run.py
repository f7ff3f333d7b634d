"""Build warehouse tables from the uncleaned extract and report integrity violations. Nothing is written."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.frames import row_counts
from loanlens.operators.warehouse import integrity, tables
from loanlens.sources.tables import read_table


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer in the extract, taking the attributes from the row with their lowest loan ID."""
    return tables.build_dim_customer(read_table(spark, data_dir, "loan_staging"))


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from the extract's loans with a known product, without checking constraints."""
    return tables.build_fact(
        read_table(spark, data_dir, "loan_staging"),
        read_table(spark, data_dir, "loan_products"),
    )


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with daily counts of loans due and disbursed in the loan book."""
    return tables.calendar_activity(
        tables.build_dim_date(spark), read_table(spark, data_dir, "loan_book")
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the extract and each derived table; a smaller fact table indicates unknown products."""
    extract = read_table(spark, data_dir, "loan_staging")
    products = read_table(spark, data_dir, "loan_products")
    star = tables.build_star(extract, products, read_table(spark, data_dir, "branches"))
    return row_counts({"loan_staging": extract, **star})


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key, not-null and length constraint violations in the fact table and the customer dimension."""
    return integrity.check_constraints(
        {
            "fact_loan_payments": build_fact(spark, data_dir),
            "dim_customer": build_dim_customer(spark, data_dir),
        }
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged rows that reference a customer, product, branch or date missing from the warehouse."""
    dates = tables.build_dim_date(spark).select("full_date")
    dimension_keys = {
        "customer_id": read_table(spark, data_dir, "borrowers").select("customer_id"),
        "product_type": read_table(spark, data_dir, "loan_products").select(
            "product_type"
        ),
        "branch_id": read_table(spark, data_dir, "branches").select("branch_id"),
        "due_date": dates,
        "disbursement_date": dates,
    }
    return integrity.check_foreign_keys(
        read_table(spark, data_dir, "loan_staging"), dimension_keys
    )
