"""Generate sample data: product and branch reference tables, and any number of synthetic loans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit, struct
from pyspark.sql.types import StructType

from loanlens.operators.frames import literal_rows
from loanlens.operators.synthesis import KeyedRandom, generate_synthetic_extract
from loanlens.schemas import BRANCHES_SCHEMA, PRODUCTS_SCHEMA
from loanlens.sources.csv_files import write_loans_csv
from loanlens.sources.tables import CSV_FOLDER, table_path

# Product reference data: ID, name, risk category, minimum and maximum principal.
SAMPLE_PRODUCTS = (
    (1, "Personal Loan", "High", 50_000, 500_000),
    (2, "Auto Loan", "Medium", 200_000, 1_500_000),
    (3, "Home Loan", "Low", 500_000, 2_000_000),
    (4, "Business Loan", "High", 100_000, 2_000_000),
    (5, "Gold Loan", "Medium", 50_000, 300_000),
)

# Branch reference data: ID, name and region.
SAMPLE_BRANCHES = (
    ("BR-01", "Mumbai Central", "West"),
    ("BR-02", "Delhi North", "North"),
    ("BR-03", "Bangalore East", "South"),
    ("BR-04", "Chennai South", "South"),
    ("BR-05", "Hyderabad West", "South"),
    ("BR-06", "Pune Central", "West"),
    ("BR-07", "Kolkata North", "East"),
    ("BR-08", "Ahmedabad East", "West"),
    ("BR-09", "Mumbai West", "West"),
    ("BR-10", "Delhi South", "North"),
)


def _create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    return literal_rows(spark, (struct(*map(lit, row)).cast(schema) for row in rows))


def build_sample_products(spark: SparkSession) -> DataFrame:
    """Build the product reference table for sample loans."""
    return _create_dataframe(spark, SAMPLE_PRODUCTS, PRODUCTS_SCHEMA)


def build_sample_branches(spark: SparkSession) -> DataFrame:
    """Build the branch reference table for sample loans."""
    return _create_dataframe(spark, SAMPLE_BRANCHES, BRANCHES_SCHEMA)


def synthesize_loans(
    spark: SparkSession, num_loans: int, seed: int = 42, num_agents: int = 15
) -> DataFrame:
    """Generate a loan extract spread evenly over the sample products and branches. Customers may have several loans."""
    rng = KeyedRandom("id", seed)
    ids = spark.range(1, num_loans + 1).select(
        format_string("LN-%013d", "id").alias("loan_id"),
        format_string("CUST-%013d", rng.number("customer", 1, 2 * num_loans)).alias(
            "customer_id"
        ),
        format_string("AGT-%06d", rng.number("agent", 1, num_agents)).alias("agent_id"),
        rng.choice("product", [product_id for product_id, *_ in SAMPLE_PRODUCTS]).alias(
            "product_id"
        ),
        rng.choice("branch", [branch_id for branch_id, *_ in SAMPLE_BRANCHES]).alias(
            "branch_id"
        ),
    )
    return generate_synthetic_extract(
        ids, build_sample_products(spark), build_sample_branches(spark), seed
    )


def write_sample_delivery(
    spark: SparkSession, data_dir: str, num_loans: int, seed: int = 42
) -> None:
    """Write synthetic CSV files and the reference tables to a new data folder. Existing data is never overwritten."""
    build_sample_products(spark).write.parquet(
        table_path(spark, data_dir, "loan_products")
    )
    build_sample_branches(spark).write.parquet(table_path(spark, data_dir, "branches"))
    write_loans_csv(
        synthesize_loans(spark, num_loans, seed), f"{data_dir}/{CSV_FOLDER}"
    )
