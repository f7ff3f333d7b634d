"""Write a warehouse folder: the five star schema tables and the rejected rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanlens.operators.warehouse.integrity import find_integrity_violations
from loanlens.operators.warehouse.screening import (
    get_valid_loans,
    rejected_loans,
    validate_loans,
)
from loanlens.operators.warehouse.tables import build_star
from loanlens.storage import scratch, write_tables

STAR_TABLES = (
    "fact_loan_payments",
    "dim_customer",
    "dim_product",
    "dim_branch",
    "dim_date",
)


class IntegrityError(Exception):
    """Raised when the written tables violate a uniqueness, not-null or foreign key constraint."""


def write_star(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the tables, check the integrity of the written star schema, and return all written tables."""
    written = write_tables(tables, folder)
    violations = find_integrity_violations(
        {name: written[name] for name in STAR_TABLES}
    ).collect()
    if violations:
        messages = (
            f"{row.table_name}.{row.column_name} {row.constraint_type}: {row.violations}"
            for row in violations
        )
        raise IntegrityError(f"violations in {folder}: {'; '.join(sorted(messages))}")
    return written


def load_warehouse(
    extract: DataFrame, products: DataFrame, branches: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Validate an extract, write the star schema and ``rejected_loans``, and check the star schema's integrity."""
    with scratch(extract.sparkSession):
        validated_df = validate_loans(extract, products, branches)
        star = build_star(get_valid_loans(validated_df), products, branches)
        # Sort by DPD so that reports filtering on one bucket can skip the Parquet pages of the others.
        star["fact_loan_payments"] = star["fact_loan_payments"].sortWithinPartitions(
            "dpd"
        )
        return write_star(
            {**star, "rejected_loans": rejected_loans(validated_df)}, folder
        )
