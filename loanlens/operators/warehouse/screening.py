"""Validate and deduplicate extract rows before loading them into the warehouse.

Only constraint violations reject a loan. Anomalous amounts, statuses or days past due are left to the quality report.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from loanlens.functions.columns import any_of, first_match
from loanlens.operators.intake.quality import nan_as_null, flag_duplicate_ids
from loanlens.operators.joins import lookup_join, materialize_for_size_estimate
from loanlens.operators.skew import get_shuffle_partitions
from loanlens.operators.warehouse.integrity import exceeds_max_length
from loanlens.policy import CALENDAR_SPAN, MAX_LENGTHS
from loanlens.schemas import CUSTOMERS_SCHEMA, EXTRACT_SCHEMA
from loanlens.storage import materialize

EXCLUDED_COLUMNS = ("interest_rate", "tenure_months", "payment_date", "branch_name")
LOOKUP_KEYS = ("product_type", "branch_id")
DATE_KEYS = ("disbursement_date", "due_date")
CONFLICT_REASON = "conflicting rows for loan_id"
DUPLICATE_REASON = "surplus copy"
COPIES_PER_CHUNK = 10_000


def _with_rejection_reason(
    loans: DataFrame, products: DataFrame, branches: DataFrame, origin: DataFrame
) -> DataFrame:
    """Add a ``reason`` column with the first failed row-level check, or null if all checks pass."""
    required_cols = [
        name for name in EXTRACT_SCHEMA.names if name not in EXCLUDED_COLUMNS
    ]
    free_text_cols = [
        name
        for name in required_cols
        if name in MAX_LENGTHS and name not in LOOKUP_KEYS
    ]
    reason = first_match(
        [
            *((isnull(name), f"missing {name}") for name in required_cols),
            *(
                (exceeds_max_length(name), f"{name} too long")
                for name in free_text_cols
            ),
            *((isnull(f"known_{name}"), f"unknown {name}") for name in LOOKUP_KEYS),
            *(
                (~col(name).between(*CALENDAR_SPAN), f"{name} not in calendar")
                for name in DATE_KEYS
            ),
        ]
    )
    joined = loans
    for name, table in zip(LOOKUP_KEYS, (products, branches), strict=True):
        reference_keys = table.select(name, lit(True).alias(f"known_{name}"))
        joined = lookup_join(joined, reference_keys, name, "left", origin=origin)
    return joined.select(*loans.columns, reason.alias("reason"))


def _explode_duplicates(groups: DataFrame) -> DataFrame:
    """Repeat each ``row`` by its ``copies`` count, setting a rejection ``reason`` on all but the first copy.

    Rows are exploded into chunks and repartitioned first, so no single task has to write every copy of a row.
    """
    total_copies = groups.agg(F.sum("copies")).first()[0] or 0
    chunk_size = max(COPIES_PER_CHUNK, math.isqrt(total_copies))
    last_copy = col("copies") - 1
    first_in_chunk = col("first_in_chunk")
    return (
        groups.withColumn(
            "first_in_chunk", explode(sequence(lit(0), last_copy, lit(chunk_size)))
        )
        .repartition(
            min(total_copies // chunk_size + 1, get_shuffle_partitions(groups)),
            "loan_id",
            first_in_chunk,
        )
        .withColumn("last_in_chunk", least(first_in_chunk + chunk_size - 1, last_copy))
        .withColumn("copy", explode(sequence(first_in_chunk, "last_in_chunk")))
        .select("row.*", when(col("copy") > 0, DUPLICATE_REASON).alias("reason"))
    )


def _flag_duplicates_and_conflicts(df: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on all of a loan's rows if they conflict, or on all but one if they are identical.

    Conflicts are detected by comparing the min and max row, so each id aggregates to one row however often it occurs.
    """
    row_struct = struct(*df.columns)
    aggregated = df.groupBy("loan_id").agg(
        F.min(row_struct).alias("row"),
        count("*").alias("copies"),
        (F.min(row_struct) == F.max(row_struct)).alias("identical"),
    )
    groups = materialize(aggregated, "repeats")
    conflicts = groups.filter(~col("identical")).select(
        "loan_id", lit(CONFLICT_REASON).alias("reason")
    )
    return lookup_join(
        df, materialize_for_size_estimate(conflicts), "loan_id"
    ).unionByName(_explode_duplicates(groups.filter("identical")))


def validate_loans(
    extract: DataFrame, products: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return every extract row with a rejection ``reason``, which is null for valid rows.

    One row is accepted per loan, provided its rows that pass the row-level checks are all identical. After a scan for
    duplicate ids, rows are validated once and written to a table partitioned by outcome, so downstream reads can use
    partition pruning. Only rows with a duplicate id are then compared.
    """
    flagged = flag_duplicate_ids(nan_as_null(extract.select(*EXTRACT_SCHEMA.names)))
    outcome = (
        when(isnotnull("reason"), "rejected")
        .when(col("repeated_id"), "contested")
        .otherwise("loaded")
    )
    validated = _with_rejection_reason(flagged, products, branches, extract).withColumn(
        "outcome", outcome
    )
    partitioned = materialize(
        validated.drop("repeated_id"), "screened", partition_by="outcome"
    )
    valid, rejected, duplicates = (
        partitioned.filter(col("outcome") == name)
        for name in ("loaded", "rejected", "contested")
    )
    resolved = materialize(
        _flag_duplicates_and_conflicts(duplicates.select(*EXTRACT_SCHEMA.names)),
        "settled",
    )
    return (
        valid.withColumn("reason", lit(None))
        .unionByName(rejected)
        .drop("outcome")
        .unionByName(resolved)
    )


def get_valid_loans(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, one per loan id."""
    return validated.filter(col("reason").isNull()).drop("reason")


def rejected_loans(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reasons."""
    return validated.filter(col("reason").isNotNull())


def get_valid_customer_rows(extract: DataFrame) -> DataFrame:
    """Return the rows with a loan id and non-null customer columns within the customer dimension's length limits."""
    is_too_long = any_of(
        exceeds_max_length(name)
        for name in CUSTOMERS_SCHEMA.names
        if name in MAX_LENGTHS
    )
    return extract.dropna(subset=["loan_id", *CUSTOMERS_SCHEMA.names]).filter(
        ~is_too_long
    )
