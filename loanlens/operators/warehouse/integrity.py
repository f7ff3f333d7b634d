"""Key, not-null and length constraint checks. File storage does not enforce them, so violations are counted instead."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from loanlens.functions.columns import record
from loanlens.operators.frames import literal_rows, union_all
from loanlens.policy import MAX_LENGTHS


def exceeds_max_length(col_name: str) -> Column:
    """Return whether a string column's value exceeds its maximum length in the warehouse."""
    return length(col_name) > MAX_LENGTHS[col_name]


def _check_table_constraints(
    table_name: str, table: DataFrame, lengths: bool
) -> DataFrame:
    def build_check(col_name, constraint, violations):
        return record(
            table_name=table_name,
            column_name=col_name,
            constraint_type=constraint,
            rows_checked=count("*"),
            violations=violations,
        )

    key = table.columns[0]
    string_cols = [name for name in table.columns if lengths and name in MAX_LENGTHS]
    row_checks = [
        *(
            build_check(name, "not_null", count_if(isnull(name)))
            for name in table.columns
        ),
        *(
            build_check(name, "max_length", count_if(exceeds_max_length(name)))
            for name in string_cols
        ),
    ]
    # Aggregate separately so that the distinct-key shuffle does not include all the other counters.
    primary_key_checks = [
        build_check(key, "primary_key", count(key) - count_distinct(key))
    ]
    return union_all(
        table.agg(array(*checks).alias("results")).select(inline("results"))
        for checks in (row_checks, primary_key_checks)
    )


def check_constraints(
    tables: Mapping[str, DataFrame], lengths: bool = True
) -> DataFrame:
    """Count violations per table, column and constraint. All columns are required; the first is the primary key."""
    return union_all(
        _check_table_constraints(name, table, lengths) for name, table in tables.items()
    )


def check_foreign_keys(df: DataFrame, references: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphan rows and values per foreign key against its single-column table of unique keys. Nulls are skipped.

    Values of all columns are counted in a single scan before the join, so each distinct value is looked up only once.
    """
    col_types = {name: df.schema[name].dataType.simpleString() for name in references}
    fields_by_type = {
        dtype: f"as_{index}"
        for index, dtype in enumerate(dict.fromkeys(col_types.values()))
    }

    def build_key_struct(name: str) -> Column:
        values = {
            field: col(name) if dtype == col_types[name] else lit(None).cast(dtype)
            for dtype, field in fields_by_type.items()
        }
        return record(column_name=name, **values)

    typed_counts = (
        df.select(inline(array(*map(build_key_struct, references))))
        .groupBy("column_name", *fields_by_type.values())
        .count()
    )
    value_counts = typed_counts.withColumn(
        "value",
        coalesce(*(col(field).cast("string") for field in fields_by_type.values())),
    )
    reference_keys = union_all(
        table.select(
            lit(name).alias("column_name"),
            table[0].cast("string").alias("value"),
            lit(1).alias("known"),
        )
        for name, table in references.items()
    )
    joined = value_counts.filter(isnotnull("value")).join(
        reference_keys, ["column_name", "value"], "left"
    )
    zero_counts = literal_rows(
        df.sparkSession,
        (record(column_name=name, count=0, orphan=False) for name in references),
    )
    return (
        zero_counts.unionByName(
            joined.select("column_name", "count", isnull("known").alias("orphan"))
        )
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("rows_checked"),
            F.sum(when(col("orphan"), col("count")).otherwise(0)).alias("orphan_rows"),
            count_if("orphan").alias("orphan_values"),
        )
        .withColumn("passed", col("orphan_rows") == 0)
    )


def find_integrity_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the failed key and not-null checks for the five warehouse tables. The result is empty if all pass."""
    date_keys = tables["dim_date"].select("date_id")
    foreign_keys = {
        "customer_id": tables["dim_customer"].select("customer_id"),
        "product_id": tables["dim_product"].select("product_id"),
        "branch_id": tables["dim_branch"].select("branch_id"),
        "due_date_id": date_keys,
        "disbursement_date_id": date_keys,
    }
    orphans = check_foreign_keys(tables["fact_loan_payments"], foreign_keys).select(
        lit("fact_loan_payments").alias("table_name"),
        "column_name",
        lit("foreign_key").alias("constraint_type"),
        "rows_checked",
        col("orphan_rows").alias("violations"),
    )
    return (
        check_constraints(tables, lengths=False)
        .unionByName(orphans)
        .filter(col("violations") > 0)
    )
