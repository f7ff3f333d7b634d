"""Descriptive data profiling for a loan extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnull,
    length,
    lit,
    lower,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DateType, NumericType, StringType

from loanlens.functions.ageing import in_bucket, is_delinquent
from loanlens.functions.columns import record
from loanlens.functions.money import sum_money, round_total
from loanlens.functions.ratios import ratio
from loanlens.operators.frames import aggregate_by_id, literal_rows
from loanlens.operators.intake.rules import NULLABLE_COLUMNS
from loanlens.operators.joins import lookup_join, materialize_for_size_estimate
from loanlens.policy import BUCKETS
from loanlens.schemas import CUSTOMER_ATTRIBUTES

_PROFILED_TYPES = {"double": NumericType, "date": DateType, "string": StringType}


def portfolio_overview(loans: DataFrame) -> DataFrame:
    """Return a single row with the loan count, total principal, average days past due and loan count per bucket."""
    overdue_dpd = when(is_delinquent(), col("dpd"))
    return loans.agg(
        F.count("*").alias("total_loans"),
        round_total(sum_money("loan_amount")).alias("total_exposure"),
        ratio(F.sum("dpd"), F.count("dpd"), 1).alias("avg_dpd"),
        ratio(F.sum(overdue_dpd), F.count(overdue_dpd), 1).alias("avg_overdue_dpd"),
        *(
            count_if(in_bucket(bucket)).alias(
                f"{bucket.name.lower().replace('-', '')}_loans"
            )
            for bucket in BUCKETS
        ),
    )


def profile_columns(loans: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and min/max statistics of each numeric, date or string column.

    Rows are unpivoted and then grouped by column and value, so all columns share one scan and one shuffle.
    """

    def build_value_struct(index, field):
        typed_values = {
            type_name: (
                col(field.name) if isinstance(field.dataType, type_class) else lit(None)
            ).cast(type_name)
            for type_name, type_class in _PROFILED_TYPES.items()
        }
        return record(index=index, **typed_values)

    unpivoted = loans.select(
        inline(
            array(
                *(
                    build_value_struct(index, field)
                    for index, field in enumerate(loans.schema)
                )
            )
        )
    )
    is_null = isnull("double") & isnull("date") & isnull("string")
    profiles = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("index")
        .agg(
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min("double").alias("min_number"),
            F.max("double").alias("max_number"),
            F.min("date").alias("earliest_date"),
            F.max("date").alias("latest_date"),
            F.max(length("string")).alias("max_length"),
        )
    )
    column_structs = (
        record(index=index, column_name=name)
        for index, name in enumerate(loans.columns)
    )
    column_lookup = literal_rows(loans.sparkSession, column_structs)
    null_check_passed = (col("null_count") == 0) | col("column_name").isin(
        *NULLABLE_COLUMNS
    )
    return (
        column_lookup.join(profiles, "index", "left")
        .fillna(0, ["null_count", "distinct_count"])
        .select(
            "column_name",
            "null_count",
            null_check_passed.alias("null_check_passed"),
            *profiles.columns[2:],
        )
    )


def find_customer_conflicts(loans: DataFrame) -> DataFrame:
    """Find customers with conflicting attributes, flagging those that differ only in case or padding.

    Distinct counts are expensive, so a first pass filters down to the few customers whose rows differ.
    """
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    customers = aggregate_by_id(
        loans,
        ["customer_id"],
        (F.min(attributes) != F.max(attributes)).alias("differs"),
    )
    versions = (
        lookup_join(
            loans,
            materialize_for_size_estimate(customers.filter("differs")),
            "customer_id",
        )
        .groupBy("customer_id", *CUSTOMER_ATTRIBUTES)
        .agg(F.count("*").alias("rows"))
    )
    distinct_counts = {
        f"{name.removeprefix('customer_')}_versions": count_distinct(name)
        for name in CUSTOMER_ATTRIBUTES
    }
    normalized_counts = (
        count_distinct(lower(trim(name))) for name in CUSTOMER_ATTRIBUTES
    )
    return (
        versions.groupBy("customer_id")
        .agg(
            F.sum("rows").alias("row_count"),
            *(count.alias(name) for name, count in distinct_counts.items()),
            (greatest(*normalized_counts) <= 1).alias("cosmetic_only"),
        )
        .filter(greatest(*distinct_counts) > 1)
    )
