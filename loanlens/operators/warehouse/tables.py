"""Build the five star schema tables from an extract. No validation is performed here."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    dayofmonth,
    isnotnull,
    lit,
    month,
    posexplode,
    quarter,
    struct,
    weekday,
    year,
)

from loanlens.functions.periods import date_id, month_name
from loanlens.operators.joins import lookup_join
from loanlens.policy import CALENDAR_SPAN
from loanlens.schemas import (
    BRANCHES_SCHEMA,
    CUSTOMER_ATTRIBUTES,
    FACT_SCHEMA,
    PRODUCTS_SCHEMA,
)

_SATURDAY = 5


def build_dim_customer(loans: DataFrame) -> DataFrame:
    """Build one row per customer from their lowest loan id, breaking ties by ascending attributes, nulls first."""
    first_loan = F.min(struct("loan_id", *CUSTOMER_ATTRIBUTES))
    attributes = (first_loan[name].alias(name) for name in CUSTOMER_ATTRIBUTES)
    return (
        loans.filter(isnotnull("customer_id")).groupBy("customer_id").agg(*attributes)
    )


def build_dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension with risk categories and principal limits."""
    return products.select(*PRODUCTS_SCHEMA.names)


def build_dim_branch(branches: DataFrame) -> DataFrame:
    """Build the branch dimension with names and regions."""
    return branches.select(*BRANCHES_SCHEMA.names)


def build_dim_date(
    spark: SparkSession, start: date = CALENDAR_SPAN[0], end: date = CALENDAR_SPAN[1]
) -> DataFrame:
    """Build the date dimension with one row per day from ``start`` to ``end``, inclusive."""
    day = date_add(lit(start), col("id").cast("int"))
    return spark.range((end - start).days + 1, numPartitions=1).select(
        date_id(day).alias("date_id"),
        day.alias("full_date"),
        dayofmonth(day).alias("day"),
        month(day).alias("month"),
        month_name(day).alias("month_name"),
        quarter(day).alias("quarter"),
        year(day).alias("year"),
        (weekday(day) >= _SATURDAY).alias("is_weekend"),
    )


def build_fact(loans: DataFrame, products: DataFrame) -> DataFrame:
    """Build the fact table with a product id and two yyyyMMdd date keys. Loans with an unknown product are dropped."""
    return (
        lookup_join(loans, products, "product_type")
        .withColumns(
            {
                "due_date_id": date_id("due_date"),
                "disbursement_date_id": date_id("disbursement_date"),
            }
        )
        .select(*FACT_SCHEMA.names)
    )


def build_star(
    loans: DataFrame, products: DataFrame, branches: DataFrame
) -> dict[str, DataFrame]:
    """Build all five tables, keyed by table name."""
    return {
        "fact_loan_payments": build_fact(loans, products),
        "dim_customer": build_dim_customer(loans),
        "dim_product": build_dim_product(products),
        "dim_branch": build_dim_branch(branches),
        "dim_date": build_dim_date(loans.sparkSession),
    }


def calendar_activity(dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the date dimension with the number of loans due and disbursed on each day."""
    date_keys = fact.select(
        posexplode(array("due_date_id", "disbursement_date_id")).alias(
            "role", "date_id"
        )
    )
    counts = date_keys.groupBy("date_id").agg(
        count_if(col("role") == 0).alias("loans_due"),
        count_if(col("role") == 1).alias("loans_disbursed"),
    )
    return (
        dim_date.join(counts, "date_id", "left")
        .fillna(0, ["loans_due", "loans_disbursed"])
        .orderBy("date_id")
    )
