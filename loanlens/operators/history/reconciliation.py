"""Reconcile the loan book with the servicing feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, struct, when

from loanlens.functions.periods import month_label
from loanlens.operators.frames import aggregate_by_id
from loanlens.operators.history.observations import with_month

COMPARED = ("dpd", "loan_status", "loan_amount", "branch_id", "agent_id")


def reconcile_book_with_feed(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Return feed loans missing from the book or whose latest report differs from it. Nulls are not mismatches."""
    report = struct("month", "record_id", *COMPARED)
    latest_reports = aggregate_by_id(
        with_month(history), ["loan_id"], F.max(report).alias("feed")
    )
    joined = latest_reports.join(
        fact.select("loan_id", struct(*COMPARED).alias("book")), "loan_id", "left"
    )
    diff_cols = concat_ws(
        ",",
        *(when(col(f"book.{name}") != col(f"feed.{name}"), name) for name in COMPARED),
    )
    in_book = isnotnull("book")
    return joined.filter(~in_book | (diff_cols != "")).select(
        "loan_id",
        when(in_book, "differs").otherwise("not_in_book").alias("finding"),
        when(in_book, diff_cols).alias("differing_columns"),
        "feed.record_id",
        month_label("feed.month").alias("year_month"),
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in COMPARED
            for side in ("book", "feed")
        ),
    )
