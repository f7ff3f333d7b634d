"""Full and incremental loads. Each run publishes a new version of its tables or leaves them unchanged."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.frames import row_counts
from loanlens.operators.warehouse.screening import (
    get_valid_loans,
    rejected_loans,
    validate_loans,
    get_valid_customer_rows,
)
from loanlens.operators.warehouse.tables import build_dim_customer, build_fact
from loanlens.sources.merged_table import MergedTable
from loanlens.sources.tables import read_table
from loanlens.sources.versions import VersionStore
from loanlens.sources.warehouse import load_warehouse
from loanlens.storage import materialize, new_scratch_path, scratch
from loanlens.streaming.history import HistoryMerge
from loanlens.streaming.job import read_feed

DELIVERY_CUTOFFS = (datetime(2024, 1, 1, tzinfo=UTC),)


def load_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the extract, publish it after validation, and return the row counts."""
    store = VersionStore(spark, out_dir or new_scratch_path(spark, "warehouse"))
    extract = read_table(spark, data_dir, "loan_staging")
    products = read_table(spark, data_dir, "loan_products")
    draft_dir = store.draft()
    written_tables = load_warehouse(
        extract, products, read_table(spark, data_dir, "branches"), draft_dir
    )
    store.publish(draft_dir)
    return row_counts({"loan_staging": extract, **written_tables})


def merge_loans(book: MergedTable, data_dir: str, merge_id: str | None = None) -> int:
    """Upsert the extract into ``book``, seeded from ``data_dir`` on the first run. Return the new version."""
    read_input = partial(read_table, book.spark, data_dir)
    book.start_from(partial(read_input, "loan_book"))
    with scratch(book.spark):
        validated = validate_loans(
            read_input("loan_staging"),
            read_input("loan_products"),
            read_input("branches"),
        )
        updates = build_fact(get_valid_loans(validated), read_input("loan_products"))
        return book.merge(updates, merge_id, rejected_loans=rejected_loans(validated))


def merge_customers(
    borrowers: MergedTable, data_dir: str, merge_id: str | None = None
) -> int:
    """Upsert the extract into ``borrowers``, seeded from ``data_dir`` on the first run. Return the new version."""
    read_input = partial(read_table, borrowers.spark, data_dir)
    borrowers.start_from(partial(read_input, "borrowers"))
    with scratch(borrowers.spark):
        updates = materialize(
            build_dim_customer(get_valid_customer_rows(read_input("loan_staging"))),
            "incoming",
        )
        return borrowers.merge(updates, merge_id)


def upsert_loan_book(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the extract's valid loans into the stored loan book, and write the other rows to ``rejected_loans``."""
    book = MergedTable(
        spark, out_dir or new_scratch_path(spark, "loan_book"), "loan_book"
    )
    return book.with_change_type(merge_loans(book, data_dir))


def upsert_borrowers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the extract's complete customer records into the stored customer dimension."""
    borrowers = MergedTable(
        spark, out_dir or new_scratch_path(spark, "borrowers"), "borrowers"
    )
    return borrowers.with_change_type(merge_customers(borrowers, data_dir))


def merge_loan_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Merge new feed files into the stored loan-month table, in one batch per period between ``cutoffs``.

    Each batch writes only its own records. An interrupted run resumes from the incomplete batch.
    """
    return HistoryMerge(spark, data_dir, out_dir, cutoffs).catch_up(
        read_feed(spark, data_dir, "loan_history")
    )
