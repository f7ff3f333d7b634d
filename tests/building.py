"""Builders for small test input tables. All people, loans and places are fictional."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loanlens.operators.star import Star
from loanlens.schemas import EXTRACT_SCHEMA, INPUT_SCHEMAS

CSV_HEADER = ",".join(EXTRACT_SCHEMA.names)

PRODUCTS = [
    dict(zip(INPUT_SCHEMAS["loan_products"].names, product, strict=True))
    for product in [
        (1, "Cash", "High", 1000.0, 500_000.0),
        (2, "Car", "Medium", 50_000.0, 900_000.0),
        (3, "Roof", "Low", 100.5, 100_000.0),
        (4, "Unused", "Low", 1.0, 2.0),
    ]
]
BRANCHES = [
    {"branch_id": f"B{number}", "branch_name": name, "region": region}
    for number, (name, region) in enumerate(
        [
            ("Quay", "West"),
            ("Mill", "North"),
            ("Ford", "South"),
            ("Hill", "West"),
            ("Quay", "West"),
            ("Mill", "South"),
            ("Éperon", "North"),
            ("Dock", "South"),
            ("Yard", "North"),
            ("Idle", "East"),
        ],
        start=1,
    )
]


def customer(customer_id="C1", **changes):
    """Build a ``borrowers`` row."""
    defaults = {
        "customer_name": "Ana Test",
        "age": 30,
        "gender": "Female",
        "city": "Alby",
    }
    return {"customer_id": customer_id} | defaults | changes


def make_extract_row(loan_id="L1", **changes):
    """Build an extract row whose defaults pass all validation rules."""
    defaults = {
        "product_type": "Cash",
        "loan_amount": 100_000.0,
        "interest_rate": 12.0,
        "tenure_months": 12,
        "disbursement_date": date(2022, 1, 10),
        "due_date": date(2022, 2, 9),
        "payment_date": date(2022, 2, 9),
        "emi_amount": 8884.88,
        "amount_paid": 8884.88,
        "dpd": 0,
        "branch_id": "B1",
        "branch_name": "Quay",
        "agent_id": "A1",
        "agent_name": "Bo Test",
        "loan_status": "Active",
    }
    return {"loan_id": loan_id} | customer() | defaults | changes


def make_book_row(loan_id="L1", **changes):
    """Build a ``loan_book`` row."""
    foreign_keys = {
        "product_id": 1,
        "due_date_id": 20220209,
        "disbursement_date_id": 20220110,
    }
    return make_extract_row(loan_id, **foreign_keys | changes)


def make_history_row(record_id, loan_id, month, dpd, **changes):
    """Build a ``loan_history`` row for the given month (0 is January 2022), recorded five days after its due date."""
    due_date = date(2022 + month // 12, month % 12 + 1, 10)
    recorded_at = datetime(
        due_date.year, due_date.month, due_date.day, tzinfo=UTC
    ) + timedelta(days=5)
    return make_book_row(
        loan_id,
        **{
            "record_id": record_id,
            "due_date": due_date,
            "dpd": dpd,
            "recorded_at": recorded_at,
        }
        | changes,
    )


def make_loan_history(loan_id, monthly_dpds, first_record=0, **changes):
    """Build one ``loan_history`` row per month from the given days past due; ``...`` skips a month."""
    return [
        make_history_row(first_record + month, loan_id, month, dpd, **changes)
        for month, dpd in enumerate(monthly_dpds)
        if dpd is not ...
    ]


def make_csv_line(**overrides):
    """Build a CSV line for a valid loan, overriding the given fields with raw text."""
    return ",".join(
        overrides.get(name, str(value)) for name, value in make_extract_row().items()
    )


def make_csv_rows(file_name, lines):
    """Build ``loan_csv_lines`` rows from a file's lines."""
    return [
        {"file_name": file_name, "line_no": number, "raw_line": line}
        for number, line in enumerate(lines, start=1)
    ]


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from the rows using the input table's schema."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def create_loan_book(spark, loans, customers=None):
    """Create a star schema from the given loans with the default products and branches."""
    return Star(
        create_input_df(spark, "loan_book", loans),
        create_input_df(
            spark, "borrowers", [customer()] if customers is None else customers
        ),
        create_input_df(spark, "loan_products", PRODUCTS),
        create_input_df(spark, "branches", BRANCHES),
    )


def append_input_file(data_dir, table_name, rows):
    """Append a Parquet file to an input table and return the file's path."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(_to_arrow_table(table_name, rows), path)
    return path


def write_input_tables(path, files=1, **tables):
    """Write each input table as ``files`` Parquet files and return the directory path.

    Omitted tables are empty, except for products and branches, which use the default rows.
    """
    rows_by_table = {"loan_products": PRODUCTS, "branches": BRANCHES} | tables
    for table_name in INPUT_SCHEMAS:
        for index in range(files):
            append_input_file(
                path, table_name, rows_by_table.get(table_name, [])[index::files]
            )
    return str(path)


def values(df, *columns):
    """Collect the given columns (all by default) as a list of tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
