"""Explicit schemas for the input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CSV_LINES_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), raw_line=StringType()
)

EXTRACT_SCHEMA = _build_schema(
    loan_id=StringType(),
    customer_id=StringType(),
    customer_name=StringType(),
    age=IntegerType(),
    gender=StringType(),
    city=StringType(),
    product_type=StringType(),
    loan_amount=DoubleType(),
    interest_rate=DoubleType(),
    tenure_months=IntegerType(),
    disbursement_date=DateType(),
    due_date=DateType(),
    payment_date=DateType(),
    emi_amount=DoubleType(),
    amount_paid=DoubleType(),
    dpd=IntegerType(),
    branch_id=StringType(),
    branch_name=StringType(),
    agent_id=StringType(),
    agent_name=StringType(),
    loan_status=StringType(),
)

NEW_LOANS_SCHEMA = _build_schema(
    loan_id=StringType(),
    customer_id=StringType(),
    product_type=StringType(),
    loan_amount=DoubleType(),
    interest_rate=DoubleType(),
    tenure_months=IntegerType(),
    disbursement_date=DateType(),
    branch_id=StringType(),
)

FACT_SCHEMA = _build_schema(
    loan_id=StringType(),
    customer_id=StringType(),
    product_id=LongType(),
    branch_id=StringType(),
    due_date_id=IntegerType(),
    disbursement_date_id=IntegerType(),
    loan_amount=DoubleType(),
    emi_amount=DoubleType(),
    amount_paid=DoubleType(),
    dpd=IntegerType(),
    loan_status=StringType(),
    agent_id=StringType(),
    agent_name=StringType(),
)

CUSTOMERS_SCHEMA = _build_schema(
    customer_id=StringType(),
    customer_name=StringType(),
    age=IntegerType(),
    gender=StringType(),
    city=StringType(),
)

HISTORY_SCHEMA = _build_schema(
    record_id=LongType(),
    loan_id=StringType(),
    customer_id=StringType(),
    product_id=LongType(),
    branch_id=StringType(),
    due_date=DateType(),
    disbursement_date=DateType(),
    loan_amount=DoubleType(),
    emi_amount=DoubleType(),
    amount_paid=DoubleType(),
    dpd=IntegerType(),
    loan_status=StringType(),
    agent_id=StringType(),
    agent_name=StringType(),
    recorded_at=TimestampType(),
)

PRODUCTS_SCHEMA = _build_schema(
    product_id=LongType(),
    product_type=StringType(),
    risk_category=StringType(),
    min_amount=DoubleType(),
    max_amount=DoubleType(),
)

BRANCHES_SCHEMA = _build_schema(
    branch_id=StringType(), branch_name=StringType(), region=StringType()
)

INPUT_SCHEMAS = {
    "loan_csv_lines": CSV_LINES_SCHEMA,
    "loan_staging": EXTRACT_SCHEMA,
    "new_loans": NEW_LOANS_SCHEMA,
    "loan_book": FACT_SCHEMA,
    "borrowers": CUSTOMERS_SCHEMA,
    "loan_history": HISTORY_SCHEMA,
    "loan_products": PRODUCTS_SCHEMA,
    "branches": BRANCHES_SCHEMA,
}

CUSTOMER_ATTRIBUTES = ("customer_name", "age", "gender", "city")
