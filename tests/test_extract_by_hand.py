"""Test quality checks, profiling and dimension tables against hand-computed results for a small extract."""

from datetime import date

import pytest

from loanlens.operators.intake import csv_lines, profiling, quality
from loanlens.operators.warehouse import tables
from tests.building import (
    BRANCHES,
    PRODUCTS,
    make_csv_rows,
    create_input_df,
    make_extract_row,
    values,
)


@pytest.fixture(scope="module")
def loans(spark):
    rows = [
        make_extract_row("L1", loan_status="NPA", dpd=90, loan_amount=999.99),
        make_extract_row(
            "L1", loan_status="NPA", dpd=91, loan_amount=1000.0, payment_date=None
        ),
        make_extract_row(
            "L2",
            loan_status="Written-Off",
            dpd=None,
            loan_amount=500_000.01,
            amount_paid=0.0,
        ),
        make_extract_row(
            "L3", loan_status="Closed", dpd=1, product_type="Roof", loan_amount=100.5
        ),
        make_extract_row(
            "L4",
            loan_status="Closed",
            dpd=-1,
            product_type="Other",
            loan_amount=None,
            amount_paid=-1.0,
        ),
        *[make_extract_row(None, loan_status="npa", payment_date=None, amount_paid=0.0)]
        * 3,
    ]
    return create_input_df(spark, "loan_staging", rows)


def test_duplicate_id_check_distinguishes_exact_duplicates_from_conflicts(loans):
    assert set(values(quality.check_duplicate_ids(loans))) == {
        ("L1", 1, 2),
        (None, 2, 1),
    }


def test_validates_status_against_dpd(loans):
    assert values(quality.check_status_dpd(loans)) == [
        (3, "npa_dpd", 2, 1, False),
        (3, "written_off_dpd", 1, 0, True),
        (3, "closed_dpd", 2, 1, False),
    ]


def test_validates_payment_amount_and_date_consistency(loans):
    assert values(quality.check_payment_consistency(loans)) == [
        (4, "unpaid_amount", 4, 1, False),
        (4, "paid_amount", 4, 1, False),
    ]


def test_amount_range_bounds_are_inclusive(spark, loans):
    assert sorted(
        values(
            quality.check_amount_ranges(
                loans, create_input_df(spark, "loan_products", PRODUCTS)
            )
        )
    ) == [
        ("Car", 0, None, None, 0, True),
        ("Cash", 6, 999.99, 500_000.01, 2, False),
        ("Roof", 1, 100.5, 100.5, 0, True),
        ("Unused", 0, None, None, 0, True),
    ]


def test_portfolio_overview(loans):
    assert values(profiling.portfolio_overview(loans)) == [
        (8, 802_101, 25.9, 60.7, 3, 1, 0, 1, 1)
    ]


def test_infers_narrowest_compatible_type(spark):
    lines = [
        "whole,part,day,text,none",
        "1,1,2024-02-29,1,",
        f'"-2",{2**63},NA,2023-02-29,null',
        "too,short",
    ]
    assert sorted(
        values(
            csv_lines.infer_column_types(
                create_input_df(spark, "loan_csv_lines", make_csv_rows("a", lines))
            )
        )
    ) == [
        ("a", 1, "whole", "bigint", 2, 0),
        ("a", 2, "part", "double", 2, 0),
        ("a", 3, "day", "date", 1, 1),
        ("a", 4, "text", "string", 2, 0),
        ("a", 5, "none", "string", 0, 2),
    ]


def test_dim_date_handles_leap_days_quarters_and_weekends(spark):
    assert values(tables.build_dim_date(spark, date(2024, 2, 29), date(2024, 4, 1)))[
        ::2
    ][::8] == [
        (20240229, date(2024, 2, 29), 29, 2, "February", 1, 2024, False),
        (20240316, date(2024, 3, 16), 16, 3, "March", 1, 2024, True),
        (20240401, date(2024, 4, 1), 1, 4, "April", 2, 2024, False),
    ]
    assert dict(values(tables.build_dim_date(spark).groupBy("is_weekend").count())) == {
        True: 314,
        False: 782,
    }


def test_product_and_branch_dimensions_preserve_source_values(spark):
    products_df = tables.build_dim_product(
        create_input_df(spark, "loan_products", PRODUCTS).selectExpr("1 AS other", "*")
    )
    assert values(products_df)[::3] == [
        (1, "Cash", "High", 1000, 500_000),
        (4, "Unused", "Low", 1, 2),
    ]
    branches_df = tables.build_dim_branch(create_input_df(spark, "branches", BRANCHES))
    assert values(branches_df.filter("branch_name = 'Quay'")) == [
        ("B1", "Quay", "West"),
        ("B5", "Quay", "West"),
    ]
