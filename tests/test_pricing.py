"""Tests that compare instalments, amortization schedules and implied rates with high-precision reference implementations."""

import math
from datetime import timedelta
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanlens.operators import pricing
from loanlens.plans.pricing import instalments
from tests.building import create_input_df, make_extract_row, values


def to_fraction(number):
    return Fraction(str(number))


def round_to_cent(amount):
    return Fraction(math.floor(abs(amount) * 100 + Fraction(1, 2)), 100) * (
        -1 if amount < 0 else 1
    )


def reference_instalment(amount, rate_pct, months):
    if None in (amount, rate_pct, months) or months < 1:
        return None
    principal = to_fraction(amount)
    rate = to_fraction(rate_pct) / 1200
    return round_to_cent(
        principal * rate / (1 - (1 + rate) ** -months)
        if rate > 0
        else principal / months
    )


def reference_amortization_schedule(loan_id, amount, rate_pct, months):
    if None in (amount, rate_pct, months) or not (
        amount > 0 and 0 <= rate_pct <= 100 and 1 <= months <= 600
    ):
        return
    balance = to_fraction(amount)
    instalment = reference_instalment(amount, rate_pct, months)
    for period in range(1, months + 1):
        interest = round_to_cent(balance * to_fraction(rate_pct) / 1200)
        principal_paid = (
            balance if period == months else min(instalment - interest, balance)
        )
        yield loan_id, period, *map(
            float,
            (
                balance,
                interest,
                principal_paid,
                principal_paid + interest,
                balance - principal_paid,
            ),
        )
        balance -= principal_paid


def solve_rate_by_bisection(amount, months, instalment):
    if None in (amount, months, instalment) or min(amount, months, instalment) <= 0:
        return None
    total_interest = to_fraction(instalment) * months - to_fraction(amount)
    if total_interest <= 0:
        return 0.0 if total_interest == 0 else None
    with localcontext(prec=60):
        payment_ratio = Decimal(str(instalment)) / Decimal(str(amount))
        low, high = Decimal(0), payment_ratio
        for _ in range(110):
            rate = (low + high) / 2
            low, high = (
                (rate, high)
                if rate / (1 - (1 + rate) ** -months) < payment_ratio
                else (low, rate)
            )
        return float(rate * 1200)


def get_loan_terms(loan):
    return loan["loan_amount"], loan["interest_rate"], loan["tenure_months"]


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def new_loans(data_dir):
    return pq.read_table(Path(data_dir, "new_loans.parquet")).to_pylist()


def test_instalments_match_known_values(spark):
    loans = create_input_df(
        spark,
        "new_loans",
        [make_extract_row(), make_extract_row(loan_amount=120_000, interest_rate=0)],
    )
    assert values(pricing.with_emi(loans), "emi_amount") == [(8884.88,), (10_000,)]


def test_instalments_round_half_up_to_the_cent(spark):
    tenures = [1, 2, 3, 600, 2400]
    grid = list(
        product(
            [cents / 100 for cents in range(1, 700)],
            [0.0, 6.0, 12.0, 24.0, 60.0, 100.0],
            tenures,
        )
    )
    loans = spark.createDataFrame(
        grid, "loan_amount double, interest_rate double, tenure_months int"
    )
    assert values(pricing.with_emi(loans)) == [
        (*loan, float(reference_instalment(*loan))) for loan in grid
    ]


def test_instalments_within_floating_point_error_of_half_cent_round_correctly(spark):
    grid = []
    rates = [0.01, 0.35, 7.125, 7.99, 12.0, 23.5]
    tenures = [12, 60, 360, 1201, 2400, 20_000]
    for rate_pct, months, max_denominator in product(
        rates, tenures, [10**8, 10**9, 10**10, 10**11]
    ):
        rate = to_fraction(rate_pct) / 1200
        half_cents_per_cent = 2 * rate / (1 - (1 + rate) ** -months)
        grid.append(
            (
                half_cents_per_cent.limit_denominator(max_denominator).denominator
                / 100,
                rate_pct,
                months,
            )
        )
    loans = spark.createDataFrame(
        grid, "loan_amount double, interest_rate double, tenure_months int"
    )
    assert values(pricing.with_emi(loans)) == [
        (*loan, float(reference_instalment(*loan))) for loan in grid
    ]


def test_extreme_principals_and_tenures_are_priced(spark):
    loans = create_input_df(
        spark,
        "new_loans",
        [
            make_extract_row(loan_amount=1e30),
            make_extract_row(loan_amount=0.5, tenure_months=2**31 - 1),
        ],
    )
    assert values(pricing.with_emi(loans), "emi_amount") == [
        (pytest.approx(8.884878867834e28),),
        (0.01,),
    ]


def test_every_new_loan_is_priced_and_exported(spark, data_dir, tmp_path):
    loans, expected = new_loans(data_dir), []
    for loan in loans:
        instalment = reference_instalment(*get_loan_terms(loan))
        disbursement_date = loan["disbursement_date"]
        due_date = disbursement_date and disbursement_date + timedelta(30)
        expected.append(
            (
                loan["loan_id"],
                *get_loan_terms(loan),
                None if instalment is None else float(instalment),
                due_date,
            )
        )

    priced_df = instalments.price_new_loans(spark, data_dir, str(tmp_path))
    assert sorted(values(priced_df)) == sorted(expected)
    exported_df = spark.read.csv(
        str(tmp_path / "priced_csv"), header=True, inferSchema=True
    )
    assert sorted(values(exported_df, *priced_df.columns)) == sorted(expected)
    total_principal = float(
        sum(to_fraction(loan["loan_amount"] or 0) for loan in loans)
    )
    unpriced_count = sum(row[4] is None for row in expected)
    assert values(spark.read.parquet(str(tmp_path / "summary"))) == [
        (len(loans), total_principal, unpriced_count)
    ]


def test_schedules_are_exact_to_the_cent(spark, data_dir):
    expected = [
        row
        for loan in new_loans(data_dir)
        for row in reference_amortization_schedule(
            loan["loan_id"], *get_loan_terms(loan)
        )
    ]
    assert sorted(values(instalments.amortization_schedule(spark, data_dir))) == sorted(
        expected
    )


def test_extreme_principals_are_amortized_without_affecting_other_schedules(spark):
    input_rows = [
        (f"L{i}", amount, 100.0, 14)
        for i, amount in enumerate([1234.56, 3.6e16, 9e16, 1e30, 1e307])
    ]
    loans = spark.createDataFrame(
        input_rows,
        "loan_id string, loan_amount double, interest_rate double, tenure_months int",
    )
    actual = sorted(values(pricing.amortization_schedule(loans)))
    expected = [
        row for loan in input_rows for row in reference_amortization_schedule(*loan)
    ]
    assert actual[:14] == expected[:14]
    assert [row[1:] for row in actual] == [
        pytest.approx(row[1:], rel=1e-13) for row in expected
    ]


def assert_rates_match_reference(rates):
    for _, amount, months, instalment, _, rate in values(rates):
        expected = solve_rate_by_bisection(amount, months, instalment)
        assert rate == (expected and pytest.approx(expected, rel=1e-11, abs=1e-12))


def test_returns_one_implied_rate_per_distinct_set_of_terms(spark, data_dir):
    rates = instalments.effective_interest_rate(spark, data_dir)
    input_rows = pq.read_table(
        Path(data_dir, "loan_staging.parquet"), columns=rates.columns[:-1]
    ).to_pylist()
    actual_terms = values(rates.drop("effective_rate_pct"))
    assert len(actual_terms) == len(set(actual_terms))
    assert set(actual_terms) == {tuple(row.values()) for row in input_rows}
    assert_rates_match_reference(rates)


def test_implied_rates_match_reference_across_magnitudes(spark):
    amounts = [-1, 0, 0.01, 0.3, 1199.99, 1200, 35_999_999.99]
    grid = product(
        amounts,
        [0, 1, 2, 3, 12, 24, 360, 720, 100_000],
        [0, 0.01, 0.1, 100, 1200, 2400, 100_000],
    )
    loans = [
        make_extract_row(loan_amount=amount, tenure_months=months, emi_amount=emi)
        for amount, months, emi in grid
    ]
    assert_rates_match_reference(
        pricing.effective_interest_rate(create_input_df(spark, "loan_staging", loans))
    )
