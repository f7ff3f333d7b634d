"""Tests that synthetic, unrealistic loan amounts are included in full in totals and do not fail any job."""

import pytest

from loanlens.catalog import discover_jobs
from loanlens.plans.intake import extract
from loanlens.plans.warehouse import refresh
from loanlens.streaming import ingest, monitoring, totals
from tests.building import (
    CSV_HEADER,
    make_book_row,
    make_csv_rows,
    make_csv_line,
    write_input_tables,
    append_input_file,
    make_history_row,
    make_extract_row,
    make_loan_history,
    values,
)


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "not ansi"])
def session(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_extreme_amounts_propagate_from_csv_to_reports(session, tmp_path):
    sub_cent_lines = [
        make_csv_line(loan_id=f"F{i}", loan_amount="100.004") for i in range(10)
    ]
    large_amount_lines = [
        make_csv_line(loan_id="H1", loan_amount=str(10**17), dpd="70"),
        make_csv_line(
            loan_id="H2", loan_amount=str(10**30), amount_paid=str(10**30), dpd="95"
        ),
    ]
    lines = make_csv_rows("fractions", [CSV_HEADER, *sub_cent_lines]) + make_csv_rows(
        "huge", [CSV_HEADER, *large_amount_lines]
    )
    data_dir = write_input_tables(tmp_path, loan_csv_lines=lines)
    report = refresh.refresh_end_to_end(session, data_dir)
    assert values(report, "total_exposure", "exposure_share_pct") == [
        (1000.04, 0),
        (1e17, 0),
        (1e30, 100),
    ]
    ingest_summary = ingest.stream_csv_ingest(session, data_dir)
    assert dict(values(ingest_summary, "file_name", "staged_exposure")) == {
        "fractions": 1000.04,
        "huge": 1e30 + 1e17,
    }


@pytest.mark.parametrize("amount", [1e17, 1e30])
def test_portfolio_overview_sums_extreme_amounts_without_clamping(
    session, tmp_path, amount
):
    data_dir = write_input_tables(
        tmp_path,
        loan_staging=[make_extract_row(loan_amount=amount), make_extract_row()],
    )
    assert values(extract.portfolio_overview(session, data_dir), "total_exposure") == [
        (amount + 100_000,)
    ]


def test_streams_aggregate_and_retract_extreme_amounts_without_precision_loss(
    session, tmp_path
):
    def make_amount_fields(amount):
        return dict.fromkeys(("loan_amount", "emi_amount", "amount_paid"), amount)

    def run_streams():
        delinquency_df = totals.stream_monthly_delinquency(
            session, data_dir, str(tmp_path / "months")
        )
        collections_df = totals.stream_branch_collections(
            session, data_dir, str(tmp_path / "periods")
        )
        return (
            values(delinquency_df, "total_exposure", "par_pct")
            + values(collections_df, "collected", "collection_rate_pct")[:1]
        )

    history = [
        make_history_row(i, f"L{i}", 0, 70, **make_amount_fields(amount))
        for i, amount in enumerate([1e30, 1e17, 0.25])
    ]
    data_dir = write_input_tables(tmp_path / "in", loan_history=history)
    assert run_streams() == [(1e30 + 1e17, 100)] * 2
    alerts = monitoring.stream_npa_alerts(session, data_dir)
    assert sorted(values(alerts, "potential_loss_if_npa")) == [(0,), (6e16,), (6e29,)]
    for i, expected_total in enumerate([1e17, 2.25]):
        append_input_file(
            data_dir,
            "loan_history",
            [make_history_row(10 + i, f"L{i}", 0, 70, **make_amount_fields(1.0))],
        )
        assert run_streams() == [(expected_total, 100)] * 2


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("loan_arrears_ledger", "arrears"),
        ("npa_flow_statement", "closing_exposure"),
        ("roll_rates_by_product", "exposure"),
        ("exposure_concentration", "overdue_exposure"),
        ("dpd_stress_scenarios", "npa_value"),
        ("recovery_after_npa", "npa_exposure"),
    ],
)
def test_batch_job_totals_preserve_extreme_amounts(spark, tmp_path, name, column):
    history = [
        make_history_row(0, "L1", 0, 95, loan_amount=1e30, emi_amount=1e30),
        *make_loan_history("L1", [..., 0]),
    ]
    data_dir = write_input_tables(
        tmp_path,
        loan_history=history,
        loan_book=[make_book_row(loan_amount=1e30, dpd=95)],
    )
    assert max(values(discover_jobs()[name](spark, data_dir), column)) == (1e30,)
