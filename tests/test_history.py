"""Test servicing feed analyses against hand-computed results and Python reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from loanlens.operators.history import (
    defaults,
    losses,
    reconciliation,
    roll_rates,
    timelines,
)
from loanlens.plans.history import analyses
from tests.building import (
    BRANCHES,
    PRODUCTS,
    make_book_row,
    create_input_df,
    make_history_row,
    create_loan_book,
    make_loan_history,
    values,
)

BUCKET_NAMES = ["Current", "SMA-0", "SMA-1", "SMA-2", "NPA"]


@pytest.mark.parametrize(
    ("dpds", "expected"),
    [
        ([0, 30, 60, 90, 91, 120], ["Rolled", "Rolled", "Rolled", "New NPA", "Stable"]),
        ([120, 75, 0, 0], ["Cured", "Cured", "Stable"]),
        ([0, ..., ..., 95], ["New NPA"]),
        ([45], []),
        ([10, -1, 10], ["Stable"]),
    ],
)
def test_classifies_bucket_movements(spark, dpds, expected):
    movements_df = roll_rates.get_movements(
        create_input_df(spark, "loan_history", make_loan_history("L1", dpds))
    )
    assert [
        movement_type
        for (movement_type,) in values(
            roll_rates.roll_rate_movements(movements_df), "movement_type"
        )
    ] == expected


def test_correction_supersedes_earlier_record_including_nulls(spark):
    rows = [
        *make_loan_history("L1", [0, 40]),
        make_history_row(9, "L1", 1, None, loan_amount=None),
    ] * 2
    movements_df = roll_rates.get_movements(
        create_input_df(spark, "loan_history", rows)
    )
    assert values(movements_df) == [
        ("L1", "2022-02", None, None, "Current", None, "Stable")
    ]


def test_delinquency_spells_end_only_on_zero_dpd_record(spark):
    rows = make_loan_history("L1", [5, ..., None, 70, 0, 0, 20], amount_paid=1.1)
    rows.append(make_history_row(9, "L1", 7, 95, loan_status="Written-Off"))
    spells_df = timelines.delinquency_spells(
        create_input_df(spark, "loan_history", rows)
    ).orderBy("spell_no")
    assert values(spells_df) == [
        ("L1", 1, "2022-01", "2022-04", 2, 70, 2.2, "Cured"),
        ("L1", 2, "2022-07", "2022-08", 2, 95, 8885.98, "Written-Off"),
    ]


def test_npa_stock_carries_forward_unreported_loans(spark):
    rows = [
        *make_loan_history("L1", [95]),
        *make_loan_history("L2", [100, ..., 0], first_record=10),
    ]
    assert values(
        defaults.npa_flow_statement(create_input_df(spark, "loan_history", rows))
    ) == [
        ("2022-01", 0, 2, 0, 0, 2, 200_000),
        ("2022-02", 2, 0, 0, 0, 2, 200_000),
        ("2022-03", 2, 0, 1, 0, 1, 100_000),
    ]


def test_reconciliation_uses_only_latest_record_of_latest_month(spark):
    history = [
        make_history_row(9, "L1", 0, 99),
        make_history_row(1, "L1", 1, 5),
        make_history_row(2, "L1", 1, None, agent_id="a1"),
    ]
    history += [
        make_history_row(3, "L2", 0, 0, loan_amount=None),
        make_history_row(4, "L9", 0, 0),
    ]
    book_df = create_input_df(
        spark,
        "loan_book",
        [make_book_row("L1"), make_book_row("L2"), make_book_row("L3")],
    )
    findings_df = reconciliation.reconcile_book_with_feed(
        book_df, create_input_df(spark, "loan_history", history)
    )
    assert sorted(
        values(findings_df, "loan_id", "finding", "differing_columns", "record_id")
    ) == [
        ("L1", "differs", "agent_id", 2),
        ("L9", "not_in_book", None, 4),
    ]


def test_expected_loss_uses_only_complete_12_month_observation_windows(spark):
    history = make_loan_history("L1", [10, *[...] * 11, 95]) + make_loan_history(
        "L2", [10, ..., 40, *[...] * 10, 95], 100
    )
    book = create_loan_book(
        spark,
        [make_book_row(f"L{dpd}", dpd=dpd) for dpd in (5, 40, 95, -1)]
        + [make_book_row("X", loan_status="Closed")],
    )
    losses_df = losses.expected_loss_by_bucket(
        book, create_input_df(spark, "loan_history", history)
    )
    assert sorted(
        values(
            losses_df,
            "dpd_bucket",
            "potential_loss",
            "npa_probability",
            "expected_loss",
        )
    ) == [
        ("NPA", 60_000, 1.0, 60_000),
        ("SMA-0", 60_000, 0.5, 30_000),
        ("SMA-1", 60_000, None, None),
    ]


def test_recoveries_start_after_the_first_default(spark):
    history = make_loan_history("L1", [0, 95, 0, 95], amount_paid=15_000.25) + [
        make_history_row(9, "L1", 4, 0, loan_status="Closed")
    ]
    products_df = create_input_df(spark, "loan_products", PRODUCTS)
    assert values(
        losses.recovery_after_npa(
            create_input_df(spark, "loan_history", history), products_df
        )
    ) == [("Cash", "2022-Q1", "Closed", 1, 100_000, 38_885.38, 38.89, 1115)]


def reference_aging_buckets(history):
    """Return the latest record per loan and month with its bucket index, sorted by loan and month.

    Months whose latest record has a null or negative DPD are excluded.
    """
    latest_records = {}
    for row in sorted(history, key=lambda row: row["record_id"]):
        latest_records[
            row["loan_id"], row["due_date"].year * 12 + row["due_date"].month
        ] = row
    return {
        key: row
        | {"bucket": sum(row["dpd"] > threshold for threshold in (0, 30, 60, 90))}
        for key, row in sorted(latest_records.items())
        if row["dpd"] is not None and row["dpd"] >= 0
    }


def count_transitions(bucketed_records, group_column):
    counts = defaultdict(lambda: np.zeros((5, 5)))
    for (loan_id, month), row in bucketed_records.items():
        if next_row := bucketed_records.get((loan_id, month + 1)):
            counts[row[group_column]][row["bucket"], next_row["bucket"]] += 1
    return counts


def to_transition_probabilities(counts):
    counts_with_self_loops = counts + np.diag(counts.sum(axis=1) == 0)
    return counts_with_self_loops / counts_with_self_loops.sum(axis=1, keepdims=True)


def test_projection_matches_transition_matrix_powers(crowded_spark, odd_dir, odd_rows):
    bucketed_records = reference_aging_buckets(odd_rows["loan_history"])
    counts = count_transitions(bucketed_records, "product_id")
    initial_mix = defaultdict(lambda: np.zeros((2, 5)))
    for row in {
        loan_id: row for (loan_id, _), row in bucketed_records.items()
    }.values():
        if row["loan_status"] not in ("Closed", "Written-Off"):
            initial_mix[row["product_id"]][:, row["bucket"]] += (
                1,
                row["loan_amount"] or 0,
            )

    result = {
        row[:3]: row[3:]
        for row in values(analyses.project_bucket_mix(crowded_spark, odd_dir))
    }
    assert len(result) == len(PRODUCTS) * 13 * 5
    for product in PRODUCTS:
        for months in range(13):
            expected_mix = initial_mix[product["product_id"]] @ np.linalg.matrix_power(
                to_transition_probabilities(counts[product["product_id"]]), months
            )
            for index, name in enumerate(BUCKET_NAMES):
                assert result[product["product_type"], months, name] == pytest.approx(
                    expected_mix[:, index], rel=1e-10
                )


def test_npa_probabilities_match_markov_chain_iteration(
    crowded_spark, odd_dir, odd_rows
):
    expected = {}
    counts = count_transitions(
        reference_aging_buckets(odd_rows["loan_history"]), "branch_id"
    )
    for branch_id in (branch["branch_id"] for branch in BRANCHES):
        matrix = to_transition_probabilities(counts[branch_id])
        npa_probabilities = np.array([0.0, 0, 0, 0, 1])
        for _ in range(5000):
            npa_probabilities[1:4] = (matrix @ npa_probabilities)[1:4]
        for index in (1, 2, 3):
            if num_transitions := counts[branch_id][index].sum():
                expected[branch_id, BUCKET_NAMES[index]] = (
                    num_transitions,
                    pytest.approx(npa_probabilities[index], abs=1e-12),
                )
    assert {
        row[:2]: row[2:]
        for row in values(analyses.npa_before_cure(crowded_spark, odd_dir))
    } == expected


def test_npa_probability_is_zero_for_closed_cycles_and_absorbing_sma_buckets(spark):
    rows = [
        *make_loan_history("circling", [10, 40, 40, 40, 10, 10, 40]),
        *make_loan_history("joining", [70, 70, 40], first_record=10),
        *make_loan_history("failing", [70, 100], first_record=20),
        *make_loan_history("stuck", [10, 40], first_record=30, branch_id="B2"),
    ]
    probabilities_df = roll_rates.npa_before_cure_probability(
        create_input_df(spark, "loan_history", rows),
        create_input_df(spark, "branches", BRANCHES),
    )
    assert sorted(values(probabilities_df)) == [
        ("B1", "SMA-0", 3, 0.0),
        ("B1", "SMA-1", 3, 0.0),
        ("B1", "SMA-2", 3, pytest.approx(0.5, abs=1e-14)),
        ("B2", "SMA-0", 1, 0.0),
    ]
