"""Tests for the reports, using loan books small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from loanlens.operators import enrich
from loanlens.operators.reports import (
    ageing,
    agents,
    borrowers,
    branches,
    early_warning,
    kpis,
    trends,
)
from loanlens.plans.book import reports
from tests.building import (
    make_book_row,
    create_input_df,
    append_input_file,
    create_loan_book,
    values,
)

# Branch, agent, due date ID, principal and DPD. Each instalment is 1% of the principal and is paid unless overdue.
BAND_EDGES = [
    ("B1", "A1", 20220210, 100_000, 0),
    ("B2", "A2", 20220215, 300_000, 0),
    ("B1", "A1", 20220220, 50_000, 1),
    ("B2", "A1", 20220228, 150_000, 30),
    ("B3", "A3", 20220301, 500_000, 31),
    ("B1", "A2", 20220331, 200_000, 60),
    ("B2", "A2", 20220505, 200_000, 61),
    ("B3", "A3", 20220520, 100_000, 90),
    ("B3", "A3", 20230110, 1_000_000, 91),
    ("B4", "A1", 20230115, 400_000, 180),
    ("B4", "A2", 20230120, 1_000_000, 0),
]


@pytest.fixture(scope="module")
def book(spark):
    loans = [
        make_book_row(
            f"L{i:02d}",
            branch_id=branch,
            agent_id=agent,
            due_date_id=due_date_id,
            loan_amount=amount,
            emi_amount=amount / 100,
            amount_paid=0 if dpd else amount / 100,
            dpd=dpd,
        )
        for i, (branch, agent, due_date_id, amount, dpd) in enumerate(
            BAND_EDGES, start=1
        )
    ]
    return create_loan_book(spark, loans)


def test_bucket_summary(book):
    assert values(ageing.dpd_bucket_summary(book)) == [
        ("Current", 3, 1_400_000, 0.0, 27.3, 35.0, 0, 0),
        ("SMA-0", 2, 200_000, 15.5, 18.2, 5.0, 1, 30),
        ("SMA-1", 2, 700_000, 45.5, 18.2, 17.5, 31, 60),
        ("SMA-2", 2, 300_000, 75.5, 18.2, 7.5, 61, 90),
        ("NPA", 2, 1_400_000, 135.5, 18.2, 35.0, 91, 180),
    ]


def test_report_does_not_require_unused_tables(spark, tmp_path):
    append_input_file(tmp_path, "loan_book", [make_book_row()])
    assert values(
        reports.dpd_bucket_summary(spark, str(tmp_path)), "dpd_bucket", "loan_count"
    ) == [("Current", 1)]


def test_monthly_trend_skips_months_without_loans(book):
    assert values(trends.monthly_delinquency_trend(book)) == [
        ("2022-02", 4, 2, 50.0, 33.33, None, 0.0, "Baseline"),
        ("2022-03", 2, 2, 100.0, 100.0, 50.0, 50.0, "Worsening"),
        ("2022-05", 2, 2, 100.0, 100.0, 100.0, 0.0, "Stable"),
        ("2023-01", 3, 2, 66.67, 58.33, 100.0, -33.33, "Improving"),
    ]


def test_branch_efficiency_ranks_ties_equally_and_reports_risk_by_count_and_amount(
    book,
):
    scorecard = branches.branch_efficiency(book, top=1, attention_from=4)
    columns = (
        "branch_id",
        "par_pct",
        "exposure_at_risk_pct",
        "efficiency_rank",
        "performance_label",
    )
    assert values(scorecard, *columns) == [
        ("B4", 50.0, 28.57, 1, "Top Performer"),
        ("B1", 66.67, 71.43, 2, "Average"),
        ("B2", 66.67, 53.85, 2, "Average"),
        ("B3", 100.0, 100.0, 4, "Needs Attention"),
    ]


@pytest.mark.parametrize(
    ("kpi", "whole_book", "branch_b3"),
    [
        (kpis.portfolio_at_risk, 65.0, 100.0),
        (kpis.npa_rate, 18.18, 33.33),
        (kpis.npa_value, 1_400_000, 1_000_000),
        (kpis.collection_rate, 35.0, 0.0),
        (kpis.recovery_rate, 0.54, 0.0),
        (kpis.delinquency_rate, 72.73, 100.0),
        (kpis.sma2_exposure, 300_000, 100_000),
        (kpis.avg_delinquent_dpd, 68.0, 70.7),
    ],
)
def test_kpis_overall_and_by_branch(book, kpi, whole_book, branch_b3):
    assert values(kpi(book.fact)) == [(whole_book,)]
    assert dict(values(kpi(book.fact, by=["branch_id"])))["B3"] == branch_b3


def test_risk_tiers(book):
    assert values(ageing.portfolio_risk_summary(book)) == [
        ("1 - Current", 3, 1_400_000, 0.0, 27.3, 35.0, "No action needed"),
        ("2 - SMA-0 Watch", 2, 200_000, 15.5, 18.2, 5.0, "Soft reminder calls"),
        ("3 - SMA-1 Stressed", 2, 700_000, 45.5, 18.2, 17.5, "Field collection visit"),
        (
            "4 - SMA-2 Critical",
            2,
            300_000,
            75.5,
            18.2,
            7.5,
            "URGENT - Legal notice + calls",
        ),
        (
            "5 - NPA Loss Asset",
            2,
            1_400_000,
            135.5,
            18.2,
            35.0,
            "Legal recovery / write-off",
        ),
    ]
    levels = dict(
        values(
            enrich.with_risk_tier(book.fact).where("dpd IN (0, 30, 31, 90, 91)"),
            "dpd",
            "risk_level",
        )
    )
    assert levels == {
        0: "Standard",
        30: "Watch",
        31: "Stressed",
        90: "Substandard",
        91: "Loss Asset",
    }


def test_quarterly_delinquency_and_worst_months(book):
    assert values(trends.quarterly_delinquency(book)) == [
        ("2022-Q1", 6, 4, 0, 66.67, 0.0, 69.23, None),
        ("2022-Q2", 2, 2, 0, 100.0, 0.0, 100.0, 66.67),
        ("2023-Q1", 3, 2, 2, 66.67, 66.67, 58.33, 100.0),
    ]
    assert values(trends.worst_months(book)) == [
        ("2022-03", "March", 2022, 2, 2, 100.0, 1),
        ("2022-05", "May", 2022, 2, 2, 100.0, 1),
        ("2023-01", "January", 2023, 3, 2, 66.67, 3),
        ("2022-02", "February", 2022, 4, 2, 50.0, 4),
    ]


@pytest.fixture(scope="module")
def namesakes(spark):
    """Build a loan book with duplicate branch names: B1 and B5 (Quay, both West), B2 and B6 (Mill, different regions)."""
    loans = [
        ("B1", 1, 100.25, 91, 0),
        ("B5", 1, 200.25, 92, 5),
        ("B5", 2, 50.0, 0, 5),
        ("B1", 1, 2.5, 85, 0),
        ("B5", 2, 10.0, 62, 5),
        ("B2", 1, 400.0, 100, 0),
        ("B6", 1, 20.0, 84, 5),
        ("B99", 2, 1000.0, 61, 0),
    ]
    columns = ("branch_id", "product_id", "loan_amount", "dpd", "amount_paid")
    return create_loan_book(
        spark,
        [
            make_book_row(f"L{i}", **dict(zip(columns, loan)))
            for i, loan in enumerate(loans)
        ],
    )


def test_product_reports_include_loans_with_unmatched_branch_id(namesakes):
    assert values(ageing.dpd_by_product(namesakes)) == [
        ("Car", "Current", 1, 50),
        ("Car", "SMA-2", 2, 1010),
        ("Cash", "SMA-2", 2, 23),
        ("Cash", "NPA", 3, 701),
    ]
    assert values(early_warning.sma2_by_product(namesakes)) == [
        ("Car", "Medium", 2, 1010, 61.5, 28.5, 0, 606),
        ("Cash", "High", 2, 23, 84.5, 5.5, 1, 14),
    ]


def test_branches_are_grouped_by_name_and_region(namesakes):
    assert values(ageing.npa_by_branch_product(namesakes)) == [
        ("Mill", "North", "Cash", 1, 400, 100),
        ("Quay", "West", "Cash", 2, 301, 92),
    ]
    assert values(early_warning.sma2_by_branch(namesakes)) == [
        ("Mill", "South", 1, 20, 84.0, 6, 6, 0, 12),
        ("Quay", "West", 2, 13, 73.5, 5, 28, 1, 8),
    ]
    assert values(branches.branch_product_performance(namesakes)) == [
        ("Mill", "South", "Cash", 1, 1, 100.0, 100.0, 0),
        ("Mill", "North", "Cash", 1, 0, 0.0, 100.0, 1),
        ("Quay", "West", "Car", 2, 2, 100.0, 50.0, 0),
        ("Quay", "West", "Cash", 3, 1, 33.33, 100.0, 2),
    ]
    assert values(branches.region_performance(namesakes)) == [
        ("South", 1, 1, 1, 1, 20, 5, 100.0, 100.0, 1),
        ("West", 1, 5, 3, 4, 363, 15, 60.0, 80.0, 2),
        ("North", 1, 1, 0, 1, 400, 0, 0.0, 100.0, 3),
    ]


def test_regions_are_ranked_by_unrounded_efficiency(spark):
    counts_by_branch = {"B1": (1, 150), "B2": (2, 300), "B3": (1, 149), "B10": (0, 1)}
    loans = [
        make_book_row(
            f"{branch}-{i}", branch_id=branch, amount_paid=float(i < paid_count)
        )
        for branch, (paid_count, loan_count) in counts_by_branch.items()
        for i in range(loan_count)
    ]
    regions = branches.region_performance(create_loan_book(spark, loans))
    assert values(
        regions, "region", "region_collection_efficiency_pct", "region_rank"
    ) == [
        ("South", 0.67, 1),
        ("North", 0.67, 2),
        ("West", 0.67, 2),
        ("East", 0.0, 4),
    ]


@pytest.fixture(scope="module")
def close_agents(spark):
    """Build a loan book with nearly tied agent recovery rates. A1 has loans at both Quay branches and at Mill."""
    payments = [
        ("A1", "B1", 400),
        ("A1", "B5", 600),
        ("A2", "B5", 500.04),
        ("A3", "B1", 500),
        ("A4", "B1", 100),
    ]
    payments += [("A5", "B5", 900), ("A1", "B2", 0)]
    loans = [
        make_book_row(
            f"L{i}",
            agent_id=agent,
            branch_id=branch,
            emi_amount=1000,
            amount_paid=amount,
            dpd=i * 31,
        )
        for i, (agent, branch, amount) in enumerate(payments)
    ]
    return create_loan_book(spark, loans)


def test_scorecard_ranks_by_rounded_rate_and_breaks_ties_only_for_quartiles(
    close_agents,
):
    scorecard = agents.agent_scorecard(close_agents).drop("agent_name", "region")
    assert values(scorecard) == [
        (
            "A5",
            "Quay",
            1,
            1,
            1,
            900,
            1000,
            90.0,
            100.0,
            100.0,
            155.0,
            1,
            1,
            "Q1 - Top Performer",
        ),
        (
            "A1",
            "Quay",
            2,
            1,
            0,
            1000,
            2000,
            50.0,
            0.0,
            50.0,
            31.0,
            1,
            2,
            "Q1 - Top Performer",
        ),
        (
            "A2",
            "Quay",
            1,
            1,
            0,
            500,
            1000,
            50.0,
            0.0,
            100.0,
            62.0,
            2,
            2,
            "Q2 - Above Average",
        ),
        (
            "A3",
            "Quay",
            1,
            1,
            1,
            500,
            1000,
            50.0,
            100.0,
            100.0,
            93.0,
            2,
            2,
            "Q2 - Above Average",
        ),
        (
            "A4",
            "Quay",
            1,
            1,
            1,
            100,
            1000,
            10.0,
            100.0,
            100.0,
            124.0,
            3,
            5,
            "Q3 - Below Average",
        ),
        (
            "A1",
            "Mill",
            1,
            1,
            1,
            0,
            1000,
            0.0,
            100.0,
            100.0,
            186.0,
            4,
            6,
            "Q4 - Needs Coaching",
        ),
    ]


def test_agents_are_ranked_by_unrounded_rate_within_branch_name(close_agents):
    ranked_df = agents.agents_within_branch(close_agents)
    assert values(
        ranked_df,
        "branch_name",
        "agent_id",
        "recovery_rate_pct",
        "rank_within_branch",
        "branch_quartile",
    ) == [
        ("Mill", "A1", 0.0, 1, 1),
        ("Quay", "A5", 90.0, 1, 1),
        ("Quay", "A2", 50.0, 2, 1),
        ("Quay", "A1", 50.0, 3, 2),
        ("Quay", "A3", 50.0, 3, 3),
        ("Quay", "A4", 10.0, 5, 4),
    ]


def test_scorecard_requires_one_label_per_ntile(close_agents):
    scorecard = agents.agent_scorecard(
        close_agents, tiles=2, labels=["better", "worse"]
    )
    assert (
        values(scorecard, "performance_label") == [("better",)] * 3 + [("worse",)] * 3
    )
    with pytest.raises(ValueError, match="5 tiles need 5 labels"):
        agents.agent_scorecard(close_agents, tiles=5)


def test_worklist_is_sorted_by_urgency(book):
    worklist = early_warning.npa_early_warning(book, loss_rate=0.45)
    assert values(
        worklist, "loan_id", "days_to_npa", "urgency_tier", "potential_loss_if_npa"
    ) == [
        ("L08", 0, "CRITICAL", 45_000),
        ("L07", 29, "WATCH", 90_000),
    ]


def test_urgency_changes_at_tier_boundaries(spark):
    loans = create_input_df(
        spark,
        "loan_book",
        [make_book_row(dpd=dpd) for dpd in (61, 64, 65, 74, 75, 84, 85, 90, None)],
    )
    tiers = [tier for (tier,) in values(enrich.with_npa_urgency(loans), "urgency_tier")]
    assert tiers == [
        "WATCH",
        "WATCH",
        "MEDIUM",
        "MEDIUM",
        "HIGH",
        "HIGH",
        "CRITICAL",
        "CRITICAL",
        None,
    ]


def test_invalid_dpd_maps_to_null_or_fallback_bucket(spark):
    loans = create_input_df(
        spark, "loan_book", [make_book_row(dpd=-1), make_book_row(dpd=None)]
    )
    assert (
        values(enrich.with_dpd_bucket(loans), "dpd_bucket", "bucket_rank")
        == [(None, None)] * 2
    )
    assert (
        values(enrich.with_dpd_bucket(loans, "Odd"), "dpd_bucket", "bucket_rank")
        == [("Odd", 6)] * 2
    )


def test_period_labels(spark):
    labelled_df = enrich.with_period(spark.range(1), lit(date(2022, 3, 31))).drop("id")
    assert values(labelled_df) == [("2022-03", "2022-Q1", 202203, 20220331)]


def test_filter_segment_selects_by_name_and_rejects_unknown_names(book):
    expected_counts = {"delinquent": 8, "sma2": 2, "npa": 2, "collected": 3}
    assert {
        name: enrich.filter_segment(book.fact, name).count() for name in expected_counts
    } == expected_counts
    with pytest.raises(ValueError, match="unknown segment"):
        enrich.filter_segment(book.fact, "late")


def test_agent_with_zero_billing_is_last_in_top_agents_and_first_in_bottom_agents(
    spark,
):
    amounts = {"A1": (100, 50), "A2": (200, 100), "A3": (100, 100), "A4": (0, 0)}
    loans = [
        make_book_row(agent_id=agent, emi_amount=billed, amount_paid=paid)
        for agent, (billed, paid) in amounts.items()
    ]
    book = create_loan_book(spark, loans)
    assert values(agents.top_agents(book), "agent_id", "agent_rank") == [
        ("A3", 1),
        ("A1", 2),
        ("A2", 2),
        ("A4", 4),
    ]
    assert values(agents.bottom_agents(book, k=2), "category", "agent_id") == [
        ("Bottom 2", "A4"),
        ("Bottom 2", "A1"),
    ]


def test_loan_details_limit_returns_lowest_loan_ids(book):
    preview = borrowers.loan_details(book, limit=2)
    assert values(preview, "loan_id", "branch_name", "month_name") == [
        ("L01", "Quay", "February"),
        ("L02", "Mill", "February"),
    ]


def test_audit_sample_is_stratified_weighted_and_deterministic(spark):
    loans = [make_book_row(f"L{i:05d}", branch_id=f"B{i % 60}") for i in range(6000)]
    loans += [make_book_row(f"X{i}", branch_id="B0", dpd=-1) for i in range(3)]
    sample = borrowers.audit_sample(
        create_input_df(spark, "loan_book", loans)
    ).toPandas()

    strata = sample.groupby(
        ["dpd_bucket", "stratum_loans", "sample_weight", "branch_id"]
    ).loan_id.nunique()
    assert strata["Current", 100, 5.0].tolist() == [20] * 60
    assert strata["Unknown", 3, 1.0].tolist() == [3]
    assert sample.sample_weight.sum() == len(loans)
    assert 0.45 < (sample.loan_id < "L03000").mean() < 0.55

    reordered_df = create_input_df(spark, "loan_book", loans[::-1]).repartition(7)
    assert set(borrowers.audit_sample(reordered_df).toPandas().loan_id) == set(
        sample.loan_id
    )
    assert set(borrowers.audit_sample(reordered_df, seed=1).toPandas().loan_id) != set(
        sample.loan_id
    )
