"""Test caseload rebalancing against a pure-Python reference for the minimum number of reassignments."""

from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanlens.operators.reports import caseloads
from tests.building import make_book_row, create_input_df, values


def reference_team_caseloads(book_rows):
    """Return the case count for each agent, grouped by team."""
    branch_counts_by_agent = defaultdict(Counter)
    teams = defaultdict(dict)
    for loan in book_rows:
        branch_counts_by_agent[loan["agent_id"]][loan["branch_id"]] += 1
    case_counts = Counter(
        loan["agent_id"] for loan in book_rows if 1 <= loan["dpd"] <= 90
    )
    for agent, branch_counts in branch_counts_by_agent.items():
        teams[max(sorted(branch_counts), key=branch_counts.get)][agent] = case_counts[
            agent
        ]
    return teams


def count_min_reassignments(counts):
    """Count the moves needed to balance a team, reassigning one case at a time from the most to least loaded agent."""
    counts, num_moves = sorted(counts), 0
    while counts[-1] - counts[0] > 1:
        counts = sorted([counts[0] + 1, *counts[1:-1], counts[-1] - 1])
        num_moves = num_moves + 1
    return num_moves


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_balances_caseloads_with_minimum_reassignments(
    request, crowded_spark, monkeypatch, folder
):
    monkeypatch.setattr(caseloads, "VACANCIES_PER_CHUNK", 4)
    book_rows = pq.read_table(
        Path(request.getfixturevalue(folder), "loan_book.parquet")
    ).to_pylist()
    assignments = caseloads.rebalance_agent_caseloads(
        create_input_df(crowded_spark, "loan_book", book_rows)
    ).collect()
    cases = [
        (loan["loan_id"], loan["dpd"], loan["agent_id"])
        for loan in book_rows
        if 1 <= loan["dpd"] <= 90
    ]
    assert sorted(row[:3] for row in assignments) == sorted(cases)
    for team, members in reference_team_caseloads(book_rows).items():
        team_rows, min_moves = [
            row for row in assignments if row.agent_id in members
        ], count_min_reassignments(members.values())
        new_counts = Counter(dict.fromkeys(members, 0))
        new_counts.update(row.new_agent_id for row in team_rows)
        assert (
            new_counts.keys() == members.keys()
            and max(new_counts.values()) - min(new_counts.values()) <= 1
        )
        assert sum(row.agent_id != row.new_agent_id for row in team_rows) == min_moves
        assert all(
            row[4:] == (team, len(members), len(team_rows), min_moves)
            for row in team_rows
        )


def test_agents_keep_most_overdue_cases_regardless_of_row_order(spark):
    book_rows = [make_book_row(f"L{dpd}", dpd=dpd) for dpd in (10, 20, 90, 91)] + [
        make_book_row("idle", agent_id="A2")
    ]
    for rows in (book_rows, book_rows[::-1]):
        assignments_df = caseloads.rebalance_agent_caseloads(
            create_input_df(spark, "loan_book", rows)
        )
        assert dict(values(assignments_df, "loan_id", "new_agent_id")) == {
            "L10": "A2",
            "L20": "A1",
            "L90": "A1",
        }
    assert caseloads.rebalance_agent_caseloads(
        create_input_df(spark, "loan_book", [])
    ).isEmpty()
