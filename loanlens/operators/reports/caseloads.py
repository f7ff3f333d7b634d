"""Rebalance each team's overdue loans evenly across its agents with the fewest reassignments.

An agent's team is the branch where they hold the most loans. Each agent gets a quota; when cases do not divide evenly,
the larger quotas go to the agents with the most cases to avoid unnecessary moves. Surplus cases and open slots are then
given matching sequence numbers, team by team, and joined on those numbers. Numbering is distributed, so neither a team
nor an agent has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    sequence,
    struct,
    when,
)

from loanlens.functions.columns import int_div
from loanlens.operators.joins import lookup_join
from loanlens.operators.ranking import with_rank_and_tile, with_running_totals
from loanlens.policy import SMA0, SMA2
from loanlens.storage import materialize

VACANCIES_PER_CHUNK = 1024


def _is_collection_case() -> Column:
    return col("dpd").between(SMA0.first_day, SMA2.last_day)


def _compute_agent_quotas(fact: DataFrame) -> DataFrame:
    """Return each agent's team, ``cases``, ``quota`` and ``last_move``, the end of their range of move numbers."""
    branch_counts = fact.groupBy("agent_id", "branch_id").agg(
        count("*").alias("loans"), count_if(_is_collection_case()).alias("cases")
    )
    team = F.min(struct(-col("loans"), "branch_id"))["branch_id"].alias(
        "team_branch_id"
    )
    agents = materialize(
        branch_counts.groupBy("agent_id").agg(team, F.sum("cases").alias("cases")),
        "agents",
    )
    teams = agents.groupBy("team_branch_id").agg(
        count("*").alias("team_agents"), F.sum("cases").alias("team_cases")
    )
    ranked = with_rank_and_tile(
        agents, "cases", ["agent_id"], 1, ["team_branch_id"]
    ).join(teams, "team_branch_id")
    team_size = col("team_agents")
    quota = int_div("team_cases", team_size) + (
        col("position") <= col("team_cases") % team_size
    ).cast("int")
    quotas = ranked.select(
        *agents.columns, team_size, "team_cases", quota.alias("quota")
    )
    imbalances = quotas.withColumns(
        {"gives": expr("cases > quota"), "moves": expr("abs(cases - quota)")}
    )
    # Each team's surplus equals its deficit, so outgoing and incoming move numbers align at team boundaries.
    numbered = with_running_totals(
        imbalances, ["gives", "team_branch_id", "agent_id"], ["moves"]
    )
    last_move = col("running_moves") - when(
        col("gives"), int_div("total_moves", 2)
    ).otherwise(0)
    return materialize(
        numbered.select(*imbalances.columns, last_move.alias("last_move")), "quotas"
    )


def _compute_reassignments(cases: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the ``new_agent_id`` of each reassigned loan. Agents keep their most overdue cases."""
    over_quota = quotas.filter("gives").select(
        "agent_id", "cases", "quota", "last_move"
    )
    ranked = with_rank_and_tile(
        lookup_join(cases, over_quota, "agent_id"), "dpd", ["loan_id"], 1, ["agent_id"]
    )
    surplus = ranked.filter("position > quota").selectExpr(
        "loan_id", "last_move - cases + position AS move"
    )
    under_quota = quotas.filter("cases < quota").withColumn(
        "first_move", expr("last_move - moves + 1")
    )
    chunks = sequence(
        *(int_div(bound, VACANCIES_PER_CHUNK) for bound in ("first_move", "last_move"))
    )
    open_slots = under_quota.select(
        "agent_id", "first_move", "last_move", explode(chunks).alias("chunk")
    )
    candidates = surplus.withColumn("chunk", int_div("move", VACANCIES_PER_CHUNK)).join(
        open_slots, "chunk"
    )
    return candidates.filter("move BETWEEN first_move AND last_move").selectExpr(
        "loan_id", "agent_id AS new_agent_id"
    )


def rebalance_agent_caseloads(fact: DataFrame) -> DataFrame:
    """Assign each overdue but performing loan to an agent so that caseloads within a team differ by at most one."""
    cases = fact.filter(_is_collection_case()).select("loan_id", "dpd", "agent_id")
    quotas = _compute_agent_quotas(fact)
    team_moves = quotas.groupBy("team_branch_id").agg(
        int_div(F.sum("moves"), 2).alias("team_moves")
    )
    cases_with_team = lookup_join(
        cases,
        quotas.select("agent_id", "team_branch_id", "team_agents", "team_cases"),
        "agent_id",
    )
    return (
        cases_with_team.join(_compute_reassignments(cases, quotas), "loan_id", "left")
        .join(materialize(team_moves, "teams"), "team_branch_id")
        .select(
            *cases.columns,
            coalesce("new_agent_id", "agent_id").alias("new_agent_id"),
            *("team_branch_id", "team_agents", "team_cases", "team_moves"),
        )
    )
