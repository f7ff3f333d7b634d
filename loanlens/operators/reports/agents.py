"""Recovery performance and call lists for collections agents.

An agent is scored separately in each branch and under each spelling of their name. The recovery rate is the amount paid
as a share of the instalments billed. The agent count grows with the portfolio, so the full set is never ranked in a
single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    rank,
    row_number,
    try_element_at,
)

from loanlens.functions.money import share_sort_key, share, round_total
from loanlens.functions.ratios import percent, ratio
from loanlens.operators.enrich import with_risk_tier
from loanlens.operators.joins import lookup_join, materialize_for_size_estimate
from loanlens.operators.ranking import with_rank_and_tile
from loanlens.operators.star import Star, roll_up
from loanlens.policy import AGENT_LABELS, SMA0, SMA2

AGENT_KEYS = ("agent_id", "agent_name", "branch_id")
RECOVERY_MEASURES = ("loans", "billed_total", "paid_total")
SCORECARD_MEASURES = (
    *RECOVERY_MEASURES,
    "delinquent_loans",
    "npa_loans",
    "delinquent_dpd_sum",
)


def _agent_totals(
    star: Star, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    totals = roll_up(
        star.totals(AGENT_KEYS, measures).join(star.branches, "branch_id"), *group_cols
    )
    return totals.withColumns(
        {
            "assigned_loans": col("loans"),
            "recovered_amount": round_total("paid_total"),
            "recovery_rate_pct": share("paid_total", "billed_total"),
            "unrounded_rate": share_sort_key("paid_total", "billed_total"),
        }
    )


def agent_scorecard(
    star: Star, tiles: int = 4, labels: Sequence[str] = AGENT_LABELS
) -> DataFrame:
    """Return recovery and delinquency metrics per agent, with overall rank and quartile by rounded recovery rate."""
    if len(labels) != tiles:
        raise ValueError(
            f"{tiles} tiles need {tiles} labels, best first, not {len(labels)}"
        )
    key_cols = ["agent_id", "agent_name", "branch_name", "region"]
    return (
        with_rank_and_tile(
            _agent_totals(star, key_cols, SCORECARD_MEASURES),
            "recovery_rate_pct",
            key_cols,
            tiles,
        )
        .orderBy("position")
        .select(
            *key_cols,
            "assigned_loans",
            "delinquent_loans",
            "npa_loans",
            "recovered_amount",
            round_total("billed_total").alias("total_emi_due"),
            "recovery_rate_pct",
            percent("npa_loans", "loans").alias("agent_npa_rate_pct"),
            percent("delinquent_loans", "loans").alias("agent_delinquency_rate_pct"),
            ratio("delinquent_dpd_sum", "delinquent_loans", 1).alias(
                "avg_dpd_on_delinquent"
            ),
            col("tile").alias("performance_quartile"),
            col("rank").alias("overall_rank"),
            try_element_at(lit(list(labels)), "tile").alias("performance_label"),
        )
    )


def agents_within_branch(star: Star, tiles: int = 4) -> DataFrame:
    """Return each agent's rank and quartile within their branch name, by unrounded recovery rate."""
    key_cols = ["branch_name", "region", "agent_id", "agent_name"]
    agents = _agent_totals(star, key_cols, [*RECOVERY_MEASURES, "npa_loans"])
    return (
        with_rank_and_tile(
            agents,
            "unrounded_rate",
            ["agent_id", "agent_name", "region"],
            tiles,
            ["branch_name"],
        )
        .orderBy("branch_name", "position")
        .select(
            *key_cols,
            "assigned_loans",
            "recovered_amount",
            "npa_loans",
            "recovery_rate_pct",
            col("rank").alias("rank_within_branch"),
            col("tile").alias("branch_quartile"),
        )
    )


def _top_k_agents(
    star: Star, k: int, category: str, sort_direction: Callable[[str], Column]
) -> DataFrame:
    key_cols = ["agent_id", "agent_name", "branch_name"]
    rate_order = sort_direction("unrounded_rate")
    # Any agent ranked above a top-k agent is also in the top k, so ranks within these rows equal the global ranks.
    top_k = (
        _agent_totals(star, key_cols, RECOVERY_MEASURES)
        .orderBy(rate_order, *key_cols)
        .limit(k)
    )
    return top_k.select(
        lit(f"{category} {k}").alias("category"),
        rank().over(Window.orderBy(rate_order)).alias("agent_rank"),
        *key_cols,
        "assigned_loans",
        "recovered_amount",
        "recovery_rate_pct",
    ).orderBy("agent_rank", *key_cols)


def top_agents(star: Star, k: int = 5) -> DataFrame:
    """Return the ``k`` agents with the highest recovery rates; agents who billed nothing sort last."""
    return _top_k_agents(star, k, "Top", desc_nulls_last)


def bottom_agents(star: Star, k: int = 5) -> DataFrame:
    """Return the ``k`` agents with the lowest recovery rates; agents who billed nothing sort first."""
    return _top_k_agents(star, k, "Bottom", asc_nulls_first)


def agent_call_lists(star: Star, max_calls: int = 25) -> DataFrame:
    """Return up to ``max_calls`` overdue but performing loans per agent, prioritized by highest DPD, then amount."""
    candidates = star.fact.filter(col("dpd").between(SMA0.first_day, SMA2.last_day))
    priority_window = Window.partitionBy("agent_id").orderBy(
        desc("dpd"), desc("loan_amount"), "loan_id"
    )
    # Spark also applies the window limit map-side, so few rows are shuffled even for an agent with many loans.
    calls = candidates.withColumn(
        "call_order", row_number().over(priority_window)
    ).filter(col("call_order") <= max_calls)
    backlogs = candidates.groupBy("agent_id").agg(count("*").alias("agent_backlog"))
    call_cols = (
        "agent_id",
        "call_order",
        "loan_id",
        "customer_id",
        "dpd",
        "loan_amount",
    )
    enriched = lookup_join(
        materialize_for_size_estimate(calls.select(*call_cols)),
        star.customers,
        "customer_id",
        "left",
    )
    return with_risk_tier(enriched.join(backlogs, "agent_id")).select(
        "agent_id",
        "call_order",
        "loan_id",
        "dpd",
        "loan_amount",
        "customer_name",
        "city",
        "action_required",
        "agent_backlog",
    )
