"""Standalone reports and listings built from ``loan_book``."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.ageing import segments
from loanlens.operators import enrich
from loanlens.operators.reports import (
    ageing,
    agents,
    borrowers,
    branches,
    caseloads,
    early_warning,
    trends,
)
from loanlens.sources.tables import read_star, read_table
from loanlens.storage import new_scratch_path, write_partitioned


def dpd_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count, exposure and portfolio share of each days past due (DPD) bucket."""
    return ageing.dpd_bucket_summary(read_star(spark, data_dir))


def dpd_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan count and exposure by product and DPD bucket."""
    return ageing.dpd_by_product(read_star(spark, data_dir))


def npa_by_branch_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the concentration of non-performing exposure by branch and product."""
    return ageing.npa_by_branch_product(read_star(spark, data_dir))


def portfolio_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the loan book by risk tier, with the collection action for each tier."""
    return ageing.portfolio_risk_summary(read_star(spark, data_dir))


def monthly_delinquency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delinquency and portfolio at risk by due month, with the change and trend direction."""
    return trends.monthly_delinquency_trend(read_star(spark, data_dir))


def quarterly_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delinquency, non-performing loans and portfolio at risk by due quarter."""
    return trends.quarterly_delinquency(read_star(spark, data_dir))


def worst_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all due months by delinquency rate, highest first."""
    return trends.worst_months(read_star(spark, data_dir))


def branch_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank branches on collections and delinquency."""
    return branches.branch_efficiency(read_star(spark, data_dir))


def branch_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collection and delinquency metrics by branch and product."""
    return branches.branch_product_performance(read_star(spark, data_dir))


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by region, ranked by collection efficiency."""
    return branches.region_performance(read_star(spark, data_dir))


def branch_quartile_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap in portfolio at risk between the bottom and top branch quartiles by collections."""
    return branches.branch_quartile_gap(read_star(spark, data_dir))


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each collections agent on recovery, with an overall rank and quartile."""
    return agents.agent_scorecard(read_star(spark, data_dir))


def agents_within_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents within each branch to identify who needs coaching."""
    return agents.agents_within_branch(read_star(spark, data_dir))


def top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five agents with the highest recovery rates."""
    return agents.top_agents(read_star(spark, data_dir))


def bottom_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five agents with the lowest recovery rates."""
    return agents.bottom_agents(read_star(spark, data_dir))


def agent_call_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's 25 highest-priority overdue loans, with the collection action."""
    return agents.agent_call_lists(read_star(spark, data_dir))


def rebalance_agent_caseloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute each team's overdue loans evenly across its agents with the fewest reassignments."""
    return caseloads.rebalance_agent_caseloads(read_table(spark, data_dir, "loan_book"))


def npa_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SMA-2 loans (one bucket before non-performing) with their urgency and potential loss."""
    return early_warning.npa_early_warning(read_star(spark, data_dir))


def sma2_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate SMA-2 exposure and potential loss by branch."""
    return early_warning.sma2_by_branch(read_star(spark, data_dir))


def sma2_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate SMA-2 exposure and potential loss by product."""
    return early_warning.sma2_by_product(read_star(spark, data_dir))


def dpd_stress_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project NPA exposure and incremental loss by region if overdue borrowers pay nothing for one to three months."""
    return early_warning.dpd_stress_scenarios(read_star(spark, data_dir))


def loan_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per loan, with its customer, product, branch and due month."""
    return borrowers.loan_details(read_star(spark, data_dir))


def borrower_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loans by borrower and classify each borrower by their most delinquent loan."""
    return borrowers.borrower_exposure(read_star(spark, data_dir))


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all overdue borrowers to show the concentration of exposure at risk."""
    return borrowers.exposure_concentration(read_table(spark, data_dir, "loan_book"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified random sample of 20 loans per branch and bucket for manual review."""
    return borrowers.audit_sample(read_table(spark, data_dir, "loan_book"))


def classify_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each loan with its bucket, risk tier, required action and reporting periods."""
    return enrich.classify_loans(read_table(spark, data_dir, "loan_book"))


def split_loan_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the delinquent, sma2, npa and collected loans to ``loans/segment=<name>`` and return the written rows."""
    loans = read_table(spark, data_dir, "loan_book").select(
        "loan_id", "branch_id", "loan_amount", "amount_paid", "dpd"
    )
    path = f"{out_dir or new_scratch_path(spark, 'segments')}/loans"
    return write_partitioned(
        enrich.explode_segments(loans), path, "segment", segments()
    )
