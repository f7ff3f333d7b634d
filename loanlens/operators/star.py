"""The loan book's star schema and the additive measures used by its reports.

Reports first aggregate the fact table by its own keys, which shuffles only a few rows per task and avoids hot keys.
Dimension attributes are joined afterwards. Monetary amounts remain exact totals until a report formats them.
"""

import copy
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from loanlens.functions.ageing import (
    bucket_rank,
    in_bucket,
    is_collected,
    is_critical,
    is_delinquent,
    is_npa,
)
from loanlens.functions.columns import ColumnOrName
from loanlens.functions.money import pooled, sum_money
from loanlens.operators.joins import lookup_join
from loanlens.policy import SMA2, Bucket

MEASURES: dict[str, Callable[[], Column]] = {
    "loans": lambda: count("*"),
    "collected_loans": lambda: count_if(is_collected()),
    "delinquent_loans": lambda: count_if(is_delinquent()),
    "critical_loans": lambda: count_if(is_critical()),
    "npa_loans": lambda: count_if(is_npa()),
    "exposure_total": lambda: sum_money("loan_amount"),
    "delinquent_total": lambda: sum_money("loan_amount", is_delinquent()),
    "sma2_total": lambda: sum_money("loan_amount", in_bucket(SMA2)),
    "npa_total": lambda: sum_money("loan_amount", is_npa()),
    "billed_total": lambda: sum_money("emi_amount"),
    "paid_total": lambda: sum_money("amount_paid"),
    "dpd_sum": lambda: F.sum("dpd"),
    "delinquent_dpd_sum": lambda: F.sum(greatest("dpd", lit(0))),
    "min_dpd": lambda: F.min("dpd"),
    "max_dpd": lambda: F.max("dpd"),
}
_ROLLUP_OVERRIDES = {"min_dpd": F.min, "max_dpd": F.max} | {
    name: pooled for name in MEASURES if "_total" in name
}


def aggregate_measures(
    loans: DataFrame, by: Sequence[ColumnOrName], measures: Iterable[str]
) -> DataFrame:
    """Compute the named measures for each group of loans."""
    return loans.groupBy(*by).agg(*(MEASURES[name]().alias(name) for name in measures))


def combined(totals: DataFrame) -> list[Column]:
    """Return expressions that re-aggregate the measure columns in ``totals``."""
    return [
        _ROLLUP_OVERRIDES.get(name, F.sum)(name).alias(name)
        for name in totals.columns
        if name in MEASURES
    ]


def roll_up(totals: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Re-aggregate totals to a coarser grain."""
    return totals.groupBy(*by).agg(*combined(totals))


class Star:
    """A star schema: a ``fact`` table with one row per loan, and its dimension tables."""

    summaries: Sequence[DataFrame] = ()

    def __init__(
        self,
        fact: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        branches: DataFrame,
    ):
        self.fact = fact
        self.customers = customers
        self.products = products
        self.branches = branches

    def with_summaries(self, summaries: Sequence[DataFrame]) -> "Star":
        """Return a copy that uses precomputed ``totals``, so that multiple reports can share one scan."""
        star = copy.copy(self)
        star.summaries = summaries
        return star

    def totals(
        self, by: Sequence[str], measures: Sequence[str], bucket: Bucket | None = None
    ) -> DataFrame:
        """Aggregate measures by fact table columns or ``bucket_rank``, optionally filtered to one bucket."""
        required_cols = {*by, *measures, *(["bucket_rank"] if bucket else [])}
        for summary in self.summaries:
            if required_cols <= set(summary.columns):
                filtered = (
                    summary.filter(col("bucket_rank") == bucket.rank)
                    if bucket
                    else summary
                )
                return roll_up(filtered.select(*by, *measures), *by)
        loans = self.fact.filter(in_bucket(bucket)) if bucket else self.fact
        return aggregate_measures(
            loans,
            [bucket_rank().alias(key) if key == "bucket_rank" else key for key in by],
            measures,
        )

    def with_dimensions(self, loans: DataFrame) -> DataFrame:
        """Join fact rows to the customer, product and branch dimensions, dropping unmatched rows."""
        enriched = lookup_join(loans, self.customers, "customer_id")
        enriched = lookup_join(enriched, self.products, "product_id", origin=loans)
        return lookup_join(enriched, self.branches, "branch_id", origin=loans)
