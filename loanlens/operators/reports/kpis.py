"""The eight headline portfolio KPIs, available individually or as a dashboard table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, inline

from loanlens.functions.columns import record
from loanlens.functions.money import amount_of, share
from loanlens.functions.ratios import percent, ratio
from loanlens.operators.frames import aggregate_cube
from loanlens.operators.star import Star, combined, aggregate_measures


@dataclass(frozen=True)
class Kpi:
    """A KPI defined as a formula over additive measures."""

    name: str
    formula: Callable[..., Column]
    measures: tuple[str, ...]

    def column(self) -> Column:
        """Return the KPI expression for a DataFrame that contains the aggregated measures."""
        return self.formula(*self.measures).alias(self.name)

    def of(self, loans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute the KPI over all loans, or per group if ``by`` is given."""
        return aggregate_measures(loans, by, self.measures).select(*by, self.column())


PAR = Kpi("par_pct", share, ("delinquent_total", "exposure_total"))
NPA_RATE = Kpi("npa_rate_pct", percent, ("npa_loans", "loans"))
NPA_VALUE = Kpi("npa_value", amount_of, ("npa_total",))
COLLECTION_RATE = Kpi("collection_rate_pct", share, ("paid_total", "billed_total"))
RECOVERY_RATE = Kpi("recovery_rate_pct", share, ("paid_total", "delinquent_total"))
DELINQUENCY_RATE = Kpi("delinquency_rate_pct", percent, ("delinquent_loans", "loans"))
SMA2_EXPOSURE = Kpi("sma2_exposure", amount_of, ("sma2_total",))
AVG_DELINQUENT_DPD = Kpi(
    "avg_delinquent_dpd",
    partial(ratio, places=1),
    ("delinquent_dpd_sum", "delinquent_loans"),
)

DASHBOARD_KPIS = (
    PAR,
    NPA_RATE,
    NPA_VALUE,
    COLLECTION_RATE,
    RECOVERY_RATE,
    DELINQUENCY_RATE,
    SMA2_EXPOSURE,
    AVG_DELINQUENT_DPD,
)


def portfolio_at_risk(loans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return delinquent exposure as a percentage of total exposure."""
    return PAR.of(loans, by)


def npa_rate(loans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the percentage of loans that are non-performing."""
    return NPA_RATE.of(loans, by)


def npa_value(loans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exposure on non-performing loans."""
    return NPA_VALUE.of(loans, by)


def collection_rate(loans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return payments as a percentage of the instalments billed."""
    return COLLECTION_RATE.of(loans, by)


def recovery_rate(loans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return payments on all loans as a percentage of delinquent exposure. Agent recovery uses the collection rate."""
    return RECOVERY_RATE.of(loans, by)


def delinquency_rate(loans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the percentage of loans with an overdue payment."""
    return DELINQUENCY_RATE.of(loans, by)


def sma2_exposure(loans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exposure on loans in SMA-2, the last bucket before non-performing."""
    return SMA2_EXPOSURE.of(loans, by)


def avg_delinquent_dpd(loans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the mean days past due of delinquent loans, or null if there are none."""
    return AVG_DELINQUENT_DPD.of(loans, by)


def _required_measures(kpis: Sequence[Kpi]) -> list[str]:
    return sorted({"loans"}.union(*(kpi.measures for kpi in kpis)))


def dashboard_kpis(star: Star) -> DataFrame:
    """Compute all eight KPIs overall, per branch, per product and per branch-product pair in a single scan."""
    totals = (
        star.totals(["branch_id", "product_id"], _required_measures(DASHBOARD_KPIS))
        .join(star.branches, "branch_id", "left_semi")
        .join(star.products, "product_id")
    )
    cube = aggregate_cube(
        totals, {"branch": "branch_id", "product": "product_type"}, combined(totals)
    )
    return cube.select(
        "slice_level",
        "branch_id",
        "product_type",
        col("loans").alias("loan_count"),
        *(kpi.column() for kpi in DASHBOARD_KPIS),
    )


def kpis_by_borrower_segment(star: Star) -> DataFrame:
    """Compute risk KPIs by borrower city, gender and ten-year age band.

    Loans are aggregated per customer before the join, so customers with many loans do not cause skew.
    """
    kpis = (DELINQUENCY_RATE, NPA_RATE, PAR, COLLECTION_RATE)
    segments = {
        "city": col("city"),
        "gender": col("gender"),
        "age_decade": (floor(col("age") / 10) * 10).cast("string"),
    }
    customer_totals = star.totals(["customer_id"], _required_measures(kpis)).join(
        star.customers, "customer_id"
    )
    segment_totals = customer_totals.groupBy(
        *(expr.alias(name) for name, expr in segments.items())
    ).agg(count("*").alias("customers"), *combined(customer_totals))
    return (
        segment_totals.select(
            "*",
            inline(
                array(*(record(attribute=name, segment=col(name)) for name in segments))
            ),
        )
        .groupBy("attribute", "segment")
        .agg(F.sum("customers").alias("customers"), *combined(segment_totals))
        .withColumn("loan_count", col("loans"))
        .select(
            "attribute",
            "segment",
            "loan_count",
            "customers",
            *(kpi.column() for kpi in kpis),
        )
    )
