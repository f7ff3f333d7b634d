"""Delinquency trends by the month or quarter of the loan due date.

Each loan has one due date in the book, so these reports compare cohorts of different loans. The previous period is the
latest earlier period that has loans. Window functions run on aggregated data, with one row per calendar period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lag,
    lit,
    rank,
    when,
    year,
)

from loanlens.functions.money import share
from loanlens.functions.periods import (
    date_from_id,
    month_label,
    month_name,
    month_number,
    month_start,
    quarter_label,
    quarter_number,
)
from loanlens.functions.ratios import percent, rate_change
from loanlens.operators.star import Star, roll_up

DAILY_MEASURES = (
    "loans",
    "delinquent_loans",
    "npa_loans",
    "exposure_total",
    "delinquent_total",
)


def _rates_by_period(star: Star, quarterly: bool = False) -> DataFrame:
    month = month_number("day")
    daily_totals = star.totals(["due_date_id"], DAILY_MEASURES).withColumn(
        "day", date_from_id("due_date_id")
    )
    period = quarter_number(month) if quarterly else month
    period_totals = roll_up(
        daily_totals.filter(isnotnull("day")), period.alias("period")
    )
    return period_totals.withColumns(
        {
            "total_loans": col("loans"),
            "delinquency_rate_pct": percent("delinquent_loans", "loans"),
            "par_pct": share("delinquent_total", "exposure_total"),
        }
    ).withColumn(
        "previous_rate", lag("delinquency_rate_pct").over(Window.orderBy("period"))
    )


def monthly_delinquency_trend(star: Star) -> DataFrame:
    """Return monthly delinquency and portfolio-at-risk rates, with the delinquency rate's change and direction."""
    change = rate_change("delinquency_rate_pct", "previous_rate")
    direction = (
        when(change > 0, "Worsening")
        .when(change < 0, "Improving")
        .when(change == 0, "Stable")
    )
    return (
        _rates_by_period(star)
        .orderBy("period")
        .select(
            month_label("period").alias("year_month"),
            "total_loans",
            "delinquent_loans",
            "delinquency_rate_pct",
            "par_pct",
            col("previous_rate").alias("prev_month_rate"),
            coalesce(change, lit(0.0)).alias("mom_change_pct"),
            direction.otherwise("Baseline").alias("trend_direction"),
        )
    )


def quarterly_delinquency(star: Star) -> DataFrame:
    """Return quarterly delinquency, NPA and portfolio-at-risk rates, with the previous delinquency rate."""
    return (
        _rates_by_period(star, quarterly=True)
        .orderBy("period")
        .select(
            quarter_label("period").alias("year_quarter"),
            "total_loans",
            "delinquent_loans",
            "npa_loans",
            "delinquency_rate_pct",
            percent("npa_loans", "loans").alias("npa_rate_pct"),
            "par_pct",
            col("previous_rate").alias("prev_quarter_rate"),
        )
    )


def worst_months(star: Star) -> DataFrame:
    """Rank all months by their rounded delinquency rate, highest first."""
    first_day = month_start("period")
    return (
        _rates_by_period(star)
        .select(
            month_label("period").alias("year_month"),
            month_name(first_day).alias("month_name"),
            year(first_day).alias("yr"),
            "total_loans",
            "delinquent_loans",
            "delinquency_rate_pct",
            rank()
            .over(Window.orderBy(desc("delinquency_rate_pct")))
            .alias("worst_month_rank"),
        )
        .orderBy("worst_month_rank", "year_month")
    )
