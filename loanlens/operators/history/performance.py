"""Period-over-period performance of branches, agents and the overall loan book."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, max_by, rank, when

from loanlens.functions.ageing import is_delinquent
from loanlens.functions.money import amount_of, share
from loanlens.functions.periods import (
    adjacent_period_value,
    month_label,
    month_number,
    quarter_label,
    quarter_number,
    utc_day,
)
from loanlens.functions.ratios import percent, rate_change
from loanlens.operators.history.observations import (
    OBSERVATION_KEY,
    deduplicate_reports,
    with_month,
)
from loanlens.operators.ranking import with_rank_and_tile
from loanlens.operators.star import aggregate_measures


def branch_rank_trend(history: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute each branch's monthly and rolling three-month collection efficiency, rank and monthly rank gain."""
    counts = aggregate_measures(
        deduplicate_reports(history),
        ["branch_id", "month"],
        ["loans", "collected_loans"],
    )
    ranked = (
        counts.join(branches, "branch_id", "left_semi")
        .withColumn("efficiency_pct", percent("collected_loans", "loans"))
        .withColumn(
            "month_rank",
            rank().over(Window.partitionBy("month").orderBy(desc("efficiency_pct"))),
        )
    )
    branch_window = Window.partitionBy("branch_id").orderBy("month")
    window_3m = branch_window.rangeBetween(-2, 0)
    return ranked.select(
        "branch_id",
        month_label("month").alias("year_month"),
        col("loans").alias("total_loans"),
        "efficiency_pct",
        percent(
            F.sum("collected_loans").over(window_3m), F.sum("loans").over(window_3m)
        ).alias("efficiency_3m_pct"),
        "month_rank",
        (
            adjacent_period_value("month_rank", "month", branch_window, -1)
            - col("month_rank")
        ).alias("rank_change"),
    )


def agent_quartile_migration(history: DataFrame, num_tiles: int = 4) -> DataFrame:
    """Compute each agent's quarterly recovery quartile and number of consecutive quarters in the bottom quartile."""
    group_cols = ["agent_id", quarter_number("month").alias("quarter")]
    rates = (
        aggregate_measures(
            deduplicate_reports(history), group_cols, ["billed_total", "paid_total"]
        )
        .filter(col("agent_id").isNotNull() & (amount_of("billed_total") > 0))
        .select(
            "agent_id",
            "quarter",
            share("paid_total", "billed_total").alias("recovery_rate_pct"),
        )
    )
    agent_window = Window.partitionBy("agent_id").orderBy("quarter")
    ranked = with_rank_and_tile(
        rates, "recovery_rate_pct", ["agent_id"], num_tiles, within=["quarter"]
    )
    quartiles = ranked.withColumn(
        "prev_quartile", adjacent_period_value("tile", "quarter", agent_window, -1)
    )
    streak_start = F.max(
        when(~col("prev_quartile").eqNullSafe(num_tiles), col("quarter"))
    ).over(agent_window)
    return quartiles.select(
        "agent_id",
        quarter_label("quarter").alias("year_quarter"),
        "recovery_rate_pct",
        col("tile").alias("quartile"),
        "prev_quartile",
        when(col("tile") == num_tiles, col("quarter") - streak_start + 1)
        .otherwise(0)
        .alias("coaching_streak"),
    )


def delinquency_restatement(history: DataFrame) -> DataFrame:
    """Compare each month's delinquency rate as of the end of the following month (UTC) with its latest value."""
    is_timely = month_number(utc_day("recorded_at")) <= col("month") + 1
    versions = (
        with_month(history)
        .withColumn("timely_id", when(is_timely, col("record_id")))
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.max("record_id").alias("final_id"),
            max_by("dpd", "record_id").alias("final_dpd"),
            F.max("timely_id").alias("reported_id"),
            max_by("dpd", "timely_id").alias("reported_dpd"),
        )
    )
    monthly_stats = versions.groupBy("month").agg(
        count("reported_id").alias("reported_loans"),
        count("*").alias("final_loans"),
        count_if(col("reported_id") != col("final_id")).alias("corrected_loans"),
        percent(count_if(is_delinquent("reported_dpd")), count("reported_id")).alias(
            "reported_rate_pct"
        ),
        percent(count_if(is_delinquent("final_dpd")), count("*")).alias(
            "final_rate_pct"
        ),
    )
    return monthly_stats.select(
        month_label("month").alias("year_month"),
        *monthly_stats.columns[1:],
        rate_change("final_rate_pct", "reported_rate_pct").alias("restated_by_pct"),
    )
