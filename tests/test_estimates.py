"""Test sketch-based approximations against exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, make_date, when

from loanlens.operators.estimates import (
    QUANTILES,
    approx_delinquent_borrowers,
    approx_heavy_borrowers,
    approx_overdue_percentiles,
)
from loanlens.plans import estimates
from tests.building import BRANCHES, create_input_df, create_loan_book, values
from tests.comparing import connect_duckdb


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_percentiles_are_within_rank_error_bounds(spark, data_dir):
    groups = connect_duckdb(data_dir).sql("""
        SELECT region, product_type, unnest(['dpd', 'loan_amount']), unnest([list(dpd::DOUBLE), list(loan_amount)])
        FROM loan_book JOIN branches USING (branch_id) JOIN loan_products USING (product_id)
        WHERE dpd > 0 GROUP BY region, product_type
    """)
    expected = {row[:3]: np.array(row[3]) for row in groups.fetchall()}
    result = {
        row[:3]: row[3:]
        for row in values(estimates.approx_overdue_percentiles(spark, data_dir))
    }
    assert result.keys() == expected.keys()
    for group, (count, *percentiles) in result.items():
        assert count == len(expected[group])
        for quantile, estimate in zip(QUANTILES.values(), percentiles, strict=True):
            assert estimate in expected[group]
            assert (expected[group] < estimate).sum() <= (quantile + 0.001) * count + 1
            assert (expected[group] <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_percentiles_are_within_tolerance_beyond_sketch_capacity(spark):
    num_rows = 2_000_000
    book = create_loan_book(spark, [])
    book.fact = spark.range(1, num_rows + 1, numPartitions=20).withColumns(
        {
            "branch_id": lit("B1"),
            "product_id": lit(1),
            "dpd": col("id"),
            "loan_amount": col("id") * 7 % num_rows,
        }
    )
    expected = tuple(
        pytest.approx(quantile * num_rows, abs=0.002 * num_rows)
        for quantile in QUANTILES.values()
    )
    assert values(approx_overdue_percentiles(book), *QUANTILES) == [expected] * 2


def test_borrower_counts_are_within_tolerance_at_every_grouping_level(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT ['region_month', 'region', 'month', 'total'][grouping(region, month) + 1],
            coalesce(region, 'ALL'), coalesce(month, 'ALL'), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(due_date, '%Y-%m') AS month FROM loan_history) JOIN branches USING (branch_id)
        WHERE dpd > 0 GROUP BY CUBE (region, month) HAVING count(customer_id) > 0
    """)
    result = {
        row[:3]: row[3]
        for row in values(estimates.approx_delinquent_borrowers(spark, data_dir))
    }
    assert result == {
        row[:3]: pytest.approx(row[3], rel=0.03, abs=1)
        for row in exact_counts.fetchall()
    }


def test_borrower_counts_are_within_tolerance_beyond_sketch_capacity(spark):
    history_df = spark.range(600_000).select(
        (col("id") % 200_000).cast("string").alias("customer_id"),
        make_date(lit(2022), col("id") % 3 + 1, lit(1)).alias("due_date"),
        lit("B1").alias("branch_id"),
        lit(5).alias("dpd"),
    )
    counts = values(
        approx_delinquent_borrowers(
            history_df, create_input_df(spark, "branches", BRANCHES)
        ),
        "delinquent_borrowers",
    )
    assert counts == [(pytest.approx(200_000, rel=0.03),)] * 8


def test_finds_all_heavy_hitters_with_exact_counts(spark, data_dir):
    heavy_hitters = connect_duckdb(data_dir).sql("""
        SELECT customer_id, count(*) AS reports, sum(count(*)) OVER () AS total FROM loan_history
        WHERE dpd > 0 AND customer_id IS NOT NULL GROUP BY customer_id QUALIFY reports >= 0.005 * total
    """)
    assert sorted(values(estimates.approx_heavy_borrowers(spark, data_dir))) == sorted(
        heavy_hitters.fetchall()
    )


def test_finds_heavy_hitter_just_above_threshold_at_high_cardinality(spark):
    row_id = col("id")
    customer_id = (
        when(row_id % 199 == 0, "over")
        .when(row_id % 260 == 1, "under")
        .otherwise(row_id.cast("string"))
    )
    history_df = spark.range(200_000, numPartitions=13).select(
        customer_id.alias("customer_id"), lit(5).alias("dpd")
    )
    assert values(approx_heavy_borrowers(history_df)) == [("over", 1006, 200_000)]
