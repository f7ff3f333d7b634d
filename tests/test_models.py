"""Tests that evaluate the models on months and loans held out from training."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from loanlens.operators.models import behaviour, origination, segments
from loanlens.operators.models.rates import with_predicted_rate
from loanlens.operators.star import Star
from loanlens.plans import models
from loanlens.sources.tables import read_star, read_table
from tests.building import create_input_df, make_history_row, values
from tests.comparing import assert_matches_sql, connect_duckdb

OBSERVATIONS_CTE = """
    WITH observed AS (
        SELECT *, strftime(due_date, '%Y-%m') AS year_month, year(due_date) * 12 + month(due_date) AS month_no
        FROM loan_history QUALIFY row_number() OVER (PARTITION BY loan_id, month_no ORDER BY record_id DESC) = 1
    )
"""
NPA_CASES_SQL = f"""{OBSERVATIONS_CTE}
    SELECT loan_id, year_month, dpd, EXISTS (
        FROM observed WHERE loan_id = o.loan_id AND month_no - o.month_no BETWEEN 1 AND 3 AND dpd >= 91
    ) AS became_npa
    FROM observed o WHERE dpd BETWEEN 1 AND 90
"""
PAYMENT_CASES_SQL = f"""{OBSERVATIONS_CTE}
    SELECT loan_id, year_month, emi_amount, (
        SELECT least(1, greatest(0, amount_paid / o.emi_amount)) FROM observed
        WHERE loan_id = o.loan_id AND month_no = o.month_no + 1 AND amount_paid IS NOT NULL
    ) AS actual_share
    FROM observed o WHERE emi_amount > 0 AND coalesce(loan_status, '') NOT IN ('Closed', 'Written-Off')
"""
CUSTOMER_BEHAVIOUR_SQL = f"""{OBSERVATIONS_CTE}
    SELECT customer_id, count(*) FILTER (dpd > 0) / count(*) AS overdue_share, least(max(dpd), 365) / 365 AS peak_depth,
        if(sum(emi_amount::DECIMAL) > 0,
           least(1, greatest(0, sum(round(amount_paid * 100)) / sum(round(emi_amount * 100)))), 1) AS paid_share
    FROM observed WHERE dpd >= 0 AND customer_id IS NOT NULL GROUP BY customer_id
"""
RECENT_LOANS_SQL = "SELECT loan_id, dpd > 0 AS is_delinquent FROM loan_book WHERE disbursement_date_id >= 20230701"


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def mean_squared_error(predictions, labels):
    return ((predictions - labels) ** 2).mean()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "cases", "lowest", "highest"),
    [
        (models.predict_npa_roll, f"{NPA_CASES_SQL} AND year_month >= '2024'", 0, 1),
        (
            models.forecast_next_payment,
            f"{PAYMENT_CASES_SQL} AND year_month >= '2024'",
            0,
            1,
        ),
        (models.score_origination_risk, RECENT_LOANS_SQL, 0, 1),
        (models.segment_borrowers, CUSTOMER_BEHAVIOUR_SQL, 1, 5),
    ],
    ids=["npa", "payment", "origination", "segments"],
)
def test_every_eligible_row_has_prediction_in_range(
    request, crowded_spark, folder, job, cases, lowest, highest
):
    data_dir = request.getfixturevalue(folder)
    result = job(crowded_spark, data_dir)
    prediction_col = result.columns[-1]
    assert_matches_sql(result.drop(prediction_col), cases, data_dir)
    assert all(
        lowest <= value <= highest for (value,) in values(result, prediction_col)
    )


def test_npa_prediction_matches_dpd_auc_and_outperforms_base_rate(spark, medium_dir):
    scored = (
        models.predict_npa_roll(spark, medium_dir)
        .toPandas()
        .query("year_month <= '2024-09'")
    )
    base_rate = (
        connect_duckdb(medium_dir)
        .sql(f"{NPA_CASES_SQL} AND year_month < '2023-10'")
        .df()
        .became_npa.mean()
    )
    labels = scored.became_npa
    assert roc_auc(scored.npa_probability, labels) > roc_auc(scored.dpd, labels) - 0.005
    assert mean_squared_error(
        scored.npa_probability, labels
    ) < 0.85 * mean_squared_error(base_rate, labels)


def test_payment_forecast_outperforms_mean_baseline(spark, medium_dir):
    scored = models.forecast_next_payment(spark, medium_dir).toPandas().dropna()
    mean = (
        connect_duckdb(medium_dir)
        .sql(f"{PAYMENT_CASES_SQL} AND year_month < '2023-12'")
        .df()
        .actual_share.mean()
    )
    assert mean_squared_error(
        scored.predicted_share, scored.actual_share
    ) < 0.9 * mean_squared_error(mean, scored.actual_share)


def test_origination_score_outperforms_product_only_baseline(spark, medium_dir):
    book = read_table(spark, medium_dir, "loan_book").toPandas()
    training = book[book.disbursement_date_id < 20230701].eval("late = dpd > 0")
    scored = (
        models.score_origination_risk(spark, medium_dir)
        .toPandas()
        .merge(book, on="loan_id")
    )
    product_baseline = scored.product_id.map(training.groupby("product_id").late.mean())
    scores = scored.delinquency_probability
    labels = scored.is_delinquent
    assert roc_auc(scores, labels) > roc_auc(product_baseline, labels) + 0.02
    assert mean_squared_error(scores, labels) < mean_squared_error(
        training.late.mean(), labels
    )


@pytest.mark.parametrize(
    "predict", [behaviour.predict_npa_roll, behaviour.forecast_next_payment]
)
def test_predictions_have_no_lookahead_bias(spark, sample_dir, predict):
    def get_predictions(history):
        return {
            row[:2]: row[-1]
            for row in values(predict(history).where(col("year_month") == "2024-01"))
        }

    history = read_table(spark, sample_dir, "loan_history")
    point_in_time_predictions = get_predictions(
        history.where(col("due_date") < "2024-02-01")
    )
    assert point_in_time_predictions and get_predictions(history) == pytest.approx(
        point_in_time_predictions, abs=1e-9
    )


def test_origination_score_has_no_target_leakage(spark, sample_dir):
    book = read_star(spark, sample_dir)
    is_recent = col("disbursement_date_id") >= 20230701
    npa_values = {"dpd": 200, "amount_paid": 0.0, "loan_status": "NPA"}
    defaulted_fact = book.fact.withColumns(
        {
            name: when(is_recent, value).otherwise(col(name))
            for name, value in npa_values.items()
        }
    )
    before, after = (
        dict(
            values(
                origination.score_origination_risk(star),
                "loan_id",
                "delinquency_probability",
            )
        )
        for star in (
            book,
            Star(defaulted_fact, book.customers, book.products, book.branches),
        )
    )
    assert before == after


@pytest.mark.parametrize(
    "training",
    [
        [("a", 1.0, 1.0), ("b", 2.0, 1.0)],
        [("a", 1.0, 0.0), ("a", 1.0, 1.0)],
        [("a", 1.0, 0.0), ("b", 1.0, 1.0)],
        [("a", 1.0, 0.0), ("a", 2.0, 1.0)],
        [("a", 1.0, 0.5), ("b", 2.0, 0.5)],
        [("", 0.0, 0.0), ("__unknown", 0.0, 1.0)],
        [(f"kind {i}", 1.0, i % 2.0) for i in range(5000)],
    ],
    ids=[
        "one outcome",
        "one cell",
        "separable",
        "one category",
        "equal rates",
        "odd names",
        "countless categories",
    ],
)
def test_degenerate_training_data_yields_valid_probabilities(spark, training):
    schema = "kind string, size double, outcome double"
    scoring_df = spark.createDataFrame([("a", 1.0, None), ("new", 50.0, None)], schema)
    result = with_predicted_rate(
        scoring_df,
        spark.createDataFrame(training, schema),
        "outcome",
        ["kind", "size"],
        "chance",
    )
    assert [0 <= probability <= 1 for (probability,) in values(result, "chance")] == [
        True,
        True,
    ]


def test_rare_category_effects_are_preserved_at_high_cardinality(spark):
    common_df = spark.range(5000 * 20).selectExpr(
        "string(id div 20) AS kind", "1D AS size", "double(id % 2) AS outcome"
    )
    rare_df = spark.createDataFrame(
        [("always", 1.0, 1.0), ("never", 1.0, 0.0)] * 10, common_df.schema
    )
    probabilities = {}
    for cardinality in (400, 5000):
        training_df = common_df.where(f"int(kind) < {cardinality}").union(rare_df)
        result = with_predicted_rate(
            rare_df, training_df, "outcome", ["kind", "size"], "chance"
        )
        probabilities[cardinality] = dict(values(result, "kind", "chance"))
    assert probabilities[5000]["always"] > 0.8 and probabilities[5000]["never"] < 0.2
    assert probabilities[5000] == pytest.approx(probabilities[400], abs=0.01)


def assert_low_within_cluster_variance(result):
    features = result[list(segments.FEATURES)].to_numpy()
    centroids = result.groupby("segment")[list(segments.FEATURES)].mean()
    assert centroids.index.tolist() == [1, 2, 3, 4, 5]
    assert centroids.eval(
        "overdue_share + peak_depth - paid_share"
    ).is_monotonic_increasing
    distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment - 1).mean() >= 0.95
    within_cluster_distances = distances[np.arange(len(result)), result.segment - 1]
    assert (
        within_cluster_distances.sum()
        <= 0.2 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_segments_have_low_variance_and_are_ordered_by_increasing_risk(
    spark, medium_dir
):
    assert_low_within_cluster_variance(
        models.segment_borrowers(spark, medium_dir).toPandas()
    )


def test_segmentation_separates_borrowers_with_near_identical_features(spark):
    history = [
        make_history_row(
            i, f"L{i}", 0, 0, customer_id=f"C{i}", emi_amount=1e6, amount_paid=1e6 - i
        )
        for i in range(150)
    ]
    assert_low_within_cluster_variance(
        segments.segment_borrowers(
            create_input_df(spark, "loan_history", history)
        ).toPandas()
    )


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, kinds):
    history = [
        make_history_row(i, f"L{i}", 0, 50 * (i % kinds + 1), customer_id=f"C{i}")
        for i in range(8)
    ]
    assignments = set(
        values(
            segments.segment_borrowers(create_input_df(spark, "loan_history", history)),
            "peak_depth",
            "segment",
        )
    )
    assert [segment for _, segment in sorted(assignments)] == list(range(1, kinds + 1))
