"""Logistic regression for a label between 0 and 1."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, exp, lit, log

from loanlens.operators.joins import lookup_join
from loanlens.storage import materialize

PRIOR_RATE = 0.5


def _category_effects(
    cells: DataFrame, feature: str, base_rate: float, shrinkage: float
) -> DataFrame:
    """Target-encode each category as its log odds ratio to the base rate, smoothed with pseudo-counts at that rate."""
    pseudo_count = shrinkage / (base_rate * (1 - base_rate))
    rate = (F.sum(col("cases") * col("rate")) + pseudo_count * base_rate) / (
        F.sum("cases") + pseudo_count
    )
    effect = log(rate / (1 - rate)) - math.log(base_rate / (1 - base_rate))
    return cells.groupBy(feature).agg(F.round(effect, 9).alias(f"_effect_of_{feature}"))


def _with_effects(df: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
    joined = df
    for feature, effect_df in effects.items():
        joined = lookup_join(joined, effect_df, feature, "left", origin=df)
    return joined


def with_predicted_rate(
    df: DataFrame,
    training_df: DataFrame,
    label_col: str,
    features: Sequence[str],
    output_col: str,
    shrinkage: float = 1.0,
) -> DataFrame:
    """Fit a model on ``training_df`` and add its predictions to ``df`` as ``output_col``.

    Features must not be null. String features are categorical and may have any cardinality: each category is
    target-encoded as its smoothed log odds, and unseen categories have no effect. A positive ``shrinkage`` regularizes
    effects with little data towards zero. If the label is constant, that value is the prediction.
    """
    rate = avg(col(label_col).cast("double"))
    aggregated = training_df.groupBy(*features).agg(
        count("*").alias("cases"), rate.alias("rate")
    )
    cells = materialize(aggregated, "cells")
    num_rows, positives = cells.agg(
        F.sum("cases"), F.sum(col("cases") * col("rate"))
    ).first()
    base_rate = positives / num_rows if num_rows else PRIOR_RATE
    if not num_rows or base_rate in (0, 1):
        return df.withColumn(output_col, lit(base_rate))

    categorical_features = (
        feature for feature, dtype in cells.dtypes if dtype == "string"
    )
    effects = {
        feature: _category_effects(cells, feature, base_rate, shrinkage)
        for feature in categorical_features
    }
    inputs = [
        coalesce(f"_effect_of_{name}", lit(0.0)) if name in effects else col(name)
        for name in features
    ]
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="rate",
        weightCol="cases",
        regParam=shrinkage / (num_rows * base_rate * (1 - base_rate)),
        tol=1e-3,
    )
    encoded = materialize(
        _with_effects(cells, effects).select(
            "cases", "rate", array(*inputs).alias("x")
        ),
        "cells",
    )
    model = regression.fit(encoded.withColumn("features", array_to_vector("x")))
    log_odds = lit(model.intercept)
    for feature, value, weight in zip(
        features, inputs, model.coefficients.toArray().tolist(), strict=True
    ):
        # Cap categorical weights at 1, since a larger weight would undo the smoothing.
        log_odds += value * (min(weight, 1.0) if feature in effects else weight)
    return _with_effects(df, effects).select(
        *df.columns, (1 / (1 + exp(-log_odds))).alias(output_col)
    )
