"""Risk scores based on features available at loan disbursement."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, log10

from loanlens.functions.ageing import is_delinquent
from loanlens.functions.columns import clamp, round_to_multiple
from loanlens.functions.periods import date_id
from loanlens.operators.joins import lookup_join
from loanlens.operators.models.rates import with_predicted_rate
from loanlens.operators.star import Star
from loanlens.storage import materialize

SCORING_START_DATE = date(2023, 7, 1)
TYPICAL_AGE = 40


def score_origination_risk(
    star: Star, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Predict delinquency probability for loans disbursed on or after ``scored_from``, training on earlier loans."""
    age = clamp(coalesce("age", lit(TYPICAL_AGE)), 18, 80)
    features = {
        "product": col("product_id").cast("string"),
        "branch": col("branch_id"),
        "age_in_decades": round_to_multiple(age / 10, 0.5),
        "amount_in_digits": round_to_multiple(
            log10(greatest("loan_amount", lit(1.0))), 0.2
        ),
    }
    loans = lookup_join(
        star.fact, star.customers.select("customer_id", "age"), "customer_id", "left"
    ).select(
        "loan_id",
        is_delinquent().alias("is_delinquent"),
        (col("disbursement_date_id") >= date_id(lit(scored_from))).alias("is_recent"),
        *(expr.alias(name) for name, expr in features.items()),
    )
    dataset = materialize(loans, "cases")
    is_recent = col("is_recent")
    scored = with_predicted_rate(
        dataset.filter(is_recent),
        dataset.filter(~is_recent),
        "is_delinquent",
        list(features),
        "delinquency_probability",
        10.0,
    )
    return scored.select("loan_id", "is_delinquent", "delinquency_probability")
