"""Jobs that train models on earlier loans and score later ones."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.models import behaviour, origination, segments
from loanlens.sources.tables import read_star, read_table


def predict_npa_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each overdue loan becomes non-performing within three months."""
    return behaviour.predict_npa_roll(read_table(spark, data_dir, "loan_history"))


def forecast_next_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the share of next month's instalment that will be paid on each open loan."""
    return behaviour.forecast_next_payment(read_table(spark, data_dir, "loan_history"))


def score_origination_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent loan's probability of delinquency from features available at disbursement."""
    return origination.score_origination_risk(read_star(spark, data_dir))


def segment_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster borrowers into five segments by repayment behaviour to support targeted collection strategies."""
    return segments.segment_borrowers(read_table(spark, data_dir, "loan_history"))
