"""Entry points that train and apply each model on the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestegg.dataset import LAST_FULL_MONTH, Dataset
from nestegg.learning import anomalies, cancellation, forecast, lapse, segments
from nestegg.session import new_scratch_path
from nestegg.tables import RAW_PLANS, RAW_TRANSACTIONS


def plan_cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each plan's cancellation probability from its terms and first 30 days of activity."""
    tables = Dataset(spark, data_dir).read_all(RAW_PLANS, RAW_TRANSACTIONS)
    scores, _ = cancellation.score_plans(
        *tables, new_scratch_path(spark, "cancellation-model")
    )
    return scores


def user_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active saver's probability of no transactions in the 30 days from the last full month's start."""
    tables = Dataset(spark, data_dir).read_all(RAW_TRANSACTIONS, RAW_PLANS)
    return lapse.score_savers(
        *tables, LAST_FULL_MONTH, new_scratch_path(spark, "lapse-model")
    )


def saver_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster savers into five segments by activity, transaction value, withdrawals and foreign currency use."""
    dataset = Dataset(spark, data_dir)
    features_df = segments.saver_behaviour(
        *dataset.read_all(RAW_TRANSACTIONS, RAW_PLANS)
    )
    return segments.segment_savers(dataset.warehouse(), features_df)


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily counts for the first four weeks of the last full month, fit on earlier data."""
    return forecast.forecast_volume(
        Dataset(spark, data_dir).read(RAW_TRANSACTIONS), LAST_FULL_MONTH
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank non-deleted transactions by how anomalous they are for their plan, user and day."""
    return anomalies.rank_transactions(
        *Dataset(spark, data_dir).read_all(RAW_TRANSACTIONS, RAW_PLANS)
    )
