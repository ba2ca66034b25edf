"""Queries that fit and apply models on the cost data in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cloudspend import defaults
from cloudspend.models import accruals, anomalies, cost_centers, forecast, segments
from cloudspend.schemas import COST_KEY
from cloudspend.sources.inputs import InputSource, Inputs
from cloudspend.storage.scratch import materialize, staging


def cost_forecast(
    spark: SparkSession,
    data: InputSource,
    origin: date | None = None,
    horizon: int = 28,
    history_days: int = forecast.HISTORY_DAYS,
) -> DataFrame:
    """Forecast each account's daily spend, with an 80% prediction interval and the actual cost."""
    origin = origin or defaults.months_ago(1)
    silver = Inputs.of(spark, data).silver(
        forecast.get_required_window(origin, horizon, history_days)
    )
    return forecast.forecast(silver, origin, horizon, history_days=history_days)


def final_amount_estimate(
    spark: SparkSession, data: InputSource, split: date | None = None
) -> DataFrame:
    """Predict the final amount of each estimated cost, for accruals before month-end close."""
    history = Inputs.of(spark, data).history()
    return accruals.predict_final_amounts(history, split or defaults.months_ago(1))


def cost_center_inference(
    spark: SparkSession, data: InputSource, split: date | None = None
) -> DataFrame:
    """Suggest a cost center for each untagged or new resource, based on tagged resources."""
    lines = Inputs.of(spark, data).usage_lines
    return cost_centers.suggest_cost_centers(lines, split or defaults.days_ago(31))


def account_segments(spark: SparkSession, data: InputSource, k: int = 5) -> DataFrame:
    """Cluster accounts by service mix so that each can be compared with its peers."""
    return segments.segment_accounts(Inputs.of(spark, data).silver(), k)


def anomaly_root_cause(
    spark: SparkSession,
    data: InputSource,
    threshold: float = 3.0,
    least_excess: float = 25.0,
    causes: int = 3,
) -> DataFrame:
    """Detect spend anomalies and attribute them to accounts, services, regions and usage types."""
    with staging(spark) as stage:
        silver = stage(Inputs.of(spark, data).silver().select(*COST_KEY, "amount"))
        return materialize(
            anomalies.explain_incidents(silver, threshold, least_excess, causes)
        )
