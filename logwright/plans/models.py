"""Model plans. Predictive models train on rows before ``split_at`` and score the remaining rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.functions.clock import logged_before, logged_at_or_after
from logwright.functions.outcomes import has_standard_level
from logwright.models import (
    anomalies,
    endpoint_clusters,
    forecast,
    incident_causes,
    templates,
)
from logwright.models.log_level import LogLevelModel
from logwright.models.response_time import ResponseTimeModel
from logwright.plans.snapshot import END_OF_TODAY, PREVIOUS_RUN, read


def forecast_daily_traffic(
    spark: SparkSession, data_dir: str, split_at: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Return one week of forecast and actual daily request counts per service."""
    return forecast.forecast_daily_traffic(read(spark, data_dir), split_at.date())


def predict_response_time(
    spark: SparkSession, data_dir: str, split_at: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Return predicted and actual response times for requests logged at or after ``split_at``."""
    requests = read(spark, data_dir).filter(F.col("response_time_ms") >= 0)
    model = ResponseTimeModel.fit(requests.filter(logged_before(split_at)))
    return model.predict(requests.filter(logged_at_or_after(split_at))).select(
        "id", "response_time_ms", "predicted_ms"
    )


def infer_log_level(
    spark: SparkSession, data_dir: str, split_at: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Predict a standard log level for rows that lack one, and for holdout rows from ``split_at`` onward."""
    logs = read(spark, data_dir)
    model = LogLevelModel.fit(logs.filter(logged_before(split_at)))
    predictions = model.predict(
        logs.filter(logged_at_or_after(split_at) | ~has_standard_level())
    )
    return predictions.select(
        "id", "log_level", has_standard_level().alias("is_holdout"), "inferred_level"
    )


def cluster_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group endpoints into five clusters by traffic, latency and error rate."""
    return endpoint_clusters.cluster_endpoints(read(spark, data_dir))


def learn_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn message templates and assign one to each log row."""
    return templates.assign_templates(read(spark, data_dir))


def detect_anomalous_hours(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_TODAY
) -> DataFrame:
    """Score each service-hour against its baseline volume, error rate and latency."""
    return anomalies.score_hours(read(spark, data_dir), now)


def error_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the paths along which errors propagate between services."""
    return incident_causes.error_propagation(read(spark, data_dir))


def rank_incident_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most likely root causes of each incident."""
    return incident_causes.rank_incident_causes(read(spark, data_dir))
