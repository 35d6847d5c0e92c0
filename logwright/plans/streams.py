"""Streaming plans. Each processes a snapshot to completion and returns its sink table."""

from pyspark.sql import DataFrame, SparkSession

from logwright.plans.snapshot import create_empty_store, create_seeded_store, stream
from logwright.sources.tables import ENDPOINT_LATENCY, LOG_LINES, SERVICE_HEALTH
from logwright.streaming import alerts, bursts, status, summaries


def stream_daily_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per day and service, separately counting late arrivals for days already closed."""
    store = create_empty_store(spark)
    summaries.keep_daily_error_counts(stream(spark, data_dir), store).awaitTermination()
    return store.read(summaries.LIVE_ERROR_COUNTS)


def stream_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health metrics per service and day directly from the shipped lines."""
    store = create_empty_store(spark)
    summaries.keep_service_health(
        stream(spark, data_dir, LOG_LINES), store
    ).awaitTermination()
    return store.read(SERVICE_HEALTH)


def stream_endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time mean response time per endpoint."""
    store = create_empty_store(spark)
    summaries.keep_endpoint_latency(stream(spark, data_dir), store).awaitTermination()
    return store.read(summaries.LIVE_ENDPOINT_LATENCY).drop("total_ms")


def stream_error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag one-hour sliding windows in which a service's error rate was high."""
    store = create_empty_store(spark)
    alerts.keep_error_rate_alerts(stream(spark, data_dir), store).awaitTermination()
    return store.read(alerts.ERROR_RATE_ALERTS).drop("log_date")


def stream_slow_request_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests that took at least five times their endpoint's stored mean response time."""
    store = create_seeded_store(spark, data_dir, ENDPOINT_LATENCY)
    alerts.flag_slow_requests(stream(spark, data_dir), store).awaitTermination()
    return store.read(alerts.SLOW_REQUEST_ALERTS)


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each endpoint's errors into bursts using a five-minute gap."""
    store = create_empty_store(spark)
    bursts.keep_error_bursts(stream(spark, data_dir), store).awaitTermination()
    return store.read(bursts.ERROR_BURSTS).drop("log_date")


def stream_service_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each service's latest record, latest error and current error streak."""
    store = create_empty_store(spark)
    status.keep_service_status(stream(spark, data_dir), store).awaitTermination()
    return store.read(status.SERVICE_STATUS).drop("last_good")
