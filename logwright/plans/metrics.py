"""Metric queries and reports. Each plan refreshes its summary table before reading it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logwright.analytics import metrics, requests
from logwright.jobs import exports
from logwright.plans.snapshot import TODAY, read
from logwright.plans.summaries import refresh_and_read
from logwright.session import scratch_folder
from logwright.sources.tables import (
    DAILY_ERROR_COUNTS,
    ENDPOINT_LATENCY,
    METRIC_REQUESTS,
    SERVICE_HEALTH,
)


def error_metrics(
    spark: SparkSession,
    data_dir: str,
    service: str | None = "edge-gateway",
    start_date: date | None = date(2025, 2, 24),
    end_date: date | None = date(2025, 3, 23),
) -> DataFrame:
    """Return daily error counts. Defaults to four weeks of the gateway service."""
    return metrics.error_metrics(
        refresh_and_read(spark, data_dir, DAILY_ERROR_COUNTS),
        service,
        start_date,
        end_date,
    )


def latency_metrics(
    spark: SparkSession, data_dir: str, endpoint: str | None = "", min_requests: int = 5
) -> DataFrame:
    """Return mean response times. Defaults to all endpoints with at least five timed requests."""
    return metrics.latency_metrics(
        refresh_and_read(spark, data_dir, ENDPOINT_LATENCY), endpoint, min_requests
    )


def health_metrics(
    spark: SparkSession,
    data_dir: str,
    service: str | None = None,
    log_date: date = TODAY,
) -> DataFrame:
    """Return health metrics and error rates for one day. Defaults to all services for today."""
    return metrics.health_metrics(
        refresh_and_read(spark, data_dir, SERVICE_HEALTH), service, log_date
    )


def daily_errors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error counts for all services and days in staging, by date and count descending."""
    return metrics.error_metrics(
        refresh_and_read(spark, data_dir, DAILY_ERROR_COUNTS, keep_prior=False)
    )


def latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean response time of every endpoint in staging, slowest first."""
    return metrics.latency_report(
        refresh_and_read(spark, data_dir, ENDPOINT_LATENCY, keep_prior=False)
    )


def health_report(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Report today's health per service. The error rate is null for services with no requests."""
    return metrics.health_report(
        refresh_and_read(spark, data_dir, SERVICE_HEALTH), today
    )


def top_error_services(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the top five services by error count over the last seven days."""
    return metrics.top_error_services(
        refresh_and_read(spark, data_dir, DAILY_ERROR_COUNTS, keep_prior=False), today
    )


def slowest_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest endpoints among those with at least ten timed requests."""
    return metrics.slowest_endpoints(
        refresh_and_read(spark, data_dir, ENDPOINT_LATENCY, keep_prior=False)
    )


def error_budget_burn(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute each service's remaining error budget (5% over four weeks) and burn rates."""
    return metrics.error_budget_burn(
        refresh_and_read(spark, data_dir, SERVICE_HEALTH), today
    )


def answer_error_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result size and top row for each logged error metric request."""
    requests_df = read(spark, data_dir, METRIC_REQUESTS)
    return requests.answer_error_requests(
        requests_df, refresh_and_read(spark, data_dir, DAILY_ERROR_COUNTS)
    )


def answer_latency_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result size and slowest endpoint for each logged latency metric request."""
    requests_df = read(spark, data_dir, METRIC_REQUESTS)
    return requests.answer_latency_requests(
        requests_df, refresh_and_read(spark, data_dir, ENDPOINT_LATENCY)
    )


def answer_health_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result size and least healthy service for each logged health metric request."""
    requests_df = read(spark, data_dir, METRIC_REQUESTS)
    return requests.answer_health_requests(
        requests_df, refresh_and_read(spark, data_dir, SERVICE_HEALTH)
    )


def export_error_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each service's error metrics as a JSON document and read the documents back."""
    output_dir = scratch_folder(spark, "responses")
    exports.export_error_responses(
        refresh_and_read(spark, data_dir, DAILY_ERROR_COUNTS), output_dir
    )
    return exports.read_error_responses(spark, output_dir)
