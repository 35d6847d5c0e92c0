"""Error analysis plans: log search, error signatures, trends and incidents."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from logwright.analytics import dependencies, errors, incidents, messages, sketches
from logwright.plans.snapshot import END_OF_TODAY, TODAY, read


def search_logs(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = datetime(2025, 3, 10),
    end: datetime | None = datetime(2025, 4, 7),
    service: str | None = None,
    log_level: str | None = "ERROR",
    endpoint: str | None = None,
    containing: str | None = "timeout",
) -> DataFrame:
    """Return log rows matching the filters. Defaults to four weeks of errors that mention a timeout."""
    return messages.search_logs(
        read(spark, data_dir), start, end, service, log_level, endpoint, containing
    )


def error_signatures(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Group errors by signature and flag signatures first seen this week."""
    return messages.error_signatures(read(spark, data_dir), today)


def rolling_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error counts, the seven-day error rate and the week-over-week change per service."""
    return errors.rolling_error_rate(read(spark, data_dir))


def error_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a service's error count spiked relative to the previous two weeks."""
    return errors.error_spike_days(read(spark, data_dir))


def top_failing_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three endpoints by error count for each service."""
    return errors.top_failing_endpoints(read(spark, data_dir))


def approx_frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find endpoints that account for approximately 1% or more of all errors."""
    return sketches.frequent_error_endpoints(read(spark, data_dir))


def incident_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and size of each window of high error rate per service."""
    return incidents.incident_windows(read(spark, data_dir))


def time_to_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each service's endpoints take to recover from failures."""
    return incidents.time_to_recovery(read(spark, data_dir))


def service_silences(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_TODAY
) -> DataFrame:
    """Find gaps of more than two hours in each service's logs."""
    return incidents.service_silences(read(spark, data_dir), now)


def co_failing_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of services that fail at the same time, which suggests a shared dependency."""
    return incidents.co_failing_services(read(spark, data_dir))


def failure_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group services that fail together, directly or transitively."""
    return incidents.failure_families(read(spark, data_dir))


def map_service_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer direct and transitive dependencies from the service names mentioned in log messages."""
    return dependencies.service_dependencies(read(spark, data_dir))
