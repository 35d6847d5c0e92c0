"""Summary tables that serve all metric reads. Each is a single aggregation that also works on a stream."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.functions.clock import timestamp_ntz_lit
from logwright.functions.outcomes import (
    is_error,
    is_success,
    is_timed_request,
    traffic_counts,
)
from logwright.functions.rollup import sum_columns


def daily_error_counts(logs: DataFrame) -> DataFrame:
    """Count errors per day and service. Days without errors are omitted."""
    return (
        logs.filter(is_error())
        .groupBy("log_date", "service")
        .agg(F.count("*").alias("error_count"))
    )


def endpoint_latency(logs: DataFrame, now: datetime) -> DataFrame:
    """Compute the mean response time of timed requests per raw endpoint, with ``last_updated`` set to ``now``."""
    return latency_per_endpoint(logs).withColumn("last_updated", timestamp_ntz_lit(now))


def latency_per_endpoint(logs: DataFrame, *further_aggregates: Column) -> DataFrame:
    return (
        logs.filter(is_timed_request())
        .groupBy("endpoint")
        .agg(
            F.avg("response_time_ms").alias("avg_response_time_ms"),
            F.count("*").alias("request_count"),
            *further_aggregates,
        )
    )


def service_health(logs: DataFrame, *further_aggregates: Column) -> DataFrame:
    """Compute request, error and success counts and the mean response time per service and day."""
    return logs.groupBy("service", "log_date").agg(
        *traffic_counts(),
        F.count_if(is_success()).alias("success_count"),
        F.avg("response_time_ms").alias("avg_response_time_ms"),
        *further_aggregates,
    )


def error_counts_from_health(health: DataFrame) -> DataFrame:
    """Derive ``daily_error_counts`` from the ``service_health`` summary of the same logs."""
    return health.filter(F.col("error_count") > 0).select(
        "log_date", "service", "error_count"
    )


def daily_latency_totals(logs: DataFrame) -> DataFrame:
    """Compute the request count and total response time per endpoint and day. Unlike averages, these are additive."""
    return (
        logs.filter(is_timed_request())
        .groupBy("endpoint", "log_date")
        .agg(
            F.count("*").alias("request_count"),
            F.sum("response_time_ms").alias("total_ms"),
        )
    )


def merge_latency_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return (
        existing.unionByName(updates)
        .groupBy("endpoint", "log_date")
        .agg(*sum_columns("request_count", "total_ms"))
    )


def latency_from_totals(totals: DataFrame) -> DataFrame:
    """Roll up daily totals into all-time latency metrics per endpoint, without scanning the logs."""
    active_days = F.count("*").alias("active_days")
    endpoints = totals.groupBy("endpoint").agg(
        *sum_columns("request_count", "total_ms"), active_days
    )
    average = (F.col("total_ms") / F.col("request_count")).alias("avg_response_time_ms")
    return endpoints.select(
        "endpoint", average, "request_count", "total_ms", "active_days"
    )
