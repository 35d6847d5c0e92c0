"""Queries over the three summary tables.

Rankings are returned sorted, with the rank in ``row_no``. Filters that are ``None`` or empty are
ignored, and "today" is the current UTC date.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.functions.clock import utc_today
from logwright.functions.outcomes import percent, rounded_percent
from logwright.functions.rollup import sum_columns
from logwright.functions.text import matches_optional_filters
from logwright.operators.ordering import number_rows, top_rows


def error_metrics(
    error_counts: DataFrame,
    service: str | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return daily error counts sorted by date, then error count, both descending. The date range is inclusive."""
    filtered = error_counts.filter(matches_optional_filters(service=service))
    if start_date:
        filtered = filtered.filter(F.col("log_date") >= start_date)
    if end_date:
        filtered = filtered.filter(F.col("log_date") <= end_date)
    return number_rows(filtered, F.desc("log_date"), F.desc("error_count"), "service")


def latency_metrics(
    latency: DataFrame, endpoint: str | None = None, min_requests: int = 1
) -> DataFrame:
    """Return endpoints with at least ``min_requests`` timed requests, slowest first."""
    return latency_report(
        latency.filter(
            matches_optional_filters(endpoint=endpoint)
            & (F.col("request_count") >= min_requests)
        )
    )


def latency_report(latency: DataFrame) -> DataFrame:
    """Return all stored endpoints, including those with no requests, slowest first."""
    return number_rows(latency, F.desc("avg_response_time_ms"), "endpoint")


def health_metrics(
    health: DataFrame, service: str | None = None, log_date: date | None = None
) -> DataFrame:
    """Return service health for one day (default today), highest error rate first. The rate is 0 with no requests."""
    return _rank_by_error_rate(
        health.filter(matches_optional_filters(service=service)),
        log_date,
        health_metric_error_rate(),
    )


def health_report(health: DataFrame, log_date: date | None = None) -> DataFrame:
    """Like ``health_metrics``, but services with no requests have a null error rate and sort last."""
    return _rank_by_error_rate(
        health, log_date, rounded_percent(F.col("error_count"), F.col("total_requests"))
    )


def top_error_services(
    error_counts: DataFrame, today: date | None = None, days: int = 7, limit: int = 5
) -> DataFrame:
    """Return the services with the most errors since ``today - days``, including future dates."""
    recent = error_counts.filter(
        F.col("log_date") >= (today or utc_today()) - timedelta(days=days)
    )
    totals = recent.groupBy("service").agg(F.sum("error_count").alias("total_errors"))
    return top_rows(totals, limit, F.desc("total_errors"), "service")


def slowest_endpoints(
    latency: DataFrame, min_requests: int = 10, limit: int = 10
) -> DataFrame:
    """Return the endpoints with the highest average latency, among those with enough requests for a reliable mean."""
    eligible = latency.filter(F.col("request_count") >= min_requests)
    columns = ["endpoint", "avg_response_time_ms", "request_count"]
    return top_rows(
        eligible.select(*columns), limit, F.desc("avg_response_time_ms"), "endpoint"
    )


def error_budget_burn(
    health: DataFrame,
    today: date | None = None,
    days: int = 28,
    allowed_percent: float = 5.0,
) -> DataFrame:
    """Compute each service's remaining error budget and burn rates.

    The budget is ``allowed_percent`` of the requests in the last ``days`` days, including today. A burn
    rate of 1 consumes exactly the budget; it is null for a period with no requests.
    """
    today = today or utc_today()

    def is_in_lookback(lookback_days: int) -> Column:
        return F.col("log_date").between(
            today - timedelta(days=lookback_days - 1), today
        )

    def burn_rate(lookback_days: int) -> Column:
        errors, requests = (
            F.sum(F.when(is_in_lookback(lookback_days), F.col(name)))
            for name in ("error_count", "total_requests")
        )
        return percent(errors, requests) / allowed_percent

    by_service = health.filter(
        is_in_lookback(days) & (F.col("total_requests") > 0)
    ).groupBy("service")
    return by_service.agg(
        *sum_columns("total_requests", "error_count"),
        (100 * (1 - burn_rate(days))).alias("budget_left_percent"),
        burn_rate(7).alias("burn_rate_7d"),
        burn_rate(1).alias("burn_rate_today"),
    )


def build_error_responses(error_counts: DataFrame) -> DataFrame:
    """Collect each service's error counts into an array, newest first, with at most one element per day."""
    newest_first = F.sort_array(
        F.collect_list(F.struct("log_date", "service", "error_count")), asc=False
    )
    return error_counts.groupBy("service").agg(
        newest_first.alias("data_rows"), F.count("*").alias("row_count")
    )


def health_metric_error_rate() -> Column:
    """Return the health metric's error rate. A zero request total is treated as 1, so the rate is never null."""
    total = F.col("total_requests")
    return rounded_percent(F.col("error_count"), F.when(total == 0, 1).otherwise(total))


def _rank_by_error_rate(
    health: DataFrame, log_date: date | None, error_rate: Column
) -> DataFrame:
    daily_health = health.filter(
        F.col("log_date") == (log_date or utc_today())
    ).withColumn("error_rate_percent", error_rate)
    return number_rows(daily_health, F.desc_nulls_last("error_rate_percent"), "service")
