"""Daily error trends, error spikes and top failing endpoints.

Windows run over one row per service and day, so their size depends on the date range, not the log volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logwright.functions.clock import day_number
from logwright.functions.outcomes import has_endpoint, is_error, percent, traffic_counts
from logwright.operators.ordering import top_per_group
from logwright.session import materialize_and_measure


def rolling_error_rate(logs: DataFrame) -> DataFrame:
    """Return each service's daily counts with a rolling seven-day error rate and week-over-week change in errors.

    Between its first and last day, a service has a row for every day on which any service logged.
    """

    def rolling_sum(column: str, start: int, end: int) -> Column:
        return F.coalesce(F.sum(column).over(_day_range_window(start, end)), F.lit(0))

    requests = rolling_sum("total_requests", -6, 0)
    errors = rolling_sum("error_count", -6, 0)
    return _fill_missing_days(_daily_traffic(logs)).withColumns(
        {
            "requests_7d": requests,
            "errors_7d": errors,
            "error_rate_7d_percent": percent(errors, requests),
            "errors_change": errors - rolling_sum("error_count", -13, -7),
        }
    )


def error_spike_days(
    logs: DataFrame,
    baseline_span: int = 14,
    min_baseline_days: int = 7,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Detect daily error spikes by z-score against a trailing baseline of the service's active days.

    The standard deviation is floored at 1 so that a service with zero variance is not flagged for a
    single error.
    """
    baseline_window = _day_range_window(-baseline_span, -1)
    daily_stats = _daily_traffic(logs).select(
        "service",
        "log_date",
        "error_count",
        F.count("*").over(baseline_window).alias("baseline_days"),
        F.avg("error_count").over(baseline_window).alias("baseline_mean"),
        F.stddev_pop("error_count").over(baseline_window).alias("baseline_stddev"),
    )
    z_score = (F.col("error_count") - F.col("baseline_mean")) / F.greatest(
        "baseline_stddev", F.lit(1.0)
    )
    is_spike = (F.col("baseline_days") >= min_baseline_days) & (
        F.round("z_score", 6) >= min_z_score
    )
    return daily_stats.withColumn("z_score", z_score).filter(is_spike)


def top_failing_endpoints(logs: DataFrame, limit: int = 3) -> DataFrame:
    """Return each service's top endpoints by error count, with their error rate and share of its errors."""
    endpoints = (
        logs.filter(has_endpoint())
        .groupBy("service", "endpoint")
        .agg(*traffic_counts())
    )
    failing = endpoints.filter(F.col("error_count") > 0)
    top_endpoints = top_per_group(
        failing, ["service"], limit, F.desc("error_count"), "endpoint"
    )
    service_errors = (
        logs.filter(is_error())
        .groupBy("service")
        .agg(F.count("*").alias("service_errors"))
    )
    return top_endpoints.join(service_errors, "service").select(
        "service",
        "endpoint",
        F.col("total_requests").alias("request_count"),
        "error_count",
        percent(F.col("error_count"), F.col("total_requests")).alias(
            "error_rate_percent"
        ),
        percent(F.col("error_count"), F.col("service_errors")).alias("share_percent"),
        "row_no",
    )


def _daily_traffic(logs: DataFrame) -> DataFrame:
    return logs.groupBy("service", "log_date").agg(*traffic_counts())


def _day_range_window(start: int, end: int) -> WindowSpec:
    return (
        Window.partitionBy("service")
        .orderBy(day_number("log_date"))
        .rangeBetween(start, end)
    )


def _fill_missing_days(daily: DataFrame) -> DataFrame:
    """Zero-fill gaps using only dates present in the data, so one bad timestamp cannot add decades of rows."""
    daily, metrics = materialize_and_measure(
        daily, days=F.collect_set(day_number("log_date"))
    )
    observed_days = F.expr(
        f"CAST(array({', '.join(map(str, metrics['days']))}) AS array<int>)"
    )
    day = day_number("log_date")
    service_ranges = daily.groupBy("service").agg(
        F.min(day).alias("first"), F.max(day).alias("last")
    )
    days_in_range = F.filter(
        observed_days,
        lambda epoch_day: epoch_day.between(F.col("first"), F.col("last")),
    )
    date_spine = service_ranges.select(
        "service",
        F.explode(F.transform(days_in_range, F.date_from_unix_date)).alias("log_date"),
    )
    counts = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("total_requests", "error_count")
    ]
    combined = daily.unionByName(date_spine, allowMissingColumns=True)
    return combined.repartition("service").groupBy("service", "log_date").agg(*counts)
