"""Latency analysis: percentiles, histograms, regressions and baselines."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwright.functions.clock import utc_today
from logwright.functions.outcomes import (
    has_endpoint,
    is_error,
    has_response_time,
    is_timed_request,
    percent,
)
from logwright.functions.rollup import (
    mean_response_time,
    partial_aggregates,
    sum_columns,
)
from logwright.functions.text import normalize_endpoint
from logwright.operators.clipping import clip_outliers
from logwright.operators.ordering import top_per_group
from logwright.operators.percentiles import (
    cumulative_counts,
    percentile,
    plan_unsplit_key_tasks,
)


def latency_percentiles(logs: DataFrame) -> DataFrame:
    """Compute exact p50, p95 and p99 response times per endpoint, without interpolation."""
    tasks = plan_unsplit_key_tasks(logs, "response_time_ms")
    return (
        cumulative_counts(
            logs.filter(is_timed_request()), ["endpoint"], "response_time_ms", tasks
        )
        .groupBy("endpoint")
        .agg(
            F.sum("rows").alias("request_count"),
            F.min("response_time_ms").alias("min_ms"),
            *[
                percentile("response_time_ms", pct).alias(f"p{pct}_ms")
                for pct in (50, 95, 99)
            ],
            F.max("response_time_ms").alias("max_ms"),
        )
    )


def latency_histogram(logs: DataFrame) -> DataFrame:
    """Build a latency histogram per service with power-of-two upper bounds; bucket 0 holds values below 1."""
    latency_ms = F.col("response_time_ms").cast("bigint")
    # 2 * latency_ms - 1 is odd, which keeps log2 off the integer boundaries where rounding could change the bucket.
    bucket = F.when(
        latency_ms > 0, F.pow(2, F.floor(F.log2(latency_ms * 2 - 1))).cast("bigint")
    ).otherwise(0)
    buckets = (
        logs.filter(has_response_time())
        .groupBy("service", bucket.alias("bucket_ms"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(is_error()).alias("error_count"),
        )
    )
    service_window = Window.partitionBy("service")
    request_sum = F.sum("request_count")
    cumulative_percent = percent(
        request_sum.over(service_window.orderBy("bucket_ms")),
        request_sum.over(service_window),
    )
    return buckets.withColumn("cumulative_percent", cumulative_percent)


def route_latency(logs: DataFrame) -> DataFrame:
    """Aggregate latency and errors per route. Routes are derived once per endpoint, not once per row."""
    endpoints = (
        logs.filter(has_endpoint()).groupBy("endpoint").agg(*partial_aggregates())
    )
    return endpoints.groupBy(normalize_endpoint(F.col("endpoint")).alias("route")).agg(
        F.count("*").alias("endpoint_count"),
        F.sum("total_requests").alias("request_count"),
        *sum_columns("error_count", "timed_count"),
        mean_response_time(),
    )


def slowest_requests(logs: DataFrame, limit: int = 3) -> DataFrame:
    """Return the slowest requests per service and day, as examples to investigate."""
    slowest = top_per_group(
        logs.filter(has_response_time()),
        ["service", "log_date"],
        limit,
        F.desc("response_time_ms"),
        "id",
    )
    return slowest.select(
        "id",
        "service",
        "log_date",
        "row_no",
        "log_time",
        "endpoint",
        "response_time_ms",
        "status_code",
    )


def latency_regressions(
    logs: DataFrame,
    today: date | None = None,
    days: int = 7,
    min_requests: int = 10,
    min_slowdown: float = 1.5,
) -> DataFrame:
    """Return endpoints whose median latency since ``today - days`` is at least ``min_slowdown`` times the earlier one."""
    is_recent = F.col("log_date") >= (today or utc_today()) - timedelta(days=days)
    requests = logs.filter(is_timed_request()).withColumn("is_recent", is_recent)
    periods = {"earlier": ~F.col("is_recent"), "recent": F.col("is_recent")}
    medians = (
        cumulative_counts(requests, ["endpoint", "is_recent"], "response_time_ms")
        .groupBy("endpoint")
        .agg(
            *[
                F.sum(F.when(in_period, F.col("rows"))).alias(f"{name}_count")
                for name, in_period in periods.items()
            ],
            *[
                percentile("response_time_ms", 50, in_period).alias(f"{name}_median_ms")
                for name, in_period in periods.items()
            ],
        )
        .withColumn("slowdown", F.try_divide("recent_median_ms", "earlier_median_ms"))
    )
    has_enough_rows = F.col("earlier_count") + F.col("recent_count") >= min_requests
    return medians.filter(
        has_enough_rows
        & (F.col("earlier_median_ms") > 0)
        & (F.col("slowdown") >= min_slowdown)
    )


def clipped_latency_baseline(
    logs: DataFrame, min_requests: int = 10, deviations: int = 3
) -> DataFrame:
    """Compute each endpoint's baseline latency: the mean after removing outliers such as timeouts."""
    requests = logs.filter(is_timed_request())
    return clip_outliers(
        requests, "endpoint", "response_time_ms", min_requests, deviations
    ).select(
        "endpoint",
        F.col("row_count").alias("request_count"),
        "kept_count",
        F.col("mean").alias("baseline_ms"),
        F.col("high").cast("int").alias("max_kept_ms"),
        "rounds",
    )
