"""Service traffic analytics: request volume, load over time and outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwright.functions.clock import (
    MILLISECOND,
    MINUTE,
    time_bucket,
    time_bucket_start,
    week_start,
)
from logwright.functions.outcomes import (
    is_error,
    percent,
    rounded_percent,
    traffic_counts,
)
from logwright.functions.rollup import (
    mean_response_time,
    partial_aggregates,
    sum_columns,
)
from logwright.operators.intervals import compute_overlap_stats
from logwright.sources.tables import RECORD_COLUMNS


def health_rollup(logs: DataFrame) -> DataFrame:
    """Aggregate health by service and week, by service, by week and overall. ``grain`` identifies the level."""
    weekly = logs.groupBy("service", week_start("log_date").alias("week_start")).agg(
        *partial_aggregates()
    )
    grain = F.lit(["service_week", "service", "week", "all"])[
        F.grouping_id().cast("int")
    ]
    counts = ["total_requests", "error_count", "success_count"]
    cubed = weekly.cube("service", "week_start").agg(
        grain.alias("grain"), *sum_columns(*counts), mean_response_time()
    )
    error_rate = rounded_percent(F.col("error_count"), F.col("total_requests")).alias(
        "error_rate_percent"
    )
    return cubed.select(
        "grain", "service", "week_start", *counts, "avg_response_time_ms", error_rate
    )


def status_code_breakdown(logs: DataFrame) -> DataFrame:
    """Count each service's daily requests by status class, and the 5xx responses not logged as errors."""
    status_counts = logs.groupBy("service", "log_date", "status_code").agg(
        *traffic_counts()
    )
    code = F.col("status_code")
    request_count = F.col("total_requests")

    def sum_if(condition: Column, value: Column = request_count) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return status_counts.groupBy("service", "log_date").agg(
        F.sum(request_count).alias("total_requests"),
        *[
            sum_if(code.between(n * 100, n * 100 + 99)).alias(f"status_{n}xx")
            for n in (2, 3, 4, 5)
        ],
        sum_if(~code.between(200, 599)).alias("status_other"),
        sum_if(code.isNull()).alias("status_missing"),
        sum_if(code.between(500, 599), request_count - F.col("error_count")).alias(
            "unflagged_5xx"
        ),
        F.min_by(code, F.when(code.isNotNull(), F.struct(-request_count, code))).alias(
            "commonest_status"
        ),
    )


def hourly_load_profile(logs: DataFrame) -> DataFrame:
    """Aggregate each service's load, errors and response time by weekday (1 is Monday) and hour."""
    per_minute = logs.groupBy(
        "service", time_bucket("log_time", MINUTE).alias("minute")
    ).agg(*partial_aggregates())
    minute_start = time_bucket_start(F.col("minute"), MINUTE)
    day_of_week = (F.weekday(F.to_date(minute_start)) + 1).alias("day_of_week")
    hourly = per_minute.groupBy(
        "service", day_of_week, F.hour(minute_start).alias("hour_of_day")
    ).agg(
        *sum_columns("total_requests", "error_count"),
        mean_response_time(),
        F.max("total_requests").alias("peak_per_minute"),
    )
    service_total = F.sum("total_requests").over(Window.partitionBy("service"))
    return hourly.withColumn(
        "share_percent", percent(F.col("total_requests"), service_total)
    )


def peak_concurrency(logs: DataFrame) -> DataFrame:
    """Compute each service's peak number of in-flight requests, the time of that peak, and its total busy time."""
    start = time_bucket("log_time", MILLISECOND)
    requests = logs.filter(F.col("response_time_ms") > 0).select(
        "service",
        start.alias("start"),
        (start + F.col("response_time_ms")).alias("end"),
    )
    return compute_overlap_stats(requests, ["service"], "start", "end").select(
        "service",
        F.col("interval_count").alias("request_count"),
        F.col("peak").alias("peak_in_flight"),
        time_bucket_start(F.col("peak_at"), MILLISECOND).alias("peak_at"),
        F.col("covered").alias("busy_ms"),
    )


def weighted_sample(logs: DataFrame, sampling_factor: int = 10) -> DataFrame:
    """Keep all errors and sample one in ``sampling_factor`` other rows, using that factor as their ``sample_weight``.

    Sampling uses a hash of the id, so it is deterministic regardless of how the input is partitioned.
    """
    is_sampled = F.pmod(F.xxhash64("id"), F.lit(sampling_factor)) == 0
    weight = F.when(is_error(), 1).otherwise(sampling_factor).alias("sample_weight")
    return logs.filter(is_error() | is_sampled).select("id", *RECORD_COLUMNS, weight)
