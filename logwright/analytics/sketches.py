"""Approximate metrics from fixed-size sketches that can be merged across tasks, days and weeks."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwright.functions.clock import week_start
from logwright.functions.outcomes import has_endpoint, is_error, has_response_time

# A KLL sketch of this size takes at most 30 KB and has a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 1024

# HyperLogLog with 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch undercounts by at most 3.5 / size of the total.
_FREQUENT_ITEMS_ERROR = 3.5


def daily_latency_sketches(logs: DataFrame) -> DataFrame:
    """Build a quantile sketch of response times per service and day."""
    sketch = F.kll_sketch_agg_bigint("response_time_ms", QUANTILE_SKETCH_SIZE)
    daily = logs.filter(has_response_time()).groupBy("service", "log_date")
    return daily.agg(F.count("*").alias("request_count"), sketch.alias("sketch"))


def weekly_latency_percentiles(daily_sketches: DataFrame) -> DataFrame:
    """Estimate weekly percentiles per service, within 1% rank error, without scanning the logs."""
    weekly = daily_sketches.groupBy(
        "service", week_start("log_date").alias("week_start")
    ).agg(
        F.sum("request_count").alias("request_count"),
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    percentiles = {
        f"p{percentile}_ms": F.kll_sketch_get_quantile_bigint(
            "sketch", F.lit(percentile / 100)
        ).cast("double")
        for percentile in (50, 95, 99)
    }
    return weekly.withColumns(percentiles).drop("sketch")


def distinct_endpoints(logs: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct endpoint counts per service."""
    # Hash the endpoint first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("endpoint"), DISTINCT_SKETCH_BITS)
    weekly = (
        logs.filter(has_endpoint())
        .groupBy("service", week_start("log_date").alias("week_start"))
        .agg(F.count("*").alias("request_count"), sketch.alias("sketch"))
    )
    cumulative = F.hll_union_agg("sketch").over(
        Window.partitionBy("service").orderBy("week_start")
    )
    return weekly.withColumns(
        {
            "distinct_endpoints": F.hll_sketch_estimate("sketch"),
            "distinct_so_far": F.hll_sketch_estimate(cumulative),
        }
    ).drop("sketch")


def frequent_error_endpoints(logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the endpoints with at least ``min_share`` of all errors, without shuffling by endpoint.

    Counts are underestimated by at most a tenth of that share, so endpoints within that tolerance may also appear.
    """
    tolerance = min_share / 10
    share_threshold = min_share - tolerance
    max_endpoints = math.ceil(1 / share_threshold)
    sketch_size = math.ceil(_FREQUENT_ITEMS_ERROR / tolerance)
    top_endpoints = F.call_function(
        "approx_top_k", F.col("endpoint"), F.lit(max_endpoints), F.lit(sketch_size)
    )
    return (
        logs.filter(is_error() & has_endpoint())
        .agg(top_endpoints.alias("leaders"), F.count("*").alias("total_errors"))
        .select(
            F.inline("leaders").alias("endpoint", "estimated_errors"), "total_errors"
        )
        .filter(F.col("estimated_errors") >= F.col("total_errors") * share_threshold)
    )
