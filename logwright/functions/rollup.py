"""Helpers for two-stage aggregation that avoid taking an average of averages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logwright.functions.outcomes import is_success, traffic_counts


def partial_aggregates() -> list[Column]:
    """Return the first-stage aggregates over log rows. Catalyst prunes any that the second stage does not use."""
    return [
        *traffic_counts(),
        F.count_if(is_success()).alias("success_count"),
        F.count("response_time_ms").alias("timed_count"),
        F.sum(F.col("response_time_ms").cast("double")).alias("total_ms"),
    ]


def sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def mean_response_time() -> Column:
    """Compute the overall mean response time from partial aggregates; null if no row has a response time."""
    return F.try_divide(F.sum("total_ms"), F.sum("timed_count")).alias(
        "avg_response_time_ms"
    )
