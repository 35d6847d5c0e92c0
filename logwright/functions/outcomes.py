"""Predicates for errors, successes and timed requests, and the rates derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log levels must match these values exactly.
ERROR_LEVEL = "ERROR"
SUCCESS_LEVELS = ("INFO", "DEBUG")
STANDARD_LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")


def is_error() -> Column:
    return F.col("log_level") == ERROR_LEVEL


def is_success() -> Column:
    """Check for an INFO or DEBUG level or a 2xx status. Independent of ``is_error``: a row can be both or neither."""
    is_2xx = F.coalesce(F.col("status_code").between(200, 299), F.lit(False))
    return F.col("log_level").isin(*SUCCESS_LEVELS) | is_2xx


def has_standard_level() -> Column:
    return F.col("log_level").isin(*STANDARD_LEVELS)


def has_endpoint() -> Column:
    return F.col("endpoint").isNotNull()


def has_response_time() -> Column:
    return F.col("response_time_ms").isNotNull()


def is_timed_request() -> Column:
    """Check for an endpoint and a response time. All endpoint latency metrics use this filter."""
    return has_endpoint() & has_response_time()


def traffic_counts() -> list[Column]:
    """Return the ``total_requests`` and ``error_count`` aggregate expressions."""
    return [
        F.count("*").alias("total_requests"),
        F.count_if(is_error()).alias("error_count"),
    ]


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if ``denominator`` is zero."""
    return F.try_divide(numerator.cast("double") * 100, denominator)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage rounded half up to two decimals, or null if ``denominator`` is zero.

    Uses integer arithmetic: 23 of 160 is exactly 14.375%, but floating-point error could make it round down.
    """
    hundredths = F.call_function(
        "div", numerator * 20000 + denominator, F.nullif(denominator, F.lit(0)) * 2
    )
    return hundredths / 100
