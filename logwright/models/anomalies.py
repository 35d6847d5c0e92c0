"""Detect hourly anomalies in each service's volume, error rate and latency.

Rows are first aggregated by service and hour. All window functions run over those aggregates, so
partition size depends on the time range rather than the row count, and they share one shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwright.functions.clock import (
    HOUR,
    logged_before,
    time_bucket,
    time_bucket_start,
    utc_now,
    timestamp_ntz_lit,
)
from logwright.functions.outcomes import percent, traffic_counts

# The numerator and denominator columns of each signal.
_SIGNALS = {
    "volume": ("total_requests", "hours"),
    "error": ("error_count", "total_requests"),
    "latency": ("total_log_ms", "timed_count"),
}

# The baseline is adjusted for each seasonality in turn. The prior shrinks the adjustment when data is sparse.
_SEASONALITY_KEYS = (["weekday"], ["hour_of_day"], ["weekday", "hour_of_day"])
_PRIOR_TOTAL = 20

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 7 * _HOURS_PER_DAY

_MAD_TO_DEVIATION = 1.4826
_MIN_LOG_MS_STDDEV = 0.25


def score_hours(
    logs: DataFrame, now: datetime | None = None, min_score: float = 4.0
) -> DataFrame:
    """Score each service's completed hours, including those without logs, against its hour-of-week baseline.

    Scores are in robust standard deviations. Volume is two-sided, while errors and latency count only
    increases; ``anomaly_score`` is the largest of the three and ``signal`` names it.

    Gaps in logging are scored regardless of length, including a trailing gap that lasts until ``now``.
    ``is_retired`` flags a trailing gap longer than a week or than the service's active lifetime.
    """
    current_hour = (now or utc_now()).replace(minute=0, second=0, microsecond=0)
    hourly = _with_expected_totals(
        _with_outage_flag(
            _fill_missing_hours(logs.filter(logged_before(current_hour)), current_hour)
        )
    )

    def anscombe_residual(name: str) -> Column:
        """Return the Anscombe residual, which stabilises the variance of even small Poisson counts near 1."""
        return 2 * (
            F.sqrt(F.col(_SIGNALS[name][0]) + 0.375)
            - F.sqrt(F.col(f"expected_{name}") + 0.375)
        )

    excess_log_ms = F.try_divide(
        F.col("total_log_ms") - F.col("expected_latency"), F.sqrt("timed_count")
    )
    residuals = {
        "volume_score": anscombe_residual("volume"),
        "error_score": F.when(F.col("total_requests") > 0, anscombe_residual("error")),
        "latency_score": excess_log_ms / _MIN_LOG_MS_STDDEV,
    }
    # Busy services are overdispersed, so scale the residuals by each service's median absolute deviation.
    service_window = Window.partitionBy("service")
    stddevs = {
        name: F.median(_null_if_outage(F.abs(name))).over(service_window)
        * _MAD_TO_DEVIATION
        for name in residuals
    }
    scored = hourly.withColumns(residuals).withColumns(
        {
            name: F.col(name) / F.greatest(stddev, F.lit(1.0))
            for name, stddev in stddevs.items()
        }
    )

    score = F.greatest(F.abs("volume_score"), "error_score", "latency_score")
    signal = F.when(score == F.col("error_score"), "error").when(
        score == F.col("latency_score"), "latency"
    )
    return scored.select(
        "service",
        time_bucket_start(F.col("hour"), HOUR).alias("hour_start"),
        "total_requests",
        F.col("expected_volume").alias("usual_requests"),
        percent(F.col("error_count"), F.col("total_requests")).alias(
            "error_rate_percent"
        ),
        percent(F.col("expected_error"), F.col("total_requests")).alias(
            "usual_error_rate_percent"
        ),
        F.expm1(F.try_divide("total_log_ms", "timed_count")).alias("typical_ms"),
        F.expm1(F.try_divide("expected_latency", "timed_count")).alias("usual_ms"),
        *residuals,
        score.alias("anomaly_score"),
        signal.otherwise("volume").alias("signal"),
        (score >= min_score).alias("is_anomalous"),
        "is_retired",
    )


def _fill_missing_hours(logs: DataFrame, end: datetime) -> DataFrame:
    """Return one row per service and monitored hour, from the service's first hour up to ``end``.

    Hours without logs are zero-filled, and ``silence`` holds the length of the gap they belong to.
    """
    log_ms = F.log1p(F.when(F.col("response_time_ms") >= 0, F.col("response_time_ms")))
    hourly_totals = logs.groupBy(
        "service", time_bucket("log_time", HOUR).alias("active_hour")
    ).agg(
        *traffic_counts(),
        F.count(log_ms).alias("timed_count"),
        F.sum(log_ms).alias("total_log_ms"),
    )
    active_hour = F.col("active_hour")
    span_end = F.col("until")
    hour = F.col("hour")
    service_window = Window.partitionBy("service").orderBy(active_hour)
    next_active_hour = F.lead(active_hour).over(service_window)
    spans = hourly_totals.withColumns(
        {
            "until": F.coalesce(
                next_active_hour, time_bucket(timestamp_ntz_lit(end), HOUR)
            )
            - 1,
            "lifetime": F.when(
                next_active_hour.isNull(),
                active_hour - F.min(active_hour).over(service_window) + 1,
            ),
        }
    )
    first_hour = F.greatest(active_hour, F.col("watched")[0])
    last_hour = F.least(span_end, F.col("watched")[1])
    spans = spans.withColumn("watched", F.explode(_monitored_periods(logs))).filter(
        first_hour <= last_hour
    )
    is_trailing_gap = (hour > active_hour) & F.col("lifetime").isNotNull()
    total_columns = ["total_requests", "error_count", "timed_count", "total_log_ms"]
    return spans.withColumn(
        "hour", F.explode(F.sequence(first_hour, last_hour))
    ).select(
        "service",
        "hour",
        (F.floor(hour / _HOURS_PER_DAY) % 7).alias("weekday"),
        (hour % _HOURS_PER_DAY).alias("hour_of_day"),
        F.lit(1).alias("hours"),
        *[
            F.when(hour == active_hour, F.col(name)).otherwise(0).alias(name)
            for name in total_columns
        ],
        F.when(hour > active_hour, span_end - active_hour)
        .otherwise(0)
        .alias("silence"),
        is_trailing_gap.alias("is_last_silence"),
        (
            is_trailing_gap
            & (span_end - active_hour > F.least("lifetime", F.lit(_HOURS_PER_WEEK)))
        ).alias("is_retired"),
    )


def _monitored_periods(logs: DataFrame) -> Column:
    """Return the first and last hour of each period in which logs are expected.

    Periods cover the days on which any service logged, extended by one day per earlier day with logs.
    This covers a fleet-wide outage without letting one very old timestamp generate decades of empty hours.
    """
    hour = time_bucket("log_time", HOUR)
    daily_ranges = sorted(
        logs.groupBy("log_date").agg(F.min(hour), F.max(hour)).collect()
    )
    periods = []
    for days_before, (_, first_hour, last_hour) in enumerate(daily_ranges):
        if not periods or first_hour > periods[-1][1] + _HOURS_PER_DAY:
            periods.append([first_hour, last_hour])
        periods[-1][1] = last_hour + days_before * _HOURS_PER_DAY
    return F.lit(periods).cast("array<array<bigint>>")


def _with_outage_flag(hourly: DataFrame) -> DataFrame:
    """Add ``is_out`` to flag gaps that, unlike a quiet night or weekend, must be excluded from the baseline.

    These are the trailing gap, gaps longer than a week, and gaps longer than a day at an hour of the
    week that usually has traffic.
    """
    hour_of_week_window = Window.partitionBy("service", "weekday", "hour_of_day")
    is_nonseasonal_gap = F.col("is_last_silence") | (F.col("silence") > _HOURS_PER_WEEK)
    is_usually_active = (
        F.avg(F.when(~is_nonseasonal_gap, F.signum("total_requests"))).over(
            hour_of_week_window
        )
        >= 0.5
    )
    return hourly.withColumn(
        "is_out",
        is_nonseasonal_gap | ((F.col("silence") > _HOURS_PER_DAY) & is_usually_active),
    )


def _null_if_outage(value: Column) -> Column:
    return F.when(~F.col("is_out"), value)


def _with_expected_totals(hourly: DataFrame) -> DataFrame:
    """Add ``expected_<signal>``, estimated after trimming the highest and lowest rates for each hour of the week."""
    hour_of_week_window = Window.partitionBy("service", "weekday", "hour_of_day")
    for name, (numerator, denominator) in _SIGNALS.items():
        rate = _null_if_outage(F.try_divide(numerator, denominator))
        week_count = F.count(rate).over(hour_of_week_window)
        trim_count = F.floor((week_count + 2) / 5)
        rank = F.row_number().over(
            hour_of_week_window.orderBy(rate.asc_nulls_last(), "hour")
        )
        hourly = hourly.withColumn(
            f"is_usual_{name}", rank.between(trim_count + 1, week_count - trim_count)
        )

    def trimmed_sum(name: str, column: str, *season_keys: str) -> Column:
        inlier_value = F.when(F.col(f"is_usual_{name}"), F.col(column)).otherwise(0)
        return F.sum(inlier_value).over(Window.partitionBy("service", *season_keys))

    hourly = hourly.withColumns(
        {
            f"expected_{name}": F.col(denominator)
            * F.try_divide(trimmed_sum(name, numerator), trimmed_sum(name, denominator))
            for name, (numerator, denominator) in _SIGNALS.items()
        }
    )
    for season_keys in _SEASONALITY_KEYS:
        adjusted = {}
        for name, (numerator, _) in _SIGNALS.items():
            observed, expected = (
                trimmed_sum(name, column, *season_keys)
                for column in (numerator, f"expected_{name}")
            )
            adjusted[f"expected_{name}"] = (
                F.col(f"expected_{name}")
                * (observed + _PRIOR_TOTAL)
                / (expected + _PRIOR_TOTAL)
            )
        hourly = hourly.withColumns(adjusted)
    return hourly
