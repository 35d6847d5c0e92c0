"""Daily traffic forecasts for capacity planning."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwright.session import materialize_and_measure

# Daily counts are clipped to within this many Poisson standard deviations of the baseline, plus this fraction of it.
_CLIP_DEVIATIONS = 3
_CLIP_FRACTION = 0.1

# A service counts as stopped if its trailing gap lasts at least this many days, and the expected rows
# missing from it exceed those missing from all earlier gaps combined by more than this many.
_STOPPED_AFTER_DAYS = 2
_STOPPED_AFTER_ROWS = 9


def forecast_daily_traffic(
    logs: DataFrame,
    first_day: date,
    days_ahead: int = 7,
    history_weeks: int = 5,
    min_active_days: int = 14,
) -> DataFrame:
    """Forecast each service's daily requests starting at ``first_day``, using only the preceding weeks.

    A forecast is the service's level times a weekday factor. Factors are pooled across services because
    small ones are too noisy to estimate separately. The level ignores the days before a service started,
    and clips spikes and outages. ``actual_requests`` is the day's row count in ``logs`` so far.
    """
    history_start = first_day - timedelta(weeks=history_weeks)
    last_day = first_day + timedelta(days=days_ahead - 1)
    day = F.col("log_date")
    daily = (
        logs.filter(day.between(history_start, last_day))
        .groupBy("service", "log_date")
        .agg(F.count("*").alias("requests"))
    )
    weekday_totals = [
        F.sum(F.when((day < first_day) & (F.weekday(day) == n), F.col("requests")))
        for n in range(7)
    ]
    daily, metrics = materialize_and_measure(daily, weekdays=F.array(*weekday_totals))

    factor = F.lit(_weekday_factors(metrics["weekdays"]))[F.weekday(day)]
    series = _with_level(
        _fill_missing_days(daily, last_day).withColumn("factor", factor), first_day
    )
    return series.filter(
        (day >= first_day) & (F.col("active_days") >= min_active_days)
    ).select(
        "service",
        "log_date",
        F.col("requests").alias("actual_requests"),
        (F.col("level") * F.col("factor")).alias("forecast_requests"),
    )


def _with_level(series: DataFrame, first_day: date) -> DataFrame:
    """Add each service's ``active_days`` and ``level``, both computed from the days before ``first_day``."""
    day, requests, factor, baseline = map(
        F.col, ("log_date", "requests", "factor", "usual")
    )

    def aggregate_history(
        aggregate: Callable[[Column], Column], value: Column
    ) -> Column:
        return aggregate(F.when(day < first_day, value)).over(
            Window.partitionBy("service")
        )

    with_stats = series.withColumns(
        {
            "active_days": aggregate_history(F.count_if, requests > 0),
            "last_active": aggregate_history(F.max, F.when(requests > 0, day)),
            "usual": aggregate_history(F.median, requests / factor) * factor,
        }
    )
    tolerance = _CLIP_DEVIATIONS * F.sqrt(baseline + 1) + _CLIP_FRACTION * baseline
    clipped = F.least(F.greatest(requests, baseline - tolerance), baseline + tolerance)
    level = aggregate_history(F.sum, clipped) / aggregate_history(F.sum, factor)

    signed_shortfall = F.when(day > F.col("last_active"), baseline).when(
        requests == 0, -baseline
    )
    inactive_days = F.date_diff(F.lit(first_day), "last_active") - 1
    has_stopped = (inactive_days >= _STOPPED_AFTER_DAYS) & (
        aggregate_history(F.sum, signed_shortfall) > _STOPPED_AFTER_ROWS
    )
    return with_stats.withColumn("level", F.when(has_stopped, 0.0).otherwise(level))


def _weekday_factors(totals: list[int | None]) -> list[float]:
    smoothed = [(total or 0) + 1 for total in totals]
    return [7 * total / sum(smoothed) for total in smoothed]


def _fill_missing_days(daily: DataFrame, last_day: date) -> DataFrame:
    """Return each service's daily requests from its first day to ``last_day``, zero-filling missing days."""
    next_active_day = F.lead("log_date").over(
        Window.partitionBy("service").orderBy("log_date")
    )
    spans = daily.withColumn(
        "until", F.coalesce(F.date_sub(next_active_day, 1), F.lit(last_day))
    )
    return spans.withColumn("day", F.explode(F.sequence("log_date", "until"))).select(
        "service",
        F.col("day").alias("log_date"),
        F.when(F.col("day") == F.col("log_date"), F.col("requests"))
        .otherwise(0)
        .alias("requests"),
    )
