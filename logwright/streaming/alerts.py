"""Alerts on high error rates and on slow requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwright.functions.clock import HOUR, QUARTER_HOUR, time_bucket, time_bucket_start
from logwright.functions.outcomes import (
    is_timed_request,
    rounded_percent,
    traffic_counts,
)
from logwright.functions.rollup import sum_columns
from logwright.operators.lookup import Lookup
from logwright.session import materialize, materialize_and_measure
from logwright.sources.store import Store, Transaction
from logwright.sources.tables import ENDPOINT_LATENCY, Table
from logwright.streaming import sink

# All windows are retained, since late data can trigger an alert in any of them. ``log_date`` is the window start date.
SLIDING_HOURS = Table(
    "sliding_hours",
    {
        "service": "string",
        "window_start": "timestamp_ntz",
        "total_requests": "bigint",
        "error_count": "bigint",
        "log_date": "date",
    },
    key=("service", "window_start"),
    by_day=True,
)

ERROR_RATE_ALERTS = Table(
    "error_rate_alerts",
    {
        "service": "string",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "total_requests": "bigint",
        "error_count": "bigint",
        "error_rate_percent": "double",
        "log_date": "date",
    },
    key=SLIDING_HOURS.key,
    by_day=True,
)

SLOW_REQUEST_ALERTS = Table(
    "slow_request_alerts",
    {
        "id": "bigint",
        "log_time": "timestamp_ntz",
        "service": "string",
        "endpoint": "string",
        "response_time_ms": "int",
        "baseline_ms": "double",
        "slowdown": "double",
    },
)


def keep_error_rate_alerts(
    logs: DataFrame,
    store: Store,
    every: timedelta | None = None,
    min_errors: int = 3,
    one_in: int = 4,
) -> StreamingQuery:
    """Maintain per-service error rate alerts over one-hour sliding windows.

    An alert requires at least ``min_errors`` errors and an error rate of at least ``1 / one_in``. Each
    micro-batch recomputes the affected date partitions, so alerts invalidated by later rows are retracted.
    """
    errors = F.col("error_count")
    total = F.col("total_requests")

    def update_alerts(transaction: Transaction, batch: DataFrame) -> None:
        batch_counts, metrics = materialize_and_measure(
            _sliding_window_counts(batch), days=F.collect_set("log_date")
        )
        days = set(metrics["days"])
        combined = transaction.read(SLIDING_HOURS, days).unionByName(batch_counts)
        counts = materialize(
            combined.groupBy(*SLIDING_HOURS.key, "log_date").agg(
                *sum_columns("total_requests", "error_count")
            )
        )
        alerts = (
            counts.filter((errors >= min_errors) & (errors * one_in >= total))
            .withColumn("window_end", F.col("window_start") + F.lit(HOUR))
            .withColumn("error_rate_percent", rounded_percent(errors, total))
        )
        transaction.replace_days(SLIDING_HOURS, days, counts)
        transaction.replace_days(ERROR_RATE_ALERTS, days, alerts)

    return sink.start(
        logs.select("service", "log_time", "log_level"),
        store,
        ERROR_RATE_ALERTS.name,
        update_alerts,
        every,
    )


def flag_slow_requests(
    logs: DataFrame,
    store: Store,
    every: timedelta | None = None,
    min_requests: int = 10,
    min_slowdown: float = 5.0,
) -> StreamingQuery:
    """Append an alert for each request that takes at least ``min_slowdown`` times its endpoint's mean latency.

    The stored baselines are read once at startup. Those based on fewer than ``min_requests`` requests are ignored.
    """
    latency = store.read(ENDPOINT_LATENCY)
    eligible = latency.filter(
        (F.col("request_count") >= min_requests) & (F.col("avg_response_time_ms") > 0)
    )
    baselines = Lookup(
        eligible.select("endpoint", F.col("avg_response_time_ms").alias("baseline_ms")),
        "endpoint",
    )

    def append_alerts(transaction: Transaction, batch: DataFrame) -> None:
        enriched = baselines.join(batch, spread_by="id", how="inner")
        enriched = enriched.withColumn(
            "slowdown", F.try_divide("response_time_ms", "baseline_ms")
        )
        transaction.append(
            SLOW_REQUEST_ALERTS, enriched.filter(F.round("slowdown", 6) >= min_slowdown)
        )

    requests = logs.filter(is_timed_request()).select(
        "id", "log_time", "service", "endpoint", "response_time_ms"
    )
    return sink.start(requests, store, SLOW_REQUEST_ALERTS.name, append_alerts, every)


def _sliding_window_counts(logs: DataFrame) -> DataFrame:
    """Return partial counts per service and window, pre-aggregated to 15-minute buckets before the 4x fan-out."""
    bucket_start = time_bucket_start(
        time_bucket("log_time", QUARTER_HOUR), QUARTER_HOUR
    ).alias("quarter")
    bucket_counts = logs.groupBy("service", bucket_start).agg(*traffic_counts())
    windowed = bucket_counts.withColumn(
        "window_start", F.window("quarter", "1 hour", "15 minutes")["start"]
    )
    # Some loggers write unset timestamps as 0001-01-01T00:00, so clamp earlier window dates to that minimum.
    day = F.greatest(F.to_date("window_start"), F.expr("DATE '0001-01-01'"))
    return windowed.drop("quarter").withColumn("log_date", day)
