"""Summary tables updated incrementally from a stream instead of by a batch refresh."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwright.analytics.summaries import service_health
from logwright.functions.outcomes import is_error, is_timed_request
from logwright.functions.rollup import sum_columns
from logwright.jobs.refresh import upsert_table
from logwright.operators.validation import is_valid, parse_lines
from logwright.sources.store import Store, Transaction
from logwright.sources.tables import DAILY_ERROR_COUNTS, SERVICE_HEALTH, Table
from logwright.streaming import sink


def _endpoint_totals(parts: DataFrame) -> DataFrame:
    """Aggregate individual requests or partial totals into one row per endpoint."""
    last_log_time = F.max("last_log_time").alias("last_log_time")
    totals = parts.groupBy("endpoint").agg(
        *sum_columns("request_count", "total_ms"), last_log_time
    )
    return totals.withColumn(
        "avg_response_time_ms", F.col("total_ms") / F.col("request_count")
    )


LIVE_ERROR_COUNTS = Table(
    "live_error_counts",
    {**DAILY_ERROR_COUNTS.columns, "late_count": "bigint"},
    key=DAILY_ERROR_COUNTS.key,
)

LIVE_ENDPOINT_LATENCY = Table(
    "live_endpoint_latency",
    {
        "endpoint": "string",
        "avg_response_time_ms": "double",
        "request_count": "bigint",
        "last_log_time": "timestamp_ntz",
        "total_ms": "double",
    },
    merge=_endpoint_totals,
)


def keep_daily_error_counts(
    logs: DataFrame,
    store: Store,
    every: timedelta | None = None,
    grace: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Count errors per day and service. Errors ingested ``grace`` or more after their day ends count as late.

    Lateness depends only on each row's own timestamps, so clock skew in one source cannot make other rows late.
    """
    late_cutoff = F.col("log_date").cast("timestamp_ntz") + F.lit(
        timedelta(days=1) + grace
    )
    late_count = F.count_if(F.col("ingestion_time") >= late_cutoff)
    grouped_errors = logs.filter(is_error()).groupBy("log_date", "service")
    counts = grouped_errors.agg(
        (F.count("*") - late_count).alias("error_count"), late_count.alias("late_count")
    )
    return _upsert_changes(counts, store, LIVE_ERROR_COUNTS, every)


def keep_service_health(
    lines: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the service health summary directly from raw lines, for stores that do not stage them."""
    return _upsert_changes(
        service_health(parse_lines(lines).filter(is_valid())),
        store,
        SERVICE_HEALTH,
        every,
    )


def keep_endpoint_latency(
    logs: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain each endpoint's all-time mean latency, along with the totals used to compute it.

    Upserts are merge-on-read: each micro-batch appends partial totals for its own endpoints, and readers
    merge them with earlier totals. ``compact`` persists the merged result while the stream is running.
    """

    def upsert_batch(transaction: Transaction, batch: DataFrame) -> None:
        transaction.append(LIVE_ENDPOINT_LATENCY, _endpoint_totals(batch))

    requests = logs.filter(is_timed_request()).select(
        "endpoint",
        F.lit(1).alias("request_count"),
        F.col("log_time").alias("last_log_time"),
        F.col("response_time_ms").alias("total_ms"),
    )
    return sink.start(requests, store, LIVE_ENDPOINT_LATENCY.name, upsert_batch, every)


def _upsert_changes(
    totals: DataFrame, store: Store, table: Table, every: timedelta | None
) -> StreamingQuery:
    def upsert_batch(transaction: Transaction, updates: DataFrame) -> None:
        upsert_table(transaction, table, updates)

    return sink.start(
        totals, store, table.name, upsert_batch, every, output_mode="update"
    )
