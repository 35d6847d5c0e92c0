"""Sessionize errors into bursts, so that each incident is reported once."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwright.functions.clock import time_bucket
from logwright.functions.outcomes import has_endpoint, is_error
from logwright.operators.intervals import with_chain_start
from logwright.session import materialize_and_measure
from logwright.sources.store import Store, Transaction
from logwright.sources.tables import Table
from logwright.streaming import sink

_BURST_KEY = ["service", "endpoint"]

# ``log_date`` is the date of a burst's last error.
ERROR_BURSTS = Table(
    "error_bursts",
    {
        "service": "string",
        "endpoint": "string",
        "first_error_at": "timestamp_ntz",
        "last_error_at": "timestamp_ntz",
        "error_count": "bigint",
        "log_date": "date",
    },
    key=(*_BURST_KEY, "first_error_at"),
    by_day=True,
)


def keep_error_bursts(
    logs: DataFrame,
    store: Store,
    every: timedelta | None = None,
    max_gap: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Maintain one row per burst: a sequence of an endpoint's errors with gaps of at most ``max_gap``.

    A late error may extend a stored burst or merge two bursts. Errors in the same ``max_gap``-wide time
    bucket always share a burst, so they are pre-aggregated to avoid sorting every row of a hot endpoint.
    """
    if max_gap > timedelta(days=1):
        raise ValueError("max_gap must not exceed a day")

    def update_bursts(transaction: Transaction, errors: DataFrame) -> None:
        buckets = _merge_bursts(
            errors, time_bucket("first_error_at", max_gap), F.to_date("first_error_at")
        )
        buckets, metrics = materialize_and_measure(
            buckets, days=F.collect_set("log_date")
        )
        days = _affected_days(transaction, metrics["days"])
        partial_bursts = transaction.read(ERROR_BURSTS, days).unionByName(buckets)
        sessionized = with_chain_start(
            partial_bursts, _BURST_KEY, "first_error_at", "last_error_at", max_gap
        )
        transaction.replace_days(
            ERROR_BURSTS, days, _merge_bursts(sessionized, F.col("chain_start"))
        )

    error_events = logs.filter(is_error() & has_endpoint()).select(
        *_BURST_KEY,
        F.col("log_time").alias("first_error_at"),
        F.col("log_time").alias("last_error_at"),
        F.lit(1).alias("error_count"),
    )
    return sink.start(error_events, store, ERROR_BURSTS.name, update_bursts, every)


def _merge_bursts(partial_bursts: DataFrame, *group_columns: Column) -> DataFrame:
    merged = partial_bursts.groupBy(*_BURST_KEY, *group_columns).agg(
        F.min("first_error_at").alias("first_error_at"),
        F.max("last_error_at").alias("last_error_at"),
        F.sum("error_count").alias("error_count"),
    )
    return ERROR_BURSTS.conform(
        merged.withColumn("log_date", F.to_date("last_error_at"))
    )


def _affected_days(transaction: Transaction, batch_days: list[date]) -> set[date]:
    """Return the dates with new errors, plus the partitions containing a burst within one day of those dates."""

    def is_near_batch(start: date, end: date) -> bool:
        return any(
            (start - day).days <= 1 and (day - end).days <= 1 for day in batch_days
        )

    candidate_days = {
        day
        for day in transaction.folders_per_day(ERROR_BURSTS)
        if is_near_batch(date.min, day)
    }
    if not candidate_days:
        return set(batch_days)
    ranges = (
        transaction.read(ERROR_BURSTS, candidate_days)
        .groupBy("log_date")
        .agg(F.to_date(F.min("first_error_at")))
    )
    return {
        *batch_days,
        *(end for end, start in ranges.collect() if is_near_batch(start, end)),
    }
