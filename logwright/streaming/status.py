"""A live status table with one row per service."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwright.functions.outcomes import is_error
from logwright.operators.lookup import Lookup
from logwright.session import materialize
from logwright.sources.store import Store, Transaction
from logwright.sources.tables import Table
from logwright.streaming import sink

# ``last_good`` is the sort key of the latest non-error row.
SERVICE_STATUS = Table(
    "service_status",
    {
        "service": "string",
        "last_id": "bigint",
        "last_seen": "timestamp_ntz",
        "last_level": "string",
        "last_error_at": "timestamp_ntz",
        "errors_in_a_row": "bigint",
        "row_count": "bigint",
        "last_good": "struct<log_time:timestamp_ntz,id:bigint>",
    },
    key=("service",),
)

# Errors that were newer than their service's ``last_good`` on arrival. A late non-error row may truncate the streak.
TRAILING_ERRORS = Table(
    "trailing_errors",
    {
        "service": "string",
        "log_time": "timestamp_ntz",
        "id": "bigint",
        "log_date": "date",
    },
    by_day=True,
    sort_by=("service",),
)


def keep_service_status(
    logs: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Track each service's latest row, latest error and current error streak, in ``log_time`` order.

    A permanently failing service has an unbounded streak, so its errors are appended to a table rather
    than held in streaming state. Extending or ending a streak does not read those errors back. They are
    read only when a late non-error row falls within a streak, to count the errors to subtract.
    """
    return sink.start(
        logs.select("service", "log_time", "id", "log_level"),
        store,
        SERVICE_STATUS.name,
        _update_status,
        every,
    )


def _update_status(transaction: Transaction, batch: DataFrame) -> None:
    status = transaction.read(SERVICE_STATUS)
    updates = materialize(_merge_status_rows(_to_status_rows(batch), "error"))
    streaks = status.filter(F.col("errors_in_a_row") > 0).select(
        "service",
        F.col("last_good").alias("run_after"),
        F.struct(
            F.col("last_seen").alias("log_time"), F.col("last_id").alias("id")
        ).alias("run_end"),
        F.col("errors_in_a_row").alias("run_length"),
    )
    latest = _merge_status_rows(
        status.unionByName(updates, allowMissingColumns=True)
    ).join(streaks, "service", "left")
    latest = Lookup(latest, "service")

    active_streaks = latest.table.filter(
        F.col("run_end").isNotNull() & _is_after(F.col("run_end"), "last_good")
    )
    obsolete_days, truncated_days = _affected_days(
        set(transaction.folders_per_day(TRAILING_ERRORS)), active_streaks
    )
    errors = updates.filter(F.col("error").isNotNull()).select("service", "error.*")
    new_trailing_errors = latest.join(errors, spread_by="id").filter(
        _is_after(_sort_key(), "last_good")
    )
    transaction.drop_days(TRAILING_ERRORS, obsolete_days)
    transaction.append(
        TRAILING_ERRORS,
        new_trailing_errors.withColumn("log_date", F.to_date("log_time")),
    )

    stored_errors = latest.join(
        transaction.read(TRAILING_ERRORS, truncated_days), spread_by="id"
    )
    is_truncated = _is_after(_sort_key(), "run_after") & (
        _sort_key() <= F.col("last_good")
    )
    deltas = (
        active_streaks.select("service", F.col("run_length").alias("change"))
        .union(new_trailing_errors.select("service", F.lit(1)))
        .union(
            stored_errors.filter(
                is_truncated & (F.col("run_end") > F.col("last_good"))
            ).select("service", F.lit(-1))
        )
    )
    lengths = deltas.groupBy("service").agg(F.sum("change").alias("errors_in_a_row"))
    transaction.replace(
        SERVICE_STATUS,
        latest.table.join(lengths, "service", "left").fillna({"errors_in_a_row": 0}),
    )


def _affected_days(
    days: set[date], active_streaks: DataFrame
) -> tuple[set[date], set[date]]:
    """Return the stored ``days`` that precede all active streaks, and those in the truncated part of a streak."""
    cutoff = F.when(
        ~F.col("last_good").eqNullSafe(F.col("run_after")),
        F.to_date("last_good.log_time"),
    )
    ranges = (
        active_streaks.select(F.to_date("run_after.log_time"), cutoff)
        .distinct()
        .collect()
        if days
        else []
    )
    ranges = [(start or date.min, end) for start, end in ranges]
    obsolete_days = {day for day in days if all(day < start for start, _ in ranges)}
    return obsolete_days, {
        day for day in days if any(end and start <= day <= end for start, end in ranges)
    }


def _to_status_rows(batch: DataFrame) -> DataFrame:
    """Convert each log row to a partial status row, with ``error`` set to the sort key for error rows."""
    return batch.select(
        "service",
        F.col("id").alias("last_id"),
        F.col("log_time").alias("last_seen"),
        F.col("log_level").alias("last_level"),
        F.when(is_error(), F.col("log_time")).alias("last_error_at"),
        F.lit(1).alias("row_count"),
        F.when(~is_error(), _sort_key()).alias("last_good"),
        F.when(is_error(), _sort_key()).alias("error"),
    )


def _merge_status_rows(status_rows: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate status rows by service and ``group_columns``, omitting the error streak length."""
    merged = status_rows.groupBy("service", *group_columns).agg(
        F.max(F.struct("last_seen", "last_id", "last_level")).alias("last"),
        F.max("last_error_at").alias("last_error_at"),
        F.sum("row_count").alias("row_count"),
        F.max("last_good").alias("last_good"),
    )
    return merged.select("*", "last.*").drop("last")


def _sort_key() -> Column:
    return F.struct("log_time", "id")


def _is_after(sort_key: Column, boundary_column: str) -> Column:
    return F.col(boundary_column).isNull() | (sort_key > F.col(boundary_column))
