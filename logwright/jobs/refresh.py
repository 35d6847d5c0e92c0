"""Full and incremental refreshes of the summary tables from staging."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logwright.analytics import sketches, summaries
from logwright.functions.clock import utc_now, timestamp_ntz_lit
from logwright.jobs.progress import advance_checkpoint, last_id
from logwright.operators.upsert import INSERTED, KEPT, REPLACED, upsert
from logwright.session import materialize, materialize_and_measure, run_concurrently
from logwright.sources.store import Store, Transaction
from logwright.sources.tables import (
    ARCHIVE,
    DAILY_ERROR_COUNTS,
    DAILY_LATENCY_SKETCHES,
    DAILY_LATENCY_TOTALS,
    ENDPOINT_LATENCY,
    SERVICE_HEALTH,
    STAGING,
    SUMMARIES,
    Table,
)

log = logging.getLogger(__name__)

_TOTALS_DONE = "daily_latency_totals.last_load"


@dataclass(frozen=True)
class RefreshReport:
    """Counts of rows inserted, replaced and left unchanged by an upsert."""

    table_name: str
    inserted_count: int
    replaced_count: int
    kept_count: int

    @property
    def written_count(self) -> int:
        return self.inserted_count + self.replaced_count

    @property
    def final_count(self) -> int:
        return self.written_count + self.kept_count


def reports_to_dataframe(
    spark: SparkSession, reports: Sequence[RefreshReport]
) -> DataFrame:
    """Return a DataFrame with one row per report, for use in a run log."""
    columns = [
        "table_name",
        "inserted_count",
        "replaced_count",
        "written_count",
        "kept_count",
        "final_count",
    ]
    return spark.createDataFrame(
        pa.table(
            {name: [getattr(report, name) for report in reports] for name in columns}
        )
    )


def refresh_summaries(
    store: Store, tables: Sequence[Table] = SUMMARIES, now: datetime | None = None
) -> list[RefreshReport]:
    """Recompute summaries from all of staging and upsert them, creating any missing tables.

    The tables are updated in one commit, so they are always consistent with each other. Rows whose keys
    no longer appear in staging are retained, so summaries persist after their source logs are removed.
    """
    with store.transaction() as transaction:
        logs = read_staged_days(transaction)

        def refresh_daily() -> list[RefreshReport]:
            return [
                upsert_table(transaction, table, df)
                for table, df in _build_daily_summaries(logs, tables).items()
            ]

        def refresh_latency() -> list[RefreshReport]:
            if ENDPOINT_LATENCY not in tables:
                return []
            return [
                upsert_table(
                    transaction,
                    ENDPOINT_LATENCY,
                    summaries.endpoint_latency(logs, now or utc_now()),
                )
            ]

        # These refreshes read different staging columns, so they gain nothing from sharing a scan.
        daily_reports, latency_reports = run_concurrently(
            store.spark, refresh_daily, refresh_latency
        )
    return sorted(daily_reports + latency_reports, key=lambda report: report.table_name)


def upsert_table(
    transaction: Transaction, table: Table, fresh: DataFrame
) -> RefreshReport:
    """Upsert ``fresh`` on the table's key, collecting row counts during the write."""
    observation = Observation()
    counts = [
        F.count_if(F.col("outcome") == name).alias(f"{name}_count")
        for name in (INSERTED, REPLACED, KEPT)
    ]
    transaction.replace(
        table,
        upsert(transaction.read(table), fresh, table.key).observe(observation, *counts),
    )
    report = RefreshReport(table.name, **observation.get)
    log.info(
        "%s: wrote %d rows, kept %d",
        table.name,
        report.written_count,
        report.kept_count,
    )
    return report


def refresh_health_incrementally(
    store: Store, since: datetime | None = None
) -> DataFrame:
    """Recompute health for each service and day with new rows, reading only the affected date partitions.

    The store checkpoints the last processed staging id. To migrate an externally maintained summary,
    pass the time of its last run as ``since``; rows with a null ingestion time are then treated as
    new. Return the updated summary, with a ``recomputed`` flag on inserted and replaced rows.
    """
    with store.transaction() as transaction:
        is_new = advance_checkpoint(transaction, SERVICE_HEALTH)
        if since:
            is_new = (F.col("ingestion_time") >= timestamp_ntz_lit(since)) | F.col(
                "ingestion_time"
            ).isNull()
        logs = _read_affected_days(transaction, is_new)
        health = summaries.service_health(logs, F.bool_or(is_new).alias("is_touched"))
        merged = upsert(
            transaction.read(SERVICE_HEALTH),
            health.filter("is_touched"),
            SERVICE_HEALTH.key,
        )
        merged = materialize(
            merged.withColumn("recomputed", F.col("outcome") != KEPT).drop("outcome")
        )
        transaction.replace(SERVICE_HEALTH, merged)
    return merged


def add_load_to_latency_totals(store: Store, load_number: int, logs: DataFrame) -> bool:
    """Merge one load into the totals per endpoint and day, rewriting only the affected date partitions.

    Loads are applied in ascending ``load_number`` order. Replaying an earlier load is a no-op and
    returns ``False``.
    """
    with store.transaction() as transaction:
        return _add_load(transaction, load_number, logs)


def refresh_latency_totals(store: Store) -> bool:
    """Merge all rows staged since the last call as one load, using the highest id as the load number."""
    with store.transaction() as transaction:
        logs = transaction.read(STAGING)
        checkpoint = transaction.mark(_TOTALS_DONE)
        return _add_load(
            transaction,
            last_id(transaction),
            logs if checkpoint is None else logs.filter(F.col("id") > checkpoint),
        )


def refresh_latency_sketches(store: Store) -> RefreshReport:
    """Upsert a mergeable response time sketch per service for each day with new rows."""
    with store.transaction() as transaction:
        logs = _read_affected_days(
            transaction, advance_checkpoint(transaction, DAILY_LATENCY_SKETCHES)
        )
        return upsert_table(
            transaction, DAILY_LATENCY_SKETCHES, sketches.daily_latency_sketches(logs)
        )


def read_staged_days(
    transaction: Transaction, days: set[date] | None = None
) -> DataFrame:
    """Read all rows for ``days``, defaulting to every day in staging.

    Archived rows for those days are included so that a day is never summarized from late-arriving rows alone.
    """
    logs = transaction.read(STAGING, days)
    requested_days = (
        transaction.folders_per_day(STAGING).keys() if days is None else days
    )
    if archived_days := transaction.folders_per_day(ARCHIVE).keys() & requested_days:
        return logs.unionByName(transaction.read(ARCHIVE, archived_days))
    return logs


def _build_daily_summaries(
    logs: DataFrame, tables: Sequence[Table]
) -> dict[Table, DataFrame]:
    """Build the summaries in ``tables`` that are keyed by service and day, sharing one scan if both are needed."""
    if SERVICE_HEALTH in tables and DAILY_ERROR_COUNTS in tables:
        health = materialize(summaries.service_health(logs))
        return {
            SERVICE_HEALTH: health,
            DAILY_ERROR_COUNTS: summaries.error_counts_from_health(health),
        }
    builders = {
        SERVICE_HEALTH: summaries.service_health,
        DAILY_ERROR_COUNTS: summaries.daily_error_counts,
    }
    return {table: build(logs) for table, build in builders.items() if table in tables}


def _read_affected_days(transaction: Transaction, is_new: Column) -> DataFrame:
    """Read all rows for the days that have at least one new row."""
    days = (
        transaction.read(STAGING).filter(is_new).select("log_date").distinct().collect()
    )
    return read_staged_days(transaction, {row.log_date for row in days})


def _add_load(transaction: Transaction, load_number: int, logs: DataFrame) -> bool:
    checkpoint = transaction.mark(_TOTALS_DONE)
    if checkpoint is not None and load_number <= checkpoint:
        return False
    new_totals, metrics = materialize_and_measure(
        summaries.daily_latency_totals(logs), days=F.collect_set("log_date")
    )
    days = set(metrics["days"])
    merged = summaries.merge_latency_totals(
        transaction.read(DAILY_LATENCY_TOTALS, days), new_totals
    )
    transaction.replace_days(DAILY_LATENCY_TOTALS, days, merged)
    transaction.set_mark(_TOTALS_DONE, load_number)
    return True
