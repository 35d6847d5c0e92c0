"""Plans that repair, prune or derive tables from staging. Each reads its result back from the store."""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.functions.repairs import repaired
from logwright.jobs import exports, maintenance, refresh, rollback
from logwright.plans.snapshot import (
    RUN_TIME,
    TODAY,
    create_empty_store,
    create_seeded_store,
    stream,
)
from logwright.sources.tables import (
    LOG_COLUMNS,
    LOG_LINES,
    LOG_SAMPLE,
    MESSAGE_FIELDS,
    STAGING,
    SUMMARIES,
)
from logwright.streaming.ingest import ingest_lines


def dedupe_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows from repeated file loads and return staging with each row's ``copy_count``."""
    store = create_seeded_store(spark, data_dir, STAGING)
    maintenance.dedupe_staging(store)
    return store.read(STAGING).select(*LOG_COLUMNS, "copy_count")


def archive_old_staging(
    spark: SparkSession, data_dir: str, retention_days: int = 30, today: date = TODAY
) -> DataFrame:
    """Archive days past the retention period and report where each day's rows are stored."""
    store = create_seeded_store(spark, data_dir, STAGING)
    maintenance.archive_old_staging(store, retention_days, today)
    return maintenance.inventory(store)


def reload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each shipped line once, move repairable lines to staging, and return each line's status.

    The snapshot's loggers write slash-separated dates day first and use no additional log dialects.
    """
    store = create_empty_store(spark)
    ingest_lines(stream(spark, data_dir, LOG_LINES), store).awaitTermination()
    maintenance.reload_quarantine(
        store, partial(repaired, day_first=True, dialects=False)
    )
    return maintenance.get_line_statuses(store)


def roll_back_load(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 4, 3),
    end: datetime = datetime(2025, 4, 4),
) -> DataFrame:
    """Roll back rows ingested from ``start`` until ``end`` and return the union of the three refreshed summaries."""
    store = create_seeded_store(spark, data_dir, STAGING, *SUMMARIES)
    refresh.refresh_summaries(store, now=RUN_TIME)
    rollback.roll_back_load(store, start, end, RUN_TIME)
    summary_dfs = [
        store.read(table).withColumn("table_name", F.lit(table.name))
        for table in SUMMARIES
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summary_dfs
    )
    count_columns = ["total_requests", "error_count", "success_count", "request_count"]
    return combined_df.select(
        "table_name",
        "service",
        "log_date",
        "endpoint",
        *count_columns,
        "avg_response_time_ms"
    )


def sample_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all errors and a weighted 10% sample of the other rows, for low-cost long-term storage."""
    store = create_seeded_store(spark, data_dir, STAGING)
    exports.sample_logs(store)
    return store.read(LOG_SAMPLE)


def extract_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``name=value`` pairs from all messages into a queryable table."""
    store = create_seeded_store(spark, data_dir, STAGING)
    exports.extract_message_fields(store)
    return store.read(MESSAGE_FIELDS)
