"""Plans for full and incremental builds of the summary tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.analytics import summaries
from logwright.functions.clock import timestamp_ntz_lit
from logwright.jobs import refresh
from logwright.plans.snapshot import (
    PREVIOUS_RUN,
    RUN_TIME,
    create_empty_store,
    read,
    create_seeded_store,
)
from logwright.sources.tables import (
    DAILY_ERROR_COUNTS,
    DAILY_LATENCY_TOTALS,
    ENDPOINT_LATENCY,
    SERVICE_HEALTH,
    STAGING,
    SUMMARIES,
    Table,
)


def daily_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per day and service directly from staging."""
    return summaries.daily_error_counts(read(spark, data_dir))


def endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean response time per endpoint directly from staging."""
    return summaries.endpoint_latency(read(spark, data_dir), RUN_TIME)


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health metrics per service and day directly from staging."""
    return summaries.service_health(read(spark, data_dir))


def refresh_and_read(
    spark: SparkSession, data_dir: str, table: Table, keep_prior: bool = True
) -> DataFrame:
    """Refresh and return a summary table, starting from its prior rows if ``keep_prior``, otherwise empty."""
    store = create_seeded_store(
        spark, data_dir, STAGING, *([table] if keep_prior else [])
    )
    refresh.refresh_summaries(store, [table], RUN_TIME)
    return store.read(table)


def refresh_daily_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute error counts per day and service from staging and upsert them into the summary table."""
    return refresh_and_read(spark, data_dir, DAILY_ERROR_COUNTS)


def refresh_endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute mean response times per endpoint from staging and upsert them into the summary table."""
    return refresh_and_read(spark, data_dir, ENDPOINT_LATENCY)


def refresh_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute health metrics per service and day from staging and upsert them into the summary table."""
    return refresh_and_read(spark, data_dir, SERVICE_HEALTH)


def run_transformations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all three summaries in one job and report the upsert results for each table."""
    reports = refresh.refresh_summaries(
        create_seeded_store(spark, data_dir, STAGING, *SUMMARIES), now=RUN_TIME
    )
    return refresh.reports_to_dataframe(spark, reports)


def refresh_health_incrementally(
    spark: SparkSession, data_dir: str, since: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Return the health summary after recomputing only service-days with rows ingested from ``since`` onward."""
    return refresh.refresh_health_incrementally(
        create_seeded_store(spark, data_dir, STAGING, SERVICE_HEALTH), since
    )


def latency_from_daily_partials(
    spark: SparkSession, data_dir: str, split_at: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Compute all-time latency from stored daily totals, loaded in two batches split at ``split_at``."""
    logs = read(spark, data_dir)
    store = create_empty_store(spark)
    is_before_split = F.coalesce(
        F.col("ingestion_time") < timestamp_ntz_lit(split_at), F.lit(False)
    )
    refresh.add_load_to_latency_totals(store, 1, logs.filter(is_before_split))
    refresh.add_load_to_latency_totals(store, 2, logs.filter(~is_before_split))
    return summaries.latency_from_totals(store.read(DAILY_LATENCY_TOTALS))
