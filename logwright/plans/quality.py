"""Data quality checks for the raw feeds, staging and the published summaries."""

from pyspark.sql import DataFrame, SparkSession

from logwright.analytics import duplicates, quality, rejections
from logwright.plans.snapshot import read, read_raw_feed
from logwright.sources.tables import LOG_FILES, LOG_LINES, SERVICE_HEALTH


def check_staging_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging rows that violate key, not-null and length constraints."""
    return quality.check_constraints(read(spark, data_dir))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the shipped lines."""
    return quality.raw_field_profile(read_raw_feed(spark, data_dir, LOG_LINES))


def timestamp_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each service's time zone offsets and the lines they shift to a different date."""
    return quality.timestamp_zone_audit(read_raw_feed(spark, data_dir, LOG_LINES))


def rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by day and rejection reason."""
    return rejections.rejection_counts(read_raw_feed(spark, data_dir, LOG_LINES))


def repair_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from rejected lines by normalizing timestamps and stripping units."""
    return rejections.repairable_lines(read_raw_feed(spark, data_dir, LOG_LINES))


def outcome_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's rows classified as error, success, both or neither."""
    return quality.outcome_overlap(read(spark, data_dir))


def health_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes the next refresh will make to the published health summary."""
    return quality.health_restatements(
        read(spark, data_dir), read(spark, data_dir, SERVICE_HEALTH)
    )


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between event time and ingestion into staging per service."""
    return quality.ingestion_lag(read(spark, data_dir))


def find_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier delivery and would cause double counting."""
    return duplicates.redelivered_files(read(spark, data_dir, LOG_FILES))


def reconcile_files_with_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's records that are already in staging, to plan a backfill."""
    return duplicates.reconcile_files(
        read_raw_feed(spark, data_dir, LOG_FILES), read(spark, data_dir)
    )
