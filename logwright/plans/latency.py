"""Latency analysis plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logwright.analytics import latency, sketches
from logwright.jobs.refresh import refresh_latency_sketches
from logwright.plans.snapshot import TODAY, read, create_seeded_store
from logwright.sources.tables import DAILY_LATENCY_SKETCHES, STAGING


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latency per endpoint."""
    return latency.latency_percentiles(read(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly latency percentiles per service by merging stored daily sketches."""
    store = create_seeded_store(spark, data_dir, STAGING)
    refresh_latency_sketches(store)
    return sketches.weekly_latency_percentiles(store.read(DAILY_LATENCY_SKETCHES))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a latency histogram per service with base-2 exponential buckets."""
    return latency.latency_histogram(read(spark, data_dir))


def route_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate latency and errors per normalized route, ignoring path IDs and query strings."""
    return latency.route_latency(read(spark, data_dir))


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three slowest requests per service and day."""
    return latency.slowest_requests(read(spark, data_dir))


def latency_regressions(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find endpoints whose latency regressed in the last seven days."""
    return latency.latency_regressions(read(spark, data_dir), today)


def clipped_latency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline latency per endpoint, excluding outliers."""
    return latency.clipped_latency_baseline(read(spark, data_dir))
