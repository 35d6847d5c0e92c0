"""Traffic analysis plans."""

from pyspark.sql import DataFrame, SparkSession

from logwright.analytics import sketches, traffic
from logwright.plans.snapshot import read


def health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate health metrics by service and week, by service, by week and overall."""
    return traffic.health_rollup(read(spark, data_dir))


def status_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each service's daily traffic by status class."""
    return traffic.status_code_breakdown(read(spark, data_dir))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each service's load by day of week and hour."""
    return traffic.hourly_load_profile(read(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent requests per service."""
    return traffic.peak_concurrency(read(spark, data_dir))


def approx_distinct_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct endpoint counts per service."""
    return sketches.distinct_endpoints(read(spark, data_dir))
