"""Incident detection, recovery times, logging gaps and correlated service failures.

Rows are pre-aggregated by service and fixed time bucket. Window functions then run over those
buckets, so their size depends on the time range rather than on a service's traffic volume.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwright.functions.clock import (
    QUARTER_HOUR,
    SECOND,
    time_bucket,
    time_bucket_start,
    utc_now,
    timestamp_ntz_lit,
    floor_divide_interval,
)
from logwright.functions.outcomes import has_endpoint, is_error, traffic_counts
from logwright.operators.intervals import with_chain_start
from logwright.operators.lookup import Lookup
from logwright.operators.overlap import shared_item_counts
from logwright.operators.runs import find_runs
from logwright.operators.similarity import cluster_similar_sets
from logwright.session import materialize

# Thresholds for a high-error 15-minute interval: minimum error count and minimum error rate (1 / denominator).
INCIDENT_MIN_ERRORS = 2
INCIDENT_ERROR_RATE_DENOMINATOR = 4


def has_high_error_rate() -> Column:
    """Check whether a 15-minute interval's ``total_requests`` and ``error_count`` meet the incident thresholds."""
    errors = F.col("error_count")
    return (errors >= INCIDENT_MIN_ERRORS) & (
        errors * INCIDENT_ERROR_RATE_DENOMINATOR >= F.col("total_requests")
    )


def find_high_error_intervals(logs: DataFrame) -> DataFrame:
    """Return each service's high-error 15-minute intervals; ``quarter`` is the interval index."""
    return (
        logs.groupBy("service", _quarter_hour_bucket())
        .agg(*traffic_counts())
        .filter(has_high_error_rate())
    )


def incident_windows(logs: DataFrame) -> DataFrame:
    """Return one row per incident: a run of consecutive high-error intervals for a service."""
    interval_lookup = Lookup(_group_incident_intervals(logs), "service", "quarter")
    incident_keys = ["service", "chain_start"]
    incident_totals = interval_lookup.table.groupBy(*incident_keys).agg(
        F.max("quarter").alias("last_quarter"),
        F.sum("total_requests").alias("total_requests"),
        F.sum("error_count").alias("error_count"),
    )
    failures = logs.filter(is_error() & has_endpoint()).select(
        "id", "service", _quarter_hour_bucket(), "endpoint"
    )
    endpoint_counts = (
        interval_lookup.join(failures, spread_by="id", how="inner")
        .groupBy(*incident_keys)
        .agg(F.count_distinct("endpoint").alias("failing_endpoints"))
    )
    return incident_totals.join(endpoint_counts, incident_keys, "left").select(
        "service",
        time_bucket_start(F.col("chain_start"), QUARTER_HOUR).alias("started_at"),
        time_bucket_start(F.col("last_quarter") + 1, QUARTER_HOUR).alias("ended_at"),
        "total_requests",
        "error_count",
        F.coalesce("failing_endpoints", F.lit(0)).alias("failing_endpoints"),
    )


def time_to_recovery(logs: DataFrame) -> DataFrame:
    """Summarize, per service, the time from the start of an endpoint's error run to its next non-error response."""
    failures = find_runs(
        logs.filter(has_endpoint()),
        ["service", "endpoint"],
        "log_time",
        "id",
        is_error(),
    )
    recovery_seconds = floor_divide_interval(
        F.col("ended_at") - F.col("started_at"), SECOND
    )
    return failures.groupBy("service").agg(
        F.count("*").alias("failure_count"),
        F.count_if(F.col("ended_at").isNull()).alias("open_count"),
        F.max("run_length").alias("longest_run"),
        F.avg(recovery_seconds).alias("avg_recovery_seconds"),
        F.max(recovery_seconds).alias("max_recovery_seconds"),
    )


def service_silences(
    logs: DataFrame,
    now: datetime | None = None,
    longer_than: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Return each service's logging gaps exceeding ``longer_than``; ``is_open`` marks those ongoing at ``now``."""
    # Buckets are as wide as the threshold, so no qualifying gap fits in one and its min and max times suffice.
    buckets = logs.groupBy(
        "service", time_bucket("log_time", longer_than).alias("slot")
    ).agg(
        time_bucket(F.min("log_time"), SECOND).alias("first"),
        time_bucket(F.max("log_time"), SECOND).alias("last"),
    )
    gaps = buckets.withColumn(
        "next", F.lead("first").over(Window.partitionBy("service").orderBy("slot"))
    )
    gap_end = F.coalesce(
        "next", time_bucket(timestamp_ntz_lit(now or utc_now()), SECOND)
    )
    silences = gaps.select(
        "service",
        time_bucket_start(F.col("last"), SECOND).alias("silent_from"),
        time_bucket_start(gap_end, SECOND).alias("silent_until"),
        (gap_end - F.col("last")).alias("silent_seconds"),
        F.col("next").isNull().alias("is_open"),
    )
    return silences.filter(F.col("silent_seconds") > longer_than // SECOND)


def co_failing_services(logs: DataFrame) -> DataFrame:
    """Return service pairs that share a high-error interval, with the Jaccard similarity of their intervals.

    A pair is generated once per overlap of two incidents, but the output is still quadratic in the number of
    services affected by one outage. For a large fleet, use ``failure_families``, which returns one row per service.
    """
    interval_count = F.count("*").over(Window.partitionBy("service")).alias("bad_count")
    memberships = _group_incident_intervals(logs).select(
        F.struct("service", interval_count).alias("owner"),
        F.col("quarter").alias("item"),
        F.col("chain_start").alias("first"),
        F.max("quarter")
        .over(Window.partitionBy("service", "chain_start"))
        .alias("last"),
    )
    union_size = F.col("a.bad_count") + F.col("b.bad_count") - F.col("shared_count")
    return shared_item_counts(materialize(memberships)).select(
        F.col("a.service").alias("service_a"),
        F.col("b.service").alias("service_b"),
        "shared_count",
        F.col("a.bad_count").alias("bad_count_a"),
        F.col("b.bad_count").alias("bad_count_b"),
        (F.col("shared_count") / union_size).alias("similarity"),
    )


def failure_families(logs: DataFrame, one_in: int = 10) -> DataFrame:
    """Assign each service to a ``family``: a connected component of services that fail together.

    Two services are linked if the Jaccard similarity of their high-error intervals is at least
    ``1 / one_in``. An outage affecting thousands of services links them in blocks rather than pairwise.
    """
    memberships = find_high_error_intervals(logs).select(
        F.col("service").alias("owner"), F.col("quarter").alias("item")
    )
    members = materialize(
        cluster_similar_sets(materialize(memberships), one_in).toDF(
            "service", "family", "link_count"
        )
    )
    family_sizes = members.groupBy("family").agg(F.count("*").alias("family_size"))
    failing_services = Lookup(family_sizes, "family").join(members, spread_by="service")
    services = logs.select("service").distinct()
    return services.join(failing_services, "service", "left").select(
        "service",
        F.coalesce("family", "service").alias("family"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
        F.coalesce("link_count", F.lit(0)).alias("link_count"),
    )


def _group_incident_intervals(logs: DataFrame) -> DataFrame:
    """Return high-error intervals with ``chain_start`` set to the first interval of each consecutive run."""
    return with_chain_start(
        find_high_error_intervals(logs), ["service"], "quarter", "quarter", max_gap=1
    )


def _quarter_hour_bucket() -> Column:
    return time_bucket("log_time", QUARTER_HOUR).alias("quarter")
