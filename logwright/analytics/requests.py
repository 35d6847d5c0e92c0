"""Batch evaluation of a log of metric requests.

A request without a filter matches most of a summary, so joining requests to their matches would be
quadratic. Instead, each distinct query is evaluated once from running totals, and the results are
joined back to the requests. A query's ``scope`` is the name it filters by, or empty to match any name.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwright.analytics.metrics import health_metric_error_rate
from logwright.functions.clock import day_number
from logwright.operators.lookup import Lookup
from logwright.operators.ordering import with_running_aggregates

_WILDCARD_SCOPE = ""

# A day number larger than that of any date, used as the bound of an open-ended range.
_UNBOUNDED_DAYS = 1_000 * date.max.toordinal()


def answer_error_requests(requests: DataFrame, error_counts: DataFrame) -> DataFrame:
    """Return the matching row count, total errors and first row for each error metric request."""
    error_requests = requests.filter(F.col("metric") == "errors").select(
        "request_id",
        _request_scope("service"),
        F.coalesce(day_number("start_date") - 1, F.lit(-_UNBOUNDED_DAYS)).alias(
            "day_before"
        ),
        F.coalesce(day_number("end_date"), F.lit(_UNBOUNDED_DAYS)).alias("last_day"),
    )
    day = day_number("log_date")
    sort_key = F.struct(
        -day, -F.col("error_count"), "service", "log_date", "error_count"
    )
    counts = error_counts.select(
        _explode_scopes("service"),
        day.alias("day"),
        F.lit(1).alias("rows"),
        "error_count",
        sort_key.alias("first"),
    )
    bounds = error_requests.select(
        "scope", F.explode(F.array("day_before", "last_day")).alias("day")
    )

    # Each window partition has one row per calendar day, regardless of the number of services and requests.
    running_window = Window.partitionBy("scope").orderBy("day")
    totals = F.struct(
        F.coalesce(F.sum(F.sum("rows")).over(running_window), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.sum("error_count")).over(running_window), F.lit(0)).alias(
            "errors"
        ),
        F.min(F.min("first")).over(running_window).alias("first"),
    )
    daily = counts.unionByName(bounds, allowMissingColumns=True).groupBy("scope", "day")
    daily = daily.agg(
        totals.alias("totals"), F.bool_or(F.col("rows").isNull()).alias("is_bound")
    )
    totals_lookup = Lookup(daily.filter("is_bound").drop("is_bound"), "scope", "day")

    for bound_col, totals_col in (("day_before", "before"), ("last_day", "through")):
        error_requests = totals_lookup.join(
            error_requests.withColumn("day", F.col(bound_col)), spread_by="request_id"
        )
        error_requests = error_requests.withColumnRenamed("totals", totals_col)
    row_count = F.greatest(F.col("through.rows") - F.col("before.rows"), F.lit(0))
    first_row = F.when(row_count > 0, F.col("through.first"))
    return error_requests.select(
        "request_id",
        row_count.alias("row_count"),
        F.when(row_count > 0, F.col("through.errors") - F.col("before.errors"))
        .otherwise(0)
        .alias("total_errors"),
        *[
            first_row[name].alias(f"first_{name}")
            for name in ("log_date", "service", "error_count")
        ],
    )


def answer_latency_requests(requests: DataFrame, latency: DataFrame) -> DataFrame:
    """Return the matching endpoint count and the slowest match for each latency metric request."""
    threshold = F.coalesce("min_requests", F.lit(1)).cast("bigint").alias("threshold")
    latency_requests = requests.filter(F.col("metric") == "latency").select(
        "request_id", _request_scope("endpoint"), threshold
    )
    queries = latency_requests.select("scope", "threshold").distinct()
    sort_key = F.struct(
        -F.col("avg_response_time_ms"),
        "endpoint",
        "avg_response_time_ms",
        "request_count",
    )
    endpoints = latency.select(
        F.col("endpoint").alias("scope"),
        "request_count",
        F.lit(1).alias("rows"),
        sort_key.alias("first"),
    )

    scoped_results = queries.filter(F.col("scope") != _WILDCARD_SCOPE).join(
        endpoints, "scope"
    )
    scoped_results = scoped_results.filter(
        F.col("request_count") >= F.col("threshold")
    ).drop("request_count")

    # Lowering the threshold can only add endpoints, so one running total covers every threshold.
    threshold_totals = (
        endpoints.select(F.col("request_count").alias("threshold"), "rows", "first")
        .unionByName(
            queries.filter(F.col("scope") == _WILDCARD_SCOPE).drop("scope"),
            allowMissingColumns=True,
        )
        .groupBy("threshold")
        .agg(F.sum("rows").alias("rows"), F.min("first").alias("first"))
        .withColumn("descending", -F.col("threshold"))
    )
    wildcard_results = with_running_aggregates(
        threshold_totals, [], "descending", {"rows": F.sum, "first": F.min}
    ).select(
        F.lit(_WILDCARD_SCOPE).alias("scope"),
        "threshold",
        F.col("rows_so_far").alias("rows"),
        F.col("first_so_far").alias("first"),
    )

    results_lookup = Lookup(
        scoped_results.unionByName(wildcard_results), "scope", "threshold"
    )
    return results_lookup.join(latency_requests, spread_by="request_id").select(
        "request_id",
        F.coalesce("rows", F.lit(0)).alias("row_count"),
        F.col("first.endpoint").alias("first_endpoint"),
        F.col("first.avg_response_time_ms").alias("first_avg_ms"),
        F.col("first.request_count").alias("first_request_count"),
    )


def answer_health_requests(requests: DataFrame, health: DataFrame) -> DataFrame:
    """Return the date, matching service count and service with the highest error rate for each health request."""
    day = F.coalesce("log_date", F.to_date("requested_at")).alias("log_date")
    health_requests = requests.filter(F.col("metric") == "health").select(
        "request_id", _request_scope("service"), day
    )
    rates = health.select(
        _explode_scopes("service"),
        "log_date",
        "service",
        health_metric_error_rate().alias("rate"),
    )
    results = rates.groupBy("scope", "log_date").agg(
        F.count("*").alias("rows"),
        F.min(F.struct(-F.col("rate"), "service", "rate")).alias("first"),
    )
    joined = Lookup(results, "scope", "log_date").join(
        health_requests, spread_by="request_id"
    )
    return joined.select(
        "request_id",
        F.col("log_date").alias("answered_date"),
        F.coalesce("rows", F.lit(0)).alias("row_count"),
        F.col("first.service").alias("first_service"),
        F.col("first.rate").alias("first_error_rate_percent"),
    )


def _request_scope(column_name: str) -> Column:
    """Return the request's filter value for this column, or the wildcard scope if it is null."""
    return F.coalesce(column_name, F.lit(_WILDCARD_SCOPE)).alias("scope")


def _explode_scopes(column_name: str) -> Column:
    """Explode a summary row into one row per matching scope: its own and the wildcard."""
    return F.explode(
        F.array_distinct(F.array(F.col(column_name), F.lit(_WILDCARD_SCOPE)))
    ).alias("scope")
