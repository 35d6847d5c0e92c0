"""Data quality checks for the logs and the summaries derived from them."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.analytics.summaries import service_health
from logwright.functions import json_text, record_fields
from logwright.functions.arrays import deduplicate_by_key
from logwright.functions.clock import MINUTE, SECOND, time_bucket
from logwright.functions.outcomes import has_standard_level, is_error, is_success
from logwright.operators.percentiles import cumulative_counts, percentile
from logwright.operators.validation import with_optimizer_barrier
from logwright.sources.tables import LENGTH_LIMITS, RECORD_KEYS, REQUIRED_COLUMNS


def check_constraints(logs: DataFrame) -> DataFrame:
    """Check the staging table constraints, which Parquet does not enforce, and return one row per constraint."""
    violations = {f"{name}_not_null": F.col(name).isNull() for name in REQUIRED_COLUMNS}
    violations |= {
        f"{name}_length": F.length(name) > limit
        for name, limit in LENGTH_LIMITS.items()
    }
    flags = [
        condition.cast("int").alias(name) for name, condition in violations.items()
    ]
    invalid_ids = _find_null_or_duplicate_ids(logs).withColumnRenamed(
        "count", "id_unique"
    )
    flagged = logs.select("id", F.lit(1).alias("checked"), *flags).unionByName(
        invalid_ids, allowMissingColumns=True
    )
    check_results = [
        F.struct(
            F.lit(name).alias("constraint_name"),
            F.count("checked").alias("checked_count"),
            F.coalesce(F.sum(name), F.lit(0)).alias("violation_count"),
            F.min(F.when(F.col(name) > 0, F.col("id"))).alias("first_id"),
        )
        for name in ["id_unique", *violations]
    ]
    return flagged.agg(F.array(*check_results).alias("verdicts")).select(
        F.inline("verdicts")
    )


def _find_null_or_duplicate_ids(logs: DataFrame) -> DataFrame:
    """Return null or duplicate ids, each with its ``count``.

    A first pass packs each range of 64 consecutive ids into a bitmap. The ids themselves are only
    shuffled if a bitmap has fewer set bits than rows.
    """
    bit_count = F.bit_count(F.bit_or(F.expr("shiftleft(1L, CAST(id & 63 AS int))")))
    bitmap_checks = logs.groupBy(F.shiftright("id", 6)).agg(
        F.count("*").eqNullSafe(bit_count).alias("is_sound")
    )
    invalid_ids = (
        logs.groupBy("id").count().filter(F.col("id").isNull() | (F.col("count") > 1))
    )
    return (
        invalid_ids
        if bitmap_checks.filter("NOT is_sound").count()
        else invalid_ids.limit(0)
    )


def raw_field_profile(lines: DataFrame) -> DataFrame:
    """Profile the top-level keys and JSON types in raw lines to show schema drift and fields dropped at ingestion."""
    entries = deduplicate_by_key(
        json_text.parse_json_entries(json_text.mark_strings(F.col("line_text")))
    )
    return (
        lines.select("shipped_at", F.inline(entries).alias("field_name", "value"))
        .groupBy("field_name", json_text.json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("line_count"),
            F.min("shipped_at").alias("first_seen"),
            F.max("shipped_at").alias("last_seen"),
        )
        .withColumn("is_loaded", F.col("field_name").isin(*RECORD_KEYS))
    )


def timestamp_zone_audit(lines: DataFrame) -> DataFrame:
    """Count the lines whose local date differs from their UTC date, per service and logged UTC offset."""
    fields = json_text.parse_json_object(
        json_text.mark_strings(F.col("line_text")), ["service", "timestamp"]
    )
    timestamp = json_text.unmark_string(F.col("fields.timestamp"))
    records = lines.select(fields.alias("fields")).select(
        json_text.unmark_string(F.col("fields.service")).alias("service"),
        record_fields.log_time(timestamp).alias("log_time"),
        record_fields.parse_utc_offset_minutes(timestamp).alias("minutes"),
    )

    offset_minutes = F.col("minutes")
    is_date_shifted = F.to_date(
        F.col("log_time") - F.lit(MINUTE) * offset_minutes
    ) != F.to_date("log_time")
    sign = F.when(offset_minutes < 0, "-").otherwise("+")
    offset_label = F.format_string(
        "%s%02d:%02d",
        sign,
        F.floor(F.abs(offset_minutes) / 60),
        F.abs(offset_minutes) % 60,
    )
    return (
        with_optimizer_barrier(records)
        .dropna(subset=["service", "log_time"])
        .groupBy("service", "minutes")
        .agg(
            F.when(offset_minutes.isNull(), "none")
            .otherwise(offset_label)
            .alias("zone_offset"),
            F.count("*").alias("line_count"),
            F.count_if(is_date_shifted).alias("shifted_count"),
            F.min("log_time").alias("first_log_time"),
            F.max("log_time").alias("last_log_time"),
        )
        .drop("minutes")
    )


def outcome_overlap(logs: DataFrame) -> DataFrame:
    """Count each service's rows as error, success, both or neither, to reconcile errors and successes with the total."""
    error, success = is_error(), is_success()
    return logs.groupBy("service").agg(
        F.count("*").alias("total_requests"),
        F.count_if(error & ~success).alias("error_only"),
        F.count_if(~error & success).alias("success_only"),
        F.count_if(error & success).alias("both_count"),
        F.count_if(~error & ~success).alias("neither_count"),
        F.count_if(~has_standard_level()).alias("odd_level_count"),
    )


def health_restatements(logs: DataFrame, published: DataFrame) -> DataFrame:
    """Return the (service, date) rows that the next refresh will add or restate in the ``published`` health table."""
    metrics = {
        "total": "total_requests",
        "errors": "error_count",
        "successes": "success_count",
    }
    join_keys = ["service", "log_date"]

    def prefix_metrics(health: DataFrame, prefix: str) -> DataFrame:
        return health.select(
            *join_keys,
            *[
                F.col(source).alias(f"{prefix}_{name}")
                for name, source in metrics.items()
            ],
        )

    joined = prefix_metrics(service_health(logs), "new").join(
        prefix_metrics(published, "old"), join_keys, "left"
    )
    old_values, new_values = (
        F.array(*[f"{prefix}_{name}" for name in metrics]) for prefix in ("old", "new")
    )
    return joined.filter(old_values != new_values).select(
        *join_keys,
        F.when(F.col("old_total").isNull(), "added")
        .otherwise("restated")
        .alias("change_kind"),
        *[f"{prefix}_{name}" for name in metrics for prefix in ("old", "new")],
    )


def ingestion_lag(
    logs: DataFrame, late_after: timedelta = timedelta(days=1)
) -> DataFrame:
    """Summarize each service's lag from log time to ingestion into staging. A negative lag suggests clock skew."""
    # Group rows with a null ingestion time separately so they are counted in the same pass.
    lags = logs.select(
        "service",
        F.col("ingestion_time").isNotNull().alias("is_stamped"),
        F.coalesce(
            time_bucket("ingestion_time", SECOND) - time_bucket("log_time", SECOND),
            F.lit(0),
        ).alias("lag"),
    )
    lag = F.col("lag")
    has_ingestion_time = F.col("is_stamped")
    count_conditions = {
        "unstamped_count": ~has_ingestion_time,
        "early_count": lag < 0,
        "late_count": lag > late_after // SECOND,
    }
    return (
        cumulative_counts(lags, ["service", "is_stamped"], "lag")
        .groupBy("service")
        .agg(
            F.sum("rows").alias("row_count"),
            *[
                F.sum(F.when(condition, F.col("rows")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ],
            percentile("lag", 50, among=has_ingestion_time).alias("p50_lag_seconds"),
            percentile("lag", 99, among=has_ingestion_time).alias("p99_lag_seconds"),
            F.max(F.when(has_ingestion_time, lag)).alias("max_lag_seconds"),
        )
    )
