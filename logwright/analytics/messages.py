"""Log search, error signatures and field extraction from free-text messages."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.functions import text
from logwright.functions.arrays import deduplicate_by_key
from logwright.functions.clock import logged_before, logged_at_or_after, utc_today
from logwright.functions.outcomes import is_error
from logwright.operators.ordering import number_rows
from logwright.session import materialize
from logwright.sources.tables import RECORD_COLUMNS


def search_logs(
    logs: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    service: str | None = None,
    log_level: str | None = None,
    endpoint: str | None = None,
    containing: str | None = None,
) -> DataFrame:
    """Return rows in ``[start, end)`` that match all given filters, newest first."""
    filtered = logs.filter(
        text.matches_optional_filters(
            service=service, log_level=log_level, endpoint=endpoint
        )
    )
    if start:
        filtered = filtered.filter(logged_at_or_after(start))
    if end:
        filtered = filtered.filter(logged_before(end))
    if containing:
        filtered = filtered.filter(
            text.contains_ignoring_case(F.col("message"), containing)
        )
    # Materialize first: a global sort samples its input, which would otherwise run the search twice.
    return number_rows(
        materialize(filtered.select("id", *RECORD_COLUMNS)),
        F.desc("log_time"),
        F.desc("id"),
    )


def error_signatures(
    logs: DataFrame, today: date | None = None, new_for_days: int = 7
) -> DataFrame:
    """Aggregate errors by signature. Messages that differ only in ids and numbers share a signature."""
    per_service = (
        logs.filter(is_error())
        .groupBy(text.message_signature(F.col("message")).alias("signature"), "service")
        .agg(
            F.count("*").alias("error_count"),
            F.min("log_time").alias("first_seen"),
            F.max("log_time").alias("last_seen"),
            F.min("id").alias("example_id"),
        )
    )
    signatures = per_service.groupBy("signature").agg(
        F.sum("error_count").alias("error_count"),
        F.count("*").alias("service_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example_id").alias("example_id"),
    )
    cutoff_date = (today or utc_today()) - timedelta(days=new_for_days)
    return signatures.withColumn("is_new", F.to_date("first_seen") >= cutoff_date)


def message_fields(logs: DataFrame) -> DataFrame:
    """Return one row per ``name=value`` pair in each message, keeping the last value for duplicate names.

    Pairs are deduplicated within each row to avoid a shuffle.
    """
    pairs = deduplicate_by_key(text.extract_name_value_pairs(F.col("message")))
    return logs.filter(F.col("message").contains("=")).select(
        "id", F.inline(pairs).alias("field_name", "field_value")
    )
