"""Table definitions. Schemas are never inferred."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    ``key`` is set for tables that are upserted. A ``by_day`` table is partitioned by ``log_date``.
    ``sort_by`` sorts the rows within each file, so filters on those columns can use Parquet
    statistics for data skipping. A table with a ``merge`` function is merge-on-read: writers append
    partial rows, which the function combines whenever the table is read or compacted.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    by_day: bool = False
    sort_by: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the table's columns in schema order. Raise an error if ``rows`` is missing a column."""
        return rows.selectExpr(
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            ]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        ]
        return spark.range(1).selectExpr(*null_columns).limit(0)


# The keys of a raw log record, the first three of which are required.
RECORD_KEYS = (
    "timestamp",
    "service",
    "level",
    "endpoint",
    "response_time_ms",
    "status_code",
    "message",
)
REQUIRED_KEYS = RECORD_KEYS[:3]

# Column names and types of the same seven fields after parsing.
RECORD_COLUMNS = {
    "log_time": "timestamp_ntz",
    "service": "string",
    "log_level": "string",
    "endpoint": "string",
    "response_time_ms": "int",
    "status_code": "int",
    "message": "string",
}
REQUIRED_COLUMNS = ("log_time", "service", "log_level")

# Maximum length of each staging column, in characters.
LENGTH_LIMITS = {"service": 50, "log_level": 10, "endpoint": 100}

# User-facing columns of an ingested record.
LOG_COLUMNS = {"id": "bigint", **RECORD_COLUMNS, "ingestion_time": "timestamp_ntz"}

# Lineage columns: the source file, plus the record's array position or the shipper's line id.
ORIGIN_COLUMNS = {"source_file": "string", "entry_no": "int", "line_id": "bigint"}

# ``copy_count`` is null until deduplication sets it to the number of ingested rows this row represents.
STAGING = Table(
    "staging_logs",
    {**LOG_COLUMNS, **ORIGIN_COLUMNS, "copy_count": "bigint", "log_date": "date"},
    by_day=True,
    sort_by=("log_level", "service", "log_time"),
)

ARCHIVE = Table("archived_logs", STAGING.columns, by_day=True, sort_by=STAGING.sort_by)

QUARANTINE = Table(
    "quarantine",
    {
        **ORIGIN_COLUMNS,
        "raw_text": "string",
        "reason": "string",
        "ingestion_time": "timestamp_ntz",
    },
)

# Ids of shipped lines moved by a repair or removed by deduplication, kept so redeliveries are still detected.
MOVED_LINES = Table(
    "moved_lines", {"line_id": "bigint", "is_repaired": "boolean"}, sort_by=("line_id",)
)

LOADED_FILES = Table(
    "loaded_files",
    {
        "file_path": "string",
        "modified_at": "timestamp",
        "file_status": "string",
        "found_count": "bigint",
        "ingested_count": "bigint",
        "skipped_count": "bigint",
        "ingestion_time": "timestamp_ntz",
    },
)

DAILY_ERROR_COUNTS = Table(
    "daily_error_counts",
    {"log_date": "date", "service": "string", "error_count": "bigint"},
    key=("log_date", "service"),
)

ENDPOINT_LATENCY = Table(
    "endpoint_latency",
    {
        "endpoint": "string",
        "avg_response_time_ms": "double",
        "request_count": "bigint",
        "last_updated": "timestamp_ntz",
    },
    key=("endpoint",),
)

SERVICE_HEALTH = Table(
    "service_health",
    {
        "service": "string",
        "log_date": "date",
        "total_requests": "bigint",
        "error_count": "bigint",
        "success_count": "bigint",
        "avg_response_time_ms": "double",
    },
    key=("service", "log_date"),
)

SUMMARIES = (DAILY_ERROR_COUNTS, ENDPOINT_LATENCY, SERVICE_HEALTH)

# Single-purpose tables derived from staging.
DAILY_LATENCY_TOTALS = Table(
    "daily_latency_totals",
    {
        "endpoint": "string",
        "request_count": "bigint",
        "total_ms": "bigint",
        "log_date": "date",
    },
    key=("endpoint", "log_date"),
    by_day=True,
)

DAILY_LATENCY_SKETCHES = Table(
    "daily_latency_sketches",
    {
        "service": "string",
        "log_date": "date",
        "request_count": "bigint",
        "sketch": "binary",
    },
    key=("service", "log_date"),
)

MESSAGE_FIELDS = Table(
    "message_fields", {"id": "bigint", "field_name": "string", "field_value": "string"}
)

LOG_SAMPLE = Table(
    "log_sample", {"id": "bigint", **RECORD_COLUMNS, "sample_weight": "int"}
)

DERIVED = (DAILY_LATENCY_TOTALS, DAILY_LATENCY_SKETCHES, MESSAGE_FIELDS, LOG_SAMPLE)

# Input feeds: whole log files, shipped lines and metric query requests.
LOG_FILES = Table(
    "log_files",
    {
        "file_id": "bigint",
        "file_path": "string",
        "landed_at": "timestamp_ntz",
        "file_text": "string",
    },
)

LOG_LINES = Table(
    "log_lines",
    {
        "line_id": "bigint",
        "source_file": "string",
        "shipped_at": "timestamp_ntz",
        "line_text": "string",
    },
)

METRIC_REQUESTS = Table(
    "metric_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "metric": "string",
        "service": "string",
        "endpoint": "string",
        "start_date": "date",
        "end_date": "date",
        "log_date": "date",
        "min_requests": "int",
    },
)
