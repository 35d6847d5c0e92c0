"""Derived tables and JSON exports for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.analytics import messages, metrics, traffic
from logwright.jobs.progress import advance_checkpoint
from logwright.sources.store import Store
from logwright.sources.tables import (
    DAILY_ERROR_COUNTS,
    LOG_SAMPLE,
    MESSAGE_FIELDS,
    STAGING,
)

_RESPONSE_SCHEMA = f"data array<struct<{DAILY_ERROR_COUNTS.schema}>>, count bigint"


def export_error_responses(
    error_counts: DataFrame, output_dir: str, one_file_each: bool = False
) -> None:
    """Write one JSON document ``{"data": [...], "count": n}`` per service to a new directory.

    By default, the output is a few large JSON Lines files, ready to be loaded into a cache. For a static
    web server, ``one_file_each`` partitions the output by ``service_sha256=<hex digest of the name>``.
    """
    documents = metrics.build_error_responses(error_counts).withColumnsRenamed(
        {"data_rows": "data", "row_count": "count"}
    )
    if one_file_each:
        with_service_hash = documents.withColumn(
            "service_sha256", F.sha2("service", 256)
        )
        with_service_hash.drop("service").write.partitionBy("service_sha256").json(
            output_dir
        )
    else:
        documents.drop("service").write.json(output_dir)


def read_error_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the exported JSON documents, returning one row per service."""
    documents = spark.read.schema(_RESPONSE_SCHEMA).json(
        input_dir, recursiveFileLookup=True
    )
    return documents.select(
        F.col("data")[0]["service"].alias("service"),
        F.col("data").alias("data_rows"),
        F.col("count").alias("row_count"),
    )


def extract_message_fields(store: Store) -> int:
    """Append ``name=value`` pairs from newly staged messages to ``MESSAGE_FIELDS`` and return the row count."""
    with store.transaction() as transaction:
        new_logs = transaction.read(STAGING).filter(
            advance_checkpoint(transaction, MESSAGE_FIELDS)
        )
        return transaction.append(MESSAGE_FIELDS, messages.message_fields(new_logs))


def sample_logs(store: Store, one_in: int = 10) -> int:
    """Append a sample of newly staged rows to ``LOG_SAMPLE`` and return the number sampled.

    Sampled rows are retained after their source rows are removed from staging.
    """
    with store.transaction() as transaction:
        new_logs = transaction.read(STAGING).filter(
            advance_checkpoint(transaction, LOG_SAMPLE)
        )
        return transaction.append(LOG_SAMPLE, traffic.weighted_sample(new_logs, one_in))
