"""Streaming ingestion of shipped log lines."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwright.functions.clock import utc_now
from logwright.jobs.ingest import stage_records
from logwright.operators.validation import parse_lines
from logwright.session import materialize_and_measure
from logwright.sources.store import Store, Transaction
from logwright.sources.tables import ARCHIVE, MOVED_LINES, QUARANTINE, STAGING
from logwright.streaming import sink


def ingest_lines(
    lines: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Stage or quarantine each ``line_id`` exactly once, no matter how late it is redelivered.

    A redelivered line is identical to the original, so it has the same date. Each micro-batch is therefore
    deduplicated against only its own date partitions and id range, which avoids unbounded streaming state.
    Jobs that move or merge lines record their ids in ``moved_lines``.
    """
    return sink.start(lines, store, "shipped_lines", _stage_new_lines, every)


def _stage_new_lines(transaction: Transaction, lines: DataFrame) -> None:
    parsed, metrics = materialize_and_measure(
        parse_lines(lines.distinct()),
        days=F.collect_set("log_date"),
        low=F.min("line_id"),
        high=F.max("line_id"),
    )
    days = set(metrics["days"])
    existing_ids = (
        transaction.read(QUARANTINE)
        .select("line_id")
        .union(transaction.read(MOVED_LINES).select("line_id"))
    )
    for table in (STAGING, ARCHIVE):
        existing_ids = existing_ids.union(
            transaction.read(table, days).select("line_id")
        )
    existing_ids = existing_ids.filter(
        F.col("line_id").between(metrics["low"], metrics["high"])
    )
    transaction.create(STAGING, QUARANTINE)
    stage_records(
        transaction, parsed.join(existing_ids, "line_id", "left_anti"), utc_now()
    )
