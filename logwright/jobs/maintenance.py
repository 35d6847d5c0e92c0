"""Staging maintenance: deduplication, quarantine reprocessing, archival and small-file compaction."""

import json
import logging
from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.analytics import duplicates
from logwright.analytics.rejections import Repair, parse_repaired
from logwright.functions.clock import utc_now, utc_today
from logwright.functions.repairs import repaired
from logwright.functions.rollup import sum_columns
from logwright.jobs.ingest import stage_records
from logwright.jobs.progress import reserve_ids
from logwright.operators.lookup import Lookup
from logwright.operators.validation import FILE_REFUSED, is_valid
from logwright.session import materialize_and_measure
from logwright.sources.store import Store, Transaction
from logwright.sources.tables import (
    ARCHIVE,
    MOVED_LINES,
    ORIGIN_COLUMNS,
    QUARANTINE,
    RECORD_COLUMNS,
    STAGING,
    Table,
)

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 32 << 20


def dedupe_staging(store: Store, days: Collection[date] | None = None) -> int:
    """Deduplicate staging, keeping the first row of each group, and return the number of rows removed.

    Duplicates share a date partition, so passing the ``days`` of a repeated load avoids processing
    the rest of the table. Only rows with matching hashes are compared in full.
    """
    with store.transaction() as transaction:
        reserve_ids(transaction)
        logs = duplicates.flag_duplicate_candidates(transaction.read(STAGING, days))
        candidates, candidate_counts = materialize_and_measure(
            logs.filter("is_suspect"), rows=F.count("*"), lines=F.count("line_id")
        )
        deduped, deduped_counts = materialize_and_measure(
            duplicates.deduplicate_logs(candidates), rows=F.count("*")
        )
        retained = (
            logs.filter(~F.col("is_suspect"))
            .fillna(1, ["copy_count"])
            .unionByName(deduped)
        )
        if days is None:
            transaction.replace(STAGING, retained)
        else:
            transaction.replace_days(STAGING, days, retained)
        if candidate_counts["lines"]:
            transaction.append(MOVED_LINES, _line_ids(candidates, is_repaired=False))
    removed_count = candidate_counts["rows"] - deduped_counts["rows"]
    log.info("removed %d copies from staging", removed_count)
    return removed_count


def reload_quarantine(
    store: Store, repair: Repair = repaired, now: datetime | None = None
) -> int:
    """Move quarantined entries that are valid after ``repair`` to staging and return the number moved.

    Entries that are still invalid, or whose entire file was rejected, remain in quarantine unchanged.
    """
    with store.transaction() as transaction:
        quarantined = transaction.read(QUARANTINE)
        rejected_files = quarantined.filter(F.col("reason") == FILE_REFUSED).select(
            "source_file", F.lit(True).alias("is_refused")
        )
        quarantined = Lookup(rejected_files.distinct(), "source_file").join(
            quarantined, spread_by="entry_no"
        )
        is_recovered = is_valid() & F.col("rejected.is_refused").isNull()
        parsed, metrics = materialize_and_measure(
            parse_repaired(quarantined, repair), won=F.count_if(is_recovered)
        )
        if not metrics["won"]:
            return 0
        recovered = parsed.filter(is_recovered).withColumns(
            {name: F.col("rejected")[name] for name in ORIGIN_COLUMNS}
        )
        transaction.replace(
            QUARANTINE, parsed.filter(~is_recovered).select("rejected.*")
        )
        transaction.append(MOVED_LINES, _line_ids(recovered, is_repaired=True))
        report, _ = stage_records(
            transaction, recovered.drop("rejected"), now or utc_now()
        )
    return report.ingested_count


def get_line_statuses(store: Store) -> DataFrame:
    """Return each shipped line's status: ``loaded`` or ``repaired`` with its fields, or ``quarantined`` with its text."""
    repaired_ids = store.read(MOVED_LINES).filter("is_repaired")
    staged = (
        store.read(STAGING)
        .filter(F.col("line_id").isNotNull())
        .join(repaired_ids.distinct(), "line_id", "left")
    )
    outcome = F.when(F.col("is_repaired"), "repaired").otherwise("loaded")
    quarantined = store.read(QUARANTINE).filter(F.col("line_id").isNotNull())
    quarantined = quarantined.select(
        "line_id",
        F.lit("quarantined").alias("outcome"),
        F.col("raw_text").alias("line_text"),
    )
    staged = staged.select("line_id", outcome.alias("outcome"), *RECORD_COLUMNS)
    return staged.unionByName(quarantined, allowMissingColumns=True)


def archive_old_staging(
    store: Store, retention_days: int = 30, today: date | None = None
) -> int:
    """Move date partitions older than ``retention_days`` to the archive and return the number of rows moved.

    Both tables are updated in one commit, so a failure cannot lose or duplicate rows. Retained
    partitions are neither read nor written.
    """
    cutoff_date = (today or utc_today()) - timedelta(days=retention_days)
    with store.transaction() as transaction:
        expired = transaction.read(STAGING).filter(F.col("log_date") < cutoff_date)
        days = {row.log_date for row in expired.select("log_date").distinct().collect()}
        if not days:
            return 0
        reserve_ids(transaction)
        archived_count = transaction.append(ARCHIVE, expired)
        transaction.drop_days(STAGING, days)
    log.info("archived %d rows of %d days", archived_count, len(days))
    return archived_count


def inventory(store: Store) -> DataFrame:
    """Return the row count and id range per day for staging and the archive."""
    staged = store.read(STAGING).withColumn("stored_in", F.lit("staging"))
    archived = store.read(ARCHIVE).withColumn("stored_in", F.lit("archive"))
    grouped = staged.unionByName(archived).groupBy("log_date", "stored_in")
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def compact(
    store: Store, table: Table = STAGING, small_bytes: int = SMALL_FILE_BYTES
) -> int:
    """Compact small files until each date partition has at most one, and return the number of files replaced.

    An unpartitioned table is treated as a single partition. Loads, streams and readers can run concurrently.
    """
    total_replaced, is_compacted = 0, False
    while not is_compacted:
        with store.transaction() as transaction:
            replaced_count, is_compacted = merge_small_files(
                transaction, table, small_bytes
            )
        total_replaced += replaced_count
    return total_replaced


def merge_small_files(
    transaction: Transaction, table: Table, small_bytes: int
) -> tuple[int, bool]:
    """Rewrite folders containing a file under ``small_bytes``, in date partitions with multiple such files.

    Return the number of files replaced and whether each date was rewritten to a single file. If not,
    another pass may be needed, because merged output can be much smaller than its tiny input files.
    """
    aggregates = [
        F.count_if(F.col("length") < small_bytes).alias("small"),
        F.count("*").alias("files"),
        *sum_columns("length"),
    ]
    folder_stats = (
        transaction.files(table).groupBy("log_date", "folder").agg(*aggregates)
    )
    day_stats = folder_stats.filter(F.col("small") > 0).groupBy("log_date")
    day_stats = day_stats.agg(
        *sum_columns("small", "files", "length"),
        F.collect_list("folder").alias("folders")
    )
    days_to_compact = day_stats.filter(F.col("small") > 1).collect()
    target_file_counts = {
        str(day.log_date or ""): max(
            1, min(day.files - 1, day.length // (4 * small_bytes))
        )
        for day in days_to_compact
    }
    if days_to_compact:
        day_key = F.col("log_date").cast("string") if table.by_day else F.lit("")
        bucket = F.pmod(
            F.xxhash64(*table.columns),
            F.from_json(F.lit(json.dumps(target_file_counts)), "map<string,int>")[
                day_key
            ],
        )
        transaction.rewrite_folders(
            table, [folder for day in days_to_compact for folder in day.folders], bucket
        )
    return sum(day.files for day in days_to_compact), all(
        count == 1 for count in target_file_counts.values()
    )


def _line_ids(df: DataFrame, is_repaired: bool) -> DataFrame:
    return (
        df.select("line_id", F.lit(is_repaired).alias("is_repaired"))
        .dropna()
        .distinct()
    )
