"""Ingest raw logs from a landing folder into staging.

A load reads, parses and writes its input once. Valid records, rejected records and source file
metadata are committed atomically, so a failed load leaves no partial results and the next run
picks up exactly the files that have not been loaded.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from logwright.functions.clock import utc_now, timestamp_ntz_lit
from logwright.jobs.progress import last_id, set_last_id
from logwright.operators import validation
from logwright.operators.lookup import Lookup
from logwright.operators.ordering import with_unique_ids
from logwright.session import materialize
from logwright.sources import landing
from logwright.sources.landing import DELIVERY_KEY
from logwright.sources.store import Store, Transaction, rebalance_by_day
from logwright.sources.tables import LOADED_FILES, QUARANTINE, STAGING

log = logging.getLogger(__name__)


class NothingLoadedError(RuntimeError):
    """Raised when a load finds no valid records in any new file."""


@dataclass(frozen=True)
class LoadReport:
    """Counts for a single load. Every entry in a readable file is either ingested or rejected."""

    ingested_count: int = 0
    rejected_entries: dict[str, int] = field(default_factory=dict)
    rejected_files: dict[str, int] = field(default_factory=dict)

    @property
    def rejected_count(self) -> int:
        return sum(self.rejected_entries.values())

    def require_rows(self) -> None:
        """Raise if no rows were ingested, for callers that expect input on every run."""
        if not self.ingested_count:
            raise NothingLoadedError(f"nothing was loaded: {self}")


def ingest_array_files(
    store: Store,
    path: str,
    *,
    whole_files: bool = False,
    announced: DataFrame | None = None,
    identity: Column | None = None,
    reload: bool = False,
    now: datetime | None = None,
) -> LoadReport:
    """Load files that each contain one JSON array of records.

    Invalid entries are quarantined individually. With ``whole_files``, an entry that violates the table's
    constraints causes its entire file to be quarantined. Unreadable files are quarantined once, as are
    missing files listed in the ``announced`` manifest (by full URI in ``file_path``).

    Previously loaded files are skipped unless ``reload`` is set. Files are identified by path and
    modification time. To deduplicate redeliveries, pass ``identity``: an expression on ``file_path``,
    such as the path itself or a number in it. Only one readable file per identity is then loaded.
    """

    def parse(files: DataFrame) -> DataFrame:
        files = files.withColumn("source_file", F.col("file_path"))
        return validation.parse_files(files, all_or_nothing=whole_files)

    return _load(
        store,
        path,
        landing.read_array_files(store.spark, path, announced),
        parse,
        identity,
        reload,
        now,
    )


def ingest_line_files(
    store: Store,
    path: str,
    *,
    shipped: bool = False,
    identity: Column | None = None,
    reload: bool = False,
    now: datetime | None = None,
) -> LoadReport:
    """Load JSON Lines files. Each line is a record or, if ``shipped`` is set, a log shipper envelope."""
    read = landing.read_shipped_lines if shipped else landing.read_lines
    return _load(
        store,
        path,
        read(store.spark, path),
        validation.parse_lines,
        identity,
        reload,
        now,
    )


def report_deliveries(
    spark: SparkSession, path: str, announced: DataFrame | None = None
) -> DataFrame:
    """Dry-run a load with per-record validation and report each array file's status and record counts.

    ``announced`` is a manifest of expected files, identified by full URI in ``file_path``.
    Its other columns are passed through, and files that do not exist are reported as missing.
    ``exit_code`` is 1 for a file that would add no rows.
    """
    report = _count_records_per_file(
        validation.parse_files(landing.read_array_files(spark, path, announced))
    ).drop("modified_at")
    if announced is not None:
        report = announced.join(report, "file_path", "right")
    return report.withColumn("exit_code", (F.col("ingested_count") == 0).cast("int"))


def stage_records(
    transaction: Transaction, parsed: DataFrame, now: datetime
) -> tuple[LoadReport, DataFrame]:
    """Append parsed rows to staging or quarantine. Return a report and the rows read back from storage."""
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in STAGING.columns.items()
        if name not in parsed.columns
    }
    # Assign ids after the last shuffle so that a retried task cannot duplicate another task's ids.
    df = rebalance_by_day(parsed).withColumns(
        missing_columns | {"ingestion_time": timestamp_ntz_lit(now)}
    )
    df = with_unique_ids(df, "id", first=last_id(transaction) + 1)

    reason = F.col("reason")
    rejection_reason = validation.rejection_reason()
    file_status = F.col("file_status")
    observation = Observation()
    df = df.observe(
        observation,
        F.max("id").alias("last_id"),
        F.count_if(validation.is_valid()).alias("ingested"),
        F.array(
            *[F.count_if(rejection_reason == name) for name in validation.REASONS]
        ).alias("entries"),
        F.array(
            *[F.count_if(file_status == name) for name in validation.FILE_ERRORS]
        ).alias("files"),
    )
    written = transaction.append_split(
        df, {STAGING: validation.is_valid(), QUARANTINE: reason.isNotNull()}
    )

    metrics = observation.get
    if metrics["ingested"]:
        set_last_id(transaction, metrics["last_id"])
    report = LoadReport(
        metrics["ingested"],
        {
            name: count
            for name, count in zip(validation.REASONS, metrics["entries"])
            if count
        },
        {
            name: count
            for name, count in zip(validation.FILE_ERRORS, metrics["files"])
            if count
        },
    )
    log.info(
        "ingested %d entries and rejected %d: %s",
        report.ingested_count,
        report.rejected_count,
        report,
    )
    return report, written


def _load(
    store: Store,
    path: str,
    raw: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    identity: Column | None,
    reload: bool,
    now: datetime | None,
) -> LoadReport:
    now = now or utc_now()
    with store.transaction() as transaction:
        transaction.create(STAGING, QUARANTINE, LOADED_FILES)
        new_rows = (
            raw if reload else _exclude_loaded_files(transaction, path, raw, identity)
        )
        if new_rows is None:
            log.info("no new files in %s", path)
            return LoadReport()
        report, written = stage_records(transaction, parse(new_rows), now)
        transaction.append(
            LOADED_FILES,
            _count_records_per_file(written).withColumn(
                "ingestion_time", timestamp_ntz_lit(now)
            ),
        )
    return report


def _exclude_loaded_files(
    transaction: Transaction, path: str, raw: DataFrame, identity: Column | None
) -> DataFrame | None:
    """Return the rows of files not yet loaded, if any. Files older than the oldest new file are pruned."""
    if identity is None and not transaction.folder_count(LOADED_FILES):
        return raw
    loaded_files = transaction.read(LOADED_FILES)
    landing_files = landing.list_deliveries(raw.sparkSession, path)
    excluded = loaded_files.select(*DELIVERY_KEY)
    if identity is not None:
        excluded = excluded.union(
            materialize(
                _find_redeliveries(
                    landing_files.join(excluded, DELIVERY_KEY, "left_anti"),
                    loaded_files,
                    identity,
                )
            )
        )
    min_mtime = (
        landing_files.join(excluded, DELIVERY_KEY, "left_anti")
        .agg(F.min(F.unix_seconds("modified_at")))
        .first()[0]
    )
    if min_mtime is None:
        return None
    mtime_filter = landing.modified_since(min_mtime)
    excluded_lookup = Lookup(excluded.filter(mtime_filter).distinct(), *DELIVERY_KEY)
    return excluded_lookup.join(
        raw.filter(mtime_filter), spread_by=raw.columns[-1], how="left_anti"
    )


def _find_redeliveries(
    new_files: DataFrame, loaded_files: DataFrame, identity: Column
) -> DataFrame:
    """Return the new files that share an identity with a previously read file or a more recent new file."""
    read_files = loaded_files.filter(F.col("file_status") == validation.READ).select(
        *DELIVERY_KEY, F.lit(False).alias("is_new")
    )
    files = read_files.unionByName(
        new_files.withColumn("is_new", F.lit(True))
    ).withColumn("identity", identity)
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(
            "is_new", F.desc("modified_at"), "file_path"
        )
    )
    ranked = files.filter(F.col("identity").isNotNull()).withColumn("place", row_number)
    return ranked.filter(F.col("is_new") & (F.col("place") > 1)).select(*DELIVERY_KEY)


def _count_records_per_file(parsed: DataFrame) -> DataFrame:
    ingested = F.count("log_date")
    skipped = F.count(validation.rejection_reason())
    return parsed.groupBy(*DELIVERY_KEY, "file_status").agg(
        (ingested + skipped).alias("found_count"),
        ingested.alias("ingested_count"),
        skipped.alias("skipped_count"),
    )
