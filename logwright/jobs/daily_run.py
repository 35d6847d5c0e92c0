"""End-to-end pipeline that ingests a landing folder and refreshes the summary tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column

from logwright.jobs.ingest import LoadReport, ingest_array_files
from logwright.jobs.refresh import RefreshReport, refresh_summaries
from logwright.sources.store import Store
from logwright.sources.tables import LOADED_FILES, QUARANTINE, STAGING, SUMMARIES, Table


@dataclass(frozen=True)
class RunReport:
    load: LoadReport
    refreshes: list[RefreshReport]


def create_tables(store: Store, existing: dict[Table, str] | None = None) -> None:
    """Create any missing tables. ``existing`` maps tables to the Parquet paths of their initial data."""
    with store.transaction() as transaction:
        for table, path in (existing or {}).items():
            transaction.attach(table, path)
        transaction.create(STAGING, QUARANTINE, LOADED_FILES, *SUMMARIES)


def run(
    store: Store, path: str, now: datetime | None = None, identity: Column | None = None
) -> RunReport:
    """Load the new JSON array files under ``path`` and refresh all summaries.

    Handles both the initial load into an empty store and later runs. Safe to rerun after a failure at
    any point: already loaded files are skipped, and summaries are always recomputed from staging.
    See ``ingest_array_files`` for ``identity``.
    """
    create_tables(store)
    return RunReport(
        ingest_array_files(store, path, identity=identity, now=now),
        refresh_summaries(store, now=now),
    )
