"""Temporary views over a store's tables, for ad-hoc SQL."""

from pyspark.sql import functions as F

from logwright.sources.store import Store
from logwright.sources.tables import (
    ARCHIVE,
    DERIVED,
    LOADED_FILES,
    QUARANTINE,
    STAGING,
    SUMMARIES,
    Table,
)


def create_views(store: Store, *extra_tables: Table) -> None:
    """Create a temporary view per table, all as of the same commit.

    The staging and archive views also expose the raw field names ``timestamp`` and ``level`` as aliases.
    """
    version = store.latest()
    for table in (
        STAGING,
        ARCHIVE,
        QUARANTINE,
        LOADED_FILES,
        *SUMMARIES,
        *DERIVED,
        *extra_tables,
    ):
        df = store.read_folders(table, version.folders_of(table))
        if table in (STAGING, ARCHIVE):
            df = df.withColumns(
                {"timestamp": F.col("log_time"), "level": F.col("log_level")}
            )
        df.createOrReplaceTempView(table.name)
