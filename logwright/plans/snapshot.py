"""Snapshot table access and the default reference times used by plans."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from logwright.jobs.daily_run import create_tables
from logwright.session import repartition_small_scan, scratch_folder
from logwright.sources.parquet import BATCH_BYTES, read_parquet, stream_parquet
from logwright.sources.store import Store
from logwright.sources.tables import STAGING, SUMMARIES, Table

TODAY = date(2025, 4, 13)
END_OF_TODAY = datetime(2025, 4, 14)
RUN_TIME = datetime(2025, 4, 14, 6)
PREVIOUS_RUN = datetime(2025, 4, 7)


def path(data_dir: str, table: Table) -> str:
    """Return a table's path. Summary tables come from the previous run and have a ``prior_`` prefix."""
    return f"{data_dir}/{'prior_' if table in SUMMARIES else ''}{table.name}.parquet"


def read(spark: SparkSession, data_dir: str, table: Table = STAGING) -> DataFrame:
    return read_parquet(spark, path(data_dir, table), table)


def read_raw_feed(spark: SparkSession, data_dir: str, feed: Table) -> DataFrame:
    """Read a feed, repartitioning small scans.

    Raw JSON compresses so well that a single Parquet row group can take minutes to parse.
    """
    return repartition_small_scan(read(spark, data_dir, feed))


def stream(spark: SparkSession, data_dir: str, table: Table = STAGING) -> DataFrame:
    return stream_parquet(
        spark, path(data_dir, table), table, maxBytesPerTrigger=str(BATCH_BYTES)
    )


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, scratch_folder(spark, "store"))


def create_seeded_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a store with the given tables seeded from the snapshot, without copying data."""
    store = create_empty_store(spark)
    create_tables(store, existing={table: path(data_dir, table) for table in tables})
    return store
