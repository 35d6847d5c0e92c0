"""Readers for plain Parquet tables outside a store, such as database exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.sources.tables import Table

# Cap the input size per micro-batch so that a failure does not reprocess the entire backlog.
BATCH_BYTES = 16 << 30


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a file or directory with the schema of ``table``. Missing columns are null."""
    return _with_log_date(spark.read.schema(table.schema).parquet(path), table)


def stream_parquet(
    spark: SparkSession, path: str, table: Table, **options: str
) -> DataFrame:
    """Stream a file or directory with the schema of ``table`` and file source options like ``maxBytesPerTrigger``."""
    # The streaming file source rejects a single file path, but accepts a glob that matches it.
    parent, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(table.schema).options(**options)
    return _with_log_date(reader.parquet(f"{parent or '.'}/{{{name}}}"), table)


def _with_log_date(df: DataFrame, table: Table) -> DataFrame:
    if table.by_day and "log_time" in table.columns:
        return df.withColumn("log_date", F.to_date("log_time"))
    return df
