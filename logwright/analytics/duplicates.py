"""Record deduplication, duplicate file detection and file reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.functions.clock import log_date_in
from logwright.functions.text import digest, fingerprint
from logwright.operators import validation
from logwright.operators.lookup import Lookup
from logwright.session import materialize, materialize_and_measure
from logwright.sources.tables import RECORD_COLUMNS


def flag_duplicate_candidates(logs: DataFrame) -> DataFrame:
    """Add ``is_suspect``, true if another row has the same record hash. Only flagged rows can be duplicates."""
    hashed = logs.withColumn("record_hash", F.xxhash64(*RECORD_COLUMNS))
    duplicate_hashes = hashed.groupBy("record_hash").count().filter(F.col("count") > 1)
    joined = Lookup(duplicate_hashes, "record_hash").join(hashed, spread_by="id")
    return joined.select(*logs.columns, F.col("count").isNotNull().alias("is_suspect"))


def deduplicate_logs(logs: DataFrame) -> DataFrame:
    """Deduplicate on all seven record fields, keeping the row with the smallest id.

    ``copy_count`` is the number of ingested rows it represents, including duplicates removed by earlier runs.
    """
    non_key_columns = [
        name for name in logs.columns if name not in {*RECORD_COLUMNS, "copy_count"}
    ]
    deduplicated = logs.groupBy(*RECORD_COLUMNS).agg(
        *[F.min_by(name, "id").alias(name) for name in non_key_columns],
        F.sum(F.coalesce("copy_count", F.lit(1))).alias("copy_count"),
    )
    return deduplicated.select(*logs.columns)


def redelivered_files(files: DataFrame) -> DataFrame:
    """Return files whose content was already delivered, each paired with the original delivery.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    non_null_files = files.filter(F.col("file_text").isNotNull())
    deliveries = materialize(
        non_null_files.withColumn("digest", digest(F.col("file_text"))).drop(
            "file_text"
        )
    )
    originals = (
        deliveries.groupBy("digest")
        .agg(
            F.min(F.struct("landed_at", "file_id", "file_path")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    duplicates = Lookup(originals, "digest").join(
        deliveries, spread_by="file_id", how="inner"
    )
    return duplicates.filter(F.col("file_id") != F.col("original.file_id")).select(
        "file_id",
        F.col("original.file_id").alias("original_file_id"),
        (F.col("file_path") == F.col("original.file_path")).alias("same_path"),
        (F.col("landed_at") - F.col("original.landed_at"))
        .cast("bigint")
        .alias("delay_seconds"),
    )


def reconcile_files(files: DataFrame, logs: DataFrame) -> DataFrame:
    """Count how many of each delivered file's valid records are already in staging.

    The staging scan is pruned to the dates in the files, and fingerprints are shuffled instead of full records.
    """
    record_hash = fingerprint(*RECORD_COLUMNS)
    entries = validation.parse_files(files.select("file_id", "file_text")).select(
        "file_id",
        "log_date",
        F.when(validation.is_valid(), record_hash).alias("record"),
    )
    entries, metrics = materialize_and_measure(entries, days=F.collect_set("log_date"))
    staged = logs.filter(log_date_in(metrics["days"])).select(
        record_hash.alias("record"), F.lit(True).alias("is_staged")
    )
    matched_records = (
        staged.union(entries.select("record", F.lit(False)))
        .groupBy("record")
        .agg(
            F.bool_or("is_staged").alias("is_staged"),
            F.bool_or(~F.col("is_staged")).alias("is_delivered"),
        )
        .filter("is_staged AND is_delivered")
    )
    reconciled = Lookup(matched_records.drop("is_delivered"), "record").join(
        entries, spread_by="file_id"
    )
    counts = reconciled.groupBy("file_id").agg(
        F.count("record").alias("valid_count"),
        F.count("is_staged").alias("staged_count"),
    )
    return counts.withColumn(
        "missing_count", F.col("valid_count") - F.col("staged_count")
    )
