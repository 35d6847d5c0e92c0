"""Readers for raw logs in a landing directory.

A path may be a file, a directory or a glob, and files may be compressed. Every row includes the
``file_path`` and ``modified_at`` of its file, which together identify one delivery, and has the raw
text as its last column. Files must be delivered atomically: write them under a name that starts with
a dot or an underscore, then rename them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.sources.filesystem import input_files
from logwright.sources.tables import LOG_LINES

DELIVERY_KEY = ["file_path", "modified_at"]

_RECURSIVE_OPTIONS = {"recursiveFileLookup": "true"}
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:bz2|deflate|gz|lz4|snappy|zst)\z"

_CORRUPT_RECORD_COLUMN = "broken_envelope"
_ENVELOPE_SCHEMA = f"{LOG_LINES.schema}, {_CORRUPT_RECORD_COLUMN} string"
_ENVELOPE_OPTIONS = {
    **_RECURSIVE_OPTIONS,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Sentinel timestamp: Spark does not report modification times for zero-byte files.
_UNKNOWN_SECOND = 0


def list_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """List non-empty files without reading their contents."""
    return _binary_files(spark, path).select(*_delivery_columns())


def modified_since(epoch_seconds: int) -> Column:
    """Build a predicate for this module's readers that lets Spark skip older files without opening them."""
    modified_seconds = F.unix_seconds("modified_at")
    return (modified_seconds >= epoch_seconds) | (modified_seconds == _UNKNOWN_SECOND)


def read_array_files(
    spark: SparkSession, path: str, expected_files: DataFrame | None = None
) -> DataFrame:
    """Read one row per file with its contents in ``file_text``, which is null for missing ``expected_files``.

    A JSON array is not splittable, so each file is parsed by one task and must fit in its memory. Feeds
    with very large files should deliver one record per line instead.
    """
    files = _binary_files(spark, path)
    listed_files = input_files(files)
    # Only the text source decompresses, but it takes three times as long to open a file.
    if not listed_files.filter(
        F.col("uri").rlike(_COMPRESSED_SUFFIX_PATTERN)
    ).isEmpty():
        source = spark.read.options(**_RECURSIVE_OPTIONS).text(path, wholetext=True)
        text = F.col("value")
    else:
        source = files
        text = F.col("content").cast("string")
    contents = source.select(
        *_delivery_columns(), F.make_valid_utf8(text).alias("file_text")
    )
    return contents.unionByName(
        _files_without_content(files, listed_files, expected_files)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read line-delimited JSON files as one row per line. Large files are split across tasks."""
    lines = spark.read.options(**_RECURSIVE_OPTIONS).text(path)
    source_file = _normalize_uri("_metadata.file_path").alias("source_file")
    return lines.select(
        *_delivery_columns(), source_file, F.make_valid_utf8("value").alias("line_text")
    )


def read_shipped_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read log shipper output as one row per log line.

    The shipper writes line-delimited JSON, wrapping each log line in an envelope with the keys
    ``line_id``, ``source_file``, ``shipped_at`` and ``line_text``.
    """
    envelopes = (
        spark.read.schema(_ENVELOPE_SCHEMA).options(**_ENVELOPE_OPTIONS).json(path)
    )
    return envelopes.select(*_delivery_columns(), *_envelope_columns())


def stream_shipped_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Streaming version of ``read_shipped_lines``. Accepts file source options like ``maxBytesPerTrigger``."""
    reader = spark.readStream.schema(_ENVELOPE_SCHEMA).options(
        **_ENVELOPE_OPTIONS, **options
    )
    return reader.json(path).select(*_envelope_columns())


def _envelope_columns() -> list[Column | str]:
    # Use a malformed envelope's raw text as the log line so that it gets quarantined.
    line_id = F.when(F.col(_CORRUPT_RECORD_COLUMN).isNull(), F.col("line_id")).alias(
        "line_id"
    )
    return [
        line_id,
        "source_file",
        "shipped_at",
        F.coalesce(_CORRUPT_RECORD_COLUMN, "line_text").alias("line_text"),
    ]


def _delivery_columns() -> list[Column]:
    return [
        _normalize_uri("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    ]


def _binary_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").options(**_RECURSIVE_OPTIONS).load(path)


def _files_without_content(
    files: DataFrame, listed_files: DataFrame, expected_files: DataFrame | None
) -> DataFrame:
    """Return placeholder rows for zero-byte files and missing expected files.

    Spark lists zero-byte files but never scans them, which would hide a failed delivery.
    """
    file_refs = listed_files.select(
        _normalize_uri("uri").alias("file_path"), F.lit(True).alias("is_listed")
    )
    file_refs = file_refs.unionByName(
        files.select(*_delivery_columns()), allowMissingColumns=True
    )
    if expected_files is not None:
        file_refs = file_refs.unionByName(
            expected_files.select("file_path"), allowMissingColumns=True
        )
    file_stats = file_refs.groupBy("file_path").agg(
        F.count("modified_at").alias("scans"),
        F.when(F.bool_or("is_listed"), "").alias("file_text"),
    )
    unknown_time = F.timestamp_seconds(F.lit(_UNKNOWN_SECOND)).alias("modified_at")
    return file_stats.filter(F.col("scans") == 0).select(
        "file_path", unknown_time, "file_text"
    )


def _normalize_uri(column: str) -> Column:
    """Normalize ``file:///a`` to ``file:/a``, since Spark uses both forms for URIs without a host."""
    return F.replace(F.col(column), F.lit(":///"), F.lit(":/"))
