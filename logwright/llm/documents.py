"""Column expressions for documents, including row keys that handle null or duplicate ids."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.session import materialize_as_parquet

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column, pattern: str = WORD) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def document_struct() -> Column:
    """Pack all columns into a ``document`` struct to avoid name collisions with columns added later."""
    return F.struct("*").alias("document")


def document_key(text: Column | None = None) -> Column:
    """Build a null-safe join ``key`` that distinguishes different texts with the same id.

    The key depends only on the row's contents, so it is deterministic across task retries.
    """
    text_hash = F.xxhash64(text_or_empty() if text is None else text)
    # Make both fields nullable to match materialized keys. Otherwise a join would add a cast and another shuffle.
    return (
        F.struct("doc_id", text_hash)
        .cast("struct<doc_id: long, text_hash: long>")
        .alias("key")
    )


def unique_row_tag() -> Column:
    """Return a numeric ``tag`` for salting that is unique even across duplicate rows.

    The value depends on the partitioning, so materialize the tagged rows before shuffling them.
    """
    return F.monotonically_increasing_id().alias("tag")


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of their identifying ``key_cols``. Scans ``df`` twice.

    Rows are prefiltered by hash, so only about ``2 * max_rows`` reach the task that applies the limit.
    """
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(max(df.count(), 1)))
    return materialize_as_parquet(
        df.filter(bucket < 2 * max_rows).orderBy(bucket, *key_cols).limit(max_rows)
    )


def num_salt_buckets(spark: SparkSession) -> int:
    """Return the number of salt buckets needed to spread a hot key across all shuffle partitions."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
