"""Exact deduplication by most-significant-digit radix partitioning.

Documents are first bucketed by byte length. Each level splits every open bucket on the next bytes of its
texts (the radix digit). A bucket is closed once it has a single row or its texts are exhausted, so
duplicates are confirmed byte for byte without relying on a hash.

The first level shuffles only the first digit of each text. Full texts are then fetched by row address for
the remaining duplicate candidates only, and later levels drop the bytes already compared. The digit
width grows at each level, so long texts need few levels.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.llm.addresses import AddressedRows, filter_by_address
from logwright.llm.documents import lower_ascii, num_salt_buckets, text_or_empty
from logwright.session import materialize_as_parquet

_DIGIT_GROWTH = 32
_MAX_DIGIT_WIDTH = 1 << 20


def find_exact_duplicates(
    docs: DataFrame, *extra_cols: Column, fold_case: bool = True, first_digit: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``extra_cols`` for each row of ``docs``.

    Texts are compared byte for byte, ignoring ASCII case if ``fold_case`` is set. Null text is treated as
    an empty string. The largest id in each duplicate group is kept; a null id is kept only if there is no
    other. Duplicate rows count towards ``group_size`` and get the same result. Empty input returns no rows.
    """
    resolved = _radix_partition(
        AddressedRows(docs), extra_cols, fold_case, first_digit
    ).withColumn("keep_id", F.col("keeper.doc_id"))
    passthrough_cols = [
        F.col("carried")[name].alias(name)
        for name in resolved.schema["carried"].dataType.names[1:]
    ]
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return resolved.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), *passthrough_cols
    )


def drop_exact_duplicates(
    docs: DataFrame, fold_case: bool = True, first_digit: int = 128
) -> DataFrame:
    """Return one row per distinct text, with all columns: the last stored row that ``find_exact_duplicates`` keeps."""
    source = AddressedRows(docs)
    resolved = _radix_partition(source, (), fold_case, first_digit)
    return source.only(resolved.select("keeper.address"))


def _radix_partition(
    source: AddressedRows, extra_cols: tuple[Column, ...], fold_case: bool, width: int
) -> DataFrame:
    """Assign each row to its final bucket, adding ``group_size`` and the retained row's id and address (``keeper``)."""
    if width < 1:
        raise ValueError("first_digit must be at least one byte")
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    text = text_or_empty().cast("binary")
    full_texts = source.docs.select(
        doc_id,
        source.address,
        F.struct(doc_id, *extra_cols).alias("carried"),
        F.length(text).cast("long").alias("bucket"),
        text.alias("unread"),
    )
    # One extra byte is enough to tell whether a text continues past the digit.
    prefixes = materialize_as_parquet(
        full_texts.withColumn("unread", F.substring("unread", 1, width + 1))
    )
    levels = [materialize_as_parquet(_split(prefixes, width, fold_case))]
    while not (
        candidates := levels[-1].filter("is_open").select(*full_texts.columns)
    ).isEmpty():
        if len(levels) == 1:
            # Full texts restart at the first byte. The split stays consistent: the wider digit begins with the first.
            candidates = materialize_as_parquet(
                filter_by_address(full_texts, candidates)
            )
        width = min(width * _DIGIT_GROWTH, _MAX_DIGIT_WIDTH)
        levels.append(materialize_as_parquet(_split(candidates, width, fold_case)))
    return reduce(DataFrame.unionByName, levels).filter(~F.col("is_open"))


def _split(candidates: DataFrame, width: int, fold_case: bool) -> DataFrame:
    """Assign each row to a child bucket based on its next ``width`` bytes."""
    # Latin-1 has one character per byte, so a digit can safely end in the middle of a UTF-8 sequence.
    digit = F.decode(F.substring("unread", 1, width), "ISO-8859-1")
    candidates = candidates.withColumns(
        {
            "digit": lower_ascii(digit) if fold_case else digit,
            "salt": F.pmod(
                F.xxhash64("address"), F.lit(num_salt_buckets(candidates.sparkSession))
            ),
            "unread": F.substr("unread", F.lit(width + 1)),
        }
    )
    joined = candidates.join(
        _find_shared_child_buckets(candidates).hint("merge"),
        ["bucket", "digit", "salt"],
        "left",
    )
    is_open = F.col("child").isNotNull() & (F.length("unread") > 0)
    return joined.select(
        "doc_id",
        "address",
        "carried",
        F.col("child").alias("bucket"),
        F.when(is_open, F.col("unread")).alias("unread"),
        is_open.alias("is_open"),
        F.coalesce("keeper", F.struct("doc_id", "address")).alias("keeper"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _find_shared_child_buckets(candidates: DataFrame) -> DataFrame:
    """Return the child buckets with more than one row, replicated once per salt value among their rows.

    Salting avoids skew: only the counts of a hot bucket reach a single task, not its rows. Child ids are
    assigned after the last shuffle and materialized, so task retries cannot change them.
    """
    children = candidates.groupBy("bucket", "digit").agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("doc_id", "address")).alias("keeper"),
        F.collect_set("salt").alias("salts"),
    )
    with_ids = materialize_as_parquet(
        children.filter(F.col("group_size") > 1).withColumn(
            "child", F.monotonically_increasing_id()
        )
    )
    return with_ids.withColumn("salt", F.explode("salts")).drop("salts")
