"""Prebuilt pipelines that run the corpus operators on a folder of ``documents``, ``labels`` and ``pages`` tables.

See each operator's docstring for how it handles nulls, duplicate rows and empty tables.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.llm import (
    curriculum,
    licenses,
    quality_classifier,
    quality_rules,
    radix_dedup,
    simhash,
    suffix_dedup,
    url_filter,
)
from logwright.llm.documents import lower_ascii, unique_row_tag, text_or_empty
from logwright.llm.piece_codec import SentencePiece
from logwright.llm.resharding import Shards
from logwright.operators.ordering import number_rows
from logwright.session import scratch_folder, materialize_as_parquet

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document mentions or quotes, with the positions of the mentions."""
    return licenses.license_report(read_table(spark, folder, "documents"))


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled word count and first training step under ``build_cyclic_schedules``."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = curriculum.measure_documents(docs, F.struct("doc_id", unique_row_tag()))
    positions = materialize_as_parquet(
        curriculum.assign_positions(doc_sizes, build_cyclic_schedules(docs))
    )
    steps = number_rows(
        curriculum.sort_by_training_order(positions), "position", "source"
    )
    usage = steps.groupBy("document").agg(
        F.sum("size").alias("taken"), F.min("row_no").alias("first_step")
    )
    report = positions.join(usage, "document", "left").fillna(0, ["taken"])
    return report.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "first_step",
    )


def build_cyclic_schedules(docs: DataFrame) -> DataFrame:
    """Build schedules whose mean weights cycle through 1, 2, 3 over the sources, sorted by name with nulls last.

    Each weight starts halfway between its mean and a uniform mix, and ends equally far on the other side of its mean.
    """
    sources = number_rows(
        docs.select("source").distinct(), F.col("source").asc_nulls_last()
    )
    weight = (F.col("row_no") - 1) % 3 + 1
    delta = (weight - 2) / 2
    return sources.select(
        "source", F.array(weight - delta, weight + delta).alias("schedule")
    )


def min_cost_reshard(
    spark: SparkSession, folder: str, shards: int = 24, output: str | None = None
) -> DataFrame:
    """Reshard ``documents`` into shards of equal byte size and return each document's new location.

    Rewritten files go to ``output``, which defaults to a new folder under the session's shared scratch folder.
    """
    old_shards = Shards.from_files(spark, f"{folder}/documents.parquet")
    new_shards = old_shards.reshard(
        [1] * shards, output or scratch_folder(spark, "shards")
    )
    return new_shards.read().select(
        "document.doc_id",
        "size",
        F.coalesce(F.crc32(F.col("document.text").cast("binary")), F.lit(0)).alias(
            "text_crc32"
        ),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sentencepiece_ids(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, whether they match SentencePiece, and whether they round-trip to the text."""
    return encode_documents(
        read_table(spark, folder, "documents"), model_path=model_path
    )


def encode_documents(
    docs: DataFrame, *extra_cols: Column, model_path: str | None = None
) -> DataFrame:
    """Tokenize ``docs``, returning one row per input row. The model defaults to ``PIECE_MODEL`` in ``$TOKENIZER_DIR``."""
    model = SentencePiece(
        docs.sparkSession,
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL),
    )
    encoded = docs.select(
        F.struct("doc_id", *extra_cols).alias("carried"),
        model.encode(F.col("text")).alias("encoded"),
    )
    return encoded.select(
        "carried.*", F.size("encoded.ids").cast("long").alias("n_tokens"), "encoded.*"
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's checksum and the id retained among its exact duplicates, ignoring ASCII case."""
    checksum = F.sha2(lower_ascii(text_or_empty()), 256).alias("text_sha256")
    return radix_dedup.find_exact_duplicates(
        read_table(spark, folder, "documents"), checksum
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans of 50 or more words that also appear in an earlier document."""
    deduplicated = suffix_dedup.remove_repeated_spans(
        read_table(spark, folder, "documents")
    )
    return deduplicated.withColumn("has_repeats", F.col("repeated_words") > 0)


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document statistics and flag texts that are short, repetitive or outliers for their language and source."""
    results = quality_rules.judge_quality(read_table(spark, folder, "documents"))
    return results.drop("lang", "source", "n_lines", "n_capitals")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a tree model trained on the pages that match a rule."""
    rule_results = url_filter.apply_rules(
        read_table(spark, folder, "pages"),
        url_filter.create_rule_table(spark, URL_RULES),
    )
    return url_filter.train_url_model(rule_results).judge(rule_results).drop("url")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    score = fit_quality_model(docs, read_table(spark, folder, "labels")).score(spark)
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame
) -> quality_classifier.QualityModel:
    """Train a model to predict ``labels.quality`` on an 80% split of the document ids.

    The metadata features are the text's size bucket and whether it is pure ASCII. Language and source
    are excluded so that a document is not scored by its origin.
    """
    num_bytes = F.octet_length(text_or_empty())
    metadata = [F.floor(F.log2(num_bytes + 1)), num_bytes == F.length(text_or_empty())]
    train_labels = labels.filter(~_is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return quality_classifier.train_quality_model(docs, train_labels, metadata)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id among its near-duplicates."""
    results = simhash.find_near_copies(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return results.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
