"""Convert raw documents to token ids in training order: filter, deduplicate (exact and near), mix, encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, including extra ones. Null text is treated as
empty throughout, null ids and sources are treated as regular values, and empty input yields empty output.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.llm import curriculum, plans, quality_classifier, radix_dedup, simhash
from logwright.session import materialize_as_parquet
from logwright.sources.filesystem import FileSystem


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Duplicate rows get the same prediction."""
    model = plans.fit_quality_model(docs, plans.read_table(spark, sf_dir, "labels"))
    return quality_classifier.drop_low_quality(docs, model, plans.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return radix_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return simhash.drop_near_duplicates(
        docs, plans.SHINGLE_WORDS, plans.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled zero to three times according to its source's weight."""
    return curriculum.mix(docs, plans.build_cyclic_schedules(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with a round-trip check. Sort by ``part`` and ``place`` for training order."""
    return plans.encode_documents(docs, F.col("source"), *_file_position_columns(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory.

    If ``work_folder`` is set, outputs are checkpointed to ``<work_folder>/<stage>`` instead, and a rerun on
    the same tables resumes after the last completed stage. This requires atomic directory renames.
    """
    docs = plans.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        run_stage = partial(stage, spark, docs, sf_dir)
        docs = (
            _read_or_compute(spark, f"{work_folder}/{name}", run_stage)
            if work_folder
            else materialize_as_parquet(run_stage())
        )
    return docs


def _read_or_compute(
    spark: SparkSession, folder: str, result: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table in ``folder``, computing it if missing. Output is renamed into place only once complete."""
    fs = FileSystem(spark, folder)
    if not fs.exists(folder):
        temp_folder = f"{folder}-unfinished-{uuid.uuid4().hex}"
        result().write.parquet(temp_folder)
        fs.rename_if_absent(temp_folder, folder)
    return spark.read.parquet(folder)


def _file_position_columns(docs: DataFrame) -> list[Column]:
    """Return each row's part file number (``part``) and row index (``place``), or nulls without file metadata."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        metadata = F.lit(None).cast("struct<file_name: string, row_index: long>")
    part = F.regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast("int")
    return [part.alias("part"), metadata["row_index"].alias("place")]
