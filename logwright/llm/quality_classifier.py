"""A quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

The model is trained on a bounded sample of the labelled documents. Scoring takes a single pass with no
shuffle, and the model size depends only on the number of features and the rank.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.llm.batches import (
    TokenizedTexts,
    split_bytes,
    map_slices,
    lengths_to_offsets,
    iter_slices,
)
from logwright.llm.documents import bounded_sample, text_or_empty
from logwright.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from logwright.operators.ordering import top_per_group
from logwright.session import add_package_to_worker_path, materialize_as_parquet

MAX_RANK = 64

# Character classes whose count per word is a feature: uppercase, digits, markup, "!" and "?", punctuation, newlines.
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&|<>{}[]=_~^\\",
    b"!?",
    b".,;:",
    b"\n",
)

_WORD_BUCKETS = 1 << 16
_METADATA_BUCKETS = 1 << 12
_STATISTICS_OFFSET = _WORD_BUCKETS + _METADATA_BUCKETS
_NUM_FEATURES = _STATISTICS_OFFSET + len(_CHARACTER_CLASSES) + 5
_ENTRY_DTYPE = np.dtype([("feature", "<i4"), ("value", "<f4")])

# Word features are numerous and sparse, so they are regularized far more strongly than the dense statistics.
_HASHED_PENALTY = 0.02
_STATISTIC_PENALTY = 0.0001


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and the column expressions for its metadata features."""

    machine: FactorisationMachine
    metadata: Sequence[Column] = ()

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that a row's full ``text`` is high quality. Null is scored as an empty string."""
        add_package_to_worker_path(spark)
        bc_model = spark.sparkContext.broadcast(self.machine)

        @F.arrow_udf("double")
        def quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            scores = [
                bc_model.value.probabilities(
                    _extract_features(texts[chunk], metadata[chunk])
                )
                for chunk in iter_slices(texts)
            ]
            return pa.array(np.concatenate([[], *scores]))

        return quality(text_or_empty(), _metadata_features(self.metadata))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_examples: int = 20_000,
    max_entries: int = 10_000_000,
    rank: int = 8,
    steps: int = 1000,
    seed: int = 0,
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``label`` 0 or 1) using at most ``max_examples`` documents, sampled by hash.

    If the sample has more than ``max_entries`` feature entries in total, it is downsampled proportionally.
    ``metadata`` holds categorical expressions on ``docs``, with null as its own category. Null labels and
    ids are ignored, conflicting labels are averaged, and a duplicate id counts as one example. With no
    training examples, the model scores everything 0.5.
    """
    if not 1 <= rank <= MAX_RANK:
        raise ValueError(f"rank must be between 1 and {MAX_RANK}")
    valid_labels = labels.groupBy("doc_id").agg(F.avg("label").alias("label")).dropna()
    valid_labels = materialize_as_parquet(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(valid_labels, max_examples, "doc_id")
    inputs = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        _metadata_features(metadata),
    )

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        feature_rows = _extract_features(batch["text"], batch["metadata"])
        packed = np.rec.fromarrays(
            [feature_rows.features, feature_rows.values], _ENTRY_DTYPE
        ).view(np.uint8)
        entries = split_bytes(packed, feature_rows.offsets * _ENTRY_DTYPE.itemsize)
        return {"doc_id": batch["doc_id"], "label": batch["label"], "entries": entries}

    schema = "doc_id long, label double, entries binary"
    examples = map_slices(
        inputs.join(F.broadcast(sampled_labels), "doc_id"), featurize_batch, schema
    )
    examples = materialize_as_parquet(top_per_group(examples, ["doc_id"], 1, "entries"))
    (total_bytes,), max_bytes = (
        examples.agg(F.sum(F.length("entries"))).first(),
        max_entries * _ENTRY_DTYPE.itemsize,
    )
    examples = examples.filter(
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(total_bytes or 1)) < max_bytes
    )
    feature_rows, targets = _collect_examples(examples.orderBy("doc_id"))
    penalties = np.where(
        np.arange(_NUM_FEATURES) < _STATISTICS_OFFSET,
        _HASHED_PENALTY,
        _STATISTIC_PENALTY,
    )
    return QualityModel(
        fit_factorisation_machine(feature_rows, targets, penalties, rank, steps, seed),
        metadata,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving duplicates and all columns."""
    return docs.filter(model.score(docs.sparkSession) >= threshold)


def _collect_examples(examples: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect the features and labels of a bounded sample to the driver, one partition at a time."""
    labels, lengths, entries = [], [], bytearray()
    for example in examples.toLocalIterator():
        labels.append(example.label)
        lengths.append(len(example.entries) // _ENTRY_DTYPE.itemsize)
        entries += example.entries
    entries = np.frombuffer(entries, _ENTRY_DTYPE)
    return SparseRows(
        lengths_to_offsets(lengths), entries["feature"], entries["value"]
    ), np.array(labels)


def _metadata_features(metadata: Sequence[Column]) -> Column:
    hashes = [
        F.xxhash64(F.lit(i), value.cast("string")) for i, value in enumerate(metadata)
    ]
    features = F.array(
        *[
            _WORD_BUCKETS + F.pmod(hash_col, F.lit(_METADATA_BUCKETS))
            for hash_col in hashes
        ]
    )
    return F.array_distinct(features.cast("array<int>")).alias("metadata")


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Extract word, metadata and statistic features. A word bucket's value is the square root of its relative frequency."""
    words = TokenizedTexts(texts)
    buckets = (words.hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64)
    flat_indices, counts = np.unique(
        words.owners * _WORD_BUCKETS + buckets, return_counts=True
    )
    word_rows, word_features = np.divmod(flat_indices, _WORD_BUCKETS)
    meta_features = metadata.flatten().to_numpy()
    meta_rows = np.repeat(
        np.arange(len(texts)), pc.list_value_length(metadata).to_numpy()
    )
    stats = _compute_statistics(words)
    stat_rows, stat_cols = np.indices(stats.shape).reshape(2, -1)

    rows = np.concatenate([word_rows, meta_rows, stat_rows])
    features = np.concatenate(
        [word_features, meta_features, _STATISTICS_OFFSET + stat_cols]
    ).astype(np.int32)
    values = np.concatenate(
        [
            np.sqrt(counts / words.counts[word_rows]),
            np.ones(len(meta_features)),
            stats.ravel(),
        ]
    )
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        lengths_to_offsets(np.bincount(rows)),
        features[order],
        values[order].astype(np.float32),
    )


def _compute_statistics(words: TokenizedTexts) -> np.ndarray:
    """Compute one row of structural statistics per text, each scaled to roughly [0, 1]."""
    num_texts = len(words.counts)
    per_word = 1 / np.maximum(words.counts, 1)
    histograms = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(words.data, words.text_offsets[1:-1])
        ]
    )
    char_rates = [
        np.tanh(np.sqrt(histograms[:, list(chars)].sum(axis=1) * per_word))
        for chars in _CHARACTER_CLASSES
    ]

    def compute_duplicate_ratio(
        text_indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        keys = np.sort(text_indices << 40 | (hashes >> np.uint64(24)).astype(np.int64))
        return (
            np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=num_texts)
            * per_word
        )

    within_text = words.owners[2:] == words.owners[:-2]
    trigram_hashes = (
        words.hashes[:-2]
        + np.uint64(3) * words.hashes[1:-1]
        + np.uint64(9) * words.hashes[2:]
    )
    return np.column_stack(
        [
            *char_rates,
            np.log1p(words.counts) / 10,
            np.log1p(
                np.bincount(words.owners, words.ends - words.starts, num_texts)
                * per_word
            )
            / 3,
            np.sqrt(per_word),
            compute_duplicate_ratio(words.owners, words.hashes),
            compute_duplicate_ratio(
                words.owners[2:][within_text], trigram_hashes[within_text]
            ),
        ]
    )
