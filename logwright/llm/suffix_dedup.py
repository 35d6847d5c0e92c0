"""Exact substring deduplication using a sparse suffix array.

A window is a sequence of ``min_words`` words. Its anchor is its minimiser: the position of its word
n-gram with the smallest hash. Identical windows have their anchors at the same word, and adjacent windows
usually share an anchor, so only a small fraction of all suffixes is needed:

1. Anchors whose hash is unique in the corpus are dropped, since their windows cannot be duplicates.
2. The suffixes at the remaining anchors are range-partitioned and sorted, each truncated to the end of its
   windows and stored with its left context. A passage shared by many documents can span multiple tasks.
3. Adjacent suffixes are compared to extend matches to the right, and the matching runs are then extended
   to the left. A window is a duplicate wherever the two match lengths add up to the window size.
4. Each task processes the sorted suffixes in blocks. A run that touches a block boundary may continue in
   another block, so each block's first occurrences of those windows are matched again by 128-bit digest.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwright.llm.batches import (
    TokenizedTexts,
    split_bytes,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from logwright.llm.documents import document_key, text_or_empty
from logwright.operators.ordering import top_per_group

_KEY_SCHEMA = "doc_id long, text_hash long"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 10
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``min_words`` words that has an earlier occurrence.

    Occurrences are ordered by document id (nulls last), then by position within the document.
    Words are split on ASCII whitespace and compared exactly. ``anchor_words`` only affects performance.

    Return one row per document: ``doc_id``, ``n_words``, ``repeated_words`` (words in any duplicated
    sequence, including its first occurrence), ``removed_words``, the removed ``spans`` (zero-based word
    positions, end exclusive) and the remaining ``text``. Null text is treated as empty. Rows with the same
    id and text count as one document. Empty input returns no rows.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    find_anchors = partial(_Anchors, min_words=min_words, anchor_words=anchor_words)
    keyed_docs = docs.select(document_key(), text_or_empty().alias("text"))
    # Both joins below reuse this shuffle of the texts.
    distinct_docs = top_per_group(keyed_docs, ["key"], 1, F.lit(0)).drop("row_no")

    with_unique_anchors = distinct_docs.join(
        _find_unique_anchors(keyed_docs, find_anchors).hint("merge"), "key", "left"
    )
    schema = (
        f"{_KEY_SCHEMA}, suffix binary, before binary, place int, echoes array<int>"
    )
    suffixes = map_slices(
        with_unique_anchors.select("key.*", "text", "lonely"),
        partial(_extract_suffixes, find_anchors),
        schema,
    )
    repeated_spans = _find_repeated_spans(suffixes, min_words)

    with_spans = distinct_docs.join(repeated_spans.hint("merge"), "key", "left").select(
        "key.doc_id", "text", "spans"
    )
    schema = f"doc_id long, n_words long, repeated_words long, removed_words long, spans {_SPANS_TYPE}, text binary"
    return map_slices(with_spans, _remove_spans, schema).withColumn(
        "text", F.col("text").cast("string")
    )


class _Anchors:
    """The anchors of a batch of texts, stored as indices into their flattened ``words``.

    The windows of anchor ``a`` cover the words from ``first[a]`` to ``end[a]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, min_words: int, anchor_words: int):
        self.words = words = TokenizedTexts(texts)
        ngram_hashes = words.hashes.copy()
        for shift in range(1, anchor_words):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes[:-shift] += words.hashes[shift:]
        # Pack the index into the low bits so each window's minimum also gives its position. Ties pick the leftmost.
        minimisers = ngram_hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        target_width = min_words - anchor_words + 1
        while width < target_width:
            step = min(width, target_width - width)
            minimisers = np.minimum(minimisers[:-step], minimisers[step:])
            width = width + step

        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - min_words + 1, 0)
        )
        window_anchors = (minimisers[window_starts] & _LOW_32_BITS_MASK).astype(
            np.int64
        )
        boundaries = np.flatnonzero(np.diff(window_anchors, prepend=-1, append=-1))
        self.at = window_anchors[boundaries[:-1]]
        self.first = window_starts[boundaries[:-1]]
        self.end = window_starts[boundaries[1:] - 1] + min_words
        self.hashes = ngram_hashes[self.at]
        self.owners = np.searchsorted(words.offsets, self.at, "right") - 1
        self.places = self.at - words.offsets[self.owners]


def _find_unique_anchors(keyed_docs: DataFrame, find_anchors: partial) -> DataFrame:
    """Return, for each ``key``, the positions of the anchors whose hash is unique in the corpus."""

    def count_anchors(batch: pa.RecordBatch) -> dict:
        anchors = find_anchors(batch["text"])
        hashes, first_indices, counts = np.unique(
            anchors.hashes.view(np.int64), return_index=True, return_counts=True
        )
        return _take_keys(batch, anchors.owners[first_indices]) | {
            "place": anchors.places[first_indices],
            "hash": hashes,
            "uses": counts,
        }

    anchor_counts = map_slices(
        keyed_docs.select("key.*", "text"),
        count_anchors,
        f"{_KEY_SCHEMA}, place int, hash long, uses long",
    )
    first_values = [
        F.first(name).alias(name) for name in ("doc_id", "text_hash", "place")
    ]
    unique_anchors = (
        anchor_counts.groupBy("hash")
        .agg(F.sum("uses").alias("uses"), *first_values)
        .filter(F.col("uses") == 1)
    )
    return unique_anchors.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        F.collect_list("place").alias("lonely")
    )


def _extract_suffixes(find_anchors: partial, batch: pa.RecordBatch) -> dict:
    """Extract the ``suffix`` and left context (``before``) at each non-unique anchor.

    A periodic text has an anchor in every period. Anchors with exactly the same context as an earlier one
    in the same text are therefore recorded only as positions in that anchor's ``echoes``.
    """
    anchors = find_anchors(batch["text"])
    words = anchors.words
    unique_anchors = (
        words.offsets[pc.list_parent_indices(batch["lonely"]).to_numpy()]
        + batch["lonely"].flatten().to_numpy()
    )
    non_unique = np.flatnonzero(~np.isin(anchors.at, unique_anchors))
    suffix_starts = anchors.at[non_unique]
    doc_indices = anchors.owners[non_unique].tolist()
    positions = anchors.places[non_unique].tolist()
    contexts = zip(
        doc_indices,
        words.phrases(suffix_starts, anchors.end[non_unique]),
        words.phrases(anchors.first[non_unique], suffix_starts),
    )
    positions_by_context: dict[tuple[int, bytes, bytes], list[int]] = {}
    for context, position in zip(contexts, positions):
        positions_by_context.setdefault(context, []).append(position)
    return _take_keys(
        batch,
        np.array([doc_index for doc_index, _, _ in positions_by_context], np.int64),
    ) | {
        "suffix": [suffix + b" " for _, suffix, _ in positions_by_context],
        "before": [left_context for _, _, left_context in positions_by_context],
        "place": [occurrences[0] for occurrences in positions_by_context.values()],
        "echoes": [occurrences[1:] for occurrences in positions_by_context.values()],
    }


def _find_repeated_spans(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Return the duplicated ``spans`` for each ``key``, flagging those with an earlier occurrence as ``later``."""
    suffix_array = suffixes.orderBy("suffix", "before", "doc_id", "text_hash", "place")
    context = F.concat("before", F.lit(b" "), "suffix").alias("context")
    contexts = suffix_array.select(
        "doc_id",
        "text_hash",
        "place",
        "echoes",
        context,
        F.length("before").alias("lead"),
    )
    schema = f"{_KEY_SCHEMA}, start int, end int, later boolean, twinned boolean, digest binary"
    spans = map_slices(
        contexts,
        partial(_compare_adjacent_suffixes, min_words),
        schema,
        sized_by="context",
    )

    # A digest occurs at most once per block. Resolved spans have none, so partition them by document to avoid skew.
    is_resolved = F.col("digest").isNull()
    digest_window = Window.partitionBy(
        "digest", F.when(is_resolved, F.xxhash64("doc_id", "text_hash"))
    )
    digest_window = digest_window.orderBy(
        F.col("doc_id").asc_nulls_last(), "text_hash", "start"
    )
    has_earlier = F.when(is_resolved, F.col("later")).otherwise(
        F.lag("start").over(digest_window).isNotNull()
    )
    has_duplicate = F.col("twinned") | F.lead("start").over(digest_window).isNotNull()
    spans = spans.withColumns({"later": has_earlier, "twinned": has_duplicate}).filter(
        F.col("later") | F.col("twinned")
    )
    by_document = spans.groupBy(F.struct("doc_id", "text_hash").alias("key"))
    return by_document.agg(
        F.collect_list(F.struct("start", "end", "later")).alias("spans")
    )


def _compare_adjacent_suffixes(min_words: int, block: pa.RecordBatch) -> dict:
    """Return the duplicated spans in a block of sorted suffixes, plus unresolved windows with their ``digest``."""
    words = TokenizedTexts(block["context"])
    suffix_starts = np.searchsorted(
        words.starts, words.text_offsets[:-1] + block["lead"].to_numpy()
    )
    left_lengths = suffix_starts - words.offsets[:-1]
    right_lengths = words.offsets[1:] - suffix_starts
    positions = block["place"].to_numpy()
    corpus_order = pc.sort_indices(
        block, [(name, "ascending") for name in ("doc_id", "text_hash", "place")]
    ).to_numpy()
    rows, anchor_offsets, has_earlier, has_duplicate, is_unresolved = _match_windows(
        words, suffix_starts, corpus_order.astype(np.int64), min_words
    )

    is_resolved = has_duplicate & ~is_unresolved
    repeat_rows = pc.list_parent_indices(block["echoes"]).to_numpy()
    repeat_positions = block["echoes"].flatten().to_numpy()
    rows_with_repeats = np.unique(repeat_rows)
    window_starts = positions[rows] - anchor_offsets
    groups, starts, ends = _merge_spans(
        np.concatenate(
            [
                2 * rows[is_resolved] + has_earlier[is_resolved],
                2 * repeat_rows + 1,
                2 * rows_with_repeats,
            ]
        ),
        np.concatenate(
            [
                window_starts[is_resolved],
                repeat_positions - left_lengths[repeat_rows],
                (positions - left_lengths)[rows_with_repeats],
            ]
        ),
        np.concatenate(
            [
                window_starts[is_resolved] + min_words,
                repeat_positions + right_lengths[repeat_rows],
                (positions + right_lengths)[rows_with_repeats],
            ]
        ),
    )
    unresolved_starts = (suffix_starts[rows] - anchor_offsets)[is_unresolved]
    return _take_keys(block, np.concatenate([groups // 2, rows[is_unresolved]])) | {
        "start": np.concatenate([starts, window_starts[is_unresolved]]),
        "end": np.concatenate([ends, window_starts[is_unresolved] + min_words]),
        "later": np.concatenate([groups % 2 == 1, has_earlier[is_unresolved]]),
        "twinned": np.concatenate(
            [np.ones(len(groups), bool), has_duplicate[is_unresolved]]
        ),
        "digest": [None] * len(groups)
        + list(
            map(
                xxhash.xxh3_128_digest,
                words.phrases(unresolved_starts, unresolved_starts + min_words),
            )
        ),
    }


def _match_windows(
    words: TokenizedTexts,
    suffix_starts: np.ndarray,
    corpus_order: np.ndarray,
    min_words: int,
) -> list[np.ndarray]:
    """Compare all windows in a block whose suffixes begin at the word indices ``suffix_starts``.

    Return, for each window: its suffix row, the anchor's offset within the window, whether it matches an
    earlier window, whether it matches any other window, and whether it is the first occurrence in a group
    of matches that may continue in another block.
    """
    left_lengths = suffix_starts - words.offsets[:-1]
    right_lengths = words.offsets[1:] - suffix_starts
    steps = np.arange(min_words + 1)
    right_codes = np.where(
        steps < right_lengths[:, None],
        words.codes.take(suffix_starts[:, None] + steps, mode="clip"),
        -1,
    )
    left_codes = np.where(
        steps < left_lengths[:, None],
        words.codes.take(suffix_starts[:, None] - 1 - steps, mode="clip"),
        -1,
    )
    left_order = left_codes.view(f"V{left_codes.strides[0]}").ravel().argsort()
    right_lcp = _common_prefix_lengths(right_codes)
    left_lcp = _common_prefix_lengths(left_codes[left_order])

    results = []
    left_run_ids = np.empty(len(suffix_starts), np.int64)
    for anchor_offset in range(left_lengths.max() + 1):
        right_run_ids = np.cumsum(right_lcp < min_words - anchor_offset)
        left_run_ids[left_order] = np.cumsum(left_lcp < anchor_offset)
        rows = corpus_order[
            (
                (left_lengths >= anchor_offset)
                & (right_lengths >= min_words - anchor_offset)
            )[corpus_order]
        ]
        window_keys = (
            right_run_ids[rows] * (len(suffix_starts) + 1) + left_run_ids[rows]
        )
        _, first_indices, group_ids, counts = np.unique(
            window_keys, return_index=True, return_inverse=True, return_counts=True
        )
        has_earlier = first_indices[group_ids] != np.arange(len(rows))
        at_boundary = (right_run_ids[rows] == right_run_ids[0]) | (
            right_run_ids[rows] == right_run_ids[-1]
        )
        results.append(
            (
                rows,
                np.full(len(rows), anchor_offset),
                has_earlier,
                counts[group_ids] > 1,
                at_boundary & ~has_earlier,
            )
        )
    return [np.concatenate(column) for column in zip(*results)]


def _common_prefix_lengths(codes: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row. Every row must end in -1."""
    return np.concatenate(
        [[0], ((codes[1:] == codes[:-1]) & (codes[1:] >= 0)).argmin(axis=1)]
    )


def _merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each group. The result is sorted by group and start."""
    starts = np.sort(groups << 32 | starts)
    ends = np.sort(groups << 32 | ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def _remove_spans(batch: pa.RecordBatch) -> dict:
    """Remove the spans flagged as ``later`` from each text, along with their trailing whitespace."""
    words = TokenizedTexts(batch["text"])
    doc_indices = pc.list_parent_indices(batch["spans"]).to_numpy()
    starts, ends, has_earlier = (
        field.to_numpy(zero_copy_only=False)
        for field in batch["spans"].flatten().flatten()
    )
    repeated_spans = _merge_spans(doc_indices, starts, ends)
    doc_indices, starts, ends = removed_spans = _merge_spans(
        doc_indices[has_earlier], starts[has_earlier], ends[has_earlier]
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))

    def count_span_words(
        groups: np.ndarray, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> np.ndarray:
        return np.bincount(groups, span_ends - span_starts, len(batch)).astype(np.int64)

    text_ends = words.text_offsets[1:] - 1
    byte_starts = words.starts[words.offsets[doc_indices] + starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[words.offsets[doc_indices] + ends],
        text_ends[doc_indices],
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = keep_mask[
        text_ends
    ] = False
    lengths = (
        text_ends
        - words.text_offsets[:-1]
        - segment_sums(byte_ends - byte_starts, span_offsets)
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "repeated_words": count_span_words(*repeated_spans),
        "removed_words": count_span_words(*removed_spans),
        "spans": pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        ),
        "text": split_bytes(words.data[keep_mask], lengths_to_offsets(lengths)),
    }


def _take_keys(batch: pa.RecordBatch, row_indices: np.ndarray) -> dict:
    return {name: batch[name].take(row_indices) for name in ("doc_id", "text_hash")}
