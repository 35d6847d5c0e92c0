"""SentencePiece encoding and decoding of documents, built on the ``tokenizers`` library.

Pieces never cross word boundaries, so a text's ids are the concatenated ids of its words. Each task therefore
encodes only uncached words, in multithreaded batches, and reads the rest from the cache. This also makes
full verification affordable: each normalised text and each encoded word is compared with the reference
SentencePiece output. For unigram models, the ids of each full text are compared instead.
"""

import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logwright.llm.batches import (
    SPACE,
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
    segment_sums,
    iter_slices,
)
from logwright.llm.piece_model import METASPACE, PieceModel, without_normalizer
from logwright.session import add_package_to_worker_path

MAX_MODEL_BYTES = 64 << 20

_CACHE_BYTES = 32 << 20
_WORDS_PER_BATCH = 1 << 14
_IDS = pa.list_(pa.int32())
_ENCODED = pa.struct({"ids": _IDS, "parity": pa.bool_(), "round_trip": pa.bool_()})
_KNOWN_WORDS = pa.schema(
    {"word": pa.large_binary(), "ids": _IDS, "differs": pa.bool_()}
)


class SentencePiece:
    """Column expressions that encode and decode with the model in the local file ``path``.

    The model, at most ``MAX_MODEL_BYTES``, is broadcast to the executors. Each task encodes on ``threads`` threads.
    """

    def __init__(self, spark: SparkSession, path: str, threads: int = 2):
        if Path(path).stat().st_size > MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large for a SentencePiece model")
        serialized = Path(path).read_bytes()
        self.vocabulary_size = len(PieceModel.parse(serialized).pieces)
        add_package_to_worker_path(spark)
        self._model: Broadcast = spark.sparkContext.broadcast((serialized, threads))

    def encode(self, text: Column) -> Column:
        """Encode the full text as a struct of ``ids``, ``parity`` and ``round_trip``. Null or empty text has no ids.

        ``parity`` is true if the rebuilt tokenizer matched SentencePiece; otherwise the ids fall back to
        SentencePiece's. ``round_trip`` is true if the ids decode to exactly the input, which fails if normalisation
        changes the text or it contains the metaspace marker. A literal "<s>" is treated as plain text.
        """
        model = self._model

        @F.arrow_udf("struct<ids: array<int>, parity: boolean, round_trip: boolean>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _get_cached_codec(*model.value)
            return (
                codec.encode(texts[chunk])
                for texts in batches
                for chunk in iter_slices(texts)
            )

        return encode_pieces(
            F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of ids to text. Control symbols are dropped, and each invalid UTF-8 byte becomes U+FFFD.

        The result is null if the array is null, or if one of its ids is null or outside the vocabulary.
        """
        model = self._model

        @F.arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _get_cached_codec(*model.value)
            return (
                codec.decode(rows[chunk])
                for rows in batches
                for chunk in iter_slices(rows)
            )

        return decode_pieces(ids.cast("array<int>"))


class Codec:
    """Encodes and decodes Arrow arrays in one worker, using a size-bounded word cache."""

    def __init__(self, serialized: bytes, threads: int):
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        self._threads = threads
        self._model = PieceModel.parse(serialized)
        self._normalizer, self._tokenizer = (
            self._model.normalizer(),
            self._model.tokenizer(),
        )
        self._splits_words = not self._model.spans_words
        self._original = SentencePieceProcessor(model_proto=serialized)
        self._original_on_words = SentencePieceProcessor(
            model_proto=without_normalizer(serialized)
        )
        self._known = _KNOWN_WORDS.empty_table()

    def encode(self, texts: pa.Array) -> pa.StructArray:
        raw_texts = texts.to_pylist()
        normalised = [self._normalise(text) for text in raw_texts]
        words, text_offsets = self._split(pa.array(normalised, pa.large_string()))
        encoded = self._look_up(words)
        ids_by_word = encoded["ids"].combine_chunks()
        ids = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

        if self._model.is_unigram:
            # In SentencePiece, ties between segmentations of a word depend on rounding in the full text's score.
            expected = self._original.encode(raw_texts, num_threads=self._threads)
            mismatches = np.array(
                [actual != ref for actual, ref in zip(ids.to_pylist(), expected)]
            )
        else:
            expected = map(self._original.normalize, raw_texts)
            mismatches = np.array(
                [
                    actual.replace(" ", METASPACE) != ref
                    for actual, ref in zip(normalised, expected)
                ]
            )
            mismatches |= (
                segment_sums(encoded["differs"].to_numpy(), text_offsets, np.int64) > 0
            )
        if mismatches.any():
            fallback = [
                self._original.encode(text) if differs else None
                for text, differs in zip(raw_texts, mismatches)
            ]
            ids = pc.coalesce(pa.array(fallback, _IDS), ids)
        round_trip = pc.equal(self.decode(ids), texts)
        return pa.StructArray.from_arrays(
            [ids, pa.array(~mismatches), round_trip], fields=list(_ENCODED)
        )

    def decode(self, rows: pa.Array) -> pa.Array:
        surfaces, is_empty, is_space, has_metaspace_prefix = self._decoding_tables
        offsets = lengths_to_offsets(pc.list_value_length(rows).fill_null(0).to_numpy())
        ids = rows.flatten().fill_null(-1).to_numpy()
        is_invalid_id = (ids < 0) | (ids >= len(surfaces))
        ids = np.where(is_invalid_id, 0, ids)
        data, byte_offsets = flatten_bytes(surfaces.take(ids))
        is_skippable = (
            is_empty | is_space if self._model.remove_extra_whitespace else is_empty
        )
        strip_prefix = (
            self._model.add_dummy_prefix or self._model.remove_extra_whitespace
        )

        def decode_range(start: int, end: int) -> str:
            while start < end and is_skippable[ids[start]]:
                start += 1
            prefix_length = int(
                start < end and strip_prefix and has_metaspace_prefix[ids[start]]
            )
            return _decode_utf8_lenient(
                data[byte_offsets[start] + prefix_length : byte_offsets[end]].tobytes()
            )

        is_valid = rows.is_valid().to_numpy(zero_copy_only=False) & (
            segment_sums(is_invalid_id, offsets, np.int64) == 0
        )
        bounds = zip(offsets[:-1], offsets[1:], is_valid)
        return pa.array(
            [
                decode_range(start, end) if valid else None
                for start, end, valid in bounds
            ],
            pa.string(),
        )

    @cached_property
    def _decoding_tables(self) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Lookup tables by piece id: surface bytes, and masks for empty, metaspace and metaspace-prefixed pieces."""
        pieces = self._model.pieces
        surfaces = [self._model.surface(piece) for piece in pieces]
        return (
            pa.array(surfaces, pa.large_binary()),
            np.array([not surface for surface in surfaces]),
            np.array([piece.text == METASPACE for piece in pieces]),
            np.array([piece.text.startswith(METASPACE) for piece in pieces]),
        )

    def _normalise(self, text: str) -> str:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return f" {text}" if text and self._model.add_dummy_prefix else text

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of words, including their leading spaces, and each text's offset into that array."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_words:
            is_boundary[1:-1] = (
                (data[1:] == SPACE)
                & (data[:-1] != SPACE)
                & (data[:-1] != METASPACE.encode()[-1])
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return split_bytes(data, boundaries), np.searchsorted(boundaries, offsets)

    def _look_up(self, words: pa.Array) -> pa.Table:
        """Return each word's ``ids`` and whether SentencePiece's output ``differs``, encoding only cache misses."""
        if self._known.nbytes > _CACHE_BYTES:
            self._known = _KNOWN_WORDS.empty_table()
        indexed = words.dictionary_encode()
        hits = self._known.filter(pc.is_in(self._known["word"], indexed.dictionary))
        misses = indexed.dictionary.filter(
            pc.invert(pc.is_in(indexed.dictionary, hits["word"]))
        )
        batches = [
            self._encode_words(misses[i : i + _WORDS_PER_BATCH])
            for i in range(0, len(misses), _WORDS_PER_BATCH)
        ]
        self._known = pa.concat_tables([self._known, *batches])
        lookup = pa.concat_tables([hits, *batches])
        return (
            lookup.drop_columns("word")
            .take(pc.index_in(indexed.dictionary, lookup["word"]))
            .take(indexed.indices)
        )

    def _encode_words(self, words: pa.Array) -> pa.Table:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        expected = self._original_on_words.encode(texts, num_threads=self._threads)
        return pa.table(
            [words, ids, list(map(list.__ne__, ids, expected))], schema=_KNOWN_WORDS
        )


@lru_cache(maxsize=1)
def _get_cached_codec(serialized: bytes, threads: int) -> Codec:
    """Return the cached codec. Workers are reused across tasks, so each builds the tokenizer only once."""
    return Codec(serialized, threads)


def _decode_utf8_lenient(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
