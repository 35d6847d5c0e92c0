"""Executor-side text processing: size-bounded Arrow batch slices and word tokenization with NumPy."""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logwright.session import add_package_to_worker_path

SLICE_BYTES = 1 << 20
SPACE = 0x20


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a string or list array.

    Each slice holds up to ``target_size`` bytes or list items, plus at most one additional value.
    """
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // target_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    ):
        yield slice(start, end)


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``kernel`` to size-bounded Arrow batch slices. It must return a dict of the columns in ``schema``."""
    add_package_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[sized_by]):
                yield pa.RecordBatch.from_pydict(kernel(batch[row_slice]), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``, which must span the whole array. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), dtype or values.dtype)
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], axis=0, dtype=sums.dtype
    )
    return sums


def split_bytes(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace, stored as flat arrays.

    ``data`` holds the newline-terminated texts, delimited by ``text_offsets``. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words, starting at word ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.text_offsets = flatten_bytes(terminated)
        self._in_word = (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated words, each followed by a single space, and their byte offsets."""
        mask = self._in_word.copy()
        mask[self.ends] = True
        data = self.data[mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = SPACE
        return data, offsets

    @cached_property
    def _dictionary(self) -> pa.DictionaryArray:
        return split_bytes(*self._spaced).dictionary_encode()

    @property
    def codes(self) -> np.ndarray:
        """The dictionary code of each word. Codes are collision-free, but only comparable within this batch."""
        return self._dictionary.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, consistent across tasks."""
        vocabulary = self._dictionary.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the words in each ``[start, end)`` index range, joined by single spaces."""
        data, offsets = self._spaced
        starts = offsets[start_indices]
        ends = np.maximum(offsets[end_indices] - 1, starts)
        text = data.tobytes()
        return (text[start:stop] for start, stop in zip(starts.tolist(), ends.tolist()))
