"""Vectorized splitting and hashing of text batches in a task, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

# Intermediate arrays use tens of times as much memory as the slice they are derived from.
SLICE_BYTES = 1024 * 1024
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a byte limit.

    Spark's default of 10,000 rows amounts to tens of megabytes of text, and both the JVM and the
    Python worker hold several copies of each batch.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, 4 * SLICE_BYTES)


def iter_text_slices(
    batches: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in order, in slices of about ``slice_bytes``, with nulls as empty strings.

    A text is never split, so a long one can push its slice over the target size.
    """
    for batch in batches:
        texts = pc.fill_null(batch, "").cast(pa.large_string())
        cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
        total_bytes = cumulative_bytes.max(initial=0)
        byte_offsets = np.linspace(
            0, total_bytes, max(1, round(total_bytes / slice_bytes)) + 1
        )
        bounds = np.searchsorted(cumulative_bytes, byte_offsets, side="right")
        yield from (
            texts[start:end] for start, end in zip(bounds, bounds[1:]) if end > start
        )
        if total_bytes > SLICE_BYTES:
            pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class SegmentedTexts:
    """Texts stored as sequences of dictionary-encoded segments.

    Attributes:
        distinct: The dictionary of distinct segments.
        codes: Each segment's index into ``distinct``, flattened across texts in order.
        bounds: Offsets into ``codes``. Text ``i`` spans ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, segments: pa.Array, bounds: np.ndarray) -> SegmentedTexts:
        encoded = segments.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each segment's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)


def words(texts: pa.Array) -> SegmentedTexts:
    """Split texts into words on ASCII whitespace."""
    segment_lists = pc.ascii_split_whitespace(texts)
    segments = segment_lists.flatten()
    is_word = pc.binary_length(segments).to_numpy() > 0
    word_offsets = np.concatenate([[0], np.cumsum(is_word)])
    return SegmentedTexts.of(
        segments.filter(is_word), word_offsets[segment_lists.offsets.to_numpy()]
    )


def split_texts(
    texts: pa.Array, should_split: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> SegmentedTexts:
    """Split texts wherever ``should_split(byte, next_byte)`` is true, preserving every byte."""
    data, offsets = to_raw_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = should_split(data[:-1], data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = from_raw_bytes(data, boundaries).view(pa.large_string())
    return SegmentedTexts.of(segments, np.searchsorted(boundaries, offsets))


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(texts))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of each word, splitting on ASCII whitespace.

    Hashing is vectorized over the byte buffer, eight bytes at a time. Only long words are hashed
    individually.
    """
    data, offsets = to_raw_bytes(texts)
    padded = np.pad(data, (1, 8), constant_values=ord(" "))
    in_word = (padded != ord(" ")) & ((padded < ord("\t")) | (padded > ord("\r")))
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] ^ continues_word)
    ends = np.flatnonzero(in_word[:-1] ^ continues_word)
    lengths = ends - starts

    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, offset=1, strides=1)
    hashes, active = lengths.view(np.uint64) * _ODD_MULTIPLIER, slice(None)
    for pos in range(0, _SHORT_WORD_BYTES, 8):
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[active] - pos, 8)]
        hashes[active] = _splitmix64(
            hashes[active] ^ (uint64_view[starts[active] + pos] & masks)
        )
        active = np.flatnonzero(lengths > pos + 8)
    long_words = (data[start:end] for start, end in zip(starts[active], ends[active]))
    hashes[active] = np.fromiter(
        map(xxh3_64_intdigest, long_words), np.uint64, len(active)
    )
    return hashes, np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each sequence prefix with the hash of its next item."""
    mixed = prefix_hashes * _ODD_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(29))) + next_hashes


def hash_ngrams(
    hashes: np.ndarray, row_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of each n-gram that lies within a single row."""
    count = max(0, len(hashes) - n + 1)
    ngram_hashes = hashes[:count]
    for offset in range(1, n):
        ngram_hashes = combine_hashes(ngram_hashes, hashes[offset : offset + count])
    in_same_row = row_indices[:count] == row_indices[n - 1 :]
    return ngram_hashes[in_same_row], row_indices[:count][in_same_row]
