"""Vectorized operations on the Arrow text batches that a task receives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep each slice's temporary arrays close to the CPU cache size.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 12

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row i is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build rows of bytes from a string or binary array; nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(), lengths)

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> RaggedArray:
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def of_spans(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        """Copy each span of ``values`` into its own row. Spans may overlap."""
        shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return cls.of_lengths(values[shifts + np.arange(len(shifts))], lengths)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The zero-based position of each value within its row."""
        return np.arange(self.bounds[-1]) - np.repeat(self.bounds[:-1], self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each row."""
        is_nonempty = self.lengths > 0
        nonempty_sums = np.add.reduceat(weights, self.bounds[:-1][is_nonempty])
        row_sums = np.zeros(
            (len(is_nonempty), *nonempty_sums.shape[1:]), nonempty_sums.dtype
        )
        row_sums[is_nonempty] = nonempty_sums
        return row_sums

    def to_lists(self) -> pa.Array:
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)

    def to_binaries(self) -> pa.Array:
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of at most ``SLICE_BYTES``; an oversized text gets its own slice."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        byte_limit_stop = np.searchsorted(
            ends, (ends[start - 1] if start else 0) + SLICE_BYTES, "right"
        )
        stop = min(max(int(byte_limit_stop), start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices based on the size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Flag the first element and each element that differs from the previous one in any key."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing it in eight-byte blocks."""
    windows = sliding_uint64(data)
    hashes = mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span_ids = RaggedArray.of_lengths(
        np.repeat(long_spans, extra_block_counts), extra_block_counts
    )
    offsets = 8 * (span_ids.places + 1)
    blocks = windows[starts[span_ids.values] + offsets]
    blocks &= LOW_BYTE_MASKS[np.minimum(lengths[span_ids.values] - offsets, 8)]
    hashes[long_spans] += span_ids.sums(
        mix64(blocks + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    )
    return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)


def find_true_spans(mask: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the flat start offsets and lengths of each row's maximal runs of true values."""
    padded = np.concatenate([[False], mask.values, [False]])
    is_edge = padded[1:] != padded[:-1]
    is_edge[mask.bounds] = True
    starts = np.flatnonzero(is_edge & padded[1:])
    ends = np.flatnonzero(is_edge & padded[:-1])
    return RaggedArray(starts, np.searchsorted(starts, mask.bounds)), ends - starts


def find_word_spans(
    texts: RaggedArray, is_word_byte: np.ndarray = NOT_SPACE
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's word offsets and lengths, using the ``is_word_byte`` lookup table."""
    return find_true_spans(RaggedArray(is_word_byte.take(texts.values), texts.bounds))


def hash_words(texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE) -> RaggedArray:
    """Hash the words of each text, preserving their order."""
    data = RaggedArray.of_bytes(texts)
    starts, lengths = find_word_spans(data, is_word_byte)
    return RaggedArray(hash_spans(data.values, starts.values, lengths), starts.bounds)


def hash_ngrams(tokens: RaggedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-gram starting at each token, truncated at the row end, and flag complete ones."""
    remaining = np.repeat(tokens.bounds[1:], tokens.lengths) - np.arange(
        len(tokens.values)
    )
    hashes = np.zeros(len(remaining), np.uint64)
    for offset in range(n):
        hashes = hashes * GOLDEN_RATIO_64 + np.roll(tokens.values, -offset) * (
            remaining > offset
        )
    return mix64(hashes), remaining >= n
