"""Executor-side NumPy utilities for processing text batches as bytes, words and hashes."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Bytes of text processed at a time. Intermediate arrays use tens of bytes per input byte.
CHUNK_BYTES = 2**19
# Per-row overhead counted towards the chunk size, which also caps the number of rows per chunk.
_ROW_BYTES = 64
WHITE_SPACE = b" \t\n\v\f\r"
# Arrow type of the ``merge_intervals`` result.
INTERVALS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices, each with at most ``size`` bytes excluding its first text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = find_run_starts(np.cumsum(lengths + _ROW_BYTES) // size).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def text_udf(
    function: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to a text column, and any others, in chunks."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            function(*(column[rows] for column in columns))
            for rows in chunks(columns[0])
        )
        return pa.concat_arrays(list(results))

    return F.arrow_udf(apply_in_chunks, from_arrow_type(return_type))


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


class Words(NamedTuple):
    """Tokenised texts, stored as word spans of ``data``. Text i starts at word ``bounds[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        data, text_bounds = flatten_text_bytes(texts)
        table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(data.tobytes().translate(table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


class RollingHash:
    """Rabin-Karp hashes, modulo 2**64, over arbitrary ranges of a sequence.

    The rolling hash is a cumulative sum, so each range's hash is a difference of two prefix sums.
    """

    def __init__(self, values: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(base, len(values)), out=self._sums[1:])
        self._inverses = _powers(pow(base, -1, 2**64), len(values))

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    block_counts = (ends - starts + 7) >> 3
    block_starts = concat_ranges(starts, block_counts, step=8)
    remaining_bytes = (np.repeat(ends, block_counts) - block_starts).view(np.uint64)
    values = sliding_uint64(data)[block_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    salted = values + remaining_bytes * np.uint64(0xD6E8FEB86659FD93)
    return np.add.reduceat(splitmix64(salted), counts_to_offsets(block_counts)[:-1])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to offsets, from zero to their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand consecutive group sizes into one group id per element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` values that begin at each ``starts[i]``."""
    bounds = counts_to_offsets(counts) * step
    return np.repeat(starts - bounds[:-1], counts) + np.arange(0, bounds[-1], step)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run. A new run starts wherever any column changes value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all columns are constant."""
    starts = find_run_starts(*columns)
    return starts, np.diff(starts, append=len(columns[0]))


def search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in ``sorted_array`` and whether it is present."""
    indices = np.searchsorted(sorted_array, values)
    if not len(sorted_array):
        return indices, np.zeros(len(values), bool)
    return indices, sorted_array.take(indices, mode="clip") == values


def merge_intervals(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    if not len(starts):
        return []
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return list(
        zip(starts[np.r_[0, gaps + 1]].tolist(), max_ends[np.r_[gaps, -1]].tolist())
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
