"""Vectorised text processing on flat NumPy byte arrays, so tasks work on bounded blocks instead of word by word."""

import hashlib
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Target block size, small enough to fit in the CPU cache. Texts are never split, so a long one can exceed it.
BLOCK_BYTES = 1 << 18

_HASH_BASE = 0x9E3779B97F4A7C15
# Polynomial hashes modulo 2^64 have known collisions on long strings, so longer spans use BLAKE2b instead.
_MAX_POLYNOMIAL_LENGTH = 256


def build_byte_lookup(byte_values: bytes, non_ascii: bool = False) -> np.ndarray:
    """Build a lookup table that is true for the given bytes and, optionally, all non-ASCII bytes."""
    table = np.zeros(256, bool)
    table[128:] = non_ascii
    table[list(byte_values)] = True
    return table


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


class TextBlock:
    """Texts concatenated in `data`, each followed by a terminator byte. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array, terminator: bytes = b"\n"):
        self._texts = texts
        empty, terminator = (
            pa.scalar(value, pa.large_binary()) for value in (b"", terminator)
        )
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, terminator
        )
        self.offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(texts) + 1)
        self.data = np.frombuffer(terminated.buffers()[2], np.uint8, self.offsets[-1])

    def lowered(self) -> "TextBlock":
        """Return a block with ASCII letters lowercased, preserving byte offsets."""
        return TextBlock(pc.ascii_lower(self._texts))

    def tokens(
        self, byte_lookup: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return runs of matching bytes as (starts, ends, bounds); text i has tokens bounds[i]:bounds[i + 1]."""
        starts, ends = find_true_runs(byte_lookup.take(self.data))
        return starts, ends, np.searchsorted(starts, self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit content hash for each span."""
        prefix_sums, inverse_powers = self._polynomial
        span_hashes = splitmix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )
        for index in np.flatnonzero(ends - starts > _MAX_POLYNOMIAL_LENGTH):
            digest = hashlib.blake2b(
                self.data[starts[index] : ends[index]], digest_size=8
            ).digest()
            span_hashes[index] = int.from_bytes(digest)
        return span_hashes

    def rolling_hashes(self, width: int) -> np.ndarray:
        """Compute a rolling hash for each window of `width` bytes. The high bits are the best distributed."""
        prefix_sums, inverse_powers = self._polynomial
        return (prefix_sums[width:] - prefix_sums[:-width]) * inverse_powers[:-width]

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Polynomial hash prefix sums, and the inverse powers that make span hashes position-independent."""
        size = len(self.data) + 1
        terms, inverse_powers = (
            np.full(size, base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        terms[1:] *= splitmix64(np.arange(1, 257)).take(self.data)
        return np.cumsum(terms, out=terms), inverse_powers


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive row slices of about BLOCK_BYTES each."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    block_starts = np.flatnonzero(np.diff(end_offsets // BLOCK_BYTES, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*block_starts.tolist(), len(texts)])
    )


def map_blocks(
    kernel: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *extra_columns: Column
) -> Column:
    """Apply `kernel` to the text and any extra columns as an Arrow UDF, one block at a time."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(column[row_slice] for column in columns))
                for row_slice in iter_block_slices(columns[0])
            ]
        )

    # Mark the UDF nondeterministic so the optimiser cannot inline it into a filter and evaluate it twice.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(
        text, *extra_columns
    )
