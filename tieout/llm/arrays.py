"""NumPy views of Arrow columns, and operations on ragged arrays.

A ragged array is a flat array plus ``offsets``: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def to_contiguous(column: ArrowColumn) -> pa.Array:
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def unpack_ragged(
    column: ArrowColumn, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column as a ragged array of ``dtype``, without copying contiguous values."""
    column = to_contiguous(column)
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    is_large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type
    )
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, column.offset + len(column) + 1
    )
    offsets = offsets[column.offset :].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return values.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def pack_ragged(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to a binary column; the inverse of ``unpack_ragged``."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize).cast(
        pa.int32()
    )
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_slices(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Pack slices of ``values`` into a binary column. The slices must be ascending and non-overlapping."""
    with_gaps = pack_ragged(
        values, np.append(np.column_stack([starts, ends]).ravel(), len(values))
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each segment, or 0 for an empty segment."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_chunk_slices(column: ArrowColumn, chunk_bytes: int) -> Iterator[slice]:
    """Split a string column into slices of whole rows, each about ``chunk_bytes`` plus at most one row."""
    _, offsets = unpack_ragged(column)
    return (
        slice(*run)
        for run in pairwise(run_offsets(offsets[:-1] // chunk_bytes).tolist())
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit values."""
    # The shifts and multipliers come from the SplitMix64 finalizer.
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_to_range(hashes: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
    """Map 64-bit hashes uniformly onto ``range(limit)``, preserving their order."""
    return (
        ((hashes >> np.uint64(32)) * np.asarray(limit, np.uint64)) >> np.uint64(32)
    ).view(np.int64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each byte offset as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
