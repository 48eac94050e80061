"""Whitespace tokenization for batches of text, with 64-bit fingerprints of words and word windows."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.arrays import (
    ArrowColumn,
    sizes_to_offsets,
    pack_slices,
    sliding_uint64,
    concat_ranges,
    mix64,
    unpack_ragged,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``j`` contains the words ``bounds[j]:bounds[j + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn) -> Words:
        data, text_offsets = unpack_ragged(texts)
        is_space = is_whitespace(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] | is_space[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] > is_space)
        ends = np.flatnonzero(is_boundary[1:] > is_space) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def fingerprints(self) -> np.ndarray:
        return hash_byte_ranges(self.data, self.starts, self.ends)

    def windows(self, length: int) -> np.ndarray:
        """Fingerprint the window of ``length`` words starting at each word, truncated at the end of its text."""
        hashes, current_length = self.fingerprints, 1
        while current_length < length:
            step = min(current_length, length - current_length)
            combined = hashes * _ODD_MULTIPLIER
            combined[:-step] += hashes[step:] * (self.remaining[:-step] > step)
            hashes = mix64(combined)
            current_length = current_length + step
        return hashes

    def only(self, mask: np.ndarray) -> Words:
        """Return the same texts filtered to the words selected by ``mask``."""
        return Words(
            self.data,
            self.starts[mask],
            self.ends[mask],
            sizes_to_offsets(mask)[self.bounds],
        )

    def spelled(self) -> pa.BinaryArray:
        """Return the bytes of each word, one row per word."""
        return pack_slices(self.data, self.starts, self.ends)

    def joined(self, separator: bytes = b" ") -> pa.StringArray:
        """Join the words of each text with ``separator``, returning one row per text."""
        word_lists = pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.spelled()
        )
        return pc.binary_join(word_lists, separator).view(pa.string())


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Ranges must be non-empty and can be arbitrarily long."""
    chunks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.astype(np.uint64)
    long_ranges = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = chunks[starts[range_ids] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[range_ids] - offsets, mode="clip"
    )
    np.add.at(hashes, range_ids, mix64(mix64(tail_chunks) + offsets.astype(np.uint64)))
    return mix64(hashes)
