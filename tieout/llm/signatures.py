"""Build shingle sets and their PartEnum signatures, following Arasu, Ganti and Kaushik (2006).

Sets are grouped by size into *bands*. Within a band, a Jaccard similarity threshold implies a maximum
Hamming distance. Each band hash-partitions the shingle space into more than half that many *parts*,
so there is always a part in which two similar sets differ by at most one element. Each part is split
further into *cells*, and every leave-one-out combination of its cells is hashed into a signature. The
combination that omits the differing cell gives both sets the same signature.

One shared signature is enough to generate a candidate pair, so prefix filtering keeps only a set's
rarest signatures: just enough that the allowed differences cannot change them all. This skips frequent
boilerplate signatures, which would make almost every pair a candidate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow.compute as pc

from tieout.llm.arrays import (
    ArrowColumn,
    sizes_to_offsets,
    concat_ranges,
    hash_to_range,
    mix64,
    segment_sums,
)
from tieout.llm.words import Words

CELLS_PER_PART = 3

_CELL_COMBINATIONS = [
    list(cells) for cells in combinations(range(CELLS_PER_PART), CELLS_PER_PART - 1)
]
_FIRST_BAND_LIMIT = 64
# Allocate more parts than the guarantee requires so that a set can skip its empty and frequent signatures.
_SPARE_SHARE, _SPARE_PARTS = 1.3, 4
_UNUSABLE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class RaggedSets:
    """A ragged array of sets of 64-bit elements."""

    elements: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(
        cls, texts: ArrowColumn, group_offsets: np.ndarray, shingle_size: int
    ) -> RaggedSets:
        """Build a set of lowercase shingles for each group of texts delimited by ``group_offsets``.

        A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        is_start = words.remaining >= shingle_size
        is_start[words.bounds[:-1][words.counts > 0]] = True
        elements = words.windows(shingle_size)[is_start]
        offsets = sizes_to_offsets(is_start)[words.bounds[group_offsets]]
        for start, stop in pairwise(offsets.tolist()):
            elements[start:stop].sort()
        is_first_occurrence = np.ones(len(elements) + 1, bool)
        is_first_occurrence[1:-1] = elements[1:] != elements[:-1]
        is_first_occurrence[offsets] = True
        return cls(elements, offsets).only(is_first_occurrence[:-1])

    def __getitem__(self, number: int) -> np.ndarray:
        return self.elements[self.bounds[number] : self.bounds[number + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> RaggedSets:
        starts = self.bounds[indices]
        sizes = self.bounds[indices + 1] - starts
        return RaggedSets(
            self.elements[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def only(self, mask: np.ndarray) -> RaggedSets:
        """Filter each set to the elements where ``mask`` is true."""
        return RaggedSets(self.elements[mask], sizes_to_offsets(mask)[self.bounds])


@dataclass(frozen=True)
class SetSignatures:
    """Signatures for a batch of sets. An *entry* is a (set, band) pair and spans rows ``bounds[e]:bounds[e + 1]``."""

    owners: np.ndarray
    bands: np.ndarray
    allowed_differences: np.ndarray
    bounds: np.ndarray
    signatures: np.ndarray
    is_filled: np.ndarray

    @property
    def filled(self) -> np.ndarray:
        """The signatures that cover at least one element."""
        return self.signatures[self.is_filled]

    def rarest_shared(self, frequencies: np.ndarray) -> dict[int, np.ndarray]:
        """Map each set that may have a similar set to its prefix-filtered signatures.

        ``frequencies`` are the corpus-wide counts of ``filled``. All sets rank signatures in the same
        order, so the first signature that two similar sets share appears in both prefixes.
        """
        counts = np.zeros(self.signatures.shape, np.int64)
        counts[self.is_filled] = frequencies
        num_unique = (counts == 1).sum(axis=1)
        min_differences = segment_sums(
            (num_unique > 0).astype(np.int8) + (num_unique == CELLS_PER_PART),
            self.bounds,
        )
        prefixes: dict[int, np.ndarray] = {}
        for entry in np.flatnonzero(
            min_differences <= self.allowed_differences
        ).tolist():
            set_idx = int(self.owners[entry])
            prefix = self._rarest(entry, counts)
            prefixes[set_idx] = (
                np.concatenate([prefixes[set_idx], prefix])
                if set_idx in prefixes
                else prefix
            )
        return prefixes

    def _rarest(self, entry: int, counts: np.ndarray) -> np.ndarray:
        parts = slice(*self.bounds[entry : entry + 2])
        max_differences = self.allowed_differences[entry]
        signatures = self.signatures[parts]
        counts = counts[parts]
        ranks = np.where(
            counts > 0,
            counts * counts.size + np.arange(counts.size).reshape(counts.shape),
            _UNUSABLE,
        )
        # One differing element changes all but one of a part's signatures; changing all of them requires two.
        cutoff_candidates = np.concatenate([ranks.min(axis=1), ranks.max(axis=1)])
        cutoff_rank = np.partition(cutoff_candidates, max_differences)[max_differences]
        shared = signatures[(ranks <= cutoff_rank) & (counts > 1)]
        if cutoff_rank < _UNUSABLE:
            return shared
        # So few cells are occupied that a similar set may match only on empty ones. Add the band as a fallback key.
        return np.append(shared, np.uint64(self.bands[entry]))


class PartEnum:
    """Generates signatures such that any two sets with a Jaccard similarity of at least ``threshold`` share one."""

    def __init__(self, threshold: Fraction) -> None:
        self.threshold = threshold
        limits = [_FIRST_BAND_LIMIT]
        while limits[-1] < 1 << 32:
            limits.append(math.ceil(limits[-1] * max(Fraction(3, 2), 1 / threshold)))
        self._limits = np.array(limits)
        min_parts = self._most_differences(self._limits, self._limits) // 2 + 1
        self._parts = np.ceil(_SPARE_SHARE * min_parts).astype(np.int64) + _SPARE_PARTS

    def are_similar(self, overlaps: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return self.threshold.denominator * overlaps >= self.threshold.numerator * (
            summed_sizes - overlaps
        )

    def sign(self, sets: RaggedSets) -> SetSignatures:
        """Compute each non-empty set's signatures for its band, and for the next band if it may hold a similar set."""
        sizes = sets.sizes
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        primary_bands = np.searchsorted(self._limits, sizes)
        non_empty_indices = np.flatnonzero(sizes)
        cross_band_indices = np.flatnonzero(
            max_match_sizes > self._limits[primary_bands]
        )
        set_indices = np.concatenate([non_empty_indices, cross_band_indices])
        bands = np.concatenate(
            [primary_bands[non_empty_indices], primary_bands[cross_band_indices] + 1]
        )
        max_differences = self._most_differences(
            sizes[set_indices],
            np.minimum(max_match_sizes[set_indices], self._limits[bands]),
        )

        entries = sets.take(set_indices)
        offsets = sizes_to_offsets(self._parts[bands])
        cell_indices = hash_to_range(
            entries.elements,
            np.repeat(CELLS_PER_PART * self._parts[bands], entries.sizes),
        )
        cell_indices += np.repeat(CELLS_PER_PART * offsets[:-1], entries.sizes)
        cell_sums = np.zeros((offsets[-1], CELLS_PER_PART), np.uint64)
        np.add.at(cell_sums.ravel(), cell_indices, entries.elements)
        combination_sums = np.column_stack(
            [
                sum(cell_sums[:, cell] for cell in combination)
                for combination in _CELL_COMBINATIONS
            ]
        )
        salts = np.repeat(
            bands[:, None] * len(_CELL_COMBINATIONS)
            + np.arange(len(_CELL_COMBINATIONS)),
            np.diff(offsets),
            axis=0,
        )
        return SetSignatures(
            set_indices,
            bands,
            max_differences,
            offsets,
            mix64(combination_sums + salts.view(np.uint64)),
            combination_sums != 0,
        )

    def _most_differences(
        self, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return (sizes + other_sizes) * ratio.numerator // ratio.denominator
