"""Task-local search for fixed-size balanced groups within periods (a few days of one account's entries).

Uses a meet-in-the-middle subset-sum search: each group, ordered by day, is split into a prefix and a suffix,
which are matched when their signed amounts sum to zero. This avoids enumerating unbalanced combinations.
Both halves are generated in batches and conflicting groups are only aggregated, so neither memory usage
nor output size grows with the number of combinations.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tieout.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

CHOICES_PER_BLOCK = 1 << 19
CLAIMS = "group_id string, entry string, copies long, wanted long"

_PERIOD_SALT = np.uint64(0x9E3779B97F4A7C15)


def compute_group_demands(
    periods: pa.ListArray, size: int, max_days: int
) -> pa.RecordBatch:
    """Compute the demand (``wanted``) of each ``group_id`` for the ``copies`` of each ``entry``.

    Entries in a period must be sorted by day, and only those flagged ``leads`` can start a group. Demand from
    groups that conflict within their period is summed per entry under a null ``group_id``.
    """
    entries = periods.flatten()
    entry_ids = entries.field("entry")
    copies = entries.field("copies").to_numpy()
    demand = np.zeros(len(copies), np.int64)
    groups = np.empty((0, size), np.int64)
    group_counts = np.empty((0, 1), np.int64)
    for batch in _iter_balanced_groups(
        entries, periods.value_parent_indices().to_numpy(), size, max_days
    ):
        required_copies = (batch[:, :, None] == batch[:, None, :]).sum(axis=2)
        batch_counts = (copies[batch] // required_copies).min(axis=1, keepdims=True)
        np.add.at(demand, batch.ravel(), batch_counts.repeat(size))
        groups = np.vstack([groups, batch])
        group_counts = np.vstack([group_counts, batch_counts])
        is_conflict_free = (demand[groups] <= copies[groups]).all(axis=1)
        groups = groups[is_conflict_free]
        group_counts = group_counts[is_conflict_free]

    member_indices = groups.ravel()
    group_counts = group_counts.repeat(size)
    np.subtract.at(demand, member_indices, group_counts)
    conflict_indices = np.flatnonzero(demand)
    member_ids = (
        entry_ids.take(member_indices).to_numpy(zero_copy_only=False).reshape(-1, size)
    )
    group_ids = np.repeat(
        [
            hashlib.md5("".join(sorted(group)).encode()).hexdigest()
            for group in member_ids
        ],
        size,
    ).tolist()
    output_indices = np.append(member_indices, conflict_indices)
    return pa.RecordBatch.from_pydict(
        {
            "group_id": pa.array(
                group_ids + [None] * len(conflict_indices), pa.string()
            ),
            "entry": entry_ids.take(output_indices),
            "copies": copies[output_indices],
            "wanted": np.append(group_counts, demand[conflict_indices]),
        }
    )


def _iter_balanced_groups(
    entries: pa.StructArray, period_indices: np.ndarray, size: int, max_days: int
) -> Iterator[np.ndarray]:
    """Yield batches with one row per balanced group, holding its entry indices in ascending order."""
    days, on_left, copies, can_start_group = (
        entries.field(name).to_numpy(zero_copy_only=False)
        for name in ("day", "on_left", "copies", "leads")
    )
    period_day_keys = (period_indices.astype(np.int64) << 33) + days
    window_ends = np.searchsorted(period_day_keys, period_day_keys + max_days, "right")
    signed_amounts = _scale_to_integers(entries.field("amount"), size) * np.where(
        on_left, 1, -1
    )
    remainders = (
        signed_amounts % (1 << 64) if signed_amounts.dtype == object else signed_amounts
    ).astype(np.uint64)
    salts = period_indices.astype(np.uint64) * _PERIOD_SALT

    def iter_combinations(
        start_indices: np.ndarray, length: int
    ) -> Iterator[np.ndarray]:
        if length == 1:
            if len(start_indices):
                yield start_indices[:, None]
            return
        for partials in iter_combinations(start_indices, length - 1):
            last_indices = partials[:, -1]
            is_exhausted = (partials == last_indices[:, None]).sum(axis=1) >= copies[
                last_indices
            ]
            for row_indices, next_indices in _iter_range_batches(
                last_indices + is_exhausted, window_ends[partials[:, 0]]
            ):
                yield np.column_stack([partials[row_indices], next_indices])

    for prefixes in iter_combinations(np.flatnonzero(can_start_group), (size + 1) // 2):
        prefix_keys = salts[prefixes[:, 0]] + remainders[prefixes].sum(axis=1)
        prefix_order = np.argsort(prefix_keys)
        prefix_keys = prefix_keys[prefix_order]
        for suffixes in iter_combinations(
            np.arange(prefixes[:, -1].min(), window_ends[prefixes[-1, 0]]), size // 2
        ):
            probe_keys = salts[suffixes[:, 0]] - remainders[suffixes].sum(axis=1)
            suffix_order = np.argsort(probe_keys)
            probe_keys = probe_keys[suffix_order]
            for suffix_idx, prefix_idx in _iter_range_batches(
                np.searchsorted(prefix_keys, probe_keys),
                np.searchsorted(prefix_keys, probe_keys, "right"),
            ):
                groups = np.hstack(
                    [
                        prefixes[prefix_order[prefix_idx]],
                        suffixes[suffix_order[suffix_idx]],
                    ]
                )
                groups = groups[
                    (np.diff(groups) >= 0).all(axis=1)
                    & (groups[:, -1] < window_ends[groups[:, 0]])
                ]
                suffix_starts = groups[:, (size + 1) // 2]
                has_enough_copies = (groups == suffix_starts[:, None]).sum(
                    axis=1
                ) <= copies[suffix_starts]
                has_both_sides = on_left[groups].any(axis=1) & ~on_left[groups].all(
                    axis=1
                )
                yield groups[
                    has_enough_copies
                    & has_both_sides
                    & (signed_amounts[groups].sum(axis=1) == 0)
                ]


def _iter_range_batches(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand the ``[start, end)`` ranges into batches of ``(range_indices, values)``."""
    offsets = np.append(0, np.cumsum(ends - starts))
    for batch_start in range(0, offsets[-1], CHOICES_PER_BLOCK):
        positions = np.arange(
            batch_start, min(batch_start + CHOICES_PER_BLOCK, offsets[-1])
        )
        range_indices = np.searchsorted(offsets, positions, "right") - 1
        yield range_indices, starts[range_indices] + positions - offsets[range_indices]


def _scale_to_integers(amounts: pa.Array, size: int) -> np.ndarray:
    """Scale amounts to integers by a common factor, using a dtype that can sum ``size`` of them without overflow."""
    if pa.types.is_decimal(amounts.type) and amounts.type.precision <= 18:
        amounts = amounts.view(pa.decimal128(amounts.type.precision, 0)).cast(
            pa.int64()
        )
    values = amounts.to_numpy(zero_copy_only=False).tolist()
    if not pa.types.is_integer(amounts.type):
        exact_values = [Fraction(str(value)) for value in values]
        scale = math.lcm(*{value.denominator for value in exact_values})
        values = [int(value * scale) for value in exact_values]
    return np.array(
        values,
        np.int64 if size * max(map(abs, values), default=0) < 1 << 63 else object,
    )
