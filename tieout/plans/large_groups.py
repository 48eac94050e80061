"""Finds balanced groups of any size among the entries of one account, in memory and smallest first.

Uses a meet-in-the-middle subset-sum search instead of enumerating subsets. The entries in a date window are
split in half, and dynamic programming reduces each half to its distinct *states*: a signed sum and three bit
flags for containing a left entry, a right entry and an entry from the first day. Each state stores the minimum
number of entries that reach it, and the smallest groups are the paths through states whose sums cancel.
For n entries there are about 2^(n/2) states, or as many as there are possible sums if those are fewer.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tieout.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_LEFT = 1
_RIGHT = 2
_FIRST_DAY = 4
_ALL_MARKS = 7
_MARK_BITS = 3
_ALLOCATION_SCHEMA = pa.schema(
    {"entry": pa.string(), "group_id": pa.string(), "taken": pa.int64()}
)

Group = tuple[str, ...]
Layer = tuple[np.ndarray, np.ndarray]
Step = tuple[int, Group, int]


class _Item(NamedTuple):
    entry: str
    gap: int
    copies: int
    marks: int


def shares_of_spell(spell: pa.Table) -> pa.Table:
    """Return the copies (``taken``) of each ``entry`` allocated to each ``group_id``; the id is null for conflicting groups."""
    rows = [row for row in spell.to_pylist() if math.isfinite(row["amount"])]
    signed_amounts = {
        row["entry"]: Fraction(str(row["amount"])) * (1 if row["on_left"] else -1)
        for row in rows
    }
    scale = math.lcm(*(amount.denominator for amount in signed_amounts.values()))
    remaining = {row["entry"]: row["copies"] for row in rows}
    windows = {row["day"]: [] for row in rows}
    for row in rows:
        for day in windows.keys() & range(row["earliest_start"], row["day"] + 1):
            flags = (_LEFT if row["on_left"] else _RIGHT) | (
                _FIRST_DAY if day == row["day"] else 0
            )
            windows[day].append(
                _Item(
                    row["entry"],
                    int(signed_amounts[row["entry"]] * scale),
                    row["copies"],
                    flags,
                )
            )

    groups_by_day, allocations = {
        day: _find_smallest_groups(items) for day, items in windows.items()
    }, []
    while groups_by_day := {
        day: groups for day, groups in groups_by_day.items() if groups
    }:
        min_size = min(len(groups[0]) for groups in groups_by_day.values())
        new_allocations = _allocate_copies(
            [
                group
                for groups in groups_by_day.values()
                for group in groups
                if len(group) == min_size
            ],
            remaining,
        )
        for (entry, group_id), copies in new_allocations.items():
            allocations.append({"entry": entry, "group_id": group_id, "taken": copies})
            remaining[entry] -= copies
        for day in groups_by_day:
            items = [
                item._replace(copies=remaining[item.entry])
                for item in windows[day]
                if remaining[item.entry]
            ]
            if items != windows[day]:
                windows[day], groups_by_day[day] = items, _find_smallest_groups(items)
    return pa.Table.from_pylist(allocations, _ALLOCATION_SCHEMA)


def _allocate_copies(
    groups: Sequence[Group], remaining: dict[str, int]
) -> dict[tuple[str, str | None], int]:
    demand_by_group = {}
    total_demand = Counter()
    allocations = Counter()
    for group in groups:
        required = Counter(group)
        repetitions = min(
            remaining[entry] // copies for entry, copies in required.items()
        )
        demand_by_group[group] = {
            entry: repetitions * copies for entry, copies in required.items()
        }
        total_demand.update(demand_by_group[group])
    for group, demand in demand_by_group.items():
        has_conflict = any(total_demand[entry] > remaining[entry] for entry in demand)
        group_id = (
            None if has_conflict else hashlib.md5("".join(group).encode()).hexdigest()
        )
        allocations.update(
            {(entry, group_id): copies for entry, copies in demand.items()}
        )
    return {
        (entry, group_id): min(copies, remaining[entry])
        for (entry, group_id), copies in allocations.items()
    }


def _find_smallest_groups(items: Sequence[_Item]) -> list[Group]:
    """Return a window's smallest balanced groups: for each entry, all that contain it or enough to prove a conflict."""
    if len({item.marks & _LEFT for item in items}) < 2:
        return []
    items = sorted(items, key=lambda item: -abs(item.gap))
    first_half, second_half = items[::2], items[1::2]
    first_layers = _layers(first_half, items)
    second_layers = _layers(second_half, items)
    cancelling_steps = _find_cancelling_states(first_layers[-1], second_layers[-1])
    if not cancelling_steps:
        return []
    first_stages = _backtrack_steps(
        first_half, first_layers, {start for start, _, _ in cancelling_steps}
    )
    second_stages = _backtrack_steps(
        second_half, second_layers, {end for _, _, end in cancelling_steps}
    )
    stages = [
        *first_stages,
        cancelling_steps,
        *([step[::-1] for step in steps] for steps in reversed(second_stages)),
    ]
    successors = [defaultdict(list) for _ in stages]
    predecessors = [defaultdict(list) for _ in stages]
    for index, steps in enumerate(stages):
        for start, members, end in steps:
            successors[index][start].append((members, end))
            predecessors[index][end].append((members, start))

    def iter_groups_at_stage(index: int) -> Iterator[Group]:
        for start, members, end in stages[index]:
            if members:
                for prefix in _iter_paths(predecessors[:index][::-1], start):
                    yield from (
                        tuple(sorted(prefix + members + suffix))
                        for suffix in _iter_paths(successors[index + 1 :], end)
                    )

    indexed_items = [
        *enumerate(first_half),
        *enumerate(reversed(second_half), start=len(first_half) + 1),
    ]
    return sorted(
        {
            group
            for index, item in indexed_items
            for group in islice(iter_groups_at_stage(index), item.copies + 1)
        }
    )


def _layers(half: Sequence[_Item], window: Sequence[_Item]) -> list[Layer]:
    """Return the layers before and after each item: states the rest of the window could cancel, with minimum entry counts."""
    max_increase = sum(max(item.gap, 0) * item.copies for item in window)
    max_decrease = sum(max(-item.gap, 0) * item.copies for item in window)
    layers = [
        (
            np.zeros(1, np.int64 if max_increase + max_decrease < 1 << 59 else object),
            np.zeros(1, np.int64),
        )
    ]
    for item in half:
        max_increase = max_increase - max(item.gap, 0) * item.copies
        max_decrease = max_decrease - max(-item.gap, 0) * item.copies
        states, sizes = (values.ravel() for values in _extend_layer(layers[-1], item))
        feasible_indices = np.flatnonzero(
            (states >> _MARK_BITS <= max_decrease)
            & (states >> _MARK_BITS >= -max_increase)
        )
        sorted_indices = feasible_indices[
            np.argsort(states[feasible_indices], kind="stable")
        ]
        unique_states, start_indices = np.unique(
            states[sorted_indices], return_index=True
        )
        layers.append(
            (unique_states, np.minimum.reduceat(sizes[sorted_indices], start_indices))
        )
    return layers


def _extend_layer(layer: Layer, item: _Item) -> Layer:
    """Extend the layer with every possible number of copies of the item; that number indexes the first axis."""
    (states, sizes), copy_counts = layer, np.arange(item.copies + 1)[:, None]
    states = states + copy_counts.astype(states.dtype) * (item.gap << _MARK_BITS)
    states[1:] |= item.marks
    return states, sizes + copy_counts


def _find_cancelling_states(first_layer: Layer, second_layer: Layer) -> list[Step]:
    """Return the state pairs that sum to zero, together have all flags set, and use the fewest entries."""
    (first_states, first_sizes), (second_states, second_sizes) = (
        first_layer,
        second_layer,
    )
    index_pairs = []
    for flags in range(_ALL_MARKS + 1):
        first_indices = np.flatnonzero(
            (first_states | flags) & _ALL_MARKS == _ALL_MARKS
        )
        target_states = (
            -(first_states[first_indices] >> _MARK_BITS) << _MARK_BITS | flags
        )
        second_indices = np.searchsorted(second_states, target_states).clip(
            max=len(second_states) - 1
        )
        index_pairs.append(
            np.stack([first_indices, second_indices])[
                :, second_states[second_indices] == target_states
            ]
        )
    first_indices, second_indices = np.hstack(index_pairs)
    total_sizes = first_sizes[first_indices] + second_sizes[second_indices]
    is_smallest = total_sizes == total_sizes.min(initial=np.iinfo(np.int64).max)
    return [
        (start, (), end)
        for start, end in zip(
            first_states[first_indices[is_smallest]],
            second_states[second_indices[is_smallest]],
            strict=True,
        )
    ]


def _backtrack_steps(
    half: Sequence[_Item], layers: Sequence[Layer], end_states: set[int]
) -> list[list[Step]]:
    """Return, for each item, the state transitions that lie on a shortest path to one of the ``end_states``."""
    stages = []
    for index, item in reversed(list(enumerate(half))):
        (states, sizes), (next_states, min_sizes) = (
            _extend_layer(layers[index], item),
            layers[index + 1],
        )
        steps = [
            (
                layers[index][0][state_index],
                (item.entry,) * int(copies),
                states[copies, state_index],
            )
            for copies, state_index in np.argwhere(
                np.isin(states, np.array(list(end_states), states.dtype))
            )
            if sizes[copies, state_index]
            == min_sizes[np.searchsorted(next_states, states[copies, state_index])]
        ]
        stages.append(steps)
        end_states = {start for start, _, _ in steps}
    return stages[::-1]


def _iter_paths(
    adjacency: Sequence[dict[int, list[tuple[Group, int]]]], start: int
) -> Iterator[Group]:
    stack = [(0, (), start)]
    while stack:
        depth, members, state = stack.pop()
        if depth == len(adjacency):
            yield members
        else:
            stack.extend(
                (depth + 1, members + new_members, next_state)
                for new_members, next_state in adjacency[depth][state]
            )
