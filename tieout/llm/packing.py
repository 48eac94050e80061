"""Packs documents into full training sequences with roughly equal compute cost.

Attention is restricted to each document chunk, so a chunk of n tokens costs a linear plus a quadratic
term in n. Each shard uses the minimum number of sequences that can hold its tokens. Chunks are placed
longest first, each in the lowest-cost sequence with enough free space. A chunk that fits nowhere is
split to fill the sequence with the most free space, so total padding per shard is under one sequence.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from tieout.llm.arrays import pack_ragged, concat_ranges, run_offsets
from tieout.llm.shards import shard_documents, get_shard_id
from tieout.llm.tasks import CachedBroadcast
from tieout.llm.tokens import ID_TYPE, Encoder

_PIECES_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, cost double, ids binary"
)


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a chunk, in token equivalents. For a transformer of width d, ``quadratic`` is about 1 / (6 d)."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def __call__(self, length):
        return length * (self.linear + self.quadratic * length)


class Placement(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
) -> DataFrame:
    """Tokenize documents, split them into chunks and assign each chunk a position in a sequence.

    Returns one row per chunk with ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id``, ``offset``, ``cost`` and token ``ids`` as little-endian 32-bit
    integers. Sequence ids are unique but not consecutive. The result is independent of input partitioning.

    Null or empty text yields only the end token, and long text yields as many chunks as needed. Rows
    with the same id are all packed, distinguished by a 0-based ``copy`` index. Ties are broken by
    smallest id and earliest sequence. Rows with a null id and all other columns are dropped. Empty input
    returns an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    shards = shard_documents(documents)
    broadcast_encoder = CachedBroadcast(documents.sparkSession, encoder)
    num_shards = shards.count

    def pack_shard(rows: pa.Table) -> pa.Table:
        doc_ids = rows["doc_id"].to_numpy()
        token_ids, doc_offsets = broadcast_encoder.value.encode(rows["text"])
        sizes = np.diff(doc_offsets)
        doc_indices, starts, lengths, sequences, offsets = np.array(
            sorted(place(sizes.tolist(), capacity, cost))
        ).T
        return pa.table(
            {
                "doc_id": doc_ids[doc_indices],
                "copy": concat_ranges(0, np.diff(run_offsets(doc_ids)))[doc_indices],
                "start": starts,
                "length": lengths,
                "doc_tokens": sizes[doc_indices],
                "sequence_id": sequences * num_shards + get_shard_id(rows),
                "offset": offsets,
                "cost": cost(lengths.astype(np.float64)),
                "ids": pack_ragged(
                    token_ids,
                    np.append(doc_offsets[doc_indices] + starts, len(token_ids)),
                ),
            }
        )

    return shards.apply(pack_shard, _PIECES_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with token ``ids``, chunk ``lengths`` for attention masking, and ``cost``.

    Sequences are padded to ``capacity`` unless their length is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
        F.sum("length").alias("filled"),
        F.sum("cost").alias("cost"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_length = (
        when(bit_count("filled") == 1, col("filled")).otherwise(capacity).cast("int")
    )
    padded_ids = rpad(
        token_ids,
        padded_length * ID_TYPE.itemsize,
        lit(np.array(padding_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("pieces.length").alias("lengths"),
        "cost",
    )


def place(
    sizes: Sequence[int], capacity: int, cost: AttentionCost
) -> Iterator[Placement]:
    """Bin-pack documents of the given sizes into the minimum number of sequences, splitting them as needed."""
    pending = [
        (-min(capacity, size - start), document, start)
        for document, size in enumerate(sizes)
        for start in range(0, size, capacity)
    ]
    heapq.heapify(pending)
    cost_heap = [
        (0.0, sequence, capacity)
        for sequence in range(math.ceil(sum(sizes) / capacity))
    ]
    # Sequences too full for the current chunk, most free space first. They move back to cost_heap as chunks get shorter.
    space_heap: list[tuple[int, float, int]] = []

    while pending:
        negated_length, document, start = heapq.heappop(pending)
        length = -negated_length
        while space_heap and -space_heap[0][0] >= length:
            negated_space, total_cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (total_cost, sequence, -negated_space))
        while cost_heap and cost_heap[0][2] < length:
            total_cost, sequence, free_space = heapq.heappop(cost_heap)
            heapq.heappush(space_heap, (-free_space, total_cost, sequence))
        if cost_heap:
            total_cost, sequence, free_space = heapq.heappop(cost_heap)
        else:
            negated_space, total_cost, sequence = heapq.heappop(space_heap)
            free_space = -negated_space
            heapq.heappush(pending, (free_space - length, document, start + free_space))
            length = free_space
        yield Placement(document, start, length, sequence, capacity - free_space)
        if free_space > length:
            heapq.heappush(
                cost_heap, (total_cost + cost(length), sequence, free_space - length)
            )
