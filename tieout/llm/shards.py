"""Partition documents into task-sized shards and aggregate values per fingerprint across the corpus.

A *shard* holds a few megabytes of documents, hash-partitioned by id so that no source or group of
duplicates causes skew. Each shard pre-aggregates its fingerprints, sends them in packed messages
(rows of ``PARCELS``) to the buckets that own them, and receives the global aggregates that differ
from its local ones. A fingerprint therefore costs one record per shard, however often it occurs.

Above about half a terabyte there are so many buckets that a message would hold only a few keys.
Aggregation then becomes two-level: intermediate reducers, called *relays*, each aggregate one key
range for one group of shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull

from tieout.llm.arrays import (
    sizes_to_offsets,
    pack_ragged,
    concat_ranges,
    run_offsets,
    hash_to_range,
    mix64,
    unpack_ragged,
)
from tieout.llm.tasks import select_documents_with_id

SHARD_BYTES = 4 << 20
MAX_DIRECT_BUCKETS = 1 << 16
PARCELS = "bucket int, shard int, keys binary, figures binary, note binary"

_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class Shards:
    """Sharded documents with ``shard``, ``doc_id`` and ``text`` columns. All passes in a plan reuse one shuffle."""

    rows: DataFrame
    count: int

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each shard's rows, sorted by id and text."""
        return self._grouped().applyInArrow(
            lambda rows: func(_sort_documents(rows)), schema
        )

    def apply_with(
        self,
        replies: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``apply``, but cogroup with ``replies`` and also pass each shard's replies to ``func``."""
        cogrouped = self._grouped().cogroup(replies.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda rows, shard_replies: func(_sort_documents(rows), shard_replies),
            schema,
        )

    def _grouped(self) -> GroupedData:
        # Generate new column ids so that Spark does not treat a later pass as an ambiguous self-join.
        return self.rows.toDF(*self.rows.columns).groupBy("shard")


def shard_documents(documents: DataFrame, **more: Column) -> Shards:
    """Measure the corpus and hash-partition the documents that have an id, with the extra columns in ``more``."""
    rows = select_documents_with_id(documents, **more)
    num_shards = get_num_shards(documents)
    return Shards(
        rows.select(
            pmod(xxhash64("doc_id"), lit(num_shards)).cast("int").alias("shard"), "*"
        ),
        num_shards,
    )


def get_num_shards(documents: DataFrame) -> int:
    """Return the number of shards needed for the documents' estimated size."""
    total_bytes = documents.agg(
        F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_ROW)
    ).first()[0]
    return math.ceil((total_bytes or 1) / SHARD_BYTES)


@dataclass(frozen=True)
class FingerprintAggregator:
    """Aggregates values (``figures``) per fingerprint across all shards, or counts occurrences if none are given.

    Values are capped at ``ceiling`` and shuffled as ``figure_type``. With ``rough``, only the bucket and 32
    bits of each fingerprint are sent, so about one in 3,000 collides with another and shares its aggregate.
    """

    shards: int
    combine: np.ufunc = np.add
    figure_type: type = np.int64
    ceiling: int = np.iinfo(np.int64).max
    rough: bool = False
    may_relay: bool = True

    @property
    def buckets(self) -> int:
        """The number of buckets a shard sends to. Each reducer receives about two shards' worth of keys."""
        return math.ceil(
            math.sqrt(self.shards / 2) if self._is_relayed else self.shards / 2
        )

    def ask(
        self,
        shard: int,
        fingerprints: np.ndarray,
        figures: np.ndarray | None = None,
        note: bytes = b"",
    ) -> pa.Table:
        """Pre-aggregate a shard's fingerprints and pack them into one message per non-empty bucket.

        ``note`` is an opaque payload that is echoed in the replies, unless there are no fingerprints.
        """
        if figures is None:
            keys, aggregates = np.unique(self._keys(fingerprints), return_counts=True)
        else:
            keys, aggregates, _ = self._fold(self._keys(fingerprints), figures)
        buckets = self._buckets_of(keys)
        offsets = run_offsets(buckets)
        # Vary the message that carries the note by shard, to avoid skew towards one bucket.
        is_after_note = np.arange(len(offsets)) > shard % max(len(offsets) - 1, 1)
        return pa.table(
            {
                "bucket": buckets[offsets[:-1]].astype(np.int32),
                "shard": np.full(len(offsets) - 1, shard, np.int32),
                "keys": pack_ragged(keys.astype(self._key_type, copy=False), offsets),
                "figures": pack_ragged(self._narrowed(aggregates), offsets),
                "note": pack_ragged(
                    np.frombuffer(note, np.uint8), len(note) * is_after_note
                ),
            }
        )

    def replies(self, messages: DataFrame) -> DataFrame:
        """Reply to each message with the global aggregates that differ from its own and a bitmap of their keys."""
        if self._is_relayed:
            return self._relayed_replies(messages)

        def reduce_bucket(bucket: pa.Table) -> pa.Table:
            _, aggregates, inverse_indices = self._fold(*self._opened(bucket))
            return self._answered(bucket, aggregates[inverse_indices])

        return messages.groupBy("bucket").applyInArrow(reduce_bucket, PARCELS)

    def totals(
        self,
        replies: pa.Table,
        fingerprints: np.ndarray,
        figures: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each fingerprint's global aggregate. Requires the exact inputs that the shard passed to ``ask``."""
        keys, aggregates, inverse_indices = self._fold(
            self._keys(fingerprints), figures
        )
        replies = replies.sort_by("bucket")
        bit_offsets, _ = _get_bit_offsets(run_offsets(self._buckets_of(keys)))
        is_changed = np.unpackbits(unpack_ragged(replies["keys"])[0]).view(bool)[
            bit_offsets
        ]
        aggregates[is_changed] = unpack_ragged(replies["figures"], self.figure_type)[0]
        return aggregates[inverse_indices]

    def merged(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys in the messages, in ascending order, and their aggregates."""
        return self._fold(*self._opened(messages))[:2]

    @property
    def _is_relayed(self) -> bool:
        return self.may_relay and self.shards > 2 * MAX_DIRECT_BUCKETS

    @property
    def _is_shortened(self) -> bool:
        return self.rough and not self._is_relayed

    @property
    def _key_type(self) -> type:
        return np.uint32 if self._is_shortened else np.uint64

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        if not self._is_shortened:
            return fingerprints
        return (
            hash_to_range(fingerprints, self.buckets).view(np.uint64) << np.uint64(32)
        ) | fingerprints.astype(np.uint32)

    def _buckets_of(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys >> np.uint64(32)
            if self._is_shortened
            else hash_to_range(keys, self.buckets)
        )

    def _fold(
        self, keys: np.ndarray, figures: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Reduce by key, returning the distinct keys, their aggregates and the inverse indices of the input keys."""
        order = np.argsort(keys)
        keys = keys[order]
        offsets = run_offsets(keys)
        sizes = np.diff(offsets)
        aggregates = (
            sizes
            if figures is None
            else self.combine.reduceat(figures[order], offsets[:-1], dtype=np.int64)
        )
        inverse_indices = np.empty(len(keys), np.int32)
        inverse_indices[order] = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        return keys[offsets[:-1]], self._narrowed(aggregates), inverse_indices

    def _narrowed(self, figures: np.ndarray) -> np.ndarray:
        return np.minimum(figures, self.ceiling).astype(self.figure_type, copy=False)

    def _relayed_replies(self, messages: DataFrame) -> DataFrame:
        """Compute replies in two levels, with each relay acting as a shard in an aggregation of its key range."""
        num_key_ranges = self.buckets
        group_size = 2 * self.buckets
        relay_aggregator = replace(
            self,
            shards=2 * math.ceil(self.shards / group_size),
            rough=False,
            may_relay=False,
        )

        def group_by_relay() -> GroupedData:
            relay_expr = (
                f"int(shard DIV {group_size} * {num_key_ranges} + bucket) AS relay"
            )
            return (
                messages.toDF(*messages.columns)
                .selectExpr("*", relay_expr)
                .groupBy("relay")
            )

        def pre_aggregate(relay: pa.Table) -> pa.Table:
            keys, values = self._opened(relay)
            outgoing = relay_aggregator.ask(
                relay["relay"][0].as_py(), mix64(keys), values
            )
            buckets = (
                outgoing["bucket"].to_numpy() * num_key_ranges
                + relay["bucket"][0].as_py()
            )
            return outgoing.set_column(0, "bucket", pa.array(buckets))

        def build_shard_replies(relay: pa.Table, replies: pa.Table) -> pa.Table:
            keys, values = self._opened(relay)
            return self._answered(
                relay, relay_aggregator.totals(replies, mix64(keys), values)
            )

        relay_replies = relay_aggregator.replies(
            group_by_relay().applyInArrow(pre_aggregate, PARCELS)
        )
        return (
            group_by_relay()
            .cogroup(relay_replies.groupBy("shard"))
            .applyInArrow(build_shard_replies, PARCELS)
        )

    def _opened(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return (
            unpack_ragged(messages["keys"], self._key_type)[0],
            unpack_ragged(messages["figures"], self.figure_type)[0],
        )

    def _answered(self, messages: pa.Table, global_values: np.ndarray) -> pa.Table:
        local_values, offsets = unpack_ragged(messages["figures"], self.figure_type)
        is_changed = global_values != local_values
        bit_offsets, byte_offsets = _get_bit_offsets(offsets)
        bitmap = np.zeros(8 * byte_offsets[-1], bool)
        bitmap[bit_offsets] = is_changed
        return pa.table(
            {
                **{name: messages[name] for name in ("bucket", "shard", "note")},
                "keys": pack_ragged(np.packbits(bitmap), byte_offsets),
                "figures": pack_ragged(
                    global_values[is_changed], sizes_to_offsets(is_changed)[offsets]
                ),
            }
        )


def get_shard_id(rows: pa.Table) -> int:
    return rows["shard"][0].as_py()


def _get_bit_offsets(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's bit offset and the messages' byte offsets in a bitmap where messages are byte-aligned."""
    sizes = np.diff(offsets)
    byte_offsets = sizes_to_offsets((sizes + 7) // 8)
    return concat_ranges(8 * byte_offsets[:-1], sizes), byte_offsets


def _sort_documents(rows: pa.Table) -> pa.Table:
    return rows.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()
