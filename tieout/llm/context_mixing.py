"""A bit-level language model based on Mahoney's context mixing (2005).

Text is normalized to lowercase words joined by spaces, followed by an end marker. For each bit, one
*predictor* per context length looks up how often a 0 and a 1 followed that exact context. A *mixer*
sums their logits using weights that a gate selects by bit position and confidence, and a *calibration*
stage adjusts the sum based on the preceding bits of the byte. Both are trained online in mini-batches.

The only corpus statistic the model needs is the frequency of each *event*: a byte and the five bytes
before it. Spark counts the events in all training texts, and training makes one pass over the distinct
events, weighted by count. The counts are exact, so they grow with the corpus. They are broadcast if they
fit within the broadcast limit. Otherwise, the long-context counts stay distributed, bucketed by a hash of
the last three context bytes. The costs of the *common* events are then broadcast, up to the same limit, and
those of the *rare* events are computed in their buckets. In both cases, texts are scored where they are read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, sha2, unhex, xxhash64

from tieout.functions.names import quoted
from tieout.llm.arrays import (
    sizes_to_offsets,
    sigmoid,
    sliding_uint64,
    pack_ragged,
    iter_chunk_slices,
    run_offsets,
    mix64,
    segment_sums,
    unpack_ragged,
)
from tieout.llm.shards import (
    PARCELS,
    FingerprintAggregator,
    get_num_shards,
    get_shard_id,
)
from tieout.llm.tasks import (
    TEXT_BATCH_BYTES,
    CachedBroadcast,
    apply_text_udf,
    settled,
    sanitize_text,
)
from tieout.llm.words import Words
from tieout.plans.joins import BROADCAST_LIMIT_BYTES, lookup_join
from tieout.sources.scratch import store_with_metrics

CONTEXT_LENGTHS = (1, 2, 3, 4, 5)

_HISTORY = max(CONTEXT_LENGTHS)
_EVENT_MASK = np.uint64((1 << 8 * (_HISTORY + 1)) - 1)
# Contexts of at least this length each map to a single bucket; shorter ones are few enough to broadcast.
_HOME_LENGTH = 3
_SHORT_LENGTHS = tuple(length for length in CONTEXT_LENGTHS if length < _HOME_LENGTH)
_LONG_LENGTHS = CONTEXT_LENGTHS[len(_SHORT_LENGTHS) :]
_BYTES_PER_KEY = 16
_MOST_SHARDS_PER_LANE = 4096
# Words never contain a newline, so it can serve as both the start padding and the end marker.
_MARK = "\n"
_PRIOR_COUNT = 0.3
_CONFIDENCE_LEVELS = 6
_GATES = 8 * _CONFIDENCE_LEVELS**2
_LOGIT_LIMIT = 16
_KNOTS = 2 * _LOGIT_LIMIT + 2
_MIXER_RATE, _REFINER_RATE = 0.06, 0.05
_EVENTS_PER_STEP = 1024
_EVENTS_PER_PARCEL_RUN = 2_000_000
_BUCKETS_PER_LEARNER, _MOST_LEARNERS, _SUM_SLICES = 10, 1024, 256
_MEMO_BITS = 22

EventBatches = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ContextCounts:
    """Sorted (context, next byte) ``keys``, with the cumulative count ``before`` each key.

    Bytes that share a bit prefix are adjacent, so a bit's count is the difference of two prefix sums.
    """

    keys: np.ndarray
    before: np.ndarray

    @classmethod
    def of(
        cls, events: np.ndarray, weights: np.ndarray, lengths: Sequence[int]
    ) -> ContextCounts:
        return cls.folded(
            _context_keys(events, lengths).ravel(), np.tile(weights, len(lengths))
        )

    @classmethod
    def folded(cls, keys: np.ndarray, weights: np.ndarray) -> ContextCounts:
        order = np.argsort(keys)
        offsets = run_offsets(keys[order])
        return cls(keys[order[offsets[:-1]]], sizes_to_offsets(weights[order])[offsets])

    def with_bucket(self, events: np.ndarray, weights: np.ndarray) -> ContextCounts:
        """Combine these short-context counts with the long-context counts of a bucket's events."""
        long_counts = ContextCounts.of(events, weights, _LONG_LENGTHS)
        return ContextCounts(
            np.append(self.keys, long_counts.keys),
            np.append(self.before[:-1], self.before[-1] + long_counts.before),
        )

    def seen(self, events: np.ndarray) -> np.ndarray:
        """Return the counts of zeros and ones in each bit's context, each indexed by (predictor, bit, event)."""
        keys, inverse = np.unique(
            _context_keys(events, CONTEXT_LENGTHS).ravel(), return_inverse=True
        )

        def count_below(limits: np.ndarray) -> np.ndarray:
            return self.before[np.searchsorted(self.keys, limits)]

        low = count_below(keys >> 8 << 8)
        high = count_below((keys | 0xFF) + 1)
        bit_counts = np.empty((2, 8, len(keys)), np.float32)
        for bit, shift in enumerate(range(7, -1, -1)):
            middle = count_below((keys >> shift | 1) << shift)
            is_one = (keys >> shift & 1).astype(bool)
            bit_counts[0, bit], bit_counts[1, bit] = middle - low, high - middle
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return np.ascontiguousarray(
            bit_counts.take(inverse.reshape(len(CONTEXT_LENGTHS), -1), axis=2).swapaxes(
                1, 2
            )
        )


class Mixer:
    """Gated mixing weights and calibration curves, stored in a single ``parameters`` vector."""

    def __init__(self, parameters: np.ndarray | None = None) -> None:
        weight_count = len(CONTEXT_LENGTHS) * _GATES
        if parameters is None:
            parameters = np.append(
                np.full(weight_count, 1 / len(CONTEXT_LENGTHS)), np.zeros(256 * _KNOTS)
            )
        self.parameters = parameters.astype(np.float32)
        self._rates = np.where(
            np.arange(len(parameters)) < weight_count, _MIXER_RATE, _REFINER_RATE
        )
        self._squares = np.ones(len(parameters))

    def predict(self, features: PredictorOutputs) -> np.ndarray:
        """Return the log odds that each bit is 1."""
        return self._forward(features)[1]

    def learn(self, features: PredictorOutputs, weights: np.ndarray) -> None:
        """Run a forward pass, then apply one Adagrad update."""
        mixed_logits, calibrated_logits, knots, fraction = self._forward(features)
        mixer_errors, errors = (
            (sigmoid(logits) - features.bits) * weights
            for logits in (mixed_logits, calibrated_logits)
        )

        def scatter_add(
            indices: np.ndarray, values: np.ndarray, size: int
        ) -> np.ndarray:
            return np.bincount(indices.ravel(), values.ravel(), size)

        gradient = np.concatenate(
            [
                *(
                    scatter_add(features.gates, mixer_errors * logits, _GATES)
                    for logits in features.opinions
                ),
                scatter_add(knots, errors * (1 - fraction), 256 * _KNOTS)
                + scatter_add(knots + 1, errors * fraction, 256 * _KNOTS),
            ]
        )
        self._squares += gradient**2
        self.parameters -= self._rates * gradient / np.sqrt(self._squares)

    def _forward(self, features: PredictorOutputs) -> tuple[np.ndarray, ...]:
        weights, curves = np.split(self.parameters, [len(CONTEXT_LENGTHS) * _GATES])
        mixed_logits = (
            weights.reshape(-1, _GATES).take(features.gates, axis=1) * features.opinions
        ).sum(axis=0)
        position = np.clip(mixed_logits, -_LOGIT_LIMIT, _LOGIT_LIMIT) + _LOGIT_LIMIT
        lower_knot = np.floor(position)
        knots = features.nodes * _KNOTS + lower_knot.astype(np.intp)
        fraction = position - lower_knot
        return (
            mixed_logits,
            mixed_logits
            + curves.take(knots) * (1 - fraction)
            + curves.take(knots + 1) * fraction,
            knots,
            fraction,
        )


@dataclass(frozen=True)
class PredictorOutputs:
    """Predictor outputs for the eight bits of each event. Arrays are indexed by bit, then event."""

    bits: np.ndarray
    nodes: np.ndarray
    opinions: np.ndarray
    gates: np.ndarray

    @classmethod
    def of(
        cls, events: np.ndarray, counts: ContextCounts, leave_out: bool = False
    ) -> PredictorOutputs:
        """Compute the outputs for ``events``. With ``leave_out``, use leave-one-out counts to simulate unseen text."""
        bits, nodes = _extract_bits(events)
        zeros, ones = counts.seen(events)
        if leave_out:
            zeros = zeros - (bits == 0)
            ones = ones - (bits == 1)
        totals = zeros + ones
        logits = np.log(
            (ones + np.float32(_PRIOR_COUNT)) / (zeros + np.float32(_PRIOR_COUNT))
        )
        levels = np.minimum(
            np.log2(7 * totals[-2:] + 1.5) / 3, _CONFIDENCE_LEVELS - 1
        ).astype(np.intp)
        return cls(
            bits,
            nodes,
            logits,
            (levels[0] * _CONFIDENCE_LEVELS + levels[1]) * 8 + np.arange(8)[:, None],
        )


@dataclass(frozen=True)
class EventCosts:
    """A lookup table of sorted ``events`` and their ``costs`` in bits."""

    events: np.ndarray
    costs: np.ndarray

    def event_bits(self, events: np.ndarray) -> np.ndarray:
        """Return the cost in bits of each event's predicted byte, or NaN if the event is not in the table."""
        if not len(self.events):
            return np.full(len(events), np.nan, np.float32)
        indices = np.searchsorted(self.events, events).clip(max=len(self.events) - 1)
        return np.where(
            self.events[indices] == events, self.costs[indices], np.float32(np.nan)
        )


@dataclass(frozen=True)
class BucketedCounts:
    """Distinct ``events`` and their ``counts``, with one row per ``bucket`` of the ``census`` aggregator."""

    rows: DataFrame
    census: FingerprintAggregator
    common: EventCosts


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model. ``counts`` covers all contexts, or only the short ones if the long ones are in ``buckets``."""

    counts: ContextCounts
    mixer: Mixer
    buckets: BucketedCounts | None = None

    def event_bits(self, events: np.ndarray) -> np.ndarray:
        """Return the cost in bits of each event's predicted byte."""
        if self.buckets:
            raise ValueError(
                "This model's counts are spread over the cluster; use score_texts"
            )
        costs = np.empty(len(events), np.float32)
        for start in range(0, len(events), _EVENTS_PER_STEP):
            features = PredictorOutputs.of(
                events[start : start + _EVENTS_PER_STEP], self.counts
            )
            error_logits = self.mixer.predict(features) * (
                1 - 2 * features.bits
            ).astype(np.float32)
            nats = np.maximum(error_logits, 0) + np.log1p(np.exp(-np.abs(error_logits)))
            costs[start : start + _EVENTS_PER_STEP] = nats.sum(
                axis=0, dtype=np.float64
            ) / math.log(2)
        return costs


def train_context_mixer(
    documents: DataFrame, broadcast_bytes: int = BROADCAST_LIMIT_BYTES
) -> ContextMixingModel:
    """Train on the full text of every row. ``broadcast_bytes`` controls where counts are stored without affecting scores.

    Null or empty text contributes only the end marker, and rows are not deduplicated. If the input is
    empty, every byte costs eight bits.
    """
    aggregator = FingerprintAggregator(get_num_shards(documents), may_relay=False)
    num_partitions = min(
        math.ceil(aggregator.buckets / _BUCKETS_PER_LEARNER), _MOST_LEARNERS
    )
    events, metrics = store_with_metrics(
        _count_events(documents, aggregator)
        .repartition(num_partitions)
        .sortWithinPartitions("bucket"),
        settled,
        long_keys=expr("coalesce(sum(long_keys), 0)"),
    )
    is_distributed = metrics["long_keys"] * _BYTES_PER_KEY > broadcast_bytes
    counts = _collect_counts(
        events, _SHORT_LENGTHS if is_distributed else CONTEXT_LENGTHS
    )
    broadcast_counts = CachedBroadcast(documents.sparkSession, counts)

    def train_mixer(buckets: EventBatches) -> np.ndarray:
        mixer = Mixer()
        for bucket_events, weights in buckets:
            context_counts = (
                broadcast_counts.value.with_bucket(bucket_events, weights)
                if is_distributed
                else broadcast_counts.value
            )
            for start in range(0, len(bucket_events), _EVENTS_PER_STEP):
                batch = slice(start, start + _EVENTS_PER_STEP)
                mixer.learn(
                    PredictorOutputs.of(
                        bucket_events[batch], context_counts, leave_out=True
                    ),
                    weights[batch].astype(np.float64),
                )
        return np.append(mixer.parameters, 1)

    parameter_sums, (num_mixers,) = np.split(
        _sum_partition_vectors(events, train_mixer, len(Mixer().parameters) + 1), [-1]
    )
    mixer = Mixer(parameter_sums / num_mixers) if num_mixers else Mixer()
    if not is_distributed:
        return ContextMixingModel(counts, mixer)
    common_costs = _precompute_frequent_costs(
        events, broadcast_counts, mixer, broadcast_bytes // _BYTES_PER_KEY
    )
    return ContextMixingModel(
        counts, mixer, BucketedCounts(events, aggregator, common_costs)
    )


def score_texts(documents: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Add ``score`` (the log10 probability of the full text) and ``bits_per_byte`` columns.

    Existing columns with those names are replaced. Every row is kept and scored independently, so
    identical texts get the same score. Null or empty text is scored as just the end marker.
    """
    if model.buckets:
        scored_df = _score_with_buckets(documents, model)
    else:
        scored_df = documents.withColumn(
            "score", _score_texts(documents.sparkSession, model)
        )
    bits = col("score.bits")
    return scored_df.withColumns(
        {"score": bits * -math.log10(2), "bits_per_byte": bits / col("score.bytes")}
    )


def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's events as a ragged array. An event packs six bytes in order, with the predicted byte most significant."""
    words = Words.of(pc.ascii_lower(texts)).joined()
    data, offsets = unpack_ragged(
        pc.binary_join_element_wise(_MARK * _HISTORY, words, _MARK, "")
    )
    is_full_window = np.ones(len(data), bool)
    is_full_window[offsets[1:, None] - np.arange(1, _HISTORY + 1)] = False
    return (sliding_uint64(data) & _EVENT_MASK)[
        is_full_window
    ], offsets - _HISTORY * np.arange(len(offsets))


class _Scorer:
    """Scores texts on a worker, caching the costs of recent events because most of them recur."""

    def __init__(self, model: ContextMixingModel | EventCosts) -> None:
        self._model = model

    @cached_property
    def _memo(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(1 << _MEMO_BITS, ~_EVENT_MASK), np.zeros(
            1 << _MEMO_BITS, np.float32
        )

    def costs(self, texts: pa.Array) -> pa.StructArray:
        events, offsets = extract_events(texts)
        cached_events, cached_costs = self._memo
        slots = _hash_to_index(events, _MEMO_BITS)
        costs = cached_costs.take(slots)
        cache_misses = np.flatnonzero(cached_events.take(slots) != events)
        new_events, inverse = np.unique(events[cache_misses], return_inverse=True)
        new_costs = self._model.event_bits(new_events)
        new_slots = _hash_to_index(new_events, _MEMO_BITS)
        costs[cache_misses], cached_events[new_slots], cached_costs[new_slots] = (
            new_costs[inverse],
            new_events,
            new_costs,
        )
        rare_indices = cache_misses[np.isnan(new_costs)[inverse]]
        costs[rare_indices] = 0
        rare_events = pack_ragged(
            events[rare_indices], np.searchsorted(rare_indices, offsets)
        )
        return pa.StructArray.from_arrays(
            [segment_sums(costs, offsets), np.diff(offsets), rare_events],
            ["bits", "bytes", "rare"],
        )


def _score_texts(spark: SparkSession, model: ContextMixingModel | EventCosts) -> Column:
    """Return a struct of each text's ``bytes``, the total ``bits`` of events with a known cost, and the remaining ``rare`` events."""
    broadcast_scorer = CachedBroadcast(spark, _Scorer(model))
    return apply_text_udf(
        lambda texts: broadcast_scorer.value.costs(texts),
        "bits double, bytes long, rare binary",
    )


def _precompute_frequent_costs(
    events: DataFrame, short_counts: CachedBroadcast, mixer: Mixer, limit: int
) -> EventCosts:
    """Compute the costs of up to ``limit`` of the most frequent events, ranked by the bit length of their counts."""

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, weights in _iter_buckets(batches):
            bit_lengths, num_events = np.unique(
                np.frexp(weights)[1], return_counts=True
            )
            yield pa.record_batch({"digits": bit_lengths, "kinds": num_events})

    histogram = (
        events.mapInArrow(build_histogram, "digits int, kinds long")
        .groupBy("digits")
        .sum("kinds")
        .collect()
    )
    cutoffs = (
        cutoff
        for cutoff, _ in histogram
        if sum(
            num_events for bit_length, num_events in histogram if bit_length >= cutoff
        )
        <= limit
    )
    min_bit_length = min(cutoffs, default=math.inf)

    def compute_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_events, weights in _iter_buckets(batches):
            common_events = _keys_to_ngram_events(
                np.sort(
                    _census_keys(bucket_events[np.frexp(weights)[1] >= min_bit_length])
                )
            )
            costs = ContextMixingModel(
                short_counts.value.with_bucket(bucket_events, weights), mixer
            ).event_bits(common_events)
            yield pa.record_batch(
                {"events": [common_events.tobytes()], "costs": [costs.tobytes()]}
            )

    cost_table = events.mapInArrow(
        compute_costs, "events binary, costs binary"
    ).toArrow()
    common_events = unpack_ragged(cost_table["events"], np.uint64)[0]
    costs = unpack_ragged(cost_table["costs"], np.float32)[0]
    order = np.argsort(common_events)
    return EventCosts(common_events[order], costs[order])


def _score_with_buckets(documents: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Add a ``score`` struct with each text's ``bits`` and ``bytes``. Only its rare events are shuffled into shards.

    Shards are split into groups by ``lane``, and the buckets are replicated per group to limit each task's fan-in.
    """
    digest = unhex(sha2(sanitize_text(), 256))
    common_costs = _score_texts(documents.sparkSession, model.buckets.common).alias(
        "costs"
    )
    partial_scores_df = settled(
        documents.select(
            digest.alias("digest"),
            xxhash64("doc_id", "text").alias("shard"),
            common_costs,
        ).select("digest", "shard", "costs.*")
    )
    num_shards = get_num_shards(partial_scores_df.selectExpr("rare AS text"))
    sharded_df = partial_scores_df.withColumn(
        "shard", pmod("shard", lit(num_shards)).cast("int")
    )
    aggregator = replace(model.buckets.census, figure_type=np.uint8, ceiling=0)
    num_replicas = math.ceil(
        num_shards / min(2 * aggregator.shards, _MOST_SHARDS_PER_LANE)
    )
    broadcast_model = CachedBroadcast(
        documents.sparkSession, (model.counts, model.mixer)
    )

    def group_by_shard() -> GroupedData:
        return sharded_df.toDF(*sharded_df.columns).groupBy("shard")

    def build_requests(rows: pa.Table) -> pa.Table:
        events = np.sort(unpack_ragged(rows["rare"], np.uint64)[0])
        return aggregator.ask(
            get_shard_id(rows), _census_keys(events[run_offsets(events)[:-1]])
        )

    def compute_costs(requests: pa.Table, bucket: pa.Table) -> pa.Table:
        (counts, mixer), (keys, offsets) = broadcast_model.value, unpack_ragged(
            requests["keys"], np.uint64
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        costs = ContextMixingModel(
            counts.with_bucket(*_opened(bucket)), mixer
        ).event_bits(_keys_to_ngram_events(keys))
        return pa.table(
            {
                "shard": requests["shard"],
                "home": requests["bucket"],
                "costs": pack_ragged(costs[inverse], offsets),
            }
        )

    def sum_costs(rows: pa.Table, responses: pa.Table) -> pa.Table:
        events, offsets = unpack_ragged(rows["rare"], np.uint64)
        events, inverse = np.unique(events, return_inverse=True)
        costs = np.empty(len(events), np.float32)
        costs[np.argsort(_census_keys(events))] = unpack_ragged(
            responses.sort_by("home")["costs"], np.float32
        )[0]
        bits = rows["bits"].to_numpy() + segment_sums(costs[inverse], offsets)
        return pa.table(
            {"digest": rows["digest"], "bits": bits, "bytes": rows["bytes"]}
        )

    grouped_requests = (
        group_by_shard()
        .applyInArrow(build_requests, PARCELS)
        .withColumn("lane", col("shard") % num_replicas)
        .groupBy("bucket", "lane")
    )
    grouped_counts = model.buckets.rows.selectExpr(
        "*", f"explode(sequence(0, {num_replicas - 1})) AS lane"
    ).groupBy("bucket", "lane")
    responses_df = grouped_requests.cogroup(grouped_counts).applyInArrow(
        compute_costs, "shard int, home int, costs binary"
    )
    cogrouped = group_by_shard().cogroup(responses_df.groupBy("shard"))
    costs_df = settled(
        cogrouped.applyInArrow(sum_costs, "digest binary, bits double, bytes long")
    )
    text_scores_df = costs_df.groupBy(col("digest").alias("bits_per_byte")).agg(
        expr("struct(min(bits) AS bits, min(bytes) AS bytes) AS score")
    )
    # Reuse the two output column names in the join to avoid collisions with the caller's columns.
    keyed_df = documents.drop("score").withColumn("bits_per_byte", digest)
    return lookup_join(
        keyed_df, text_scores_df.hint("merge"), ["bits_per_byte"]
    ).select(
        *map(quoted, dict.fromkeys([*documents.columns, "score", "bits_per_byte"]))
    )


def _hash_to_index(values: np.ndarray, bits: int) -> np.ndarray:
    hashes = values * np.uint64(0x9E3779B97F4A7C15)
    hashes >>= np.uint64(64 - bits)
    return hashes.view(np.int64)


def _extract_bits(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits of each event's predicted byte and, for each bit, the preceding bits prefixed with a sentinel 1."""
    prefixed_bytes = (events >> np.uint64(8 * _HISTORY)).astype(np.intp) | 0x100
    shifts = np.arange(7, -1, -1)[:, None]
    bits = (prefixed_bytes >> shifts) & 1
    nodes = prefixed_bytes >> (shifts + 1)
    return bits.astype(np.int8), nodes


def _context_keys(events: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
    """Pack a key for each length and event. From high to low bits: context length, context, predicted byte."""
    lengths = np.array(lengths, np.uint64)[:, None]
    contexts = (events & (_EVENT_MASK >> 8)) >> (8 * (_HISTORY - lengths))
    return lengths << 56 | contexts << 8 | events >> 8 * _HISTORY


def _census_keys(events: np.ndarray) -> np.ndarray:
    """Encode events as keys whose upper 32 bits, which select the bucket, depend only on the context suffix."""
    contexts = events & (_EVENT_MASK >> 8)
    bucket_hashes = mix64(contexts >> 8 * (_HISTORY - _HOME_LENGTH)) & ~_EVENT_MASK
    return bucket_hashes | contexts << 8 | events >> 8 * _HISTORY


def _keys_to_ngram_events(keys: np.ndarray) -> np.ndarray:
    return (keys & _EVENT_MASK) >> 8 | (keys & 0xFF) << 8 * _HISTORY


def _opened(buckets: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        unpack_ragged(buckets["events"], np.uint64)[0],
        unpack_ragged(buckets["counts"], np.int64)[0],
    )


def _iter_buckets(batches: Iterator[pa.RecordBatch]) -> EventBatches:
    return (
        _opened(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    )


def _collect_counts(events: DataFrame, lengths: Sequence[int]) -> ContextCounts:
    """Aggregate the counts for the given context lengths across all buckets and collect them to the driver."""

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_events, weights in _iter_buckets(batches):
            counts = ContextCounts.of(bucket_events, weights, lengths)
            yield pa.record_batch(
                {"key": counts.keys.view(np.int64), "seen": np.diff(counts.before)}
            )

    totals = (
        events.mapInArrow(count_contexts, "key long, seen long")
        .groupBy("key")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    return ContextCounts.folded(
        totals["key"].to_numpy().view(np.uint64), totals["seen"].to_numpy()
    )


def _count_events(documents: DataFrame, aggregator: FingerprintAggregator) -> DataFrame:
    """Return the distinct events of all texts with their counts, packed into one row per bucket."""

    def pack_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> list[pa.RecordBatch]:
        events, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        return aggregator.ask(0, _census_keys(events), counts).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            for row_slice in iter_chunk_slices(batch["text"], 2 * TEXT_BATCH_BYTES):
                partial_counts.append(
                    np.unique(
                        extract_events(batch["text"][row_slice])[0], return_counts=True
                    )
                )
                if (
                    sum(len(events) for events, _ in partial_counts)
                    > _EVENTS_PER_PARCEL_RUN
                ):
                    yield from pack_counts(partial_counts)
                    partial_counts = []
        if partial_counts:
            yield from pack_counts(partial_counts)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        keys, counts = aggregator.merged(bucket)
        # Sort by hash because online learning needs the events in pseudorandom order.
        order = np.argsort(mix64(keys))
        events, counts = _keys_to_ngram_events(keys[order]), counts[order]
        num_long_keys = len(ContextCounts.of(events, counts, _LONG_LENGTHS).keys)
        events, counts = (
            pack_ragged(values, [0, len(keys)]) for values in (events, counts)
        )
        return pa.table(
            {
                "bucket": bucket["bucket"][:1],
                "events": events,
                "counts": counts,
                "long_keys": [num_long_keys],
            }
        )

    partial_counts_df = documents.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, PARCELS
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        merge_counts, "bucket int, events binary, counts binary, long_keys long"
    )


def _sum_partition_vectors(
    events: DataFrame, train_fn: Callable[[EventBatches], np.ndarray], size: int
) -> np.ndarray:
    """Run ``train_fn`` on each partition of ``events`` and sum the resulting vectors of length ``size``, slice by slice."""
    offsets = np.linspace(0, size, _SUM_SLICES + 1).astype(np.int64)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has_events = False

        def iter_partition_buckets() -> EventBatches:
            nonlocal has_events
            for bucket in _iter_buckets(batches):
                has_events = True
                yield bucket

        vector = train_fn(iter_partition_buckets()).astype(np.float32)
        if has_events:
            yield pa.record_batch(
                {
                    "slice": np.arange(_SUM_SLICES),
                    "values": pack_ragged(vector, offsets),
                }
            )

    def sum_slice(partials: pa.Table) -> pa.Table:
        total = (
            unpack_ragged(partials["values"], np.float32)[0]
            .reshape(len(partials), -1)
            .sum(axis=0, dtype=np.float64)
        )
        return pa.table(
            {
                "slice": partials["slice"][:1],
                "values": [total.astype(np.float32).tobytes()],
            }
        )

    schema = "slice long, values binary"
    slices = (
        events.mapInArrow(train_partition, schema)
        .groupBy("slice")
        .applyInArrow(sum_slice, schema)
        .toArrow()
    )
    return (
        unpack_ragged(slices.sort_by("slice")["values"], np.float32)[0]
        if len(slices)
        else np.zeros(size, np.float32)
    )
