"""Substring deduplication: remove passages found in an earlier document, using window length doubling.

A window can be a duplicate only if all of its sub-windows are. The first pass therefore counts all
short windows, and each later pass doubles the length and counts only the windows whose sub-windows
were all duplicates, until a shard has no candidates left. Passes exchange only fingerprints; the
text is shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tieout.llm.arrays import sizes_to_offsets, segment_sums, unpack_ragged
from tieout.llm.shards import (
    PARCELS,
    FingerprintAggregator,
    Shards,
    shard_documents,
    get_shard_id,
)
from tieout.llm.tasks import settled
from tieout.llm.words import Words
from tieout.sources.scratch import store_with_metrics

_TRIMMED_SCHEMA = "doc_id long, n_words long, n_removed long, text string"


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 13,
    first_length: int = 4,
    single_spaces: bool = False,
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Spans are matched against the original input. Doubling stops at ``window``, since any longer duplicate
    consists of duplicates of that length. Returns ``doc_id``, ``n_words``, ``n_removed`` and the remaining
    ``text``. Words keep their trailing whitespace or, with ``single_spaces``, are joined by one space.
    Windows are compared by their 64-bit fingerprints.

    Null or empty text has no words. Nothing is removed from a text shorter than the window, and repeats
    within a single text are preserved. Rows with the same id each produce an output row and are not
    deduplicated against each other. Rows with a null id and all other columns are dropped; empty input
    returns an empty DataFrame.
    """
    if not 1 <= first_length < window:
        raise ValueError("first_length must be at least 1 and less than the window")
    shards = shard_documents(documents)
    lengths = [
        *takewhile(
            lambda length: length < window, _iter_doubling_lengths(first_length)
        ),
        window,
    ]
    duplicate_filter = _build_duplicate_filter(shards)
    min_doc_id_agg = FingerprintAggregator(shards.count, np.minimum)
    requests_df = _emit_all_windows(shards, first_length)
    for length, next_length in pairwise(lengths[:-1]):
        requests_df = _emit_extended_windows(shards, requests_df, length, next_length)

    def build_requests(shard: pa.Table, replies: pa.Table) -> pa.Table:
        words = Words.of(shard["text"])
        is_start = _get_extended_start_mask(
            duplicate_filter, words, replies, lengths[-2], window
        )
        doc_ids = _get_word_doc_ids(shard, words)[is_start]
        return min_doc_id_agg.ask(
            get_shard_id(shard),
            _get_window_hashes(words, is_start, window),
            doc_ids,
            _pack_start_mask(is_start),
        )

    def remove_duplicate_spans(shard: pa.Table, replies: pa.Table) -> pa.Table:
        words = Words.of(shard["text"])
        is_start = _unpack_start_mask(words, replies)
        doc_ids = _get_word_doc_ids(shard, words)[is_start]
        is_start[is_start] = (
            min_doc_id_agg.totals(
                replies, _get_window_hashes(words, is_start, window), doc_ids
            )
            < doc_ids
        )
        removed = _get_coverage_mask(np.flatnonzero(is_start), window, len(words))
        text = (
            words.only(~removed).joined()
            if single_spaces
            else _include_whitespace(words, shard).only(~removed).joined(b"")
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_words": words.counts,
                "n_removed": segment_sums(removed, words.bounds),
                "text": text,
            }
        )

    full_windows_df = shards.apply_with(
        duplicate_filter.replies(requests_df), build_requests, PARCELS
    )
    return shards.apply_with(
        min_doc_id_agg.replies(full_windows_df), remove_duplicate_spans, _TRIMMED_SCHEMA
    )


def count_candidates_by_length(
    documents: DataFrame, first_length: int = 4
) -> Iterator[tuple[int, int]]:
    """Yield ``(length, candidate_count)``, doubling the window length until no candidates remain.

    Each candidate is counted once per shard. The result shows how long the duplicates in a corpus
    are, which helps when choosing the window size.
    """
    shards = shard_documents(documents)
    requests_df = _emit_all_windows(shards, first_length)
    for length in _iter_doubling_lengths(first_length):
        requests_df, metrics = store_with_metrics(
            requests_df, settled, candidates=F.sum(octet_length("figures"))
        )
        if not metrics["candidates"]:
            return
        yield length, metrics["candidates"]
        requests_df = _emit_extended_windows(shards, requests_df, length, 2 * length)


def _iter_doubling_lengths(first_length: int) -> Iterator[int]:
    return (first_length << level for level in count())


def _build_duplicate_filter(shards: Shards) -> FingerprintAggregator:
    """Build an approximate filter for repeated windows. Its only errors are false positives, which later passes remove."""
    return FingerprintAggregator(
        shards.count, figure_type=np.uint8, ceiling=2, rough=True
    )


def _emit_all_windows(shards: Shards, length: int) -> DataFrame:
    duplicate_filter = _build_duplicate_filter(shards)

    def build_requests(shard: pa.Table) -> pa.Table:
        words = Words.of(shard["text"])
        is_start = words.remaining >= length
        return duplicate_filter.ask(
            get_shard_id(shard),
            _get_window_hashes(words, is_start, length),
            note=_pack_start_mask(is_start),
        )

    return shards.apply(build_requests, PARCELS)


def _emit_extended_windows(
    shards: Shards, requests_df: DataFrame, length: int, next_length: int
) -> DataFrame:
    """Generate candidate windows of ``next_length`` from the candidates of ``length``."""
    duplicate_filter = _build_duplicate_filter(shards)

    def build_requests(shard: pa.Table, replies: pa.Table) -> pa.Table:
        words = Words.of(shard["text"])
        is_start = _get_extended_start_mask(
            duplicate_filter, words, replies, length, next_length
        )
        return duplicate_filter.ask(
            get_shard_id(shard),
            _get_window_hashes(words, is_start, next_length),
            note=_pack_start_mask(is_start),
        )

    return shards.apply_with(
        duplicate_filter.replies(requests_df), build_requests, PARCELS
    )


def _get_extended_start_mask(
    duplicate_filter: FingerprintAggregator,
    words: Words,
    replies: pa.Table,
    length: int,
    next_length: int,
) -> np.ndarray:
    """Return a mask of the words that start a ``next_length`` window whose ``length`` sub-windows are all duplicates."""
    is_start = _unpack_start_mask(words, replies)
    is_start[is_start] = (
        duplicate_filter.totals(replies, _get_window_hashes(words, is_start, length))
        > 1
    )
    prefix_counts = sizes_to_offsets(is_start)
    n_subwindows = next_length - length + 1
    is_start &= words.remaining >= next_length
    starts = np.flatnonzero(is_start)
    is_start[starts] = (
        prefix_counts[starts + n_subwindows] - prefix_counts[starts] == n_subwindows
    )
    return is_start


def _get_window_hashes(words: Words, is_start: np.ndarray, length: int) -> np.ndarray:
    return words.windows(length)[is_start] if is_start.any() else np.empty(0, np.uint64)


def _pack_start_mask(is_start: np.ndarray) -> bytes:
    """Serialize the candidate start mask as a bitmap for the same shard to read in the next pass."""
    return np.packbits(is_start).tobytes()


def _unpack_start_mask(words: Words, replies: pa.Table) -> np.ndarray:
    bitmap, _ = unpack_ragged(replies["note"])
    return (
        np.unpackbits(bitmap, count=len(words)).view(bool)
        if len(bitmap)
        else np.zeros(len(words), bool)
    )


def _get_word_doc_ids(shard: pa.Table, words: Words) -> np.ndarray:
    return np.repeat(shard["doc_id"].to_numpy(), words.counts)


def _get_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of ``size`` positions marking those covered by a window. ``starts`` must be distinct."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + length] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _include_whitespace(words: Words, shard: pa.Table) -> Words:
    """Extend each word over its trailing whitespace, and each text's first word over its leading whitespace too."""
    _, text_offsets = unpack_ragged(shard["text"])
    non_empty = np.flatnonzero(words.counts)
    starts = words.starts.copy()
    ends = np.roll(words.starts, -1)
    starts[words.bounds[non_empty]] = text_offsets[non_empty]
    ends[words.bounds[non_empty + 1] - 1] = text_offsets[non_empty + 1]
    return Words(words.data, starts, ends, words.bounds)
