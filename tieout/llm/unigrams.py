"""Unigram document scoring with exact counts and add-one smoothing, as a baseline for more complex models."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, struct
from pyspark.sql.types import StructType

from tieout.functions.names import quoted
from tieout.llm.arrays import segment_sums
from tieout.llm.shards import (
    PARCELS,
    FingerprintAggregator,
    shard_documents,
    get_shard_id,
)
from tieout.llm.tasks import settled
from tieout.llm.words import Words
from tieout.sources.scratch import store_with_metrics

_STATS_SCHEMA = "n_tokens long, known_words long, log_counts double, kinds double"


def unigram_scores(
    documents: DataFrame, is_training: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Score every document using token counts from the training documents.

    Tokens are the ASCII-lowercased words plus one end token. Given N training tokens and vocabulary size V,
    a token seen c times has probability (c + 1) / (N + V + 1). Returns ``doc_id``, ``n_tokens``, ``n_known``,
    ``train_tokens``, the log10 probability as ``base_score``, and the columns in ``keep``. The vocabulary
    stays distributed across the cluster as 64-bit fingerprints.

    Null or empty text has only the end token, and a null ``is_training`` is treated as false. Rows with the same
    id are counted and scored separately. Rows with a null id are dropped; empty input returns an empty DataFrame.
    """
    passthrough = struct("doc_id", *map(quoted, keep))
    shards = shard_documents(
        documents, training=coalesce(is_training, lit(False)), kept=passthrough
    )
    word_counter = FingerprintAggregator(shards.count)

    def tokenize(shard: pa.Table) -> tuple[Words, np.ndarray]:
        words = Words.of(pc.ascii_lower(shard["text"]))
        return words, np.repeat(shard["training"].to_numpy(), words.counts)

    def build_requests(shard: pa.Table) -> pa.Table:
        words, training_mask = tokenize(shard)
        return word_counter.ask(get_shard_id(shard), words.fingerprints, training_mask)

    def compute_doc_stats(shard: pa.Table, replies: pa.Table) -> pa.Table:
        words, training_mask = tokenize(shard)
        counts = word_counter.totals(replies, words.fingerprints, training_mask)
        stats = {
            "n_tokens": words.counts + 1,
            "known_words": segment_sums(counts > 0, words.bounds),
            "log_counts": segment_sums(np.log10(counts + 1.0), words.bounds),
            # Each of a word's c training occurrences contributes 1/c, adding one to the vocabulary size in total.
            "kinds": segment_sums(training_mask / np.maximum(counts, 1), words.bounds),
        }
        return pa.table(
            {**{name: shard[name] for name in ("doc_id", "training", "kept")}, **stats}
        )

    base_schema = shards.rows.select("doc_id", "training", "kept").schema
    schema = StructType([*base_schema, *StructType.fromDDL(_STATS_SCHEMA)])
    stats_df, metrics = store_with_metrics(
        shards.apply_with(
            word_counter.replies(shards.apply(build_requests, PARCELS)),
            compute_doc_stats,
            schema,
        ),
        settled,
        ends=count_if("training"),
        tokens=expr("coalesce(sum(IF(training, n_tokens, 0)), 0)"),
        kinds=expr("coalesce(sum(kinds), 0)"),
    )
    end_token_in_vocab = int(metrics["ends"] > 0)
    log_denominator = math.log10(
        metrics["tokens"] + round(metrics["kinds"]) + end_token_in_vocab + 1
    )
    return stats_df.select(
        "doc_id",
        "n_tokens",
        (col("known_words") + end_token_in_vocab).alias("n_known"),
        lit(metrics["tokens"]).cast("long").alias("train_tokens"),
        (
            col("log_counts")
            + math.log10(metrics["ends"] + 1)
            - col("n_tokens") * log_denominator
        ).alias("base_score"),
        *(col("kept")[name].alias(name) for name in keep),
    )
