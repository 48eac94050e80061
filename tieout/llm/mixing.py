"""Mixes sources according to target weights, favouring higher-quality documents.

Each source's word target is first filled with full epochs. The remainder is a weighted sample without
replacement, following Efraimidis and Spirakis (2006): each document gets an exponentially distributed
key divided by its quality, and documents are selected in key order until the target is reached.
Running sums are computed over equal-sized range partitions, so neither a very large source nor a very
large number of sources ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    nanvl,
    shiftrightunsigned,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tieout.llm.arrays import segment_sums, unpack_ragged
from tieout.llm.tasks import select_documents_with_id, apply_text_udf, settled
from tieout.llm.words import Words, is_ascii_letter
from tieout.plans.joins import broadcast_if_small, lookup_join
from tieout.plans.ordered import prepare_ordered_rows
from tieout.sources.scratch import checkpointed, create_literal_df, store_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]

_MIN_QUALITY = 1e-9


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget, ``share`` of the total word count, is allocated to sources by weight. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence assigned
    round-robin to the sources in code point order, nulls last. ``quality`` defaults to the squared
    fraction of letters in the words, which downweights junk text.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, the
    number of ``copies`` and the words ``taken``. Documents are never split, so each source ends within
    half a document of its target. The random draw depends only on ``seed`` and the ids, and ties are
    broken by smallest id.

    A null source is treated as a regular source. Null or empty text has size 0, and documents with null,
    NaN or non-positive quality are sampled last. Rows with the same id and source form one document,
    with their sizes summed. Rows with a null id and all other columns are dropped. Empty input returns
    an empty result.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weight_values or min(*weight_values, share, max_epochs) < 0:
        raise ValueError(
            "The mix needs weights, and neither they nor share and max_epochs may be negative"
        )
    doc_stats = settled(_measure_documents(documents, quality))
    sources = _with_weights(
        doc_stats.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    targets = broadcast_if_small(_with_targets(sources, share, max_epochs))

    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2**52
    keyed_df = doc_stats.select(
        "doc_id", "source", "size", (-log(uniform) / col("quality")).alias("key")
    )
    cumulative_df = lookup_join(
        prepare_ordered_rows(keyed_df, ["source"], ["key", "doc_id"])
        .with_sums("size")
        .rows,
        targets,
        ["source"],
    )
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    fits_remainder = col("size_before") + col("size") / 2 < col(
        "target"
    ) - epochs * col("source_size")
    copies = epochs + fits_remainder.cast("long")
    output_cols = "doc_id", "source", "size", "source_size", "target"
    return cumulative_df.select(
        *output_cols, copies.alias("copies"), (copies * col("size")).alias("taken")
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document according to its ``copies`` in the plan, preserving all columns."""
    repeats = plan.select(
        "doc_id", "source", explode(array_repeat(lit(0), col("copies").cast("int")))
    )
    join_condition = expr(
        "document.doc_id = repeat.doc_id AND CAST(document.source AS string) <=> repeat.source"
    )
    return (
        documents.alias("document")
        .join(repeats.alias("repeat"), join_condition)
        .select("document.*")
    )


def _measure_documents(documents: DataFrame, quality: Column | None) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` and a positive ``quality`` score for each document."""
    extra_cols = {} if quality is None else {"quality": quality.cast("double")}
    df = select_documents_with_id(
        documents, source=col("source").cast("string"), **extra_cols
    )
    df = df.withColumn(
        "words", apply_text_udf(_compute_word_stats, "size long, letter_share double")
    )
    quality_score = (
        F.pow("words.letter_share", 2)
        if quality is None
        else nanvl("quality", lit(0.0))
    )
    return df.groupBy("doc_id", "source").agg(
        F.sum("words.size").alias("size"),
        F.max(greatest(quality_score, lit(_MIN_QUALITY))).alias("quality"),
    )


def _compute_word_stats(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    data, offsets = unpack_ragged(texts)
    letter_counts = segment_sums(is_ascii_letter(data) | (data > 0x7F), offsets)
    letter_ratios = letter_counts / np.maximum(
        segment_sums(words.ends - words.starts, words.bounds), 1
    )
    return pa.StructArray.from_arrays(
        [words.counts, letter_ratios], ["size", "letter_share"]
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_literal_df(
            sources.sparkSession, weight_rows, "source string, weight double"
        )
        return lookup_join(sources, broadcast(weights_df), ["source"]).fillna(
            {"weight": 0.0}
        )
    flagged_df = sources.withColumns({"unnamed": isnull("source"), "sources": lit(1)})
    ranked_df = (
        prepare_ordered_rows(flagged_df, [], ["unnamed", "source"])
        .with_sums("sources")
        .rows
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        (col("sources_before") % len(weights)).cast("int"),
    )
    return ranked_df.select("source", "source_size", weight.alias("weight"))


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Allocate targets by water-filling: each source gets ``min(cap, weight * level)`` for a common level.

    Sources reach their caps in order of size per unit weight. Each source gives a candidate level by
    assuming that only the preceding sources are capped. No candidate exceeds the true level, and the
    first uncapped source gives it exactly, so the maximum is used.
    """
    sources_df = sources.withColumn(
        "size_per_weight", try_divide("source_size", "weight")
    )
    sources_df = sources_df.withColumn(
        "usable_size", expr("IF(weight > 0, source_size, 0)")
    )
    running_sums = prepare_ordered_rows(
        sources_df, [], ["size_per_weight", "source"]
    ).with_sums("source_size", "usable_size", "weight")
    remaining_budget = share * col("source_size_total") - max_epochs * col(
        "usable_size_before"
    )
    level = try_divide(remaining_budget, col("weight_total") - col("weight_before"))
    checkpointed_df, metrics = store_with_metrics(
        running_sums.rows, checkpointed, level=F.max(level)
    )
    target = least(
        col("source_size") * float(max_epochs),
        col("weight") * (metrics["level"] or 0.0),
    )
    return checkpointed_df.select("source", "source_size", target.alias("target"))
