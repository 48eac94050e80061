"""An exact edit distance join that avoids a cross join.

Strings are joined on *signatures*, chosen so that any two strings within k edits share at least one.
The edit distance is computed only for the resulting candidate pairs.

* Short strings use deletion signatures: every variant with up to k characters deleted (Bocek et al.,
  "Fast Similarity Search in Large Dictionaries", 2007). Strings that share one are nearly equal, so
  even a very common first name produces few candidates.
* Long strings would have too many deletion variants, so they are split into segments. Up to k edits
  affect at most k segments, and the rest appear in the other string, shifted by a few positions at most
  (Li et al., "Pass-Join", 2011). The number of signatures is independent of the string length.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, inline, length, levenshtein, lit

from tieout.plans.reshaping import get_shuffle_partitions

LONGEST_SHORT_TEXT = 32

_UNTOUCHED_SEGMENTS = 4
_EDIT_PATTERNS_SCHEMA = "array<struct<cut:int,growth:int,stretches:array<struct<start:int,stop:int,shift:int>>>>"


def edit_distance_join(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Return all pairs of strings in the same block whose edit distance is at most ``max_edits``.

    Both inputs have the columns ``block`` and ``text``. The result has one row per distinct ``block``,
    ``left_text`` and ``right_text``, with their ``distance`` in code points.
    """
    num_segments = max_edits + _UNTOUCHED_SEGMENTS

    def generate_signatures(df: DataFrame, max_length_delta: int) -> DataFrame:
        texts_df = (
            df.select("block", "text")
            .distinct()
            .repartition(get_shuffle_partitions(df.sparkSession), "text", "block")
        )
        # A string just over the length limit may match a short one, so it gets both kinds of signature.
        short_df = texts_df.where(length("text") <= LONGEST_SHORT_TEXT + max_edits)
        long_df = texts_df.where(length("text") > LONGEST_SHORT_TEXT)
        edit_patterns = list(
            _iter_edit_patterns(num_segments, max_edits, max_length_delta)
        )
        # Repeated characters produce duplicate signatures; deduplicate them to avoid fan-out in the join.
        return (
            _generate_deletion_signatures(short_df, max_edits)
            .distinct()
            .union(
                _generate_segment_signatures(
                    long_df, edit_patterns, num_segments
                ).distinct()
            )
        )

    return (
        generate_signatures(left, max_length_delta=max_edits)
        .withColumnRenamed("text", "left_text")
        .join(
            generate_signatures(right, max_length_delta=0)
            .withColumnRenamed("text", "right_text")
            .hint("merge"),
            ["signature", "block"],
        )
        .select("block", "left_text", "right_text")
        .withColumn("distance", levenshtein("left_text", "right_text", max_edits))
        .where("distance >= 0")
        .distinct()
    )


def _generate_deletion_signatures(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Hash each deletion variant. Characters are deleted left to right; a position past the end deletes nothing."""
    variants_df = texts_df.selectExpr("block", "text", "text AS rest", "1 AS position")
    for _ in range(max_edits):
        variants_df = variants_df.withColumn(
            "position", expr("explode(sequence(position, length(rest) + 1))")
        )
        variants_df = variants_df.withColumn(
            "rest", expr("overlay(rest, '', position, 1)")
        )
    return variants_df.selectExpr("block", "text", "xxhash64(rest) AS signature")


def _iter_edit_patterns(
    num_segments: int, num_edited: int, max_length_delta: int
) -> Iterator[dict]:
    """Yield the distinct edit patterns for each choice of edited segments and their length changes."""
    for cut_id, edited_segments in enumerate(
        combinations(range(num_segments), num_edited)
    ):
        span_bounds = list(
            zip(
                (0, *(segment + 1 for segment in edited_segments)),
                (*edited_segments, num_segments),
                strict=True,
            )
        )
        seen = set()
        for length_deltas in product(
            range(-max_length_delta, max_length_delta + 1), repeat=num_edited
        ):
            if sum(map(abs, length_deltas)) > max_length_delta:
                continue
            unedited_spans = [
                {"start": start, "stop": stop, "shift": shift if start < stop else 0}
                for (start, stop), shift in zip(
                    span_bounds, accumulate(length_deltas, initial=0), strict=True
                )
            ]
            dedup_key = (
                sum(length_deltas),
                *(span["shift"] for span in unedited_spans),
            )
            if dedup_key not in seen:
                seen.add(dedup_key)
                yield {
                    "cut": cut_id,
                    "growth": sum(length_deltas),
                    "stretches": unedited_spans,
                }


def _generate_segment_signatures(
    texts_df: DataFrame, edit_patterns: Sequence[dict], num_segments: int
) -> DataFrame:
    """Return one row per string and edit pattern, with a hash of the pattern's unedited spans."""

    def build_span_sql(index: int) -> str:
        start, stop = (
            f"int(stretches[{index}].{bound} * size DIV {num_segments})"
            for bound in ("start", "stop")
        )
        return f"substr(text, 1 + {start} + stretches[{index}].shift, {stop} - {start})"

    spans_sql = ", ".join(
        build_span_sql(index) for index in range(len(edit_patterns[0]["stretches"]))
    )
    return (
        texts_df.select(
            "*",
            inline(from_json(lit(json.dumps(edit_patterns)), _EDIT_PATTERNS_SCHEMA)),
        )
        .withColumn("size", expr("length(text) - growth"))
        .where("size >= 0")
        .selectExpr("block", "text", f"xxhash64(size, cut, {spans_sql}) AS signature")
    )
