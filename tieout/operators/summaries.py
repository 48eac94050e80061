"""Compact per-table summaries (fingerprints, sketches, Bloom filters) and comparisons based on them.

These are useful when the tables are in separate systems and data transfer between them is limited.
Each ``summarize`` function takes one side's rows, as returned by ``comparable_rows``.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    first,
    lit,
    pmod,
    sha2,
)

from tieout.functions.hashing import row_hash
from tieout.functions.names import quoted
from tieout.functions.sketches import jaccard_estimate, theta_sketch
from tieout.functions.values import total
from tieout.plans.alignment import AlignedColumn, Side, TablePair, named
from tieout.plans.joins import BROADCAST_LIMIT_BYTES
from tieout.sources.scratch import checkpointed, counted

# One Bloom filter block of eight 64-bit words per 24 rows: about 3 bytes per row and a 0.03% false positive rate.
_WORDS_PER_BLOCK = 8
_ROWS_PER_BLOCK = 24
# Memory used by a block and a digest in a broadcast hash table.
_BYTES_PER_BLOCK = 96
_BYTES_PER_DIGEST = 16


def comparable_rows(
    pair: TablePair, side: Side, columns: Sequence[AlignedColumn] | None = None
) -> DataFrame:
    """Return one side's trimmed rows with the common column names and types, without reading the other side."""
    columns = pair.row_columns if columns is None else columns
    return pair.hashable(side, columns).select(*named(columns))


def summarize_partitions(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ``row_count`` and a ``summary`` fingerprint that changes when its rows change.

    The fingerprint is built from sums of two independent row hashes. Sums are order-independent and
    support partial aggregation, and unlike with XOR, a row added twice does not cancel out.
    """
    hash_sums = (
        F.sum(row_hash(rows.schema, seed).cast("decimal(28,0)")) for seed in (1, 2)
    )
    fingerprint = sha2(concat_ws(":", count("*"), *hash_sums), 256)
    return rows.groupBy(*map(quoted, by)).agg(
        count("*").alias("row_count"), fingerprint.alias("summary")
    )


def compare_partitions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two ``summarize_partitions`` results, setting ``agrees`` for groups with matching fingerprints."""
    aligned_df = _align_summaries(left, right).withColumnsRenamed(
        {"left_summary": "left_print", "right_summary": "right_print"}
    )
    return aligned_df.withColumn("agrees", expr("left_print <=> right_print"))


def drop_equal_rows(pair: TablePair) -> TablePair:
    """Drop rows with equal counts on both sides to reduce the shuffle in a later row comparison.

    Only 16-byte digests are shuffled to identify mismatched rows, which a second scan then retrieves. This
    benefits wide rows. If there are too many mismatched digests to broadcast, the pair is returned unchanged.
    """
    schema = pair.common_schema()
    left_df, right_df = (
        pair.hashable(side).withColumn("digest", row_hash(schema, 1))
        for side in pair.sides
    )

    def select_signed_digests(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            "digest", row_hash(schema, 2).alias("check"), lit(sign).alias("sign")
        )

    net_counts_df = (
        select_signed_digests(left_df, 1)
        .union(select_signed_digests(right_df, -1))
        .groupBy("digest", "check")
        .agg(F.sum("sign").alias("gap"))
    )
    mismatched_df, mismatch_count = counted(
        net_counts_df.where("gap <> 0").select("digest"), checkpointed
    )
    if mismatch_count * _BYTES_PER_DIGEST > BROADCAST_LIMIT_BYTES:
        return pair
    return pair.with_rows(
        *(
            df.join(broadcast(mismatched_df), "digest", "semi").drop("digest")
            for df in (left_df, right_df)
        )
    )


def summarize_row_sets(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ``row_count`` and a theta sketch ``summary`` of its distinct rows (at most 64 KiB)."""
    sketch = theta_sketch(row_hash(rows.schema))
    return rows.groupBy(*map(quoted, by)).agg(
        count("*").alias("row_count"), sketch.alias("summary")
    )


def compare_row_sets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Estimate each group's ``overlap`` from two ``summarize_row_sets`` results.

    The overlap is the Jaccard similarity of the distinct rows: intersection size divided by union size.
    """
    overlap = jaccard_estimate(col("left_summary"), col("right_summary"))
    return (
        _align_summaries(left, right)
        .withColumn("overlap", overlap)
        .drop("left_summary", "right_summary")
    )


def summarize_keys(keys: DataFrame, row_count: int) -> DataFrame:
    """Build a blocked Bloom filter for up to ``row_count`` rows of ``keys``, with one row per block.

    The filter is a DataFrame, so it can be built, stored and probed in parallel and has no size limit.
    """
    num_blocks = max(1, ceil(row_count / _ROWS_PER_BLOCK))
    word_exprs = (
        expr(f"bit_or({_bit_mask_sql(word)}) AS word_{word}")
        for word in range(_WORDS_PER_BLOCK)
    )
    return (
        _add_bloom_hashes(keys, num_blocks)
        .groupBy("block")
        .agg(*word_exprs)
        .withColumn("blocks", lit(num_blocks))
    )


def keys_missing_from(keys: DataFrame, bloom_filter_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``keys`` that are definitely not in the Bloom filter, with their ``row_count``.

    A small filter is broadcast, so only the missing keys are shuffled. For a large filter, duplicate
    keys are aggregated before the shuffle join on ``block``.
    """
    first_block = bloom_filter_df.select("blocks").first()
    key_names = list(map(quoted, keys.columns))
    num_blocks = first_block["blocks"] if first_block else 1
    might_contain_sql = " AND ".join(
        f"(word_{word} & {_bit_mask_sql(word)}) <> 0"
        for word in range(_WORDS_PER_BLOCK)
    )

    def filter_missing(df: DataFrame, blocks_df: DataFrame) -> DataFrame:
        return df.join(blocks_df, "block", "left").where(
            f"({might_contain_sql}) IS NOT TRUE"
        )

    def count_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_names, "block", "bits").agg(
            count("*").alias("row_count")
        )

    hashed_df = _add_bloom_hashes(keys, num_blocks)
    can_broadcast = num_blocks * _BYTES_PER_BLOCK <= BROADCAST_LIMIT_BYTES
    missing_df = (
        count_by_key(filter_missing(hashed_df, broadcast(bloom_filter_df)))
        if can_broadcast
        else filter_missing(count_by_key(hashed_df), bloom_filter_df)
    )
    return missing_df.select(*key_names, "row_count")


def _add_bloom_hashes(keys: DataFrame, num_blocks: int) -> DataFrame:
    return keys.withColumns(
        {
            "block": pmod(row_hash(keys.schema, 1), num_blocks),
            "bits": row_hash(keys.schema, 2),
        }
    )


def _bit_mask_sql(word: int) -> str:
    """Return SQL for the single bit a key sets in a word of its block, selected by six bits of its hash."""
    return f"shiftleft(1L, int(shiftright(bits, {6 * word}) & 63))"


def _align_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    group_columns = left.columns[:-2]
    union_df = left.toDF(*group_columns, "left_rows", "left_summary").unionByName(
        right.toDF(*group_columns, "right_rows", "right_summary"),
        allowMissingColumns=True,
    )

    def first_non_null(name: str) -> Column:
        return first(name, ignorenulls=True).alias(name)

    count_exprs = total("left_rows").alias("left_rows"), total("right_rows").alias(
        "right_rows"
    )
    return union_df.groupBy(*map(quoted, group_columns)).agg(
        *count_exprs, first_non_null("left_summary"), first_non_null("right_summary")
    )
