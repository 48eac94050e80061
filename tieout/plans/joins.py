"""Joins against a lookup table that has one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, octet_length, struct, xxhash64
from pyspark.sql.types import DataType

from tieout.functions.names import quoted
from tieout.functions.values import total
from tieout.sources.scratch import checkpointed, store_with_metrics

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_BYTES_PER_VALUE = 16


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table with one row per key. The join is null-safe.

    The first join key is a hash of all key columns, for two reasons. Adaptive execution splits a skewed
    partition only if both inputs come directly from a shuffle, and a table that was just grouped by the key
    would otherwise reuse that partitioning. Sorting is also fastest when the first key determines the order.
    """
    row_keys = [quoted(name) for name in on]
    lookup_keys = [f"__key{index}" for index in range(len(on))]
    common_types = _common_types(rows, lookup_df, on)

    def hash_keys(keys: Sequence[str]) -> Column:
        named_keys = zip(on, keys, strict=True)
        return xxhash64(
            *(
                col(key).cast(common_types[name]) if name in common_types else key
                for name, key in named_keys
            )
        )

    keys_equal = expr(
        " AND ".join(
            f"{row_key} <=> {lookup_key}"
            for row_key, lookup_key in zip(row_keys, lookup_keys, strict=True)
        )
    )
    renamed_df = lookup_df.withColumnsRenamed(dict(zip(on, lookup_keys, strict=True)))
    return rows.join(
        renamed_df, (hash_keys(row_keys) == hash_keys(lookup_keys)) & keys_equal, how
    ).drop(*lookup_keys)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup table, estimate its size, and add a broadcast hint only if it is small.

    Broadcasting avoids shuffling the other side of the join. A table over the limit is returned
    without the hint and uses a shuffle join.
    """
    return prepare_lookup_table(lookup_df)[0]


def prepare_lookup_table(lookup_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the result of ``broadcast_if_small`` and the table's estimated size in bytes."""
    checkpointed_df, metrics = store_with_metrics(
        lookup_df, checkpointed, size=total(_estimate_row_bytes(lookup_df))
    )
    return (
        broadcast(checkpointed_df)
        if metrics["size"] <= BROADCAST_LIMIT_BYTES
        else checkpointed_df
    ), metrics["size"]


def _common_types(
    rows: DataFrame, lookup_df: DataFrame, names: Sequence[str]
) -> dict[str, DataType]:
    """Return the widened type of each named column whose type differs between the two inputs."""
    mismatched_cols = [
        quoted(name)
        for name in names
        if rows.schema[name].dataType != lookup_df.schema[name].dataType
    ]
    widened_schema = (
        rows.select(*mismatched_cols).union(lookup_df.select(*mismatched_cols)).schema
        if mismatched_cols
        else []
    )
    return {field.name: field.dataType for field in widened_schema}


def _estimate_row_bytes(df: DataFrame) -> Column:
    row_string = struct(*map(quoted, df.columns)).cast("string")
    return octet_length(row_string) + _BYTES_PER_VALUE * len(df.columns)
