"""Validate rows against a static reference table as they are loaded.

Workspace tables: ``exceptions``, ``scores`` and ``standing``, a deduplicated snapshot of the reference
table, sorted by key and taken when the job was first set up. Each batch scans the snapshot once,
reading only the row groups that overlap the batch's key ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64
from pyspark.sql.types import DateType, IntegralType, StringType

from tieout.functions.names import quoted
from tieout.functions.values import any_of, total
from tieout.plans.alignment import TablePair, named, slots
from tieout.plans.joins import broadcast_if_small, lookup_join
from tieout.sources.batch_tables import AppendTable
from tieout.sources.scratch import checkpointed
from tieout.sources.workspace import Workspace
from tieout.streaming.job import StreamJob

_MAX_KEY_RANGES = 32


def stream_load_check(
    pair: TablePair, load_column: str, workspace: Workspace
) -> StreamJob:
    """Classify incoming left rows against the static right table, and maintain counts per load.

    A row has a ``null_key``, has an ``unknown`` key, is the ``same`` as a right row, or has
    ``changed``. All rows except ``same`` ones are stored as exceptions with their ``row_class``.
    """
    load_key = quoted(pair.column(load_column).left_field.name)

    def count_by_class(incoming_df: DataFrame, exceptions_df: DataFrame) -> DataFrame:
        classified_df = exceptions_df.select(load_key, "row_class").union(
            incoming_df.select(load_key, lit("any"))
        )
        return classified_df.groupBy(load_key, "row_class").count()

    template_df = pair.left.original().withColumn("row_class", lit(""))
    exceptions_table = AppendTable(workspace, "exceptions", template_df.schema)
    scores_table = AppendTable(
        workspace, "scores", count_by_class(template_df, template_df).schema
    )
    reference_df = workspace.write_once("standing", lambda: _sort_by_key(pair)).toDF(
        *slots(pair.keys), "content"
    )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_pair = pair.with_rows(batch_df, pair.right.rows)
        exceptions_df = exceptions_table.append(
            _find_mismatched_rows(batch_pair, reference_df), batch_id
        )
        scores_table.append(
            count_by_class(batch_pair.left.original(), exceptions_df), batch_id
        )

    return StreamJob(
        workspace,
        pair.left.rows,
        "append",
        handle_batch,
        lambda: _summarize_loads(scores_table.read(), load_key),
    )


def _sort_by_key(pair: TablePair) -> DataFrame:
    key_columns = slots(pair.require_keys())
    distinct_df = (
        pair.keyed()
        .right.rows.select(*key_columns, pair.content(pair.right).alias("content"))
        .distinct()
    )
    sorted_df = distinct_df.repartitionByRange(
        *key_columns, xxhash64("content")
    ).sortWithinPartitions(*key_columns)
    return sorted_df.select(*named(pair.keys), "content")


def _key_range_predicate(keys: DataFrame) -> Column:
    """Build a pushdown predicate that covers all the keys with a few ranges on the first key column."""
    first_key = col(keys.columns[0])
    if not isinstance(keys.schema[0].dataType, (DateType, IntegralType, StringType)):
        return lit(True)
    ranges = keys.groupBy(spark_partition_id() % _MAX_KEY_RANGES).agg(
        F.min(first_key), F.max(first_key)
    )
    return any_of(
        first_key.between(min_key, max_key) for _, min_key, max_key in ranges.collect()
    )


def _find_mismatched_rows(pair: TablePair, reference_df: DataFrame) -> DataFrame:
    """Return the left rows that match no reference row, with their ``row_class``."""
    join_keys = slots(pair.keys)
    batch_keys = pair.keyed().left.rows.select(*join_keys)
    if batch_keys.dtypes[0] == reference_df.dtypes[0]:
        reference_df = reference_df.where(_key_range_predicate(batch_keys))
    lookup_df = checkpointed(
        lookup_join(
            reference_df,
            broadcast_if_small(batch_keys.distinct()),
            join_keys,
            "left_semi",
        )
    )
    known_keys = lookup_df.select(*join_keys, lit(True).alias("key_known")).distinct()
    incoming_df = pair.left.rows.withColumn("content", pair.content(pair.left))
    unmatched_df = lookup_join(
        incoming_df, lookup_df, [*join_keys, "content"], "left_anti"
    )
    row_class = (
        when(any_of(key.value.isNull() for key in pair.keys), "null_key")
        .when(col("key_known"), "changed")
        .otherwise("unknown")
    )
    return lookup_join(unmatched_df, known_keys, join_keys).select(
        *pair.left.original_columns(), row_class.alias("row_class")
    )


def _summarize_loads(class_counts: DataFrame, load_key: str) -> DataFrame:
    row_count, null_key_count, unknown_count, changed_count = (
        total("count", col("row_class") == name)
        for name in ("any", "null_key", "unknown", "changed")
    )
    return class_counts.groupBy(load_key).agg(
        row_count.alias("row_count"),
        null_key_count.alias("null_key_rows"),
        unknown_count.alias("unknown_rows"),
        (row_count - null_key_count - unknown_count - changed_count).alias("same_rows"),
        changed_count.alias("changed_rows"),
    )
