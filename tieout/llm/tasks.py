"""Helpers for passing text and models to Spark tasks and checkpointing the results."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import DataType

from tieout.llm.arrays import iter_chunk_slices
from tieout.sources.scratch import checkpointed

TEXT_BATCH_BYTES = 2 << 20


class CachedBroadcast:
    """A broadcast value of bounded size that each Python worker deserializes once and caches across tasks.

    Unlike a plain broadcast, it can hold an instance of a class that the executors cannot import.
    """

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["pickled"])
            del cache["pickled"]
        return cache["value"]


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_documents_with_id(documents: DataFrame, **more: Column) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and the columns in ``more`` from rows with a non-null id."""
    extra_columns = [column.alias(name) for name, column in more.items()]
    valid_df = documents.where("doc_id IS NOT NULL")
    return valid_df.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_columns
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: DataType | str
) -> Column:
    """Apply ``func`` to the sanitized ``text`` column as an Arrow UDF, in chunks of bounded size."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts, TEXT_BATCH_BYTES)]
            or [func(texts)]
        )

    return arrow_udf(compute_batch, result_type)(sanitize_text())


def settled(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, then clean up the upstream shuffle files."""
    checkpointed_df = checkpointed(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df
