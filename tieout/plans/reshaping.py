"""Reshaping helpers: unpivot columns, replicate rows by a count, and select the top N rows per group."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, struct

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
COPIES_PER_BLOCK = 1 << 18

_CELL = "__cell"
_BLOCK_START = "__block_start"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Repartitioning to an explicit number prevents adaptive execution from coalescing partitions that are
    small now but about to fan out.
    """
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def cell(**fields: Column) -> Column:
    """Build a struct with the given field names, to be passed to ``melt``."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def build_sparse_struct(
    names: Sequence[str], kept: str, expression: str | None = None
) -> Column:
    """Build a struct of the named columns with all but ``kept`` set to null, so that columns of any type can be unpivoted."""
    fields = (
        f"{(expression or name) if name == kept else f'IF(false, {name}, NULL)'} AS {name}"
        for name in names
    )
    return expr(f"struct({', '.join(fields)})")


def melt(
    rows: DataFrame, cells: Iterable[Column], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and non-null cell, with the ``keep`` columns followed by the cell's fields."""
    exploded_df = rows.select(*keep, explode(array(*cells)).alias(_CELL))
    return (
        exploded_df.where(f"{_CELL} IS NOT NULL").select("*", f"{_CELL}.*").drop(_CELL)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_numbered_copies(rows: DataFrame, copies: str, number: str) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, numbering the copies from 0.

    Each row is split into blocks of copies that are repartitioned before being exploded, so
    that no single task has to produce billions of rows.
    """
    blocks_df = rows.where(f"{copies} > 0").selectExpr(
        "*",
        f"explode(sequence(0L, {copies} - 1, {COPIES_PER_BLOCK})) AS {_BLOCK_START}",
    )
    block_end_sql = f"least({_BLOCK_START} + {COPIES_PER_BLOCK}, {copies}) - 1"
    return (
        blocks_df.repartition(get_shuffle_partitions(rows.sparkSession))
        .selectExpr(
            "*", f"explode(sequence({_BLOCK_START}, {block_end_sql})) AS {number}"
        )
        .drop(_BLOCK_START, copies)
    )


def repeat_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, and drop that column."""
    return explode_numbered_copies(rows, copies, "__copy").drop("__copy")


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number in ``place``.

    Spark optimizes this pattern into a limit that each task applies before the shuffle, so a skewed group
    shuffles only a few rows per task (for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return rows.withColumn("place", row_number).where(col("place") <= limit)
