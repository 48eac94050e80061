"""Helpers for validating embeddings, partitioning them into blocks and converting them to NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tieout.llm.arrays import to_contiguous


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null id and a finite, nonzero vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = vectors.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def assign_block(id_column: str, n_blocks: int) -> Column:
    """Assign rows to blocks by hashing their ids, so blocks are balanced regardless of the vector values."""
    return pmod(xxhash64(id_column), lit(n_blocks)).cast("int")


def explode_block_ids(n_blocks: int) -> Column:
    """Replicate each row once per block id."""
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def to_embedding_matrix(table: pa.Table) -> np.ndarray:
    """Return the embeddings as a float64 matrix. All embeddings must have the same dimension."""
    return (
        to_contiguous(table["embedding"])
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
