"""Nearest-neighbour search by Euclidean distance, using one vantage-point tree per shard.

Each node splits its vectors at their median distance from a vantage point. By the triangle
inequality, the query's distance to that boundary is a lower bound on its distance to any vector on the
other side. That subtree is pruned if the bound times ``relaxation`` exceeds the query's k-th best
distance. A relaxation of 1 is exact; with a larger value, a missed neighbour is at most that factor
closer than the farthest one returned. Queries traverse the tree in blocks, so a leaf is scanned with
a single matrix product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    lit,
    row_number,
    size,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tieout.llm.arrays import run_offsets
from tieout.llm.vectors import (
    assign_block,
    explode_block_ids,
    to_embedding_matrix,
    filter_valid_vectors,
)

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_VALUES_PER_BATCH = 1 << 21
# Allows for floating-point cancellation when a squared distance is computed from a dot product.
_ROUNDING_MARGIN = 1e-10


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 1.5,
    shard_values: int = 1 << 19,
    leaf_size: int = 128,
) -> DataFrame:
    """Find the ``k`` nearest vectors to each query, excluding the vector with the query's own id.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id``
    and the exact distance as ``score``, with ties broken by smallest id. Every vector is indexed. Each
    shard and each query block holds about ``shard_values`` vector elements.

    Null, empty and zero vectors, and those with a null or non-finite element, are ignored. Only vectors
    with the query's dimension are candidates, and all are returned if there are fewer than ``k``. Rows
    are deduplicated by id, keeping the greatest valid vector. Rows with a null id and all other columns
    are dropped. The result is empty if either input is empty.
    """
    if k < 1 or leaf_size < 1 or relaxation < 1:
        raise ValueError("k, leaf_size and relaxation must be at least 1")
    num_shards = _estimate_partition_count(vectors, shard_values)
    num_blocks = _estimate_partition_count(queries, shard_values)
    index_df = _deduplicate_by_id(vectors).withColumn(
        "shard", assign_block("vec_id", num_shards)
    )
    query_df = _deduplicate_by_id(queries).withColumn(
        "block", assign_block("vec_id", num_blocks)
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _NEIGHBOUR_SCHEMA.empty_table()
        shard = shard.sort_by("vec_id")
        tree = build_vp_tree(
            shard["vec_id"].to_numpy(), to_embedding_matrix(shard), leaf_size
        )
        search = KnnSearch(
            block["vec_id"].to_numpy(), to_embedding_matrix(block), k, relaxation
        )
        search.visit(tree, np.arange(len(block)))
        return search.found()

    cogroup_keys = ("shard", "block", "size")
    index_groups = index_df.withColumn("block", explode_block_ids(num_blocks)).groupBy(
        *cogroup_keys
    )
    query_groups = query_df.withColumn("shard", explode_block_ids(num_shards)).groupBy(
        *cogroup_keys
    )
    candidates = index_groups.cogroup(query_groups).applyInArrow(
        search_shard, from_arrow_schema(_NEIGHBOUR_SCHEMA)
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, or 1 if there are none. Useful for tuning ``relaxation``."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(join_keys).join(
        retrieved_df.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return joined_df.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


@dataclass(frozen=True)
class LeafNode:
    ids: np.ndarray
    points: np.ndarray


@dataclass(frozen=True)
class InternalNode:
    """A split on distance from the vantage point: at most ``radius`` for ``inside``, at least that for ``outside``."""

    vantage: np.ndarray
    radius: float
    inside: InternalNode | LeafNode
    outside: InternalNode | LeafNode


def build_vp_tree(
    ids: np.ndarray, points: np.ndarray, leaf_size: int
) -> InternalNode | LeafNode:
    """Build a vantage-point tree, splitting by rank rather than by value so duplicates cannot unbalance it."""
    if len(ids) <= leaf_size:
        return LeafNode(ids, points)
    # Distances from a peripheral point have the widest spread, which improves pruning.
    vantage = points[np.argmax(_euclidean_distances(points, points[0]))].copy()
    distances = _euclidean_distances(points, vantage)
    halves = np.array_split(np.argsort(distances, kind="stable"), 2)
    return InternalNode(
        vantage,
        distances[halves[1][0]],
        *(build_vp_tree(ids[half], points[half], leaf_size) for half in halves),
    )


class KnnSearch:
    """Tracks the ``k`` nearest vectors found so far for each query in a block."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> None:
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.relaxation = relaxation
        self.best_ids = np.zeros((len(queries), k), np.int64)
        self.best_distances = np.full((len(queries), k), np.inf)
        self.compared = 0

    def visit(self, node: InternalNode | LeafNode, query_indices: np.ndarray) -> None:
        """Search the subtree for the given queries, visiting the child that contains each query first."""
        if not len(query_indices):
            return
        if isinstance(node, LeafNode):
            for batch in np.array_split(
                query_indices,
                math.ceil(len(query_indices) * node.points.size / _VALUES_PER_BATCH),
            ):
                self._scan(node, batch)
            return
        distances = _euclidean_distances(self.queries[query_indices], node.vantage)
        bounds = self.relaxation * (
            np.abs(distances - node.radius)
            - _ROUNDING_MARGIN * (distances + node.radius)
        )
        is_inside = distances <= node.radius
        self.visit(node.inside, query_indices[is_inside])
        self.visit(
            node.outside,
            query_indices[
                ~is_inside | ~(bounds > self.best_distances[query_indices, -1])
            ],
        )
        self.visit(
            node.inside,
            query_indices[
                ~is_inside & ~(bounds > self.best_distances[query_indices, -1])
            ],
        )

    def found(self) -> pa.Table:
        columns = (
            np.repeat(self.query_ids, self.k),
            self.best_ids.ravel(),
            self.best_distances.ravel(),
        )
        return pa.table(list(columns), schema=_NEIGHBOUR_SCHEMA).filter(
            np.isfinite(columns[-1])
        )

    def _scan(self, leaf: LeafNode, query_indices: np.ndarray) -> None:
        self.compared += len(query_indices) * len(leaf.ids)
        queries = self.queries[query_indices]
        squared_norm_sums = np.add.outer(_squares(queries), _squares(leaf.points))
        lower_bounds = (
            squared_norm_sums * (1 - _ROUNDING_MARGIN) - 2 * queries @ leaf.points.T
        )
        is_pruned = lower_bounds > self.best_distances[query_indices, -1:] ** 2
        rows, columns = np.nonzero(
            ~is_pruned & (self.query_ids[query_indices, None] != leaf.ids)
        )
        if len(rows):
            self._merge(
                query_indices[rows],
                leaf.ids[columns],
                _euclidean_distances(queries[rows], leaf.points[columns]),
            )

    def _merge(
        self, query_indices: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        unique_indices = np.unique(query_indices)
        query_indices = np.concatenate(
            [np.repeat(unique_indices, self.k), query_indices]
        )
        ids = np.concatenate([self.best_ids[unique_indices].ravel(), ids])
        distances = np.concatenate(
            [self.best_distances[unique_indices].ravel(), distances]
        )
        order = np.lexsort((ids, distances, query_indices))
        top_k = order[run_offsets(query_indices[order])[:-1, None] + np.arange(self.k)]
        self.best_ids[unique_indices], self.best_distances[unique_indices] = (
            ids[top_k],
            distances[top_k],
        )


def _estimate_partition_count(vectors: DataFrame, values_per_partition: int) -> int:
    return math.ceil(
        (vectors.agg(F.sum(array_size("embedding"))).first()[0] or 1)
        / values_per_partition
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    deduped_df = (
        filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    return deduped_df.withColumn("size", size("embedding"))


def _squares(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(_squares(left - right))
