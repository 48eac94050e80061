"""Exact near-duplicate detection for embeddings, using int8 dot products as a prefilter.

Each unit vector x is quantized as s * q + e, with int8 codes q, a scale s and a known error |e|. Then

    dot(x, y)  <=  s_x s_y dot(q_x, q_y) + |e_x| + |e_y| + |e_x| |e_y|,

so pairs whose upper bound is below the threshold are pruned, and only the rest are recomputed in
double precision. Identical vectors are deduplicated first. The distinct vectors are partitioned into
blocks, and each pair of blocks is a *tile* processed by one task. A tile returns edge counts and a
spanning forest rather than every matching pair. No tile is skipped, so the number of dot products
is quadratic in the number of distinct vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, size

from tieout.llm.tasks import settled
from tieout.llm.vectors import (
    assign_block,
    explode_block_ids,
    to_embedding_matrix,
    filter_valid_vectors,
)
from tieout.plans.graphs import connected_components
from tieout.plans.joins import lookup_join
from tieout.sources.scratch import counted

_ROWS_PER_CHUNK = 128
# Allows for rounding error in the few single-precision operations that compute the bound.
_ROUNDING_MARGIN = 1e-5


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, block_values: int = 1 << 19
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and mark the smallest id per component as kept.

    Returns one row per ``vec_id`` with ``n_links`` (the number of similar vectors), ``component_id``
    (the smallest id in its connected component) and a ``kept`` flag. Each block holds about
    ``block_values`` vector elements.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Vectors of different dimensions never match, and identical valid vectors always do. Rows are
    deduplicated by id, keeping the greatest valid vector. Rows with a null id and all other columns
    are dropped. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    valid_df = (
        filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    deduped_df = valid_df.groupBy("embedding").agg(
        F.min("vec_id").alias("original"), count("*").alias("copies")
    )
    distinct_df = settled(deduped_df)
    num_blocks = math.ceil(
        (distinct_df.agg(F.sum(size("embedding"))).first()[0] or 1) / block_values
    )

    replicated_df = distinct_df.select(
        "*",
        assign_block("original", num_blocks).alias("block"),
        explode_block_ids(num_blocks).alias("partner"),
    )
    tiles = replicated_df.withColumns(
        {
            "low": least("block", "partner"),
            "high": greatest("block", "partner"),
            "size": size("embedding"),
        }
    )
    tile_results = tiles.groupBy("low", "high", "size").applyInArrow(
        lambda tile: _link_tile(tile, threshold),
        "original long, n_links long, root long",
    )
    forest, num_edges = counted(
        tile_results.groupBy("original", "root").agg(F.sum("n_links").alias("n_links")),
        settled,
    )

    link_stats = distinct_df.selectExpr(
        "original", "copies - 1 AS n_links", "original AS root"
    ).unionByName(forest)
    if num_edges:
        components = connected_components(forest.select("original", "root"))
        link_stats = link_stats.union(components.selectExpr("node", "0L", "component"))
    link_totals = link_stats.groupBy("original").agg(
        F.sum("n_links").alias("n_links"), F.min("root").alias("root")
    )
    canonical_ids = lookup_join(
        valid_df, distinct_df.drop("copies"), ["embedding"]
    ).drop("embedding")
    all_ids = vectors.select(col("vec_id").cast("long")).dropna().distinct()
    return all_ids.join(
        lookup_join(canonical_ids, link_totals, ["original"]), "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root, vec_id) = vec_id AS kept",
    )


@dataclass(frozen=True)
class QuantizedVectors:
    """Full-precision vectors and squared norms, with the int8 codes, scales and errors of their unit vectors."""

    exact: np.ndarray
    squares: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> QuantizedVectors:
        # Scaling by a power of two is exact and avoids overflow or underflow when squaring extreme values.
        exact = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        squared_norms = np.einsum("ij,ij->i", exact, exact)
        normalized = exact / np.sqrt(squared_norms)[:, None]
        scales = np.abs(normalized).max(axis=1) / 127
        codes = np.rint(normalized / scales[:, None]).astype(np.int8)
        return cls(
            exact,
            squared_norms,
            codes,
            scales,
            np.linalg.norm(normalized - codes * scales[:, None], axis=1),
        )

    def possible_links(
        self, num_probes: int, candidate_start: int, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of unpruned index pairs ``i < j``, where ``i < num_probes`` and ``j >= candidate_start``."""
        # BLAS has no integer matrix multiplication, but dot products of the codes are exact in these float types.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        codes = self.codes.astype(dtype)
        scales = self.scales.astype(dtype)
        # The product of two errors is at most the mean of their squares, so the bound splits into per-vector terms.
        slack = (self.errors + self.errors**2 / 2 + _ROUNDING_MARGIN).astype(dtype)
        for row_start in range(0, num_probes, _ROWS_PER_CHUNK):
            chunk = slice(row_start, min(row_start + _ROWS_PER_CHUNK, num_probes))
            col_start = max(row_start, candidate_start)
            bounds = codes[chunk] @ codes[col_start:].T
            bounds *= scales[col_start:]
            bounds *= scales[chunk, None]
            bounds += slack[col_start:]
            left, right = np.divmod(
                np.flatnonzero(bounds >= threshold - slack[chunk, None]),
                bounds.shape[1] or 1,
            )
            above_diagonal = left + row_start < right + col_start
            yield left[above_diagonal] + row_start, right[above_diagonal] + col_start

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute exact cosine similarities for index pairs, using one matrix product of only the referenced vectors."""
        rows, row_indices = _compact_indices(left)
        columns, column_indices = _compact_indices(right)
        dot_products = self.exact[rows] @ self.exact[columns].T
        return dot_products[row_indices, column_indices] / np.sqrt(
            self.squares[left] * self.squares[right]
        )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the edge count and smallest connected id for each vector that has a match in the tile."""
    tile = tile.sort_by([("block", "ascending"), ("original", "ascending")])
    ids, copies, blocks = (
        tile[name].to_numpy() for name in ("original", "copies", "block")
    )
    num_probes = np.sum(blocks == tile["low"][0].as_py())
    candidate_start = np.sum(blocks < tile["high"][0].as_py())
    vectors = QuantizedVectors.of(to_embedding_matrix(tile))
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left, right in vectors.possible_links(num_probes, candidate_start, threshold):
        is_similar = vectors.cosines(left, right) >= threshold
        left, right = left[is_similar], right[is_similar]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = _union_components(roots, left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.table(
        {"original": ids, "n_links": n_links, "root": min_ids[roots]}
    ).filter(n_links > 0)


def _compact_indices(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_present = np.bincount(indices) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[indices]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of a path-compressed union-find forest along the given edges."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
