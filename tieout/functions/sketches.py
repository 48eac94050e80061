"""Fixed-size sketches for estimating cardinality and set similarity. All of them ignore nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    try_divide,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_K = 14
# The 2^13 smallest hashes take 64 KiB and give a Jaccard standard error of at most 0.006.
_THETA_LG_K = 13


def distinct_estimate(value: Column) -> Column:
    """Aggregate a column of any type into an approximate distinct count using HyperLogLog."""
    return hll_sketch_estimate(hll_sketch_agg(_hash_non_null(value), _HLL_LG_K))


def theta_sketch(value: Column) -> Column:
    """Aggregate a column into a theta sketch, which depends only on the set of distinct values."""
    return theta_sketch_agg(_hash_non_null(value), _THETA_LG_K)


def jaccard_estimate(left_sketch: Column, right_sketch: Column) -> Column:
    """Estimate the Jaccard similarity of two theta sketches; return 0 if either is empty or null.

    The intersection and union counts come from the same sample of the union, so equal sets give exactly 1.
    """
    union = theta_union(left_sketch, right_sketch, _THETA_LG_K)
    intersection = theta_intersection(
        union, theta_intersection(left_sketch, right_sketch)
    )
    return coalesce(
        try_divide(theta_sketch_estimate(intersection), theta_sketch_estimate(union)),
        lit(0.0),
    )


def _hash_non_null(value: Column) -> Column:
    return when(value.isNotNull(), xxhash64(value))
