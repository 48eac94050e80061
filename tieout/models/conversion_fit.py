"""Per-group least absolute deviations (LAD) regression of left amounts on right amounts.

No group is collected into a single task. Following Park and Klabjan, "An Aggregate and Iterative
Disaggregate Algorithm" (2016), Spark aggregates each group into a bounded grid of cells, and the
line is fitted to the cell centroids only. Two properties guarantee the result:

* the optimal error on the centroids is at most the optimal error on the original points, so it
  is a lower bound;
* no cell straddles a line evaluated so far, so the centroids give that line's exact error.

A group has converged when its line's error is within tolerance of the bound. Otherwise the next
iteration evaluates the best fit to the centroids, which splits the cells further.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    pandas_udf,
    sort_array,
)

from tieout.errors import VerificationError
from tieout.functions.shipping import register_pickle_by_value
from tieout.functions.values import is_finite
from tieout.models.line_fit import fit_lad_line, mean_absolute_error
from tieout.models.unpaired_points import UnpairedPoints
from tieout.plans.alignment import TablePair, named, slots
from tieout.plans.joins import lookup_join
from tieout.plans.pairing import PAIRS, plain_pairs, split_skewed_keys
from tieout.plans.reshaping import union_by_name
from tieout.sources.scratch import checkpointed, store_with_metrics, staged

register_pickle_by_value(__name__)

_MAX_PASSES = 40
_X_BANDS = 32
_LINE_EVALUATION_SCHEMA = (
    "mean_error double, lower_bound double, slope double, intercept double"
)


def fit_conversion(
    pair: TablePair,
    column_name: str,
    by: Sequence[str],
    *,
    min_pairs: int = 10,
    relative_tolerance: float = 0.005,
    absolute_tolerance: float = 0.002,
) -> DataFrame:
    """Fit a line per group of right-side ``by`` values, giving ``pairs``, ``slope``, ``intercept`` and ``mean_error``.

    The error exceeds the optimum by at most the two tolerances combined. The line is null for
    groups with fewer than ``min_pairs`` pairs or only one distinct right amount.
    """
    column = pair.shared(column_name)
    group_columns = pair.all_shared(by)
    group_keys = slots(group_columns)
    non_skewed, skewed = split_skewed_keys(
        pair.comparing([column]).where(is_finite(column.value.cast("double")))
    )
    points = checkpointed(
        plain_pairs(non_skewed, group_columns).select(
            *(
                attribute.right_trimmed.alias(attribute.slot)
                for attribute in group_columns
            ),
            column.right.cast("double").alias("x"),
            column.left.cast("double").alias("y"),
            col(PAIRS).alias("weight"),
        )
    )
    unpaired = UnpairedPoints.of(skewed, group_columns) if skewed else None
    groups = staged(
        union_by_name([points, unpaired.weights()] if unpaired else [points])
        .groupBy(*group_keys)
        .agg(
            F.sum("weight").alias("pairs"),
            F.min("x").alias("lowest"),
            F.max("x").alias("highest"),
        )
        .withColumn("lines", expr("array(struct(1D AS slope, 0D AS intercept))"))
    )
    is_fittable = (col("pairs") >= min_pairs) & expr("lowest < highest")
    results = [groups.where(~is_fittable).select(*group_keys, "pairs")]
    active_groups = groups.where(is_fittable)
    has_converged = (
        col("verdict.mean_error")
        <= col("verdict.lower_bound") * (1 + relative_tolerance) + absolute_tolerance
    )
    for _ in range(_MAX_PASSES):
        active_points = lookup_join(points, active_groups, group_keys, "inner")
        active_points = (
            active_points.unionByName(unpaired.sliced(active_groups))
            if unpaired
            else active_points
        )
        evaluated = _evaluate_lines(active_points, active_groups.columns)
        evaluated, metrics = store_with_metrics(
            evaluated, staged, unfinished=count_if(~has_converged)
        )
        results.append(
            evaluated.where(has_converged).selectExpr(
                *group_keys, "pairs", "lines[0] AS line", "verdict.mean_error"
            )
        )
        if not metrics["unfinished"]:
            return union_by_name(results).select(
                *named(group_columns),
                "pairs",
                "line.slope",
                "line.intercept",
                "mean_error",
            )
        next_lines = expr(
            "array_prepend(lines, struct(verdict.slope, verdict.intercept))"
        )
        active_groups = (
            evaluated.where(~has_converged)
            .withColumn("lines", next_lines)
            .drop("verdict")
        )
    raise VerificationError(
        f"Some groups are not within the slack after {_MAX_PASSES} passes"
    )


def _evaluate_lines(points: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Evaluate each group's latest line, ``lines[0]``, and add the result as ``verdict``.

    Points are bucketed into cells by x range, log2 of the residual, and their side of every line tried so far.
    """
    cell_keys = [
        f"width_bucket(asinh(x - lowest), 0, asinh(highest - lowest), {_X_BANDS})",
        "rint(log2(greatest(abs(y - lines[0].slope * x - lines[0].intercept), 1e-3)))",
        "transform(lines, line -> sign(y - line.slope * x - line.intercept))",
    ]
    centroid = "struct(sum(x * weight) / sum(weight) AS x, sum(y * weight) / sum(weight) AS y, sum(weight) AS weight)"
    udf_input = expr(
        "struct(cells.x, cells.y, cells.weight, lines[0].slope, lines[0].intercept)"
    )
    return (
        points.groupBy(*group_columns, *map(expr, cell_keys))
        .agg(expr(centroid).alias("cell"))
        .groupBy(*group_columns)
        .agg(sort_array(collect_list("cell")).alias("cells"))
        .withColumn(
            "verdict",
            pandas_udf(_compute_line_evaluations, _LINE_EVALUATION_SCHEMA)(udf_input),
        )
        .drop("cells")
    )


def _compute_line_evaluations(groups: pd.DataFrame) -> pd.DataFrame:
    evaluations = []
    for x, y, weights, slope, intercept in groups.itertuples(index=False):
        best_line = fit_lad_line(x, y, weights)
        errors = (
            mean_absolute_error(x, y, weights, *line)
            for line in ((slope, intercept), best_line)
        )
        evaluations.append((*errors, *best_line))
    return pd.DataFrame(
        evaluations, columns=["mean_error", "lower_bound", "slope", "intercept"]
    )
