"""Summarizes the pairs of skewed keys for a linear fit, without materializing them.

Within a key, every right amount x pairs with the same left amounts y. For one x, the lines fitted so
far split the sorted ys into a few bins, and cumulative sums give each bin's count and mean. A bin
lies on one side of every line, so as a single weighted point it has the total error of its pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    transform,
)

from tieout.plans.alignment import AlignedColumn, TablePair, slots
from tieout.plans.joins import lookup_join
from tieout.plans.ordered import prepare_ordered_rows
from tieout.plans.reshaping import union_by_name
from tieout.sources.scratch import checkpointed

# Extra bin edges at these offsets from the latest line capture the y distribution for the next fit.
_DISTANCES = [sign * 10.0**power for sign in (-1, 1) for power in range(-1, 5)] + [
    float("inf")
]


@dataclass(frozen=True)
class UnpairedPoints:
    """Each key's distinct ``xs`` (per group) and distinct ``ys``, with their row counts."""

    xs: DataFrame
    ys: DataFrame
    key: Sequence[str]
    group: Sequence[str]

    @classmethod
    def of(cls, pair: TablePair, group: Sequence[AlignedColumn]) -> UnpairedPoints:
        key_slots = slots(pair.keys)
        amount = pair.columns[0].value.cast("double")
        xs = pair.normalized(pair.right, [*pair.row_columns, *group]).groupBy(
            *key_slots, *slots(group), amount.alias("x")
        )
        ys = pair.left.rows.groupBy(*key_slots, amount.alias("y")).agg(
            count("*").alias("ys"), F.sum(amount).alias("sum")
        )
        return cls(
            checkpointed(xs.agg(count("*").alias("xs"))),
            checkpointed(ys),
            key_slots,
            slots(group),
        )

    def weights(self) -> DataFrame:
        """Return each group's ``x`` values with their pair counts as ``weight``."""
        left_counts = self.ys.groupBy(*self.key).agg(F.sum("ys").alias("ys"))
        return lookup_join(self.xs, left_counts, self.key, "inner").selectExpr(
            *self.group, "x", "xs * ys AS weight"
        )

    def sliced(self, groups: DataFrame) -> DataFrame:
        """Expand ``groups``, which must have ``lines``, to one row per bin with its ``x``, ``y`` and ``weight``."""
        predictions = expr("transform(lines, line -> line.slope * x + line.intercept)")
        bin_edges = array_union(
            predictions,
            transform(lit(_DISTANCES), lambda offset: predictions[0] + offset),
        )
        edge_rows = lookup_join(self.xs, groups, self.group, "inner").withColumn(
            "y", explode(bin_edges)
        )
        cumulative = (
            prepare_ordered_rows(
                union_by_name([edge_rows, self.ys]), self.key, ["y", "x", *self.group]
            )
            .with_sums("ys", "sum")
            .rows
        )
        edge_window = Window.partitionBy(*self.key, *self.group, "x").orderBy("y")
        bin_totals = {
            name: col(f"{name}_before")
            - lag(f"{name}_before", default=0).over(edge_window)
            for name in ("ys", "sum")
        }
        bins = cumulative.where("x IS NOT NULL").withColumns(bin_totals).where("ys > 0")
        return bins.selectExpr(
            *groups.columns, "x", "sum / ys AS y", "xs * ys AS weight"
        )
