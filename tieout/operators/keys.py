"""Key checks: missing, duplicate and rekeyed records, orphaned references and candidate keys.

None of these checks pairs rows. They aggregate the unioned tables, so hot keys are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from tieout.functions.names import format_names
from tieout.functions.values import all_of, as_text, choose_by_index, total
from tieout.operators.rows import ONE_SIDED, count_distinct_rows_by_side, side_label
from tieout.plans.alignment import (
    IS_LEFT,
    AlignedColumn,
    TablePair,
    is_left,
    labels,
    named,
    side_counts,
    slots,
    summed_counts,
)
from tieout.plans.joins import lookup_join
from tieout.plans.ordered import prepare_ordered_rows
from tieout.plans.reshaping import union_by_name
from tieout.sources.scratch import create_literal_df, staged


def key_status_diff(pair: TablePair) -> DataFrame:
    """Return the row counts and ``outcome`` for each key.

    The outcome is ``null_key``, ``left_only``, ``right_only``, ``same`` if both sides have the same
    set of distinct rows for the key, or ``changed``.
    """
    outcome = (
        when(~all_of(key.value.isNotNull() for key in pair.require_keys()), "null_key")
        .when(expr("right_rows = 0"), "left_only")
        .when(expr("left_rows = 0"), "right_only")
        .when(expr("one_sided_variants = 0"), "same")
        .otherwise("changed")
    )
    return _count_rows_by_key(pair).select(
        *named(pair.keys), "left_rows", "right_rows", outcome.alias("outcome")
    )


def duplicate_key_report(pair: TablePair) -> DataFrame:
    """Report keys duplicated on either side, with counts of their distinct rows and of the pairs a join would produce."""
    return (
        _count_rows_by_key(pair.keyed())
        .where("left_rows > 1 OR right_rows > 1")
        .select(
            *named(pair.keys),
            "left_rows",
            "right_rows",
            "left_variants",
            "right_variants",
            expr("left_rows * right_rows AS pairs"),
            expr("left_variants > 1 OR right_variants > 1 AS conflicting"),
        )
    )


def missing_key_ranges(pair: TablePair, id_column: str) -> DataFrame:
    """Collapse one-sided ids into ranges, so that a missing batch appears as a single row.

    A range is a maximal run of adjacent ids, in the sorted ids of both tables, that only one side has.
    Ids in the same range are preceded by the same number of ids from the other side (gaps and islands).
    """
    id_col = pair.shared(id_column)
    id_counts = _count_rows_by_id(pair, id_col).withColumns(
        {"on_left": expr("int(left_rows > 0)"), "on_right": expr("int(right_rows > 0)")}
    )
    running_counts = (
        prepare_ordered_rows(id_counts, [], [id_col.slot])
        .with_sums("on_left", "on_right")
        .rows
    )
    range_id = expr("IF(right_rows = 0, on_right_before, on_left_before) AS run")
    return (
        running_counts.where(ONE_SIDED)
        .groupBy(side_label(expr("right_rows = 0")), range_id)
        .agg(
            F.min(id_col.slot).alias("first_id"),
            F.max(id_col.slot).alias("last_id"),
            count("*").alias("id_count"),
            expr("sum(left_rows + right_rows) AS row_count"),
        )
        .drop("run")
    )


def rekeyed_records(
    pair: TablePair, id_column: str, show: Sequence[str] = ()
) -> DataFrame:
    """Match ids that appear to be missing because the same content was migrated under a different id.

    The content is the compared columns. Two one-sided ids match if exactly one such id on each side has
    that content. The result has ``left_<id>``, ``right_<id>`` and the content columns named in ``show``.
    """
    id_col = pair.shared(id_column)
    content_cols = [column for column in pair.columns if column != id_col]
    unmatched_ids = _count_rows_by_id(pair, id_col).where(ONE_SIDED).select(id_col.slot)
    stacked_df = pair.filled(id_col).stacked([id_col, *content_cols])

    def get_unique_id(side_filter: Column) -> Column:
        ids = when(side_filter, id_col.value)
        return when(F.min(ids) == F.max(ids), F.min(ids))

    return (
        lookup_join(stacked_df, unmatched_ids, [id_col.slot], "left_semi")
        .groupBy(*slots(content_cols))
        .agg(
            get_unique_id(is_left()).alias("left_id"),
            get_unique_id(~is_left()).alias("right_id"),
        )
        .where("left_id IS NOT NULL AND right_id IS NOT NULL")
        .select(
            col("left_id").alias(f"left_{id_col.name}"),
            col("right_id").alias(f"right_{id_col.name}"),
            *named(pair.all_shared(show)),
        )
        .distinct()
    )


def candidate_key_check(pair: TablePair, max_columns: int = 2) -> DataFrame:
    """Evaluate every set of up to ``max_columns`` compared columns as a candidate key, reading each table once.

    For each set, report the number of rows with a null in it, distinct keys per side, shared keys and
    pairs that a join on it would produce, and whether it uniquely identifies every row (``is_key``).

    Each set is aggregated separately over the staged distinct rows. With grouping sets,
    a task would hold the combinations of all sets at once, each as wide as all the columns.
    """
    candidates = [
        key_cols
        for size in range(1, max_columns + 1)
        for key_cols in combinations(pair.columns, size)
    ]
    labels_by_id = {
        _grouping_id(pair.columns, key_cols): format_names(labels(key_cols))
        for key_cols in candidates
    }
    # Deduplicating rows across both sides first nearly halves the input to each aggregation.
    distinct_rows = staged(
        pair.stacked(pair.columns).groupBy(*slots(pair.columns)).agg(*side_counts())
    )

    def count_by_candidate(key_cols: Sequence[AlignedColumn]) -> DataFrame:
        candidate_id = (
            lit(_grouping_id(pair.columns, key_cols)).cast("long").alias("candidate")
        )
        all_non_null = all_of(column.value.isNotNull() for column in key_cols).alias(
            "complete"
        )
        counts = distinct_rows.groupBy(*slots(key_cols)).agg(*summed_counts())
        return counts.select(candidate_id, all_non_null, "left_rows", "right_rows")

    all_candidates_df = create_literal_df(
        pair.spark, [(candidate_id,) for candidate_id in labels_by_id], "candidate long"
    )
    label_map = map_from_arrays(
        lit(list(labels_by_id)), lit(list(labels_by_id.values()))
    ).cast("map<long,string>")
    is_complete = col("complete")
    return (
        union_by_name([*map(count_by_candidate, candidates), all_candidates_df])
        .groupBy("candidate")
        .agg(
            label_map[col("candidate")].alias("key_columns"),
            total("left_rows", ~is_complete).alias("left_null_rows"),
            total("right_rows", ~is_complete).alias("right_null_rows"),
            expr("count_if(complete AND left_rows > 0) AS left_keys"),
            expr("count_if(complete AND right_rows > 0) AS right_keys"),
            expr(
                "count_if(complete AND left_rows > 0 AND right_rows > 0) AS shared_keys"
            ),
            total(expr("left_rows * right_rows"), is_complete).alias("pairs"),
            expr(
                "count_if(NOT complete OR left_rows > 1 OR right_rows > 1) = 0 AS is_key"
            ),
        )
        .drop("candidate")
    )


def dependency_drift(pair: TablePair) -> DataFrame:
    """Find keys for which a compared column has a single value on one side but several on the other.

    Such functional dependencies, like "all versions of a contract have one product", are not enforced by either
    system. The ``outcome`` is ``broken`` if only the left rows conflict and ``mended`` if only the right
    ones do. ``left_values`` and ``right_values`` count the distinct non-null values.
    """
    key_slots = slots(pair.require_keys())
    exploded_values = posexplode(
        array(*(as_text(column.value) for column in pair.columns))
    ).alias("position", "value")
    return (
        pair.keyed()
        .stacked()
        .select(*key_slots, exploded_values, IS_LEFT)
        .where("value IS NOT NULL")
        .groupBy(*key_slots, "position", "value")
        .agg(*side_counts())
        .groupBy(*key_slots, "position")
        .agg(
            expr("count_if(left_rows > 0) AS left_values"),
            expr("count_if(right_rows > 0) AS right_values"),
        )
        .where(
            "least(left_values, right_values) = 1 AND greatest(left_values, right_values) > 1"
        )
        .select(
            *named(pair.keys),
            choose_by_index("position", labels(pair.columns)).alias("COL_NM"),
            "left_values",
            "right_values",
            expr("IF(left_values > 1, 'broken', 'mended') AS outcome"),
        )
    )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``column`` of ``table`` to ``target_column`` of ``target``, expected to hold on both sides."""

    table: TablePair
    column: str
    target: TablePair
    target_column: str


def orphan_reference_diff(relations: Mapping[str, ForeignKey]) -> DataFrame:
    """Report orphaned foreign keys on either side, and whether the migration introduced, inherited or cleared them.

    Child and parent rows are counted in one aggregation instead of being joined, so a hot
    key, even one referenced by a third of all rows, costs no more than any other.
    """

    def select_ids(
        relation_name: str, pair: TablePair, column_name: str, is_child: bool
    ) -> DataFrame:
        column = pair.shared(column_name)
        ids = pair.filled(column).stacked([column]).toDF("missing_id", IS_LEFT)
        return ids.withColumns(
            {"relation_name": lit(relation_name), "refers": lit(is_child)}
        )

    def count_orphans(side_filter: Column) -> Column:
        is_child = col("refers")
        return when(bool_or(side_filter & ~is_child), 0).otherwise(
            count_if(side_filter & is_child)
        )

    id_dfs = [
        df
        for name, fk in relations.items()
        for df in (
            select_ids(name, fk.table, fk.column, True),
            select_ids(name, fk.target, fk.target_column, False),
        )
    ]
    outcome = "CASE WHEN right_orphans = 0 THEN 'introduced' WHEN left_orphans = 0 THEN 'cleared' ELSE 'inherited' END"
    return (
        union_by_name(id_dfs)
        .groupBy("relation_name", "missing_id")
        .agg(
            count_orphans(is_left()).alias("left_orphans"),
            count_orphans(~is_left()).alias("right_orphans"),
        )
        .where("left_orphans > 0 OR right_orphans > 0")
        .withColumn("outcome", expr(outcome))
    )


def _grouping_id(
    columns: Sequence[AlignedColumn], key_cols: Sequence[AlignedColumn]
) -> int:
    """Return a bitmask of the columns not in ``key_cols``, with the first column as the most significant bit."""
    return sum(
        1 << bit
        for bit, column in enumerate(reversed(columns))
        if column not in key_cols
    )


def _count_rows_by_key(pair: TablePair) -> DataFrame:
    return (
        count_distinct_rows_by_side(pair)
        .groupBy(*slots(pair.keys))
        .agg(
            *summed_counts(),
            expr("count_if(left_rows > 0) AS left_variants"),
            expr("count_if(right_rows > 0) AS right_variants"),
            expr(f"count_if({ONE_SIDED}) AS one_sided_variants"),
        )
    )


def _count_rows_by_id(pair: TablePair, id_col: AlignedColumn) -> DataFrame:
    return (
        pair.filled(id_col).stacked([id_col]).groupBy(id_col.slot).agg(*side_counts())
    )
