"""Mines a short list of human-readable rules that explains most mismatched cells.

A rule maps a condition on the old row to a transformation of one column. As in associative
classification (Liu, Hsu and Ma, 1998), all rules with minimum support are counted and ranked, each
mismatched cell is assigned to the best rule that explains it, and rules left with too few cells are
pruned. Related rules are merged, and unexplained cells are reported.

Support is a fraction of a column's mismatched cells, and each cell has only a few explanations, so
the lists of frequent values and rules collected to the driver stay small regardless of table size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.types import FractionalType

from tieout.functions.hashing import row_hash
from tieout.functions.values import any_of, as_text, total
from tieout.models.transformations import (
    Line,
    infer_transformations,
    fit_line_through_points,
    shown,
    spelled_out,
)
from tieout.operators.mismatches import column_mismatch_summary
from tieout.plans.alignment import AlignedColumn, Side, TablePair, slots
from tieout.plans.joins import lookup_join, prepare_lookup_table
from tieout.plans.pairing import PAIRS, weighted_pairs
from tieout.plans.reshaping import cell, melt, get_shuffle_partitions
from tieout.sources.scratch import checkpointed, create_literal_df, store_with_metrics

ALWAYS = "always"
UNEXPLAINED = "unexplained"
NO_RULE = "no rule applies"
CONFLICTING = "the key has different rows on both sides"

_RULE = ["COL_NM", "condition", "transformation"]
_RULE_SCHEMA = "COL_NM string, condition string, transformation string"
_BUCKETS_PER_SEGMENT = 16
_RELIABLE_HIT_RATE = 0.8
# Approximate description length of an unexplained cell, in bits. A rule with hit rate p saves
# -log2(p) fewer bits per cell, since it does not identify which of its matching pairs changed.
_BITS_PER_CELL = 16


@dataclass(frozen=True)
class Rule:
    """A rule, with counts of the mismatched ``cells`` it explains and the ``pairs`` that meet its condition."""

    column: str
    condition: str
    transformation: str
    cells: int
    pairs: int

    @property
    def hit_rate(self) -> float:
        return self.cells / self.pairs

    @property
    def is_recoding(self) -> bool:
        """Whether the rule applies to a single old value of its own column, like an entry in a mapping table."""
        return (
            self.condition.upper().startswith(f"{self.column} ")
            and " and " not in self.condition
        )

    @property
    def wording(self) -> tuple[str, str, str]:
        return self.column, self.condition, self.transformation

    @property
    def rank(self) -> tuple:
        """Sort key: reliable rules first, then most bits saved, then shortest condition."""
        saved_bits = self.cells * (_BITS_PER_CELL + log2(self.hit_rate))
        return (
            self.hit_rate < _RELIABLE_HIT_RATE,
            -saved_bits,
            len(self.condition),
            self.wording,
        )


def discover_conversion_rules(
    pair: TablePair,
    attributes: Sequence[str],
    *,
    min_share: float = 0.02,
    min_cells: int = 5,
) -> DataFrame:
    """Return the rules that convert right (old) values to left (new) ones, by descending cell count.

    A condition tests one or two old values, taken from ``attributes`` or the column itself. A rule
    must explain at least ``min_cells`` cells and ``min_share`` of its column's mismatched cells.
    ``hit_rate`` is the fraction of pairs meeting the condition that show the transformation: near 1
    for a systematic conversion, low for a sporadic error. ``cumulative_share`` is the fraction of all
    mismatched cells explained by this rule and the preceding ones.

    The final rows have the transformation ``unexplained`` and a null ``rule_no``; including them, a column's
    ``cells`` sum to its total mismatch count. They cover cells that no rule explains, and cells of keys
    with conflicting duplicates on both sides, where old and new rows cannot be paired unambiguously.
    """
    segment_columns = [pair.column(name) for name in attributes]
    key_slots = slots(pair.require_keys())
    conflicting_keys, has_conflicts = prepare_lookup_table(
        _find_conflicting_keys(pair, segment_columns)
    )

    def join_conflicting_keys(how: str) -> TablePair:
        return pair.with_rows(
            *(
                lookup_join(side.rows, conflicting_keys, key_slots, how)
                for side in pair.sides
            )
        )

    conflict_summary = (
        column_mismatch_summary(join_conflicting_keys("left_semi")).collect()
        if has_conflicts
        else []
    )
    conflict_counts = Counter({row.COL_NM: row.diff_pairs for row in conflict_summary})
    pairs = weighted_pairs(join_conflicting_keys("left_anti"), segment_columns)
    pairs, mismatch_counts = store_with_metrics(
        pairs.withColumns(
            {
                attribute.slot: as_text(attribute.right_trimmed)
                for attribute in segment_columns
            }
        ),
        checkpointed,
        **{column.label: total(PAIRS, column.differs) for column in pair.columns},
    )
    has_min_support = any_of(
        (col("COL_NM") == label)
        & (col("cells") >= max(min_cells, min_share * cell_count))
        for label, cell_count in mismatch_counts.items()
    )
    changes = checkpointed(_changes(pairs, pair, segment_columns, has_min_support))
    frequent_items = _find_frequent_texts(changes, has_min_support)
    rule_matches = _match_cells_to_rules(changes, segment_columns, frequent_items)
    candidates = _collect_supported_rules(
        rule_matches,
        _count_pairs(pairs, pair.columns, segment_columns, frequent_items),
        has_min_support,
    )

    result_rows = []
    explained_counts = Counter()
    total_mismatches = sum(mismatch_counts.values()) + conflict_counts.total()
    for rule_no, rule in enumerate(
        _merge_rules(_select_best_rules(rule_matches, candidates, has_min_support)),
        start=1,
    ):
        explained_counts[rule.column] += rule.cells
        cumulative_share = explained_counts.total() / total_mismatches
        result_rows.append(
            (
                rule_no,
                *map(spelled_out, rule.wording),
                rule.cells,
                rule.hit_rate,
                cumulative_share,
            )
        )
    for reason, unexplained_counts in (
        (NO_RULE, Counter(mismatch_counts) - explained_counts),
        (CONFLICTING, +conflict_counts),
    ):
        result_rows += [
            (None, label, reason, UNEXPLAINED, cell_count, None, None)
            for label, cell_count in sorted(unexplained_counts.items())
        ]
    schema = f"rule_no int, {_RULE_SCHEMA}, cells bigint, hit_rate double, cumulative_share double"
    return create_literal_df(pair.spark, result_rows, schema)


def _merge_rules(rules: Sequence[Rule]) -> list[Rule]:
    """Merge each column's rules that share a condition, then its recodings. Input and output have most cells first."""
    rules_by_condition = defaultdict(list)
    recodings = defaultdict(list)
    for rule in rules:
        rules_by_condition[rule.column, rule.condition].append(rule)
    for first, *others in rules_by_condition.values():
        transformation = ", or ".join(rule.transformation for rule in (first, *others))
        combined = replace(
            first,
            transformation=transformation,
            cells=sum(rule.cells for rule in (first, *others)),
        )
        recodings[
            combined.column, None if combined.is_recoding else combined.condition
        ].append(combined)
    merged = (
        Rule(
            column,
            " / ".join(rule.condition for rule in cases),
            " / ".join(rule.transformation for rule in cases),
            sum(rule.cells for rule in cases),
            sum(rule.pairs for rule in cases),
        )
        for (column, _), cases in recodings.items()
    )
    return sorted(merged, key=lambda rule: (-rule.cells, rule.wording))


def _find_conflicting_keys(
    pair: TablePair, segment_columns: Sequence[AlignedColumn]
) -> DataFrame:
    key_slots = slots(pair.require_keys())

    def find_side_conflicts(side: Side) -> DataFrame:
        normalized_df = pair.normalized(
            side,
            [c for c in (*pair.row_columns, *segment_columns) if c.slot in side.fields],
        )
        hashes = normalized_df.select(
            *key_slots, row_hash(normalized_df.schema).alias("hash")
        )
        return (
            hashes.groupBy(*key_slots)
            .agg(expr("min(hash) < max(hash) AS varied"))
            .where("varied")
        )

    return (
        find_side_conflicts(pair.left)
        .join(find_side_conflicts(pair.right), key_slots, "left_semi")
        .drop("varied")
    )


def _format_predicate(column: AlignedColumn, value: Column) -> Column:
    return coalesce(
        concat(lit(f"{column.name} = "), shown(value)), lit(f"{column.name} is null")
    )


def _explode_conditions(
    df: DataFrame, segment_columns: Sequence[AlignedColumn]
) -> DataFrame:
    """Emit each row once per ``condition`` satisfied by its attributes and ``own_fact`` (its old-value predicate)."""
    predicate_columns = [*slots(segment_columns), "own_fact"]
    conditions = [
        f"'{ALWAYS}'",
        *predicate_columns,
        *(
            f"{first} || ' and ' || {second}"
            for first, second in combinations(predicate_columns, 2)
        ),
    ]
    return (
        df.withColumns(
            {
                attribute.slot: _format_predicate(attribute, attribute.value)
                for attribute in segment_columns
            }
        )
        .withColumn("condition", expr(f"explode(array({', '.join(conditions)}))"))
        .where("condition IS NOT NULL")
    )


def _changes(
    pairs: DataFrame,
    pair: TablePair,
    segment_columns: Sequence[AlignedColumn],
    has_min_support: Column,
) -> DataFrame:
    """Count mismatched ``cells`` by attributes, column, old value and candidate ``transformations``."""
    types_by_slot = {
        field.name: field.dataType for field in pair.common_schema(pair.columns)
    }

    def build_change_struct(column: AlignedColumn) -> Column:
        data_type = types_by_slot[column.slot]
        old = column.right_trimmed.cast(data_type)
        new = column.left_trimmed.cast(data_type)
        lines = (
            _find_frequent_lines(pairs, column, segment_columns, has_min_support)
            if isinstance(data_type, FractionalType)
            else []
        )
        old_value_predicate = (
            as_text(lit(None))
            if column in segment_columns
            else _format_predicate(column, column.right_trimmed)
        )
        transformations = infer_transformations(old, new, data_type, lines)
        return when(
            column.differs,
            cell(
                COL_NM=lit(column.label),
                own_fact=old_value_predicate,
                transformations=transformations,
            ),
        )

    cells = melt(
        pairs,
        map(build_change_struct, pair.columns),
        keep=[*slots(segment_columns), PAIRS],
    )
    return cells.groupBy(
        *slots(segment_columns), "COL_NM", "own_fact", "transformations"
    ).agg(F.sum(PAIRS).alias("cells"))


def _find_frequent_lines(
    pairs: DataFrame,
    column: AlignedColumn,
    segment_columns: Sequence[AlignedColumn],
    has_min_support: Column,
) -> list[Line]:
    """Hash each segment's changed amounts into buckets and fit a line through each bucket's min and max points.

    Keep the lines that have minimum support and recur across buckets, as these are unlikely to be coincidental.
    """
    point = cell(old=column.right.cast("double"), new=column.left.cast("double"))
    segments = posexplode(array(lit(ALWAYS), *slots(segment_columns))).alias(
        "attribute", "value"
    )
    lines = (
        pairs.where(column.left != column.right)
        .select(segments, point.alias("point"), PAIRS)
        .groupBy("attribute", "value", pmod(xxhash64("point"), _BUCKETS_PER_SEGMENT))
        .agg(
            fit_line_through_points(F.min("point"), F.max("point")).alias("line"),
            F.sum(PAIRS).alias("cells"),
        )
        .where("line.factor <> 1 AND line.offset <> 0")
        .groupBy(lit(column.label).alias("COL_NM"), "attribute", "value", "line")
        .agg(F.sum("cells").alias("cells"), count("*").alias("heaps"))
        .where(has_min_support & (col("heaps") > 1))
    )
    return sorted({tuple(row.line) for row in lines.collect()})


def _find_frequent_texts(
    changes: DataFrame, has_min_support: Column
) -> dict[str, list[str]]:
    """Return the transformations and old-value predicates that have minimum support, keyed by column."""
    items = changes.withColumn(
        "text", explode(array_append("transformations", col("own_fact")))
    )
    counts = (
        items.where("text IS NOT NULL")
        .groupBy("COL_NM", "text")
        .agg(F.sum("cells").alias("cells"))
    )
    frequent_items = defaultdict(list)
    for row in counts.where(has_min_support).collect():
        frequent_items[row.COL_NM].append(row.text)
    return frequent_items


def _match_cells_to_rules(
    changes: DataFrame,
    segment_columns: Sequence[AlignedColumn],
    frequent_items: Mapping[str, list[str]],
) -> DataFrame:
    """Group cells, ignoring infrequent items, and pair each group (``kind_of_cell``) with every rule explaining it."""
    all_items = [
        item for column_items in frequent_items.values() for item in column_items
    ]
    cell_groups = (
        changes.groupBy(
            *slots(segment_columns),
            "COL_NM",
            when(col("own_fact").isin(all_items), col("own_fact")).alias("own_fact"),
            F.filter("transformations", lambda item: item.isin(all_items)).alias(
                "transformations"
            ),
        )
        .agg(F.sum("cells").alias("cells"))
        .repartition(get_shuffle_partitions(changes.sparkSession))
        .withColumn("kind_of_cell", monotonically_increasing_id())
    )
    return _explode_conditions(checkpointed(cell_groups), segment_columns).withColumn(
        "transformation", explode("transformations")
    )


def _count_pairs(
    pairs: DataFrame,
    columns: Sequence[AlignedColumn],
    segment_columns: Sequence[AlignedColumn],
    frequent_items: Mapping[str, list[str]],
) -> DataFrame:
    """Count all ``pairs``, changed or not, by attributes alone and by attributes plus a frequent old value."""
    groupings = [cell(own_fact=as_text(lit(None)))]
    for column in columns:
        if frequent_predicates := [
            item
            for item in frequent_items[column.label]
            if item.startswith(f"{column.name} ")
        ]:
            old_value_predicate = _format_predicate(column, column.right_trimmed)
            groupings.append(
                when(
                    old_value_predicate.isin(frequent_predicates),
                    cell(own_fact=old_value_predicate),
                )
            )
    grouped = melt(pairs, groupings, keep=[*slots(segment_columns), PAIRS]).groupBy(
        *slots(segment_columns), "own_fact"
    )
    counts = grouped.agg(F.sum(PAIRS).alias("pairs")).repartition(
        get_shuffle_partitions(pairs.sparkSession)
    )
    return _explode_conditions(counts, segment_columns)


def _collect_supported_rules(
    rule_matches: DataFrame, pair_counts: DataFrame, has_min_support: Column
) -> list[Rule]:
    rule_counts = (
        rule_matches.groupBy(*_RULE)
        .agg(F.sum("cells").alias("cells"))
        .where(has_min_support)
    )
    # An attribute-only condition also appears under each own_fact with a partial count, so take the max below.
    condition_counts = pair_counts.groupBy("condition", "own_fact").agg(
        F.sum("pairs").alias("pairs")
    )
    rules = (
        condition_counts.join(broadcast(rule_counts), "condition")
        .groupBy(*_RULE, "cells")
        .agg(F.max("pairs"))
    )
    return [Rule(*row) for row in rules.collect()]


def _select_best_rules(
    rule_matches: DataFrame, candidates: Sequence[Rule], has_min_support: Column
) -> list[Rule]:
    """Assign each cell to its top-ranked rule and return the rules that retain minimum support, most cells first."""
    ranked_rules = sorted(candidates, key=lambda rule: rule.rank)
    rank_rows = [(*rule.wording, rank) for rank, rule in enumerate(ranked_rules)]
    assigned_counts = (
        rule_matches.join(
            broadcast(
                create_literal_df(
                    rule_matches.sparkSession, rank_rows, f"{_RULE_SCHEMA}, place int"
                )
            ),
            _RULE,
        )
        .groupBy("kind_of_cell", "COL_NM", "cells")
        .agg(F.min("place").alias("place"))
        .groupBy("COL_NM", "place")
        .agg(F.sum("cells").alias("cells"))
        .where(has_min_support)
    )
    rules = (
        replace(ranked_rules[row.place], cells=row.cells)
        for row in assigned_counts.collect()
    )
    return sorted(rules, key=lambda rule: (-rule.cells, rule.wording))
