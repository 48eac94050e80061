"""Matches ledger entries that have no key: one to one, and in groups whose amounts balance.

Exact matches are removed first. Unmatched entries are kept as distinct rows with a ``copies``
count, and are exploded into individual entries only for the result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    struct,
    to_json,
    unix_date,
    when,
)

from tieout.functions.values import all_of, as_text, total
from tieout.operators.rows import count_distinct_rows_by_side, side_label
from tieout.plans.alignment import (
    IS_LEFT,
    AlignedColumn,
    TablePair,
    distinct_columns,
    is_left,
    named,
    signed_amount,
    slots,
)
from tieout.plans.joins import lookup_join
from tieout.plans.ordered import prepare_ordered_rows
from tieout.plans.reshaping import explode_numbered_copies, repeat_rows, union_by_name
from tieout.plans.subset_sums import (
    allocate_balanced_groups,
    allocate_large_balanced_groups,
)
from tieout.sources.scratch import checkpointed, store_with_metrics, staged

logger = logging.getLogger(__name__)

# Larger subsets easily balance by chance, so they are only tried after whole date ranges.
_SMALL_GROUP_SIZE = 6


@dataclass(frozen=True)
class MatchResult:
    """The loose matches and unmatched entries, and the number of matches in each pass."""

    entries: DataFrame
    matches_per_pass: list[int]


def multi_pass_match(
    pair: TablePair, *, looser_passes: Sequence[Sequence[str]], order_by: Sequence[str]
) -> MatchResult:
    """Match entries one to one: first on all compared columns, then on each of ``looser_passes``.

    Within a group of equal values the k-th unmatched left entry, by ``order_by``, matches the k-th unmatched
    right one. The result has one row per loose match (``outcome`` is ``pass_2``, ``pass_3``, ...)
    and per unmatched entry (``left_only``, ``right_only``). Columns that every pass matches on
    appear once, the others as ``left_<name>`` and ``right_<name>``.
    """
    columns = pair.row_columns
    cols_per_pass = [pair.all_shared(names) for names in looser_passes]
    entries, exact_match_count = _get_unmatched_entries(pair)
    matches_per_pass = [exact_match_count]
    result_dfs = []
    for pass_number, match_cols in enumerate(cols_per_pass, start=2):
        ranked_df = _rank_and_match(
            entries, match_cols, distinct_columns(*pair.all_shared(order_by), *columns)
        )
        ranked_df, metrics = store_with_metrics(
            ranked_df, checkpointed, matches=total("taken", is_left())
        )
        matches_per_pass.append(metrics["matches"])
        result_dfs.append(
            _prepare_for_pairing(
                ranked_df, lit(f"pass_{pass_number}"), columns, match_cols
            )
        )
        entries = _get_remaining_entries(ranked_df, columns)
    for pass_number, matches in enumerate(matches_per_pass, start=1):
        logger.info("Pass %d made %d matches", pass_number, matches)

    unmatched_df = entries.withColumns({"first_rank": lit(0), "taken": col("copies")})
    result_dfs.append(
        _prepare_for_pairing(
            unmatched_df,
            when(is_left(), "left_only").otherwise("right_only"),
            columns,
            columns,
        )
    )
    matches = (
        explode_numbered_copies(union_by_name(result_dfs), "taken", "copy")
        .groupBy("outcome", "common", expr("first_rank + copy"))
        .agg(
            expr(f"max(IF({IS_LEFT}, entry, NULL)) AS left"),
            expr(f"max(IF({IS_LEFT}, NULL, entry)) AS right"),
        )
    )
    common_cols = [
        column
        for column in columns
        if all(column in match_cols for match_cols in cols_per_pass)
    ]
    per_side_cols = (
        (side.name, column)
        for column in columns
        if column not in common_cols
        for side in pair.sides
    )
    result = matches.select(
        "outcome",
        *(col(f"common.{column.slot}").alias(column.name) for column in common_cols),
        *(
            col(f"{side}.{column.slot}").alias(f"{side}_{column.name}")
            for side, column in per_side_cols
        ),
    )
    return MatchResult(result, matches_per_pass)


def balanced_group_match(
    pair: TablePair,
    *,
    account: Sequence[str],
    day: str,
    amount: str,
    document: str,
    kind: str,
    max_days: int = 7,
    max_neighbours: int | None = None,
) -> DataFrame:
    """Clear unmatched entries in groups that balance within one account and a short date range.

    Returns one row per entry without an exact match: ``src``, its values, and an ``outcome``. The outcome is
    ``referenced`` if the unmatched entries of its ``document`` balance on their own, ``cleared`` if it is in
    a group, and otherwise ``open``. A group (``group_id``) has entries on both sides, equal totals,
    and dates at most ``max_days`` apart. Groups come from these rules (``cleared_by``), in order:

    * ``same_day``: equal amounts on the same day, matched one to one;
    * ``same_amount``: all open entries with the same amount in a date range, excluding at most one outlier;
    * ``few_pieces``: any subset of up to six entries in total, regardless of unrelated entries, smallest
      groups first. If groups of equal size compete for an entry, their entries are ``ambiguous``;
    * ``same_kind``, ``same_account``: date ranges with any number of entries, repeated until nothing more clears;
    * ``many_pieces``: like ``few_pieces``, for all larger subsets. With many unrelated entries these can balance by chance.

    No balanced group of non-zero amounts remains among the ``open`` entries. The cost is at least quadratic in an
    account's entries within ``max_days``, and at worst exponential in those that reach the last rule.
    Set ``max_neighbours`` to bound that cost: the subset search then skips any entry
    with more neighbours, and it is reported as ``crowded`` instead of ``open``. An entry
    with a null date, amount or first ``account`` column stays open.
    """
    columns = pair.row_columns
    account_cols = pair.all_shared(account)
    date_col = pair.shared_day(day)
    amount_col = pair.shared(amount)
    entries, _ = _get_unmatched_entries(pair)
    is_matchable = all_of(
        column.value.isNotNull() for column in (account_cols[0], date_col, amount_col)
    )
    result_dfs = [entries.where(~is_matchable).withColumn("outcome", lit("open"))]

    def record_matches(
        allocated_df: DataFrame, **outcome_cols: Column
    ) -> tuple[DataFrame, int]:
        allocated_df, metrics = store_with_metrics(
            allocated_df, staged, taken=total("taken")
        )
        matched_df = allocated_df.withColumns({"copies": col("taken"), **outcome_cols})
        result_dfs.append(
            matched_df.select(IS_LEFT, *slots(columns), "copies", *outcome_cols)
        )
        return _get_remaining_entries(allocated_df, columns), metrics["taken"]

    def build_cleared_columns(
        rule: str, group_cols: Sequence[AlignedColumn], first_day: str
    ) -> dict[str, Column]:
        group_key = to_json(struct(lit(len(result_dfs)), *slots(group_cols), first_day))
        return {
            "outcome": lit("cleared"),
            "cleared_by": lit(rule),
            "group_id": md5(group_key),
        }

    def clear_date_ranges(
        entries: DataFrame, rule: str, *group_cols: AlignedColumn
    ) -> tuple[DataFrame, int]:
        allocated_df = _match_balanced_date_ranges(
            entries, columns, group_cols, date_col, amount_col, max_days
        )
        return record_matches(
            allocated_df, **build_cleared_columns(rule, group_cols, "first_day")
        )

    document_matches = _match_balanced_documents(
        entries.where(is_matchable), account_cols, pair.shared(document), amount_col
    )
    entries, _ = record_matches(document_matches, outcome=lit("referenced"))
    same_day_matches = _rank_and_match(
        entries, [*account_cols, amount_col, date_col], columns
    )
    entries, _ = record_matches(
        same_day_matches,
        **build_cleared_columns("same_day", [*account_cols, amount_col], date_col.slot),
    )
    entries, _ = clear_date_ranges(entries, "same_amount", *account_cols, amount_col)

    skewed_days = _find_skewed_days(
        entries, slots(account_cols), date_col.slot, max_days, max_neighbours
    )

    def clear_subsets(
        entries: DataFrame, rule: str, search_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        candidates = lookup_join(
            entries, skewed_days, slots([*account_cols, date_col]), "left_anti"
        )
        allocated_df = _match_balanced_subsets(
            entries, candidates, account_cols, date_col, amount_col, search_fn
        )
        is_grouped = isnotnull("group_id")
        outcome = when(is_grouped, "cleared").otherwise("ambiguous")
        return record_matches(
            allocated_df,
            outcome=outcome,
            cleared_by=when(is_grouped, rule),
            group_id=col("group_id"),
        )[0]

    entries = clear_subsets(
        entries,
        "few_pieces",
        lambda df: allocate_balanced_groups(df, max_days, _SMALL_GROUP_SIZE),
    )
    while True:
        entries, cleared_by_kind = clear_date_ranges(
            entries, "same_kind", *account_cols, pair.shared(kind)
        )
        entries, cleared_by_account = clear_date_ranges(
            entries, "same_account", *account_cols
        )
        if not cleared_by_kind and not cleared_by_account:
            break
    entries = clear_subsets(
        entries,
        "many_pieces",
        lambda df: allocate_large_balanced_groups(df, max_days, _SMALL_GROUP_SIZE + 1),
    )
    remaining_df = lookup_join(
        entries,
        skewed_days.withColumn("outcome", lit("crowded")),
        slots([*account_cols, date_col]),
    )
    exploded_df = repeat_rows(
        union_by_name([*result_dfs, remaining_df.fillna({"outcome": "open"})]), "copies"
    )
    return exploded_df.select(
        side_label(is_left()), *named(columns), "outcome", "cleared_by", "group_id"
    )


def _get_unmatched_entries(pair: TablePair) -> tuple[DataFrame, int]:
    """Return the unmatched ``copies`` of each distinct row with their side, and the number of exact matches."""

    def checkpoint_unmatched(row_counts: DataFrame) -> DataFrame:
        unmatched_df = row_counts.where("left_rows <> right_rows")
        side_expr = f"left_rows > right_rows AS {IS_LEFT}"
        copies_expr = "abs(left_rows - right_rows) AS copies"
        return checkpointed(
            unmatched_df.selectExpr(side_expr, *slots(pair.row_columns), copies_expr)
        )

    entries, metrics = store_with_metrics(
        count_distinct_rows_by_side(pair),
        checkpoint_unmatched,
        matches=total(least("left_rows", "right_rows")),
    )
    return entries, metrics["matches"]


def _get_remaining_entries(
    entries: DataFrame, columns: Sequence[AlignedColumn]
) -> DataFrame:
    return entries.where("copies > taken").selectExpr(
        IS_LEFT, *slots(columns), "copies - taken AS copies"
    )


def _rank_and_match(
    entries: DataFrame,
    match_cols: Sequence[AlignedColumn],
    order_cols: Sequence[AlignedColumn],
) -> DataFrame:
    """Add each row's ``first_rank`` within its group and side, and its number of matched copies (``taken``)."""
    counts_df = entries.selectExpr(
        "*", f"IF({IS_LEFT}, copies, 0) AS lefts", f"IF({IS_LEFT}, 0, copies) AS rights"
    )
    sort_keys = [
        *(column.slot for column in order_cols if column not in match_cols),
        IS_LEFT,
    ]
    return (
        prepare_ordered_rows(counts_df, slots(match_cols), sort_keys)
        .with_sums("lefts", "rights")
        .rows.withColumn(
            "first_rank", expr(f"IF({IS_LEFT}, lefts_before, rights_before)")
        )
        .withColumn(
            "taken",
            expr(
                "greatest(0, least(copies, least(lefts_total, rights_total) - first_rank))"
            ),
        )
        .select(*entries.columns, "first_rank", "taken")
    )


def _prepare_for_pairing(
    ranked_df: DataFrame,
    outcome: Column,
    columns: Sequence[AlignedColumn],
    match_cols: Sequence[AlignedColumn],
) -> DataFrame:
    match_key = struct(
        *(
            when(lit(column in match_cols), column.value).alias(column.slot)
            for column in columns
        )
    )
    entry = struct(*slots(columns))
    return ranked_df.select(
        outcome.alias("outcome"),
        match_key.alias("common"),
        entry.alias("entry"),
        IS_LEFT,
        "first_rank",
        "taken",
    )


def _side_aggregates(amount_col: AlignedColumn) -> list[Column]:
    return [
        total("copies", is_left()).alias("lefts"),
        total("copies", ~is_left()).alias("rights"),
        F.sum(signed_amount(amount_col) * col("copies")).alias("gap"),
    ]


def _match_balanced_documents(
    entries: DataFrame,
    account_cols: Sequence[AlignedColumn],
    document_col: AlignedColumn,
    amount_col: AlignedColumn,
) -> DataFrame:
    key_slots = slots([*account_cols, document_col])
    balanced_documents = (
        entries.where(as_text(document_col.value) != "")
        .groupBy(*key_slots)
        .agg(*_side_aggregates(amount_col))
        .where("gap = 0 AND lefts > 0 AND rights > 0")
        .selectExpr(*key_slots, "true AS balanced")
    )
    return lookup_join(entries, balanced_documents, key_slots).selectExpr(
        *entries.columns, "IF(balanced, copies, 0) AS taken"
    )


def _find_skewed_days(
    entries: DataFrame,
    key_slots: Sequence[str],
    date_slot: str,
    max_days: int,
    max_neighbours: int | None,
) -> DataFrame:
    if max_neighbours is None:
        return entries.select(*key_slots, date_slot).limit(0)
    neighbour_window = (
        Window.partitionBy(*key_slots)
        .orderBy(unix_date(date_slot))
        .rangeBetween(-max_days, max_days)
    )
    rolling_counts = (
        entries.groupBy(*key_slots, date_slot)
        .count()
        .withColumn("count", F.sum("count").over(neighbour_window))
    )
    return checkpointed(
        rolling_counts.where(col("count") - 1 > max_neighbours).drop("count")
    )


def _match_balanced_subsets(
    entries: DataFrame,
    candidates: DataFrame,
    account_cols: Sequence[AlignedColumn],
    date_col: AlignedColumn,
    amount_col: AlignedColumn,
    search_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """For each entry, return one row per group it is allocated to, plus one row with its unallocated copies."""
    entry_id = md5(to_json(struct(*entries.drop("copies").columns))).alias("entry")
    account = struct(*slots(account_cols)).alias("account")
    search_input = candidates.select(
        entry_id,
        account,
        is_left().alias("on_left"),
        date_col.value.alias("day"),
        amount_col.value.alias("amount"),
        "copies",
    )
    allocations = search_fn(search_input)
    entries_with_id = entries.select("*", entry_id)
    allocated_df = (
        entries_with_id.drop("copies")
        .join(allocations, "entry")
        .withColumn("copies", col("taken"))
    )
    remaining_df = entries_with_id.join(
        allocations.groupBy("entry").agg(F.sum("taken").alias("gone")), "entry", "left"
    )
    return union_by_name(
        [
            allocated_df,
            remaining_df.withColumns(
                {"copies": expr("copies - coalesce(gone, 0)"), "taken": lit(0)}
            ),
        ]
    )


def _match_balanced_date_ranges(
    entries: DataFrame,
    columns: Sequence[AlignedColumn],
    group_cols: Sequence[AlignedColumn],
    date_col: AlignedColumn,
    amount_col: AlignedColumn,
    max_days: int,
) -> DataFrame:
    """Match the entries of non-overlapping date ranges that balance, either in full or after excluding one entry.

    Ranges are built from daily totals, so window sizes depend on the number of days rather than entries.
    """
    key_slots = slots(group_cols)
    date_slot = date_col.slot
    entry = struct(IS_LEFT, *slots(columns))
    outlier_candidates = entries.groupBy(
        *key_slots, date_slot, signed_amount(amount_col).alias("gap")
    ).agg(F.min(entry).alias("stray"))
    outlier_on_left = f"stray.{IS_LEFT} <=> true"
    outlier_on_right = f"stray.{IS_LEFT} <=> false"
    balanced_ranges = (
        lookup_join(
            _explode_days(
                _build_date_ranges(entries, key_slots, date_slot, amount_col, max_days),
                date_slot,
            ),
            outlier_candidates,
            [*key_slots, date_slot, "gap"],
        )
        .withColumn("stray", expr("IF(gap = 0, NULL, stray)"))
        .where(
            f"(gap = 0 OR stray IS NOT NULL) AND lefts > int({outlier_on_left}) AND rights > int({outlier_on_right})"
        )
        .selectExpr(
            *key_slots, "stray IS NOT NULL AS loose", "last_day", "first_day", "stray"
        )
    )
    selected_ranges = _resolve_overlaps(balanced_ranges, key_slots, date_slot)
    matched_copies = when(isnull("first_day"), 0).otherwise(
        col("copies") - entry.eqNullSafe(col("stray")).cast("int")
    )
    return lookup_join(entries, selected_ranges, [*key_slots, date_slot]).select(
        *entries.columns, "first_day", matched_copies.alias("taken")
    )


def _build_date_ranges(
    entries: DataFrame,
    key_slots: Sequence[str],
    date_slot: str,
    amount_col: AlignedColumn,
    max_days: int,
) -> DataFrame:
    """Compute the counts and gap of each range between posting dates up to ``max_days`` apart with entries on both sides."""
    lookback_window = (
        Window.partitionBy(*key_slots)
        .orderBy(unix_date(date_slot))
        .rangeBetween(-max_days, 0)
    )
    running_window = Window.partitionBy(*key_slots, "first_day").orderBy("last_day")
    return (
        entries.groupBy(*key_slots, date_slot)
        .agg(*_side_aggregates(amount_col))
        .withColumn("recent_days", collect_list(date_slot).over(lookback_window))
        .selectExpr(
            *key_slots,
            "explode(recent_days) AS first_day",
            f"{date_slot} AS last_day",
            "lefts",
            "rights",
            "gap",
        )
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("lefts", "rights", "gap")
            }
        )
        .where("lefts > 0 AND rights > 0")
    )


def _resolve_overlaps(
    date_ranges: DataFrame, key_slots: Sequence[str], date_slot: str
) -> DataFrame:
    """Return one row per day of each range that ranks first on all its days: exact, then earliest end, then shortest."""
    priority = expr(
        "struct(loose, last_day, datediff(last_day, first_day) AS length, stray)"
    )
    return (
        _explode_days(date_ranges.repartition(*key_slots).distinct(), date_slot)
        .withColumn(
            "best",
            priority == F.min(priority).over(Window.partitionBy(*key_slots, date_slot)),
        )
        .withColumn(
            "best",
            bool_and("best").over(
                Window.partitionBy(*key_slots, "first_day", "last_day", "stray")
            ),
        )
        .where("best")
        .select(*key_slots, date_slot, "first_day", "stray")
    )


def _explode_days(date_ranges: DataFrame, date_slot: str) -> DataFrame:
    return date_ranges.selectExpr(
        "*", f"explode(sequence(first_day, last_day)) AS {date_slot}"
    )
