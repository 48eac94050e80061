"""Subset-sum search for groups of entries that balance across two sides, among any number of unrelated entries.

Entries are bucketed into periods: a range of days for one account, plus the later days that a group starting
in that range can span. Combinations far outnumber entries, so they are generated within tasks and never shuffled.

Smaller groups are less likely to balance by chance, so sizes are searched in ascending order, each over the
entries still unallocated. This also prunes dense periods: groups of up to four only need halves of two
entries, and dense periods produce so many of these groups that few entries remain for larger sizes.
Groups too large for joins are searched in memory, one session (an account's run of nearby days) at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    lag,
    least,
    lit,
    sort_array,
    unix_date,
    when,
)

from tieout.plans.joins import lookup_join
from tieout.plans.large_groups import shares_of_spell
from tieout.plans.reshaping import get_shuffle_partitions, union_by_name
from tieout.plans.small_groups import CLAIMS, compute_group_demands
from tieout.sources.scratch import IterationStager, counted, create_literal_df, staged

NEIGHBOURS_PER_STRIPE = 2048

_ENTRY = ("entry", "account", "on_left", "day", "amount", "copies")
_HAS_AMOUNT = "amount <> 0 AND abs(double(amount)) < double('inf')"
_SHARES = "entry string, group_id string, taken long"


def allocate_balanced_groups(
    entries: DataFrame, max_days: int, max_size: int
) -> DataFrame:
    """Allocate distinct entries to groups of at most ``max_size`` members that balance within ``max_days``.

    ``entries`` has the columns ``entry`` (unique), ``account``, ``on_left``, ``day``, ``amount`` and ``copies``.
    Each output row gives the number of copies (``taken``) of an ``entry`` allocated to a ``group_id``. If groups
    of the same size conflict over an entry, none is formed and their entries are allocated to a null
    ``group_id``. Zero amounts are excluded because they would fit any group.
    """
    entries = staged(entries.where(_HAS_AMOUNT).withColumn("day", unix_date("day")))
    allocations = [create_literal_df(entries.sparkSession, [], _SHARES)]
    entry_stager = IterationStager()
    demand_stager = IterationStager()
    for size in range(2, max_size + 1):
        entries, entry_count = counted(
            _filter_by_neighbour_count(entries, size, max_days), entry_stager
        )
        if not entry_count:
            break
        demands, demand_count = counted(
            _compute_demands(entries, size, max_days), demand_stager
        )
        if demand_count:
            allocations.append(staged(_allocate_copies(demands)))
            entries = _get_remaining_entries(entries, allocations[-1])
    return union_by_name(allocations)


def allocate_large_balanced_groups(
    entries: DataFrame, max_days: int, min_size: int
) -> DataFrame:
    """Allocate entries like ``allocate_balanced_groups``, but with no limit on group size.

    Assumes ``entries`` contains no balanced group smaller than ``min_size``.
    """
    entries = entries.where("amount <> 0").withColumn("day", unix_date("day"))
    entries = staged(_filter_by_neighbour_count(entries, min_size, max_days))
    day_window = Window.partitionBy("account").orderBy("day")
    sessions = (
        entries.select("account", "day")
        .distinct()
        .withColumn(
            "follows_pause", col("day") - lag("day").over(day_window) > max_days
        )
        .select(
            "account", "day", count_if("follows_pause").over(day_window).alias("spell")
        )
    )
    return staged(
        lookup_join(entries, sessions, ["account", "day"])
        .withColumn("earliest_start", col("day") - max_days)
        .repartition(get_shuffle_partitions(entries.sparkSession), "account", "spell")
        .groupBy("account", "spell")
        .applyInArrow(shares_of_spell, _SHARES)
    )


def _filter_by_neighbour_count(
    entries: DataFrame, size: int, max_days: int
) -> DataFrame:
    """Keep entries with enough neighbours within ``max_days`` to form a two-sided group of ``size``.

    Adds ``stripes``, the number of salt buckets used to parallelize the account's search.
    """
    neighbour_window = (
        Window.partitionBy("account").orderBy("day").rangeBetween(-max_days, max_days)
    )
    max_neighbours = F.max("neighbours").over(Window.partitionBy("account"))
    stripe_count = least(
        ceil(max_neighbours / NEIGHBOURS_PER_STRIPE),
        lit(get_shuffle_partitions(entries.sparkSession)),
    )
    count_exprs = {
        "lefts": "sum(IF(on_left, copies, 0))",
        "rights": "sum(IF(on_left, 0, copies))",
        "neighbours": "count(*)",
    }
    candidate_days = (
        entries.groupBy("account", "day")
        .agg(*(F.expr(expr).alias(name) for name, expr in count_exprs.items()))
        .withColumns({name: F.sum(name).over(neighbour_window) for name in count_exprs})
        .where(f"lefts > 0 AND rights > 0 AND lefts + rights >= {size}")
        .select("account", "day", stripe_count.alias("stripes"))
    )
    return lookup_join(
        entries.select(*_ENTRY), candidate_days, ["account", "day"], "inner"
    )


def _compute_demands(entries: DataFrame, size: int, max_days: int) -> DataFrame:
    """Compute the demand (``wanted``) for each entry's ``copies`` from balanced groups of ``size`` entries.

    Each entry is assigned to its own period, where it can start a group, and to the previous one. To handle skew,
    a high-volume account's periods are replicated across salt buckets (``stripe``), each of which starts groups
    from a disjoint subset of the entries.
    """

    def period_sql(day_expr: str) -> str:
        return f"floor(({day_expr}) / {max_days + 1})"

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compute_group_demands(batch["entries"], size, max_days) for batch in batches
        )

    partition_keys = ["account", "period", "stripe"]
    leads_expr = f"period = {period_sql('day')} AND stripe = pmod(xxhash64(entry), stripes) AS leads"
    return (
        entries.withColumn(
            "period",
            F.expr(
                f"explode(sequence({period_sql(f'day - {max_days}')}, {period_sql('day')}))"
            ),
        )
        .withColumn("stripe", F.expr("explode(sequence(0, stripes - 1))"))
        .selectExpr(
            *partition_keys,
            f"struct(day, entry, on_left, amount, copies, {leads_expr}) AS one",
        )
        .repartition(get_shuffle_partitions(entries.sparkSession), *partition_keys)
        .groupBy(*partition_keys)
        .agg(
            sort_array(collect_list("one")).alias("entries"),
            F.sum("one.copies").alias("copies"),
        )
        .where(f"copies >= {size} AND array_contains(entries.leads, true)")
        .select("entries")
        .mapInArrow(search_partition, CLAIMS)
    )


def _allocate_copies(demands: DataFrame) -> DataFrame:
    """Allocate each entry's copies to groups of one size, setting ``group_id`` to null for conflicting groups."""
    conflict_flags = demands.groupBy("entry").agg(
        F.expr("sum(wanted) > min(copies) AS contested")
    )
    has_conflict = F.expr(
        "bool_or(contested) OVER (PARTITION BY coalesce(group_id, entry))"
    )
    return (
        lookup_join(demands, conflict_flags, ["entry"])
        .withColumn("group_id", when(~has_conflict, col("group_id")))
        .groupBy("entry", "group_id")
        .agg(F.expr("least(sum(wanted), min(copies)) AS taken"))
    )


def _get_remaining_entries(entries: DataFrame, allocations: DataFrame) -> DataFrame:
    allocated_counts = allocations.groupBy("entry").agg(F.sum("taken").alias("gone"))
    remaining = lookup_join(entries, allocated_counts, ["entry"]).withColumn(
        "copies", F.expr("copies - coalesce(gone, 0)")
    )
    return remaining.where("copies > 0").select(*_ENTRY)
