"""Tests for the skew-handling primitives that keep hot keys from overloading a task."""

from collections import Counter
from itertools import accumulate, product
from random import Random

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.support import assert_same_rows, edit_distance, get_physical_plan
from tieout import align, keyed_diff_wide
from tieout.operators.cells import differing_cells
from tieout.plans import joins, reshaping
from tieout.plans.edit_distance import edit_distance_join
from tieout.plans.graphs import connected_components, follow_pointers
from tieout.plans.joins import broadcast_if_small, lookup_join
from tieout.plans.ordered import prepare_ordered_rows
from tieout.plans.pairing import PAIRS, weighted_pairs
from tieout.plans.reshaping import explode_numbered_copies, top_per_group


def rows_per_task(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_duplicate_rows_collapse_into_one_weighted_pair(spark):
    df = spark.range(300_000).selectExpr("IF(id < 100000, -1, id) AS k", "'a' AS v")
    pair = align(df, df, keys=["k"])
    assert_same_rows(
        weighted_pairs(pair).groupBy(PAIRS).count(), [(10**10, 1), (1, 200_000)]
    )
    assert differing_cells(pair).isEmpty()


def test_hot_key_pairs_are_distributed_across_partitions(spark):
    df = spark.range(2500).selectExpr("1 AS k", "id AS v")
    partition_sizes = rows_per_task(weighted_pairs(align(df, df, keys=["k"])))
    assert sum(partition_sizes) == 2500**2
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_key_skewed_on_one_side_keeps_all_pairs(spark, frame):
    left = spark.range(5000).selectExpr("IF(id < 4000, 1, 2) AS k", "id % 10 AS v")
    right = frame("k bigint, v int", (1, 3), (3, 3))
    status_counts = (
        keyed_diff_wide(align(left, right, keys=["k"])).groupBy("k", "V_cmp").count()
    )
    assert_same_rows(status_counts, [(1, "SAME", 400), (1, "DIFF", 3600)])


def test_lookup_join_matches_null_keys_and_mixed_integer_types(frame):
    df = frame("a int, b string", (1, None), (None, "x"), (None, None), (2, "x"))
    lookup_df = frame("b string, a bigint, found int", (None, 1, 10), ("x", None, 20))
    expected = [(1, None, 10), (None, "x", 20), (None, None, None), (2, "x", None)]
    assert_same_rows(lookup_join(df, lookup_df, ["a", "b"]), expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_on_aggregated_table_splits_skewed_partition(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS payload"
    )
    joined = lookup_join(df, df.groupBy("k").count(), ["k"], how).selectExpr(
        "max(hash(*))"
    )
    joined.collect()
    assert "skew=true" in get_physical_plan(joined)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10**4, False)])
def test_table_is_broadcast_only_within_size_limit(
    spark, configure, monkeypatch, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    lookup_df = broadcast_if_small(
        spark.range(20).selectExpr("id", "repeat('x', 1000) AS text")
    )
    joined = lookup_join(spark.range(100), lookup_df, ["id"], "inner")
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast
    assert joined.count() == 20


def test_copies_are_numbered_without_gaps_across_blocks(frame, monkeypatch):
    monkeypatch.setattr(reshaping, "COPIES_PER_BLOCK", 4)
    counts = {"none": 0, "one": 1, "full": 8, "more": 9}
    copies = explode_numbered_copies(
        frame("name string, copies bigint", *counts.items()), "copies", "number"
    )
    assert_same_rows(
        copies,
        [(name, number) for name, count in counts.items() for number in range(count)],
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(1000).selectExpr("id % 2 AS g", "id"), ["g"], [desc("id")], 1
    )
    assert_same_rows(top_df, [(0, 998, 1), (1, 999, 1)])
    assert "Partial" in get_physical_plan(top_df)


def test_running_aggregates_span_chunks_of_skewed_group(frame, configure):
    configure({"spark.sql.shuffle.partitions": "7"})
    rng = Random(0)
    sizes = {None: 90, "a": 1, "hot": 300, "z": 9}
    groups = {
        name: [rng.randrange(-5, 50) for _ in range(size)]
        for name, size in sizes.items()
    }
    rows = [
        (name, position, value)
        for name, values in groups.items()
        for position, value in enumerate(values)
    ]
    ordered = prepare_ordered_rows(
        frame("g string, position int, v bigint", *rows), ["g"], ["position"]
    )
    assert ordered.rows.where("g = 'hot'").select("__chunk").distinct().count() >= 4
    result = ordered.with_columns(w=col("v")).with_sums("v").with_earlier_max("w").rows
    expected = [
        (name, position, prefix_sum, sum(values), max(values[:position], default=None))
        for name, values in groups.items()
        for position, prefix_sum in enumerate(accumulate(values[:-1], initial=0))
    ]
    assert_same_rows(
        result.select("g", "position", "v_before", "v_total", "w_before"), expected
    )


@pytest.mark.parametrize("short_groups", [False, True])
def test_chunked_and_unchunked_groups_give_same_window_results(
    frame, configure, short_groups
):
    configure({"spark.sql.shuffle.partitions": "7"})
    groups = {
        name: [position // 4 for position in range(size)]
        for name, size in {None: 90, "a": 1, "z": 9}.items()
    }
    rows = [
        (name, position, value, value)
        for name, values in groups.items()
        for position, value in enumerate(values)
    ]
    df = frame("g string, position int, v bigint, w bigint", *rows)
    ordered = prepare_ordered_rows(df, ["g"], ["position"], short_groups=short_groups)
    result = ordered.with_next("v").with_sums("v").with_earlier_max("w").rows
    expected = [
        (
            name,
            position,
            next_value,
            sum(values[:position]),
            sum(values),
            max(values[:position], default=None),
        )
        for name, values in groups.items()
        for position, next_value in enumerate([*values[1:], None])
    ]
    assert_same_rows(
        result.select("g", "position", "v_next", "v_before", "v_total", "w_before"),
        expected,
    )


def walk_to_root(parents, node):
    seen = set()
    while parents.get(node) is not None:
        if node in seen:
            return None, None
        seen.add(node)
        node = parents[node]
    return node, len(seen)


@pytest.mark.parametrize("length", [3, 4, 16, 300])
def test_follow_pointers_resolves_roots_and_detects_cycles(frame, monkeypatch, length):
    monkeypatch.setattr("tieout.plans.graphs.WORTH_PRUNING", 100)
    parents = {0: None, **{node: node - 1 for node in range(1, length + 1)}}
    parents |= {
        1000: 1000,
        1001: 1002,
        1002: 1003,
        1003: 1001,
        1004: 1001,
        1010: 9999,
        1011: 1010,
    }
    parents |= dict.fromkeys(range(2000, 4000), 1)
    paths = follow_pointers(frame("node bigint, parent bigint", *parents.items()))
    assert_same_rows(paths, [(node, *walk_to_root(parents, node)) for node in parents])


def test_connected_components_handles_chains_stars_and_random_graphs(frame):
    rng = Random(0)
    chain = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2999, leaf) for leaf in range(2000, 2300)),
        (7, 7),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    component_ids = {node: node for edge in edges for node in edge}
    for _ in chain:
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    expected = [
        (node, component)
        for node, component in component_ids.items()
        if node != component
    ]
    assert_same_rows(
        connected_components(frame("a bigint, b bigint", *edges)), expected
    )


@pytest.mark.parametrize(
    ("max_edits", "longest_short_text"),
    [(0, 6), (1, 6), (2, -1), (2, 6), (2, 32), (3, 6)],
)
def test_edit_distance_join_finds_all_pairs_within_max_edits(
    frame, monkeypatch, max_edits, longest_short_text
):
    monkeypatch.setattr(
        "tieout.plans.edit_distance.LONGEST_SHORT_TEXT", longest_short_text
    )
    rng, alphabet = Random(max_edits), "ab\U0001f600"

    def apply_random_edits(text):
        for _ in range(rng.randrange(max_edits + 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randrange(2) :]
            )
        return text

    left = [
        (rng.choice("xy"), "".join(rng.choices(alphabet, k=length)))
        for length in [*range(14), 40] * 6
    ]
    right = [(block, apply_random_edits(text)) for block, text in left * 3]
    distances = {
        (a[0], a[1], b[1]): edit_distance(a[1], b[1])
        for a, b in product(left, right)
        if a[0] == b[0]
    }
    joined = edit_distance_join(
        *(frame("block string, text string", *rows) for rows in (left, right)),
        max_edits,
    )
    assert_same_rows(
        joined,
        [
            (*texts, distance)
            for texts, distance in distances.items()
            if distance <= max_edits
        ],
    )
    assert Counter(distances.values())[max_edits] > 10
