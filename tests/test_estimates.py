"""Tests that validate sketches, fingerprints and samples against exact reference results."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, rand

from tests.support import (
    assert_same_rows,
    to_multiset,
    connect_duckdb,
    get_physical_plan,
)
from tieout import align
from tieout.jobs import exchange
from tieout.operators import mismatches, summaries
from tieout.queries import insurer, key_checks, mismatch_summaries, statistics
from tieout.queries import sql_parts as sql


@pytest.fixture(params=["odd_tables", "large_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, query):
    return connect_duckdb(data_dir).execute(query).fetchall()


def shuffle_row_order(pair):
    return pair.with_rows(*(side.rows.orderBy(rand(1)) for side in pair.sides))


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = statistics.approx_distinct_diff(spark, data_dir).collect()
    assert len(rows) == 13
    for side, table in (("left", "policy_new"), ("right", "policy_old")):
        aggs = ", ".join(
            f"[count({row.COL_NM}), count(DISTINCT {sql.text(row.COL_NM)})]"
            for row in rows
        )
        for row, (non_null, distinct) in zip(
            rows, exact(data_dir, f"SELECT {aggs} FROM {table}")[0], strict=True
        ):
            assert row[f"{side}_filled"] == non_null
            assert row[f"{side}_distinct"] == pytest.approx(distinct, rel=0.05, abs=2)
    for row in rows:
        smaller, larger = sorted([row.left_distinct, row.right_distinct])
        assert row.suspect == (10 * (larger - smaller) > larger)


def test_percentiles_are_input_values_within_half_percent_rank_error(spark, data_dir):
    premiums_sql = f"""WITH {sql.POLICY_SIDE_CTES}, {sql.UNION_SIDES_CTE}
        SELECT currency, if(is_left, 'left', 'right'), list(premium ORDER BY premium)
        FROM stacked WHERE premium IS NOT NULL GROUP BY ALL"""
    premiums = {
        (currency, side): values
        for currency, side, values in exact(data_dir, premiums_sql)
    }
    rows = statistics.approx_quantile_diff(spark, data_dir).collect()
    assert len(rows) == 7 * len({currency for currency, _ in premiums})
    for row in rows:
        for side in ("left", "right"):
            values, value = premiums.get((row.currency, side), []), row[f"{side}_value"]
            assert row[f"{side}_rows"] == len(values)
            assert value in (values or [None])
            assert 100 * bisect_left(values, value) <= (row.pct + 0.5) * len(values)
            assert 100 * bisect_right(values, value) >= (row.pct - 0.5) * len(values)


def test_row_overlap_is_within_five_percentage_points(spark, data_dir):
    overlap_sql = f"""WITH {sql.POLICY_SIDE_CTES}, {sql.UNION_SIDES_CTE}
        SELECT product_code, sum(left_rows), sum(right_rows), avg((left_rows * right_rows > 0)::INT)
        FROM (SELECT * EXCLUDE (is_left), {sql.SIDE_COUNTS} FROM stacked GROUP BY ALL) GROUP BY ALL"""
    expected = {
        product: pytest.approx(metrics, abs=0.05)
        for product, *metrics in exact(data_dir, overlap_sql)
    }
    rows = statistics.approx_row_overlap(spark, data_dir).collect()
    assert {product: metrics for product, *metrics in rows} == expected


def test_equal_sets_fully_overlap_regardless_of_order_and_duplicates(spark, workspace):
    df = spark.range(100_000).selectExpr("'both' AS g", "id")
    right_df = (
        df.union(df).repartition(5).union(spark.range(5).selectExpr("NULL", "id"))
    )
    overlap_df = exchange.approx_row_overlap(
        align(df.coalesce(1), right_df), ["g"], workspace
    )
    assert_same_rows(overlap_df, [("both", 100_000, 200_000, 1.0), (None, 0, 5, 0.0)])
    assert (
        workspace.read("right_row_sketches").agg(F.max(length("summary"))).first()[0]
        < 66_000
    )


def test_missing_keys_have_no_false_positives_and_few_false_negatives(spark, data_dir):
    missing_sql = f"""WITH {sql.POLICY_SIDE_CTES}, {sql.UNION_SIDES_CTE}
        SELECT version_id, contract_id, if(bool_and(is_left), 'left', 'right'), count(*) FROM stacked
        WHERE version_id IS NOT NULL AND contract_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT is_left) = 1"""
    expected = to_multiset(exact(data_dir, missing_sql))
    actual = to_multiset(key_checks.approx_missing_keys(spark, data_dir))
    assert actual <= expected
    assert (expected - actual).total() <= 0.002 * expected.total()


def test_key_filter_uses_under_four_bytes_per_row(spark):
    key_filter = summaries.summarize_keys(spark.range(50_000), 50_000)
    assert key_filter.count() * len(key_filter.columns) * 8 < 4 * 50_000


@pytest.mark.parametrize("is_small", [True, False])
def test_key_filter_is_broadcast_and_probed_before_aggregation_only_when_small(
    spark, workspace, configure, monkeypatch, is_small
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(summaries, "BROADCAST_LIMIT_BYTES", 1 << 20 if is_small else 0)
    key_filter = workspace.write(
        "filter", summaries.summarize_keys(spark.range(1000), 1000)
    )
    missing_df = summaries.keys_missing_from(
        spark.range(3003).selectExpr("id % 1001 AS id"), key_filter
    )
    assert_same_rows(missing_df, [(1000, 3)])
    plan = get_physical_plan(missing_df)
    assert (
        ("BroadcastHashJoin" in plan)
        == (plan.index("HashAggregate") < plan.index("Join"))
        == is_small
    )


def test_changed_days_filter_is_pushed_down_to_both_rescans(
    spark, tiny_tables, configure
):
    configure({"spark.sql.maxMetadataStringLength": "200"})
    assert (
        get_physical_plan(statistics.changed_days_diff(spark, tiny_tables)).count(
            "In(booked_on"
        )
        == 2
    )


def test_partition_fingerprint_diff_matches_exact_row_comparison(spark, data_dir):
    daily_diff_sql = f"""WITH {sql.POSTING_SIDE_CTES}, {sql.UNION_SIDES_CTE}
        SELECT booked_on, sum(left_rows), sum(right_rows), bool_and(left_rows = right_rows)
        FROM (SELECT * EXCLUDE (is_left), {sql.SIDE_COUNTS} FROM stacked GROUP BY ALL) GROUP BY ALL"""
    result_df = statistics.partition_fingerprint_diff(spark, data_dir)
    assert_same_rows(
        result_df.drop("left_print", "right_print"), exact(data_dir, daily_diff_sql)
    )


def test_fingerprint_ignores_only_row_order_and_padding(frame, workspace):
    cases = {
        "reordered and padded": (
            [("a", "b"), ("c", None)],
            [("c ", None), (" a", "b")],
        ),
        "moved": ([("a", None)], [(None, "a")]),
        "border moved": ([("ab", "c")], [("a", "bc")]),
        "null to empty": ([("a", None)], [("a", "")]),
        "other twins": ([("a", "b")] * 2, [("c", "d")] * 2),
        "values exchanged": ([("a", "b"), ("c", "d")], [("a", "d"), ("c", "b")]),
    }
    sides = (
        frame(
            "g string, x string, y string",
            *((name, *row) for name, rows in cases.items() for row in rows[side]),
        )
        for side in (0, 1)
    )
    result_df = exchange.partition_fingerprint_diff(align(*sides), ["g"], workspace)
    assert_same_rows(result_df.where("agrees").select("g"), [("reordered and padded",)])


def test_column_mapping_suggests_most_similar_columns(spark, data_dir):
    def get_distinct_values(table):
        unpivot_sql = (
            f"UNPIVOT (SELECT {sql.text('COLUMNS(*)')} FROM {table}) ON COLUMNS(*)"
        )
        values_sql = f"SELECT upper(name), list(DISTINCT value) FROM ({unpivot_sql}) WHERE value <> '' GROUP BY ALL"
        return dict(exact(data_dir, values_sql))

    new_values = get_distinct_values("holder_new")
    old_values = get_distinct_values("holder_old")
    rows = statistics.column_map_suggestions(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 121
    for row in rows:
        left = set(new_values.get(row.left_column, ()))
        right = set(old_values.get(row.right_column, ()))
        assert row.similarity == pytest.approx(
            len(left & right) / max(1, len(left | right)), abs=0.05
        )
        best = min(
            (-other.similarity, other.right_column)
            for other in rows
            if other.left_column == row.left_column
        )
        assert row.suggested == (row.right_column == best[1] and row.similarity >= 0.2)


def test_sampled_rates_are_within_tolerance_and_deterministic(spark, small_tables):
    expected = {
        row[0]: (row[1], row[-1])
        for row in exact(small_tables, mismatch_summaries.COLUMN_MISMATCH_SUMMARY_SQL)
    }
    rows = mismatch_summaries.sampled_mismatch_rates(spark, small_tables).collect()
    assert len(rows) == 10
    for row in rows:
        (pair_count, exact_rate), sample_size = expected[row.COL_NM], row.sampled_pairs
        assert 0.07 * pair_count <= sample_size <= 0.13 * pair_count
        assert row.diff_share == pytest.approx(
            exact_rate, abs=5 * sqrt(exact_rate / sample_size) + 15 / sample_size
        )
    assert_same_rows(
        mismatches.sampled_mismatch_rates(
            shuffle_row_order(insurer.load_keyed_policies(spark, small_tables))
        ),
        rows,
    )


def test_review_sample_is_unbiased_and_deterministic(spark, small_tables):
    mismatched_keys_sql = f"""WITH {sql.policy_cells(sql.POLICY_VALUE_COLUMNS)}
        SELECT COL_NM, list_sort(list(DISTINCT [version_id, contract_id]))
        FROM cells WHERE COMP = 'DIFF' GROUP BY ALL"""
    populations = dict(exact(small_tables, mismatched_keys_sql))
    rows = mismatch_summaries.review_sample(spark, small_tables).collect()
    assert to_multiset((row.COL_NM, row.population) for row in set(rows)) == {
        (name, len(keys)): min(20, len(keys)) for name, keys in populations.items()
    }
    ranks = [
        populations[row.COL_NM].index([row.version_id, row.contract_id])
        / row.population
        for row in rows
    ]
    assert 0.35 < sum(rank < 0.5 for rank in ranks) / len(ranks) < 0.65
    pair = shuffle_row_order(insurer.load_keyed_policies(spark, small_tables))
    assert_same_rows(mismatches.review_sample(pair), rows)
    assert to_multiset(mismatches.review_sample(pair, seed=1)) != to_multiset(rows)
