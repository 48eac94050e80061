"""Tests that validate the built-in queries against their reference SQL."""

import pytest

from tests.support import assert_matches_sql, connect_duckdb, get_reference_sql
from tieout.queries import all_queries, building_blocks, insurer

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
COMPOSITE_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if QUERIES[name].__module__ != building_blocks.__name__
]

# Queries that return only a few rows on the smallest dataset.
RARE_FINDING_QUERIES = [
    "typed_load_diff",
    "rekeyed_records",
    "mismatch_hotspots",
    "numeric_tolerance_diff",
    "swapped_column_check",
    "long_text_diff",
    "as_of_version_diff",
]

# One query per strategy for handling skewed keys.
KEY_JOIN_QUERIES = [
    "record_diff_null_key",
    "keyed_diff_long",
    "keyed_diff_text_key",
    "column_mismatch_summary",
    "mismatch_patterns",
    "greedy_fix_order",
    "top_value_changes",
    "open_diffs_after_waivers",
    "timestamp_shift_profile",
    "swapped_column_check",
    "nested_path_diff",
    "surviving_id_diff",
]

# Queries that must return rows even for empty input, or whose intermediate steps could fail on it.
EMPTY_INPUT_QUERIES = [
    "table_diff",
    "record_diff_wide",
    "reconcile_report",
    "reconcile_all_tables",
    "comparison_coverage",
    "contract_cutover_check",
    "export_file_diff",
    "repair_merge",
    "monthly_signoff",
    "diff_report_export",
    "candidate_key_check",
    "ignore_column_impact",
    "column_mismatch_summary",
    "greedy_fix_order",
    "column_profile_diff",
    "multi_pass_posting_match",
    "holder_identity_clusters",
    "version_lineage_diff",
    "stream_break_alerts",
]


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, tiny_tables, name):
    assert_query_matches_sql(spark, name, tiny_tables)


@pytest.mark.parametrize("name", RARE_FINDING_QUERIES)
def test_matches_sql_on_larger_sample_tables(spark, small_tables, name):
    assert_query_matches_sql(spark, name, small_tables)


@pytest.mark.parametrize("name", COMPOSITE_QUERIES)
def test_matches_sql_on_edge_case_rows(spark, odd_tables, name):
    assert_query_matches_sql(spark, name, odd_tables)


@pytest.mark.parametrize("name", KEY_JOIN_QUERIES)
def test_matches_sql_on_skewed_keys(spark, odd_tables, crowded_keys, name):
    assert_query_matches_sql(spark, name, odd_tables)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_query_matches_sql(spark, name, empty_tables)


@pytest.mark.parametrize(
    ("name", "sort_columns"),
    [
        ("table_diff", ["contract_id", "version_id", "src"]),
        ("table_diff_mapped", ["holder_id", "src"]),
        ("order_diff", ["booked_on", "contract_id", "src"]),
    ],
)
def test_sort_order_matches_sql(spark, odd_tables, name, sort_columns):
    expected = (
        connect_duckdb(odd_tables)
        .sql(get_reference_sql(QUERIES[name]))
        .to_arrow_table()
    )
    actual = QUERIES[name](spark, odd_tables).toArrow()
    assert (
        actual.select(sort_columns).to_pylist()
        == expected.select(sort_columns).to_pylist()
    )


def test_declared_schemas_match_file_schemas(spark, tiny_tables):
    for name in insurer.SCHEMAS:
        file_df = insurer.table(tiny_tables, name).read(spark)
        assert insurer.read(spark, tiny_tables, name).dtypes == file_df.dtypes


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
