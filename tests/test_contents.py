"""Tests for JSON diffs, nested diffs, code mappings and fuzzy name matching. All test data is synthetic."""

from itertools import product

import pytest
from pyspark.sql.functions import array, struct

from tests.support import (
    assert_same_rows,
    edit_distance,
    connect_duckdb,
    get_partition_sizes,
)
from tieout import ComparisonError, align
from tieout.operators import contents, identity
from tieout.operators.causes import text_mismatch_causes
from tieout.operators.codes import translated_code_diff
from tieout.operators.contents import json_attribute_diff, nested_path_diff
from tieout.plans.pairing import weighted_pairs
from tieout.plans.reshaping import get_shuffle_partitions
from tieout.queries import cell_causes, identities
from tieout.queries import sql_parts as sql

INVALID = [(None, "invalid")]
JSON_CASES = [
    (
        '{"a":1,"b":{"x":0.50,"y":[1,2]}}',
        ' { "b": {"y": [1.0, 2e0], "x": 0.5}, "\\u0061": 1 } ',
        [],
    ),
    (None, "{}", []),
    ('{"a":0}', '{"a":-0.0}', []),
    (None, '{"a":null}', [("a", "right_only")]),
    ('{"a":1,"A":1}', '{"a":2}', [("a", "changed"), ("A", "left_only")]),
    ('{"a":[1,2]}', '{"a":[2,1]}', [("a", "changed")]),
    ('{"a":[1]}', '{"a":[true]}', [("a", "changed")]),
    ('{"a":1}', '{"a":"1"}', [("a", "changed")]),
    ('{"a":1}', '{"a":[1]}', [("a", "changed")]),
    ('{"a":"x"}', '{"a":"x "}', [("a", "changed")]),
    ('{"a":9007199254740992.0}', '{"a":9007199254740993.0}', [("a", "changed")]),
    ('{"\\ud800":1}', "{}", [("\\ud800", "left_only")]),
    ('{"a":1', '{"a":1', INVALID),
    ("{} {}", "{}", INVALID),
    ("", None, INVALID),
    ("[]", "[]", INVALID),
    ("null", "{}", INVALID),
    ('{"a":NaN}', "{}", INVALID),
    ("{'a':1}", "{}", INVALID),
    *(
        (text, text, INVALID)
        for text in (
            "{} x",
            "{}]",
            "{},{}",
            '{"a":01}',
            '{"a":1,}',
            '{"a":"\t"}',
            "{a:1}",
        )
    ),
    ('{"a":1e99999999999999999999}', '{"a":10e99999999999999999998}', []),
    ('{"a":1e400}', '{"a":2e400}', [("a", "changed")]),
    ('{"a":"\\ud800"}', '{"a":"\\ud801"}', [("a", "changed")]),
]


def make_deeply_nested_json(text: str) -> str:
    """Return a JSON object that nests ``text`` under ``deep``, deeply enough to overflow a recursive parser's stack."""
    return (
        '{"deep":' + '[ {"a":' * 20_000 + text + "} ]" * 20_000 + ', "empty": [{}, []]}'
    )


JSON_CASES += [
    (
        make_deeply_nested_json('{"x":0.50,"y":null}'),
        make_deeply_nested_json('{"y":null,"x":5e-1}'),
        [],
    ),
    (
        make_deeply_nested_json("[1]"),
        make_deeply_nested_json("[true]"),
        [("deep", "changed")],
    ),
    *(
        (text, "{}", INVALID)
        for text in (
            make_deeply_nested_json("1,"),
            make_deeply_nested_json("[1}"),
            make_deeply_nested_json("1") + "x",
            make_deeply_nested_json("1")[:-1],
        )
    ),
]


def test_json_is_compared_semantically(frame):
    left, right = (
        frame(
            "k int, j string", *((k, case[side]) for k, case in enumerate(JSON_CASES))
        )
        for side in (0, 1)
    )
    expected = [(k, *diff) for k, case in enumerate(JSON_CASES) for diff in case[2]]
    assert_same_rows(json_attribute_diff(align(left, right, keys=["k"]), "j"), expected)


def test_trivially_equal_json_objects_skip_python_udf(frame, monkeypatch):
    monkeypatch.setattr(
        contents,
        "attribute_findings",
        lambda *json_columns: array(struct(*json_columns)),
    )
    left = frame(
        "k int, j string",
        (1, '{"a":1e2}'),
        (2, '{"a":0.50,"b":"é"}'),
        (3, None),
        (4, '{"a":1}'),
    )
    right = frame(
        "k int, j string",
        (1, '{"a":1e2}'),
        (2, '{"b":"\\u00e9", "a":0.5}'),
        (3, "{ }"),
        (4, '{"a":2}'),
    )
    assert_same_rows(
        json_attribute_diff(align(left, right, keys=["k"]), "j").select("k"), [(4,)]
    )


def test_ignores_json_formatting_differences_in_sample_claims(spark, small_tables):
    def build_flatten_sql(json_expr):
        value_expr = "coalesce(if(type = 'VARCHAR', NULL, TRY_CAST(atom::VARCHAR AS DOUBLE))::VARCHAR, atom ->> '$', type)"
        return f"(SELECT list([fullkey, {value_expr}] ORDER BY fullkey) FROM json_tree({json_expr}))"

    statement = f"""
        WITH texts AS (
            SELECT claim_id, TRY_CAST(coalesce(n.extras, '{{}}') AS JSON) AS a,
                TRY_CAST(coalesce(o.extras, '{{}}') AS JSON) AS b,
                coalesce(json_type(a) = 'OBJECT' AND json_type(b) = 'OBJECT', false) AS valid
            FROM {sql.CLAIM_PAIRS}),
        members AS (
            SELECT claim_id, name, a -> name AS x, b -> name AS y
            FROM (SELECT *, unnest(list_distinct(json_keys(a) || json_keys(b))) AS name FROM texts WHERE valid))
        SELECT claim_id, NULL, 'invalid' FROM texts WHERE NOT valid
        UNION ALL SELECT claim_id, name,
            CASE WHEN y IS NULL THEN 'left_only' WHEN x IS NULL THEN 'right_only' ELSE 'changed' END
        FROM members WHERE {build_flatten_sql("x")} IS DISTINCT FROM {build_flatten_sql("y")}"""
    expected = connect_duckdb(small_tables).execute(statement).fetchall()
    assert_same_rows(cell_causes.json_attribute_diff(spark, small_tables), expected)


def test_all_null_string_column_is_classified_as_missing(frame):
    pair = align(
        frame("k int, t string", (1, None)),
        frame("k int, t string", (1, "a")),
        keys=["k"],
    )
    assert_same_rows(text_mismatch_causes(pair), [(1, "T", "missing")])


def test_rejects_conflicting_code_mappings(frame):
    df = frame("k int, code string", (1, "A"))
    pair = align(df, df, keys=["k"])
    assert translated_code_diff(pair, "code", [("A", "A"), ("A", "A")]).isEmpty()
    with pytest.raises(ComparisonError, match="'A' is translated both"):
        translated_code_diff(pair, "code", [("A", "one"), ("A ", "other")])


def test_nested_fields_match_by_name_at_any_depth(spark):
    left = spark.sql(
        "SELECT 1 AS k, named_struct('grid', array(array(1, 2), array(3)), 'old', 7, 'same', 0) AS s"
    )
    right = spark.sql(
        "SELECT 1 AS k, named_struct('SAME', 0L, 'grid', array(array(1, 5), NULL, array(4))) AS s"
    )
    expected = [
        (1, "s.grid[0][1]", "changed", "2", "5"),
        (1, "s.grid[1]", "one_null", None, None),
        (1, "s.grid[2]", "right_only", None, None),
        (1, "s.old", "left_only", "7", None),
    ]
    assert_same_rows(nested_path_diff(align(left, right, keys=["k"])), expected)


def test_rejects_comparing_array_with_scalar(spark):
    pair = align(
        spark.sql("SELECT 1 AS k, array(1) AS v"),
        spark.sql("SELECT 1 AS k, 1 AS v"),
        keys=["k"],
    )
    with pytest.raises(ComparisonError, match="array<int> with int"):
        nested_path_diff(pair)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_fuzzy_matches_equal_brute_force_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)

    def iter_unmatched(table, other_table):
        statement = f"SELECT holder_id, city, given_name, family_name FROM {table} ANTI JOIN {other_table} USING (holder_id)"
        for holder_id, *values in (
            connect_duckdb(data_dir).execute(statement).fetchall()
        ):
            city, given_name, family_name = (
                (value or "").strip(" ").lower() for value in values
            )
            if holder_id is not None and city and given_name and family_name:
                yield holder_id, city, f"{given_name} {family_name}"

    min_distances = {}
    for left, right in product(
        iter_unmatched("holder_new", sql.OLD_HOLDERS),
        iter_unmatched(sql.OLD_HOLDERS, "holder_new"),
    ):
        if left[1] == right[1]:
            id_pair = left[0], right[0]
            min_distances[id_pair] = min(
                min_distances.get(id_pair, 3), edit_distance(left[2], right[2])
            )
    expected = [
        (*id_pair, distance)
        for id_pair, distance in min_distances.items()
        if distance <= 2
    ]
    assert expected
    assert_same_rows(identities.fuzzy_holder_match(spark, data_dir), expected)


def test_join_on_skewed_name_uses_all_shuffle_partitions(spark, monkeypatch):
    partition_sizes = []
    monkeypatch.setattr(
        identity,
        "weighted_pairs",
        lambda pair: record_partition_sizes(weighted_pairs(pair)),
    )

    def record_partition_sizes(pairs_df):
        partition_sizes.extend(get_partition_sizes(pairs_df))
        return pairs_df

    people_df = spark.range(4000).selectExpr(
        "id", "'Anna' AS name", "'Altdorf' AS city"
    )
    pair = align(people_df.where("id < 2000"), people_df.where("id >= 2000"))
    identity.fuzzy_name_match(pair, id_column="id", name_parts=["name"], block="city")
    assert sum(partition_sizes) == 2000**2 and len(
        partition_sizes
    ) == get_shuffle_partitions(spark)
