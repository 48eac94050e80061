"""Summaries count row pairs for skewed keys without materializing them and must match the full join's results."""

from functools import partial
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit, make_dt_interval

from tests.odd_tables import TIMESTAMPS
from tests.support import assert_same_rows
from tieout import align
from tieout.operators import patterns
from tieout.operators.codes import value_transitions
from tieout.operators.hotspots import mismatch_hotspots
from tieout.operators.mismatches import column_mismatch_summary, differing_keys
from tieout.operators.swaps import swapped_column_check
from tieout.operators.time_shifts import timestamp_shift_profile
from tieout.plans import pairing

SUMMARIES = {
    "columns": column_mismatch_summary,
    "keys": differing_keys,
    "transitions": value_transitions,
    "hotspots": partial(
        mismatch_hotspots, attributes=["a", "b"], min_pairs=0, min_lift=0
    ),
    "patterns": partial(patterns.mismatch_patterns, count_distinct="k"),
    "time shifts": partial(timestamp_shift_profile, column_name="at"),
    "swaps": swapped_column_check,
}


@pytest.fixture
def few_keys(frame):
    rng = Random(0)
    strings = [None, "", " ", "x", "x ", "y", "z"]

    def make_table():
        keys = [1] * 70 + [2] * 20 + [None, 3, rng.randrange(4, 100)]
        rows = [
            (key, *rng.choices(strings, k=3), rng.choice(TIMESTAMPS)) for key in keys
        ]
        return frame(
            "k int, a string, b string, c string, at timestamp_ntz",
            *rows,
            *[(0, "x", None, " ", None)] * 5,
        )

    return align(make_table(), make_table(), keys=["k"])


@pytest.mark.parametrize("name", SUMMARIES)
def test_skewed_key_summaries_match_join_results(few_keys, request, name):
    assert pairing.split_skewed_keys(few_keys)[1] is None
    expected = SUMMARIES[name](few_keys).collect()
    request.getfixturevalue("crowded_keys")
    assert expected
    assert_same_rows(SUMMARIES[name](few_keys), expected)


def test_summaries_scale_to_ten_billion_mismatched_pairs(spark):
    row_count = 100_000
    timestamp = expr("TIMESTAMP_NTZ '2024-01-01'") + make_dt_interval(
        secs=col("id") * 7 + 0.5
    )
    df = spark.range(row_count).select(lit(1).alias("k"), "id", timestamp.alias("at"))
    pair = align(df, df, keys=["k"])
    mismatch_count = row_count * (row_count - 1)
    assert_same_rows(
        patterns.mismatch_patterns(pair, "k"), [("AT, ID", mismatch_count, 1, 1)]
    )
    assert_same_rows(
        column_mismatch_summary(pair).select("diff_pairs"), [(mismatch_count,)] * 2
    )
    pairs_by_shift = {
        hours: row_count - abs(hours) * 3600 // 7 for hours in (-14, -7, 7, 14)
    }
    profile_df = timestamp_shift_profile(pair, "at").select("shift_hours", "pairs")
    assert_same_rows(
        profile_df,
        [*pairs_by_shift.items(), (0, mismatch_count - sum(pairs_by_shift.values()))],
    )


def test_fix_order_is_independent_of_pattern_fetch_size(few_keys, monkeypatch):
    expected = patterns.greedy_fix_order(few_keys).collect()
    monkeypatch.setattr(patterns, "MAX_PATTERNS_FETCHED", 1)
    assert patterns.greedy_fix_order(few_keys).collect() == expected
