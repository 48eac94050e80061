"""Tests for multi-step jobs: their output tables and recovery after an interruption."""

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, stopped_at
from tieout import ComparisonError, ParquetTable, Workspace, align
from tieout.jobs.drilldown import drill_down
from tieout.jobs.register import update_register
from tieout.jobs.repair import repair_copy
from tieout.jobs.signoff import (
    read_quarantined_rows,
    read_published_rows,
    sign_off_months,
)
from tieout.jobs.suite import PairSpec, reconcile_all, read_run_log
from tieout.jobs.waivers import open_diffs_after_waivers
from tieout.sources.feed import ChangeFeed

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def stored(frame, tmp_path):
    def write_table(name, *values):
        frame("n int", *((value,) for value in values)).write.mode("overwrite").parquet(
            str(tmp_path / name)
        )
        return ParquetTable(str(tmp_path / name))

    return write_table


def test_failures_are_logged_and_only_failed_pairs_are_retried(
    stored, workspace, tmp_path
):
    table = stored("table", 1, 2)
    late_table = ParquetTable(str(tmp_path / "late"))
    pairs = [
        PairSpec("late", table, late_table),
        PairSpec("fine", table, stored("copy", 1, 2, 2)),
    ]
    success_row = ("fine", 1, 2, 3, 0, 0, "SAME")
    assert_same_rows(
        reconcile_all(pairs, workspace), [("late", *[None] * 5, "FAILED"), success_row]
    )

    stored("late", 2, 3)
    stored("copy", 99)
    assert_same_rows(
        reconcile_all(pairs, workspace), [("late", 1, 2, 2, 1, 1, "DIFF"), success_row]
    )
    assert_same_rows(workspace.read("differences/late"), [("left", 1), ("right", 3)])
    attempts = read_run_log(workspace).selectExpr(
        "pair_name", "verdict", "contains(error, 'PATH_NOT_FOUND')"
    )
    assert_same_rows(
        attempts,
        [("late", "FAILED", True), ("late", "DIFF", None), ("fine", "SAME", None)],
    )


def test_pair_is_retried_after_interrupted_log_write(stored, workspace):
    pairs = [PairSpec("only", stored("left", 1), stored("right", 2))]
    with stopped_at("run_log/finished-only"):
        reconcile_all(pairs, workspace)
    assert read_run_log(workspace).isEmpty()
    assert_same_rows(reconcile_all(pairs, workspace), [("only", 1, 1, 1, 1, 1, "DIFF")])


def test_workspace_rejects_path_traversal_in_table_names(workspace):
    for name in ("", "..", "a/../..", "/root"):
        with pytest.raises(ComparisonError):
            workspace.path(name)


@pytest.fixture
def damaged(frame):
    left = [(1, " a", "x"), (2, "old", "x"), (2, "old", "y"), (2, "new ", "z")]
    left += [(3, "a", "x"), (4, "a", "x"), (None, "a", "x")]
    right = [
        (1, "a "),
        (2, " new"),
        (4, "b"),
        (4, "c"),
        (5, "e "),
        (5, "e"),
        (6, "f"),
        (6, None),
    ]
    return align(
        frame("k int, v string, load string", *left),
        frame("k int, v string", *right),
        keys=["k"],
    )


EXPECTED_REPAIRED_ROWS = [
    (1, " a", "x", "kept"),
    (2, "new", "x", "updated"),
    (2, "new", "y", "updated"),
    (2, "new ", "z", "kept"),
    (4, "a", "x", "kept"),
    (5, "e", None, "inserted"),
    (None, "a", "x", "kept"),
]


def test_repair_records_changes_conflicts_and_remaining_differences(damaged, workspace):
    repair = repair_copy(damaged, workspace)
    assert_same_rows(repair.repaired, EXPECTED_REPAIRED_ROWS)
    changes = [(2, "update", "old", "new")] * 2 + [
        (3, "delete", "a", None),
        (5, "insert", None, "e"),
    ]
    assert_same_rows(
        repair.changes.select("k", "action", "before.v", "after.v"), changes
    )
    assert_same_rows(repair.conflicting_keys, [(4,), (6,)])
    assert {row.k for row in repair.remaining.differences.collect()} == {None, 4, 6}

    repaired_pair = align(
        repair.repaired.drop("outcome"), damaged.right.original(), keys=["k"]
    )
    assert repair_copy(
        repaired_pair, Workspace(workspace.spark, f"{workspace.root}-again")
    ).changes.isEmpty()


@pytest.mark.parametrize("table", ["changes", "repaired"])
def test_interrupted_repair_resumes_without_reapplying_changes(
    damaged, workspace, table
):
    with stopped_at(table):
        repair_copy(damaged, workspace)
    assert_same_rows(repair_copy(damaged, workspace).repaired, EXPECTED_REPAIRED_ROWS)


def test_incremental_register_updates_are_restartable_and_idempotent(frame, workspace):
    left = frame("k int, v int", (1, 0), (2, 0), (3, 0), (4, 0), (5, 0))
    right = frame("k int, v int", (1, 9), (2, 9), (3, 0), (4, 0), (5, 0))
    pair = align(left, right, keys=["k"])
    event_time = datetime(2026, 1, 1)

    def make_feed(*events):
        schema = "event_id int, origin string, op string, k int, v int, event_time timestamp_ntz"
        return ChangeFeed(
            frame(schema, *((*event, event_time) for event in events)), ["k"], ["v"]
        )

    first_feed = make_feed((5, "new", "upsert", 2, 9), (6, "new", "upsert", 4, 7))
    register = update_register(pair, first_feed, workspace)
    assert_same_rows(
        register, [(1, "open", False), (2, "resolved", True), (4, "new", True)]
    )
    second_feed = make_feed(
        (7, "old", "delete", 3, None),
        (8, "old", "upsert", 4, 7),
        (1, "new", "upsert", 2, 8),
    )
    with stopped_at("register/changes/batch=1"):
        update_register(pair, second_feed, workspace)
    for _ in range(2):
        register = update_register(pair, second_feed, workspace)
        assert_same_rows(
            register, [(1, "open", False), (2, "resolved", True), (3, "new", True)]
        )
    assert workspace.read("register/changes/batch=2").isEmpty()


@pytest.fixture
def ledgers(frame):
    def make_pair(*right_amounts):
        days = [JANUARY, FEBRUARY, MARCH, None]
        return align(
            *(
                frame("day date, amount int", *zip(days, xs, strict=True))
                for xs in ([1] * 4, right_amounts)
            )
        )

    return make_pair


def assert_signed_off(workspace, published_days, quarantined_days):
    assert_same_rows(
        read_published_rows(workspace), [(day, 1) for day in published_days]
    )
    assert_same_rows(
        read_quarantined_rows(workspace), [(day, 1) for day in quarantined_days]
    )


def test_signoff_rerun_is_atomic_and_updates_only_selected_months(ledgers, workspace):
    sign_off_months(ledgers(1, 1, 0, 1), "day", workspace)
    corrected_pair = ledgers(0, 0, 1, 1)
    months = [date(2024, 2, 15), MARCH]
    for table in ("published", "held_back", "layout", "verdicts"):
        with stopped_at(f"{table}/run=000001"):
            sign_off_months(corrected_pair, "day", workspace, months=months)
        assert_signed_off(workspace, [JANUARY, FEBRUARY], [MARCH, None])
    result = sign_off_months(corrected_pair, "day", workspace, months=months)
    assert_signed_off(workspace, [JANUARY, MARCH], [FEBRUARY, None])
    expected = {JANUARY: True, FEBRUARY: False, MARCH: True, None: False}
    assert_same_rows(result.select("month_start", "passed"), expected.items())


def test_published_table_is_readable_when_no_month_passes(ledgers, workspace):
    sign_off_months(ledgers(0, 0, 0, 0), "day", workspace)
    assert_signed_off(workspace, [], [JANUARY, FEBRUARY, MARCH, None])


@pytest.mark.parametrize(("lost", "passed"), [(1, True), (2, False)])
def test_signoff_tolerance_is_inclusive(spark, workspace, lost, passed):
    left, right = (
        spark.range(start, 100).selectExpr("id", "DATE '2024-01-05' AS day")
        for start in (lost, 0)
    )
    assert (
        sign_off_months(align(left, right), "day", workspace).first().passed is passed
    )


def test_drilldown_counts_one_sided_rows_with_no_key_match(frame, workspace):
    left = frame("k int, v string", (1, "both"), (1, "x "), (2, "x"), (None, "x"))
    right = frame("k int, v string", (1, "both"), (1, "y"), (3, "y"), (None, "y"))
    result = drill_down(align(left, right), ["k"], workspace)
    assert_same_rows(workspace.read("differing_cells"), [(1, "V", "x", "y")])
    assert (workspace.read("one_sided_rows").count(), result.unpaired_rows) == (6, 4)


def test_waived_keys_are_written_to_audit_table_with_their_review(frame, workspace):
    left = frame("k int, v int", (1, 0), (2, 0), (3, 0))
    right = frame("k int, v int", (1, 1), (2, 1), (3, 0))
    pair = align(left, right, keys=["k"])
    reviews = frame(
        "review_id int, k int, verdict string, reviewed_at date",
        (1, 1, "benign", FEBRUARY),
        (2, 1, "defect", JANUARY),
        (3, 1, None, MARCH),
        (4, 3, "benign", MARCH),
    )
    assert_same_rows(
        open_diffs_after_waivers(pair, reviews, workspace),
        [(2, "V", None, "unreviewed")],
    )
    assert_same_rows(workspace.read("waived_keys"), [(1, "V", 1, "benign", FEBRUARY)])
