"""Tests for coverage periods, as-of versions and running balances against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.odd_tables import write_tables
from tests.support import assert_same_rows
from tieout import ComparisonError, align
from tieout.operators.history import coverage_period_diff
from tieout.operators.ledger import running_balance_breaks
from tieout.queries import histories


def january_date(day):
    return day and date(2024, 1, day)


def test_coverage_diff_compares_covered_days_regardless_of_period_splits(frame):
    def make_periods(*intervals):
        return frame(
            "k int, start date, end date",
            *((1, january_date(start), january_date(end)) for start, end in intervals)
        )

    pair = align(
        make_periods((1, 5), (3, 10), (11, 12), (20, 15)),
        make_periods((1, 8), (13, None)),
        keys=["k"],
    )
    diff_df = coverage_period_diff(
        pair, first_day="start", last_day="end", horizon=january_date(31)
    )
    assert_same_rows(
        diff_df,
        [
            (1, "left", january_date(9), january_date(12), 4),
            (1, "right", january_date(13), january_date(31), 19),
        ],
    )


def test_as_of_lookup_ignores_rows_with_null_version_id(spark, tmp_path, tiny_tables):
    def make_version(version_id, day, premium):
        return {
            "contract_id": 1,
            "version_id": version_id,
            "valid_from": january_date(day),
            "premium": Decimal(premium),
        }

    rows_by_table = {
        "policy_new": [
            make_version(1, 2, 10),
            make_version(None, 3, 99),
            make_version(2, 20, 10),
        ],
        "policy_old": [make_version(1, 2, 10)],
        "claim_new": [
            {"claim_id": day, "contract_id": 1, "loss_date": january_date(day)}
            for day in (1, 10, 20, 20)
        ],
    }
    diff_df = histories.as_of_version_diff(
        spark, write_tables(tmp_path, tiny_tables, rows_by_table)
    )
    assert_same_rows(diff_df, [(20, 1, january_date(20), 2, 1, 10, 10)])


def test_balance_break_spans_sign_changes_until_difference_is_zero(frame):
    def make_ledger(*entries):
        return frame(
            "account int, day date, amount int",
            *((1, january_date(day), amount) for day, amount in entries)
        )

    pair = align(make_ledger((1, 5), (9, 3), (12, 1)), make_ledger((4, 8)))
    breaks_df = running_balance_breaks(
        pair, account=["account"], day="day", amount="amount"
    )
    assert_same_rows(
        breaks_df,
        [
            (1, january_date(1), january_date(9), 5, -3),
            (1, january_date(12), None, 1, 1),
        ],
    )


def test_running_balance_rejects_timestamp_day_column(frame):
    df = frame("account int, at timestamp_ntz, amount int")
    with pytest.raises(ComparisonError, match="AT must hold dates"):
        running_balance_breaks(
            align(df, df), account=["account"], day="at", amount="amount"
        )
