"""Tests for one-to-one and many-to-many matching of ledger entries."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations, combinations_with_replacement, pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import date_from_unix_date, isnotnull

from tests.support import assert_same_rows, connect_duckdb
from tieout import align
from tieout.operators.matching import balanced_group_match, multi_pass_match
from tieout.plans import small_groups, subset_sums
from tieout.queries import ledgers
from tieout.queries import sql_parts as sql
from tieout.sources.scratch import counted


def test_reports_matches_per_pass_and_matches_duplicates_one_to_one(frame):
    left_df = frame("account int, day int, ref string", *[(1, 1, "a")] * 5, (2, 1, "a"))
    right_df = frame(
        "account int, day int, ref string",
        (1, 1, "a"),
        (1, 2, "a"),
        (1, 3, "a"),
        (1, 9, "b"),
        (3, 1, "a"),
    )
    result = multi_pass_match(
        align(left_df, right_df),
        looser_passes=[["account", "ref"], ["account"]],
        order_by=["day"],
    )
    assert result.matches_per_pass == [1, 2, 1]
    expected = [
        ("pass_2", 1, 1, 2),
        ("pass_2", 1, 1, 3),
        ("pass_3", 1, 1, 9),
        ("left_only", 1, 1, None),
    ]
    expected += [("left_only", 2, 1, None), ("right_only", 3, None, 1)]
    assert_same_rows(
        result.entries.select("outcome", "account", "left_day", "right_day"), expected
    )


# Per account: left and right entries as (day, kind, amount, document), and the expected rule or outcome per amount.
GROUP_CASES = {
    "lost reference": ([(0, "fee", 5, None)], [(0, "fee", 5, "A")], {5: "same_day"}),
    "booked later": ([(7, "fee", 5, None)], [(0, "fee", 5, None)], {5: "same_amount"}),
    "booked too late": ([(8, "fee", 5, None)], [(0, "fee", 5, None)], {5: "open"}),
    "same document": (
        [(30, "fee", 2, "A"), (60, "fee", 3, "A")],
        [(0, "fee", 5, "A")],
        dict.fromkeys([2, 3, 5], "referenced"),
    ),
    "three against two": (
        [
            (0, "fee", 10, None),
            (1, "fee", 20, None),
            (3, "fee", 40, None),
            (1, "tax", 700, None),
            (2, "tax", 8, None),
        ],
        [(0, "fee", 33, "A"), (2, "fee", 37, "B")],
        {**dict.fromkeys([10, 20, 40, 33, 37], "few_pieces"), 700: "open", 8: "open"},
    ),
    "a stray in between": (
        [(0, "fee", 10, None), (1, "fee", 99, None), (2, "fee", 20, None)],
        [(0, "fee", 30, "A")],
        {**dict.fromkeys([10, 20, 30], "few_pieces"), 99: "open"},
    ),
    "netted": (
        [(1, "net", 90, None)],
        [(0, "fee", 100, "A"), (0, "tax", -10, "B")],
        dict.fromkeys([90, 100, -10], "few_pieces"),
    ),
    "two ways": (
        [(0, "fee", amount, None) for amount in (1, 9, 4, 6, 50)],
        [(0, "fee", 10, None)],
        {**dict.fromkeys([1, 9, 4, 6, 10], "ambiguous"), 50: "open"},
    ),
    "equal instalments": (
        [(0, "fee", 4, None)] * 3,
        [(1, "fee", 12, None)],
        {4: "few_pieces", 12: "few_pieces"},
    ),
    "many instalments": (
        [(day, "fee", 2**day, None) for day in range(5)]
        + [(2, "fee", 99, None), (2, "tax", 98, None)],
        [(0, "fee", 31, None)],
        {**dict.fromkeys([1, 2, 4, 8, 16, 31], "few_pieces"), 99: "open", 98: "open"},
    ),
    "one split inside another": (
        [(day, "fee", 1, None) for day in (0, 1, 5, 6)] + [(3, "fee", 100, None)] * 4,
        [(0, "net", 4, None), (3, "net", 400, None)],
        dict.fromkeys([1, 4, 100, 400], "few_pieces"),
    ),
    "a stretch of instalments": (
        [(day, "fee", 2**day, None) for day in range(6)]
        + [(2, "fee", 99, None), (2, "tax", 98, None)],
        [(0, "fee", 63, None)],
        {
            **dict.fromkeys([1, 2, 4, 8, 16, 32, 63], "same_kind"),
            99: "open",
            98: "open",
        },
    ),
    "one stretch inside another": (
        [(day, "fee", 1, None) for day in (0, 0, 1, 5, 6, 6)]
        + [(3, "fee", 100, None)] * 6,
        [(0, "net", 6, None), (3, "net", 600, None)],
        dict.fromkeys([1, 6, 100, 600], "same_account"),
    ),
    "one against four between two strays": (
        [(0, "fee", 46774, None), (1, "fee", 5644, None), (2, "fee", 8821, None)],
        [
            (day, "fee", amount, None)
            for day, amount in enumerate([24638, 15228, 909, 5999])
        ],
        {
            **dict.fromkeys([46774, 24638, 15228, 909, 5999], "few_pieces"),
            5644: "open",
            8821: "open",
        },
    ),
    "twelve against one between two strays": (
        [(power % 4, "fee", 2**power, None) for power in range(12)]
        + [(1, "fee", 5000, None), (2, "fee", 6000, None)],
        [(0, "fee", 4095, None)],
        {
            **{2**power: "many_pieces" for power in range(12)},
            4095: "many_pieces",
            5000: "open",
            6000: "open",
        },
    ),
    "any nine of eighteen": (
        [(0, "fee", 10, f"D{i}") for i in range(18)],
        [(0, "fee", 90, None)],
        dict.fromkeys([10, 90], "ambiguous"),
    ),
    "a crowd": (
        [(0, "fee", amount, None) for amount in range(1, 30)],
        [(0, "fee", 57, None)],
        dict.fromkeys([*range(1, 30), 57], "crowded"),
    ),
    "one side only": (
        [(0, "fee", 5, None), (0, "fee", -5, None)],
        [(0, "fee", 1, None)],
        dict.fromkeys([5, -5, 1], "open"),
    ),
}


def run_group_match(frame, left, right, **options):
    def make_ledger(entries):
        rows = [
            (account, date(2024, 1, 28) + timedelta(day), *rest)
            for account, day, *rest in entries
        ]
        return frame(
            "account string, day date, kind string, amount long, ref string", *rows
        )

    column_args = {
        "account": ["account"],
        "day": "day",
        "amount": "amount",
        "document": "ref",
        "kind": "kind",
    }
    return balanced_group_match(
        align(make_ledger(left), make_ledger(right)), **column_args, **options
    )


def test_injected_groups_clear_despite_noise_and_brute_force_finds_no_missed_matches(
    frame,
):
    rng = Random(0)
    sides = ([], [])
    expected_groups = []

    def split_amount(total, count):
        return [
            high - low
            for low, high in pairwise(
                [0, *sorted(rng.sample(range(total), count - 1)), total]
            )
        ]

    def add_entries(side, account, first_day, amounts):
        sides[side].extend(
            (account, first_day + rng.randrange(4), "fee", amount, None)
            for amount in amounts
        )

    for i, side_sizes in enumerate([(2, 1), (2, 2), (3, 2), (1, 3), (3, 3)] * 4):
        total = rng.randrange(10**14)
        group = [split_amount(total, count) for count in side_sizes]
        expected_groups.append(sorted(group[0] + group[1]))
        for side in (0, 1):
            add_entries(side, "fleet", i, [*group[side], *rng.sample(range(10**14), 3)])
            add_entries(side, f"small {i}", 0, rng.choices(range(1, 90), k=4))

    groups = defaultdict(list)
    open_amounts = defaultdict(list)
    for entry in run_group_match(frame, *sides, max_days=3).collect():
        if entry.account == "fleet" and entry.group_id:
            groups[entry.group_id].append(entry.amount)
        elif entry.account != "fleet" and entry.outcome == "open":
            open_amounts[entry.account, entry.src].append(entry.amount)
    assert sorted(map(sorted, groups.values())) == sorted(expected_groups)
    for account in {account for account, _ in open_amounts}:
        left_sums, right_sums = (
            {
                sum(subset)
                for size in (1, 2, 3, 4)
                for subset in combinations(open_amounts[account, side], size)
            }
            for side in ("left", "right")
        )
        assert not left_sums & right_sums


def test_injected_groups_clear_in_account_with_a_thousand_entries(frame):
    rng = Random(1)
    injected = [
        ([10, 21], [31]),
        ([1000, 2100], [1400, 1700]),
        ([100_000, 210_000, 430_000], [350_000, 390_000]),
    ]
    injected = [
        [[10**9 * amount for amount in side] for side in group] for group in injected
    ]

    def make_entries(side):
        amounts = rng.sample(range(1 + side, 3000, 2), 500) + [
            amount for group in injected for amount in group[side]
        ]
        return [("fleet", rng.randrange(3), "fee", amount, None) for amount in amounts]

    groups = defaultdict(list)
    for entry in (
        run_group_match(frame, make_entries(0), make_entries(1))
        .where("amount > 3000")
        .collect()
    ):
        groups[entry.group_id].append(entry.amount)
    assert sorted(map(sorted, groups.values())) == [
        sorted(left + right) for left, right in injected
    ]


def brute_force_group_allocations(entries, max_days, max_size=6):
    """Count each entry's copies in matched (True) and ambiguous (False) groups, trying all groups smallest first."""
    remaining, allocations = {entry: entry[-1] for entry in entries}, Counter()
    for size in range(2, max_size + 1):
        demands = []
        for group in combinations_with_replacement(
            [entry for entry in remaining if remaining[entry]], size
        ):
            _, _, on_left, days, amounts, _ = zip(*group)
            imbalance = sum(
                amount if is_left else -amount
                for is_left, amount in zip(on_left, amounts)
            )
            if (
                imbalance == 0
                and 0 < sum(on_left) < size
                and max(days) - min(days) <= max_days
            ):
                multiplicity = min(
                    remaining[entry] // group.count(entry) for entry in group
                )
                demands.append(Counter(group * multiplicity))
        total_demand, requested = sum(demands, Counter()), Counter()
        for demand in demands:
            is_matched = all(
                total_demand[entry] <= remaining[entry] for entry in demand
            )
            requested.update(
                {(entry, is_matched): copies for entry, copies in demand.items()}
            )
        allocations.update(
            {
                (entry[0], matched): min(copies, remaining[entry])
                for (entry, matched), copies in requested.items()
            }
        )
        remaining = {
            entry: max(copies - total_demand[entry], 0)
            for entry, copies in remaining.items()
        }
    return allocations


def test_partitioned_search_allocations_match_brute_force(frame, monkeypatch):
    monkeypatch.setattr(subset_sums, "NEIGHBOURS_PER_STRIPE", 2)
    rng, entries, expected = Random(2), [], Counter()
    for account in range(60):
        account_entries = [
            (
                f"{account}-{i}",
                account,
                i % 2 == 0,
                rng.randrange(6),
                amount,
                rng.choice([1, 1, 2, 3]),
            )
            for i, amount in enumerate(
                rng.sample([*range(-20, 0), *range(1, 20 + 4 * account)], 9)
            )
        ]
        entries += account_entries
        expected += brute_force_group_allocations(account_entries, max_days=3)
    df = frame(
        "entry string, account int, on_left boolean, day int, amount long, copies long",
        *entries,
    )
    allocations_df = subset_sums.allocate_balanced_groups(
        df.withColumn("day", date_from_unix_date("day")), 3, 6
    )
    result_df = allocations_df.groupBy("entry", isnotnull("group_id")).sum("taken")
    assert_same_rows(result_df, [(*key, copies) for key, copies in expected.items()])


def test_materialized_rows_scale_with_entries_not_combinations(frame, monkeypatch):
    row_counts = []

    def record_row_count(rows, store):
        stored_df, row_count = counted(rows, store)
        row_counts.append(row_count)
        return stored_df, row_count

    monkeypatch.setattr(subset_sums, "counted", record_row_count)
    entries = [
        (str(amount), 0, amount % 2 == 0, date(2024, 1, 1), amount, 1)
        for amount in [1, *range(3, 201)]
    ]
    df = frame(
        "entry string, account int, on_left boolean, day date, amount long, copies long",
        *entries,
    )
    assert_same_rows(
        subset_sums.allocate_balanced_groups(df, 3, 6),
        [(entry[0], None, 1) for entry in entries],
    )
    assert max(row_counts) == len(entries)


@pytest.mark.parametrize("unit", [1, 10**17, Decimal("0.01"), Decimal(2**64)])
@pytest.mark.parametrize("size", range(2, 7))
def test_group_demands_computed_in_small_batches_match_brute_force(
    monkeypatch, size, unit
):
    monkeypatch.setattr(small_groups, "CHOICES_PER_BLOCK", 7)
    rng = Random(size)
    expected = Counter()
    actual = Counter()
    entries = [
        {"day": i // 3, "entry": str(i), "on_left": i % 2 == 0, "leads": True}
        | {
            "amount": unit * rng.choice([-10, 10, 20, 30, 40, 70]),
            "copies": rng.choice([1, 2, 3]),
        }
        for i in range(12)
    ]
    for group in combinations_with_replacement(entries, size):
        imbalance = sum(
            entry["amount"] * (1 if entry["on_left"] else -1) for entry in group
        )
        if (
            imbalance == 0
            and len({entry["on_left"] for entry in group}) == 2
            and group[-1]["day"] - group[0]["day"] <= 2
        ):
            multiplicity = min(entry["copies"] // group.count(entry) for entry in group)
            expected.update(entry["entry"] for entry in group * multiplicity)
    for demand in small_groups.compute_group_demands(
        pa.array([entries]), size, 2
    ).to_pylist():
        actual[demand["entry"]] += demand["wanted"]
    assert actual == expected != Counter()


@pytest.mark.parametrize("unit", [1, 10**16])
def test_large_group_search_allocations_match_brute_force(frame, unit):
    rng, entries, expected = Random(3), [], Counter()
    for account in range(80):
        account_entries = [
            (
                f"{account}-{i}",
                account,
                i < 2,
                rng.randrange(5),
                unit * amount,
                rng.choice([1, 2, 3]),
            )
            for i, amount in enumerate(
                rng.sample([*range(-9, 0), *range(1, 20 + account)], 6)
            )
        ]
        entries += account_entries
        expected += brute_force_group_allocations(
            account_entries,
            max_days=3,
            max_size=sum(entry[-1] for entry in account_entries),
        )
    df = frame(
        "entry string, account int, on_left boolean, day int, amount long, copies long",
        *entries,
    )
    allocations_df = subset_sums.allocate_large_balanced_groups(
        df.withColumn("day", date_from_unix_date("day")), 3, 2
    )
    result_df = allocations_df.groupBy("entry", isnotnull("group_id")).sum("taken")
    assert_same_rows(result_df, [(*key, copies) for key, copies in expected.items()])


def test_groups_are_matched_by_strictest_applicable_rule(frame):
    sides = (
        [(name, *entry) for name, case in GROUP_CASES.items() for entry in case[side]]
        for side in (0, 1)
    )
    result_df = run_group_match(frame, *sides, max_neighbours=20)
    expected = [
        (name, amount, outcome)
        for name, case in GROUP_CASES.items()
        for amount, outcome in case[2].items()
    ]
    assert_same_rows(
        result_df.selectExpr(
            "account", "amount", "coalesce(cleared_by, outcome)"
        ).distinct(),
        expected,
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_entries_without_exact_match_appear_once_and_all_groups_balance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    entries = ledgers.many_to_many_posting_match(spark, data_dir).collect()
    unmatched_sql = f"""WITH {sql.POSTING_SIDE_CTES}
        SELECT 'left', * FROM (FROM l EXCEPT ALL FROM r) UNION ALL SELECT 'right', * FROM (FROM r EXCEPT ALL FROM l)"""
    assert_same_rows(
        (entry[:7] for entry in entries),
        connect_duckdb(data_dir).execute(unmatched_sql).fetchall(),
    )
    groups = defaultdict(list)
    for entry in entries:
        assert (entry.group_id is not None) == (entry.outcome == "cleared")
        groups[entry.group_id].append(entry)
    del groups[None]
    assert groups
    for group in groups.values():
        days = [entry.booked_on for entry in group]
        assert {entry.src for entry in group} == {"left", "right"}
        assert (
            sum(
                entry.amount if entry.src == "left" else -entry.amount
                for entry in group
            )
            == 0
        )
        assert len({(entry.contract_id, entry.currency) for entry in group}) == 1
        assert max(days) - min(days) <= timedelta(7)


def test_most_entries_without_a_document_clear(spark, small_tables):
    outcome_counts = dict(
        ledgers.clearing_group_match(spark, small_tables)
        .groupBy("outcome")
        .count()
        .collect()
    )
    assert outcome_counts["cleared"] > 0.5 * sum(outcome_counts.values())


def test_empty_ledgers_return_no_entries(frame):
    assert run_group_match(frame, [], []).collect() == []
