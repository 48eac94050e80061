"""Tests for the ML checks: holdout accuracy, data leakage and model persistence."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.support import assert_same_rows, connect_duckdb
from tieout import align
from tieout.models import linkage, risk, triage
from tieout.models.classifier import Classifier
from tieout.models.conversion_fit import fit_conversion
from tieout.models.rules import CONFLICTING, UNEXPLAINED, discover_conversion_rules
from tieout.queries import insurer, learned
from tieout.queries import sql_parts as sql
from tieout.sources.scratch import checkpointed

LABELLED_KEYS_SQL = f"""
    WITH {sql.policy_cells(sql.POLICY_VALUE_COLUMNS)}
    SELECT version_id, contract_id,
        first(verdict ORDER BY reviewed_at DESC, review_id DESC) FILTER (verdict IN ('defect', 'benign')),
        version_id % 5 = 0
    FROM (FROM cells WHERE COMP = 'DIFF') LEFT JOIN diff_reviews USING (version_id, contract_id) GROUP BY ALL"""
PAIRED_KEYS_SQL = f"""
    SELECT version_id, contract_id, bool_or({sql.differs("premium")}), version_id % 5 = 0
    FROM {sql.POLICY_PAIRS} GROUP BY ALL"""
OLD_HOLDER_IDS_SQL = "SELECT DISTINCT holderid, holderid % 5 = 0 FROM holder_old WHERE holderid IS NOT NULL"


def compute_auc(predictions):
    """Return the ROC AUC: the fraction of (positive, negative) pairs that are ranked correctly."""
    positives, negatives = (
        np.array([score for label, score in predictions if label == cls])
        for cls in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
@pytest.mark.parametrize(
    ("query", "subjects", "described_by"),
    [
        (learned.diff_triage_model, LABELLED_KEYS_SQL, 4),
        (learned.mismatch_risk_model, PAIRED_KEYS_SQL, 4),
        (learned.holder_linkage_model, OLD_HOLDER_IDS_SQL, 2),
    ],
    ids=["triage", "risk", "linkage"],
)
def test_each_key_is_scored_once(spark, request, tables, query, subjects, described_by):
    data_dir = request.getfixturevalue(tables)
    rows = query(spark, data_dir).collect()
    assert_same_rows(
        (row[:described_by] for row in rows),
        connect_duckdb(data_dir).execute(subjects).fetchall(),
    )
    assert all(
        0 <= row[-1] <= 1 if row[-1] is not None else row.left_id is None
        for row in rows
    )


def test_triage_ranks_held_out_defects_first(spark, large_tables):
    scores = learned.diff_triage_model(spark, large_tables).where(
        "held_out AND label IS NOT NULL"
    )
    assert (
        compute_auc(scores.selectExpr("label = 'defect'", "defect_score").collect())
        >= 0.85
    )


def test_triage_ignores_held_out_labels_and_saved_model_reproduces_scores(
    spark, small_tables, workspace
):
    pair = insurer.load_keyed_policies(spark, small_tables)
    reviews = insurer.read(spark, small_tables, "diff_reviews")
    held_out = col("version_id") % 5 == 0
    trained = triage.train_triage_model(pair, reviews, workspace, held_out=held_out)
    scores = trained.scores.collect()
    predictions = [
        (row.label == "defect", row.defect_score)
        for row in scores
        if row.held_out and row.label
    ]
    assert trained.quality["area_under_roc"] == pytest.approx(
        compute_auc(predictions), abs=0.002
    )

    triage.train_triage_model(
        pair, reviews.where(~held_out), workspace, held_out=held_out
    )
    rescored_df = triage.score_differences(pair, Classifier.load(workspace))
    assert_same_rows(
        rescored_df,
        [(row.version_id, row.contract_id, row.defect_score) for row in scores],
    )


def test_triage_scores_are_unaffected_by_duplicates_or_skew_handling(
    spark, odd_tables, workspace, request
):
    pair = insurer.load_keyed_policies(spark, odd_tables)
    context = ["product_code"]
    reviews = insurer.read(spark, odd_tables, "diff_reviews")
    trained = triage.train_triage_model(
        pair, reviews, workspace, held_out=lit(False), context=context
    )
    scores = trained.scores.drop("label", "held_out").collect()
    request.getfixturevalue("crowded_keys")
    duplicated_pair = pair.with_rows(
        *(side.rows.union(side.rows) for side in pair.sides)
    )
    assert len({row.defect_score for row in scores}) > 10
    assert_same_rows(
        triage.score_differences(duplicated_pair, trained.classifier, context), scores
    )


def test_scores_are_neutral_when_trained_on_a_single_class(frame, workspace):
    pair = align(
        frame("k int, v int", (1, 0), (2, 0)),
        frame("k int, v int", (1, 1), (2, 0)),
        keys=["k"],
    )
    trained = risk.train_risk_model(
        pair, "v", workspace, attributes=["v"], held_out=col("k") == 2
    )
    assert_same_rows(trained.scores, [(1, True, False, 0.5), (2, False, True, 0.5)])


def test_risk_ranks_held_out_mismatches_first(spark, large_tables):
    scores = learned.mismatch_risk_model(spark, large_tables).where("held_out")
    assert compute_auc(scores.select("premium_differs", "risk").collect()) >= 0.75


def test_risk_ignores_held_out_left_values_and_scores_unseen_records(
    spark, frame, workspace
):
    old_df = spark.range(600).selectExpr(
        "id AS k", "100 AS v", "elt(int(id % 3) + 1, 'a', 'b', 'c') AS product"
    )
    held_out = col("k") % 5 == 0

    def train_and_score(is_mismatch):
        pair = align(
            old_df.withColumn("v", when(is_mismatch, 0).otherwise(100)),
            old_df,
            keys=["k"],
        )
        trained = risk.train_risk_model(
            pair, "v", workspace, attributes=["product"], held_out=held_out
        )
        return trained.scores.select("k", "risk").collect()

    assert_same_rows(
        train_and_score(col("product") == "a"),
        train_and_score((col("product") == "a") != held_out),
    )
    unseen_df = frame("product string", (" a ",), ("b",), ("unheard of",), (None,))
    scores = dict(
        risk.score_records(unseen_df, Classifier.load(workspace), ["product"]).collect()
    )
    assert scores[" a "] > 0.9 > scores["unheard of"] == scores[None] >= scores["b"]


@pytest.mark.parametrize("risky", ["a", "b"])
def test_low_risk_row_does_not_mask_high_risk_row_with_same_key(
    spark, frame, workspace, risky
):
    old_df = spark.range(1, 600).selectExpr(
        "id AS k", "100 AS v", "IF(id % 2 = 0, 'a', 'b') AS product"
    )
    old_df = old_df.union(frame(old_df.schema, (0, 100, "a"), (0, 100, "b")))
    pair = align(
        old_df.withColumn("v", when(col("product") == risky, 0).otherwise(100)),
        old_df,
        keys=["k"],
    )
    scores = risk.train_risk_model(
        pair, "v", workspace, attributes=["product"], held_out=col("k") == 0
    ).scores
    assert [row.risk > 0.9 for row in scores.where("k = 0").collect()] == [True]


def test_linkage_matches_held_out_holders(spark, large_tables):
    left_ids = {
        row.holder_id
        for row in insurer.read(spark, large_tables, "holder_new")
        .select("holder_id")
        .collect()
    }
    held_out = (
        learned.holder_linkage_model(spark, large_tables).where("held_out").collect()
    )
    links = [row for row in held_out if row.right_id in left_ids]
    assert sum(row.left_id == row.right_id for row in links) >= 0.92 * len(links)
    assert sum(row.left_id not in (None, row.right_id) for row in links) <= 0.02 * len(
        links
    )


def test_saved_linkage_model_matches_rekeyed_and_misspelt_records(
    spark, frame, small_tables, workspace
):
    fields = ["given_name", "family_name", "street", "city"]
    pair = insurer.holders(spark, small_tables, keys=["holder_id"], columns=fields)
    trained = linkage.train_linkage_model(
        pair, workspace, held_out=lambda identifier: identifier % 5 == 0
    )
    id_column = pair.keys[0]
    rekeyed_pair = pair.with_rows(
        pair.left.rows.withColumn(id_column.slot, id_column.value + 10**9),
        pair.right.rows,
    )
    links = linkage.link_records(rekeyed_pair, Classifier.load(workspace))
    match_count = links.where("left_id = right_id + 1000000000").count()
    assert (
        match_count >= 0.99 * trained.scores.where("left_id = right_id").count() > 800
    )

    # Synthetic records for a single household.
    names = ["Katharina", "Bob", "Johannes", "Annemarie", "Ulrike", "Maximilian"]
    schema = f"holder_id long, {' string, '.join(fields)} string"
    shared = ("Nowak", "Lindenweg 4", "Altdorf")
    left = frame(
        schema, *((holder_id, name, *shared) for holder_id, name in enumerate(names))
    )
    right = frame(
        schema,
        (10, "Katarina", *shared),
        (12, "Johanes", *shared),
        (15, "Maximilain", "Novak", *shared[1:]),
    )
    household_pair = align(left, right, keys=["holder_id"], columns=fields)
    best_matches = sorted(
        linkage.link_records(household_pair, trained.classifier, min_score=0).collect()
    )
    assert [link[:2] for link in best_matches] == [(10, 0), (12, 2), (15, 5)]
    assert all(link.match_score > 0.9 for link in best_matches[:2])


def test_linkage_disambiguates_identical_names_by_truncated_street(
    spark, frame, small_tables, workspace, monkeypatch
):
    fields = ["given_name", "family_name", "street", "city"]
    pair = insurer.holders(spark, small_tables, keys=["holder_id"], columns=fields)
    trained = linkage.train_linkage_model(
        pair, workspace, held_out=lambda identifier: identifier % 5 == 0
    )
    monkeypatch.setattr(linkage, "_TILE_SIDE", 2, raising=False)

    # Synthetic records with identical names. Streets are truncated on the right side.
    streets = [
        "Lindenallee 104",
        "Kirchgasse 27",
        "Am Mühlbach 311",
        "Bahnhofstrasse 58",
        "Uferpromenade 9",
    ]
    schema = f"holder_id long, {' string, '.join(fields)} string"
    left = frame(
        schema,
        *((n, "Anna", "Nowak", street, "Altdorf") for n, street in enumerate(streets)),
    )
    right = frame(
        schema,
        *(
            (10 + n, "Anna", "Nowak", street[:-5], "Altdorf")
            for n, street in enumerate(streets)
        ),
    )
    same_name_pair = align(left, right, keys=["holder_id"], columns=fields)
    links = linkage.link_records(
        same_name_pair, trained.classifier, min_score=0
    ).collect()
    assert sorted(link[:2] for link in links) == [
        (10 + n, n) for n in range(len(streets))
    ]


def test_linkage_does_not_broadcast_records_or_checkpoint_candidate_pairs(
    spark, workspace, monkeypatch
):
    plans, row_counts = [], []

    def checkpoint_spy(df):
        checkpointed_df = checkpointed(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(linkage, "checkpointed", checkpoint_spy)
    # Synthetic records. Half of the right rows match only on city, which they share with all 200 left rows.
    left = spark.range(200).selectExpr(
        "id", "md5(string(id)) AS name", "'Altdorf' AS city"
    )
    right = left.withColumn("name", expr("IF(id % 2 = 0, name, left(name, 30))"))
    pair = align(left, right, keys=["id"], columns=["name", "city"])
    trained = linkage.train_linkage_model(
        pair, workspace, held_out=lambda identifier: identifier % 5 == 0
    )
    assert trained.scores.count() == 200
    assert not any("BroadcastExchange" in plan for plan in plans)
    assert max(row_counts) == 400


def test_linkage_prunes_only_candidates_below_min_score(spark, small_tables, workspace):
    fields = ["given_name", "family_name", "street", "city"]
    pair = insurer.holders(spark, small_tables, keys=["holder_id"], columns=fields)
    trained = linkage.train_linkage_model(
        pair, workspace, held_out=lambda identifier: identifier % 5 == 0
    )
    expected = (
        linkage.link_records(pair, trained.classifier, min_score=0)
        .where("match_score >= 0.5")
        .collect()
    )
    assert_same_rows(
        trained.scores.where("left_id IS NOT NULL").drop("held_out"), expected
    )


def min_absolute_error(points):
    """Return the lowest MAE of any line by brute force; an optimal line passes through two of the points."""
    x, y = np.array(points, dtype=float).T
    lines = (
        (i, (y[j] - y[i]) / (x[j] - x[i]))
        for i, j in combinations(range(len(x)), 2)
        if x[i] != x[j]
    )
    return min(np.abs(y - y[i] - slope * (x - x[i])).mean() for i, slope in lines)


def assert_optimal_fits(fits, points_by_group):
    assert {fit[:-4]: fit.pairs for fit in fits} == {
        group: len(points) for group, points in points_by_group.items()
    }
    for fit in fits:
        points = points_by_group[fit[:-4]]
        if len(points) < 10 or len({x for x, _ in points}) == 1:
            assert fit[-3:] == (None, None, None)
            continue
        x, y = np.array(points, dtype=float).T
        assert fit.mean_error == pytest.approx(
            np.abs(y - fit.slope * x - fit.intercept).mean(), rel=1e-6, abs=1e-6
        )
        assert fit.mean_error <= 1.02 * min_absolute_error(points) + 0.01


@pytest.mark.parametrize("shared_key", [False, True])
def test_conversion_fits_are_near_optimal(frame, crowded_keys, shared_key):
    rng = Random(0)
    shapes = {
        "exact": lambda x: 1.04 * x + 2.5,
        "outliers": lambda x: x * rng.choice([0.5, 0.5, 0.5, 100, -1]),
        "noise": lambda x: rng.gauss(0, 1000),
        "steep": lambda x: -5000 * x + rng.gauss(0, 1),
        "curve": lambda x: x * x / 100,
        "flat": lambda x: 7,
    }
    amounts = [
        (name, x, shape(x))
        for name, shape in shapes.items()
        for x in (rng.lognormvariate(5, 1) for _ in range(40))
    ]
    amounts += [(None, 5, n) for n in range(12)] + [("few", n, n) for n in range(3)]
    rows = [
        (
            f"{group}{n // 3 if shared_key else n}",
            group,
            Decimal(f"{x:.2f}"),
            Decimal(f"{y:.2f}"),
        )
        for n, (group, x, y) in enumerate(amounts)
    ]
    df = frame("k string, g string, x decimal(12,2), y decimal(12,2)", *rows)
    pair = align(
        df.selectExpr("k", "g", "y AS v"),
        df.selectExpr("k", "g || ' ' AS g", "x AS v"),
        keys=["k"],
    )
    points = defaultdict(list)
    for key, group, x, _ in rows:
        points[(group,)] += [(x, y) for other_key, _, _, y in rows if other_key == key]
    assert_optimal_fits(fit_conversion(pair, "v", ["g"]).collect(), points)


@pytest.mark.parametrize("tables", ["tiny_tables", "odd_tables"])
def test_premium_conversion_fits_are_near_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points_sql = f"""SELECT {sql.text("o.product_code")}, {sql.text("o.currency")}, list([o.premium, n.premium])
        FROM {sql.POLICY_PAIRS} WHERE n.premium IS NOT NULL AND o.premium IS NOT NULL GROUP BY ALL"""
    points = {
        row[:2]: row[2]
        for row in connect_duckdb(data_dir).execute(points_sql).fetchall()
    }
    assert_optimal_fits(
        learned.premium_conversion_fit(spark, data_dir).collect(), points
    )


def test_rule_discovery_recovers_known_conversion_rules(spark):
    old_df = spark.range(1200).selectExpr(
        "id AS k",
        "elt(int(id % 3) + 1, 'a ', 'b', NULL) AS product",
        "string(id % 2) AS region",
        "CAST(10 + id * 1.37 AS DECIMAL(12,2)) AS price",
        "IF(id % 10 = 0, DATE '2099-12-31', date_add(DATE '2020-01-01', int(id))) AS until",
        "'Name' || id AS name",
    )
    new_df = old_df.withColumns(
        {
            "price": expr(
                "CAST(IF(product = 'a ', price * 1.1 + 3, price) AS DECIMAL(12,2))"
            ),
            "until": expr("nullif(until, DATE '2099-12-31')"),
            "name": expr("IF(product IS NULL AND region = '1', upper(name), name)"),
        }
    )
    expected = [
        (
            1,
            "PRICE",
            'product = "a"',
            "multiply by 1.1 and add 3.0",
            400,
            1.0,
            400 / 720,
        ),
        (
            2,
            "NAME",
            'product is null and region = "1"',
            "change to upper case",
            200,
            1.0,
            600 / 720,
        ),
        (3, "UNTIL", 'until = "2099-12-31"', "set to null", 120, 1.0, 1.0),
    ]
    assert_same_rows(
        discover_conversion_rules(
            align(new_df, old_df, keys=["k"]), ["product", "region"]
        ),
        expected,
    )


def test_rule_discovery_reports_conflicting_keys_without_inferring_rules(spark):
    df = spark.range(40).selectExpr("id % 20 AS k", "IF(id < 20, 'a', 'b') AS code")
    result = discover_conversion_rules(align(df, df, keys=["k"]), [])
    assert_same_rows(result, [(None, "CODE", CONFLICTING, UNEXPLAINED, 40, None, None)])


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
def test_rule_discovery_explains_or_reports_every_policy_mismatch(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    columns = [*sql.POLICY_VALUE_COLUMNS, "channel_name", "editor_login"]
    counts_sql = f"WITH {sql.policy_cells(columns)} SELECT COL_NM, count(*) FROM cells WHERE COMP = 'DIFF' GROUP BY 1"
    rows = learned.conversion_rule_discovery(spark, data_dir).collect()
    rules = [row for row in rows if row.rule_no]
    reported_counts = Counter()
    explained_counts = Counter()
    for row in rows:
        reported_counts[row.COL_NM] += row.cells
        explained_counts[row.COL_NM] += row.cells if row.rule_no else 0
    assert reported_counts == dict(
        connect_duckdb(data_dir).execute(counts_sql).fetchall()
    )
    assert all(
        0 < rule.hit_rate <= 1 and 0 < rule.cumulative_share <= 1 for rule in rules
    )
    if tables == "small_tables":
        assert len(rules) <= 30
        assert rules[0].condition.startswith('channel_name = "AGT" / ')
        assert rules[0].transformation.startswith('set to "agent" / ')
        assert [
            column
            for column, count in reported_counts.items()
            if explained_counts[column] < 0.5 * count
        ] == []
