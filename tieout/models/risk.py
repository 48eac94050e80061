"""Predicts from a right (old) record alone whether a given column will mismatch after migration.

Conversion errors tend to affect combinations of values, such as one currency in one sales channel,
so the features are a record's attribute values and their pairwise crosses. The lasso penalty keeps
only the few that matter.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from tieout.functions.changes import value_bucket
from tieout.functions.names import quoted
from tieout.models.classifier import (
    TARGET,
    TRAITS,
    Classifier,
    TrainedModel,
    area_under_roc,
    build_trait_encoder,
    aggregate_weighted_examples,
)
from tieout.plans.alignment import AlignedColumn, TablePair, named, side_counts, slots
from tieout.plans.joins import broadcast_if_small, lookup_join
from tieout.sources.scratch import checkpointed
from tieout.sources.workspace import Workspace

logger = logging.getLogger(__name__)

RISK = "risk"
_BANDS = "__bands"


def train_risk_model(
    pair: TablePair,
    column_name: str,
    workspace: Workspace,
    *,
    attributes: Sequence[str],
    held_out: Column,
) -> TrainedModel:
    """Train on the keys present on both sides, save the model, and compute a ``risk`` score for each of them.

    ``attributes`` are the right columns used as features. Each of a key's distinct right rows is used
    for training and scoring, and the key gets the maximum risk. ``held_out`` is a predicate on the
    key columns; the labels of those keys are used only for evaluation.
    """
    column = pair.shared(column_name)
    key_slots = slots(pair.require_keys())
    right_df = pair.right.rows
    bucketed = right_df.select(
        *key_slots,
        _bucketize_attributes(right_df, slots(map(pair.column, attributes))).alias(
            _BANDS
        ),
    ).distinct()
    labelled = lookup_join(
        bucketed, _label_paired_keys(pair, column), key_slots, "inner"
    )
    records = checkpointed(
        labelled.select(*named(pair.keys), _BANDS, TARGET).withColumn(
            "held_out", held_out
        )
    )
    examples = _with_traits(
        aggregate_weighted_examples(
            records.where("NOT held_out").select(_BANDS, TARGET)
        ),
        len(attributes),
    )
    classifier = Classifier.train(
        examples,
        build_trait_encoder(),
        workspace,
        regParam=2e-3,
        elasticNetParam=1.0,
        maxIter=15,
    )
    scored_df = _add_risk_scores(records, classifier, len(attributes))
    scores = scored_df.groupBy(*map(quoted, scored_df.drop(RISK).columns)).agg(
        F.max(RISK).alias(RISK)
    )
    auc = area_under_roc(scores.where("held_out"), RISK)
    logger.info("Area under the ROC curve on held-out keys: %s", auc)
    scores = scores.withColumnRenamed(TARGET, f"{column.name}_differs")
    return TrainedModel(scores, classifier, {"area_under_roc": auc})


def score_records(
    df: DataFrame, classifier: Classifier, attributes: Sequence[str]
) -> DataFrame:
    """Add a ``risk`` score to records not yet migrated. ``attributes`` must be in the order used for training."""
    return _add_risk_scores(
        df.withColumn(_BANDS, _bucketize_attributes(df, attributes)),
        classifier,
        len(attributes),
    )


def _label_paired_keys(pair: TablePair, column: AlignedColumn) -> DataFrame:
    """Label each key present on both sides as a mismatch unless all its rows have the same value in ``column``."""
    value_slot = column.slot
    mismatch_sql = f"count({value_slot}) > 0 AND (count({value_slot}) < count(*) OR min({value_slot}) <> max({value_slot}))"
    return (
        pair.keyed()
        .stacked([*pair.keys, column])
        .groupBy(*slots(pair.keys))
        .agg(*side_counts(), expr(mismatch_sql).alias(TARGET))
        .where("left_rows > 0 AND right_rows > 0")
    )


def _bucketize_attributes(df: DataFrame, column_names: Sequence[str]) -> Column:
    return array(
        *(
            value_bucket(col(quoted(name)), df.schema[name].dataType)
            for name in column_names
        )
    )


def _with_traits(df: DataFrame, attributes: int) -> DataFrame:
    base_features = [f"'{index}=' || {_BANDS}[{index}]" for index in range(attributes)]
    feature_crosses = (
        f"{first} || '&' || {second}"
        for first, second in combinations(base_features, 2)
    )
    return df.withColumn(
        TRAITS, expr(f"array({', '.join([*base_features, *feature_crosses])})")
    )


def _add_risk_scores(
    df: DataFrame, classifier: Classifier, attributes: int
) -> DataFrame:
    """Score each distinct bucket combination once and join the scores back, since there are few combinations."""
    risk_scores = classifier.score(
        _with_traits(df.select(_BANDS).distinct(), attributes), RISK
    ).drop(TRAITS)
    return lookup_join(df, broadcast_if_small(risk_scores), [_BANDS]).drop(_BANDS)
