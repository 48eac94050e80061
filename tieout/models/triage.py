"""Trains a classifier on analysts' verdicts to predict which differences are real defects.

A record's features are the columns that differ, the type of each change, and each change crossed
with a few context values, since a surcharge may be intended for one product only.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from tieout.functions.changes import classify_change, value_bucket
from tieout.jobs.waivers import DEFECT, get_latest_reviews
from tieout.models.classifier import (
    TARGET,
    TRAITS,
    Classifier,
    TrainedModel,
    area_under_roc,
    build_trait_encoder,
    aggregate_weighted_examples,
)
from tieout.plans.alignment import AlignedColumn, Side, TablePair, align, named, slots
from tieout.plans.joins import lookup_join
from tieout.plans.pairing import route_by_skew, plain_pairs, tiled_pairs
from tieout.plans.reshaping import cell, build_sparse_struct, melt
from tieout.sources.scratch import checkpointed
from tieout.sources.workspace import Workspace

logger = logging.getLogger(__name__)

SCORE = "defect_score"
# With standardization off, regularization keeps features seen in few reviews from gaining large weights.
_TRAINING_PARAMS = {"regParam": 1e-3, "standardization": False, "maxIter": 20}
# Feature hashing bounds the size of a key's feature list, however many distinct features it has.
_NUM_TRAIT_IDS = 1 << 20


def train_triage_model(
    pair: TablePair,
    reviews: DataFrame,
    workspace: Workspace,
    *,
    held_out: Column,
    context: Sequence[str] = (),
) -> TrainedModel:
    """Train on the reviewed differing keys, save the model, and score every differing key.

    ``held_out`` is a condition on the key columns. The verdicts of those keys are used only for evaluation.
    """
    features_with_reviews = lookup_join(
        _extract_traits(pair, context),
        get_latest_reviews(pair, reviews),
        slots(pair.keys),
    )
    records = checkpointed(
        features_with_reviews.select(
            *named(pair.keys), TRAITS, col("review.verdict").alias("label")
        ).withColumns({"held_out": held_out, TARGET: col("label") == DEFECT})
    )
    examples = aggregate_weighted_examples(
        records.where("label IS NOT NULL AND NOT held_out").select(TRAITS, TARGET)
    )
    classifier = Classifier.train(
        examples, build_trait_encoder(), workspace, **_TRAINING_PARAMS
    )
    scores = classifier.score(records, SCORE)
    auc = area_under_roc(scores.where("held_out"), SCORE)
    logger.info("Area under the ROC curve on held-out keys: %s", auc)
    return TrainedModel(
        scores.drop(TRAITS, TARGET), classifier, {"area_under_roc": auc}
    )


def score_differences(
    pair: TablePair, classifier: Classifier, context: Sequence[str] = ()
) -> DataFrame:
    """Score the differing keys of a later comparison with a saved model. ``context`` must match training."""
    return classifier.score(_extract_traits(pair, context), SCORE).select(
        *named(pair.keys), SCORE
    )


def _extract_traits(pair: TablePair, context: Sequence[str]) -> DataFrame:
    """Return each differing key, under slot names, with the hashed features of all its pairs in ``TRAITS``."""
    context_columns = pair.all_shared(context)
    key_slots = slots(pair.keys)
    value_slots = slots(pair.columns)
    types = [field.dataType for field in pair.common_schema(pair.columns)]

    def build_features(
        pairs: DataFrame, table_pair: TablePair, buckets: Sequence[Column]
    ) -> DataFrame:
        def describe_change(position: int, column: AlignedColumn) -> Column:
            new, old = (
                value.cast(types[position])
                for value in (column.left_trimmed, column.right_trimmed)
            )
            label = lit(pair.columns[position].label)
            return when(
                column.differs, array(label, classify_change(new, old, types[position]))
            )

        features = array(
            col("change")[0],
            concat_ws(":", "change"),
            *(concat_ws(":", "change", b) for b in buckets),
        )
        return (
            pairs.withColumn(
                "change",
                explode(
                    array(*starmap(describe_change, enumerate(table_pair.columns)))
                ),
            )
            .where("change IS NOT NULL")
            .select(*(key.left for key in table_pair.keys), explode(features))
            .toDF(*key_slots, "trait")
        )

    def extract_unskewed(subset: TablePair) -> DataFrame:
        buckets = [
            value_bucket(column.right, column.right_field.dataType)
            for column in context_columns
        ]
        return build_features(plain_pairs(subset, context_columns), subset, buckets)

    def extract_skewed(subset: TablePair) -> DataFrame:
        """Pair only each column's distinct values, since a feature depends on a single column."""
        buckets = array(
            *(
                value_bucket(column.value, column.right_field.dataType)
                for column in context_columns
            )
        )

        def unpivot_side(side: Side, *extra_columns: Column) -> DataFrame:
            cells = (
                cell(column=lit(slot), row=build_sparse_struct(value_slots, slot))
                for slot in value_slots
            )
            return (
                melt(side.rows, cells, keep=[*key_slots, *extra_columns])
                .select("*", "row.*")
                .drop("row")
            )

        left = unpivot_side(subset.left)
        right = unpivot_side(subset.right, buckets.cast("array<string>").alias("bands"))
        melted = align(left, right, keys=[*key_slots, "column"], columns=value_slots)
        buckets_column = melted.column("bands")
        pairs = tiled_pairs(melted, [buckets_column])
        return build_features(
            pairs,
            replace(melted, keys=melted.keys[:-1]),
            [buckets_column.right[i] for i in range(len(context_columns))],
        )

    feature_ids = collect_set(pmod(xxhash64("trait"), _NUM_TRAIT_IDS))
    return (
        route_by_skew(pair, calm=extract_unskewed, crowded=extract_skewed)
        .groupBy(*key_slots)
        .agg(sort_array(feature_ids).alias(TRAITS))
    )
