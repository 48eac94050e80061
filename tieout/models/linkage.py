"""Record linkage: trains a model to match entities across both tables when ids are unreliable.

Comparing all records within a block is quadratic for common names and placeholder dates. Instead,
every combination of a record's fields is looked up on the left as a blocking key. Left records that
share a maximal matching key become candidates, and large blocks are salted into tiles. A logistic
regression on field similarities selects the best candidate.

The joins use explicit strategy hints. Spark estimates an exploded table's size from its source files,
and would otherwise collect every blocking key of every record on the driver for a broadcast join.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    rint,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from tieout.errors import ComparisonError
from tieout.functions.text import folded, similarity
from tieout.functions.values import as_text
from tieout.models.classifier import (
    FEATURES,
    TARGET,
    Classifier,
    TrainedModel,
    aggregate_weighted_examples,
)
from tieout.plans.alignment import IS_LEFT, TablePair, is_left
from tieout.plans.joins import lookup_join
from tieout.plans.reshaping import get_shuffle_partitions
from tieout.sources.scratch import checkpointed
from tieout.sources.workspace import Workspace

logger = logging.getLogger(__name__)

_MAX_FIELDS = 8
_TILE_SIDE = 256
_CLOSENESS_STEPS = 20
_ROUNDING_SLACK = 1e-5


def train_linkage_model(
    pair: TablePair,
    workspace: Workspace,
    *,
    held_out: Callable[[Column], Column],
    min_score: float = 0.5,
) -> TrainedModel:
    """Train a model and give each ``right_id`` its best ``left_id`` and ``match_score``, or nulls if none qualifies.

    The pair's single key column is the id, and features are derived from its compared columns. Id
    equality provides the training labels. Ids for which ``held_out`` is true are reserved for evaluation.
    """
    records = _prepare_records(pair)
    right_ids = (
        records.groupBy(col("id").alias("right_id"))
        .agg(bool_or(IS_LEFT).alias("on_left"), bool_or(~is_left()).alias("on_right"))
        .where("on_right")
        .select("right_id", held_out(col("right_id")).alias("held_out"), "on_left")
    )
    blocking_index = _BlockingIndex.of(records, len(pair.columns))
    candidates = blocking_index.candidates()
    feature_names = _get_feature_names(candidates)
    # A right id missing from the left may have been renumbered, so its candidates cannot be labelled.
    labelled = _select_closest_candidates(
        blocking_index.sought_by(
            right_ids.where("on_left AND NOT held_out")
        ).candidates()
    )
    examples = labelled.where(~held_out(col("left_id"))).selectExpr(
        *feature_names, f"left_id = right_id AS {TARGET}"
    )
    encoder = VectorAssembler(inputCols=feature_names, outputCol=FEATURES)
    classifier = Classifier.train(
        aggregate_weighted_examples(examples),
        encoder,
        workspace,
        regParam=1e-3,
        maxIter=15,
    )
    best_links = _select_best_links(candidates, classifier, min_score)
    links = checkpointed(lookup_join(right_ids, best_links.hint("merge"), ["right_id"]))
    metrics = _evaluate_links(links)
    logger.info(
        "Of the held-out ids, %(found)s were found and %(mistaken)s mistaken", metrics
    )
    return TrainedModel(links.drop("on_left"), classifier, metrics)


def link_records(
    pair: TablePair, classifier: Classifier, min_score: float = 0.5
) -> DataFrame:
    """Use a saved model to link new tables with the same fields. Unmatched ids are omitted."""
    return _select_best_links(
        _BlockingIndex.of(_prepare_records(pair), len(pair.columns)).candidates(),
        classifier,
        min_score,
    )


def _prepare_records(pair: TablePair) -> DataFrame:
    """Return both sides' distinct records with ``id``, a normalized ``fields`` array and a surrogate key ``number``."""
    if len(pair.keys) != 1 or len(pair.columns) > _MAX_FIELDS:
        raise ComparisonError(
            f"Linkage needs exactly one key column and at most {_MAX_FIELDS} compared columns"
        )
    fields = array(*(folded(as_text(column.value)) for column in pair.columns))
    records = (
        pair.keyed()
        .stacked()
        .select(IS_LEFT, pair.keys[0].value.alias("id"), fields.alias("fields"))
    )
    return checkpointed(
        records.distinct().withColumn("number", monotonically_increasing_id())
    )


@dataclass(frozen=True)
class _BlockingIndex:
    """The right records (``seekers``) and left records (``holders``) for each blocking key, with tile counts.

    Only the records are checkpointed, since the number of candidate pairs is quadratic in the block size.
    """

    seekers: DataFrame
    holders: DataFrame
    field_count: int

    @classmethod
    def of(cls, records: DataFrame, field_count: int) -> _BlockingIndex:
        """Build the index, shuffling keys with only the record ``number`` and joining fields back for selected keys."""
        left = records.where(is_left())
        right = records.where(~is_left())
        deduplicated_left = left.groupBy("fields").agg(
            F.min("id").alias("id"), F.min("number").alias("number")
        )
        left_keys = _explode_blocking_keys(deduplicated_left, field_count)
        left_tile_counts = left_keys.groupBy("combination").agg(
            _tile_count().alias("left_tiles")
        )
        matched_keys = checkpointed(
            _find_maximal_blocking_keys(
                _explode_blocking_keys(right, field_count), left_tile_counts
            )
        )
        tile_counts = matched_keys.groupBy("combination", "left_tiles").agg(
            _tile_count().alias("right_tiles")
        )

        def build_block_records(
            blocking_keys: DataFrame, side_records: DataFrame, side: str
        ) -> DataFrame:
            return checkpointed(
                lookup_join(
                    blocking_keys.select("number", "combination"),
                    tile_counts.hint("merge"),
                    ["combination"],
                    "inner",
                )
                .join(side_records.hint("merge"), "number")
                .selectExpr(
                    *tile_counts.columns, f"id AS {side}_id", f"fields AS {side}"
                )
            )

        return cls(
            build_block_records(matched_keys, right, "right"),
            build_block_records(left_keys, deduplicated_left, "left"),
            field_count,
        )

    def sought_by(self, right_ids: DataFrame) -> _BlockingIndex:
        return replace(
            self,
            seekers=lookup_join(
                self.seekers, right_ids.hint("merge"), ["right_id"], "left_semi"
            ),
        )

    def candidates(self) -> DataFrame:
        """Pair each ``right_id`` with every ``left_id`` in the same block and compute the match features."""
        join_keys = ["combination", "left_tile", "right_tile"]

        def salt_and_repartition(
            df: DataFrame, side: str, other_side: str
        ) -> DataFrame:
            return (
                df.withColumn(
                    f"{side}_tile",
                    expr(f"pmod(xxhash64({side}_id, `{side}`), {side}_tiles)"),
                )
                .withColumn(
                    f"{other_side}_tile",
                    expr(f"explode(sequence(0L, {other_side}_tiles - 1))"),
                )
                .select(*join_keys, f"{side}_id", side)
                .repartition(get_shuffle_partitions(df.sparkSession), *join_keys)
            )

        candidate_pairs = salt_and_repartition(self.holders, "left", "right").join(
            salt_and_repartition(self.seekers, "right", "left").hint("merge"), join_keys
        )
        features = _build_match_features(self.field_count)
        return candidate_pairs.withColumns(features).select(
            "combination", "right_id", "left_id", *features
        )


def _tile_count() -> Column:
    return ceil(count("*") / _TILE_SIDE)


def _select_closest_candidates(candidates: DataFrame) -> DataFrame:
    """Select the most similar left record per right id and blocking key as a training example.

    Training on all candidates would let the many easy negatives outweigh the few hard ones.
    """
    feature_names = _get_feature_names(candidates)
    sort_key = struct(
        sum(map(col, feature_names)), xxhash64("left_id"), "left_id", *feature_names
    )
    closest = candidates.groupBy("right_id", "combination").agg(
        F.max(sort_key).alias("best")
    )
    return closest.select(
        "right_id", *(f"best.{name}" for name in ("left_id", *feature_names))
    ).distinct()


def _explode_blocking_keys(records: DataFrame, field_count: int) -> DataFrame:
    """Emit a row per record ``number`` and ``combination`` of non-null fields, with a field bitmask in ``used``.

    The combination hash is order-independent, so records with swapped fields still match.
    """

    def build_key_sql(field_indices: Sequence[int]) -> str:
        hash_sum = " + ".join(f"hashes[{index}]" for index in field_indices)
        return f"struct({hash_sum} AS combination, {sum(1 << index for index in field_indices)} AS used)"

    field_subsets = (
        subset
        for size in range(1, field_count + 1)
        for subset in combinations(range(field_count), size)
    )
    return (
        records.select("number", transform("fields", _value_hash).alias("hashes"))
        .selectExpr(
            "*", f"inline(array({', '.join(map(build_key_sql, field_subsets))}))"
        )
        .where("combination IS NOT NULL")
        .drop("hashes")
    )


def _value_hash(text: Column) -> Column:
    return when(text.isNotNull(), shiftright(xxhash64(text), 3))


def _find_maximal_blocking_keys(
    right_keys: DataFrame, left_tile_counts: DataFrame
) -> DataFrame:
    """Return each right record's blocking keys that exist on the left, excluding subsets of its longer matches."""
    is_contained = "exists(found, other -> other.used > one.used AND (other.used & one.used) = one.used)"
    return (
        lookup_join(
            right_keys, left_tile_counts.hint("merge"), ["combination"], "inner"
        )
        .repartition("number")
        .groupBy("number")
        .agg(expr("collect_list(struct(combination, used, left_tiles)) AS found"))
        .selectExpr("number", f"inline(filter(found, one -> NOT {is_contained}))")
    )


def _build_match_features(field_count: int) -> dict[str, Column]:
    """Build three features per right field: null on either side, exact match with any left field, and similarity."""
    features = {}
    for index in range(field_count):
        left = col("left")[index]
        right = col("right")[index]
        has_exact_match = coalesce(array_contains("left", right), lit(False))
        features[f"missing_{index}"] = (left.isNull() | right.isNull()).cast("double")
        features[f"intact_{index}"] = has_exact_match.cast("double")
        # Squaring separates typos from chance similarity; quantizing lets examples be deduplicated.
        quantized_similarity = (
            rint(similarity(left, right) ** 2 * _CLOSENESS_STEPS) / _CLOSENESS_STEPS
        )
        features[f"closeness_{index}"] = when(has_exact_match, 1.0).otherwise(
            quantized_similarity
        )
    return features


def _get_feature_names(candidates: DataFrame) -> list[str]:
    return candidates.drop("combination", "right_id", "left_id").columns


def _select_best_links(
    candidates: DataFrame, classifier: Classifier, min_score: float
) -> DataFrame:
    """Select the top-scoring link per right id. Break ties by feature sum, then by hash to avoid id-order bias."""
    sort_key = struct(
        "match_score",
        sum(map(col, _get_feature_names(candidates))),
        xxhash64("left_id"),
    )
    return (
        classifier.score(
            _prune_candidates(candidates, classifier, min_score), "match_score"
        )
        .where(col("match_score") >= min_score)
        .groupBy("right_id")
        .agg(
            max_by("left_id", sort_key).alias("left_id"),
            F.max("match_score").alias("match_score"),
        )
    )


def _prune_candidates(
    candidates: DataFrame, classifier: Classifier, min_score: float
) -> DataFrame:
    """Drop the candidates whose log odds rule out ``min_score``, which is much cheaper than scoring them.

    Edit distances are the most expensive features, so the highest-weighted one is checked first.
    Clear non-matches fail that check even with best-case values for all the others.
    """
    threshold = min_score - _ROUNDING_SLACK
    if classifier.pipeline is None or not 0 < threshold < 1:
        return candidates
    encoder, model = classifier.pipeline.stages
    weights = dict(
        zip(encoder.getInputCols(), model.coefficients.toArray().tolist(), strict=True)
    )

    def can_reach_threshold(best_case_features: Sequence[str]) -> Column:
        terms = (
            max(weight, 0) if name in best_case_features else col(name) * weight
            for name, weight in weights.items()
        )
        return sum(terms) + model.intercept >= math.log(threshold / (1 - threshold))

    similarity_features = sorted(
        (name for name in weights if name.startswith("closeness")), key=weights.get
    )
    return candidates.where(
        can_reach_threshold(similarity_features[:-1]) & can_reach_threshold([])
    )


def _evaluate_links(links: DataFrame) -> dict[str, float | None]:
    metric_exprs = (
        "avg(int(left_id <=> right_id)) AS found",
        "avg(int((left_id <> right_id) IS TRUE)) AS mistaken",
    )
    return (
        links.where("held_out AND on_left").selectExpr(*metric_exprs).first().asDict()
    )
