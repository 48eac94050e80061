"""Logistic regression classifier used by the model-based checks.

The objective is convex and training does no sampling, so scores depend only on the training
examples, not on their order or partitioning.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit

from tieout.sources.scratch import checkpointed, store_with_metrics
from tieout.sources.workspace import Workspace

logger = logging.getLogger(__name__)

TARGET = "target"
TRAITS = "traits"
FEATURES = "features"
NEUTRAL_SCORE = 0.5

_MODEL = "model"
_WEIGHT = "weight"
_ROC_STEPS = 10_000
# Round scores to this many decimal places; further digits depend on floating-point summation order.
_SCORE_PLACES = 6


def build_trait_encoder() -> Transformer:
    """Build a feature hasher for the ``TRAITS`` string array. Unseen traits carry no weight."""
    return HashingTF(
        inputCol=TRAITS, outputCol=FEATURES, numFeatures=1 << 15, binary=True
    )


def aggregate_weighted_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate examples, weight each by its count, and cast the boolean ``TARGET`` to double."""
    weighted_examples = examples.groupBy(*examples.columns).agg(
        count("*").alias(_WEIGHT)
    )
    return weighted_examples.withColumn(TARGET, col(TARGET).cast("double"))


@dataclass(frozen=True)
class Classifier:
    """A trained classifier. If training lacked either class, ``pipeline`` is ``None`` and every score is 0.5."""

    pipeline: PipelineModel | None

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        encoder: Transformer,
        workspace: Workspace,
        **settings: float,
    ) -> Classifier:
        """Train and save a model that predicts ``TARGET``, using the output of ``aggregate_weighted_examples``.

        ``settings`` are passed to ``LogisticRegression``.
        """
        examples, metrics = store_with_metrics(
            examples, checkpointed, both_outcomes=F.min(TARGET) < F.max(TARGET)
        )
        stages = []
        if metrics["both_outcomes"]:
            estimator = LogisticRegression(
                featuresCol=FEATURES, labelCol=TARGET, weightCol=_WEIGHT, **settings
            )
            stages = [encoder, estimator.fit(encoder.transform(examples))]
        else:
            logger.warning(
                "The training examples lack one of the two outcomes; all scores will be %s",
                NEUTRAL_SCORE,
            )
        PipelineModel(stages).write().overwrite().save(workspace.path(_MODEL))
        # Reload to drop the training summary, which references the session and cannot be serialized to tasks.
        return cls.load(workspace)

    @classmethod
    def load(cls, workspace: Workspace) -> Classifier:
        pipeline = PipelineModel.load(workspace.path(_MODEL))
        return cls(pipeline if pipeline.stages else None)

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the predicted probability of the positive class as ``output_column``."""
        if self.pipeline is None:
            return df.withColumn(output_column, lit(NEUTRAL_SCORE))
        probability = F.round(vector_to_array(col("probability"))[1], _SCORE_PLACES)
        return self.pipeline.transform(df).select(
            *df.columns, probability.alias(output_column)
        )


@dataclass(frozen=True)
class TrainedModel:
    """The result of a training job: scored rows, the saved classifier and its holdout metrics."""

    scores: DataFrame
    classifier: Classifier
    quality: dict[str, float | None]


def area_under_roc(scored_df: DataFrame, score_column: str) -> float | None:
    """Compute ROC AUC over rows with a non-null ``TARGET``. Return ``None`` unless both classes are present."""
    histogram = (
        scored_df.groupBy(floor(col(score_column) * _ROC_STEPS).alias("step"))
        .agg(
            count_if(TARGET).alias("positives"),
            count_if(~col(TARGET)).alias("negatives"),
        )
        .collect()
    )
    concordant_pairs = total_positives = negatives_below = 0
    for _, positives, negatives in sorted(histogram):
        concordant_pairs += positives * (negatives_below + negatives / 2)
        total_positives += positives
        negatives_below += negatives
    return (
        concordant_pairs / (total_positives * negatives_below)
        if total_positives and negatives_below
        else None
    )
