"""A toxicity classifier over bags of character n-grams, based on Joulin et al. and Bojanowski et al. (2017).

Each lowercased word is a bag of hashed features: the word itself and its character n-grams. A text is
represented by the mean of its feature embeddings, which feeds a linear softmax layer. The embeddings
and the softmax layer are trained jointly. A misspelled word shares most of its n-grams with the
correct spelling, so the two get similar vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, octet_length, xxhash64

from tieout.llm.arrays import (
    sizes_to_offsets,
    to_contiguous,
    mix64,
    segment_sums,
    unpack_ragged,
)
from tieout.llm.tasks import CachedBroadcast, select_documents_with_id, apply_text_udf
from tieout.llm.words import Words, hash_byte_ranges
from tieout.sources.scratch import checkpointed, create_literal_df, store_with_metrics

NGRAM_LENGTHS = range(3, 7)
FEATURE_BITS = 20

_BASE = np.uint64(0x100000001B3)
# Smooth each mean with this many zero vectors (about 150 words) so one word cannot dominate a short text's score.
_PADDING = 3000
_CLASS_SIGNS = np.array([-1, 1])
_KEPT_BATCHES = 16
_TINY = 1e-20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The model is fitted locally on a sample capped by the first two settings.

    An embedding grows once its accumulated gradient exceeds ``significance`` standard deviations; until
    then it is scaled down by the factor ``leak``.
    """

    examples_per_class: int = 4000
    bytes_per_class: int = 8 << 20
    dimensions: int = 8
    steps: int = 400
    batch_size: int = 32
    embedding_rate: float = 2000.0
    softmax_rate: float = 0.05
    significance: float = 1.3
    leak: float = 0.0001
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks as ``toxic`` 0 or 1, using only their text as input.

    Whole texts are sampled deterministically per class, within the limits in ``training``. Null labels and
    labels without a document are ignored, and a document with both labels counts as toxic. If either class
    has no examples, all texts get the same score: approximately the fraction of toxic labels.
    """
    doc_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = select_documents_with_id(documents)
    sizes = (
        texts.groupBy("doc_id")
        .agg(F.sum(octet_length("text") + 1).alias("bytes"))
        .join(doc_labels, "doc_id")
    )
    is_toxic = col("toxic") == 1
    sizes, totals = store_with_metrics(
        sizes, checkpointed, clean=count_if(~is_toxic), toxic=count_if(is_toxic)
    )
    class_sizes = np.array([totals["clean"], totals["toxic"]])
    limit = training.examples_per_class

    def sample_class(toxic: int) -> list[tuple[int, int]]:
        sample_key = xxhash64(lit(training.seed), "doc_id") / 2.0**64 + 0.5
        # Prefilter to about twice the required sample size so that each task returns few rows.
        candidates = sizes.where(
            (col("toxic") == toxic)
            & (sample_key * int(class_sizes[toxic]) <= 2 * limit + 100)
        )
        sampled_rows = (
            candidates.where(col("bytes") <= training.bytes_per_class)
            .orderBy(sample_key, "doc_id")
            .head(limit)
        )
        cutoff = np.searchsorted(
            np.cumsum([row.bytes for row in sampled_rows]),
            training.bytes_per_class,
            "right",
        )
        return [(row.doc_id, toxic) for row in sampled_rows[:cutoff]]

    sampled_labels = create_literal_df(
        documents.sparkSession,
        sample_class(0) + sample_class(1),
        "doc_id long, toxic int",
    )
    sample = texts.join(broadcast(sampled_labels), "doc_id").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return fit(
        to_contiguous(sample["text"]), sample["toxic"].to_numpy(), class_sizes, training
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, name: str = "toxicity"
) -> DataFrame:
    """Add the probability that the whole text is toxic as column ``name``, replacing it if it exists.

    Every row is kept and scored independently. Identical texts get the same score, and null or empty
    text is scored from the softmax bias alone.
    """
    return documents.withColumn(name, _predict_probability(documents, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose toxicity probability is below the threshold, with all their columns."""
    return documents.where(_predict_probability(documents, model) < threshold)


@dataclass(frozen=True)
class BagsOfWords:
    """Texts as ragged arrays of vocabulary indices, and vocabulary words as ragged arrays of features."""

    words: np.ndarray
    text_bounds: np.ndarray
    features: np.ndarray
    word_bounds: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> BagsOfWords:
        words = Words.of(pc.utf8_lower(texts))
        encoded = pc.dictionary_encode(words.spelled())
        features, word_bounds = _extract_subword_features(
            encoded.dictionary.view(pa.string())
        )
        word_ids = encoded.indices.to_numpy()
        sizes = segment_sums(np.diff(word_bounds)[word_ids], words.bounds) + _PADDING
        return cls(word_ids, words.bounds, features, word_bounds, sizes)

    def means(self, per_feature: np.ndarray) -> np.ndarray:
        """Mean-pool per-feature values into one value per text."""
        per_word = segment_sums(per_feature.take(self.features), self.word_bounds)
        return segment_sums(per_word.take(self.words), self.text_bounds) / self.sizes

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Backpropagate per-text values to the features (the transpose of ``means``)."""
        per_word = np.bincount(
            self.words, np.repeat(per_text / self.sizes, np.diff(self.text_bounds))
        )
        return np.bincount(
            self.features, np.repeat(per_word, np.diff(self.word_bounds))
        )

    def compacted(self) -> tuple[np.ndarray, BagsOfWords]:
        """Return the ids of the features present, and the same bags reindexed into that array."""
        is_present = np.zeros(1 << FEATURE_BITS, bool)
        is_present[self.features] = True
        feature_ids = np.flatnonzero(is_present).astype(np.int32)
        local_ids = np.empty(len(is_present), np.int32)
        local_ids[feature_ids] = np.arange(len(feature_ids))
        return feature_ids, BagsOfWords(
            self.words,
            self.text_bounds,
            local_ids[self.features],
            self.word_bounds,
            self.sizes,
        )


def fit(
    texts: pa.Array,
    toxic: np.ndarray,
    class_sizes: np.ndarray,
    training: TrainingConfig,
) -> ToxicityModel:
    """Minimise the cross-entropy with Adagrad in its dual-averaging form (Duchi et al., 2011).

    Toxic words contribute little to a text's mean, so plain gradient descent would overfit to each
    example's rare n-grams. Instead, an embedding is shrunk towards zero until its updates favour the
    toxic class more consistently than expected by chance.
    """
    rng = np.random.default_rng(training.seed)
    neg_grad_sums = np.zeros((1 << FEATURE_BITS, training.dimensions), np.float32)
    weights = rng.normal(size=(training.dimensions, 2)).astype(np.float32)
    weights /= np.linalg.norm(weights[:, 1] - weights[:, 0])
    bias = np.log(class_sizes + [1.0, 0.5])
    if len(np.unique(toxic)) < 2:
        return ToxicityModel(neg_grad_sums, weights, bias)

    batches = np.array_split(
        rng.permutation(len(toxic)), math.ceil(len(toxic) / training.batch_size)
    )
    grad_sq_sums = np.full(len(neg_grad_sums), _TINY, np.float32)
    weight_grad_sq_sum = _TINY
    bias_grad_sq_sum = _TINY

    # Features use ten times the memory of their texts, so they stay cached across epochs only for small samples.
    @lru_cache(maxsize=_KEPT_BATCHES)
    def get_batch(index: int) -> tuple[np.ndarray, np.ndarray, BagsOfWords]:
        return batches[index], *BagsOfWords.of(texts.take(batches[index])).compacted()

    def compute_embeddings(
        sums: np.ndarray, sq_sums: np.ndarray, step: int
    ) -> np.ndarray:
        direction = weights[:, 1] - weights[:, 0]
        grad_norms = np.sqrt(sq_sums)
        z_scores = sums @ (direction / np.linalg.norm(direction)) / grad_norms
        z_threshold = training.significance * math.sqrt(max(step / len(batches), 1))
        scale = training.leak + 1 - z_threshold / np.maximum(z_scores, z_threshold)
        return sums * (training.embedding_rate * scale / grad_norms)[:, None]

    for step in range(training.steps):
        rows, feature_ids, bags = get_batch(step % len(batches))
        sums, sq_sums, direction = (
            neg_grad_sums.take(feature_ids, axis=0),
            grad_sq_sums.take(feature_ids),
            weights[:, 1] - weights[:, 0],
        )
        embeddings = compute_embeddings(sums, sq_sums, step)
        # A two-class softmax depends only on the mean's projection onto one direction, and every gradient
        # is parallel to it. Projecting before averaging gives the same result at a fraction of the cost.
        residuals = toxic[rows] - _softmax(bags.means(embeddings @ direction), bias)
        feature_residuals = bags.spread(residuals).astype(np.float32)
        neg_grad_sums[feature_ids] = sums + np.outer(feature_residuals, direction)
        grad_sq_sums[feature_ids] = sq_sums + feature_residuals**2 * (
            direction @ direction
        )
        weight_neg_grad = np.outer(feature_residuals @ embeddings, _CLASS_SIGNS)
        bias_neg_grad = residuals.sum() * _CLASS_SIGNS
        weight_grad_sq_sum = weight_grad_sq_sum + np.sum(weight_neg_grad**2)
        bias_grad_sq_sum = bias_grad_sq_sum + np.sum(bias_neg_grad**2)
        weights += training.softmax_rate * weight_neg_grad / np.sqrt(weight_grad_sq_sum)
        bias += training.softmax_rate * bias_neg_grad / np.sqrt(bias_grad_sq_sum)
    return ToxicityModel(
        compute_embeddings(neg_grad_sums, grad_sq_sums, training.steps), weights, bias
    )


def _predict_probability(documents: DataFrame, model: ToxicityModel) -> Column:
    feature_margins = CachedBroadcast(
        documents.sparkSession,
        model.embeddings @ (model.weights[:, 1] - model.weights[:, 0]),
    )
    bias = model.bias
    return apply_text_udf(
        lambda texts: pa.array(
            _softmax(BagsOfWords.of(texts).means(feature_margins.value), bias)
        ),
        "double",
    )


def _softmax(margins: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Return the toxic-class probability, where ``margins`` is the logit difference before adding the bias."""
    return np.exp(-np.logaddexp(0, bias[0] - bias[1] - margins))


def _extract_subword_features(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hashed features as a ragged array: the n-grams of ``<word>`` and the word itself."""
    delimited = pc.binary_join_element_wise("<", words, ">", "")
    data, byte_offsets = unpack_ragged(delimited)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(delimited).to_numpy()
    offsets = sizes_to_offsets(lengths)
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(code_points))

    # One row per character and one column per n-gram length; the whole-word hash uses a slot where no n-gram fits.
    features = np.empty((len(code_points), len(NGRAM_LENGTHS)), np.int32)
    hashes = code_points.astype(np.uint64)
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes *= _BASE
        hashes[: 1 - length] += code_points[length - 1 :]
        if length in NGRAM_LENGTHS:
            features[:, NGRAM_LENGTHS.index(length)] = mix64(hashes) >> np.uint64(
                64 - FEATURE_BITS
            )
    is_valid = np.column_stack([remaining >= length for length in NGRAM_LENGTHS])
    word_hashes = hash_byte_ranges(data, byte_offsets[:-1], byte_offsets[1:])
    features[offsets[1:] - 1, 0], is_valid[offsets[1:] - 1, 0] = (
        word_hashes >> np.uint64(64 - FEATURE_BITS),
        True,
    )
    sizes = 1 + sum(np.maximum(lengths - length + 1, 0) for length in NGRAM_LENGTHS)
    return features[is_valid], sizes_to_offsets(sizes)
