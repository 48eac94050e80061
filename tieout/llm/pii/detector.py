"""Train a classifier for PII candidate spans and resolve overlapping detections."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np

from tieout.llm.arrays import sigmoid
from tieout.llm.pii.boosting import BoostedTrees, fit_trees
from tieout.llm.pii.candidates import (
    PII_KINDS,
    find_candidate_spans,
    find_well_formed_spans,
)
from tieout.llm.pii.examples import Example, generate_synthetic_examples
from tieout.llm.pii.features import extract_features

_CANDIDATES_PER_BATCH = 2048
_FREE, _CERTAIN, _LIKELY = 0, 1, 2


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float
    certain: bool


@dataclass(frozen=True)
class Detector:
    """Boosted-tree PII classifier with Platt scaling coefficients and a decision threshold per kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def find(self, texts: Sequence[str]) -> list[list[Finding]]:
        """Return the findings for each text, sorted by kind and then by start offset."""
        predictions: list[list[Finding]] = [[] for _ in texts]
        candidates = (
            (text_idx, span)
            for text_idx, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        for batch in batched(candidates, _CANDIDATES_PER_BATCH):
            margins = self.trees.margins(
                np.array(
                    [
                        extract_features(texts[text_idx], span)
                        for text_idx, span in batch
                    ],
                    float,
                )
            )
            for (text_idx, span), probability in zip(
                batch, sigmoid(self.slope * margins + self.intercept), strict=True
            ):
                if probability >= self.thresholds[span.kind]:
                    predictions[text_idx].append(
                        Finding(*span, float(probability), False)
                    )
        return [
            sorted(
                _resolve_overlaps(text, findings),
                key=lambda finding: (PII_KINDS.index(finding.kind), finding.start),
            )
            for text, findings in zip(texts, predictions, strict=True)
        ]


def train_detector(examples: Iterable[Example], precision: float = 0.97) -> Detector:
    """Train on two thirds of the examples and calibrate on the rest. All examples must fit in memory.

    Each kind's threshold is the lowest probability, floored at 0.5, at which its held-out candidates
    reach ``precision``. If a kind never reaches it, only well-formed spans of that kind are detected.
    """
    examples = list(examples)
    features, labels, _ = _build_training_data(
        example for i, example in enumerate(examples) if i % 3
    )
    holdout_features, holdout_labels, holdout_kinds = _build_training_data(
        examples[::3]
    )
    trees = fit_trees(features, labels)
    margins = trees.margins(holdout_features)
    slope, intercept = _fit_platt_scaling(margins, holdout_labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            probabilities[holdout_kinds == kind],
            holdout_labels[holdout_kinds == kind],
            precision,
        )
        for kind in PII_KINDS
    }
    return Detector(trees, slope, intercept, thresholds)


@cache
def default_detector(example_count: int = 9000) -> Detector:
    """Return a detector trained on ``example_count`` synthetic sentences. Training is deterministic."""
    return train_detector(generate_synthetic_examples(example_count))


def _resolve_overlaps(text: str, candidates: list[Finding]) -> Iterator[Finding]:
    """Yield all well-formed spans, then the uncovered parts of each candidate by descending probability.

    Candidates that overlap an already accepted candidate are skipped.
    """
    coverage = bytearray(len(text))
    for span in find_well_formed_spans(text):
        coverage[span.start : span.end] = bytes([_CERTAIN]) * (span.end - span.start)
        yield Finding(*span, 1.0, True)
    for finding in sorted(
        candidates,
        key=lambda finding: (-finding.probability, finding.start, -finding.end),
    ):
        if coverage.find(_LIKELY, finding.start, finding.end) >= 0:
            continue
        while (start := coverage.find(_FREE, finding.start, finding.end)) >= 0:
            end = coverage.find(_CERTAIN, start, finding.end)
            end = finding.end if end < 0 else end
            coverage[start:end] = bytes([_LIKELY]) * (end - start)
            yield finding._replace(start=start, end=end)


def _build_training_data(
    examples: Iterable[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each candidate's features, label and kind. Only exact matches of an annotated span are positive."""
    samples = [
        (extract_features(text, span), span in spans, span.kind)
        for text, spans in examples
        for span in find_candidate_spans(text)
    ]
    if not samples:
        raise ValueError("Too few examples hold a candidate to learn from")
    features, labels, kinds = zip(*samples, strict=True)
    return np.array(features, float), np.array(labels), np.array(kinds)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep them finite for separable classes."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
    return float(coefficients[0]), float(coefficients[1])


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    order = np.argsort(-probabilities, kind="stable")
    meets_precision = np.cumsum(labels[order]) >= precision * np.arange(
        1, len(order) + 1
    )
    return max(0.5, float(probabilities[order][meets_precision].min(initial=math.inf)))
