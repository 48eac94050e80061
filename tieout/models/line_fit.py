"""Least absolute deviations (LAD) regression on a few thousand weighted points, run within a single task."""

from __future__ import annotations

import numpy as np

from tieout.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2
_SEARCH_STEPS = 80
# Slopes are searched on an arcsinh scale, so this range covers magnitudes beyond 10^15.
_SEARCH_RANGE = 36.0


def mean_absolute_error(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, slope: float, intercept: float
) -> float:
    return float(np.abs(y - slope * x - intercept) @ weights / weights.sum())


def fit_lad_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the slope and intercept that minimize the weighted absolute error.

    For a given slope, the optimal intercept is the weighted median of the residuals. The remaining
    error is convex in the slope, so a golden-section search finds its minimum.
    """

    def compute_line(asinh_slope: float) -> tuple[float, float]:
        slope = float(np.sinh(asinh_slope))
        return slope, _weighted_median(y - slope * x, weights)

    def compute_error(asinh_slope: float) -> float:
        return mean_absolute_error(x, y, weights, *compute_line(asinh_slope))

    low, high = -_SEARCH_RANGE, _SEARCH_RANGE
    for _ in range(_SEARCH_STEPS):
        step = _INVERSE_GOLDEN_RATIO * (high - low)
        low, high = (
            (low, low + step)
            if compute_error(high - step) <= compute_error(low + step)
            else (high - step, high)
        )
    return compute_line((low + high) / 2)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cumulative = np.cumsum(weights[order])
    return float(values[order[np.searchsorted(cumulative, cumulative[-1] / 2)]])
