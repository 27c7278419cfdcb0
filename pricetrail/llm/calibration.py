"""Platt scaling: a sigmoid that maps a raw score to the probability of label 1.

Spark aggregates any number of labelled scores into a histogram, and the slope and intercept are
fitted to it on the driver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, count_if, exp, least, lit

# Bins are equal-width in asinh(score), so fewer than three million cover all finite doubles.
_BINS_PER_UNIT = 2000
_NEWTON_STEPS = 100
# Keeps probabilities strictly between 0 and 1, even for scores far outside the fitted range.
_MAX_LOG_ODDS = 30.0


class SigmoidCalibrator(NamedTuple):
    slope: float = 0.0
    intercept: float = 0.0

    def probability(self, score: Column) -> Column:
        log_odds = least(score * self.slope + self.intercept, lit(_MAX_LOG_ODDS))
        return 1 / (1 + exp(least(-log_odds, lit(_MAX_LOG_ODDS))))

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        log_odds = np.clip(
            scores * self.slope + self.intercept, -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )
        return 1 / (1 + np.exp(-log_odds))


def fit_sigmoid(
    holdout_df: DataFrame, score: Column, label: Column
) -> SigmoidCalibrator:
    """Fit a calibrator on held-out data. If the input is empty, every probability is 0.5."""
    bins = (
        holdout_df.groupBy(F.round(asinh(score) * _BINS_PER_UNIT))
        .agg(count_if(label == 1), count_if(label == 0))
        .collect()
    )
    if not bins:
        return SigmoidCalibrator()
    bin_ids, positive_counts, negative_counts = np.array(sorted(bins), float).T
    design_matrix = np.column_stack(
        (np.sinh(bin_ids / _BINS_PER_UNIT), np.ones(len(bin_ids)))
    )
    bin_counts = positive_counts + negative_counts
    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    targets = positive_counts * (positive_counts.sum() + 1) / (
        positive_counts.sum() + 2
    ) + negative_counts / (negative_counts.sum() + 2)

    def log_loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (bin_counts * np.logaddexp(0, logits) - targets * logits).sum()

    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = SigmoidCalibrator(*weights).probabilities(design_matrix[:, 0])
        hessian = (
            design_matrix.T * (bin_counts * probabilities * (1 - probabilities))
        ) @ design_matrix
        step = (
            np.linalg.pinv(hessian)
            @ design_matrix.T
            @ (bin_counts * probabilities - targets)
        )
        weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=log_loss
        )
        if np.abs(step).max() < 1e-7:
            break
    return SigmoidCalibrator(*map(float, weights))
