"""Fit threat score weights to analyst labels with logistic regression."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimicwatch.operators.keys import semi_join
from mimicwatch.operators.labels import PHISHING
from mimicwatch.operators.scoring import is_lookalike, score_pairs
from mimicwatch.operators.watchlist import Watchlist
from mimicwatch.sources.scratch import materialize

L2_PENALTY = 0.005
_MAX_NEWTON_STEPS = 200


def fit_score_weights(
    sightings: DataFrame,
    watchlist: Watchlist,
    labels: DataFrame,
    penalty: float = L2_PENALTY,
) -> DataFrame:
    """Return each feature's logistic regression ``weight`` and the number of ``examples`` with it.

    Six binary features and the target have 128 combinations, so only the count per combination is
    collected to the driver for the fit. Weights are null unless both classes are present.
    """
    feature_exprs = {
        "brand": F.col("contains_brand"),
        "lure": F.col("has_combo_term"),
        "distance_1": F.col("edit_dist") == 1,
        "distance_2": F.col("edit_dist") == 2,
        "folded": is_lookalike(),
        "similar": F.col("jw_sim") >= watchlist.rules.min_similarity,
        "intercept": F.lit(True),
    }
    labels = materialize(labels.select("domain", "label"))
    labelled_df = semi_join(sightings, labels, ["domain"])
    examples_df = score_pairs(labelled_df, watchlist).join(labels, "domain")
    counts_df = (
        examples_df.withColumns(feature_exprs)
        .groupBy(*feature_exprs, F.col("label") == PHISHING)
        .count()
    )

    matrix = np.array(sorted(counts_df.collect()), dtype=np.int64).reshape(
        -1, len(feature_exprs) + 2
    )
    features = matrix[:, :-2]
    targets = matrix[:, -2]
    counts = matrix[:, -1]
    weights = [None] * len(feature_exprs)
    if len(set(targets)) == 2:
        weights = fit_logistic(features, targets, counts / counts.sum(), penalty)
    result = {
        "feature": list(feature_exprs),
        "examples": counts @ features,
        "weight": pa.array(weights, pa.float64()),
    }
    return sightings.sparkSession.createDataFrame(pa.table(result))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Minimise mean log loss plus an L2 ``penalty`` on all weights but the last (the intercept)."""
    ridge = np.append(np.full(features.shape[1] - 1, 2 * penalty), 0.0)
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (sample_weights * (predicted - targets)) + ridge * weights
        )
        hessian = (
            features.T * sample_weights * predicted * (1 - predicted)
        ) @ features + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        # Damp the Newton step: the loss always decreases if no log-odds change by more than 1.
        max_logit_change = np.abs(features @ step).max()
        weights -= step / max(max_logit_change, 1.0)
        if max_logit_change < 1e-12:
            break
    return weights
