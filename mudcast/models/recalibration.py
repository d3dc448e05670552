"""Recalibrate each trail's class-weighted probabilities with a linear fit in log-odds (Platt scaling)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from mudcast.functions.probability import clip_probability, logit, sigmoid

# Probabilities are clipped this far from 0 and 1 to keep their log-odds finite.
CHANCE_CLIP = 1e-6

# Intercept and slope of the identity transform. An L2 penalty shrinks towards them and makes the minimum unique.
IDENTITY_CORRECTION = (0.0, 1.0)

# Convergence tolerance on the Newton step size.
TOLERANCE = 1e-8

CORRECTION_SCHEMA = "trail string, pairs bigint, intercept double, slope double, loss_before double, loss_after double"


def _log_odds(prob: Column) -> Column:
    return logit(clip_probability(prob, CHANCE_CLIP))


def _fit_platt_scaling(pairs: pa.Table) -> pa.Table:
    """Minimise one trail's regularised log loss using Newton's method with a backtracking line search."""
    pairs = pairs.sort_by([("log_odds", "ascending"), ("target", "ascending")])
    target = pairs["target"].to_numpy()
    design_matrix = np.column_stack([np.ones(len(pairs)), pairs["log_odds"].to_numpy()])

    def log_loss(coef: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * target) * (design_matrix @ coef)).sum()

    def regularised_loss(coef: np.ndarray) -> float:
        return log_loss(coef) + np.square(coef - IDENTITY_CORRECTION).sum() / 2

    coef = np.array(IDENTITY_CORRECTION)
    while True:
        prob = (1 + np.tanh(design_matrix @ coef / 2)) / 2
        hessian = design_matrix.T * (prob * (1 - prob)) @ design_matrix + np.eye(2)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (prob - target) + coef - IDENTITY_CORRECTION
        )
        while np.abs(step).max() > TOLERANCE and regularised_loss(
            coef - step
        ) >= regularised_loss(coef):
            step /= 2
        if not np.abs(step).max() > TOLERANCE:
            break
        coef -= step

    correction = {
        "trail": pairs["trail"][0].as_py(),
        "pairs": len(pairs),
        "intercept": coef[0],
        "slope": coef[1],
    }
    losses = {
        "loss_before": log_loss(np.array(IDENTITY_CORRECTION)) / len(pairs),
        "loss_after": log_loss(coef) / len(pairs),
    }
    return pa.Table.from_pylist([correction | losses])


def fit_corrections(pairs: DataFrame) -> DataFrame:
    """Fit each trail's ``intercept`` and ``slope``, and report its mean log loss before and after calibration.

    ``pairs`` has one ``chance`` and ``target`` per trail, day and lead time, so the date range bounds the group size.
    """
    log_odds_df = pairs.select(
        "trail", "target", _log_odds(col("chance")).alias("log_odds")
    )
    return log_odds_df.groupBy("trail").applyInArrow(
        _fit_platt_scaling, CORRECTION_SCHEMA
    )


def with_corrected_chance(df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Add ``corrected_chance``, falling back to ``chance`` for trails without a correction."""
    corrected_prob = sigmoid(col("intercept") + col("slope") * _log_odds(col("chance")))
    joined_df = df.join(
        corrections_df.select("trail", "intercept", "slope"), "trail", "left"
    )
    return joined_df.select(
        *df.columns, coalesce(corrected_prob, "chance").alias("corrected_chance")
    )
