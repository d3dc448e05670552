"""Column expressions for probabilities, log-odds and log loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, log, when

# Clip probabilities this far from 0 and 1 so that a fully confident wrong prediction has a finite loss.
LOG_LOSS_EPSILON = 1e-15

# Scores that are equal to this many decimal places are treated as ties.
TIE_DECIMALS = 9


def clip_probability(chance: Column, epsilon: float) -> Column:
    """Clip a probability to ``[epsilon, 1 - epsilon]``, preserving nulls."""
    return (
        when(chance < epsilon, epsilon)
        .when(chance > 1 - epsilon, 1 - epsilon)
        .otherwise(chance)
    )


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))


def logit(chance: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to log-odds."""
    return log(chance / (1 - chance))


def log_loss(target: Column, chance: Column) -> Column:
    """Compute the per-row log loss: the negative log of the probability assigned to the true class."""
    clipped = clip_probability(chance, LOG_LOSS_EPSILON)
    return -log(when(target == 1, clipped).otherwise(1 - clipped))


def for_ranking(score: Column) -> Column:
    """Round ``score`` so that floating-point noise does not break ties."""
    return F.round(score, TIE_DECIMALS)
