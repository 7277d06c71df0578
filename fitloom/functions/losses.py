"""Numerically stable per-row losses. Extreme logits do not cause overflow or dropped rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.numeric import array_sum, shifted_exponentials

PROBABILITY_FLOOR = 1e-10


def log_loss(logit: Column, label: Column) -> Column:
    """Compute binary cross-entropy from a logit and a 0/1 label."""
    return F.greatest(logit, F.lit(0.0)) - logit * label + F.log1p(F.exp(-F.abs(logit)))


def softmax_loss(logits: Column, label: Column) -> Column:
    """Compute cross-entropy from an array of logits and a 0-based class label."""
    return F.log(array_sum(shifted_exponentials(logits))) + (
        F.array_max(logits) - F.get(logits, label)
    )


def probability_loss(probability: Column, floor: float = PROBABILITY_FLOOR) -> Column:
    """Compute ``-ln(p)``, where ``p`` is the predicted probability of the true class, clipped to ``[floor, 1]``.

    A floor of 0 gives the unclipped cross-entropy, which is infinite when ``p`` is 0.
    """
    clipped = F.least(F.greatest(probability, F.lit(floor)), F.lit(1.0))
    return F.when(clipped > 0, -F.log(clipped)).otherwise(float("inf"))
