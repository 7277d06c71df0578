"""Scalar and array expressions shared by features, models and metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return true unless ``value`` is null, NaN or infinite. The result is never null."""
    return F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def has_null(values: Column) -> Column:
    """Return whether a numeric array contains a null. Unlike ``exists``, this supports code generation."""
    # When the search value is absent, array_contains returns null if and only if the array contains a null.
    return F.array_contains(F.array_remove(values, 0), 0).isNull()


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division that stays exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1.0 / (1.0 + F.exp(-logit))


def above_threshold(probability: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the probability is strictly above the threshold, otherwise 0."""
    return (probability > threshold).cast("int")


def array_sum(values: Column) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def argmax(scores: Column) -> Column:
    """Return the 0-based index of the highest score in an array. Ties resolve to the first occurrence."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def shifted_exponentials(logits: Column) -> Column:
    """Compute ``exp(z - max z)`` for each logit. Subtracting the maximum prevents overflow."""
    return F.zip_with(
        logits,
        F.array_repeat(F.array_max(logits), F.size(logits)),
        lambda z, z_max: F.exp(z - z_max),
    )


def softmax(logits: Column) -> Column:
    """Convert an array of logits of any size to class probabilities."""
    exp_logits = shifted_exponentials(logits)
    return F.aggregate(
        exp_logits,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(exp_logits, lambda x: x / total),
    )


def one_hot(label: Column, n_classes: int) -> Column:
    """One-hot encode a label as an array of doubles. Null or unknown labels produce all zeros."""
    return F.array(
        *[
            label.eqNullSafe(class_index).cast("double")
            for class_index in range(n_classes)
        ]
    )


def elements(array: Column, prefix: str, length: int) -> list[Column]:
    """Expand an array into columns named ``<prefix>0``, ``<prefix>1`` and so on."""
    return [array[i].alias(f"{prefix}{i}") for i in range(length)]
