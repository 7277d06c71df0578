"""Network training settings: initialization, optimizers, regularization and schedule."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from fitloom.functions.hashing import DEFAULT_SEED
from fitloom.models.network import Architecture

# Per-parameter state for each optimizer: m tracks the gradient (first moment), s its square (second moment).
OPTIMIZER_MOMENTS = {
    "descent": (),
    "momentum": ("m",),
    "nesterov": ("m",),
    "rmsprop": ("s",),
    "adam": ("m", "s"),
}
RMSPROP_DECAY = 0.9
ADAM_DECAYS = (0.9, 0.999)
EPSILON = 1e-8

# Initializers for weights, hidden biases and output biases, each as (distribution, scale or constant value).
INITIALIZERS = {
    "zeros": (("constant", 0.0), ("constant", 0.0), ("constant", 0.0)),
    "glorot": (("glorot", 1.0), ("constant", 0.0), ("constant", 0.0)),
    "small_truncated": (("truncated", 0.1), ("constant", 0.1), ("truncated", 0.1)),
    "unit_truncated": (("truncated", 1.0), ("constant", 0.0), ("constant", 0.0)),
    "unit_normal": (("normal", 1.0), ("truncated", 1.0), ("truncated", 1.0)),
}

# Parameters are updated in chunks of this size so that they stay in the CPU cache.
UPDATE_CHUNK_SIZE = 2**15
# Periodically flush moments below the threshold to zero, before they decay into slow subnormal numbers.
_FLUSH_EVERY = 100
_FLUSH_THRESHOLD = 1e-30


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for one training run.

    rule, rate, momentum, decay: optimizer settings; step t uses learning rate ``rate / (1 + decay * (t - 1))``.
    max_slope: gradient clipping threshold on the largest absolute component; clipping preserves direction.
    l2: L2 regularization coefficient on half the sum of the squared weights; biases are excluded.
    drop_rates: dropout rate for each hidden layer in mini-batch training.
    summed_loss: use the gradient of a batch's summed loss instead of its mean.
    start: initializer name, a key of ``INITIALIZERS``.
    input_divisor: train on inputs divided by this number.
    standardize: scale inputs to mean 0 and standard deviation at most 1; initialize the output bias from the labels.
        Either scaling is folded into the first layer afterwards, so a saved model reads raw inputs.
    steps: number of sequential updates; alternatively set ``epochs``, the number of full passes over the data.
    sync_every: number of steps, or epochs, that shards train independently between model averaging rounds.
    wave_shards: number of shards averaged at a time; increased if one pass over a large table needs more.
    """

    rule: str = "adam"
    rate: float = 0.001
    momentum: float = 0.9
    decay: float = 0.0
    max_slope: float = math.inf
    l2: float = 0.0
    drop_rates: tuple[float, ...] = ()
    summed_loss: bool = False
    start: str = "glorot"
    input_divisor: float = 1.0
    standardize: bool = False
    batch_size: int = 32
    steps: int = 100
    epochs: int | None = None
    sync_every: int = 10
    wave_shards: int = 8
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.rule not in OPTIMIZER_MOMENTS:
            raise ValueError(f"rule must be one of {', '.join(OPTIMIZER_MOMENTS)}")
        if self.start not in INITIALIZERS:
            raise ValueError(f"start must be one of {', '.join(INITIALIZERS)}")
        if min(self.batch_size, self.sync_every, self.wave_shards, self.length) < 1:
            raise ValueError(
                "batch_size, sync_every, wave_shards, steps and epochs must be positive"
            )
        if not all(0 <= rate < 1 for rate in self.drop_rates):
            raise ValueError("drop rates must be at least 0 and below 1")

    @property
    def length(self) -> int:
        """Length of the run in its logging unit: epochs if set, otherwise steps."""
        return self.steps if self.epochs is None else self.epochs


def _draw(
    distribution: str, scale: float, shape: tuple[int, int], rng: np.random.Generator
) -> np.ndarray:
    if distribution == "constant":
        return np.full(shape, scale)
    if distribution == "glorot":
        return scale * math.sqrt(6 / sum(shape)) * rng.uniform(-1, 1, shape)
    values = rng.standard_normal(shape)
    while distribution == "truncated" and (out_of_range := np.abs(values) > 2).any():
        values[out_of_range] = rng.standard_normal(np.count_nonzero(out_of_range))
    return scale * values


def init_parameters(
    architecture: Architecture, settings: TrainingSettings
) -> np.ndarray:
    """Create a parameter vector using the configured initializer and seed."""
    weight_init, hidden_bias_init, output_bias_init = INITIALIZERS[settings.start]
    rng = np.random.default_rng(settings.seed)
    parameters = np.empty(architecture.n_parameters)
    layers = architecture.layers(parameters)
    for layer, (weights, biases) in enumerate(layers, start=1):
        weights[:] = _draw(*weight_init, weights.shape, rng)
        biases[:] = _draw(
            *(output_bias_init if layer == len(layers) else hidden_bias_init),
            biases.shape,
            rng,
        )
    return parameters


def l2_penalty(
    architecture: Architecture, parameters: np.ndarray, settings: TrainingSettings
) -> float:
    """Return the L2 regularization term that ``apply_update`` minimizes along with the loss."""
    return (
        settings.l2
        * sum(
            float(np.vdot(weights, weights))
            for weights, _ in architecture.layers(parameters)
        )
        / 2
    )


def apply_update(
    architecture: Architecture,
    settings: TrainingSettings,
    vectors: np.ndarray,
    gradient: np.ndarray,
    n_rows: int,
    step: int,
) -> None:
    """Apply the update for ``step`` in place, given the gradient summed over ``n_rows`` rows.

    ``vectors`` holds the parameters in its first row and the optimizer's moments in the rest. ``gradient`` is
    used as a scratch buffer and may be overwritten.
    """
    if not settings.summed_loss:
        gradient /= n_rows
    if settings.l2:
        for (weight_grad, _), (weights, _) in zip(
            architecture.layers(gradient), architecture.layers(vectors[0])
        ):
            weight_grad += settings.l2 * weights
    if settings.max_slope < math.inf:
        gradient /= max(np.abs(gradient).max() / settings.max_slope, 1)
    apply_optimizer(settings, vectors, gradient, step)


def apply_optimizer(
    settings: TrainingSettings, vectors: np.ndarray, gradient: np.ndarray, step: int
) -> None:
    """Apply only the optimizer step. The gradient must already be scaled and regularized."""
    for start in range(0, len(gradient), UPDATE_CHUNK_SIZE):
        chunk = slice(start, start + UPDATE_CHUNK_SIZE)
        _optimizer_step(settings, step, gradient[chunk], *vectors[:, chunk])


def _learning_rate(settings: TrainingSettings, step: int) -> float:
    return settings.rate / (1 + settings.decay * (step - 1))


def adam_learning_rate(settings: TrainingSettings, step: int) -> float:
    """Return the learning rate at ``step`` with both Adam bias corrections, saving two passes over the moments."""
    beta1, beta2 = ADAM_DECAYS
    return (
        _learning_rate(settings, step) * math.sqrt(1 - beta2**step) / (1 - beta1**step)
    )


def _update_moment(moment: np.ndarray, decay: float, increment: np.ndarray) -> None:
    moment *= decay
    moment += increment


def _optimizer_step(
    settings: TrainingSettings,
    step: int,
    gradient: np.ndarray,
    parameters: np.ndarray,
    *moments: np.ndarray,
) -> None:
    learning_rate = _learning_rate(settings, step)
    if step % _FLUSH_EVERY == 0:
        for moment in moments:
            moment[np.abs(moment) < _FLUSH_THRESHOLD] = 0
    match settings.rule, moments:
        case "descent", ():
            parameters -= learning_rate * gradient
        case "momentum", (velocity,):
            _update_moment(velocity, settings.momentum, gradient)
            parameters -= learning_rate * velocity
        case "nesterov", (velocity,):
            _update_moment(velocity, settings.momentum, -learning_rate * gradient)
            parameters += settings.momentum * velocity - learning_rate * gradient
        case "rmsprop", (second_moment,):
            _update_moment(
                second_moment, RMSPROP_DECAY, (1 - RMSPROP_DECAY) * gradient * gradient
            )
            parameters -= learning_rate * gradient / (np.sqrt(second_moment) + EPSILON)
        case "adam", (first_moment, second_moment):
            beta1, beta2 = ADAM_DECAYS
            gradient *= 1 - beta1
            _update_moment(first_moment, beta1, gradient)
            gradient *= gradient
            gradient *= (1 - beta2) / (1 - beta1) ** 2
            _update_moment(second_moment, beta2, gradient)
            update = np.sqrt(second_moment, out=gradient)
            update += EPSILON * math.sqrt(1 - beta2**step)
            np.divide(first_moment, update, out=update)
            update *= adam_learning_rate(settings, step)
            parameters -= update
