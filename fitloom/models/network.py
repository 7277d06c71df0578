"""Dense neural network architecture, parameter layout, and per-batch forward and backward passes."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from fitloom.operators.columns import SENTINEL
from fitloom.operators.features import SENTINEL_COUNT
from fitloom.sources.model_store import ModelInput

ACTIVATIONS = ("relu", "sigmoid")
# The output type determines the loss: cross-entropy, log loss and squared error, respectively.
OUTPUTS = ("softmax", "sigmoid", "linear")
# For sparse batches up to this size, a dense product over only the non-empty columns is fastest.
SMALL_BATCH_ROWS = 128
# Logits this far below the maximum are negligible, and their subnormal exponentials would slow every product.
LOGIT_RANGE = 60


@dataclass(frozen=True)
class Architecture:
    """Layer widths from input to output, the hidden activation function and the output type."""

    widths: tuple[int, ...]
    activation: str
    output: str

    def __post_init__(self):
        if self.activation not in ACTIVATIONS or self.output not in OUTPUTS:
            raise ValueError(
                f"activation must be one of {ACTIVATIONS} and output one of {OUTPUTS}"
            )

    @property
    def shapes(self) -> dict[str, tuple[int, int]]:
        """Shapes of the tensors w1, b1, w2, b2 and so on, in parameter vector order."""
        shapes = {}
        for layer, (n_inputs, n_outputs) in enumerate(pairwise(self.widths), start=1):
            shapes |= {f"w{layer}": (n_inputs, n_outputs), f"b{layer}": (1, n_outputs)}
        return shapes

    @property
    def n_parameters(self) -> int:
        """Length of a parameter vector."""
        return sum(n_rows * n_columns for n_rows, n_columns in self.shapes.values())

    def tensors(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Return views of a parameter vector as named tensors."""
        views, offset = {}, 0
        for name, (n_rows, n_columns) in self.shapes.items():
            views[name] = vector[offset : offset + n_rows * n_columns].reshape(
                n_rows, n_columns
            )
            offset += n_rows * n_columns
        return views

    def layers(self, vector: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return views of a parameter vector as (weights, biases) per layer."""
        views = list(self.tensors(vector).values())
        return list(zip(views[0::2], views[1::2]))

    def vector(self, tensors: Mapping[str, np.ndarray], prefix: str = "") -> np.ndarray:
        """Flatten named tensors into a parameter vector."""
        return np.concatenate([tensors[prefix + name].ravel() for name in self.shapes])


@dataclass(frozen=True)
class Network:
    """A network ready for scoring. Reads named columns if ``inputs`` is set, otherwise a single features array."""

    architecture: Architecture
    parameters: np.ndarray
    inputs: tuple[ModelInput, ...] | None = None


class InputMapper:
    """Maps a matrix of imputed feature columns to a model's declared inputs."""

    def __init__(self, inputs: Sequence[ModelInput], features: Sequence[str]):
        indexes = {
            name: index for index, name in enumerate([*features, SENTINEL_COUNT])
        }
        self.sources = np.array(
            [indexes.get(feature, len(features) + 1) for feature, _ in inputs],
            dtype=int,
        )
        self.indicators = np.array(
            [feature in indexes and level is not None for feature, level in inputs],
            dtype=bool,
        )
        self.levels = np.array([level for _, level in inputs], dtype=float)[
            self.indicators, np.newaxis
        ]

    def __call__(self, features: np.ndarray) -> np.ndarray:
        n_rows, n_features = features.shape
        # Two extra columns follow the features: the sentinel count, and zeros for unknown feature names.
        columns = np.zeros((n_features + 2, n_rows), features.dtype)
        columns[:n_features] = features.T
        columns[n_features] = np.count_nonzero(features == SENTINEL, axis=1)
        inputs = np.empty((len(self.sources), n_rows), features.dtype)
        inputs[~self.indicators] = columns[self.sources[~self.indicators]]
        inputs[self.indicators] = columns[
            self.sources[self.indicators]
        ] == self.levels.astype(features.dtype)
        return inputs.T


class SparseMatrix:
    """A compressed sparse row (CSR) matrix supporting the two products a network's first layer needs."""

    def __init__(
        self, lengths: np.ndarray, indexes: np.ndarray, values: np.ndarray, width: int
    ):
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])
        self.indexes = indexes
        self.values = values
        self.width = width

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, rows: np.ndarray | slice) -> SparseMatrix:
        if isinstance(rows, slice):
            rows = np.arange(*rows.indices(len(self)))
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        offsets = np.repeat(
            self.bounds[rows] - np.cumsum(lengths) + lengths, lengths
        ) + np.arange(lengths.sum())
        return SparseMatrix(
            lengths, self.indexes[offsets], self.values[offsets], self.width
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        return self._multiply(dense, np.zeros((len(self), dense.shape[1]), dense.dtype))

    def _multiply(self, dense: np.ndarray, zeroed_out: np.ndarray) -> np.ndarray:
        for row, (start, stop) in enumerate(pairwise(self.bounds.tolist())):
            if stop > start:
                zeroed_out[row] = (
                    self.values[start:stop] @ dense[self.indexes[start:stop]]
                )
        return zeroed_out

    def padded(self, n_pad_rows: int) -> SparseMatrix:
        """Return the matrix with ``n_pad_rows`` rows of zeros appended."""
        return SparseMatrix(
            np.pad(np.diff(self.bounds), (0, n_pad_rows)),
            self.indexes,
            self.values,
            self.width,
        )

    def _cell_rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def dense(self) -> np.ndarray:
        """Convert to a dense array."""
        matrix = np.zeros((len(self), self.width), self.values.dtype)
        matrix[self._cell_rows(), self.indexes] = self.values
        return matrix

    def used_columns(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes of columns with stored entries, and a dense matrix of only those columns."""
        columns, inverse = np.unique(self.indexes, return_inverse=True)
        return (
            columns,
            SparseMatrix(
                np.diff(self.bounds), inverse, self.values, len(columns)
            ).dense(),
        )

    def multiply_transposed(self, dense: np.ndarray, out: np.ndarray) -> None:
        """Write the product of the transposed matrix and ``dense`` to ``out``."""
        out[:] = 0
        if len(self) <= SMALL_BATCH_ROWS:
            columns, submatrix = self.used_columns()
            out[columns] = submatrix.T @ dense
        else:
            order = np.argsort(self.indexes, kind="stable")
            lengths = np.bincount(self.indexes, minlength=self.width)
            SparseMatrix(
                lengths, self._cell_rows()[order], self.values[order], len(self)
            )._multiply(dense, out)


def feature_matrix(
    block: Mapping[str, np.ndarray], width: int
) -> np.ndarray | SparseMatrix:
    """Return a block's features as a dense or sparse matrix."""
    if "features" in block:
        return block["features"]
    return SparseMatrix(block["lengths"], block["indexes"], block["values"], width)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def _activate(activation: str, z: np.ndarray) -> np.ndarray:
    """Apply the activation function to the pre-activations ``z``, which may be overwritten."""
    if activation == "relu":
        # NumPy compares against a row of zeros faster than against a scalar.
        return np.maximum(z, np.zeros_like(z[..., :1, :]), out=z)
    # In the tanh form, a saturated sigmoid is exactly 0 instead of a slow subnormal number.
    return 0.5 + 0.5 * np.tanh(0.5 * z)


def forward(
    architecture: Architecture,
    parameters: np.ndarray,
    inputs: np.ndarray | SparseMatrix,
) -> np.ndarray:
    """Run a forward pass and return logits or regression predictions, one row per input row."""
    *hidden_layers, (output_weights, output_biases) = architecture.layers(parameters)
    for weights, biases in hidden_layers:
        z = inputs @ weights
        z += biases
        inputs = _activate(architecture.activation, z)
    return inputs @ output_weights + output_biases


def loss_stats_and_gradients(
    output_type: str, outputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return loss stats (row count, total loss, total absolute error) and the loss gradient for each output.

    If outputs of several networks are stacked along a leading axis, stats are returned per network.
    """
    if output_type == "softmax":
        true_class = ..., np.arange(len(labels)), labels.astype(int)
        shifted = outputs - outputs.max(axis=-1, keepdims=True)
        exp_logits = np.exp(np.maximum(shifted, -LOGIT_RANGE)) * (
            shifted > -LOGIT_RANGE
        )
        sum_exp = exp_logits.sum(axis=-1, keepdims=True)
        losses = np.log(sum_exp) - shifted[true_class][..., np.newaxis]
        gradients = errors = exp_logits / sum_exp
        errors[true_class] -= 1
    else:
        targets = labels.astype(outputs.dtype)[:, np.newaxis]
        if output_type == "sigmoid":
            losses = np.logaddexp(0, outputs) - outputs * targets
            gradients = errors = _sigmoid(outputs) - targets
        else:
            errors = outputs - targets
            losses, gradients = np.square(errors, dtype=np.float64), 2 * errors
    stats = np.full((*outputs.shape[:-2], 3), float(len(labels)))
    stats[..., 1], stats[..., 2] = (
        terms.sum(axis=(-2, -1), dtype=np.float64) for terms in (losses, np.abs(errors))
    )
    return stats, gradients


def _dropout_mask(
    shape: tuple[int, int], drop_rate: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a dropout mask using 16 random bits per unit."""
    n_units = math.prod(shape)
    samples = rng.bit_generator.random_raw(math.ceil(n_units / 4)).view(np.uint16)
    return samples[:n_units].reshape(shape) >= int(drop_rate * 2**16)


def activate_with_derivatives(
    activation: str, z: np.ndarray, drop_rate: float, rng: np.random.Generator | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hidden layer's activations and derivatives after dropout. Networks stacked on axis 0 share a mask."""
    activations = _activate(activation, z)
    derivatives = (
        activations > 0 if activation == "relu" else activations * (1 - activations)
    )
    if drop_rate:
        scale = np.empty_like(activations)
        scale[:] = _dropout_mask(
            activations.shape[-2:], drop_rate, rng
        ) * activations.dtype.type(1 / (1 - drop_rate))
        activations *= scale
        derivatives = np.multiply(scale, derivatives, out=scale)
    return activations, derivatives


def backpropagate(
    architecture: Architecture,
    layers: Sequence[tuple[np.ndarray, np.ndarray]],
    inputs: np.ndarray | SparseMatrix,
    labels: np.ndarray,
    drop_rates: Sequence[float] = (),
    rng: np.random.Generator | None = None,
) -> tuple[np.ndarray, list[np.ndarray | SparseMatrix], list[np.ndarray]]:
    """Return a batch's loss stats, plus each layer's inputs and deltas (loss gradients w.r.t. pre-activations)."""
    layer_inputs, derivatives = [inputs], []
    for index, (weights, biases) in enumerate(layers[:-1]):
        z = layer_inputs[-1] @ weights + biases
        drop_rate = drop_rates[index] if index < len(drop_rates) else 0
        activations, derivative = activate_with_derivatives(
            architecture.activation, z, drop_rate, rng
        )
        layer_inputs.append(activations)
        derivatives.append(derivative)
    stats, delta = loss_stats_and_gradients(
        architecture.output, layer_inputs[-1] @ layers[-1][0] + layers[-1][1], labels
    )

    deltas = [delta]
    for weights, _ in layers[:0:-1]:
        deltas.append((deltas[-1] @ weights.T) * derivatives.pop())
    return stats, layer_inputs, deltas[::-1]


def summed_gradient(
    architecture: Architecture,
    parameters: np.ndarray,
    inputs: np.ndarray | SparseMatrix,
    labels: np.ndarray,
    drop_rates: Sequence[float] = (),
    rng: np.random.Generator | None = None,
    out: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's loss stats and summed loss gradient (in ``out`` if given). Dropout follows hidden layers."""
    layers = architecture.layers(parameters)
    stats, layer_inputs, deltas = backpropagate(
        architecture, layers, inputs, labels, drop_rates, rng
    )
    gradient = np.empty_like(parameters) if out is None else out
    for layer_input, delta, (weight_grad, bias_grad) in zip(
        layer_inputs, deltas, architecture.layers(gradient)
    ):
        if isinstance(layer_input, SparseMatrix):
            layer_input.multiply_transposed(delta, out=weight_grad)
        else:
            np.matmul(layer_input.T, delta, out=weight_grad)
        bias_grad[:] = delta.sum(axis=0)
    return stats, gradient
