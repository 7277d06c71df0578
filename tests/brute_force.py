"""Naive reference implementations of the learning algorithms, used to verify the Spark jobs."""

import math
from itertools import combinations, pairwise

import numpy as np
import pandas as pd

from fitloom.datasets import claims
from tests.helpers import read_arrow_table


def sigmoid(logits):
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(labels, probabilities) -> float:
    return float(
        -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))
    )


def load_labelled_images(
    data_dir: str, table_name: str = "digit_train"
) -> pd.DataFrame:
    rows = read_arrow_table(data_dir, table_name).to_pylist()
    for row in rows:
        pixels = row["pixels"] or []
        row["valid"] = len(pixels) == 784 and all(
            pixel is not None and 0 <= pixel <= 255 for pixel in pixels
        )
        row["usable"] = row["valid"] and row.get("label") in range(10)
    return pd.DataFrame(rows)


def load_labelled_accounts(data_dir: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    rows = [
        row
        for row in read_arrow_table(data_dir, "value_train").to_pylist()
        if len(row["features"] or []) == 4991
        and row["target"] is not None
        and math.isfinite(row["target"])
    ]
    features = np.nan_to_num(
        np.array([row["features"] for row in rows], dtype=float), posinf=0, neginf=0
    )
    return (
        [row["id"] for row in rows],
        features,
        np.array([row["target"] for row in rows]),
    )


def get_latest_checkpoint(data_dir: str, model: str) -> dict:
    checkpoints = read_arrow_table(data_dir, "model_saves").to_pylist()
    completed = [
        ckpt for ckpt in checkpoints if ckpt["model"] == model and ckpt["finished_at"]
    ]
    return max(completed, key=lambda ckpt: (ckpt["step"], ckpt["save_id"]))


def load_layers(
    data_dir: str, checkpoint: dict, layer_sizes: list[int]
) -> list[np.ndarray]:
    """Load a checkpoint's weights and biases in layer order: w1, b1, w2, b2, etc."""
    tensors = {}
    for layer, (n_inputs, n_outputs) in enumerate(pairwise(layer_sizes), start=1):
        tensors |= {
            f"w{layer}": np.zeros((n_inputs, n_outputs)),
            f"b{layer}": np.zeros((1, n_outputs)),
        }
    for entry in read_arrow_table(data_dir, "model_weights").to_pylist():
        tensor = tensors.get(entry["tensor"])
        if (
            entry["save_id"] == checkpoint["save_id"]
            and tensor is not None
            and math.isfinite(entry["weight"])
        ):
            if (
                0 <= entry["row_no"] < tensor.shape[0]
                and 0 <= entry["col_no"] < tensor.shape[1]
            ):
                tensor[entry["row_no"], entry["col_no"]] = entry["weight"]
    return list(tensors.values())


def load_claim_inputs(data_dir: str, checkpoint: dict) -> tuple[np.ndarray, np.ndarray]:
    policies = (
        read_arrow_table(data_dir, "claims_train").to_pandas().query("target in (0, 1)")
    )
    features = (
        policies[list(claims.FEATURES)]
        .astype(float)
        .replace([np.inf, -np.inf], np.nan)
        .fillna(-1)
    )
    features["negative_one_vals"] = (features == -1).sum(axis=1)
    columns = []
    for input_spec in checkpoint["inputs"]:
        if input_spec is None or input_spec["feature"] not in features:
            columns.append(np.zeros(len(features)))
        else:
            column = features[input_spec["feature"]]
            columns.append(
                column if input_spec["level"] is None else column == input_spec["level"]
            )
    return np.column_stack(columns).astype(float), policies["target"].to_numpy(float)


def relu_forward_backward(
    tensors: list[np.ndarray], inputs: np.ndarray, loss_grad_fn
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the outputs of a three-layer ReLU network and the gradients of its mean loss."""
    w1, b1, w2, b2, w3, b3 = tensors
    hidden1 = np.maximum(inputs @ w1 + b1, 0)
    hidden2 = np.maximum(hidden1 @ w2 + b2, 0)
    outputs = (hidden2 @ w3 + b3)[:, 0]
    d3 = loss_grad_fn(outputs)[:, None] / len(inputs)
    d2 = d3 @ w3.T * (hidden2 > 0)
    d1 = d2 @ w2.T * (hidden1 > 0)
    return outputs, [
        inputs.T @ d1,
        d1.sum(0),
        hidden1.T @ d2,
        d2.sum(0),
        hidden2.T @ d3,
        d3.sum(0),
    ]


def softmax_loss_and_gradient(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean cross-entropy and its gradient. The last row of ``weights`` is the bias."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    logits = inputs @ weights
    log_probabilities = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    one_hot = np.eye(weights.shape[1])[labels]
    gradient = inputs.T @ (np.exp(log_probabilities) - one_hot)
    return -(one_hot * log_probabilities).sum() / len(inputs), gradient / len(inputs)


def adam_step(w, m, v, g, t: int, rate: float):
    m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g**2
    return w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8), m, v


def _fit_predict_tree(
    train: np.ndarray, g: np.ndarray, h: np.ndarray, eval_rows: np.ndarray, depth: int
) -> np.ndarray:
    candidates = []
    for feature_idx in range(train.shape[1] if depth else 0):
        for low, high in pairwise(np.unique(train[:, feature_idx])):
            left_mask = train[:, feature_idx] < (low + high) / 2
            if h[left_mask].sum() >= 1 and h[~left_mask].sum() >= 1:
                split_score = sum(
                    g[mask].sum() ** 2 / (h[mask].sum() + 1)
                    for mask in (left_mask, ~left_mask)
                )
                candidates.append(
                    (
                        split_score - g.sum() ** 2 / (h.sum() + 1),
                        feature_idx,
                        (low + high) / 2,
                    )
                )
    best_gain = max(candidates, default=(0,))[0]
    if best_gain <= 1e-6:
        return np.full(len(eval_rows), -g.sum() / (h.sum() + 1))
    feature_idx, threshold = min(
        split for gain, *split in candidates if gain >= best_gain * (1 - 1e-9)
    )
    preds = np.empty(len(eval_rows))
    for compare in (np.less, np.greater_equal):
        train_mask = compare(train[:, feature_idx], threshold)
        eval_mask = compare(eval_rows[:, feature_idx], threshold)
        preds[eval_mask] = _fit_predict_tree(
            train[train_mask],
            g[train_mask],
            h[train_mask],
            eval_rows[eval_mask],
            depth - 1,
        )
    return preds


def boosted_margins(
    train, labels, test, rounds=2, depth=2, rate=1.0, objective="logistic"
) -> np.ndarray:
    """Fit gradient-boosted trees with exact greedy split finding and return the margins for ``test``."""
    eval_rows = np.vstack([train, test])
    margins = np.full(len(eval_rows), 0.0 if objective == "logistic" else labels.mean())
    for _ in range(rounds):
        train_margins = margins[: len(train)]
        p = sigmoid(train_margins)
        g, h = (
            (p - labels, p * (1 - p))
            if objective == "logistic"
            else (train_margins - labels, np.ones(len(train)))
        )
        margins = margins + rate * _fit_predict_tree(train, g, h, eval_rows, depth)
    return margins[len(train) :]


def field_aware_prediction(entries, bias: float, weight_fn, factors_fn) -> float:
    """Compute the FFM score of (field, index, value) entries from ``weight_fn(index)`` and ``factors_fn(index, field)``."""
    score = bias + sum(weight_fn(index) * value for _, index, value in entries)
    for (field_a, index_a, value_a), (field_b, index_b, value_b) in combinations(
        entries, 2
    ):
        score += (
            value_a
            * value_b
            * np.dot(factors_fn(index_a, field_b), factors_fn(index_b, field_a))
        )
    return score
