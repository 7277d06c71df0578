"""Tests that deterministic training runs match brute-force reference implementations."""

import math

import numpy as np

from fitloom.plans import training
from fitloom.plans.scans_sql import LIBSVM_SCAN
from tests import brute_force
from tests.helpers import assert_same_rows, run_sql


def _load_images(tables):
    usable = brute_force.load_labelled_images(tables).query("usable")
    return np.array(usable["pixels"].tolist()) / 255, usable["label"].to_numpy(int)


def _load_claim_network(tables):
    checkpoint = brute_force.get_latest_checkpoint(tables, "claim_net")
    inputs, labels = brute_force.load_claim_inputs(tables, checkpoint)

    def loss_and_gradients(tensors):
        logits, gradients = brute_force.relu_forward_backward(
            tensors, inputs, lambda z: brute_force.sigmoid(z) - labels
        )
        return np.mean(np.logaddexp(0, logits) - logits * labels), gradients

    return (
        checkpoint["step"],
        brute_force.load_layers(tables, checkpoint, [inputs.shape[1], 50, 50, 1]),
        loss_and_gradients,
    )


def test_full_batch_gradient_descent_matches_reference_weights(spark, tables):
    pixels, labels = _load_images(tables)
    weights = np.zeros((785, 10))
    for _ in range(20):
        weights -= (
            0.01 * brute_force.softmax_loss_and_gradient(weights, pixels, labels)[1]
        )

    expected = [
        ("w1", row, col, w) if row < 784 else ("b1", 0, col, w)
        for (row, col), w in np.ndenumerate(weights)
    ]
    result = training.softmax_full_batch_descent(spark, tables)
    assert_same_rows(result, expected)
    assert result.where("weight = 0").count() >= 10 * np.count_nonzero(
        ~pixels.any(axis=0)
    )


def test_optimizers_match_reference_formulas(spark, tables):
    pixels, labels = _load_images(tables)
    expected = []
    for optimizer in ("descent", "nesterov", "rmsprop", "adam"):
        w = m = s = np.zeros((785, 10))
        for t in range(1, 12):
            loss, g = brute_force.softmax_loss_and_gradient(w, pixels, labels)
            expected.append((optimizer, t - 1, loss))
            if optimizer == "descent":
                w = w - 0.5 * g
            elif optimizer == "nesterov":
                learning_rate = 0.01 / (1 + 1e-6 * (t - 1))
                m = 0.9 * m - learning_rate * g
                w = w + 0.9 * m - learning_rate * g
            elif optimizer == "rmsprop":
                s = 0.9 * s + 0.1 * g**2
                w = w - 0.1 * g / (np.sqrt(s) + 1e-8)
            else:
                w, m, s = brute_force.adam_step(w, m, s, g, t, 0.01)

    assert math.isclose(expected[0][2], math.log(10))
    # Dividing by a near-zero square root amplifies rounding error in gradients that are analytically zero.
    assert_same_rows(
        training.softmax_optimizer_comparison(spark, tables), expected, tolerance=1e-6
    )


def test_resumed_run_logs_same_losses_as_uninterrupted_run(spark, tables):
    first_step, tensors, loss_and_gradients = _load_claim_network(tables)
    expected = []
    for step_offset in range(21):
        loss, gradients = loss_and_gradients(tensors)
        expected.append((first_step + step_offset, loss))
        tensors = [
            tensor - 0.001 * gradient for tensor, gradient in zip(tensors, gradients)
        ]

    assert_same_rows(training.claim_resume_job(spark, tables), expected)


def test_momentum_applies_l2_penalty_to_weights_but_not_biases(spark, tables):
    _, tensors, loss_and_gradients = _load_claim_network(tables)
    velocities, expected = [0] * 6, []
    for step in range(11):
        loss, gradients = loss_and_gradients(tensors)
        expected.append(
            (step, loss, 0.01 * sum((weights**2).sum() for weights in tensors[::2]) / 2)
        )
        for i, gradient in enumerate(gradients):
            velocities[i] = (
                0.02 * velocities[i] + gradient + (0 if i % 2 else 0.01 * tensors[i])
            )
            tensors[i] = tensors[i] - 0.001 * velocities[i]

    assert_same_rows(training.claim_momentum_l2_descent(spark, tables), expected)


def test_adam_on_sparse_input_matches_dense_reference(spark, tables):
    _, features, targets = brute_force.load_labelled_accounts(tables)
    tensors = brute_force.load_layers(
        tables,
        brute_force.get_latest_checkpoint(tables, "value_net"),
        [4991, 512, 128, 1],
    )
    first_moments, second_moments, expected = [0] * 6, [0] * 6, []
    for step in range(6):
        outputs, grads = brute_force.relu_forward_backward(
            tensors, features, lambda z: 2 * (z - targets)
        )
        expected.append(
            (
                step,
                np.mean((outputs - targets) ** 2),
                np.mean(np.abs(outputs - targets)),
            )
        )
        tensors, first_moments, second_moments = zip(
            *(
                brute_force.adam_step(*args, step + 1, 0.001)
                for args in zip(tensors, first_moments, second_moments, grads)
            )
        )

    assert_same_rows(training.value_network_adam_steps(spark, tables), expected)


def test_boosting_on_libsvm_input_finds_exact_splits(spark, tables):
    entries = run_sql(tables, LIBSVM_SCAN).to_pandas().query("status == 'ok'")
    lines = entries.groupby("line_id")[["dataset", "label"]].first()
    is_train = (lines.dataset == "train") & lines.label.isin([0, 1])
    is_test = lines.dataset == "test"
    # The non-zero side of a split needs a Hessian sum of 1, which takes at least four rows, so skip rarer features.
    frequent_entries = entries[
        entries.groupby("feature_index").line_id.transform("size") >= 4
    ]
    matrix = frequent_entries.pivot(
        index="line_id", columns="feature_index", values="feature_value"
    )
    matrix = matrix.reindex(lines.index).fillna(0)

    margins = brute_force.boosted_margins(
        np.asfortranarray(matrix[is_train]),
        lines.label[is_train].to_numpy(),
        matrix[is_test].to_numpy(),
    )
    assert_same_rows(
        training.boosted_trees_job(spark, tables),
        zip(lines.index[is_test], brute_force.sigmoid(margins)),
    )
