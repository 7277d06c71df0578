"""Tests that peak task memory stays well below the size of the input rows stored as floats."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest

from fitloom.functions.arrays import to_lists
from fitloom.models import factorization, network_scoring, shards
from fitloom.models.field_pairs import ParameterTable
from fitloom.models.network import Architecture, forward
from fitloom.models.runs import LearnerSpec, create_run
from fitloom.streaming.training import BATCH_TRAINING
from tests.helpers import measure_peak_memory

LINEAR_ARCHITECTURE = Architecture((784, 10), "sigmoid", "softmax")


@dataclass(frozen=True)
class _LocalShard(shards.Shards):
    """A single-block shard that runs in-process so its memory usage can be traced."""

    def total(self, shared, compute):
        return {
            name: np.ravel(array)
            for name, array in compute(0, self.blocks, shared).items()
        }


@pytest.fixture(scope="module")
def block():
    rng = np.random.default_rng(0)
    pixels = rng.integers(0, 256, (30_000, 784), np.uint8)
    pixels[:, 20:] = 0
    return {"features": pixels, "label": rng.integers(0, 10, len(pixels))}


def test_pack_block_does_not_buffer_raw_batches(block):
    chunks = zip(np.split(block["features"], 30), np.split(block["label"], 30))
    batches = (
        pa.record_batch({"features": to_lists(rows.astype(np.int32)), "label": label})
        for rows, label in chunks
    )
    packed, peak_bytes = measure_peak_memory(
        lambda: shards._pack_block(batches, 0, 784, np.float32)
    )

    np.testing.assert_equal(shards._decompress(packed["block"][0].as_buffer()), block)
    assert peak_bytes < 2.5 * block["features"].nbytes


def test_pack_block_keeps_float64_when_later_batch_overflows_float32():
    batches = [
        pa.record_batch({"features": [[value]], "label": [1]}) for value in (0.1, 1e39)
    ]
    packed = shards._pack_block(batches, 0, 1, np.float32)
    assert shards._decompress(packed["block"][0].as_buffer())["features"].tolist() == [
        [0.1],
        [1e39],
    ]


def test_images_are_scored_in_chunks(block):
    pixels = block["features"][:10_000]
    parameters = np.random.default_rng(0).normal(size=LINEAR_ARCHITECTURE.n_parameters)
    outputs, peak_bytes = measure_peak_memory(
        lambda: network_scoring._compute_outputs(
            LINEAR_ARCHITECTURE, parameters, None, pixels
        )
    )

    assert peak_bytes < 1.5 * pixels.nbytes
    np.testing.assert_allclose(
        outputs, forward(LINEAR_ARCHITECTURE, parameters, pixels), atol=1e-9
    )


@pytest.mark.parametrize("stored_type", [np.uint8, np.float32])
def test_image_scaling_copies_once_without_mutating_input(block, stored_type):
    pixels = block["features"][:4000].astype(stored_type)
    (learner,) = LearnerSpec.of_all(
        [create_run(LINEAR_ARCHITECTURE, BATCH_TRAINING)], None
    )
    inputs, peak_bytes = measure_peak_memory(
        lambda: learner.inputs({"features": pixels}, np.float32)
    )

    assert peak_bytes < 1.1 * inputs.nbytes
    assert np.array_equal(inputs, pixels / np.float32(255)) and np.array_equal(
        pixels, block["features"][:4000]
    )


def test_train_shard_bounds_memory_per_slot_for_wide_rows():
    n_rows, n_entries, n_fields = 4000, 80, 4
    indexes = np.arange(n_entries) * 5 + np.random.default_rng(0).integers(
        0, 5, (n_rows, n_entries)
    )
    entries = {
        "fields": indexes // 100,
        "indexes": indexes,
        "values": np.full(indexes.shape, 0.01),
    }
    scalar_columns = {
        "shard": np.zeros(n_rows, int),
        "key": np.arange(n_rows),
        "label": np.ones(n_rows),
    }
    batch = pa.record_batch(
        scalar_columns | {name: to_lists(matrix) for name, matrix in entries.items()}
    )
    initial_params = ParameterTable(np.empty(0, np.int64), np.empty((0, 8)))
    settings = factorization.FFMSettings()
    trained_params, peak_bytes = measure_peak_memory(
        lambda: factorization._train_shard(batch, initial_params, settings, range(1))
    )

    n_slots = n_rows * (n_entries * (n_fields + 1) + 1)
    assert peak_bytes < 24 * n_slots
    assert trained_params["uses"].to_numpy()[:-1].sum() == n_slots
