"""Tests for gradients, sharding, fault tolerance and resumption in dense network training."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext

from fitloom.models import network_scoring, shards, summation
from fitloom.models.catalog import ARCHITECTURES, DIGIT_SOFTMAX, save_network
from fitloom.models.descent import train_full_batch
from fitloom.models.network import Architecture, Network, SparseMatrix, summed_gradient
from fitloom.models.network_scoring import score_checkpoints, with_outputs
from fitloom.models.runs import create_run
from fitloom.models.settings import INITIALIZERS, TrainingSettings, init_parameters
from fitloom.sources.model_store import ModelStore
from fitloom.sources.tables import create_dataframe
from tests.helpers import assert_same_rows

SMALL_ARCHITECTURE = Architecture((2, 6, 1), "relu", "sigmoid")
SETTINGS = TrainingSettings(
    rate=0.05,
    drop_rates=(0.1,),
    standardize=True,
    batch_size=64,
    steps=20,
    sync_every=10,
)


@pytest.fixture(scope="module")
def examples(spark):
    features = "array(100 + 20 * sin(id), cos(3 * id)) AS features"
    return spark.range(900, numPartitions=3).selectExpr(
        "id AS key", "int(sin(id) > cos(3 * id)) AS label", features
    )


@pytest.mark.parametrize("drop_rates", [(), (0.3, 0.2)])
@pytest.mark.parametrize("activation", ["relu", "sigmoid"])
@pytest.mark.parametrize(
    ("output", "n_outputs"), [("softmax", 3), ("sigmoid", 1), ("linear", 1)]
)
def test_gradients_match_finite_differences(activation, output, n_outputs, drop_rates):
    rng = np.random.default_rng(0)
    architecture = Architecture((4, 5, 3, n_outputs), activation, output)
    parameters = rng.normal(size=architecture.n_parameters)
    inputs = rng.normal(size=(9, 4))
    labels = rng.integers(0, 2, 9)

    def evaluate(vector):
        return summed_gradient(
            architecture, vector, inputs, labels, drop_rates, np.random.default_rng(1)
        )

    deltas = 1e-6 * np.eye(len(parameters))
    expected = [
        (evaluate(parameters + delta)[0][1] - evaluate(parameters - delta)[0][1]) / 2e-6
        for delta in deltas
    ]
    assert evaluate(parameters)[1] == pytest.approx(expected, rel=1e-5, abs=1e-6)


@pytest.mark.parametrize("n_rows", [5, 300])
def test_sparse_and_dense_gradients_match(n_rows):
    rng = np.random.default_rng(0)
    architecture = Architecture((30, 4, 1), "relu", "linear")
    dense = rng.normal(size=(400, 30)) * (rng.random((400, 30)) < 0.05)
    sparse = SparseMatrix(
        np.count_nonzero(dense, axis=1), np.nonzero(dense)[1], dense[dense != 0], 30
    )
    indices = rng.permutation(400)[:n_rows]
    labels = rng.normal(size=n_rows)
    parameters = rng.normal(size=architecture.n_parameters)

    gradients = [
        summed_gradient(architecture, parameters, inputs[indices], labels)[1]
        for inputs in (sparse, dense)
    ]
    assert np.allclose(*gradients)


def test_initializers_produce_expected_value_ranges():
    architecture = Architecture((200, 100, 10), "sigmoid", "softmax")
    vectors = {
        name: init_parameters(architecture, TrainingSettings(start=name))
        for name in INITIALIZERS
    }
    tensors = {name: architecture.tensors(vector) for name, vector in vectors.items()}

    assert not any(tensor.any() for tensor in tensors["zeros"].values())
    assert np.abs(tensors["glorot"]["w1"]).max() == pytest.approx(
        (6 / 300) ** 0.5, rel=0.01
    )
    assert np.abs(tensors["small_truncated"]["w1"]).max() == pytest.approx(
        0.2, rel=0.01
    )
    assert (tensors["small_truncated"]["b1"] == 0.1).all() and tensors[
        "small_truncated"
    ]["b2"].std() > 0
    assert (
        np.abs(tensors["unit_truncated"]["w1"]).max()
        <= 2
        < np.abs(tensors["unit_normal"]["w1"]).max()
    )


def test_duplicate_rows_do_not_skew_shards(spark):
    df = spark.range(6000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    sharded = shards.assign_shards(
        df, shards.ShardLayout(6000, n_shards=24, n_waves=1), seed=0
    )
    sizes = dict(sharded.groupBy("shard").count().collect())
    assert sorted(sizes) == list(range(24)) and max(sizes.values()) < 500
    assert_same_rows(sharded.drop("shard"), df)


def test_executor_aggregation_matches_driver_aggregation(examples, monkeypatch):
    def train_one_step():
        *_, (final_run,) = train_full_batch(
            examples, [create_run(SMALL_ARCHITECTURE, TrainingSettings(steps=1))]
        )
        return final_run.state.vectors

    monkeypatch.setattr(shards, "MIN_TASK_ROWS", 10)
    driver_result = train_one_step()
    for name, value in {"MAX_FETCH_BYTES": 0, "FAN_IN": 2, "PIECE_LENGTH": 7}.items():
        monkeypatch.setattr(summation, name, value)
    monkeypatch.setattr(shards, "BLOCK_BYTES", 2000)
    assert np.allclose(train_one_step(), driver_result, rtol=1e-12)


def test_identical_rows_get_identical_outputs_across_batches(spark):
    architecture = Architecture((57, 50, 50, 1), "relu", "linear")
    network = Network(architecture, init_parameters(architecture, TrainingSettings()))
    df = spark.range(1234, numPartitions=2).union(spark.range(1))
    duplicates = df.selectExpr("transform(sequence(1, 57), i -> sin(i)) AS features")

    assert with_outputs(duplicates, {"outputs": network}).distinct().count() == 1


def test_checkpoints_over_broadcast_limit_are_scored_in_multiple_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(network_scoring, "MAX_SAVES_PER_PASS", 2)
    store = ModelStore(spark, str(tmp_path))
    architecture = ARCHITECTURES[DIGIT_SOFTMAX]
    for step in (1, 2, 3):
        save_network(
            store,
            DIGIT_SOFTMAX,
            step,
            Network(architecture, np.full(architecture.n_parameters, step)),
        )
    blank_image = create_dataframe(spark, [([0] * 784,)], "features array<int>")

    scored = score_checkpoints(blank_image, store, store.finished(DIGIT_SOFTMAX))
    assert sorted((row.step, row.outputs) for row in scored.collect()) == [
        (step, [step] * 10) for step in (1, 2, 3)
    ]


def test_large_gradients_are_aggregated_before_collection(spark, monkeypatch):
    n_parameters, n_tasks = 2_600_000, 3

    def generate_gradients(_):
        yield from summation.to_chunks(
            {"gradient": np.ones(n_parameters)}, TaskContext.get().partitionId()
        )

    chunks = spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
        generate_gradients, summation.CHUNK_SCHEMA
    )
    collected_tables = []
    original_to_arrow = type(chunks).toArrow

    def to_arrow_spy(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(chunks), "toArrow", to_arrow_spy)
    total = summation.sum_chunks(chunks, n_tasks, 8 * n_parameters)["gradient"]

    assert np.array_equal(total, np.full(n_parameters, n_tasks))
    assert sum(table.nbytes for table in collected_tables) < 1.1 * total.nbytes
