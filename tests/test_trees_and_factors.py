"""Test boosted trees and factorization machines against brute-force references, including large-input code paths."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from fitloom.models import boosting, factorization
from fitloom.models.boosting import BoostingSettings, fit_trees
from fitloom.models.factorization import (
    FFMSettings,
    fit_ffm,
    load_ffm,
    save_ffm,
    with_prediction,
)
from fitloom.models.field_pairs import BIAS_KEY, KEY_BASE, FFMBatch
from fitloom.models.trees import Node, load_trees, save_trees, with_margin
from fitloom.sources.model_store import ModelStore
from fitloom.sources.tables import create_dataframe
from tests import brute_force
from tests.helpers import assert_same_rows, written_plans

LINES = [
    [],
    [(0, 3, 2.0)],
    [(1, 5, 1.0), (0, 3, -1.0), (1, 6, 0.5), (1, 7, 0.0)],
    [(999_999_999, 999_999_999, 1.5), (0, 0, 1.0), (2, 5, 2.0)],
    [(i % 2, 10 + i, 0.1) for i in range(12)],
]


def _make_dense_df(spark, matrix, labels) -> DataFrame:
    rows = zip(
        range(len(matrix)), map(float, labels), np.asarray(matrix, dtype=float).tolist()
    )
    return create_dataframe(spark, rows, "id int, label double, features array<double>")


def _entry_columns(rows) -> dict[str, list]:
    names = factorization.ENTRY_COLUMNS
    return {
        name: [[entry[i] for entry in row] for row in rows]
        for i, name in enumerate(names)
    }


def test_single_tree_matches_expected_and_round_trips(spark, tmp_path):
    trees = fit_trees(
        _make_dense_df(spark, np.arange(1, 9)[:, None], [0] * 4 + [1] * 4),
        BoostingSettings(rounds=1),
    )
    store = ModelStore(spark, str(tmp_path))

    assert trees == [
        {0: Node(0, 4.5), 1: Node(leaf_value=-1.0), 2: Node(leaf_value=1.0)}
    ]
    assert load_trees(store, save_trees(store, trees)) == trees


def test_split_ties_exceeding_shortlist_pick_lowest_feature_index(spark):
    identical_columns = np.tile(np.arange(-4, 4)[:, None], 3 * boosting.SHORTLIST_SIZE)
    (tree,) = fit_trees(
        _make_dense_df(spark, identical_columns, [0] * 4 + [1] * 4),
        BoostingSettings(rounds=1, depth=1),
    )
    assert tree[0] == Node(0, -0.5)


@pytest.mark.parametrize(
    ("objective", "max_unsliced_rows", "rounds"),
    [("logistic", 0, 2), ("squared", 1000, 5)],
)
def test_boosting_matches_brute_force_on_unseen_rows(
    spark, monkeypatch, objective, max_unsliced_rows, rounds
):
    monkeypatch.setattr(boosting, "TREES_PER_STORED_MARGIN", 2)
    monkeypatch.setattr(boosting, "MAX_UNSLICED_ROWS", max_unsliced_rows)
    rng = np.random.default_rng(0)
    train, test = rng.normal(size=(2, 300, 3)) * (
        rng.random((2, 300, 3)) < [1, 0.5, 0.2]
    )
    signal = (
        train[:, 0]
        - 2 * (train[:, 1] < -0.3)
        + (train[:, 2] > 0)
        + 0.3 * rng.normal(size=300)
    )
    labels = (signal > 0).astype(float) if objective == "logistic" else signal + 50
    settings = {"rounds": rounds, "depth": 2, "rate": 0.7, "objective": objective}

    trees = fit_trees(
        _make_dense_df(spark, train, labels), BoostingSettings(**settings)
    )
    expected = enumerate(brute_force.boosted_margins(train, labels, test, **settings))
    assert_same_rows(
        with_margin(_make_dense_df(spark, test, labels), trees).select("id", "margin"),
        expected,
    )


def test_logistic_boosting_rejects_non_binary_labels(spark):
    with pytest.raises(ValueError, match="1 labels"):
        fit_trees(_make_dense_df(spark, [[1], [2]], [0, 2]))


def test_ffm_matches_pairwise_predictions_and_numerical_gradient():
    rng = np.random.default_rng(0)
    batch = FFMBatch(pa.record_batch(_entry_columns(LINES)))
    vectors = rng.normal(size=(len(batch.keys), 4))
    labels = rng.normal(size=len(LINES))
    vectors_by_key = dict(zip(batch.keys.tolist(), vectors))

    def get_weight(index):
        return vectors_by_key[(index + 1) * KEY_BASE][0]

    def get_factors(index, field):
        return vectors_by_key[(index + 1) * KEY_BASE + field + 1]

    def compute_loss(perturbed_vectors):
        return ((batch.predict(perturbed_vectors) - labels) ** 2).sum() / 2

    expected = [
        brute_force.field_aware_prediction(
            row, vectors_by_key[BIAS_KEY][0], get_weight, get_factors
        )
        for row in LINES
    ]
    steps = 1e-6 * np.eye(vectors.size).reshape(-1, *vectors.shape)
    numerical_gradient = [
        (compute_loss(vectors + step) - compute_loss(vectors - step)) / 2e-6
        for step in steps
    ]
    assert batch.predict(vectors) == pytest.approx(expected)
    assert batch.errors_and_gradient(vectors, labels)[1].ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_ffm_avoids_catastrophic_cancellation_within_field():
    batch = FFMBatch(pa.record_batch(_entry_columns([[(0, 1, 1e25), (0, 2, 3.0)]])))
    assert batch.predict(np.ones((len(batch.keys), 1))) == pytest.approx([1e25 + 3e25])


def test_ffm_predicts_bias_for_batch_without_entries():
    schema = pa.schema(
        [(name, pa.list_(pa.int32())) for name in factorization.ENTRY_COLUMNS]
    )
    batch = FFMBatch(pa.record_batch(_entry_columns([[], []]), schema))
    assert batch.predict(np.array([[2.5, 0, 0, 0]])).tolist() == [2.5, 2.5]


def test_ffm_does_not_clip_error_or_gradient_for_extreme_values():
    batch = FFMBatch(pa.record_batch(_entry_columns([[(0, 1, 2e60), (1, 2, 2e60)]])))
    errors, gradient = batch.errors_and_gradient(
        np.ones((len(batch.keys), 1)), np.ones(1)
    )
    assert errors == pytest.approx([4e120]) and gradient.max() == pytest.approx(1.6e241)


@pytest.mark.parametrize(
    ("tolerance", "n_epochs"), [(FFMSettings().tolerance, 40), (0.05, 20)]
)
def test_ffm_stops_early_only_when_tolerance_is_set(spark, caplog, tolerance, n_epochs):
    entry_exprs = "array(0) AS fields", "array(0) AS indexes", "array(1D) AS values"
    noise_df = spark.range(200).selectExpr(
        "id AS key", "sin(id) AS label", *entry_exprs
    )
    metrics = {}
    fit_ffm(
        noise_df,
        FFMSettings(epochs=40, sync_every=10, tolerance=tolerance),
        metrics.update,
    )

    assert sorted(metrics) == list(range(n_epochs))
    assert ("after 20 of 40 epochs" in caplog.text) == bool(tolerance)


@pytest.mark.parametrize("shard_slots", [2**22, 1200], ids=["one wave", "two waves"])
def test_ffm_too_large_to_broadcast_learns_same_interaction(
    spark, monkeypatch, tmp_path, shard_slots
):
    monkeypatch.setattr(factorization, "MAX_SHARD_SLOTS", shard_slots)
    pairs = [(i % 5, i // 5 % 4) for i in range(600)]
    rows = (
        [[(0, a, 1.0), (1, 100 + b, 1.0)] for a, b in pairs]
        + LINES
        + [[(0, 50, 1e300), (1, 51, 1e300)]]
    )
    labels = [(a - 2) * (b - 1.5) for a, b in pairs] + [0.0] * (len(LINES) + 1)
    schema = "key int, label double, fields array<int>, indexes array<int>, values array<double>"
    train_df = create_dataframe(
        spark, zip(range(len(rows)), labels, *_entry_columns(rows).values()), schema
    )
    settings = FFMSettings(epochs=8, sync_every=4, wave_shards=2, batch_size=16)
    store = ModelStore(spark, str(tmp_path))
    broadcast_predictions_df = with_prediction(
        train_df, fit_ffm(train_df, settings), "key"
    )

    monkeypatch.setattr(factorization, "MAX_BROADCAST_NUMBERS", 20)
    reloaded_model = load_ffm(store, save_ffm(store, fit_ffm(train_df, settings)))

    assert isinstance(reloaded_model.cells, DataFrame)
    assert_same_rows(
        with_prediction(train_df, reloaded_model, "key"), broadcast_predictions_df
    )
    predictions_pdf = broadcast_predictions_df.toPandas().sort_values("key")
    assert np.isfinite(predictions_pdf.prediction).all()
    assert (predictions_pdf.label - predictions_pdf.prediction)[
        :600
    ].std() < 0.1 * np.std(labels)


def test_frequently_averaged_ffm_is_collected_to_driver_once(spark, monkeypatch):
    monkeypatch.setattr(factorization, "MAX_SHARD_SLOTS", 600)
    entry_exprs = (
        "array(0, 1) AS fields",
        "array(int(id % 5), int(10 + id)) AS indexes",
        "array(1D, cos(id)) AS values",
    )
    train_df = spark.range(300).selectExpr(
        "id AS key", "sin(id) AS label", *entry_exprs
    )
    settings = FFMSettings(epochs=2, sync_every=1, wave_shards=2, batch_size=16)
    driver_metrics = {}
    distributed_metrics = {}
    collected_tables = []
    to_arrow = type(train_df).toArrow
    driver_model = fit_ffm(train_df, settings, driver_metrics.update)

    def to_arrow_spy(df):
        collected_tables.append(to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(factorization, "MAX_FETCHED_NUMBERS", 1000)
    monkeypatch.setattr(type(train_df), "toArrow", to_arrow_spy)
    with written_plans() as plans:
        distributed_model = fit_ffm(train_df, settings, distributed_metrics.update)

    assert (
        sum(table.nbytes for table in collected_tables)
        < 1.2 * driver_model.cells.vectors.nbytes
    )
    assert plans and not any("Broadcast" in plan for plan in plans)
    assert np.array_equal(distributed_model.cells.keys, driver_model.cells.keys)
    np.testing.assert_allclose(
        distributed_model.cells.vectors, driver_model.cells.vectors, rtol=1e-9
    )
    assert distributed_metrics == {
        epoch: pytest.approx(errors) for epoch, errors in driver_metrics.items()
    }


@pytest.mark.parametrize("value", [2.0, 2e60])
def test_adagrad_step_matches_reference_and_uses_hypot_only_on_overflow(value):
    rows = [*LINES, [(0, 1, value), (1, 2, value)]]
    batch = FFMBatch(pa.record_batch(_entry_columns(rows)))
    labels = np.ones(len(rows))
    settings = FFMSettings()
    vectors, grad_norms = 1 + np.random.default_rng(0).random((2, len(batch.keys), 4))
    errors, gradient = batch.errors_and_gradient(vectors, labels)
    gradient[1:] += settings.l2 * batch.uses[1:, None] * vectors[1:]
    new_grad_norms = np.hypot(grad_norms, gradient)
    state = np.asfortranarray(np.hstack([vectors, grad_norms]))

    with mock.patch.object(np, "hypot", wraps=np.hypot) as hypot_spy:
        assert factorization._adagrad_step(
            batch, labels, state, settings
        ) == pytest.approx(errors @ errors)
    assert hypot_spy.called == (value > 2)
    np.testing.assert_allclose(
        state,
        np.hstack([vectors - 0.2 * gradient / new_grad_norms, new_grad_norms]),
        rtol=1e-12,
    )


def test_boosting_partitions_by_size_regardless_of_input_partitioning(
    spark, monkeypatch
):
    features_expr = "transform(sequence(1, 20), place -> sin(id * place)) AS features"
    train_df = spark.range(8000, numPartitions=1).selectExpr(
        "int(sin(id) > 0) AS label", features_expr
    )
    partition_sizes, grow_all = [], boosting._grow_all

    def grow_all_spy(df, *args):
        partition_sizes.extend(
            row[1]
            for row in df.selectExpr("spark_partition_id() AS p")
            .groupBy("p")
            .count()
            .collect()
        )
        return grow_all(df, *args)

    monkeypatch.setattr(boosting, "_grow_all", grow_all_spy)
    config_keys = "spark.sql.files.maxPartitionBytes", "parquet.block.size"
    try:
        for key in config_keys:
            spark.conf.set(key, 2**17)
        (tree,) = fit_trees(train_df, BoostingSettings(rounds=1, depth=1))
    finally:
        for key in config_keys:
            spark.conf.unset(key)

    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 3000
    assert tree[0].feature_index == 0 and tree[0].threshold == pytest.approx(
        0, abs=1e-3
    )
