"""Randomized training jobs must return the expected rows and meet quality thresholds, on holdout data if available."""

import math
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from fitloom.jobs.claims import CLAIM_RETRAINING
from fitloom.plans import features, scoring, streams, training
from fitloom.plans.scans_sql import FFM_SCAN
from fitloom.sources.tables import table_path
from tests import brute_force
from tests.helpers import assert_same_rows, run_sql, read_arrow_table

QUERIES = [
    training.claim_probability_job,
    training.digit_softmax_job,
    training.digit_network_job,
    training.digit_network_cost_curve,
    training.value_network_job,
    training.claim_boosted_trees,
    training.claim_recipe_comparison,
    training.claim_settings_search,
    training.digit_model_comparison,
    training.digit_conv_classifier,
    training.value_model_comparison,
    training.ffm_regression_job,
    training.ffm_cross_validation,
    streams.stream_softmax_training,
]


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    """Return a function that gets a query's result or raises its error.

    The queries run concurrently because the small test tables would otherwise leave most cores idle.
    """
    with ThreadPoolExecutor(5) as pool:
        futures = {
            query: pool.submit(lambda query: query(spark, data_dir).toPandas(), query)
            for query in QUERIES
        }
    return lambda query: futures[query].result()


def _assert_proportion(mask: pd.Series, expected: float) -> None:
    assert abs(mask.mean() - expected) <= 2.5 / math.sqrt(len(mask))


def _relative_log_loss(labels: pd.Series, probabilities: pd.Series) -> float:
    """Return the log loss relative to that of the best constant predictor."""
    return brute_force.log_loss(labels, probabilities) / brute_force.log_loss(
        labels, labels.mean()
    )


def _relative_mse(targets: pd.Series, predictions: pd.Series) -> float:
    """Return the mean squared error relative to that of the best constant predictor."""
    return ((targets - predictions) ** 2).mean() / targets.var(ddof=0)


def _with_test_labels(
    result: pd.DataFrame, data_dir: str, table: str
) -> pd.DataFrame | None:
    """Join the scored test rows to their true labels, or return None if there is no labels table."""
    if not os.path.exists(table_path(data_dir, f"{table}_labels")):
        return None
    return (
        read_arrow_table(data_dir, f"{table}_labels")
        .to_pandas()
        .merge(result.query("dataset == 'test'"))
    )


def _scored_training_rows(result: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    train, test = (
        read_arrow_table(data_dir, f"claims_{name}").to_pandas()
        for name in ("train", "test")
    )
    assert sorted(result.query("dataset == 'train'").id) == sorted(set(train.id))
    assert sorted(result.query("dataset == 'test'").id) == sorted(test.id)
    assert result.probability.between(0, 1).all()
    return train.query("target in (0, 1)").merge(
        result.query("dataset == 'train'"), on="id"
    )


def test_claim_network_beats_constant_baseline(result_of, data_dir):
    result = result_of(training.claim_probability_job)
    for scored in (
        _scored_training_rows(result, data_dir),
        _with_test_labels(result, data_dir, "claims_test"),
    ):
        assert (
            scored is None
            or _relative_log_loss(scored.target, scored.probability) <= 0.8
        )


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_each_retraining_run_reduces_loss(spark, small_dir):
    result = training.claim_retraining_job(
        spark, small_dir, replace(CLAIM_RETRAINING, steps=50)
    )
    initial_scores = scoring.threshold_prediction(spark, small_dir).drop("predicted")
    assert_same_rows(
        result.where("dataset = 'test'").select("id", "probability_0"), initial_scores
    )

    scored = _scored_training_rows(
        result.selectExpr("*", "probability_2 AS probability").toPandas(), small_dir
    )
    losses = [
        brute_force.log_loss(scored.target, scored[f"probability_{run}"])
        for run in range(3)
    ]
    checkpoints = (
        read_arrow_table(small_dir, "model_saves")
        .to_pandas()
        .query("model == 'claim_net'")
        .dropna(subset="finished_at")
    )
    assert losses[0] > losses[1] > losses[2]
    assert set(zip(scored.step_1, scored.step_2)) == {
        (checkpoints.step.max() + 50, checkpoints.step.max() + 100)
    }


def test_loaded_bundle_scores_match_fitted_bundle_scores(spark, small_dir):
    result = training.claim_model_bundle_job(spark, small_dir)
    expected_inputs = features.feature_recipe_a(spark, small_dir).selectExpr(
        "dataset",
        "id",
        "58 + n_indicators",
        "aggregate(features, 0D, (total, x) -> total + abs(x)) + negative_one_vals + regexp_count(indicators, 'ps_')",
    )
    inputs_a = result.where("recipe = 'a'").select(
        "dataset", "id", "n_inputs", "input_abs_sum"
    )
    assert_same_rows(inputs_a, expected_inputs.distinct())

    for _, recipe_rows in (
        result.withColumnRenamed("probability_loaded", "probability")
        .toPandas()
        .groupby("recipe")
    ):
        scored = _scored_training_rows(recipe_rows, small_dir)
        assert np.allclose(
            recipe_rows.probability_fitted, recipe_rows.probability, rtol=0, atol=1e-9
        )
        assert _relative_log_loss(scored.target, scored.probability) <= 0.9


def test_numeric_csv_models_beat_constant_baseline(spark, small_dir):
    feeds = dict(
        iter(
            training.numeric_csv_training_job(spark, small_dir)
            .toPandas()
            .groupby("feed")
        )
    )
    policies, images, amounts = (
        feeds[name] for name in ("claims", "digits", "amounts")
    )

    assert [set(rows.n_inputs) for rows in (policies, images, amounts)] == [
        {57},
        {784},
        {4991},
    ]
    assert _relative_log_loss(policies.label, policies.prediction) <= 0.85
    assert (images.label != images.prediction).mean() <= 0.1
    mae, baseline_mae = (
        (amounts.label - pred).abs().mean()
        for pred in (amounts.prediction, amounts.label.median())
    )
    assert mae <= 0.85 * baseline_mae


def test_claim_boosted_trees_meet_auc_threshold(result_of, data_dir):
    result = result_of(training.claim_boosted_trees)
    scored = _scored_training_rows(result, data_dir)
    n_claims = scored.target.sum()
    rank_sum = scored.probability.rank()[scored.target == 1].sum()

    assert result.probability.nunique() <= 16
    auc = (rank_sum - n_claims * (n_claims + 1) / 2) / (
        n_claims * (len(scored) - n_claims)
    )
    assert auc >= 0.68


def test_both_feature_recipes_beat_constant_baseline(result_of, data_dir):
    result = result_of(training.claim_recipe_comparison)

    assert sorted(result.id) == sorted(
        set(
            read_arrow_table(data_dir, "claims_train")
            .to_pandas()
            .query("target in (0, 1)")
            .id
        )
    )
    _assert_proportion(result.side == "holdout", 0.25)
    for split, rows in result.groupby("side"):
        relative_losses = [
            _relative_log_loss(rows.target, rows[f"probability_{recipe}"])
            for recipe in "ab"
        ]
        if split == "train" or len(result) >= 50_000:
            assert max(relative_losses) <= 0.9


def test_grid_search_selects_settings_with_lowest_loss(result_of, data_dir):
    result = result_of(training.claim_settings_search)
    labels = (
        read_arrow_table(data_dir, "claims_train")
        .to_pandas()
        .query("target in (0, 1)")
        .target
    )

    assert (
        len(result.drop_duplicates(["start", "rule", "dropout", "l2"]))
        == len(result)
        == 16
    )
    assert (result.n_rows == len(labels)).all()
    assert result[result.is_best].cv_log_loss.tolist() == [result.cv_log_loss.min()]
    assert result.cv_log_loss.min() < brute_force.log_loss(labels, labels.mean())


@pytest.mark.parametrize(
    ("job", "least_accuracy"),
    [(training.digit_softmax_job, 0.9), (training.digit_network_job, 0.85)],
)
def test_digit_jobs_assign_sequential_ids_and_classify_valid_images(
    result_of, data_dir, job, least_accuracy
):
    result = result_of(job)

    for dataset in ("test", "train"):
        images = brute_force.load_labelled_images(data_dir, f"digit_{dataset}")
        rows = images.merge(
            result[result.dataset == dataset], on="file_pos", how="outer"
        ).sort_values("file_pos")
        assert rows.image_id.tolist() == list(range(1, len(images) + 1))
        assert (rows.predicted.notna() == rows.valid).all()
    accuracy = (rows.predicted == rows.label)[rows.usable].mean()
    assert accuracy >= least_accuracy
    test_rows = _with_test_labels(result, data_dir, "digit_test")
    assert (
        test_rows is None
        or (test_rows.predicted == test_rows.label).mean() >= least_accuracy
    )


@pytest.mark.parametrize(
    ("job", "at_scale"),
    [(training.digit_model_comparison, 0.85), (training.digit_conv_classifier, 0.9)],
)
def test_digit_models_classify_held_out_images(result_of, data_dir, job, at_scale):
    result = result_of(job)
    holdout = result.query("side == 'holdout'")

    assert sorted(result.file_pos) == sorted(
        brute_force.load_labelled_images(data_dir).query("usable").file_pos
    )
    _assert_proportion(result.side == "holdout", 0.25)
    for column in result.columns[3:]:
        accuracy = (holdout[column] == holdout.label).mean()
        assert accuracy >= (at_scale if len(result) >= 4000 else 0.75)


def test_logged_cost_decreases(result_of):
    curve = result_of(training.digit_network_cost_curve).sort_values("step")

    assert curve.step.tolist() == list(range(len(curve)))
    assert curve.smooth_cost.iloc[-1] < 0.25 * curve.cost.iloc[0]


def test_streaming_training_uses_each_image_once(result_of, data_dir):
    result = result_of(streams.stream_softmax_training)
    train, test = (
        brute_force.load_labelled_images(data_dir, f"digit_{name}")
        for name in ("train", "test")
    )
    scored = train.query("usable").merge(
        result.query("dataset == 'train'"), on="file_pos"
    )

    assert len(result) == train.valid.sum() + test.valid.sum()
    assert set(result.n_trained) == {train.usable.sum()}
    accuracy = (scored.predicted == scored.label).mean()
    assert accuracy >= 0.8


def test_value_network_explains_most_of_the_variance(result_of, data_dir):
    result = result_of(training.value_network_job)
    labelled = result.dropna()

    assert sorted(labelled.id) == sorted(
        brute_force.load_labelled_accounts(data_dir)[0]
    )
    assert np.isfinite(result.prediction).all()
    relative_mse = _relative_mse(labelled.target, labelled.prediction)
    assert relative_mse <= 0.4


def test_all_value_models_beat_mean_baseline(result_of, data_dir):
    result = result_of(training.value_model_comparison)
    relative_mses = {
        split: [
            _relative_mse(rows.target, rows[column]) for column in result.columns[3:]
        ]
        for split, rows in result.groupby("side")
    }

    assert sorted(result.id) == sorted(brute_force.load_labelled_accounts(data_dir)[0])
    _assert_proportion(result.side == "holdout", 0.25)
    assert max(relative_mses["train"]) < 1
    assert min(relative_mses["holdout"]) <= (0.5 if len(result) >= 1500 else 1)


@pytest.mark.parametrize(
    ("job", "most_error"),
    [(training.ffm_regression_job, 0.5), (training.ffm_cross_validation, 0.6)],
)
def test_factorization_machine_predicts_every_well_formed_line(
    result_of, data_dir, job, most_error
):
    result = result_of(job)
    lines = run_sql(
        data_dir,
        f"SELECT DISTINCT line_id, label FROM ({FFM_SCAN}) WHERE status = 'ok'",
    ).to_pandas()

    assert sorted(zip(result.line_id, result.label)) == sorted(
        zip(lines.line_id, lines.label)
    )
    relative_rmse = math.sqrt(_relative_mse(result.label, result.prediction))
    assert relative_rmse <= most_error
    for fold_id, rows in result.groupby("fold") if "fold" in result else ():
        _assert_proportion(result.fold == fold_id, 0.2)
        assert np.allclose(
            rows.fold_rmse, math.sqrt(((rows.label - rows.prediction) ** 2).mean())
        )
