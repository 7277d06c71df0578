"""A training run can score earlier claim network checkpoints in the same pass over the input tables."""

from dataclasses import replace
from functools import partial

import pytest

from fitloom.jobs.claims import CLAIM_TRAINING, train_claim_network
from fitloom.models.catalog import CLAIM_NET
from fitloom.sources.model_store import ModelStore


@pytest.fixture
def train(spark, tmp_path):
    policies = spark.range(60).selectExpr(
        "id", "int(id % 2) AS target", "int(id % 5) AS level", "sin(id) AS amount"
    )
    policies.union(policies.filter("id < 5")).coalesce(2).write.parquet(
        str(tmp_path / "train")
    )
    policies.filter("id >= 40").drop("target").coalesce(2).write.parquet(
        str(tmp_path / "test")
    )
    paths = [
        str(tmp_path / name) for name in ("train", "test", "saves", "log", "output")
    ]
    return partial(
        train_claim_network, spark, *paths, replace(CLAIM_TRAINING, steps=10)
    )


def test_comparison_checkpoint_reproduces_original_probabilities(
    spark, train, tmp_path
):
    first_run = sorted(train().collect())
    checkpoint = ModelStore(spark, str(tmp_path / "saves")).require(CLAIM_NET)
    second_run = train(compare_with=(checkpoint.save_id,))

    assert len(first_run) == 80 and second_run.columns == [
        "dataset",
        "id",
        "probability",
        "probability_0",
    ]
    assert sorted(second_run.drop("probability").collect()) == first_run
    assert second_run.filter("probability = probability_0").isEmpty()


def test_unknown_checkpoint_is_rejected_before_training(train, tmp_path):
    with pytest.raises(ValueError, match="not finished saves"):
        train(compare_with=(7,))
    assert not (tmp_path / "log").exists()
