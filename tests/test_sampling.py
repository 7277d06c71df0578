"""Sampling operators must be unbiased, preserve row counts and give the same results for any partitioning."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.operators import batching, metrics, sampling
from fitloom.plans import batches, evaluation
from fitloom.plans.scoring_sql import LATEST_CHECKPOINTS, claim_logits
from tests.helpers import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    read_arrow_table,
)


def test_bootstrap_samples_exactly_n_rows_uniformly(spark, data_dir):
    table = (
        read_arrow_table(data_dir, "claims_train").select(["id", "target"]).to_pandas()
    )
    sample = batches.bootstrap_sample(spark, data_dir).toPandas()
    n = len(table)
    deciles = np.searchsorted(np.sort(table.id), sample.id) * 10 // n

    assert sorted(sample.draw_no) == list(range(n))
    assert len(sample.merge(table.drop_duplicates())) == n
    assert abs(sample.id.nunique() - 0.632 * n) <= 2 * math.sqrt(n)
    assert np.abs(np.bincount(deciles) - n / 10).max() <= 2 * math.sqrt(n)


def test_bootstrap_samples_duplicates_proportionally_for_any_partitioning(
    spark, monkeypatch
):
    df = (
        spark.range(3000)
        .selectExpr("if(id % 3 = 0, 1500, id) AS id")
        .withColumn("note", F.concat(F.lit("#"), "id"))
    )
    sample = collect_sorted_rows(sampling.bootstrap(df, "id"))
    monkeypatch.setattr(sampling, "COPIES_PER_PIECE", 64)

    assert collect_sorted_rows(sampling.bootstrap(df.repartition(5), "id")) == sample
    assert all(note == f"#{key}" for _, key, note in sample)
    assert sum(key == 1500 for _, key, _ in sample) == pytest.approx(1000, abs=100)


def test_epochs_are_uncorrelated_permutations(spark, data_dir):
    result = batches.epoch_shuffle(spark, data_dir).toPandas()
    positions = result.pivot(index="id", columns="epoch", values="row_idx").sort_index()
    n = read_arrow_table(data_dir, "value_train").num_rows
    correlations = np.corrcoef([np.arange(n), *positions.to_numpy().T])

    assert all(sorted(positions[epoch]) == list(range(n)) for epoch in range(3))
    assert (result.batch_no == result.row_idx // 32).all()
    assert np.abs(correlations - np.eye(4)).max() <= 5 / math.sqrt(n)


def test_shuffled_epoch_is_complete_and_ordered_for_any_partitioning(spark):
    df = spark.range(300).withColumn("double", F.col("id") * 2)
    epoch = batching.get_shuffled_epoch(df, "id", epoch=1, batch_size=32).collect()

    assert [row.row_idx for row in epoch] == list(range(300))
    assert_same_rows(
        batching.shuffled_epochs(df.repartition(3), "id", [0, 1], 32).where(
            "epoch = 1"
        ),
        epoch,
    )


def test_train_test_split_preserves_rows_and_holds_out_a_quarter(spark, awkward_dir):
    table = read_arrow_table(awkward_dir, "claims_train").to_pandas()
    split = batches.train_test_split(spark, awkward_dir).toPandas().sort_values("id")

    assert dict(zip(split.id, split.n_rows)) == table.id.value_counts().to_dict()
    for subset in (split, split[: len(split) // 2], split[len(split) // 2 :]):
        assert abs((subset.side == "holdout").mean() - 0.25) <= 2.5 / math.sqrt(
            len(subset)
        )


def test_constant_baseline_is_fitted_out_of_fold(spark, awkward_dir):
    result = batches.kfold_cross_validation(spark, awkward_dir).toPandas()
    rows = (
        read_arrow_table(awkward_dir, "claims_train")
        .to_pandas()
        .query("target in (0, 1)")[["id"]]
        .merge(result, how="left")
    )

    assert result.n_rows.sum() == len(rows)
    for fold_id in range(5):
        holdout = rows[rows.fold == fold_id]
        prediction = rows[rows.fold != fold_id].target.mean()
        assert abs((result.fold == fold_id).mean() - 0.2) <= 2.5 / math.sqrt(
            len(result)
        )
        assert np.allclose(holdout.prediction, prediction)
        assert np.allclose(
            holdout.fold_rmse, math.sqrt(((holdout.target - prediction) ** 2).mean())
        )


def test_bootstrap_interval_is_consistent_with_standard_error(spark, tables):
    scored_sql = f"claims_train JOIN {claim_logits(LATEST_CHECKPOINTS, 'claims_train')} USING (id) WHERE target IN (0, 1)"
    losses = run_sql(
        tables, f"SELECT ln(1 + exp(logit)) - logit * target FROM {scored_sql}"
    )[0].to_numpy()
    std_error = losses.std(ddof=1) / math.sqrt(len(losses))
    (result,) = evaluation.bootstrap_loss_interval(spark, tables).collect()

    assert (result.n_rows, result.log_loss) == pytest.approx(
        (len(losses), losses.mean())
    )
    assert result.std_error == pytest.approx(std_error, rel=0.25)
    assert std_error <= result.log_loss - result.lower_loss <= 3 * std_error
    assert std_error <= result.upper_loss - result.log_loss <= 3 * std_error


def test_bootstrap_interval_is_independent_of_partitioning(spark):
    df, value = spark.range(500), F.sin("id")
    intervals = [
        metrics.bootstrap_mean(input_df, "id", value, n_rows=500)
        for input_df in (df, df.repartition(3))
    ]
    assert_same_rows(*intervals)
