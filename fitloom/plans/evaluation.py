"""Queries that evaluate saved models on labelled data. Models without a finished checkpoint produce no rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.datasets import accounts, claims, digits
from fitloom.functions.losses import log_loss
from fitloom.functions.numeric import argmax
from fitloom.models.catalog import (
    CLAIM_NET,
    DIGIT_NET,
    DIGIT_SOFTMAX,
    FFM,
    VALUE_NET,
    load_networks,
)
from fitloom.models.network_scoring import (
    scalar_output,
    probability,
    checkpoints_to_df,
    score_latest_checkpoint,
    score_checkpoints,
)
from fitloom.models.reliance import ablation_importance
from fitloom.operators import metrics
from fitloom.operators.columns import SENTINEL
from fitloom.plans.scoring import score_ffm_lines
from fitloom.sources.model_store import ModelStore
from fitloom.sources.tables import read_table, create_dataframe, union_labelled
from fitloom.workspace import run_concurrently, spread


def _load_digit_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return digits.examples(read_table(spark, data_dir, "digit_train")).drop("key")


def _load_claim_examples(
    spark: SparkSession, data_dir: str, *extra_cols: Column
) -> DataFrame:
    return claims.examples(read_table(spark, data_dir, "claims_train"), *extra_cols)


def _digit_report(spark: SparkSession, data_dir: str, *metric_cols: str) -> DataFrame:
    store = ModelStore(spark, data_dir)
    checkpoints = store.finished(DIGIT_SOFTMAX, DIGIT_NET)
    scored = score_checkpoints(
        _load_digit_examples(spark, data_dir), store, checkpoints
    )
    metric_exprs = metrics.multiclass_metrics(F.col("outputs"), F.col("label"))
    report = metrics.evaluate_all_groups(
        scored, checkpoints_to_df(store, checkpoints), metric_exprs
    )
    return report.selectExpr("save_id", "model", "n_rows AS n_images", *metric_cols)


def multiclass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each finished digit checkpoint on the training images."""
    return _digit_report(spark, data_dir, "n_correct", "accuracy")


def softmax_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total cross-entropy per finished digit checkpoint, with softmax applied once and twice."""
    return _digit_report(spark, data_dir, "total_loss", "twice_softmax_loss")


def clipped_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total cross-entropy from clipped probabilities, and the clip count, per finished digit checkpoint."""
    return _digit_report(spark, data_dir, "n_clipped", "clipped_loss")


def digit_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices for the latest checkpoints of the linear and neural network digit models."""
    store = ModelStore(spark, data_dir)
    checkpoints = store.current_of(DIGIT_SOFTMAX, DIGIT_NET)
    scored = score_checkpoints(
        _load_digit_examples(spark, data_dir), store, checkpoints
    ).withColumn("predicted", argmax(F.col("outputs")))
    matrix = metrics.confusion_matrix(
        scored, checkpoints_to_df(store, checkpoints).select("model"), digits.N_CLASSES
    )
    return matrix.withColumnRenamed("n_rows", "n_images")


def binary_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest claim network's confusion counts and accuracy, sweeping the threshold in 1% steps."""
    store = ModelStore(spark, data_dir)
    checkpoints = store.current_of(CLAIM_NET)
    scored = score_checkpoints(
        _load_claim_examples(spark, data_dir), store, checkpoints
    )
    groups = checkpoints_to_df(store, checkpoints).select("save_id")
    return metrics.threshold_sweep(scored, groups, probability(), F.col("label")).drop(
        "save_id"
    )


def checkpoint_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean log loss of each finished claim network checkpoint and flag the best one."""
    store = ModelStore(spark, data_dir)
    checkpoints = store.finished(CLAIM_NET)
    scored = score_checkpoints(
        _load_claim_examples(spark, data_dir), store, checkpoints
    )
    metric_exprs = metrics.binary_metrics(scalar_output(), F.col("label"))
    # An unpartitioned window is safe here: there is only one row per checkpoint.
    rank = F.row_number().over(
        Window.orderBy(F.asc_nulls_last("log_loss"), F.desc("save_id"))
    )
    is_best = (rank == 1) & F.col("log_loss").isNotNull()
    report = metrics.evaluate_all_groups(
        scored, checkpoints_to_df(store, checkpoints).drop("model"), metric_exprs
    )
    return report.select(
        "save_id", "step", "n_rows", "log_loss", is_best.alias("is_best")
    )


def claim_ranking_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC and Gini coefficient of each finished claim network checkpoint."""
    store = ModelStore(spark, data_dir)
    checkpoints = store.finished(CLAIM_NET)
    scored = score_checkpoints(
        _load_claim_examples(spark, data_dir), store, checkpoints
    )
    groups = checkpoints_to_df(store, checkpoints).drop("model")
    report = metrics.ranking_metrics(scored, groups, scalar_output(), F.col("label"))
    return report.withColumnsRenamed(
        {"n_positive": "n_claims", "n_negative": "n_others"}
    )


def claim_feature_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how masking each feature as missing changes the latest claim network's loss and probabilities."""
    store = ModelStore(spark, data_dir)
    if checkpoint := store.current(CLAIM_NET):
        return ablation_importance(
            spread(_load_claim_examples(spark, data_dir)),
            *load_networks(store, [checkpoint]),
        )
    schema = "feature string, n_changed bigint, base_log_loss double, log_loss double, mean_shift double"
    return create_dataframe(spark, [], schema)


def claim_metrics_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest claim network's loss and accuracy for each vehicle model."""
    vehicle = F.coalesce(claims.VEHICLE_MODEL, F.lit(SENTINEL)).alias("vehicle")
    scored = score_latest_checkpoint(
        _load_claim_examples(spark, data_dir, vehicle),
        ModelStore(spark, data_dir),
        CLAIM_NET,
    )
    report = metrics.measure(
        scored, ["vehicle"], metrics.binary_metrics(scalar_output(), F.col("label"))
    )
    return report.withColumnRenamed("n_positive", "n_claims")


def bootstrap_loss_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest claim network's log loss with its bootstrap standard error and 95% confidence interval."""
    store = ModelStore(spark, data_dir)
    policies = _load_claim_examples(spark, data_dir)
    checkpoints = store.current_of(CLAIM_NET)
    loss = log_loss(scalar_output(), F.col("label"))
    interval = metrics.bootstrap_mean(
        score_checkpoints(policies, store, checkpoints), "key", loss, policies.count()
    )
    return interval.filter(F.lit(bool(checkpoints))).toDF(
        "n_rows", "log_loss", "std_error", "lower_loss", "upper_loss"
    )


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, MAE and RMSE for both saved regression models."""
    store = ModelStore(spark, data_dir)
    examples = accounts.examples(read_table(spark, data_dir, "value_train")).drop("key")
    network_predictions, ffm_predictions, checkpoints = run_concurrently(
        spark,
        lambda: score_latest_checkpoint(examples, store, VALUE_NET).select(
            "label", scalar_output().alias("prediction")
        ),
        lambda: score_ffm_lines(spark, data_dir, "label").drop("line_id"),
        lambda: store.current_of(VALUE_NET, FFM),
    )
    scored = union_labelled(
        "model", **{VALUE_NET: network_predictions, FFM: ffm_predictions}
    )
    metric_exprs = metrics.regression_metrics(F.col("prediction"), F.col("label"))
    return metrics.evaluate_all_groups(
        scored, checkpoints_to_df(store, checkpoints).select("model"), metric_exprs
    )
