"""Queries that replay a stored table through a streaming job and return the job's final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.datasets import claims, digits
from fitloom.functions.numeric import argmax
from fitloom.models.catalog import CLAIM_NET, DIGIT_NET
from fitloom.models.network_scoring import with_outputs
from fitloom.operators.columns import to_array_column
from fitloom.sources.model_store import ModelStore
from fitloom.sources.replay import replay_table
from fitloom.sources.tables import read_table, create_dataframe, union_labelled
from fitloom.streaming import monitoring
from fitloom.streaming.deliveries import track_policies
from fitloom.streaming.scoring import classify_arriving_lines, score_arriving_policies
from fitloom.streaming.training import train_on_arrivals
from fitloom.workspace import create_scratch_dir


def stream_claim_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of test policies, returning each policy's claim probability and predicted class."""
    if ModelStore(spark, data_dir).current(CLAIM_NET) is None:
        return create_dataframe(
            spark, [], "id bigint, probability double, predicted int"
        )
    policies = replay_table(spark, data_dir, "claims_test")
    return score_arriving_policies(
        policies, data_dir, create_scratch_dir(spark, "policy-stream")
    )


def stream_digit_file_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify a stream of digit lines, returning each valid line's label, predicted class and confidence."""
    if ModelStore(spark, data_dir).current(DIGIT_NET) is None:
        return create_dataframe(
            spark,
            [],
            "line_id bigint, file_id bigint, label int, predicted int, confidence double",
        )
    lines = replay_table(spark, data_dir, "csv_lines")
    return classify_arriving_lines(
        lines, data_dir, create_scratch_dir(spark, "digit-stream")
    )


def stream_claims_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of claims lines and return the latest record for each policy."""
    policies = track_policies(
        replay_table(spark, data_dir, "csv_lines"),
        create_scratch_dir(spark, "delivery-stream"),
    )
    return policies.select(
        "id",
        "target",
        to_array_column(claims.FEATURES).alias("features"),
        "line_id",
        "exported_at",
    )


def stream_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each claims feature's scaling statistics from a stream of training rows."""
    policies = replay_table(spark, data_dir, "claims_train")
    return monitoring.track_column_statistics(
        policies, create_scratch_dir(spark, "profile-stream")
    )


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the one-hot vocabulary of the claims features from a stream of training rows."""
    policies = replay_table(spark, data_dir, "claims_train")
    return monitoring.track_vocabulary(
        policies, create_scratch_dir(spark, "vocabulary-stream")
    )


def stream_hourly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate training cost by run and hour from a stream of log entries."""
    return monitoring.track_hourly_cost(
        replay_table(spark, data_dir, "cost_log"),
        create_scratch_dir(spark, "hour-stream"),
    )


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's latest cost, best cost and divergence status from a stream of log entries."""
    return monitoring.track_run_status(
        replay_table(spark, data_dir, "cost_log"),
        create_scratch_dir(spark, "run-stream"),
    )


def stream_softmax_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear classifier on a stream of images, then classify every valid training and test image."""
    state = train_on_arrivals(
        replay_table(spark, data_dir, "digit_train"),
        create_scratch_dir(spark, "training-stream"),
    )
    train = read_table(spark, data_dir, "digit_train")
    test = read_table(spark, data_dir, "digit_test")
    images = digits.vectors(
        union_labelled("dataset", train=train, test=test), "dataset", digits.ID
    )
    return with_outputs(images, {"logits": state.network()}).select(
        "dataset",
        digits.ID,
        argmax(F.col("logits")).alias("predicted"),
        F.lit(state.n_trained).cast("bigint").alias("n_trained"),
    )
