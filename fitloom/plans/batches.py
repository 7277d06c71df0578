"""Queries that order, batch, split and resample rows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.datasets import accounts, claims, digits
from fitloom.jobs.prepare import split_table
from fitloom.operators.batching import (
    WRAP_RULES,
    cyclic_batches,
    shuffled_epochs,
    with_chunks,
)
from fitloom.operators.columns import feature_columns
from fitloom.operators.features import nullify_non_finite
from fitloom.operators.metrics import cross_validate_mean
from fitloom.operators.ordering import head, number_rows
from fitloom.operators.sampling import bootstrap, fold
from fitloom.sources.tables import read_table, table_path
from fitloom.workspace import create_scratch_dir


def head_limit(spark: SparkSession, data_dir: str, n_rows: int = 1000) -> DataFrame:
    """Return the first ``n_rows`` test policies in file order, for a trial run."""
    test = read_table(spark, data_dir, "claims_test")
    return nullify_non_finite(head(test, claims.ID, n_rows), feature_columns(test))


def row_index_chunks(
    spark: SparkSession, data_dir: str, chunk_size: int = 50_000
) -> DataFrame:
    """Return each test policy's row index in file order, its scoring chunk and the chunk size."""
    ids = read_table(spark, data_dir, "claims_test").select(claims.ID)
    return with_chunks(number_rows(ids, claims.ID), chunk_size)


def cyclic_minibatches(
    spark: SparkSession, data_dir: str, batch_size: int = 200, min_steps: int = 4000
) -> DataFrame:
    """Return the row range and label sum of the training image minibatch for each wrap rule and step."""
    indexed = number_rows(read_table(spark, data_dir, "digit_train"), digits.ID)
    n_steps = max(min_steps, math.ceil(indexed.n_rows / batch_size))
    return (
        cyclic_batches(indexed, batch_size, n_steps, list(WRAP_RULES))
        .groupBy("wrap_rule", "step", "start_idx")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(digits.ID).alias("first_pos"),
            F.max(digits.ID).alias("last_pos"),
            F.coalesce(F.sum("label"), F.lit(0)).alias("label_sum"),
        )
    )


def bootstrap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the claims training table with replacement, preserving its row count."""
    return bootstrap(read_table(spark, data_dir, "claims_train"), claims.ID).select(
        "draw_no", "id", "target"
    )


def epoch_shuffle(
    spark: SparkSession, data_dir: str, n_epochs: int = 3, batch_size: int = 32
) -> DataFrame:
    """Return each account's shuffled row index and batch number for every epoch."""
    shuffled = shuffled_epochs(
        read_table(spark, data_dir, "value_train"),
        accounts.ID,
        range(n_epochs),
        batch_size,
    )
    return shuffled.select("epoch", "id", "row_idx", "batch_no")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's row count and the split (training or holdout) it was written to."""
    splits = split_table(
        spark, table_path(data_dir, "claims_train"), create_scratch_dir(spark, "split")
    )
    return (
        splits.groupBy("id", "side")
        .agg(F.count("*").alias("n_rows"))
        .select("id", "n_rows", "side")
    )


def kfold_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled policy's fold, the out-of-fold claim rate and that baseline's RMSE on the fold."""
    labelled = read_table(spark, data_dir, "claims_train").filter(claims.is_labelled())
    # Small enough to broadcast: one row per fold.
    baseline = F.broadcast(
        cross_validate_mean(labelled.withColumn("fold", fold(claims.ID)), claims.TARGET)
    )
    policies = (
        labelled.groupBy("id", "target")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("fold", fold(claims.ID))
    )
    return policies.join(baseline, "fold").select(
        *policies.columns, "prediction", "fold_rmse"
    )
