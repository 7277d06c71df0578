"""Queries on the model store and the training log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.jobs.fine_tuning import publish_models
from fitloom.jobs.ingest import merge_cost_log
from fitloom.models.catalog import CLAIM_NET
from fitloom.operators import run_logs
from fitloom.operators.columns import feature_columns
from fitloom.operators.profiling import with_feature_names
from fitloom.operators.vocabulary import (
    WIDE_CARDINALITY_LIMIT,
    filter_encodable_levels,
    merge_level_counts,
    partial_level_counts,
)
from fitloom.sources.model_store import ModelStore
from fitloom.sources.tables import read_table, table_path
from fitloom.workspace import materialize, create_scratch_dir


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each model's latest checkpoint to a new store and return all reloaded parameters."""
    return publish_models(spark, data_dir, create_scratch_dir(spark, "published"))


def saved_input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current vocabulary levels missing from each finished claim checkpoint, and their occurrences.

    A checkpoint stores the input list it was trained with, so this shows when to retrain instead of resuming.
    """
    train = read_table(spark, data_dir, "claims_train")
    features = feature_columns(train)
    levels = filter_encodable_levels(
        merge_level_counts(
            partial_level_counts(train, features, WIDE_CARDINALITY_LIMIT, fill=True),
            WIDE_CARDINALITY_LIMIT,
        ),
        WIDE_CARDINALITY_LIMIT,
    )
    vocabulary = materialize(with_feature_names(levels, features), "vocabulary")
    n_levels, n_cells = vocabulary.agg(F.count("*"), F.sum("n_rows")).first()
    checkpoints_df = (
        ModelStore(spark, data_dir).finished_saves().filter(F.col("model") == CLAIM_NET)
    )
    return (
        checkpoints_df.select("save_id", "step", F.inline_outer("inputs"))
        .distinct()
        .join(vocabulary, ["feature", "level"], "left")
        .groupBy("save_id", "step")
        .agg(
            F.lit(n_levels).cast("bigint").alias("n_levels"),
            (n_levels - F.count("n_rows")).alias("n_unlisted_levels"),
            ((n_cells or 0) - F.coalesce(F.sum("n_rows"), F.lit(0))).alias(
                "n_unlisted_cells"
            ),
        )
    )


def cost_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cost log by run, step and metric, since restarted runs repeat steps."""
    return merge_cost_log(
        spark, table_path(data_dir, "cost_log"), create_scratch_dir(spark, "metrics")
    )


def cost_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's cost per step, its 10-step moving average, and the best cost and step so far."""
    return run_logs.cost_curves(read_table(spark, data_dir, "cost_log"))
