"""Batch scoring queries. Each returns an empty DataFrame if its model has no finished checkpoint."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.datasets import accounts, claims, digits
from fitloom.functions.numeric import (
    above_threshold,
    argmax,
    elements,
    sigmoid,
    softmax,
)
from fitloom.jobs.accounts import submit_values
from fitloom.jobs.claims import score_claim_saves, submit_claims
from fitloom.jobs.digits import submit_digits
from fitloom.models.catalog import (
    CLAIM_NET,
    DIGIT_NET,
    DIGIT_SOFTMAX,
    FFM,
    TREES,
    VALUE_NET,
)
from fitloom.models.factorization import ENTRY_COLUMNS, load_ffm, with_prediction
from fitloom.models.network_scoring import (
    scalar_output,
    probability,
    score_latest_checkpoint,
)
from fitloom.models.trees import load_trees, with_margin
from fitloom.sources.lines import accepted
from fitloom.sources.model_store import ModelStore
from fitloom.sources.sparse_text import parse_sparse
from fitloom.sources.tables import read_table, create_dataframe, table_path
from fitloom.workspace import create_scratch_dir, spread


def _class_probabilities(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    images = digits.vectors(read_table(spark, data_dir, "digit_test"), digits.ID)
    logits = F.col("outputs")
    return (
        score_latest_checkpoint(images, ModelStore(spark, data_dir), model)
        .withColumn("p", softmax(logits))
        .select(
            digits.ID,
            argmax(logits).alias("predicted"),
            *elements(F.col("p"), "p", digits.N_CLASSES),
        )
    )


def score_softmax_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid test image's class and ten class probabilities with the saved linear model."""
    return _class_probabilities(spark, data_dir, DIGIT_SOFTMAX)


def score_sigmoid_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid test image's class and ten class probabilities with the saved sigmoid network."""
    return _class_probabilities(spark, data_dir, DIGIT_NET)


def score_value_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account that has the expected feature count with the saved regression network."""
    vectors = accounts.vectors(read_table(spark, data_dir, "value_train"), "id")
    scored = score_latest_checkpoint(vectors, ModelStore(spark, data_dir), VALUE_NET)
    return scored.select("id", scalar_output().alias("prediction"))


def score_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a probability for each valid LIBSVM line with the saved tree ensemble."""
    store = ModelStore(spark, data_dir)
    checkpoint = store.current(TREES)
    lines = accepted(
        parse_sparse(spread(read_table(spark, data_dir, "svm_lines")))
    ).filter(F.lit(checkpoint is not None))
    scored = with_margin(lines, load_trees(store, checkpoint) if checkpoint else [])
    return scored.select(
        "line_id", "dataset", sigmoid(F.col("margin")).alias("probability")
    )


def score_ffm_lines(
    spark: SparkSession, data_dir: str, *passthrough_cols: str | Column
) -> DataFrame:
    """Score valid FFM lines with the saved model, returning ``line_id``, ``passthrough_cols`` and ``prediction``."""
    store = ModelStore(spark, data_dir)
    lines = accepted(
        parse_sparse(spread(read_table(spark, data_dir, "ffm_lines")), field_aware=True)
    )
    if checkpoint := store.current(FFM):
        return with_prediction(
            lines.select("line_id", *passthrough_cols, *ENTRY_COLUMNS),
            load_ffm(store, checkpoint),
            "line_id",
        )
    return lines.select(
        "line_id", *passthrough_cols, F.lit(0.0).alias("prediction")
    ).filter(F.lit(False))


def score_ffm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid FFM line with the saved factorization machine."""
    return score_ffm_lines(spark, data_dir)


def score_checkpoint_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test policy's claim probability with every finished checkpoint of the claim network."""
    return score_claim_saves(
        spark,
        table_path(data_dir, "claims_test"),
        data_dir,
        create_scratch_dir(spark, "snapshots"),
    )


def threshold_prediction(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return each test policy's claim probability and whether it is strictly above ``threshold``."""
    vectors = claims.vectors(read_table(spark, data_dir, "claims_test"), "id")
    scored = score_latest_checkpoint(vectors, ModelStore(spark, data_dir), CLAIM_NET)
    return scored.select(
        "id",
        probability(),
        above_threshold(probability(), threshold).alias("predicted"),
    )


def claim_submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test policies with the saved claim network and return the ``id,target`` submission rows."""
    if ModelStore(spark, data_dir).current(CLAIM_NET) is None:
        return create_dataframe(spark, [], "id bigint, target string")
    return submit_claims(
        spark,
        table_path(data_dir, "claims_test"),
        data_dir,
        create_scratch_dir(spark, "claim-file"),
    )


def digit_submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the ``ImageId,Label`` file that the saved digit network gives for the test images."""
    if ModelStore(spark, data_dir).current(DIGIT_NET) is None:
        return create_dataframe(spark, [], "image_id bigint, label int")
    submission = submit_digits(
        spark,
        table_path(data_dir, "digit_test"),
        data_dir,
        create_scratch_dir(spark, "digit-file"),
    )
    return submission.toDF("image_id", "label")


def value_submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled accounts with the saved regression network and return the ``id,target`` submission rows."""
    if ModelStore(spark, data_dir).current(VALUE_NET) is None:
        return create_dataframe(spark, [], "id bigint, target double")
    return submit_values(
        spark,
        table_path(data_dir, "value_test"),
        data_dir,
        create_scratch_dir(spark, "value-file"),
    )
