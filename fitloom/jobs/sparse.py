"""Training jobs for sparse text input: gradient-boosted trees and field-aware factorization machines (FFM)."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numeric import sigmoid
from fitloom.models.boosting import BoostingSettings, fit_trees
from fitloom.models.catalog import FFM
from fitloom.models.factorization import (
    ENTRY_COLUMNS,
    FFMSettings,
    fit_ffm,
    fit_shards,
    save_ffm,
    sharded_lines,
    with_prediction,
)
from fitloom.models.trees import save_trees, with_margin
from fitloom.operators.metrics import measure, regression_metrics
from fitloom.operators.sampling import N_FOLDS, fold
from fitloom.sources.cost_log import RunLog
from fitloom.sources.inputs import PARQUET, load_lines, stage_parsed
from fitloom.sources.lines import accepted
from fitloom.sources.model_store import ModelStore
from fitloom.sources.sparse_text import parse_sparse
from fitloom.sources.tables import write_table
from fitloom.workspace import run_concurrently, spread


def train_boosted_trees(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    settings: BoostingSettings = BoostingSettings(),
    file_format: str = PARQUET,
) -> DataFrame:
    """Train logistic boosted trees on sparse text and write the predicted probability for each test line.

    If an input table has a ``dataset`` column, it is filtered to the 'train' or 'test' split. Writes the
    ``probabilities`` table, the ``model`` and a ``quarantine`` to ``output_dir``. Malformed lines and
    training lines with a label other than 0 or 1 are quarantined.
    """
    if settings.objective != "logistic":
        raise ValueError("probabilities need the logistic objective")

    def load_split(path: str, dataset: str) -> DataFrame:
        parsed_df = parse_sparse(
            spread(load_lines(spark, path, file_format, dataset=dataset))
        )
        if dataset == "train":
            parsed_df = parsed_df.withColumn(
                "status", F.expr("if(label NOT IN (0, 1), 'not_binary', status)")
            )
        return accepted(stage_parsed(parsed_df, f"{output_dir}/quarantine/{dataset}"))

    trees, test_df = run_concurrently(
        spark,
        lambda: fit_trees(load_split(train_path, "train"), settings),
        lambda: load_split(test_path, "test"),
    )
    save_trees(ModelStore(spark, f"{output_dir}/model"), trees)
    scored_df = with_margin(test_df, trees).select(
        "line_id", sigmoid(F.col("margin")).alias("probability")
    )
    return write_table(scored_df, f"{output_dir}/probabilities")


def _load_field_examples(
    spark: SparkSession, path: str, file_format: str, output_dir: str
) -> DataFrame:
    parsed_df = parse_sparse(
        spread(load_lines(spark, path, file_format)), field_aware=True
    )
    valid_df = accepted(stage_parsed(parsed_df, f"{output_dir}/quarantine"))
    return valid_df.selectExpr("line_id AS key", "label", *ENTRY_COLUMNS)


def train_factorization(
    spark: SparkSession,
    train_path: str,
    model_dir: str,
    output_dir: str,
    settings: FFMSettings = FFMSettings(),
    file_format: str = PARQUET,
) -> DataFrame:
    """Train a field-aware factorization machine on field-aware text and save it to ``model_dir``.

    Writes the ``predictions`` table for the training set, a ``log`` of the RMSE per epoch and a
    ``quarantine`` of malformed lines to ``output_dir``.
    """
    examples_df = _load_field_examples(spark, train_path, file_format, output_dir)
    model = fit_ffm(
        examples_df, settings, RunLog(spark, f"{output_dir}/log", FFM).write
    )
    scored_df = with_prediction(examples_df, model, "key").withColumnRenamed(
        "key", "line_id"
    )
    predictions_df, _ = run_concurrently(
        spark,
        lambda: write_table(scored_df, f"{output_dir}/predictions"),
        lambda: save_ffm(ModelStore(spark, model_dir), model),
    )
    return predictions_df


def cross_validate_factorization(
    spark: SparkSession,
    train_path: str,
    output_dir: str,
    settings: FFMSettings = FFMSettings(),
    n_folds: int = N_FOLDS,
    file_format: str = PARQUET,
) -> DataFrame:
    """Cross-validate a factorization machine and return the out-of-fold prediction for every line.

    The input is parsed and sharded once, and the folds are trained concurrently. Writes the
    ``predictions`` table and a per-fold ``metrics`` table.
    """
    examples_df = _load_field_examples(spark, train_path, file_format, output_dir)
    examples_df = examples_df.withColumn("fold", fold("key", n_folds, settings.seed))
    with sharded_lines(examples_df, settings) as shards:

        def predict_fold(fold_id: int) -> DataFrame:
            model = fit_shards(
                shards._replace(rows=shards.rows.filter(F.col("fold") != fold_id)),
                settings,
            )
            return with_prediction(
                shards.rows.filter(F.col("fold") == fold_id).drop("shard"), model, "key"
            )

        fold_dfs = run_concurrently(
            spark, *[partial(predict_fold, fold_id) for fold_id in range(n_folds)]
        )
        scored_df = reduce(DataFrame.unionByName, fold_dfs).withColumnRenamed(
            "key", "line_id"
        )
        scored_df = write_table(scored_df, f"{output_dir}/predictions")

    metrics_df = measure(
        scored_df, ["fold"], regression_metrics(F.col("prediction"), F.col("label"))
    )
    # Safe to broadcast: there is only one row per fold.
    metrics_df = F.broadcast(
        write_table(metrics_df, f"{output_dir}/metrics").selectExpr(
            "fold", "rmse AS fold_rmse"
        )
    )
    return scored_df.join(metrics_df, "fold").select(*scored_df.columns, "fold_rmse")
