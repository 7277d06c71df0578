"""Queries that train models or compare training approaches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.datasets import digits
from fitloom.jobs import accounts as account_jobs
from fitloom.jobs import bundles, numeric
from fitloom.jobs import claims as claim_jobs
from fitloom.jobs import digits as digit_jobs
from fitloom.jobs import sparse as sparse_jobs
from fitloom.models.catalog import ARCHITECTURES, CLAIM_NET, DIGIT_NET, DIGIT_SOFTMAX
from fitloom.models.descent import train_full_batch
from fitloom.models.minibatch import fit_network
from fitloom.models.runs import create_run
from fitloom.models.settings import TrainingSettings
from fitloom.operators.run_logs import cost_curves
from fitloom.sources.cost_log import RunLog
from fitloom.sources.inputs import PARQUET
from fitloom.sources.model_store import CELL_SCHEMA, ModelStore, tensors_to_cells
from fitloom.sources.numeric_csv import ColumnRoles
from fitloom.sources.tables import (
    read_table,
    create_dataframe,
    table_path,
    union_labelled,
)
from fitloom.workspace import run_concurrently, materialize, create_scratch_dir, spread

# Column roles and task type for each CSV feed.
NUMERIC_FEEDS = {
    "claims": (ColumnRoles(), "binary"),
    "digits": (ColumnRoles(header=False, label_column="0"), "classes"),
    "amounts": (ColumnRoles(), "regression"),
}


def _table_paths(data_dir: str, *names: str) -> list[str]:
    return [table_path(data_dir, name) for name in names]


def _pivot_metrics_by_step(log_df: DataFrame, **metrics: str) -> DataFrame:
    """Pivot a run's log to one column per metric, renumbering its steps from 0."""
    metric_columns = [
        F.max(F.when(F.col("metric") == metric, F.col("reading"))).alias(name)
        for name, metric in metrics.items()
    ]
    # The unpartitioned window holds only one row per training step.
    return (
        log_df.groupBy("step")
        .agg(*metric_columns)
        .withColumn("step", F.row_number().over(Window.orderBy("step")) - 1)
    )


def claim_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the claim network and return each policy's claim probability."""
    scratch_dir = create_scratch_dir(spark, "claim-network")
    input_paths = _table_paths(data_dir, "claims_train", "claims_test")
    return claim_jobs.train_claim_network(
        spark,
        *input_paths,
        f"{scratch_dir}/saves",
        f"{scratch_dir}/log",
        f"{scratch_dir}/output",
    )


def claim_retraining_job(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = claim_jobs.CLAIM_RETRAINING,
) -> DataFrame:
    """Score every policy with the saved claim network, and again after each of two full retraining runs."""
    scratch_dir = create_scratch_dir(spark, "claim-retraining")
    input_paths = _table_paths(data_dir, "claims_train", "claims_test")
    store = ModelStore(spark, data_dir).publish(f"{scratch_dir}/saves")
    if not (initial_model := store.current(CLAIM_NET)):
        probability_fields = ", ".join(f"probability_{run} double" for run in range(3))
        return create_dataframe(
            spark,
            [],
            f"dataset string, id bigint, {probability_fields}, step_1 bigint, step_2 bigint",
        )

    job_dirs = (f"{scratch_dir}/{name}" for name in ("saves", "log", "output"))
    train = partial(
        claim_jobs.train_claim_network, spark, *input_paths, *job_dirs, settings
    )
    train()
    first_run_model = store.require(CLAIM_NET)
    # Reading a policy costs more than scoring it, so score with the earlier models during the last run's table scan.
    scored_df = train(
        compare_with=(initial_model.save_id, first_run_model.save_id)
    ).filter("id IS NOT NULL")
    step_exprs = (
        f"{first_run_model.step}L AS step_1",
        f"{store.require(CLAIM_NET).step}L AS step_2",
    )
    return scored_df.selectExpr(
        "dataset",
        "id",
        "probability_0",
        "probability_1",
        "probability AS probability_2",
        *step_exprs,
    )


def claim_model_bundle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model bundle per feature recipe and score every policy before and after a save/load round trip."""
    train_df = read_table(spark, data_dir, "claims_train")
    test_df = read_table(spark, data_dir, "claims_test")
    policies_df = union_labelled(
        "dataset", train=train_df.drop("target").dropDuplicates(["id"]), test=test_df
    )
    policies_df = materialize(spread(policies_df), "policies")

    def score_round_trip(recipe: str) -> DataFrame:
        bundle_dir = create_scratch_dir(spark, "bundle")
        fitted_bundle = bundles.train_claim_bundle(
            spark, table_path(data_dir, "claims_train"), bundle_dir, recipe
        )
        loaded_bundle = bundles.load_bundle(spark, bundle_dir)
        fitted_scores_df, loaded_scores_df = (
            bundles.score_with_bundle(policies_df, bundle)
            for bundle in (fitted_bundle, loaded_bundle)
        )
        fitted_scores_df = fitted_scores_df.selectExpr(
            "dataset", "id", "probability AS probability_fitted"
        )
        n_inputs_expr = f"{len(loaded_bundle.stages[0].fitted.columns)} AS n_inputs"
        return loaded_scores_df.join(fitted_scores_df, ["dataset", "id"]).selectExpr(
            "dataset",
            "id",
            n_inputs_expr,
            "input_abs_sum",
            "probability_fitted",
            "probability AS probability_loaded",
        )

    results = run_concurrently(
        spark, *[partial(score_round_trip, recipe) for recipe in bundles.RECIPES]
    )
    return union_labelled("recipe", **dict(zip(bundles.RECIPES, results)))


def numeric_csv_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and reload a network per feed, and return the label and prediction for each valid CSV line."""

    def train_on_feed(feed: str) -> DataFrame:
        scratch_dir, (roles, task) = (
            create_scratch_dir(spark, "numeric"),
            NUMERIC_FEEDS[feed],
        )
        paths = (
            table_path(data_dir, "csv_lines"),
            f"{scratch_dir}/model",
            f"{scratch_dir}/output",
        )
        return numeric.train_numeric_network(
            spark, *paths, roles, task, file_format=PARQUET, feed=feed
        ).drop("id")

    results = run_concurrently(
        spark, *[partial(train_on_feed, feed) for feed in NUMERIC_FEEDS]
    )
    return union_labelled("feed", **dict(zip(NUMERIC_FEEDS, results)))


def claim_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-step cost of a fine-tuning run that is stopped after 15 updates and then resumed."""
    job_args = (
        spark,
        table_path(data_dir, "claims_train"),
        data_dir,
        create_scratch_dir(spark, "claim-resume"),
    )
    claim_jobs.continue_claim_network(*job_args, stop_after=15)
    return claim_jobs.continue_claim_network(*job_args).selectExpr(
        "step", "reading AS cost"
    )


def claim_momentum_l2_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved claim network with momentum and L2, and return the per-step log loss and penalty."""
    path = table_path(data_dir, "claims_train")
    output_dir = create_scratch_dir(spark, "claim-momentum")
    log_df = claim_jobs.continue_claim_network(
        spark, path, data_dir, output_dir, claim_jobs.CLAIM_MOMENTUM
    )
    return _pivot_metrics_by_step(log_df, log_loss="cost", penalty="penalty")


def claim_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train two boosted trees and return each policy's claim probability."""
    input_paths = _table_paths(data_dir, "claims_train", "claims_test")
    return claim_jobs.boost_claims(
        spark, *input_paths, create_scratch_dir(spark, "claim-trees")
    )


def claim_recipe_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network per feature recipe and return each labelled policy's data split and probabilities."""
    path = table_path(data_dir, "claims_train")
    return claim_jobs.compare_claim_recipes(
        spark, path, create_scratch_dir(spark, "recipes")
    )


def claim_settings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim network's cross-validated log loss for 16 hyperparameter settings, flagging the best."""
    path = table_path(data_dir, "claims_train")
    return claim_jobs.search_claim_settings(
        spark, path, create_scratch_dir(spark, "search")
    )


def digit_softmax_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear classifier and return each image's index and predicted class."""
    input_paths = _table_paths(data_dir, "digit_train", "digit_test")
    return digit_jobs.train_digit_softmax(
        spark, *input_paths, create_scratch_dir(spark, "digit-softmax")
    )


def digit_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sigmoid network and return each image's index and predicted class."""
    input_paths = _table_paths(data_dir, "digit_train", "digit_test")
    return digit_jobs.train_digit_network(
        spark, *input_paths, create_scratch_dir(spark, "digit-network")
    )


def digit_network_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sigmoid network and return its smoothed per-step cost along with the best step so far."""
    run_log = RunLog(spark, create_scratch_dir(spark, "digit-log"), DIGIT_NET)
    examples_df = digits.examples(read_table(spark, data_dir, "digit_train"))
    fit_network(
        examples_df,
        create_run(ARCHITECTURES[DIGIT_NET], digit_jobs.NETWORK_TRAINING),
        run_log,
    )
    return cost_curves(run_log.read()).drop("run_id")


def digit_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled image's data split and predictions from the linear classifier and sigmoid network."""
    path = table_path(data_dir, "digit_train")
    return digit_jobs.compare_digit_models(
        spark, path, create_scratch_dir(spark, "digit-models")
    )


def digit_conv_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled image's data split and prediction from a linear classifier on pooled edge features."""
    path = table_path(data_dir, "digit_train")
    return digit_jobs.validate_edge_classifier(
        spark, path, create_scratch_dir(spark, "edges")
    )


def softmax_full_batch_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all weights of the linear digit classifier after 20 full-batch updates on pixels scaled by 1/255."""
    path = table_path(data_dir, "digit_train")
    state = digit_jobs.descend_digit_softmax(
        spark, path, create_scratch_dir(spark, "descent")
    )
    cells = tensors_to_cells(
        state.architecture.tensors(state.vectors[0]), keep_zeros=True
    )
    return spark.createDataFrame(cells, CELL_SCHEMA)


def softmax_optimizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear digit classifier's per-step cost for four optimizers that share each pass over the data."""
    examples_df = digits.examples(read_table(spark, data_dir, "digit_train")).drop(
        "key"
    )
    runs = [
        create_run(ARCHITECTURES[DIGIT_SOFTMAX], settings)
        for settings in digit_jobs.OPTIMIZER_CANDIDATES
    ]
    costs = [
        (settings.rule, state.step, metrics_by_step[state.step]["cost"])
        for progress in train_full_batch(examples_df, runs)
        for settings, (state, metrics_by_step) in zip(
            digit_jobs.OPTIMIZER_CANDIDATES, progress
        )
    ]
    return create_dataframe(spark, costs, "optimizer string, step int, cost double")


def value_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regression network and return each account's target and prediction."""
    path = table_path(data_dir, "value_train")
    return account_jobs.train_value_network(
        spark, path, create_scratch_dir(spark, "value-network")
    )


def value_network_adam_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved regression network with Adam and return the per-step MSE and MAE."""
    path = table_path(data_dir, "value_train")
    output_dir = create_scratch_dir(spark, "value-adam")
    return _pivot_metrics_by_step(
        account_jobs.continue_value_network(spark, path, data_dir, output_dir),
        mse="cost",
        mae="mae",
    )


def value_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled account's data split and its network, boosted-tree and factorization machine predictions."""
    path = table_path(data_dir, "value_train")
    return account_jobs.compare_value_models(
        spark, path, create_scratch_dir(spark, "value-models")
    )


def boosted_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two boosted trees on the training lines and return the probability for each valid test line."""
    path = table_path(data_dir, "svm_lines")
    return sparse_jobs.train_boosted_trees(
        spark, path, path, create_scratch_dir(spark, "boosted-trees")
    )


def ffm_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a factorization machine and return each valid line's label and prediction."""
    scratch_dir = create_scratch_dir(spark, "factorization")
    path = table_path(data_dir, "ffm_lines")
    return sparse_jobs.train_factorization(
        spark, path, f"{scratch_dir}/model", f"{scratch_dir}/output"
    )


def ffm_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line's fold, its out-of-fold prediction and the fold's error."""
    path = table_path(data_dir, "ffm_lines")
    return sparse_jobs.cross_validate_factorization(
        spark, path, create_scratch_dir(spark, "folds")
    )
