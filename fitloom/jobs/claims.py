"""Jobs that predict insurance claims."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.datasets import claims
from fitloom.functions.numeric import sigmoid
from fitloom.jobs.fine_tuning import fine_tune
from fitloom.models.boosting import BoostingSettings, fit_trees
from fitloom.models.catalog import (
    CLAIM_NET,
    get_architecture,
    claim_architecture,
    load_networks,
)
from fitloom.models.minibatch import batch_trainer, fit_network
from fitloom.models.network import Network
from fitloom.models.network_scoring import (
    scalar_output,
    probability,
    score_checkpoints,
    with_outputs,
)
from fitloom.models.runs import TrainingProgress, TrainingRun, create_run
from fitloom.models.settings import TrainingSettings
from fitloom.models.state import TrainingState
from fitloom.models.trees import load_trees, save_trees, with_margin
from fitloom.operators.columns import feature_columns, to_array_column, shared_features
from fitloom.operators.features import SENTINEL_COUNT, fill_missing
from fitloom.operators.metrics import binary_metrics, measure
from fitloom.operators.recipes import IndicatorRecipe, ScaledRecipe
from fitloom.operators.sampling import TRAIN, fold, side
from fitloom.sources.cost_log import RunLog
from fitloom.sources.inputs import PARQUET, load_claims
from fitloom.sources.model_store import ModelInput, ModelStore
from fitloom.sources.predictions import write_probabilities
from fitloom.sources.tables import (
    quarantine,
    create_dataframe,
    union_labelled,
    write_table,
)
from fitloom.workspace import run_concurrently, spread

logger = logging.getLogger(__name__)

_BASE_TRAINING_SETTINGS = TrainingSettings(
    rate=0.001, drop_rates=(0.1, 0.01), batch_size=6000, steps=1000, sync_every=10
)
# Use momentum because Adam would overfit a medium-sized table over this many steps.
CLAIM_TRAINING = replace(
    _BASE_TRAINING_SETTINGS, rule="momentum", momentum=0.985, standardize=True
)
# Clip gradients so one huge unscaled value cannot make the weights diverge. Normal batches stay far below the limit.
CLAIM_RETRAINING = replace(_BASE_TRAINING_SETTINGS, rule="descent", max_slope=100.0)
CLAIM_DESCENT = TrainingSettings(rule="descent", rate=0.001, steps=20, sync_every=10)
CLAIM_MOMENTUM = TrainingSettings(
    rule="momentum", momentum=0.02, rate=0.001, l2=0.01, steps=10, sync_every=10
)
# Many small batches, for jobs that train several networks.
CLAIM_TRIALS = TrainingSettings(
    rule="adam",
    rate=0.003,
    drop_rates=(0.1, 0.01),
    standardize=True,
    batch_size=256,
    steps=60,
    sync_every=20,
)


def _get_model_inputs(recipe: IndicatorRecipe) -> list[ModelInput]:
    """Return recipe A's columns as model inputs, so tasks can one-hot encode rows one batch at a time."""
    numeric_inputs = [ModelInput(name) for name in (*recipe.features, SENTINEL_COUNT)]
    return numeric_inputs + [
        ModelInput(feature, level) for feature, level, _ in recipe.vocabulary.indicators
    ]


def _new_claim_run(
    inputs: Sequence[ModelInput],
    settings: TrainingSettings,
    held_out: int | None = None,
) -> TrainingRun:
    return create_run(claim_architecture(len(inputs)), settings, inputs, held_out)


def _predict_probabilities(
    policies: DataFrame, networks: Mapping[str, Network]
) -> DataFrame:
    scored = with_outputs(claims.vectors(policies, claims.ID), networks)
    return scored.select(
        claims.ID, *[sigmoid(F.col(name)[0]).alias(name) for name in networks]
    )


def score_train_and_test(
    train: DataFrame, test: DataFrame, network: Network, **extra_networks: Network
) -> DataFrame:
    """Return (dataset, id, probability) for each distinct id in the training and test tables.

    Each of ``extra_networks`` is scored in the same pass and adds a probability column named after its keyword.
    """
    networks = {"probability": network, **extra_networks}
    scored_train = _predict_probabilities(train, networks).dropDuplicates([claims.ID])
    return union_labelled(
        "dataset", train=scored_train, test=_predict_probabilities(test, networks)
    )


def _load_saved_networks(store: ModelStore, save_ids: Sequence[int]) -> list[Network]:
    checkpoints_by_id = {
        checkpoint.save_id: checkpoint for checkpoint in store.finished(CLAIM_NET)
    }
    if unknown_ids := set(save_ids) - set(checkpoints_by_id):
        raise ValueError(f"not finished saves of {CLAIM_NET}: {sorted(unknown_ids)}")
    return load_networks(store, [checkpoints_by_id[save_id] for save_id in save_ids])


def train_claim_network(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    save_dir: str,
    log_dir: str,
    output_dir: str,
    settings: TrainingSettings = CLAIM_TRAINING,
    file_format: str = PARQUET,
    afresh: bool = False,
    compare_with: tuple[int, ...] = (),
) -> DataFrame:
    """Train the claim network on recipe A's features and write the claim probability of each test policy.

    Logs the loss at each step under a new run id and saves a checkpoint every ``sync_every`` steps.
    Writes the CSV files ``halfway_predictions`` and ``predictions`` to ``output_dir``, along with a
    ``probabilities`` table covering both datasets. ``compare_with`` takes ids of earlier checkpoints in ``save_dir``;
    they are scored in the same pass and add the columns ``probability_0``, ``probability_1`` and so on to that table.

    If the latest checkpoint in ``save_dir`` belongs to an interrupted run, that run is resumed. After a completed
    run, a new full run warm-starts from its weights and inputs, or starts from scratch if ``afresh`` is set.
    The step counter continues in both cases, so the newest checkpoint is always the current one.

    The default is momentum on standardized inputs. For plain gradient descent from unit truncated-normal weights,
    set ``rule`` to 'descent' and ``start`` to 'unit_truncated', and turn ``standardize`` off.
    """
    train = load_claims(
        spark, train_path, file_format, f"{output_dir}/quarantine/train_lines"
    )
    test = load_claims(
        spark, test_path, file_format, f"{output_dir}/quarantine/test_lines"
    )
    features = shared_features(train, test)
    store = ModelStore(spark, save_dir)
    log = RunLog(spark, log_dir, CLAIM_NET)
    saved_networks = _load_saved_networks(store, compare_with) if compare_with else []
    baselines = {
        f"probability_{index}": network for index, network in enumerate(saved_networks)
    }

    def initialize_run() -> TrainingRun:
        checkpoint = store.current(CLAIM_NET)
        if checkpoint and not afresh:
            return TrainingRun(
                TrainingState.restore(
                    store, checkpoint, get_architecture(checkpoint), settings
                ).resumed(),
                settings,
            )
        run = _new_claim_run(
            _get_model_inputs(IndicatorRecipe.fit(train, features)), settings
        )
        return (
            run._replace(
                state=replace(
                    run.state, step=checkpoint.step, first_step=checkpoint.step
                )
            )
            if checkpoint
            else run
        )

    def save_progress(progress: TrainingProgress) -> None:
        state = progress.state
        if state.done - len(progress.readings) < settings.length / 2 <= state.done:
            halfway_predictions = _predict_probabilities(
                test, {"probability": state.network()}
            )
            write_probabilities(
                halfway_predictions, f"{output_dir}/halfway_predictions"
            )
        if state.done < settings.length:
            state.save(store, CLAIM_NET, settings)

    run, _ = run_concurrently(
        spark,
        initialize_run,
        lambda: quarantine(
            train, claims.rejection_reason(), f"{output_dir}/quarantine/train"
        ),
    )
    final_state = fit_network(claims.examples(train), run, log, save_progress)
    scored = write_table(
        score_train_and_test(train, test, final_state.network(), **baselines),
        f"{output_dir}/probabilities",
    )
    write_probabilities(scored.filter("dataset = 'test'"), f"{output_dir}/predictions")
    # The final checkpoint marks the run as completed, so save it after writing the predictions.
    final_state.save(store, CLAIM_NET, settings)
    return scored


def continue_claim_network(
    spark: SparkSession,
    train_path: str,
    save_dir: str,
    output_dir: str,
    settings: TrainingSettings = CLAIM_DESCENT,
    stop_after: int | None = None,
) -> DataFrame:
    """Fine-tune the saved claim network with full-batch gradient descent; reruns resume from the last checkpoint."""
    examples = claims.examples(claims.read(spark, train_path)).drop("key")
    return fine_tune(examples, CLAIM_NET, save_dir, output_dir, settings, stop_after)


def submit_claims(
    spark: SparkSession,
    test_path: str,
    save_dir: str,
    output_dir: str,
    file_format: str = PARQUET,
) -> DataFrame:
    """Score all test policies with the saved claim network and write the CSV file ``predictions``.

    Model inputs missing from the table default to 0; they are logged and listed in ``missing_inputs``.
    """
    test = load_claims(
        spark, test_path, file_format, f"{output_dir}/quarantine/test_lines"
    )
    store = ModelStore(spark, save_dir)
    checkpoint = store.require(CLAIM_NET)
    missing_features = sorted(
        {feature for feature, _ in checkpoint.inputs}
        - {None, SENTINEL_COUNT, *feature_columns(test)}
    )
    if missing_features:
        logger.warning(
            "save %d reads inputs that %s lacks: %s",
            checkpoint.save_id,
            test_path,
            ", ".join(missing_features),
        )
    report = create_dataframe(
        spark,
        [(checkpoint.save_id, name) for name in missing_features],
        "save_id bigint, feature string",
    )

    scored = score_checkpoints(
        claims.vectors(test, claims.ID), store, [checkpoint]
    ).select(claims.ID, probability())
    predictions, _ = run_concurrently(
        spark,
        lambda: write_probabilities(scored, f"{output_dir}/predictions"),
        lambda: write_table(report, f"{output_dir}/missing_inputs"),
    )
    return predictions


def score_claim_saves(
    spark: SparkSession,
    test_path: str,
    save_dir: str,
    output_dir: str,
    save_ids: tuple[int, ...] = (),
) -> DataFrame:
    """Score the test policies with all completed claim network checkpoints, or only those in ``save_ids``.

    The ``snapshots`` table is partitioned by step and save id; rescoring a checkpoint overwrites only its partition.
    """
    store = ModelStore(spark, save_dir)
    path = f"{output_dir}/snapshots"
    checkpoints = [
        checkpoint
        for checkpoint in store.finished(CLAIM_NET)
        if not save_ids or checkpoint.save_id in save_ids
    ]
    vectors = spread(claims.vectors(claims.read(spark, test_path), claims.ID))
    scored = score_checkpoints(vectors, store, checkpoints).select(
        "save_id", "step", claims.ID, probability()
    )
    scored.write.partitionBy("step", "save_id").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, "overwrite")
    return (
        spark.read.schema(scored.schema).parquet(path).select(*scored.columns)
        if checkpoints
        else scored
    )


def boost_claims(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train boosted trees on the claims table, save them to ``model`` and write train and test ``probabilities``."""
    train = claims.read(spark, train_path)
    test = claims.read(spark, test_path)
    features = shared_features(train, test)
    store = ModelStore(spark, f"{output_dir}/model")
    trees = load_trees(
        store,
        save_trees(
            store, fit_trees(spread(claims.examples(train)), settings), features
        ),
    )

    def score(policies: DataFrame) -> DataFrame:
        scored = with_margin(fill_missing(policies, features), trees, features)
        return scored.select(claims.ID, sigmoid(F.col("margin")).alias("probability"))

    scored = union_labelled(
        "dataset", train=score(train).dropDuplicates([claims.ID]), test=score(test)
    )
    return write_table(scored, f"{output_dir}/probabilities")


def compare_claim_recipes(
    spark: SparkSession,
    train_path: str,
    output_dir: str,
    settings: TrainingSettings = CLAIM_TRIALS,
) -> DataFrame:
    """Train one network per feature recipe and compare them on the same holdout set.

    Writes ``probabilities`` per policy and ``metrics`` per recipe and split. Holdout rows are not used to fit
    vocabularies, statistics or weights.
    """
    raw_policies = claims.read(spark, train_path)
    features = feature_columns(raw_policies)
    policies = raw_policies.filter(claims.is_labelled())
    split_col = side(claims.ID, seed=settings.seed).alias("side")
    train = policies.filter(split_col == TRAIN)
    base_cols = (
        F.col(claims.ID).alias("key"),
        F.col(claims.TARGET).alias("label"),
        split_col,
    )

    def fit_and_score(vectors: DataFrame, run: TrainingRun) -> DataFrame:
        network = fit_network(
            vectors.filter(F.col("side") == TRAIN).drop("side"), run
        ).network()
        return with_outputs(vectors, {"outputs": network}).select(
            "key", "label", "side", scalar_output().alias("logit")
        )

    def run_recipe_a() -> DataFrame:
        inputs = _get_model_inputs(IndicatorRecipe.fit(train, features))
        return fit_and_score(
            claims.vectors(policies, *base_cols), _new_claim_run(inputs, settings)
        )

    def run_recipe_b() -> DataFrame:
        recipe = ScaledRecipe.fit(train, features, claims.INTERACTION_PAIR)
        vectors = recipe.transform(spread(policies)).select(
            *base_cols, to_array_column(recipe.columns).alias("features")
        )
        return fit_and_score(
            vectors, create_run(claim_architecture(len(recipe.columns)), settings)
        )

    scored_a, scored_b = run_concurrently(spark, run_recipe_a, run_recipe_b)
    logits = write_table(
        union_labelled("recipe", a=scored_a, b=scored_b), f"{output_dir}/logits"
    )
    metrics = measure(
        logits, ["recipe", "side"], binary_metrics(F.col("logit"), F.col("label"))
    )
    by_policy = logits.groupBy(
        F.col("key").alias(claims.ID), F.col("label").alias(claims.TARGET), "side"
    ).agg(
        *[
            sigmoid(F.max(F.when(F.col("recipe") == name, F.col("logit")))).alias(
                f"probability_{name}"
            )
            for name in "ab"
        ]
    )
    probabilities, _ = run_concurrently(
        spark,
        partial(write_table, by_policy, f"{output_dir}/probabilities"),
        partial(write_table, metrics, f"{output_dir}/metrics"),
    )
    return probabilities


def build_settings_grid(base: TrainingSettings) -> list[TrainingSettings]:
    """Return a hyperparameter grid over two initializers, two optimizers, dropout on/off and L2 penalty on/off."""
    optimizers = [("adam", base.rate), ("nesterov", 10 * base.rate)]
    return [
        replace(
            base,
            start=initializer,
            rule=optimizer,
            rate=learning_rate,
            drop_rates=dropout_rates,
            l2=l2,
        )
        for initializer, (optimizer, learning_rate), dropout_rates, l2 in product(
            ["glorot", "small_truncated"],
            optimizers,
            [base.drop_rates, (0.0, 0.0)],
            [0.0, 0.01],
        )
    ]


def search_claim_settings(
    spark: SparkSession,
    train_path: str,
    output_dir: str,
    settings: TrainingSettings = CLAIM_TRIALS,
    n_folds: int = 3,
) -> DataFrame:
    """Run a cross-validated grid search over ``build_settings_grid(settings)``, then refit and save the best model.

    All settings and folds are trained in the same passes over the data; only the vocabulary, which
    ignores the target, is shared between folds. Writes the ``results`` table and the ``model`` store.
    """
    train = claims.read(spark, train_path)
    inputs = _get_model_inputs(IndicatorRecipe.fit(train, feature_columns(train)))
    examples = claims.examples(
        train, fold(claims.ID, n_folds, settings.seed).alias("fold")
    )
    grid = build_settings_grid(settings)
    trials = list(product(range(len(grid)), range(n_folds)))
    runs = [
        _new_claim_run(inputs, grid[grid_index], held_out)
        for grid_index, held_out in trials
    ]
    with batch_trainer(examples, runs) as trainer:
        trainer.train()
        losses = trainer.held_out_losses()

    hyperparams = [
        (config.start, config.rule, config.rate, any(config.drop_rates), config.l2)
        for config in grid
    ]
    fold_results = create_dataframe(
        spark,
        [
            (grid_index, *hyperparams[grid_index], *result)
            for (grid_index, _), result in zip(trials, losses)
        ],
        "setting_no int, start string, rule string, rate double, dropout boolean, l2 double, n bigint, loss double",
    )
    # An unpartitioned window is safe here because there is only one row per grid point.
    rank = F.row_number().over(
        Window.orderBy(F.asc_nulls_last("cv_log_loss"), "setting_no")
    )
    results = (
        fold_results.groupBy(*fold_results.columns[:-2])
        .agg(
            F.sum("n").alias("n_rows"),
            F.try_divide(F.sum(F.col("loss") * F.col("n")), F.sum("n")).alias(
                "cv_log_loss"
            ),
            F.stddev_samp("loss").alias("fold_std"),
        )
        .withColumn("is_best", rank == 1)
    )
    results = write_table(results, f"{output_dir}/results")

    best_settings = grid[results.filter("is_best").first().setting_no]
    fit_network(examples, _new_claim_run(inputs, best_settings)).save(
        ModelStore(spark, f"{output_dir}/model"), CLAIM_NET, best_settings
    )
    return results
