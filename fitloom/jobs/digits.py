"""Jobs that classify handwritten digits."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.datasets import digits
from fitloom.functions.numeric import argmax
from fitloom.models.catalog import (
    ARCHITECTURES,
    DIGIT_NET,
    DIGIT_SOFTMAX,
    load_networks,
    save_network,
)
from fitloom.models.descent import train_full_batch
from fitloom.models.minibatch import batch_trainer, fit_network
from fitloom.models.network import Architecture, Network
from fitloom.models.network_scoring import with_outputs
from fitloom.models.runs import create_run
from fitloom.models.settings import TrainingSettings
from fitloom.models.state import TrainingState
from fitloom.operators.images import HORIZONTAL_EDGES, VERTICAL_EDGES, pooled_responses
from fitloom.operators.metrics import measure, multiclass_metrics
from fitloom.operators.ordering import number_rows
from fitloom.operators.sampling import TRAIN, side
from fitloom.sources.cost_log import RunLog
from fitloom.sources.inputs import PARQUET, load_digits
from fitloom.sources.model_store import ModelStore
from fitloom.sources.predictions import write_class_predictions
from fitloom.sources.tables import quarantine, union_labelled, write_table
from fitloom.workspace import cached, run_concurrently, spread

SOFTMAX_TRAINING = TrainingSettings(
    rule="descent",
    rate=0.01,
    summed_loss=True,
    start="zeros",
    batch_size=1000,
    steps=8000,
    sync_every=250,
)
NETWORK_TRAINING = TrainingSettings(
    rule="adam",
    rate=0.01,
    summed_loss=True,
    start="small_truncated",
    batch_size=200,
    steps=4000,
    sync_every=200,
)
SOFTMAX_DESCENT = TrainingSettings(
    rule="descent",
    rate=0.01,
    start="zeros",
    input_divisor=digits.MAX_PIXEL_VALUE,
    steps=20,
)
DIGIT_TRIALS = TrainingSettings(
    rule="adam",
    rate=0.01,
    l2=0.0001,
    input_divisor=digits.MAX_PIXEL_VALUE,
    batch_size=200,
    steps=150,
    sync_every=30,
)
# Optimizers with their typical learning rates for this model.
OPTIMIZER_CANDIDATES = (
    replace(SOFTMAX_DESCENT, steps=10, rule="descent", rate=0.5),
    replace(
        SOFTMAX_DESCENT, steps=10, rule="nesterov", rate=0.01, momentum=0.9, decay=1e-6
    ),
    replace(SOFTMAX_DESCENT, steps=10, rule="rmsprop", rate=0.1),
    replace(SOFTMAX_DESCENT, steps=10, rule="adam", rate=0.01),
)


def classify_images(images: DataFrame, network: Network) -> DataFrame:
    """Return (file_pos, image_id, predicted) for every image; invalid images get an id but a null prediction."""
    is_valid = F.col("valid")
    vectors = images.withColumn(
        "valid", digits.image_rejection_reason().isNull()
    ).select(
        digits.ID,
        is_valid,
        F.when(is_valid, F.col("pixels"))
        .otherwise(digits.blank_image())
        .alias("features"),
    )
    predicted = F.when(is_valid, argmax(F.col("logits"))).alias("predicted")
    predictions = with_outputs(vectors, {"logits": network}).select(
        digits.ID, predicted
    )
    numbered = number_rows(predictions, digits.ID, source=images).rows
    return numbered.selectExpr(digits.ID, "row_idx + 1 AS image_id", "predicted")


def _train_and_submit(
    spark: SparkSession,
    model: str,
    train_path: str,
    test_path: str,
    output_dir: str,
    settings: TrainingSettings,
    file_format: str,
) -> DataFrame:
    train = load_digits(
        spark,
        train_path,
        file_format,
        f"{output_dir}/quarantine/train_lines",
        labelled=True,
    )
    test = load_digits(
        spark,
        test_path,
        file_format,
        f"{output_dir}/quarantine/test_lines",
        labelled=False,
    )
    log = RunLog(spark, f"{output_dir}/log", model)
    run = create_run(ARCHITECTURES[model], settings)
    state, *_ = run_concurrently(
        spark,
        lambda: fit_network(digits.examples(train), run, log),
        lambda: quarantine(train, digits.defect(), f"{output_dir}/quarantine/train"),
        lambda: quarantine(
            test, digits.image_rejection_reason(), f"{output_dir}/quarantine/test"
        ),
    )
    network = state.network()
    train_predictions, test_predictions, _ = run_concurrently(
        spark,
        partial(classify_images, train, network),
        partial(classify_images, test, network),
        partial(
            save_network,
            ModelStore(spark, f"{output_dir}/model"),
            model,
            state.step,
            network,
        ),
    )
    predictions = write_table(
        union_labelled("dataset", train=train_predictions, test=test_predictions),
        f"{output_dir}/classes",
    )
    write_class_predictions(
        predictions.filter("dataset = 'test'"), f"{output_dir}/predictions"
    )
    return predictions


def train_digit_softmax(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    settings: TrainingSettings = SOFTMAX_TRAINING,
    file_format: str = PARQUET,
) -> DataFrame:
    """Train a linear softmax classifier and write the predicted class of every test image.

    Writes the following to ``output_dir``: the CSV file ``predictions``, a ``classes`` table covering both
    datasets, the ``model``, the loss ``log`` and a ``quarantine`` of rows with invalid images or labels.
    """
    return _train_and_submit(
        spark, DIGIT_SOFTMAX, train_path, test_path, output_dir, settings, file_format
    )


def train_digit_network(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    settings: TrainingSettings = NETWORK_TRAINING,
    file_format: str = PARQUET,
) -> DataFrame:
    """Train a network with two sigmoid layers and write the predicted class of every test image.

    Writes the same outputs as ``train_digit_softmax``.
    """
    return _train_and_submit(
        spark, DIGIT_NET, train_path, test_path, output_dir, settings, file_format
    )


def submit_digits(
    spark: SparkSession,
    test_path: str,
    save_dir: str,
    output_dir: str,
    model: str = DIGIT_NET,
    file_format: str = PARQUET,
) -> DataFrame:
    """Classify all test images with a saved model and write the CSV file ``predictions``."""
    test = load_digits(
        spark,
        test_path,
        file_format,
        f"{output_dir}/quarantine/test_lines",
        labelled=False,
    )
    store = ModelStore(spark, save_dir)
    (network,) = load_networks(store, [store.require(model)])
    predictions, _ = run_concurrently(
        spark,
        lambda: write_class_predictions(
            classify_images(test, network), f"{output_dir}/predictions"
        ),
        lambda: quarantine(
            test, digits.image_rejection_reason(), f"{output_dir}/quarantine/test"
        ),
    )
    return predictions


def descend_digit_softmax(
    spark: SparkSession,
    train_path: str,
    output_dir: str,
    settings: TrainingSettings = SOFTMAX_DESCENT,
) -> TrainingState:
    """Fit the linear classifier with full-batch gradient descent, which gives the same weights on any cluster.

    Writes the ``model`` and a ``log`` of the loss at every step.
    """
    examples = digits.examples(spark.read.parquet(train_path)).drop("key")
    metrics = {}
    for (progress,) in train_full_batch(
        examples, [create_run(ARCHITECTURES[DIGIT_SOFTMAX], settings)]
    ):
        metrics |= progress.readings
    RunLog(spark, f"{output_dir}/log", DIGIT_SOFTMAX).write(metrics)
    progress.state.save(
        ModelStore(spark, f"{output_dir}/model"), DIGIT_SOFTMAX, settings
    )
    return progress.state


def _train_and_validate(
    examples: DataFrame,
    architectures: Mapping[str, Architecture],
    settings: TrainingSettings,
    output_dir: str,
) -> DataFrame:
    """Train the models together on the training split, then write ``logits`` for all rows and their ``metrics``."""
    examples = examples.withColumn("side", side("key", seed=settings.seed))
    runs = [
        create_run(architecture, settings) for architecture in architectures.values()
    ]
    with batch_trainer(
        examples.filter(F.col("side") == TRAIN).drop("side"), runs
    ) as trainer:
        networks = {
            name: state.network() for name, state in zip(architectures, trainer.train())
        }
    logits = write_table(
        with_outputs(examples, networks).withColumnRenamed("key", digits.ID),
        f"{output_dir}/logits",
    )

    logits_by_model = logits.unpivot(
        ["side", "label"], list(architectures), "model", "logits"
    )
    metrics = measure(
        logits_by_model,
        ["model", "side"],
        multiclass_metrics(F.col("logits"), F.col("label")),
    )
    write_table(
        metrics.select("model", "side", "n_rows", "accuracy", "cross_entropy"),
        f"{output_dir}/metrics",
    )
    return logits


def compare_digit_models(
    spark: SparkSession,
    train_path: str,
    output_dir: str,
    settings: TrainingSettings = DIGIT_TRIALS,
) -> DataFrame:
    """Compare the linear classifier and the sigmoid network on the same holdout set."""
    architectures = {
        "softmax": ARCHITECTURES[DIGIT_SOFTMAX],
        "network": ARCHITECTURES[DIGIT_NET],
    }
    logits = _train_and_validate(
        digits.examples(spark.read.parquet(train_path)),
        architectures,
        settings,
        output_dir,
    )
    prediction_cols = [
        argmax(F.col(name)).alias(f"{name}_class") for name in architectures
    ]
    return logits.select(digits.ID, "label", "side", *prediction_cols)


def validate_edge_classifier(
    spark: SparkSession,
    train_path: str,
    output_dir: str,
    settings: TrainingSettings = DIGIT_TRIALS,
) -> DataFrame:
    """Apply edge filters and pooling to the images, then train and validate a linear classifier on the result."""
    kernels = [VERTICAL_EDGES, HORIZONTAL_EDGES]
    pooled_shape = digits.SHAPE.pooled()
    architecture = Architecture(
        (len(kernels) * pooled_shape.height * pooled_shape.width, digits.N_CLASSES),
        "sigmoid",
        "softmax",
    )
    images = spread(digits.examples(spark.read.parquet(train_path)))
    with cached(
        pooled_responses(images, "features", digits.SHAPE, kernels)
    ) as examples:
        logits = _train_and_validate(
            examples, {"edges": architecture}, settings, output_dir
        )
    return logits.select(
        digits.ID, "label", "side", argmax(F.col("edges")).alias("predicted")
    )
