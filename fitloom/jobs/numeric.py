"""Jobs that train and apply a network on numeric CSV files with any number of columns.

Values can have any magnitude, so inputs and regression labels are signed-log transformed and then standardized.
The checkpoint stores everything needed for scoring: input names, scaling parameters and layer sizes.
"""

import sys
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numeric import argmax, sigmoid
from fitloom.models.catalog import NUMERIC_NET, load_networks
from fitloom.models.minibatch import fit_network
from fitloom.models.network import Architecture
from fitloom.models.network_scoring import scalar_output, with_outputs
from fitloom.models.runs import create_run
from fitloom.models.settings import TrainingSettings
from fitloom.sources.cost_log import RunLog
from fitloom.sources.inputs import load_lines, stage_parsed
from fitloom.sources.lines import accepted
from fitloom.sources.model_store import ModelInput, ModelStore, ModelCheckpoint
from fitloom.sources.numeric_csv import ColumnRoles, NumericFiles
from fitloom.sources.tables import write_table

NUMERIC_TRAINING = TrainingSettings(
    rule="adam", rate=0.002, standardize=True, batch_size=32, epochs=20, sync_every=4
)
# Output activation for each task.
TASKS = {"binary": "sigmoid", "classes": "softmax", "regression": "linear"}
# Name of the tensor that stores the mean, standard deviation, min and max of the log-scaled regression labels.
LABEL_SCALE = "label_scale"


def _to_log_scale(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


def _from_log_scale(value: Column) -> Column:
    return F.signum(value) * F.least(F.expm1(F.abs(value)), F.lit(sys.float_info.max))


def _open_files(
    spark: SparkSession,
    path: str,
    roles: ColumnRoles,
    file_format: str,
    feed: str | None,
) -> NumericFiles:
    return NumericFiles(
        load_lines(spark, path, file_format, **({"feed": feed} if feed else {})), roles
    )


def _stage_valid_rows(parsed: DataFrame, output_dir: str) -> DataFrame:
    scaled = parsed.withColumn("features", F.transform("features", _to_log_scale))
    return accepted(stage_parsed(scaled, f"{output_dir}/quarantine")).select(
        "line_id", "id", "label", "features"
    )


def _write_predictions(
    df: DataFrame, store: ModelStore, checkpoint: ModelCheckpoint, output_dir: str
) -> DataFrame:
    (network,) = load_networks(store, [checkpoint])
    if network.architecture.output == "linear":
        mean, stddev, min_label, max_label = store.load_tensor(
            checkpoint, LABEL_SCALE, (1, 4)
        )[0].tolist()
        clipped = F.greatest(
            F.least(scalar_output() * stddev + mean, F.lit(max_label)), F.lit(min_label)
        )
        prediction = _from_log_scale(clipped)
    elif network.architecture.output == "softmax":
        prediction = argmax(F.col("outputs")).cast("double")
    else:
        prediction = sigmoid(scalar_output())
    scored = with_outputs(df, {"outputs": network}).select(
        "line_id",
        "id",
        F.lit(len(checkpoint.inputs)).alias("n_inputs"),
        "label",
        prediction.alias("prediction"),
    )
    return write_table(scored, f"{output_dir}/predictions")


def train_numeric_network(
    spark: SparkSession,
    input_path: str,
    save_dir: str,
    output_dir: str,
    roles: ColumnRoles = ColumnRoles(),
    task: str = "binary",
    n_classes: int = 10,
    hidden: tuple[int, ...] = (64, 16),
    settings: TrainingSettings = NUMERIC_TRAINING,
    file_format: str = "csv",
    feed: str | None = None,
) -> DataFrame:
    """Train a ReLU network on numeric CSV files of any width, save it, and predict from the saved checkpoint.

    Only files with the most common set of column names are used. ``task`` is 'binary' (labels 0 and 1; predicts
    the probability of 1), 'classes' (labels 0 to ``n_classes`` - 1; predicts the most probable class) or
    'regression' (predicts a value clipped to the training label range). ``feed`` filters an input table of lines.
    Writes the ``predictions`` table, the loss ``log`` and a ``quarantine`` of rejected files and lines.
    """
    if task not in TASKS:
        raise ValueError(f"task must be one of {', '.join(TASKS)}")

    def is_valid_label(label: Column) -> Column:
        return (
            label.isNotNull()
            if task == "regression"
            else label.isin(*range(2 if task == "binary" else n_classes))
        )

    files = _open_files(spark, input_path, roles, file_format, feed)
    column_names = files.commonest_names()
    valid_rows = _stage_valid_rows(
        files.parse_labelled(column_names, is_valid_label), output_dir
    )

    label, extra_tensors = F.col("label"), {}
    if task == "regression":
        label = _to_log_scale(label)
        mean, stddev, *bounds = valid_rows.agg(
            F.avg(label), F.stddev_pop(label), F.min(label), F.max(label)
        ).first()
        extra_tensors[LABEL_SCALE] = np.nan_to_num(
            np.array([[mean, stddev, *bounds]], float)
        )
        label = (label - (mean or 0.0)) / (stddev or 1.0)

    inputs = tuple(map(ModelInput, roles.inputs_among(column_names)))
    architecture = Architecture(
        (len(inputs), *hidden, n_classes if task == "classes" else 1),
        "relu",
        TASKS[task],
    )
    examples = valid_rows.select(
        F.col("line_id").alias("key"), label.alias("label"), "features"
    )
    state = fit_network(
        examples,
        create_run(architecture, settings),
        RunLog(spark, f"{output_dir}/log", NUMERIC_NET),
    )

    # Continue the step counter from any previous checkpoint so that the new one becomes current.
    store = ModelStore(spark, save_dir)
    step = state.step + sum(
        checkpoint.step for checkpoint in store.current_of(NUMERIC_NET)
    )
    replace(state, inputs=inputs, step=step).save(
        store, NUMERIC_NET, settings, extra_tensors
    )
    return _write_predictions(valid_rows, store, store.require(NUMERIC_NET), output_dir)


def apply_numeric_network(
    spark: SparkSession,
    input_path: str,
    save_dir: str,
    output_dir: str,
    roles: ColumnRoles = ColumnRoles(),
    file_format: str = "csv",
    feed: str | None = None,
) -> DataFrame:
    """Score numeric CSV files with a saved network, taking its inputs and architecture from the checkpoint.

    Writes the ``predictions`` table and a ``quarantine`` of invalid lines and files with mismatched input columns.
    """
    store = ModelStore(spark, save_dir)
    checkpoint = store.require(NUMERIC_NET)
    parsed = _open_files(spark, input_path, roles, file_format, feed).parse_inputs(
        [name for name, _ in checkpoint.inputs]
    )
    return _write_predictions(
        _stage_valid_rows(parsed, output_dir), store, checkpoint, output_dir
    )
