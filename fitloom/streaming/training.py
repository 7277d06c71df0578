"""Incremental training of the linear digit classifier on a stream of images."""

from dataclasses import replace

from pyspark.sql import DataFrame

from fitloom.datasets import digits
from fitloom.models.catalog import ARCHITECTURES, DIGIT_SOFTMAX
from fitloom.models.minibatch import fit_network
from fitloom.models.runs import TrainingRun, create_run
from fitloom.models.settings import TrainingSettings
from fitloom.models.state import TrainingState
from fitloom.sources.cost_log import RunLog
from fitloom.sources.model_store import ModelStore
from fitloom.sources.tables import quarantine
from fitloom.streaming.runner import run_available_now
from fitloom.workspace import run_concurrently

BATCH_TRAINING = TrainingSettings(
    rule="descent",
    rate=0.5,
    start="zeros",
    input_divisor=digits.MAX_PIXEL_VALUE,
    batch_size=32,
    epochs=4,
    sync_every=4,
)


def train_on_arrivals(
    images: DataFrame, output_dir: str, settings: TrainingSettings = BATCH_TRAINING
) -> TrainingState:
    """Train on each micro-batch for ``settings.length``, without rereading earlier ones, and return the final state.

    Each micro-batch writes a checkpoint to ``model``, its loss to ``log`` and invalid rows to ``quarantine``.
    The checkpoint's step identifies the batches already applied, which makes replays idempotent.
    """
    spark, architecture = images.sparkSession, ARCHITECTURES[DIGIT_SOFTMAX]
    store, log = ModelStore(spark, f"{output_dir}/model"), RunLog.continued(
        spark, f"{output_dir}/log", DIGIT_SOFTMAX
    )
    if checkpoint := store.current(DIGIT_SOFTMAX):
        state = TrainingState.restore(store, checkpoint, architecture, settings)
    else:
        state = create_run(architecture, settings).state

    def train_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal state
        end_step = (batch_id + 1) * settings.length
        if state.step >= end_step:
            return
        trained_state, _ = run_concurrently(
            spark,
            lambda: fit_network(
                digits.examples(batch_df),
                TrainingRun(replace(state, done=0), settings),
                log,
            ),
            lambda: quarantine(
                batch_df, digits.defect(), f"{output_dir}/quarantine/batch={batch_id}"
            ),
        )
        state = replace(trained_state, step=end_step)
        state.save(store, DIGIT_SOFTMAX, settings)

    run_available_now(images.writeStream.foreachBatch(train_batch), output_dir)
    return state
